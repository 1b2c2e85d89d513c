"""Read the course and region dictionaries from nested JSON files.

`courses.json` maps a region code to its courses, `{"gb": {"255": "Quillmere"}}`, and `regions.json` maps
a region code to its name. Both also have the code `all`, which covers every course.
"""

from pyspark.sql import DataFrame, SparkSession

from hoofprint.errors import InvalidDictionary
from hoofprint.functions.sql import literal, aliased_columns

ALL_REGIONS = "all"
COURSES_FILE = "courses.json"
REGIONS_FILE = "regions.json"

SPECIFIC_REGION_FILTER = f"region_code != {literal(ALL_REGIONS)}"
MAX_REPORTED_ERRORS = 10


def _read_entries(
    spark: SparkSession, path: str, value_col: str, value_type: str
) -> DataFrame:
    map_expr = f"from_json(value, 'map<string, {value_type}>', map('mode', 'FAILFAST'))"
    return spark.read.text(path, wholetext=True).selectExpr(
        f"explode({map_expr}) AS (region_code, {value_col})"
    )


def _validate_courses(courses_df: DataFrame) -> None:
    invalid_rows = (
        courses_df.groupBy("course_id")
        .agg(
            *aliased_columns(
                entries="count(*)",
                regions=f"count_if({SPECIFIC_REGION_FILTER})",
                alike="min(course) <=> max(course)",
            )
        )
        .filter("entries != 2 OR regions != 1 OR NOT alike")
        .orderBy("course_id")
        .take(MAX_REPORTED_ERRORS)
    )
    if invalid_rows:
        raise InvalidDictionary(
            f"Every course must stand in one region and, by the same name, under '{ALL_REGIONS}'. "
            f"These ids do not: {', '.join(row.course_id for row in invalid_rows)}"
        )


def read_dictionaries(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per region code (including `all`) and course. Raises `InvalidDictionary` if inconsistent."""
    courses_df = _read_entries(
        spark, f"{directory}/{COURSES_FILE}", "courses", "map<string, string>"
    ).selectExpr("region_code", "explode(courses) AS (course_id, course)")
    _validate_courses(courses_df)
    regions_df = _read_entries(
        spark, f"{directory}/{REGIONS_FILE}", "region_name", "string"
    )
    return courses_df.join(regions_df, "region_code", "left").select(
        "course_id", "course", "region_code", "region_name"
    )


def read_courses(spark: SparkSession, directory: str) -> DataFrame:
    """Read the dictionaries with the schema of the `courses` table: one row per course, with its specific region."""
    return read_dictionaries(spark, directory).filter(SPECIFIC_REGION_FILTER)
