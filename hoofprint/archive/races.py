"""Transforms that derive typed race columns from raw header cells in the archive or on result pages.

None of them triggers a shuffle, so a report can apply only those it needs; `typed_races` applies them all.
"""

from pyspark.sql import DataFrame

from hoofprint.functions import race_cells as cells
from hoofprint.functions.dates import clock_text
from hoofprint.functions.sql import columns, literal
from hoofprint.functions.text import trim_to_null, trim
from hoofprint.operators.rows import with_pushdown_barrier
from hoofprint.sources.origin import Origin


def with_venue(headers: DataFrame) -> DataFrame:
    """Add `off`, and correct `course` and `course_id` for a relocated meeting."""
    origin = Origin.of(headers.sparkSession)
    is_relocated = f"contains(lower(course), {literal(origin.relocated_venue.lower())})"
    return headers.withColumns(
        columns(
            course_id=f"if({is_relocated}, {literal(str(origin.host_course_id))}, course_id)",
            course=f"if({is_relocated}, {literal(origin.host_course)}, {trim_to_null('course')})",
            course_detail=trim_to_null("course_detail"),
            off=clock_text("race_time"),
        )
    )


def with_region(races: DataFrame, courses: DataFrame) -> DataFrame:
    """Add the upper-case `region` for each `course_id`, or null for an unknown course.

    Spark broadcasts the lookup table as long as its file size is below the session's broadcast threshold.
    """
    return races.join(
        courses.selectExpr("course_id", "upper(region_code) AS region"),
        "course_id",
        "left",
    )


def located(headers: DataFrame, courses: DataFrame) -> DataFrame:
    """Add each race's venue, region and off time."""
    return with_region(with_venue(headers), courses)


def with_furlongs(headers: DataFrame) -> DataFrame:
    """Add `dist` and `dist_f`."""
    return headers.withColumns(
        columns(dist=trim_to_null("distance"), dist_f=cells.furlongs("distance"))
    )


def with_yards(races: DataFrame) -> DataFrame:
    """Add `metres` and `dist_y`. Requires `dist_f`."""
    return (
        races.withColumns(columns(metres=cells.measured_metres("full_distance")))
        .withColumns(columns(metres=cells.metres("metres", "dist_f")))
        .withColumns(columns(dist_y=cells.yards("metres")))
    )


def with_lengths(races: DataFrame) -> DataFrame:
    """Add `dist_y` and `dist_m`. Requires `dist_f` and `region`."""
    return with_yards(races).withColumns(
        columns(dist_m=cells.official_metres("metres", "dist_f", "region"))
    )


def with_standing(headers: DataFrame) -> DataFrame:
    """Add `pattern` and `race_class`."""
    return (
        headers.withColumns(columns(title=trim("title")))
        .withColumns(columns(pattern=cells.pattern("title")))
        .withColumns(
            columns(race_class=cells.race_class("class_text", "title", "pattern"))
        )
    )


def with_name(headers: DataFrame) -> DataFrame:
    """Add `race_name`."""
    return headers.withColumns(columns(title=trim("title"))).withColumns(
        columns(race_name=cells.race_name("title"))
    )


def with_type(headers: DataFrame) -> DataFrame:
    """Add `race_type` and `race_code`, along with the distance and name columns they are derived from."""
    races = with_name(with_furlongs(headers))
    classified = with_pushdown_barrier(
        races, race_type=cells.race_type("dist_f", "obstacles", "race_name")
    )
    return classified.withColumns(columns(race_code=cells.race_code("race_type")))


def with_restrictions(races: DataFrame) -> DataFrame:
    """Add `age_band`, `rating_band` and `sex_rest`. Requires `race_name`."""
    return races.withColumns(
        columns(
            age_band=cells.age_band("bands"),
            rating_band=cells.rating_band("bands"),
            sex_rest=cells.sex_restriction("race_name"),
        )
    )


def with_going(races: DataFrame) -> DataFrame:
    """Trim `going`, and add `surface` and `lps` (lengths per second). Requires `race_code`."""
    return races.withColumns(columns(going=trim_to_null("going"))).withColumns(
        columns(
            surface=cells.surface("going"),
            lps=cells.lengths_per_second("race_code", "going"),
        )
    )


def with_winning_time(headers: DataFrame) -> DataFrame:
    """Add `winning_secs`."""
    return headers.withColumns(
        columns(winning_secs=cells.winning_time_text("winning_time"))
    ).withColumns(columns(winning_secs=cells.duration_seconds("winning_secs")))


def with_ran(headers: DataFrame) -> DataFrame:
    """Add `ran`: the stated number of runners, falling back to `line_count`."""
    return headers.withColumns(
        columns(ran=f"coalesce({cells.stated_runners('ran_text')}, line_count)")
    )


def timed(headers: DataFrame) -> DataFrame:
    """Add the race columns required to estimate runners' finishing times."""
    return with_winning_time(with_going(with_type(headers)))


def typed_races(headers: DataFrame, courses: DataFrame) -> DataFrame:
    """Add all typed race columns. Requires `line_count`."""
    return (
        located(timed(headers), courses)
        .transform(with_lengths)
        .transform(with_standing)
        .transform(with_restrictions)
        .transform(with_ran)
    )
