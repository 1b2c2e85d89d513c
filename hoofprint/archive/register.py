"""The name register, which maps each horse, jockey, trainer and owner id to a canonical name.

In the source data, one id can have several spellings and several ids can share a name. Reports group by id and
look up the display name here.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoofprint.errors import InvalidRequest
from hoofprint.functions.sql import columns, literal, aliased_columns
from hoofprint.operators.skew import salted_join
from hoofprint.scratch import materialize
from hoofprint.sinks.batches import BatchStore

# Maps each name column of a run to its entity role. Each has a matching id column.
NAME_COLUMN_BY_ROLE = {name: name for name in ("horse", "jockey", "trainer", "owner")}
NAME_COLUMN_BY_ROLE |= dict.fromkeys(("sire", "dam", "damsire"), "horse")
# This column omits the horse's country, so its spellings are used only when a horse has no others.
ABRIDGED_NAME_COLUMN = "damsire"

REGISTER_SCHEMA = """role string, entity_id bigint, name string, other_names array<string>, mentions bigint,
                     first_date date, last_date date, namesakes bigint"""


def build_canonical_names(runs: DataFrame) -> DataFrame:
    """Return one row per role and id from runs with cleaned names. Ids are never merged.

    `name` is the most frequent spelling, with ties broken by code point order, or null if the id has no spelling.
    `namesakes` counts the other ids with the same role and name.
    """
    stack_args = ", ".join(
        f"{literal(role)}, {name}_id, {name == ABRIDGED_NAME_COLUMN}, {name}"
        for name, role in NAME_COLUMN_BY_ROLE.items()
    )
    unpivot_expr = f"stack({len(NAME_COLUMN_BY_ROLE)}, {stack_args}) AS (role, entity_id, abridged, spelling)"
    spellings_expr = "collect_list(struct(abridged, -mentions AS rarity, spelling)) FILTER (WHERE spelling IS NOT NULL)"
    other_names_expr = "filter(spellings, (other, at) -> at > 0 AND other.abridged = spellings[0].abridged).spelling"
    entities = materialize(
        runs.selectExpr("race_date", unpivot_expr)
        .filter("entity_id IS NOT NULL")
        .groupBy("role", "entity_id", "abridged", "spelling")
        .agg(
            *aliased_columns(
                mentions="count(*)",
                first_date="min(race_date)",
                last_date="max(race_date)",
            )
        )
        .groupBy("role", "entity_id")
        .agg(
            *aliased_columns(
                spellings=f"sort_array({spellings_expr})", mentions="sum(mentions)"
            ),
            *aliased_columns(first_date="min(first_date)", last_date="max(last_date)"),
        )
        .withColumns(
            columns(
                name="get(spellings, 0).spelling",
                other_names=f"sort_array({other_names_expr})",
            )
        )
        .drop("spellings")
    )
    duplicate_names = (
        entities.dropna(subset="name")
        .groupBy("role", "name")
        .count()
        .filter("count > 1")
    )
    return salted_join(
        entities, duplicate_names, ["role", "name"], ["entity_id"], "left"
    ).selectExpr(
        *"role entity_id name other_names mentions first_date last_date".split(),
        "nvl(count - 1, 0) AS namesakes",
    )


@dataclass(frozen=True)
class NameRegister:
    """A published register build, partitioned by role and sorted by id so that lookups read few files."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, runs: DataFrame, path: str) -> "NameRegister":
        """Publish the result of `build_canonical_names(runs)` as a new build under `path`."""
        with BatchStore(runs.sparkSession, path, "build").publishing() as folder:
            partitioned = build_canonical_names(runs).repartitionByRange(
                "role", "entity_id"
            )
            partitioned.sortWithinPartitions("role", "entity_id").write.parquet(
                folder, partitionBy="role"
            )
        return cls.newest(runs.sparkSession, path)

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> "NameRegister":
        builds = BatchStore(spark, path, "build")
        if not builds.numbers():
            raise InvalidRequest(f"No register has been built below {path}.")
        return cls(spark, builds.folder(builds.next_number() - 1))

    def entries(self) -> DataFrame:
        register = self.spark.read.schema(REGISTER_SCHEMA).parquet(self.folder)
        return register.selectExpr("role", "* EXCEPT (role)")

    def with_name(
        self, report: DataFrame, role: str, id_column: str, name_column: str
    ) -> DataFrame:
        """Add `name_column` to a report with the canonical name for each id in `id_column`, or null if unknown."""
        names = (
            self.entries()
            .filter(F.col("role") == role)
            .select("entity_id", "name")
            .toDF(id_column, name_column)
        )
        return report.join(names, id_column, "left").select(
            *report.columns, name_column
        )
