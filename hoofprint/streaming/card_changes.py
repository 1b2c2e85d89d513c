"""Track declaration changes across successive fetches of the runner feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.rows import latest, with_previous
from hoofprint.racecards.runners import with_runners
from hoofprint.sources.fetches import CARD_RUNNERS_URL, filter_successful
from hoofprint.streaming.job import UpsertJob

# Maps each tracked runner column to its key in the feed.
TRACKED_FIELDS = {
    "horse_id": "horseUid",
    "jockey_id": "jockeyUid",
    "lbs": "weightCarriedLbs",
    "non_runner": "nonRunner",
}
ENTRY_SCHEMA = "race_id bigint, fetch_id bigint, horse_id bigint, jockey_id bigint, lbs int, non_runner boolean"


def extract_entry_versions(card_runners: DataFrame) -> DataFrame:
    """Return one row per horse in each parseable fetch. A fetch with no runners yields a row with a null `horse_id`."""
    entries = (
        with_runners(
            filter_successful(card_runners, CARD_RUNNERS_URL), TRACKED_FIELDS.values()
        )
        .filter("runners IS NOT NULL")
        .selectExpr(
            "race_id", "fetch_id", "posexplode_outer(runners) AS (position, runner)"
        )
        .select(
            "race_id",
            "fetch_id",
            "position",
            *aliased_columns(
                **{name: f"runner.{key}" for name, key in TRACKED_FIELDS.items()}
            ),
        )
    )
    return latest(entries, ["fetch_id", "horse_id"], ["position"]).drop("position")


def compute_runner_states(entries: DataFrame) -> DataFrame:
    """Compute each horse's latest state from all versions of its race, in fetch order."""
    latest_versions = entries.groupBy("race_id").agg(
        *aliased_columns(race_version="max(fetch_id)")
    )
    horses = (
        with_previous(
            entries.filter("horse_id IS NOT NULL"),
            ["race_id", "horse_id"],
            "fetch_id",
            "struct(jockey_id)",
        )
        .groupBy("race_id", "horse_id")
        .agg(
            *aliased_columns(
                versions="int(count(*))",
                last="max(struct(fetch_id, jockey_id, lbs, non_runner))",
                jockey_changes="int(count_if(previous IS NOT NULL AND NOT previous.jockey_id <=> jockey_id))",
            )
        )
    )
    state_expr = """CASE WHEN last.fetch_id < race_version THEN 'removed'
                    WHEN last.non_runner THEN 'non_runner' ELSE 'declared' END"""
    return horses.join(latest_versions, "race_id").select(
        "race_id",
        "horse_id",
        "versions",
        "last.jockey_id",
        "last.lbs",
        "jockey_changes",
        *aliased_columns(state=state_expr),
    )


class CardChangesJob(UpsertJob):
    """Maintains each declared horse's state, jockey, weight and number of jockey changes.

    Versions can arrive out of order, so the job stores the tracked fields of every version and uses that
    history to recompute the races affected by each batch.
    """

    STREAMED = ("card_runners",)
    KEYS = ("race_id", "horse_id")
    SCHEMA = """race_id bigint, horse_id bigint, versions int, jockey_id bigint, lbs int, jockey_changes int,
                state string"""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "runners": self.upserting(self.stream("card_runners"), self._touched_races)
        }

    def _touched_races(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        versions = self.facts("versions", ["fetch_id"], ENTRY_SCHEMA, lookup="race_id")
        versions.upsert(extract_entry_versions(batch_df), batch_id)
        return compute_runner_states(versions.history_of(versions.batch(batch_id)))
