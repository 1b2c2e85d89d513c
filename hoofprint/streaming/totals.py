"""Incrementally maintained aggregates.

Duplicates and amendments can arrive years later, so a watermark cannot bound the state store. Instead, each job
maintains a narrow fact table and recomputes only the aggregates affected by each batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoofprint.archive.captures import LINE_KEY, deduplicate_runner_lines
from hoofprint.archive.races import with_region
from hoofprint.archive.runners import with_details
from hoofprint.exchange.records import (
    BLOCKING_KEY,
    PRICE_COLUMNS,
    normalised_prices,
    rejected_records,
)
from hoofprint.functions.runner_cells import is_void
from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.rows import first_per_key
from hoofprint.streaming.capture_feed import CaptureChangeFeed
from hoofprint.streaming.job import UpsertJob

ON_TIME_DAYS = 2


class CourseDayCountsJob(UpsertJob):
    """Aggregates capture counts, distinct race counts and arrival delays per course and day."""

    STREAMED = ("race_headers",)
    KEYS = ("course_id", "race_date")
    SCHEMA = """course_id string, race_date date, region string, captures bigint, races bigint,
                late_captures bigint, max_delay_days int"""
    ARRIVALS = "race_date date, course_id string, race_id bigint, arrival int, captures bigint, late bigint, delay int"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "counts": self.upserting(self.stream("race_headers"), self._touched_days)
        }

    def _touched_days(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        delay = "datediff(date(landed_at), race_date)"
        batch_counts = batch_df.groupBy(*self.KEYS, "race_id").agg(
            *aliased_columns(
                captures=f"count({delay})",
                late=f"count_if({delay} > {ON_TIME_DAYS})",
                delay=f"max({delay})",
            )
        )
        arrivals = self.facts(
            "arrivals", ["race_date", "course_id", "race_id", "arrival"], self.ARRIVALS
        )
        arrivals.upsert(
            batch_counts.selectExpr("*", f"{batch_id} AS arrival"), batch_id
        )
        aggregations = aliased_columns(
            captures="sum(captures)",
            races="count(DISTINCT race_id)",
            late_captures="sum(late)",
            max_delay_days="max(delay)",
        )
        counts = (
            arrivals.history_of(arrivals.batch(batch_id))
            .groupBy(*self.KEYS)
            .agg(*aggregations)
        )
        return with_region(counts, self.tables["courses"])


class HourlyTurnoverJob(UpsertJob):
    """Aggregates traded exchange volume per region and hour of racing. Duplicate records are counted once."""

    STREAMED = ("exchange_prices",)
    KEYS = ("region", "race_date", "off_hour")
    SCHEMA = """region string, race_date date, off_hour int, selections bigint, pre_vol double, ip_vol double,
                min_bsp double"""
    SELECTIONS = "race_date date, digest binary, region string, off_hour int, pre_vol double, ip_vol double, bsp double"

    def writers(self) -> dict[str, DataStreamWriter]:
        records = self.stream("exchange_prices")
        return {
            "turnover": self.upserting(records, self._touched_days),
            "quarantine": self.appending(rejected_records(records), "quarantine"),
        }

    def _touched_days(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        digest = f"unhex(md5(to_json(struct({', '.join([*BLOCKING_KEY, 'horse', *PRICE_COLUMNS])}))))"
        prices = normalised_prices(batch_df).filter("horse IS NOT NULL")
        batch_selections = prices.select(
            "race_date",
            "region",
            "pre_vol",
            "ip_vol",
            "bsp",
            *aliased_columns(digest=digest, off_hour="int(left(off, 2))"),
        )
        selections = self.facts("selections", ["race_date", "digest"], self.SELECTIONS)
        selections.upsert(batch_selections.distinct(), batch_id)
        aggregations = aliased_columns(
            selections="count(*)",
            pre_vol="sum(nvl(pre_vol, 0))",
            ip_vol="sum(nvl(ip_vol, 0))",
            min_bsp="min(bsp)",
        )
        selection_history = selections.history_of(selections.batch(batch_id)).drop(
            "batch_no"
        )
        return selection_history.distinct().groupBy(*self.KEYS).agg(*aggregations)


class HorseRecordsJob(UpsertJob):
    """Maintains each horse's career record and latest result from the runner lines of current captures.

    Lines from all captures are indexed by horse, and each capture's runners are indexed by capture. Each batch ingests
    newly arrived headers and reads history only for horses affected by the batch or those headers. An amended race is
    therefore counted once, and a line that arrives before its header is counted as soon as the header arrives. A header
    file overwritten in place does not trigger a batch and takes effect in the next one.
    """

    STREAMED = ("runner_lines",)
    KEYS = ("horse_id",)
    SCHEMA = """horse_id bigint, runs bigint, wins bigint, best_rpr int, last_date date, last_race_id bigint,
                last_pos string"""
    LINES = "capture_id bigint, line_no int, horse_id bigint, pos string, won boolean, rpr int"
    FIELDS = "capture_id bigint, line_no int, horse_id bigint"

    def writers(self) -> dict[str, DataStreamWriter]:
        lines = self.woken_by("race_headers", self.stream("runner_lines"))
        return {"records": self.upserting(lines, self._touched_horses)}

    def result(self) -> DataFrame:
        """Return horse records, excluding horses whose runs were all removed by amendments (null `runs`)."""
        return self.table.read().filter("runs IS NOT NULL")

    def _touched_horses(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        lines = self.facts("lines", LINE_KEY, self.LINES, lookup="horse_id")
        capture_runners = self.facts("fields", LINE_KEY, self.FIELDS)
        change_feed = CaptureChangeFeed(self.tables, f"{self.output}/captures")
        valid_lines = batch_df.filter(f"horse_id IS NOT NULL AND NOT {is_void('pos')}")
        lines.upsert(with_details(deduplicate_runner_lines(valid_lines)), batch_id)
        capture_runners.upsert(lines.batch(batch_id), batch_id)

        changed_runners = capture_runners.history_of(change_feed.advance(batch_id))
        affected_horses = self.held(
            lines.batch(batch_id)
            .select("horse_id")
            .union(changed_runners.select("horse_id"))
            .distinct()
        )
        career_lines = self.held(
            first_per_key(lines.history_of(affected_horses), LINE_KEY, ["batch_no"])
        )
        latest_run = "max(struct(race_date, race_id, line_no, pos))"
        records = (
            career_lines.join(change_feed.current(career_lines), "capture_id")
            .groupBy("horse_id")
            .agg(
                *aliased_columns(
                    runs="count(*)",
                    wins="count_if(won)",
                    best_rpr="max(rpr)",
                    last_date=f"{latest_run}.race_date",
                    last_race_id=f"{latest_run}.race_id",
                    last_pos=f"{latest_run}.pos",
                )
            )
        )
        return affected_horses.join(records, "horse_id", "left")
