"""Stream-stream join of result captures and exchange records, which may arrive in either order."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hoofprint.archive.races import located
from hoofprint.errors import InvalidRequest
from hoofprint.exchange.records import BLOCKING_KEY, normalised_prices
from hoofprint.files import HadoopFileSystem, new_staging_path
from hoofprint.functions.sql import Expr, columns
from hoofprint.sinks.batches import BatchStore
from hoofprint.sources.tables import Tables
from hoofprint.streaming.job import StreamJob

PAIRING_WINDOW = timedelta(hours=168)
# How far out of arrival order the files of a single source may be read.
WATERMARK_DELAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
NUM_SALTS = 4

LANDED_MICROS_EXPR = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', landed_at)"
PAIR_SCHEMA = (
    "capture_id bigint, line_id bigint, race_id bigint, horse string, bsp double"
)
LATE_SCHEMA = (
    "source string, capture_id bigint, line_id bigint, landed_at timestamp_ntz"
)


def _with_arrival_time(df: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Derive epoch `micros` and a watermarked timestamp `at` from the timezone-naive `landed_at`."""
    timestamped_df = df.withColumns(
        columns(micros=LANDED_MICROS_EXPR, at=f"timestamp_micros({LANDED_MICROS_EXPR})")
    )
    # Spark drops rows that fall exactly on the watermark, so pad the configured delay slightly.
    return timestamped_df.withWatermark(
        "at", f"{int(watermark_delay.total_seconds()) + 2} seconds"
    )


def _window_join_conditions() -> list[Expr]:
    """Return the exact window predicate and a wider time range that Spark uses for state eviction.

    Spark adds intervals in the session time zone, where a DST change can make them an hour longer or shorter.
    """
    padded_interval = f"INTERVAL {PAIRING_WINDOW.days + 1} DAYS"
    return [
        f"abs(record.micros - capture.micros) <= {PAIRING_WINDOW // MICROSECOND}",
        f"record.at >= capture.at - {padded_interval}",
        f"record.at <= capture.at + {padded_interval}",
    ]


class ResultPriceJoinJob(StreamJob):
    """Joins each capture to the exchange records that share its blocking key and arrived within a week of it.

    Both source directories should be populated in arrival order. The watermark then lets Spark evict rows that
    can no longer match, so the state holds about a week of each source. A row read more than `watermark_delay`
    behind both sources may miss matches that were already evicted, and is reported by `quarantine`.

    Each block's records are salted across `salts` state keys, and its few captures are replicated to each key.
    Streaming joins have no automatic skew handling, so increase `salts` for large blocks. The value cannot be
    changed for an existing output directory.
    """

    STREAMED = ("race_headers", "exchange_prices")

    def __init__(
        self,
        tables: Tables,
        landing: str,
        output: str,
        watermark_delay: timedelta = WATERMARK_DELAY,
        salts: int = NUM_SALTS,
    ):
        super().__init__(tables, landing, output)
        if salts < 1:
            raise InvalidRequest("A block needs at least one state key.")
        self.disorder, self.salts = watermark_delay, salts
        self.batches = BatchStore(self.spark, f"{output}/pairs")

    def writers(self) -> dict[str, DataStreamWriter]:
        self._keep_to_salts()
        headers, prices = map(self.stream, self.STREAMED)
        captures = located(
            _with_arrival_time(headers, self.disorder), self.tables["courses"]
        ).selectExpr(
            "capture_id",
            "race_id",
            *BLOCKING_KEY,
            "micros",
            "at",
            f"explode(sequence(0L, {self.salts - 1})) AS salt",
        )
        records = normalised_prices(
            _with_arrival_time(prices, self.disorder), "micros", "at"
        ).selectExpr(
            "line_id",
            "horse",
            "bsp",
            *BLOCKING_KEY,
            "micros",
            "at",
            f"pmod(xxhash64(line_id), {self.salts}) AS salt",
        )
        conditions = [
            f"capture.{key} = record.{key}" for key in (*BLOCKING_KEY, "salt")
        ] + _window_join_conditions()
        pairs = captures.alias("capture").join(
            records.alias("record"), F.expr(" AND ".join(conditions))
        )
        # Union all input rows with the join output to detect late rows in the batch where the join drops them.
        output_df = pairs.select("capture_id", "line_id", "race_id", "horse", "bsp")
        for source, source_df, key in zip(
            self.STREAMED, (headers, prices), ("capture_id", "line_id")
        ):
            output_df = output_df.unionByName(
                source_df.selectExpr(f"'{source}' AS source", key, "landed_at"), True
            )
        return {"pairs": output_df.writeStream.foreachBatch(self._store)}

    def result(self) -> DataFrame:
        return self.batches.read("pairs", PAIR_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the late captures and records that may have missed join matches."""
        return self.batches.read("late", LATE_SCHEMA)

    def _keep_to_salts(self) -> None:
        """Record the salt count and reject changes, which would make new rows miss matches in the state store."""
        fs = HadoopFileSystem(self.spark, self.output)
        path = f"{self.output}/SALTS"
        if not fs.exists(path):
            staging_path = new_staging_path(self.output)
            fs.write_text(staging_path, str(self.salts))
            fs.update(staging_path, path)
        if (stored_salts := fs.read_text(path)) != str(self.salts):
            raise InvalidRequest(
                f"{self.output} was started with {stored_salts} salts. Use a new output folder."
            )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's joined pairs and late rows, along with the latest arrival time seen for each source."""
        if self.batches.has(batch_id):
            # The join commits its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        fs = HadoopFileSystem(self.spark, self.output)
        latest_micros = (
            json.loads(fs.read_text(f"{self.batches.folder(batch_id - 1)}/newest.json"))
            if batch_id
            else {}
        )
        arrivals = (
            batch_df.persist()
            .filter("landed_at IS NOT NULL")
            .withColumns(columns(micros=LANDED_MICROS_EXPR))
        )
        try:
            with self.batches.publishing(batch_id) as batch_dir:
                batch_df.filter("source IS NULL").write.parquet(f"{batch_dir}/pairs")
                if len(latest_micros) == len(self.STREAMED):
                    watermark = (
                        min(latest_micros.values()) - self.disorder // MICROSECOND
                    )
                    arrivals.filter(f"micros < {watermark}").write.parquet(
                        f"{batch_dir}/late"
                    )
                for source, micros in (
                    arrivals.groupBy("source").max("micros").collect()
                ):
                    latest_micros[source] = max(
                        micros, latest_micros.get(source, micros)
                    )
                fs.write_text(f"{batch_dir}/newest.json", json.dumps(latest_micros))
        finally:
            batch_df.unpersist()
