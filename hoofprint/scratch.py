"""Persist intermediate results so that they survive executor loss.

All data is written under the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession

from hoofprint.functions.sql import Expr, aliased_columns
from hoofprint.session import run_concurrently


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoofprint-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_at(
    path: str, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to `path` as a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, giving downstream queries column pruning and accurate size statistics."""
    return materialize_at(
        new_scratch_path(rows.sparkSession, "table"), rows, partition_by
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate its lineage. Cheaper than `materialize` for narrow rows that need no column pruning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    persist_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **totals: Expr
) -> tuple[DataFrame, dict]:
    """Persist `rows` with `materialize` or `checkpoint`, and return the result with metrics observed in the same pass."""
    observation = Observation()
    return (
        persist_fn(rows.observe(observation, *aliased_columns(**totals))),
        observation.get,
    )
