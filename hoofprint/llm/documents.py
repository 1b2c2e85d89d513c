"""Read corpus tables and join results computed on narrow projections back to the full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, aliased_columns

TEXT = "nvl(make_valid_utf8(string(text)), '')"

# IDs may be null or duplicated, so documents use a composite key of ID and text hashes.
KEY = ["id_hash", "text_hash"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text() -> Column:
    return F.expr(TEXT).alias("text")


def key(*extra_exprs: Expr) -> list[Column]:
    """Return the `KEY` columns. `extra_exprs` are any other inputs that a per-document result depends on."""
    return aliased_columns(
        id_hash="xxhash64(doc_id)",
        text_hash=f"xxhash64({', '.join(['text', *extra_exprs])})",
    )


def pack_documents(docs: DataFrame, *extra_exprs: Expr) -> DataFrame:
    """Pack each row into a `document` struct alongside its `KEY`, to avoid column name collisions."""
    return docs.select(F.struct("*").alias("document"), *key(*extra_exprs))


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, *extra_exprs: Expr
) -> DataFrame:
    """Return the documents whose `KEY` is not in `excluded_keys`."""
    return (
        pack_documents(docs, *extra_exprs)
        .join(excluded_keys.select(*KEY), KEY, "left_anti")
        .select("document.*")
    )
