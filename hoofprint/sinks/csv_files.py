"""The library's standard CSV dialect: UTF-8, a header row, RFC 4180 quoting, and empty fields for null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark packs files into partitions largest first, with a 4 MB open cost each, so with many small unsplittable files
# one task would get nearly all rows. A low open cost balances the partitions by actual file size.
FILE_OPEN_COST_CONFIG = {"spark.sql.files.openCostInBytes": "16k"}


def write_csv(
    df: DataFrame, path: str, gzip: bool = False, partition_by: Sequence[str] = ()
) -> None:
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.csv(
        path, emptyValue="", compression="gzip" if gzip else "none", **CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession, schema: str, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read CSV files, validating headers against `schema`. Allowing `multiline` values makes files unsplittable."""
    return spark.read.csv(
        list(paths), schema, enforceSchema=False, multiLine=multiline, **CSV_OPTIONS
    )
