"""File listings as DataFrames, and filters that prune a scan to the listed files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoofprint.functions.sql import aliased_columns

# A file overwritten at the same path is treated as a new file.
FILE_KEY = ["path", "size", "modified"]
FILE_SCHEMA = "path string, size bigint, modified bigint"
FINGERPRINT_EXPR = "nvl(bit_xor(xxhash64(path, size, modified)), 0)"

# Paths are hashed into this many buckets, which bounds a filter's IN list regardless of the number of files.
NUM_HASH_BUCKETS = 1 << 14

_MODIFIED_MILLIS_EXPR = "unix_millis(_metadata.file_modification_time)"


def file_key_columns() -> list[Column]:
    """Return the `FILE_KEY` columns that identify each scanned row's source file."""
    return aliased_columns(
        path="_metadata.file_path",
        size="_metadata.file_size",
        modified=_MODIFIED_MILLIS_EXPR,
    )


def list_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list the non-empty files at `paths` as `FILE_SCHEMA` plus `file_name`, without opening them."""
    files_df = spark.read.load(
        list(paths), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.filter("length > 0").select(
        *file_key_columns(), "_metadata.file_name"
    )


def build_file_filter(files_df: DataFrame) -> Column:
    """Build a predicate matching every listed file, with few false positives. Spark skips non-matching files."""
    bucket_ids, min_modified, max_modified = files_df.selectExpr(
        f"array_join(collect_set(pmod(xxhash64(path), {NUM_HASH_BUCKETS})), ', ')",
        "min(modified)",
        "max(modified)",
    ).first()
    if not bucket_ids:
        return F.lit(False)
    bucket_filter = (
        f"pmod(xxhash64(_metadata.file_path), {NUM_HASH_BUCKETS}) IN ({bucket_ids})"
    )
    return F.expr(
        f"{bucket_filter} AND {_MODIFIED_MILLIS_EXPR} >= {min_modified} AND {_MODIFIED_MILLIS_EXPR} <= {max_modified}"
    )


def filter_by_files(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter a scan to the files in the materialized listing `files_df`, adding the `FILE_KEY` columns."""
    return (
        scan_df.filter(build_file_filter(files_df))
        .select("*", *file_key_columns())
        .join(files_df.select(*FILE_KEY), FILE_KEY, "left_semi")
    )
