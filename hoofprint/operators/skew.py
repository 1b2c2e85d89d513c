"""Salted joins for data with skewed join keys.

Adaptive query execution splits skewed partitions only in some plans. These joins split hot keys in any plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.scratch import materialize, materialize_with_metrics

# A hot key holds more than 1 / MAX_HOT_KEYS of all rows, so there are always fewer hot keys than this.
MAX_HOT_KEYS = 50_000
MIN_ROWS_PER_SALT = 64


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], total_rows: int | None
) -> DataFrame:
    """Return the keys whose `count` is a large share of `total_rows`, with their salt bucket count as `_slices`."""
    rows_per_salt = max(MIN_ROWS_PER_SALT, (total_rows or 0) // MAX_HOT_KEYS)
    return key_counts.filter(f"count > {rows_per_salt}").selectExpr(
        *keys, f"int(ceil(count / {rows_per_salt})) AS _slices"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to a `lookup` table that has few rows per key, salting the hot keys.

    Rows with a hot key are salted by hashing `salt_columns`, and the matching lookup rows are replicated for every
    salt value. Unless `hot` is supplied from `find_hot_keys`, `rows` is counted first and so evaluated twice.
    """
    keys = list(keys)
    if hot is None:
        frequent_keys = (
            rows.groupBy(*keys).count().filter(f"count > {MIN_ROWS_PER_SALT}")
        )
        key_counts, metrics = materialize_with_metrics(
            materialize, frequent_keys, total="sum(count)"
        )
        if not metrics["total"]:
            return rows.join(lookup, keys, how)
        hot = find_hot_keys(key_counts, keys, metrics["total"])

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(F.broadcast(hot), keys, "left")
            .withColumn("_slice", F.expr(salt_expr))
            .drop("_slices")
        )

    salted_rows = add_salt(
        rows, f"pmod(hash({', '.join(salt_columns)}), nvl(_slices, 1))"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(_slices, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")
