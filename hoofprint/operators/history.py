"""Point-in-time aggregates for a horse or person, using only data from before each race date.

Rows are pre-aggregated per key and day before any window function is applied. Each window partition then
holds at most one row per calendar day, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoofprint.functions.sql import Expr, aliased_columns


def prior_days_window(keys: Sequence[str], days: int | None = None) -> Expr:
    """Build the OVER clause for a key's rows before `race_date`, optionally limited to a lookback of `days` days."""
    start = "UNBOUNDED" if days is None else days
    frame = f"RANGE BETWEEN {start} PRECEDING AND 1 PRECEDING"
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY unix_date(race_date) {frame})"
    )


def total_before(value: Expr, keys: Sequence[str], days: int | None = None) -> Expr:
    return f"coalesce(sum({value}) {prior_days_window(keys, days)}, 0)"


def aggregate_per_day(
    rows: DataFrame, keys: Sequence[str], **aggregates: Expr
) -> DataFrame:
    """Aggregate to one row per non-null key and `race_date`."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return (
        rows.filter(keys_not_null)
        .groupBy(*keys, "race_date")
        .agg(*aliased_columns(**aggregates))
    )


def totals_before(
    rows: DataFrame, keys: Sequence[str], days: int | None = None, **aggregates: Expr
) -> DataFrame:
    """Return one row per non-null key and `race_date`, with each additive aggregate summed over the prior days."""
    totals = {name: total_before(name, keys, days) for name in aggregates}
    return aggregate_per_day(rows, keys, **aggregates).select(
        *keys, "race_date", *aliased_columns(**totals)
    )
