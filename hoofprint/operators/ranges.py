"""Range predicates that let Parquet scans skip files that cannot contain any of the requested values."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import literal

# Maximum number of ranges per filter, which also limits the rows collected to the driver.
NUM_RANGES = 64


def build_range_filter(values: DataFrame, column: str) -> tuple[Column, int]:
    """Return a predicate on `column` that covers every row of `values`, along with the row count.

    Sparse integers and dates get a tight range per non-empty bucket, so an outlier does not force one wide range.
    """
    min_value, max_value, non_null_count, distinct_count, row_count = values.selectExpr(
        f"min({column})",
        f"max({column})",
        f"count({column})",
        f"approx_count_distinct({column})",
        "count(*)",
    ).collect()[0]
    predicate = F.col(column).between(min_value, max_value)
    if isinstance(min_value, int | date):
        is_date = isinstance(min_value, date)
        numeric_expr, span = (
            (f"unix_date({column})", (max_value - min_value).days)
            if is_date
            else (column, max_value - min_value)
        )
        if span > 2 * distinct_count:
            buckets = values.groupBy(
                F.expr(f"{numeric_expr} div {span // (NUM_RANGES - 1) + 1}")
            )
            bounds = sorted(buckets.agg(F.min(column), F.max(column)).collect())
            range_predicates = (
                f"({column} >= {literal(low)} AND {column} <= {literal(high)})"
                for _, low, high in bounds
            )
            predicate = F.expr(" OR ".join(range_predicates))
    return (
        predicate | F.col(column).isNull() if row_count > non_null_count else predicate
    ), row_count
