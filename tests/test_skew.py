import pytest
from pyspark.sql import functions as F

from hoofprint.operators.skew import MAX_HOT_KEYS, find_hot_keys, salted_join
from tests.comparison import collect_tuples


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(1500).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")],
        "key bigint, value string",
    )
    assert collect_tuples(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    ) == collect_tuples(skewed_df.join(lookup_df, "key", how))


def test_only_keys_above_frequency_threshold_are_hot(spark):
    total_rows = 1000 * MAX_HOT_KEYS
    counts_df = spark.createDataFrame(
        [("third", total_rows // 3), ("over", 1001), ("at", 1000)],
        "key string, count bigint",
    )
    assert collect_tuples(find_hot_keys(counts_df, ["key"], total_rows)) == [
        ("over", 2),
        ("third", MAX_HOT_KEYS // 3 + 1),
    ]
    assert find_hot_keys(counts_df.filter(F.lit(False)), ["key"], None).isEmpty()
