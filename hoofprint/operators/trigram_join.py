"""Exact trigram Jaccard similarity join, for names that share no blocking key.

It uses prefix and positional filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). With each name's trigrams sorted by ascending frequency, the first two trigrams that similar
names share fall within a short prefix of both. These pairs of rare trigrams are the join keys, and few
dissimilar names share them. A 64-bit signature of each name prunes most false positives in the join condition,
and the remaining candidates are verified exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, literal, aliased_columns
from hoofprint.operators.rows import (
    broadcast_if_small,
    with_pushdown_barrier,
    never_broadcast,
)
from hoofprint.scratch import materialize, materialize_with_metrics

# Names with more trigrams than this would generate too many pairs, so they use single trigrams as join keys.
LONG_NAME_THRESHOLD = 64
# The filters relax the threshold by this much so that floating-point rounding never drops a matching pair.
ROUNDING_TOLERANCE = 1e-9


def _trigrams(name: Expr) -> Expr:
    return f"array_distinct(regexp_extract_all({name}, '(?s)(?=(...)).', 1))"


def _with_sorted_trigrams(names: DataFrame) -> DataFrame:
    """Add each name's trigrams in global frequency order (`grams`), their count (`size`) and bit signature (`summary`)."""
    occurrences = names.selectExpr("*", f"explode({_trigrams('name')}) AS gram")
    frequencies, metrics = materialize_with_metrics(
        materialize,
        occurrences.groupBy("gram").agg(*aliased_columns(uses="count(*)")),
        grams="count(*)",
    )
    sorted_trigrams = "sort_array(collect_list(struct(uses, gram))).gram"
    return (
        occurrences.join(broadcast_if_small(frequencies, metrics["grams"]), "gram")
        .groupBy(*names.columns)
        .agg(
            *aliased_columns(
                grams=sorted_trigrams,
                size="int(count(*))",
                summary="bit_or(shiftleft(1L, hash(gram) & 63))",
            )
        )
    )


def _explode_join_keys(names: DataFrame, threshold: float) -> DataFrame:
    """Return one row per name and join key. `reach` is the maximum overlap if this is the first shared key.

    A key hashes the trigrams at two positions, or a single trigram if the positions are equal. Single-trigram keys
    are needed for names that can match on one shared trigram, and for any name that could match a long name.
    """
    prefix_end = f"size - int(ceil(size * {literal(threshold)}))"
    needs_single_keys = f"size * {literal(threshold)} <= 1 OR size >= {math.floor(LONG_NAME_THRESHOLD * threshold)}"
    max_second_index = (
        f"if(size > {LONG_NAME_THRESHOLD}, first, least({prefix_end} + 1, size - 1))"
    )
    return (
        names.selectExpr("*", f"explode(sequence(0, {prefix_end})) AS first")
        .selectExpr("*", f"explode(sequence(first, {max_second_index})) AS second")
        .filter(f"second > first OR {needs_single_keys}")
        .select(
            "name",
            "size",
            "summary",
            *aliased_columns(
                key="xxhash64(grams[first], grams[second])",
                reach="size - second + int(second > first)",
            ),
        )
    )


def trigram_similarity_join(names: DataFrame, threshold: float) -> DataFrame:
    """Join distinct names flagged `is_left` to the other names where Jaccard similarity is at least `threshold`.

    Returns `name`, `other_name` and `jaccard`. Names shorter than three characters never match.
    """
    relaxed_threshold = threshold - ROUNDING_TOLERANCE
    trigrams_df = materialize(_with_sorted_trigrams(names.select("name", "is_left")))
    left = _explode_join_keys(trigrams_df.filter("is_left"), relaxed_threshold).alias(
        "a"
    )
    right = _explode_join_keys(
        trigrams_df.filter("NOT is_left"), relaxed_threshold
    ).alias("b")
    # Each bit that differs between two signatures implies a trigram that only one of the names has.
    max_overlap = "least(a.reach, b.reach, (a.size + b.size - bit_count(a.summary ^ b.summary)) div 2)"
    required_overlap = (
        f"(a.size + b.size) * {literal(relaxed_threshold / (1 + relaxed_threshold))}"
    )
    candidates = (
        left.join(
            never_broadcast(right),
            F.expr(f"a.key = b.key AND {max_overlap} >= {required_overlap}"),
        )
        .select(
            "a.name", *aliased_columns(other_name="b.name", sizes="a.size + b.size")
        )
        .distinct()
    )
    return (
        with_pushdown_barrier(
            candidates,
            common=f"size(array_intersect({_trigrams('name')}, {_trigrams('other_name')}))",
        )
        .select(
            "name", "other_name", *aliased_columns(jaccard="common / (sizes - common)")
        )
        .filter(f"jaccard >= {literal(threshold)}")
    )
