import math
import random

import numpy as np
import pytest

from hoofprint.llm.queries import nearest_embeddings
from hoofprint.llm.search import BlockSearch, segment_statistics, top_k
from tests.comparison import collect_tuples
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    queries: dict, candidates: list[tuple], k: int, metric: str
) -> list[tuple]:
    expected = []
    for query_id, query in sorted(queries.items()):
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        if metric == "euclidean":
            scored = sorted(
                (sum((a - b) ** 2 for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in eligible
            )
        else:
            products = [
                (math.sumprod(query, vector), vec_id) for vec_id, vector in eligible
            ]
            scored = sorted(products, key=lambda pair: (-pair[0], pair[1]))
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_across_tiles(spark, metric):
    rng = random.Random(2)
    valid_rows = [
        (vec_id, [float(rng.randint(-2, 2)) for _ in range(19)])
        for vec_id in range(-20, 300)
    ]
    valid_rows += [(vec_id, [2.0] * 19) for vec_id in range(300, 340)]
    valid_rows += [
        valid_rows[25],
        valid_rows[26],
        (400, [0.0] * 19),
        (405, [1.0, 2.0]),
        (406, [3.0, 4.0]),
        (410, []),
        (411, []),
    ]
    invalid_vectors = [
        [1.0] * 18 + [last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (None, [9.0] * 19),
        (500, None),
        *((505 + 5 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    ).selectExpr("*", "1 AS tile")

    actual = top_k(
        df.filter("vec_id % 5 = 0"),
        df,
        7,
        metric,
        query_block_rows=30,
        candidate_block_rows=150,
    )
    queries = {vec_id: vector for vec_id, vector in valid_rows if vec_id % 5 == 0}
    assert collect_tuples(actual) == brute_force_top_k(queries, valid_rows, 7, metric)


def test_quantised_scores_are_exact_or_null_on_overflow(spark, tmp_path):
    rng = random.Random(6)
    entries = [2.0**21, -(2.0**21), 2.0**25, 2.0**30, 1 / 64, -0.01, 0.3, 0.0]
    rows = [(vec_id, rng.choices(entries, k=3)) for vec_id in range(4, 200)]
    rows += [(0, [2.0**21, 1 / 64]), (1, [2.0**21, 0.0]), (2, [2.0**21, 1 / 64])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    quantised = [
        (vec_id, [math.floor(64 * entry) for entry in vector])
        for vec_id, vector in rows
    ]
    exact = brute_force_top_k(
        {vec_id: vector for vec_id, vector in quantised if vec_id % 20 == 0},
        quantised,
        20,
        "inner_product",
    )
    assert exact[:2] == [(0, 1, 2, 2**54 + 1), (0, 2, 1, 2**54)]
    expected = [
        (*keys, score if abs(score) < 2**63 else None) for *keys, score in exact
    ]
    assert collect_tuples(nearest_embeddings(spark, str(tmp_path))) == expected != exact


def test_distance_lower_bounds_tighten_with_more_segments():
    x, y = np.random.default_rng(3).normal(size=(2, 500, 64))
    bounds = [
        ((segment_statistics(x, n) - segment_statistics(y, n)) ** 2).sum(axis=1)
        for n in (1, 4, 16)
    ]
    assert (np.diff([*bounds, ((x - y) ** 2).sum(axis=1)], axis=0) >= -1e-9).all()


def test_search_prunes_most_pairs_for_smooth_vectors():
    walks = (
        np.random.default_rng(4)
        .integers(-3, 4, size=(20_000, 64))
        .cumsum(axis=1)
        .astype(float)
    )
    search = BlockSearch(np.arange(50), walks[:50], 5, "euclidean")
    search.offer(np.arange(len(walks)), walks)
    assert search.pairs_surviving < 0.05 * 50 * len(walks)
    for query_id in range(50):
        nearest = np.argsort(
            ((walks - walks[query_id]) ** 2).sum(axis=1), kind="stable"
        )[1:6]
        assert search.ids[query_id].tolist() == nearest.tolist()
