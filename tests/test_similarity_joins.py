"""Test the Jaro-Winkler and trigram similarity joins against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoofprint.operators import fuzzy_join
from hoofprint.operators.fuzzy_join import (
    find_first_matches,
    find_first_similar,
    jaro_winkler,
    find_similar_names,
)
from hoofprint.operators.trigram_join import trigram_similarity_join
from tests.builders import make_df
from tests.comparison import collect_tuples
from tests.names import random_names, reference_jaro_winkler


def test_jaro_winkler_matches_published_examples():
    scores = jaro_winkler(
        ["martha", "dwayne", "dixon"],
        ["marhta", "duane", "dicksonx"],
        np.arange(3),
        np.arange(3),
    )
    assert scores == pytest.approx([0.9611, 0.84, 0.8133], abs=1e-4)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abA é𝄞", min_size=1, max_size=14), min_size=1, max_size=8),
    st.sampled_from([0, 0.77, 0.9]),
)
def test_vectorised_scores_match_reference_unless_pruned_below_cutoff(names, cutoff):
    left_indices, right_indices = np.indices((len(names), len(names))).reshape(2, -1)
    for i, j, score in zip(
        left_indices,
        right_indices,
        jaro_winkler(names, names, left_indices, right_indices, cutoff),
    ):
        expected = reference_jaro_winkler(names[i], names[j])
        assert score == expected or (score == 0 and expected < cutoff)


@pytest.mark.parametrize("names_per_tile", [7, 256])
def test_tiling_skewed_block_does_not_drop_or_duplicate_pairs(spark, names_per_tile):
    blocks = ["hot"] * 6 + ["small", None]
    left_rows = [
        *zip(
            itertools.cycle([*blocks, "left only"]),
            [*random_names(150, "abcé", 7, 1), "", None],
        )
    ]
    right_rows = [
        *zip(
            itertools.cycle(blocks),
            [*random_names(150, "abcé", 7, 2), "", None, "a" * 500],
            itertools.count(),
        )
    ]
    first_ids = {
        (block, name): right_id for block, name, right_id in reversed(right_rows)
    }
    expected = {
        (block, name, right_name, right_id, score)
        for block, name in left_rows
        for (right_block, right_name), right_id in first_ids.items()
        if block
        and block == right_block
        and name
        and right_name
        and (score := reference_jaro_winkler(name, right_name)) >= 0.77
    }
    input_dfs = make_df(spark, "block string, name string", left_rows), make_df(
        spark, "block string, name string, id bigint", right_rows
    )
    assert collect_tuples(
        find_similar_names(*input_dfs, ["block"], 0.77, names_per_tile)
    ) == sorted(expected)
    expected_first_matches = {
        (block, name): right_id
        for block, name, _, right_id, _ in sorted(expected, key=lambda pair: -pair[3])
    }
    first_matches_df = find_first_similar(
        *input_dfs, ["block"], 0.77, (names_per_tile, names_per_tile)
    )
    assert collect_tuples(first_matches_df) == sorted(
        (*key, right_id) for key, right_id in expected_first_matches.items()
    )


def test_first_match_search_short_circuits_on_large_input():
    words = "amber bold copper dancing eager frosty golden hidden iron jolly kind lucky misty noble".split()
    names = random.Random(5).sample(
        [" ".join(parts) for parts in itertools.permutations(words, 4)], 10_000
    )
    match_indices, num_comparisons = find_first_matches(
        names[::-1], names, np.zeros(10_000, int), np.full(10_000, 10_000), 0.77
    )
    assert num_comparisons < 0.03 * 10_000**2
    for name, match_idx in list(zip(names[::-1], match_indices))[::200]:
        assert match_idx == next(
            idx
            for idx, candidate in enumerate(names)
            if reference_jaro_winkler(name, candidate) >= 0.77
        )


def test_matched_names_are_excluded_from_later_tiles(spark, monkeypatch):
    def tiles_spy(*args, original_tiles=fuzzy_join._tiles):
        tiles_df = original_tiles(*args)
        pair_counts.append(
            tiles_df.selectExpr("nvl(sum(size(names) * size(others)), 0)").first()[0]
        )
        return tiles_df

    names = list(dict.fromkeys(random_names(3000, "abcde", 8, 6)))
    pair_counts = []
    left_names = [*names, "slow pony", "xyz"]
    right_names = [*names, "slow pony"]
    left_df = make_df(
        spark, "block int, name string", [(1, name) for name in left_names]
    )
    right_df = make_df(
        spark,
        "block int, id bigint, name string",
        [(1, *id_and_name) for id_and_name in enumerate(right_names)][::-1],
    )
    monkeypatch.setattr(fuzzy_join, "_tiles", tiles_spy)
    matches = collect_tuples(
        find_first_similar(left_df, right_df, ["block"], 0.77, (500, 64)),
        "name",
        "other_id",
    )

    def find_first_match_index(name: str) -> int | None:
        return next(
            (
                idx
                for idx, candidate in enumerate(right_names)
                if reference_jaro_winkler(name, candidate) >= 0.77
            ),
            None,
        )

    assert dict(matches) | {"xyz": None} == {
        name: find_first_match_index(name) for name in left_names
    }
    assert len(matches) == len(right_names) and ("slow pony", len(names)) in matches
    assert len(pair_counts) == 3 and sum(pair_counts) < 0.1 * len(left_names) * len(
        right_names
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.9])
def test_trigram_join_matches_brute_force_jaccard(spark, threshold):
    long_text = "".join(random.Random(3).choices("abcdefghijklmnop", k=130))
    names = sorted(
        {
            *random_names(260, "a𝄞é", 9, 4),
            *(long_text[:length] for length in range(20, 130, 7)),
        }
    )
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    expected = [
        (a, b, jaccard)
        for a, b in itertools.product(names[::2], names[1::2])
        if trigrams[a]
        and (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= threshold
    ]
    names_df = make_df(
        spark,
        "name string, is_left boolean",
        [*zip(names, itertools.cycle([True, False])), (None, True)],
    )
    assert expected
    assert collect_tuples(trigram_similarity_join(names_df, threshold)) == expected
