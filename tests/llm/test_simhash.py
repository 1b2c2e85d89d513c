import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from hoofprint.llm.components import connected_components
from hoofprint.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    near_duplicate_groups,
    compute_pivot_distances,
)
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: set[int], max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_connected_components(
        find_near_duplicate_pairs({value for _, value in fingerprints}, 3)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(roots.get(value, value), doc_id)
    return Counter(
        (doc_id, value, min_doc_ids.get(roots.get(value, value)))
        for doc_id, value in fingerprints
    )


@given(st.text("abAÉé \t\n\x0b\x0c\r\x1c\x85\xa0"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_pivot_distances_bound_hamming_distance_and_prune_random_pairs():
    left, right = np.random.default_rng(6).integers(-(2**63), 2**63, size=(2, 20_000))
    bounds = np.abs(
        compute_pivot_distances(left, 32) - compute_pivot_distances(right, 32)
    ).max(axis=1)
    assert (bounds <= np.bitwise_count((left ^ right).view(np.uint64))).all()
    assert (bounds > 3).all()


@pytest.mark.parametrize(
    "rule", [SimHash(cell_rows=100), SimHash(max_distance=5, pivots=4)]
)
def test_grouping_matches_brute_force_with_skewed_cells(spark, rule):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(63), 19) + [63]
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 7)))
        for _ in range(700)
    }
    for base in (rng.getrandbits(64) for _ in range(200)):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints |= {
            to_signed_int64(base),
            to_signed_int64(base ^ sum(1 << bit for bit in flipped_bits)),
        }
    actual = group_fingerprints(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        rule,
    )
    assert dict(actual.collect()) == reference_connected_components(
        find_near_duplicate_pairs(fingerprints, rule.max_distance)
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(800, 1200) if leaf != 1000),
        (5000, 5001),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "node bigint, other bigint")
    )
    assert dict(actual.collect()) == reference_connected_components(edges)


def test_groups_and_deduplicates_edge_case_rows(spark):
    article = generate_text(1, 900)
    long_text = generate_text(2, 40_000)
    rows = [(doc_id, article) for doc_id in range(100, 200)]
    rows += [
        (50, article.encode().upper().decode()),
        (40, article + " more"),
        (None, article),
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (4, "two words"),
        (4, generate_text(3, 30)),
    ]
    rows += [
        (None, "only null ids"),
        (None, "only null ids"),
        (5, long_text),
        (6, "a " + long_text),
    ]
    docs = documents(spark, rows)
    expected = reference_groups(rows)
    assert count_values(near_duplicate_groups(docs)) == expected
    assert {
        component for doc_id, _, component in expected if doc_id in (6, 50, 199)
    } == {5, 40}

    deduplicated_df = drop_near_duplicates(docs)
    assert count_values(deduplicated_df, "doc_id") == Counter(
        [(1,), (4,), (4,), (5,), (40,), (None,)]
    )
    assert_documents_intact(deduplicated_df, docs)
