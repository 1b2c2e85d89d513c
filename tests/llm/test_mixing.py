import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hoofprint.llm.knapsack import fit_budget
from hoofprint.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    mixture_report,
)
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.scans import find_nodes_with_column, find_plan_nodes, session_without_aqe

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4
)


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int = 3
) -> dict:
    """Allocate the budget by weight, capping sources at their repeat limit and redistributing the remainder."""
    targets = {}
    while remaining := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        per_weight = (Fraction(budget) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        over_cap = [
            source
            for source in remaining
            if per_weight * weights[source] > max_repeats * sizes[source]
        ]
        targets |= {
            source: min(per_weight * weights[source], max_repeats * sizes[source])
            for source in over_cap or remaining
        }
    return {source: float(targets.get(source, 0)) for source in sizes}


def cycled(sources) -> dict:
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )


def histogram_to_arrays(histogram: dict) -> list[np.ndarray]:
    return [np.array(list(values)) for values in (histogram, histogram.values())]


@given(HISTOGRAMS, st.floats(0, 1))
def test_fit_budget_finds_closest_achievable_total(histogram, budget_share):
    lengths, counts = histogram_to_arrays(histogram)
    budget = int(budget_share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    achievable_totals = {
        lengths @ choice
        for choice in itertools.product(*(range(count + 1) for count in counts))
    }
    assert lengths @ selected_counts == min(
        achievable_totals, key=lambda total: (abs(total - budget), total)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


@given(HISTOGRAMS, st.floats(0, 1), st.integers(0, 50))
def test_fit_budget_error_is_at_most_half_max_length_for_any_reserve(
    histogram, budget_share, reserve
):
    lengths, counts = histogram_to_arrays(histogram)
    budget = int(budget_share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, reserve)
    assert abs(lengths @ selected_counts - budget) <= lengths.max() / 2
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.random.default_rng(1).permutation(np.arange(17, 40_000))
    counts = 10**13 // lengths**2 + 1
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget > 10**13
    assert np.abs(selected_counts / counts - 1 / 3).max() < 0.01


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["Zeta", "alpha", "émigré", "￿", "😀", "", None]
    rows = [
        (i, generate_text(i, rng.randint(1, 90)), rng.choice(sources))
        for i in range(1500)
    ]
    rows += [(2000 + i, "the same five words again", "hot") for i in range(800)]
    rows += [
        rows[0],
        rows[0],
        (None, "a\tb\x0bc\xa0d", "hot"),
        (3000, None, "blank"),
        (3001, " \n", "blank"),
    ]
    rows += [
        (3002, generate_text(1, 7), "small"),
        (3003, generate_text(2, 100_000), "hot"),
        (3004, "", "alpha"),
    ]
    docs = documents(spark, rows)
    report_df = mixture_report(docs, assign_cyclic_weights(docs, [5, 2, 1]))
    actual = report_df.collect()

    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        expected_sizes
    )
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in actual:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    targets = reference_targets(sizes, cycled(sizes), sizes.total())
    assert (
        1
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes)
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(targets[source])
        assert all(row.taken == row.size * row.copies for row in source_rows)
        assert max(row.copies for row in source_rows) <= 3
        # Only the source with the very large document needs repeat counts that differ by more than one.
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            > 1
        ) == (source == "hot")

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "17")
    repartitioned_df = documents(other_session, rows[::-1]).repartition(5)
    assert count_values(
        mixture_report(
            repartitioned_df, assign_cyclic_weights(repartitioned_df, [5, 2, 1])
        )
    ) == Counter(map(tuple, actual))


def test_mix_sources_repeats_whole_documents_as_reported(spark):
    rows = [(i, generate_text(i, 1 + i % 9), "abcd"[i % 4]) for i in range(200)]
    docs = documents(spark, [*rows, rows[0], (None, None, "a")])
    weight_rows = [
        ("a", 2.0),
        ("a", 3.0),
        ("b", 1.0),
        ("c", float("nan")),
        ("c", -1.0),
        ("d", None),
        ("gone", 9.0),
    ]
    weights_df = with_conflicting_columns(
        spark.createDataFrame(weight_rows, "source string, weight double")
    )
    config = MixtureConfig(budget_share=0.5, max_repeats=2, size="n_chars")

    report = mixture_report(docs, weights_df, config).collect()
    total_size = sum(row.size for row in report)
    shares = {row.source: row.target / total_size for row in report}
    assert shares == pytest.approx({"a": 5 / 12, "b": 1 / 12, "c": 0, "d": 0})
    mixed_df = mix_sources(docs, weights_df, config)
    assert count_values(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in report for _ in range(row.copies)
    )
    assert_documents_intact(mixed_df, docs)
    assert count_values(
        mix_sources(docs, weights_df, MixtureConfig(0.5, 2, seed=1, size="n_chars")),
        "doc_id",
    ) != count_values(mixed_df, "doc_id")


def test_budget_above_all_caps_uses_max_repeats_for_every_document(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    report_df = mixture_report(
        docs, assign_cyclic_weights(docs, [1]), MixtureConfig(budget_share=10)
    )
    assert count_values(report_df, "doc_id", "target", "taken") == {
        (1, 6.0, 6): 1,
        (2, 3.0, 3): 1,
    }


def test_mix_sources_does_not_shuffle_or_sort_text(spark):
    rows = [(i, generate_text(i, 1 + i % 5), "ab"[i % 2]) for i in range(100)]
    docs = documents(session_without_aqe(spark), rows)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, [2, 1]))
    assert not find_nodes_with_column(
        mixed_df, "Exchange", "document"
    ) and not find_plan_nodes(mixed_df, "Sort")
    assert sum(len(row.text.split()) for row in mixed_df.collect()) == 300


@pytest.mark.parametrize("broadcast_bytes", [300, 1 << 20])
def test_selects_lowest_hashes_when_cutoff_splits_duplicate_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hoofprint.llm.mixing.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("hoofprint.operators.rows.WINDOW_ROWS", 100)
    rows = [(i, generate_text(i, 1 + i % 6), "ab"[i // 60]) for i in range(120)]
    docs = documents(
        spark,
        rows + [(None, "all the same", "a")] * 900 + [(7, "a few more", None)] * 8,
    )
    weights_df = spark.createDataFrame(
        [("a", 90.0), ("b", 9.0), (None, 1.0)], "source string, weight double"
    )
    config = MixtureConfig(budget_share=1500 / 3144)

    report = mixture_report(docs, weights_df, config).collect()
    sampling_hashes = dict(
        docs.selectExpr(
            "struct(doc_id, source)", "xxhash64(0L, doc_id, text)"
        ).collect()
    )
    sampled_sizes = Counter()
    copies_by_stratum = defaultdict(list)
    for row in sorted(
        report, key=lambda row: (sampling_hashes[row.doc_id, row.source], -row.copies)
    ):
        sampled_sizes[row.source] += row.taken
        copies_by_stratum[row.source, row.size].append(row.copies)
    assert (len(report), sampled_sizes) == (1028, {"a": 1350, "b": 135, None: 15})
    assert all(
        copies == sorted(copies, reverse=True) for copies in copies_by_stratum.values()
    )
    assert {row.copies for row in report if row.doc_id is None} == {0, 1}

    mixed_df = mix_sources(docs, weights_df, config)
    assert count_values(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in report for _ in range(row.copies)
    )
    assert_documents_intact(mixed_df, docs)
