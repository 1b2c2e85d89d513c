import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from hoofprint.llm import decontamination
from hoofprint.llm.decontamination import (
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from hoofprint.llm.spaced_seeds import SpacedSeeds
from hoofprint.llm.words import WordHasher
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def overlap(text: str, item: str) -> bool:
    doc_words, item_words = (
        re.findall(r"\w+", content.lower()) for content in (text, item)
    )
    size = min(13, len(item_words))
    return size > 0 and any(
        sum(a != b for a, b in zip(doc_words[i : i + size], item_words[j : j + size]))
        <= (size >= 7) + (size == 13)
        for i in range(len(doc_words) - size + 1)
        for j in range(len(item_words) - size + 1)
    )


def test_word_hasher_ignores_case_and_punctuation():
    words = WordHasher()(pa.array(["Été, été!", "", "“ÉTÉ”—ab ba 日本"]))
    assert words.word_offsets.tolist() == [0, 2, 2, 7]
    assert (words.ends - words.starts).tolist() == [3, 3, 3, 2, 2, 1, 1]
    assert len(set(words.hashes[:3])) == 1 and len(set(words.hashes)) == 5
    assert len(WordHasher()(pa.array(["", "..."])).hashes) == 0


@pytest.mark.parametrize(
    "rule", [SpacedSeeds(), SpacedSeeds(filter_bits=6), SpacedSeeds(crowd=0)]
)
def test_overlaps_match_brute_force_even_with_saturated_filter_or_all_hot_seeds(
    spark, rule
):
    rng = random.Random(11)
    items = [
        (i, generate_text(i, length))
        for i, length in enumerate([*range(2, 15), 18, 25])
    ]
    items.append((99, "na " * 15))
    rows = []
    for i in range(480):
        words = items[i % len(items)][1].split()[rng.randint(0, 1) :]
        for pos in rng.sample(range(len(words)), rng.randint(0, min(4, len(words)))):
            words[pos] = "swapped"
        rows.append(
            (
                i,
                " ".join(
                    [
                        generate_text(100 + i, i % 4),
                        *words,
                        generate_text(900 + i, i % 3),
                    ]
                ),
            )
        )

    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), make_benchmark_df(spark, items), rule
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in items
        if overlap(text, item)
    }
    assert set(count_values(overlaps_df, "doc_id", "item_id")) == expected
    assert 100 < len(expected) < 400


def test_reports_and_drops_contaminated_edge_case_rows(spark):
    item = generate_text(1, 20).replace(".", "")
    long_text = generate_text(2, 200_000)
    words = item.split()
    reworded = ", ".join([*words[:5], "other", *words[6:]]).upper()
    rows = [(i, f"{generate_text(i, 9)} {item}") for i in range(100, 200)]
    rows += [
        (1, f"😀 {reworded}!"),
        (1, f"😀 {reworded}!"),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
    ]
    rows += [
        (3, ""),
        (4, f"{long_text} {item}"),
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:])),
    ]
    docs = documents(spark, rows)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (8, item),
            (8, item),
            (9, item),
            (10, None),
            (11, ""),
            (None, generate_text(3, 30)),
        ],
    )

    overlaps = count_values(find_benchmark_overlaps(docs, benchmark_df))
    assert overlaps[1, 8, 2, 2 + len(reworded), 19, 1, 20] == 2
    assert (
        overlaps[4, 9, len(long_text) + 1, len(long_text) + 1 + len(item), 20, 0, 20]
        == 1
    )

    clean_ids = Counter([(1,), (None,), (2,), (3,), (5,), (6,)])
    report = count_values(contamination_report(docs, benchmark_df))
    assert (
        report.total() == len(rows)
        and report[1, True, 2, 8, 19] == 2
        and report[None, True, 2, 8, 20] == 1
    )
    assert (
        Counter(row[:1] for row in report.elements() if row[1:] == (False, 0, None, 0))
        == clean_ids
    )

    clean_df = drop_contaminated(docs, benchmark_df)
    assert count_values(clean_df, "doc_id") == clean_ids
    assert_documents_intact(clean_df, docs)


def test_detects_short_benchmark_items(spark):
    twelve_word_item = "How many bones does the hand of a grown human being have"
    items = [
        (1, "Who wrote the novel Moby Dick?"),
        (2, twelve_word_item),
        (3, "Zyzzyva"),
    ]
    texts = [
        "Quiz: who wrote the novel Moby Dick",
        "who wrote the novel Moby Duck",
        twelve_word_item.replace("hand", "foot"),
    ]
    texts += [
        twelve_word_item.replace("hand", "foot").replace("human", "robot"),
        "A zyzzyva is a weevil.",
    ]
    report_df = contamination_report(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    expected = [(0, 1, 6), (1, None, 0), (2, 2, 11), (3, None, 0), (4, 3, 1)]
    assert count_values(report_df, "doc_id", "item_id", "matched_words") == Counter(
        expected
    )


def test_shared_prefix_does_not_cause_candidate_pair_explosion(spark):
    def make_question(name: str) -> str:
        return "which of the following statements is true " + " ".join(
            f"{name}x{pos}" for pos in range(9)
        )

    items = [(i, make_question(f"item{i}")) for i in range(2000)]
    rows = [(i, make_question(f"text{i}")) for i in range(2000)]
    # This document matches its item only on the high-frequency prefix and the words after two substitutions.
    rows.append(
        (
            2000,
            make_question("item7")
            .replace("item7x0", "a")
            .replace("item7x1", "b")
            .partition(" item7x6")[0],
        )
    )
    docs = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    index = decontamination.index_benchmark(benchmark_df, SpacedSeeds())
    assert (
        decontamination.find_candidate_pairs(
            decontamination.extract_candidate_excerpts(docs, index), index
        ).count()
        < 100
    )
    assert [item_id for item_id, item in items if overlap(rows[-1][1], item)] == [7]
    assert count_values(
        contamination_report(docs, benchmark_df).filter("contaminated")
    ) == {(2000, True, 1, 7, 11): 1}


def test_long_template_overlap_is_computed_once_per_document(spark, monkeypatch):
    def item_overlaps_spy(*args, original=decontamination._item_overlaps):
        overlaps_df = original(*args)
        assert overlaps_df.count() == 300
        return overlaps_df

    template = generate_text(5, 15)
    items, rows = (
        [(i, f"{template} {prefix}{i}a {prefix}{i}b {prefix}{i}c") for i in range(300)]
        for prefix in "qd"
    )
    monkeypatch.setattr(decontamination, "_item_overlaps", item_overlaps_spy)
    report_df = contamination_report(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert count_values(report_df, "n_items", "item_id", "matched_words") == {
        (300, 0, 15): 300
    }


def test_empty_benchmark_flags_no_documents(spark):
    report_df = contamination_report(
        documents(spark, [(1, generate_text(1, 50))]), make_benchmark_df(spark, [])
    )
    assert count_values(report_df) == {(1, False, 0, None, 0): 1}


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss a passage"):
        SpacedSeeds(masks=("1111111", "111010111"))
