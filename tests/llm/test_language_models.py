import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from hoofprint.llm.context_trees import compute_code_lengths, train_context_trees
from hoofprint.llm.queries import language_model_scores
from hoofprint.llm.unigrams import train_unigrams
from tests.llm.corpora import documents, generate_text

CONTEXT_DEPTH = 3


def extract_bit_decisions(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, context, bit) for each bit, with the most recent context byte first."""
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    bits_with_context = [
        (f"{padded[i]:08b}", padded[i - depth : i][::-1])
        for i in range(depth, len(padded))
    ]
    return [
        (bits[:pos], context, int(bits[pos]))
        for bits, context in bits_with_context
        for pos in range(8)
    ]


def reference_log_weighted_probability(counts: Counter, depth: int = 0) -> float:
    """Recursively compute the context tree weighting (CTW) log probability from (context, bit) counts."""
    zeros, ones = (
        sum(count for (_, bit), count in counts.items() if bit == value)
        for value in (0, 1)
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if all(len(context) == depth for context, _ in counts):
        return log_kt
    children = defaultdict(Counter)
    for (context, bit), count in counts.items():
        children[context[depth]][context, bit] = count
    log_split = sum(
        reference_log_weighted_probability(child, depth + 1)
        for child in children.values()
    )
    return max(log_kt, log_split) + math.log(
        (1 + math.exp(-abs(log_kt - log_split))) / 2
    )


def build_reference_code_length_scorer(
    train_texts: list[str | None], depth: int = CONTEXT_DEPTH
):
    trees = defaultdict(Counter)
    for prefix, context, bit in (
        decision
        for text in train_texts
        for decision in extract_bit_decisions(text, depth)
    ):
        trees[prefix][context, bit] += 1
    base_log_probs = {
        prefix: reference_log_weighted_probability(tree)
        for prefix, tree in trees.items()
    }

    @cache
    def compute_bit_cost(prefix: str, context: bytes, bit: int) -> float:
        return (
            base_log_probs.get(prefix, 0)
            - reference_log_weighted_probability(
                trees[prefix] + Counter([(context, bit)])
            )
        ) / math.log(2)

    return lambda text: sum(
        compute_bit_cost(*decision) for decision in extract_bit_decisions(text, depth)
    )


def tokenise(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def build_reference_unigram_scorer(train_texts: list[str | None]):
    counts = Counter(token for text in train_texts for token in tokenise(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text: str | None) -> tuple[int, int, float]:
        freqs = [counts[token] for token in tokenise(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in freqs),
        )

    return score


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    return [
        "abracadabra " * 20,
        "the cat sat on the mat",
        "Abra  É\tcad",
        "a",
        "a",
        "",
        None,
        "x" * 50,
    ]


@pytest.fixture(scope="module")
def models(spark, training):
    docs = documents(spark, [(1, text) for text in training])
    return train_context_trees(docs, CONTEXT_DEPTH), train_unigrams(docs)


@pytest.mark.parametrize("common_keys", [1 << 19, 12])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, training, models, common_keys
):
    texts = [*training, " the abracadabra 語 sat\n", "\0\0", "cadabra cab " * 9000]
    rows = [*enumerate(texts), (None, "a cat"), (0, texts[0])]
    actual = compute_code_lengths(
        documents(spark, rows), *models, common_keys=common_keys
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )

    code_length = build_reference_code_length_scorer(training)
    unigram_score = build_reference_unigram_scorer(training)
    for row in actual:
        text = dict(rows)[row.doc_id]
        bits = code_length(text)
        n_bytes = len((text or "").encode()) + 1
        assert (row.n_bytes, row.bits, row.bits_per_byte) == pytest.approx(
            (n_bytes, bits, bits / n_bytes), rel=1e-8
        )
        assert row.log10_probability == pytest.approx(-bits * math.log10(2))
        assert (row.n_tokens, row.n_known, row.unigram_log10) == pytest.approx(
            unigram_score(text), rel=1e-10
        )


def test_query_matches_depth_four_reference_on_normalised_text(
    spark, training, tmp_path
):
    texts = [*training, " The  ABRACADABRA\n語 sat", "a cab sat"] * 2
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    normalised = [b" ".join(tokenise(text)[:-1]).decode() for text in texts]
    code_length = build_reference_code_length_scorer(
        [text for i, text in enumerate(normalised) if zlib.crc32(b"%d" % i) % 10],
        depth=4,
    )
    actual = sorted(language_model_scores(spark, str(tmp_path)).collect())
    assert any(row.held_out for row in actual)
    assert [row.score for row in actual] == pytest.approx(
        [-code_length(text) * math.log10(2) for text in normalised]
    )


def test_held_out_text_has_far_fewer_bits_per_byte_than_reversed_text(spark):
    trees = train_context_trees(
        documents(spark, [(seed, generate_text(seed, 500)) for seed in range(30)]),
        depth=2,
    )
    held_out = generate_text(99, 500)
    actual = (
        compute_code_lengths(
            documents(spark, [(1, held_out), (2, held_out[::-1])]), trees
        )
        .orderBy("doc_id")
        .collect()
    )
    assert actual[0].bits_per_byte < 3 < 6 < actual[1].bits_per_byte
