"""Test the built-in queries against the sample tables and against empty tables."""

import hashlib
import inspect
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hoofprint.llm import queries
from tests.comparison import (
    assert_same_rows,
    run_queries_concurrently,
    run_reference_query,
)
from tests.llm.corpora import documents
from tests.llm.test_alignment import reference_alignment, reference_statistics
from tests.llm.test_byte_bpe import library_encoder
from tests.llm.test_language_models import build_reference_unigram_scorer, tokenise
from tests.llm.test_mixing import cycled, reference_targets
from tests.llm.test_personal_data import plain_identifiers
from tests.llm.test_secret_scan import generate_fake_key, plain_secrets
from tests.llm.test_simhash import reference_groups
from tests.llm.test_whitening import reference_whitening

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(samples, tmp_path_factory):
    """Copy the sample tables to a temporary directory, holding out the labels of odd document IDs."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        if name == "labels":
            table = table.filter(table["doc_id"].to_numpy() % 2 == 0)
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return corpus_dir


@pytest.fixture(scope="module")
def results(spark, folder):
    futures = run_queries_concurrently(
        {name: partial(query, spark, str(folder)) for name, query in QUERIES.items()}
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name", ["texts_without_boilerplate", "nearest_embeddings", "archived_pages"]
)
def test_query_matches_reference(results, folder, name):
    assert_same_rows(results(name), run_reference_query(name, folder))


def test_near_duplicates_match_brute_force(results, texts):
    expected = reference_groups(list(texts.items()))
    actual = Counter(tuple(row.values()) for row in results("near_duplicate_documents"))
    assert actual == Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_language_models_train_on_90_percent_split(results, texts):
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    score = build_reference_unigram_scorer(list(train_texts.values()))
    train_tokens = sum(len(tokenise(text)) for text in train_texts.values())
    actual = results("language_model_scores")
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] not in train_texts,
            train_tokens,
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            score(texts[row["doc_id"]])
        )
    held_out_scores = sorted(row["bits_per_byte"] for row in actual if row["held_out"])
    assert 1 < held_out_scores[len(held_out_scores) // 2] < 3


@pytest.mark.parametrize(
    ("name", "plain"),
    [("personal_data_spans", plain_identifiers), ("secret_spans", plain_secrets)],
)
def test_span_summaries_match_reference_patterns(results, texts, name, plain):
    assert sorted(row["doc_id"] for row in results(name)) == sorted(texts)
    assert any(row["spans"] for row in results(name))
    for row in results(name):
        spans = plain(texts[row["doc_id"]])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["base_sha256"], row["spans"]) == (sha256(serialised), serialised)
        counts = Counter(
            {
                column[2:]: count
                for column, count in row.items()
                if column.startswith("n_")
            }
        )
        assert counts == Counter(kind for kind, _, _ in spans)


def test_span_summaries_list_extended_spans_without_counting_them(spark, tmp_path):
    # The addresses and keys are synthetic test data.
    text = f"bo@example.org; ann [at] example [dot] com; token=abcdef; {generate_fake_key(4)}"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    pii_row, secret_row = (
        QUERIES[name](spark, str(tmp_path)).first()
        for name in ("personal_data_spans", "secret_spans")
    )
    assert (pii_row.n_email, pii_row.base_sha256) == (1, sha256("email:0:14"))
    assert pii_row.spans == "email:0:14,email:16:42"
    assert (secret_row.n_assign, secret_row.base_sha256) == (1, sha256("assign:44:56"))
    assert secret_row.spans == "assign:44:56,entropy_base64:58:98"


def test_quality_predicts_held_out_labels(results, samples):
    predictions = {row["doc_id"]: row for row in results("document_quality")}
    held_out = [
        row
        for row in pq.read_table(samples / "sf0.01" / "labels.parquet").to_pylist()
        if row["doc_id"] % 2
    ]
    num_correct = sum(
        (predictions[row["doc_id"]]["junk_probability"] > 0.5) == (row["quality"] == 0)
        for row in held_out
    )
    assert num_correct >= 0.97 * len(held_out)
    clean_keep_flags = [
        predictions[row["doc_id"]]["keep"]
        for row in held_out
        if row["quality"] and not row["toxic"]
    ]
    assert sum(clean_keep_flags) >= 0.97 * len(clean_keep_flags)


def test_token_checksums_match_reference_tokenizer(results, texts):
    encoded = {doc_id: library_encoder()(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]
    assert sorted(tuple(row.values()) for row in results("token_checksums")) == sorted(
        expected
    )


def test_flags_documents_containing_benchmark_text(results, texts, folder):
    benchmark_items = [
        " ".join(item.split())
        for item in pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    ]
    normalised = {doc_id: " ".join(text.split()) for doc_id, text in texts.items()}
    exact_match_ids = {
        doc_id
        for doc_id, text in normalised.items()
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in results("benchmark_contamination")
        if row["contaminated"]
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )


def test_source_mixture_samples_closest_reachable_size_to_each_target(results, texts):
    actual = results("source_mixture")
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert {row["doc_id"]: row["size"] for row in actual} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for row in actual:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(
        source_sizes, cycled(source_sizes), source_sizes.total()
    )
    assert all(row["target"] == pytest.approx(targets[row["source"]]) for row in actual)
    assert all(row["taken"] <= 3 * row["size"] for row in actual)
    for source, target in targets.items():
        reachable = {round(target) // source_sizes[source] * source_sizes[source]}
        for size in (row["size"] for row in actual if row["source"] == source):
            reachable |= {total + size for total in reachable}
        assert sampled_sizes[source] == min(
            reachable, key=lambda total: (abs(total - round(target)), total)
        )


def test_tokenizer_alignment_matches_reference(results, texts):
    alignments = [reference_alignment(text) for text in texts.values()]
    _, statistics = reference_statistics([links for *_, links in alignments])
    expected = [
        (
            doc_id,
            len(a_ids),
            len(b_ids),
            groups.count("|"),
            *doc_stats,
            groups and sha256(groups),
        )
        for doc_id, (a_ids, b_ids, groups, _), doc_stats in zip(
            texts, alignments, statistics
        )
    ]
    assert sorted(
        tuple(row.values()) for row in results("tokenizer_alignment")
    ) == sorted(expected)


def test_whitening_matches_dense_solver(results, folder):
    table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    vectors = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(int) + 100_000
    )
    coordinates, variance_ratios = reference_whitening(vectors, 8)
    deviations = ((len(vectors) * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    actual = sorted(tuple(row.values()) for row in results("whitened_embeddings"))
    exact_deviations = zip(table["vec_id"].to_pylist(), deviations)
    assert [row[:4] for row in actual] == [
        (vec_id, k, len(vectors), deviation)
        for vec_id, deviation in exact_deviations
        for k in range(1, 9)
    ]
    expected = np.column_stack(
        [
            coordinates.ravel(),
            np.tile(variance_ratios, len(vectors)),
            np.zeros(len(actual)),
        ]
    )
    assert np.array([row[4:7] for row in actual]) == pytest.approx(expected, abs=1e-11)
    assert [row[7:] for row in actual] == [row[3:4] for row in actual]


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(folder / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    all_queries = QUERIES | {"pipeline": corpus_pipeline.run}
    futures = run_queries_concurrently(
        {
            name: partial(query, spark, str(tmp_path))
            for name, query in all_queries.items()
        }
    )
    assert {name: future.result() for name, future in futures.items()} == dict.fromkeys(
        all_queries, []
    )
