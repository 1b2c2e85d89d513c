"""Queries that run each operator with its production settings over a full table in a data directory."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoofprint.functions.sql import Expr, literal, literals, aliased_columns
from hoofprint.llm import byte_bpe, personal_data, secret_scan
from hoofprint.llm.alignment import align, with_link_statistics
from hoofprint.llm.batches import (
    SMALL_BATCH_CONF,
    lists_of,
    map_column,
    lengths_to_offsets,
)
from hoofprint.llm.boilerplate import boilerplate_report
from hoofprint.llm.context_trees import compute_code_lengths, train_context_trees
from hoofprint.llm.decontamination import contamination_report
from hoofprint.llm.documents import read_table
from hoofprint.llm.mixing import assign_cyclic_weights, mixture_report
from hoofprint.llm.quality import DEFECT_CONDITIONS, quality_report
from hoofprint.llm.search import top_k
from hoofprint.llm.simhash import near_duplicate_groups
from hoofprint.llm.text_classifier import train_classifier
from hoofprint.llm.tokenizer_files import TokenizerFile
from hoofprint.llm.unigrams import single_spaced, train_unigrams
from hoofprint.llm.vocabulary import Vocabulary
from hoofprint.llm.warc_reader import catalogue
from hoofprint.llm.warc_writer import ArchiveLayout, write_archives
from hoofprint.llm.whitening import (
    as_matrix,
    filter_finite_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from hoofprint.scratch import materialize, new_scratch_path
from hoofprint.session import defaults

_WIDE_DECIMAL = "decimal(38, 0)"


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    return boilerplate_report(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is a multiple of 20.

    Vectors are quantised in steps of 1/64 and scores are exact. A score that overflows 64 bits is null but keeps
    its rank.
    """
    quantised = "transform(embedding, x -> if(abs(x) < 1e15, floor(64 * double(x)), 64 * double(x)))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantised} AS embedding"
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20, whole=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in 16 KiB segments, then read back each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        ArchiveLayout(segment_bytes=1 << 14),
    )
    return catalogue(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of three.
    """
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log10 probability of each document's words under a context-tree model and a unigram baseline.

    Both models train on 90% of the ids. Documents with a null id are in neither the training nor the held-out set.
    """
    held_out = "crc32(string(doc_id)) % 10 = 0"
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(f"NOT {held_out}")
    unigrams = train_unigrams(train_docs)
    return compute_code_lengths(
        docs, train_context_trees(train_docs, normalise=single_spaced), unigrams
    ).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{unigrams.total}L AS train_tokens",
        "unigram_log10 AS base_score",
        "log10_probability AS score",
        "n_bytes",
        "bits_per_byte",
    )


def _summarise_spans(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a checksum of the plain spans, plus all spans formatted as `kind:start:end`."""

    def format_spans(spans: Expr) -> Expr:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    plain_spans = "filter(spans, span -> span.plain)"
    counts = (
        f"bigint(size(filter({plain_spans}, span -> span.kind = {literal(kind)}))) AS n_{kind}"
        for kind in kinds
    )
    checksum = f"sha2({format_spans(plain_spans)}, 256) AS base_sha256"
    return found.selectExpr(
        "doc_id", *counts, checksum, f"{format_spans('spans')} AS spans"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of plain and obfuscated PII in each document."""
    pii_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _summarise_spans(pii_spans, personal_data.PII_KINDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_report(
        docs,
        train_classifier(
            docs, read_table(spark, data_dir, "labels"), DEFECT_CONDITIONS
        ),
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    # Serialising the ids as JSON avoids allocating one JVM string per id.
    serialised_ids = "replace(btrim(to_json(token_ids), '[]'), ',', ' ')"
    with defaults(spark, SMALL_BATCH_CONF):
        encoded = byte_bpe.encode(
            read_table(spark, data_dir, "documents"), vocabulary
        ).selectExpr(
            "*",
            "bigint(size(token_ids)) AS n_tokens",
            f"sha2({serialised_ids}, 256) AS ids_sha256",
        )
        decoded = byte_bpe.decode(encoded, vocabulary).selectExpr(
            "*", "sha2(decoded, 256) AS decoded_sha256"
        )
        return materialize(decoded.drop("decoded"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of known secret formats and high-entropy strings in each document."""
    return _summarise_spans(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.PLAIN_KINDS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match 11 of 13 consecutive words of a benchmark item, or quote a shorter item."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a corpus-sized mixture. Source weights cycle through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixture_report(docs, assign_cyclic_weights(docs, [5, 2, 1]))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens and report link frequency statistics."""
    tokenizers = map(TokenizerFile.load, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    summary = aliased_columns(
        n_a="bigint(size(a_ids))",
        n_b="bigint(size(b_ids))",
        groups_sha256="if(groups = '', '', sha2(groups, 256))",
    )
    with defaults(spark, SMALL_BATCH_CONF):
        aligned = align(read_table(spark, data_dir, "documents"), *tokenizers)
        scored = with_link_statistics(
            aligned.select("doc_id", *summary, "n_groups", "pairs", "occurrences")
        )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _quantise(vectors: pa.ListArray) -> list[pa.ListArray]:
    entries = np.floor(1024 * vectors.flatten().to_numpy().astype(float)) + 100_000
    return [lists_of(entries, lengths_to_offsets(vectors.value_lengths().to_numpy()))]


def _with_deviation(vectors: DataFrame, count: int) -> DataFrame:
    """Add `wide_deviation`, |count * x - s|^2, where x is an integer-valued `embedding` and s is the sum over all rows.

    With s = count * q + r, this equals count^2 * |x - q|^2 - 2 * count * (x - q).r + |r|^2. The two per-row dot
    products fit in 64 bits for much larger inputs than the full result does. If either overflows, the result is null.
    """
    entries = vectors.selectExpr("posexplode(embedding) AS (place, x)")
    totals = entries.groupBy("place").agg(
        *aliased_columns(total="try_sum(try_cast(x AS bigint))", largest="max(abs(x))")
    )
    totals = sorted(totals.collect())
    if any(row.largest >= min(2**53, 2**62 / count) for row in totals):
        return vectors.selectExpr(
            "*", f"CAST(NULL AS {_WIDE_DECIMAL}) AS wide_deviation"
        )
    return _compute_deviations(vectors, count, [row.total for row in totals])


def _compute_deviations(
    vectors: DataFrame, count: int, sums: Sequence[int]
) -> DataFrame:
    quotients, remainders = np.divmod(np.array(sums, np.int64), count)

    def compute_dot_products(embeddings: pa.ListArray) -> list[pa.Array]:
        diffs = as_matrix(embeddings, len(sums)).astype(np.int64) - quotients
        abs_diffs = np.abs(diffs.astype(float))
        overflows = np.maximum(
            (abs_diffs**2).sum(axis=1), abs_diffs @ remainders
        ) >= 2**63 * (1 - 1e-9)
        return [
            embeddings,
            *(
                pa.array(values, mask=overflows)
                for values in ((diffs**2).sum(axis=1), diffs @ remainders)
            ),
        ]

    squared_term, cross_term = (
        f"CAST({name} AS {_WIDE_DECIMAL})" for name in ("squared", "crossed")
    )
    constant_term = sum(remainder**2 for remainder in remainders.tolist())
    deviation = f"try_add(try_multiply({squared_term}, {count**2}BD), {constant_term}BD - {cross_term} * {2 * count}BD)"
    products = map_column(
        vectors,
        "embedding",
        compute_dot_products,
        "embedding array<double>, squared bigint, crossed bigint",
    )
    return products.selectExpr(*vectors.columns, f"{deviation} AS wide_deviation")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's whitened coordinates on the top eight components, one row per component.

    Entries are first quantised in steps of 1/1024 and shifted by a large offset. `deviation` is exactly n^2 times
    the squared distance from the mean. Beyond a few million rows it overflows 64 bits and is null; the value is then
    available only in `wide_deviation`, which holds up to 38 digits.
    """
    finite_vectors = filter_finite_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    vectors = materialize(
        map_column(finite_vectors, "embedding", _quantise, "embedding array<double>")
    )
    whitening = fit_whitening(vectors, components=8)
    count = whitening.moments.count
    valid_vectors = filter_finite_vectors(vectors, len(whitening.moments.mean))
    whitened = materialize(whiten(_with_deviation(valid_vectors, count), whitening))
    return whitened.selectExpr(
        "*", "posexplode(embedding) AS (place, whitened)"
    ).select(
        "vec_id",
        *aliased_columns(
            component="place + 1",
            n=f"{count}L",
            deviation="try_cast(wide_deviation AS bigint)",
        ),
        "whitened",
        *aliased_columns(
            explained=f"double(array({literals(whitening.explained.tolist())})[place])"
        ),
        *aliased_columns(identity_error=literal(identity_error(whitened))),
        "wide_deviation",
    )
