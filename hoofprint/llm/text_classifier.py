"""Logistic regression that predicts document faults from text statistics (`shape`) and keywords (`cues`)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, columns, aliased_columns, struct
from hoofprint.llm.batches import (
    lists_of,
    map_column,
    offsets_to_parent_indices,
    run_starts,
)
from hoofprint.llm.documents import text
from hoofprint.llm.words import (
    CAPITAL,
    DIGIT,
    LINE_END,
    SPACE,
    STOP,
    SYMBOL,
    WordHasher,
    Words,
)
from hoofprint.operators.rows import broadcast_if_small, first_per_key
from hoofprint.operators.skew import salted_join
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import run_concurrently

MAX_LABELLED = 50_000
# A word is a keyword if it occurs in at least this many positive examples and mostly in that class.
MIN_KEYWORD_EXAMPLES = 4
# Maximum number of keywords whose weights are sent to every scoring task. Larger models use a join on the word.
MAX_BROADCAST_KEYWORDS = 1 << 20
EXAMPLES_PER_TASK = 25_000

# Word hashes are truncated to this many bits so that the text index fits in the same 64-bit key.
_WORD_BITS = 44


@dataclass(frozen=True)
class Weights:
    intercept: float
    shape: np.ndarray
    cues: np.ndarray


@dataclass(frozen=True)
class TextClassifier:
    """Model weights per fault. A fault maps to None if it had no positive or no negative training examples."""

    cues: pd.Index
    faults: dict[str, Weights | None]


def _count_terms(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and frequency of each distinct term per text, sorted by text index."""
    keys = np.sort(
        text_ids.astype(np.uint64) << _WORD_BITS | hashes >> (64 - _WORD_BITS)
    )
    starts = run_starts(keys)
    term_text_ids, terms = np.divmod(keys[starts], np.uint64(1 << _WORD_BITS))
    return (
        term_text_ids.view(np.int64),
        terms.view(np.int64),
        np.diff(starts, append=len(keys)),
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of statistics per text, plus the text index and hash of each text's distinct words."""
    n_texts = len(words.text_offsets) - 1
    n_characters = np.diff(words.text_offsets)
    n_words = np.diff(words.word_offsets)
    text_ids = offsets_to_parent_indices(words.word_offsets)
    lengths = words.ends - words.starts
    word_text_ids, distinct_words, counts = _count_terms(text_ids, words.hashes)
    same_text = text_ids[1:] == text_ids[:-1]
    bigram_text_ids, _, bigram_counts = _count_terms(
        text_ids[1:][same_text], (words.hashes[1:] + 3 * words.hashes[:-1])[same_text]
    )
    max_word_counts = np.ones(n_texts, np.int64)
    np.maximum.at(max_word_counts, word_text_ids, counts)

    def char_ratio(char_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(words.sorts == char_class), words.text_offsets
                )
            )
            / n_characters
        )

    def average_per_word(texts: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(texts, values, n_texts) / np.maximum(n_words, 1)

    text_stats = [
        *map(char_ratio, (CAPITAL, DIGIT, SPACE, LINE_END, STOP, SYMBOL)),
        np.log1p(n_words),
        1 / np.sqrt(n_words + 1),
        np.log1p(average_per_word(text_ids, lengths)),
        average_per_word(text_ids, lengths <= 3),
        average_per_word(word_text_ids, counts - 1),
        average_per_word(bigram_text_ids, bigram_counts - 1),
        (max_word_counts - 1) / np.maximum(n_words, 1),
    ]
    return np.column_stack(text_stats), word_text_ids, distinct_words


def _featurise_texts(hasher: WordHasher, texts: pa.Array) -> list:
    text_stats, word_text_ids, words = _extract_features(hasher(texts))
    return [
        list(text_stats),
        lists_of(words, np.searchsorted(word_text_ids, np.arange(len(texts) + 1))),
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, faults: Mapping[str, Expr], max_examples: int
) -> DataFrame:
    """Return the `shape`, `words` and labels of up to `max_examples` documents, sampled by a hash of `doc_id`."""
    vote_exprs = {
        name: f"round(avg(int({condition})))" for name, condition in faults.items()
    }
    majority_labels = (
        labels.groupBy("doc_id")
        .agg(*aliased_columns(**vote_exprs))
        .dropna(how="all", subset=list(faults))
    )
    matched_labels = majority_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    featurised = map_column(
        labelled.select("doc_id", *faults, text()),
        "text",
        partial(_featurise_texts, WordHasher()),
        "shape array<double>, words array<bigint>",
    )
    return first_per_key(featurised, ["doc_id"], ["xxhash64(shape, words)"])


def _select_keywords(examples: DataFrame, faults: list[str]) -> np.ndarray:
    """Return sorted hashes of words that occur in several positive and relatively few negative examples of a fault."""
    classes = {"no": 0, "yes": 1}
    count_exprs = {
        f"{prefix}_{name}": f"count_if({name} = {label})"
        for name in faults
        for prefix, label in classes.items()
    }
    keyword_conditions = [
        f"yes_{name} >= greatest({MIN_KEYWORD_EXAMPLES}, 3 * no_{name})"
        for name in faults
    ]
    word_counts = (
        examples.selectExpr(*faults, "explode(words) AS word")
        .groupBy("word")
        .agg(*aliased_columns(**count_exprs))
    )
    return np.sort(
        word_counts.where(" OR ".join(keyword_conditions))
        .select("word")
        .toArrow()["word"]
        .to_numpy()
    )


def _with_feature_vectors(examples: DataFrame, cues: pd.Index) -> DataFrame:
    """Add `features`: binary keyword indicators, a padding zero so that `cues` can be empty, and text statistics."""

    def index_keywords(words: pa.ListArray) -> list:
        keyword_ids = cues.get_indexer(words.flatten().to_numpy())
        matches = np.flatnonzero(keyword_ids >= 0)
        offsets = np.searchsorted(
            matches, words.offsets.to_numpy() - words.offsets[0].as_py()
        )
        return [lists_of(pa.array(keyword_ids[matches]).cast(pa.string()), offsets)]

    indexed = map_column(examples, "words", index_keywords, "cue_numbers array<string>")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(n) for n in range(len(cues) + 1)], "cue_numbers", "cues"
    )
    vectorized = vectorizer.transform(indexed).withColumn(
        "shape", array_to_vector(F.col("shape"))
    )
    assembled = VectorAssembler(
        inputCols=["cues", "shape"], outputCol="features"
    ).transform(vectorized)
    return assembled.withMetadata("features", {})


def _fit_regression(vectors: DataFrame, fault: str, cues: int) -> Weights:
    """Fit an elastic net logistic regression for one fault.

    For heavily duplicated examples, the L1 penalty favours one predictive keyword over the co-occurring rare words.
    """
    regression = LogisticRegression(
        labelCol=fault, regParam=5e-4, elasticNetParam=0.9, maxIter=50, tol=1e-4
    )
    model = regression.fit(vectors.where(f"{fault} IS NOT NULL"))
    coefficients = model.coefficients.toArray()
    return Weights(model.intercept, coefficients[cues + 1 :], coefficients[:cues])


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    faults: Mapping[str, Expr],
    max_labelled: int = MAX_LABELLED,
) -> TextClassifier:
    """Fit a logistic regression for each fault on a sample of at most `max_labelled` labelled documents.

    `faults` maps names to conditions on the columns of `labels`, which must include `doc_id`. Null conditions are
    ignored. Multiple labels for an id are resolved by majority vote, with ties counted as positive. Examples are
    deduplicated by id. The model has a weight for every keyword in the sample, with no limit on vocabulary size.
    """
    has_both_classes = {
        name: f"nvl(min({name}) < max({name}), false)" for name in faults
    }
    examples, metrics = materialize_with_metrics(
        materialize,
        _sample_training_examples(docs, labels, faults, max_labelled),
        rows="count(*)",
        **has_both_classes,
    )
    trainable_faults = [name for name in faults if metrics[name]]
    if not trainable_faults:
        return TextClassifier(pd.Index([], dtype="int64"), dict.fromkeys(faults))

    keywords = pd.Index(_select_keywords(examples, trainable_faults), dtype="int64")
    vectors = materialize(
        _with_feature_vectors(examples, keywords).select(
            "doc_id", *trainable_faults, "features"
        )
    )
    # Partition and sort the examples deterministically so that training is reproducible.
    n_partitions = math.ceil(metrics["rows"] / EXAMPLES_PER_TASK)
    vectors = vectors.repartitionById(
        n_partitions, F.hash("doc_id")
    ).sortWithinPartitions("doc_id")
    weights = run_concurrently(
        docs.sparkSession,
        *(
            partial(_fit_regression, vectors, name, len(keywords))
            for name in trainable_faults
        ),
    )
    return TextClassifier(
        keywords, dict.fromkeys(faults) | dict(zip(trainable_faults, weights))
    )


def _predict_log_odds(
    hasher: WordHasher, classifier: TextClassifier, include_words: bool, texts: pa.Array
) -> list:
    text_stats, word_text_ids, words = _extract_features(hasher(texts))
    keyword_ids = classifier.cues.get_indexer(words)
    keyword_text_ids, keyword_ids = (
        word_text_ids[keyword_ids >= 0],
        keyword_ids[keyword_ids >= 0],
    )
    log_odds = [
        (
            weights.intercept
            + text_stats @ weights.shape
            + np.bincount(keyword_text_ids, weights.cues[keyword_ids], len(texts))
            if weights
            else [None] * len(texts)
        )
        for weights in classifier.faults.values()
    ]
    return (
        [
            *log_odds,
            lists_of(words, np.searchsorted(word_text_ids, np.arange(len(texts) + 1))),
        ]
        if include_words
        else log_odds
    )


def with_log_odds(
    df: DataFrame,
    classifier: TextClassifier,
    max_broadcast_keywords: int = MAX_BROADCAST_KEYWORDS,
) -> DataFrame:
    """Replace the non-null `text` column with one log-odds column per fault, null for faults without weights.

    Above `max_broadcast_keywords` keywords, tasks score only the text statistics and a salted join adds the keyword
    weights. The result is the same.
    """
    score_schema = ", ".join(f"{name} double" for name in classifier.faults)
    if len(classifier.cues) <= max_broadcast_keywords:
        return map_column(
            df,
            "text",
            partial(_predict_log_odds, WordHasher(), classifier, False),
            score_schema,
        )

    trained = {name: weights for name, weights in classifier.faults.items() if weights}
    stats_weights = {
        name: replace(weights, cues=np.empty(0)) for name, weights in trained.items()
    }
    score_stats = partial(
        _predict_log_odds,
        WordHasher(),
        TextClassifier(classifier.cues[:0], classifier.faults | stats_weights),
        True,
    )
    scored = map_column(
        df, "text", score_stats, f"{score_schema}, _words array<bigint>"
    )
    scored = materialize(
        scored.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    keyword_weights = pa.table(
        {
            "_word": classifier.cues.to_numpy(),
            **{name: weights.cues for name, weights in trained.items()},
        }
    )
    words = scored.selectExpr("_row", "explode(_words) AS _word")
    matched = salted_join(
        words,
        materialize(df.sparkSession.createDataFrame(keyword_weights)),
        ["_word"],
        ["_row"],
    )
    keyword_scores = matched.groupBy("_row").agg(
        *aliased_columns(_cues=struct(**{name: f"sum({name})" for name in trained}))
    )
    total_scores = columns(
        **{name: f"{name} + nvl(_cues.{name}, 0)" for name in trained}
    )
    return (
        scored.drop("_words")
        .join(keyword_scores, "_row", "left")
        .withColumns(total_scores)
        .drop("_row", "_cues")
    )
