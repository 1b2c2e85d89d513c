"""Text scoring with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, and each of the 255 possible bit prefixes has its own tree over
the preceding bytes. A node counts the zeros and ones that followed its context. Its weighted probability is half
its Krichevsky-Trofimov estimate plus half the product of its children's, so the root mixes all depths.

These probabilities depend only on counts, not on the order of the data. Training is therefore a byte n-gram count
followed by one aggregation per depth. A text is scored with the counts frozen: each byte gets exactly the
probability that the mixture would assign it as the next byte after the training data.

An n-gram is packed into one integer, with the most recent byte least significant. A node uses the same encoding,
with that byte replaced by a leading 1 bit and its bit prefix. Dropping a node's most significant byte gives its parent.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, columns, aliased_columns
from hoofprint.llm.batches import flatten_bytes, lists_of
from hoofprint.llm.count_models import (
    MAX_BROADCAST_KEYS,
    CountModel,
    count_keys,
    sum_weights,
)
from hoofprint.scratch import materialize

# This byte never occurs in UTF-8. It pads the context before a text and is encoded as the end-of-text marker.
BOUNDARY = 0xFF
MAX_DEPTH = 6
# Levels up to this depth have at most 256 * 255 nodes, regardless of corpus size.
BROADCAST_DEPTH = 1


def _extract_byte_ngrams(
    depth: int, normalise: Callable[[pa.Array], pa.Array] | None, texts: pa.Array
) -> pa.ListArray:
    """Return each text's n-grams: every byte, including the end-of-text marker, with the `depth` bytes before it."""
    data, offsets = flatten_bytes(normalise(texts) if normalise else texts)
    symbols = np.concatenate(
        [np.full(7, BOUNDARY, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
    )
    offsets = offsets + np.arange(len(offsets))
    ngram_mask = 256 ** (depth + 1) - 1
    grams = np.ndarray(offsets[-1], ">i8", symbols, strides=1) & ngram_mask
    for position in range(depth):
        pad_indices = offsets[:-1] + position
        grams[pad_indices[pad_indices < offsets[1:]]] |= ngram_mask - (
            256 ** (position + 1) - 1
        )
    return lists_of(grams, offsets)


def _explode_bit_decisions(grams: DataFrame) -> DataFrame:
    """Explode each n-gram `key` into its eight binary decisions, each with its leaf `node` and observed `bit`."""
    return grams.selectExpr("*", "explode(sequence(0, 7)) AS later_bits").selectExpr(
        *grams.columns,
        "(key & -256L) | shiftright(key & 255 | 256, later_bits + 1) AS node",
        "bit_get(key, later_bits) = 1 AS bit",
    )


def _ancestor(depth: int) -> Expr:
    return f"node & {256 ** (depth + 1) - 1}L"


def _log_gamma(x: Expr) -> Expr:
    """Approximate log-gamma with Stirling's series at x + 8, where four terms are accurate to 1e-11, shifted back to x."""
    z = f"({x} + 8D)"
    series = f"(1 / 12D - (1 / 360D - (1 / 1260D - 1 / (1680D * {z} * {z})) / ({z} * {z})) / ({z} * {z})) / {z}"
    rising_factorial = " * ".join(f"({x} + {step}D)" for step in range(8))
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"


def _with_weighted_probability(nodes: DataFrame) -> DataFrame:
    """Add each node's `log_weighted` probability and `own_share`, the fraction contributed by its own estimate.

    A leaf has null `log_children` and uses only its own estimate.
    """
    estimate = f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')} - {_log_gamma('zeros + ones + 1D')}"
    mixture = "greatest(log_estimate, log_children) + log1p(exp(-abs(log_estimate - log_children))) - ln(2)"
    return nodes.selectExpr("*", f"{estimate} - ln(pi()) AS log_estimate").selectExpr(
        "node",
        "zeros",
        "ones",
        f"nvl({mixture}, log_estimate) AS log_weighted",
        "nvl(1 / (1 + exp(log_children - log_estimate)), 1D) AS own_share",
    )


def _build_tree_levels(counts: DataFrame, depth: int) -> dict[int, DataFrame]:
    """Return the materialized nodes of all trees, keyed by depth, deepest first."""
    children = _explode_bit_decisions(counts).select(
        "node",
        *aliased_columns(
            zeros="if(bit, 0, count)",
            ones="if(bit, count, 0)",
            log_weighted="double(NULL)",
        ),
    )
    aggregations = aliased_columns(
        zeros="sum(zeros)", ones="sum(ones)", log_children="sum(log_weighted)"
    )
    levels = {}
    for level in range(depth, -1, -1):
        children = levels[level] = materialize(
            _with_weighted_probability(
                children.groupBy(*aliased_columns(node=_ancestor(level))).agg(
                    *aggregations
                )
            )
        )
    return levels


def _compute_ngram_code_lengths(
    levels: dict[int, DataFrame], grams: DataFrame
) -> DataFrame:
    """Compute n-gram code lengths by mixing estimates from leaf to root. In an unseen context, both bits are equally likely."""
    decisions = _explode_bit_decisions(grams).selectExpr("*", "0.5D AS chance")
    estimate = "(if(bit, ones, zeros) + 0.5D) / (zeros + ones + 1)"
    for level, nodes in levels.items():
        decisions = (
            decisions.withColumns(columns(node=_ancestor(level)))
            .join(
                F.broadcast(nodes) if level <= BROADCAST_DEPTH else nodes,
                "node",
                "left",
            )
            .selectExpr(
                "key",
                "node",
                "bit",
                f"nvl(chance + own_share * ({estimate} - chance), chance) AS chance",
            )
        )
    return decisions.groupBy("key").agg(
        *aliased_columns(n_bytes="1", bits="-sum(log2(chance))")
    )


def train_context_trees(
    docs: DataFrame,
    depth: int = 4,
    normalise: Callable[[pa.Array], pa.Array] | None = None,
) -> CountModel:
    """Train on every byte of every document, with contexts of up to `depth` bytes. Rows are not deduplicated.

    `normalise` transforms an Arrow array of texts and is applied during both training and scoring. A model trained
    on no documents assigns eight bits to every byte.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"A context has 0 to {MAX_DEPTH} bytes.")
    extract_ngrams = partial(_extract_byte_ngrams, depth, normalise)
    counts, total, _ = count_keys(docs, extract_ngrams, "bigint")
    return CountModel(
        extract_ngrams,
        counts,
        total,
        partial(_compute_ngram_code_lengths, _build_tree_levels(counts, depth)),
    )


def compute_code_lengths(
    docs: DataFrame,
    model: CountModel,
    *other_models: CountModel,
    common_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each document's code length in `bits`, its `bits_per_byte` and its `log10_probability`.

    `n_bytes` includes the end-of-text marker, so an empty or null text has one byte and a finite score. Bytes and contexts
    unseen in training also have finite code lengths. The weights of `other_models` are summed in the same pass.
    """
    return sum_weights(docs, model, *other_models, common_keys=common_keys).withColumns(
        columns(
            n_bytes="bigint(n_bytes)",
            bits_per_byte="bits / n_bytes",
            log10_probability="-bits * log10(2)",
        )
    )
