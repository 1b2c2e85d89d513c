"""A smoothed word-level unigram model, used as a baseline for evaluating language models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoofprint.functions.sql import literal
from hoofprint.llm.count_models import CountModel, count_keys


def single_spaced(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim ASCII whitespace and collapse each remaining run of it to a single space."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    return pc.binary_join(pc.ascii_split_whitespace(trimmed), " ")


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the end-of-sequence (EOS) token."""
    normalised = single_spaced(texts)
    with_eos = pc.if_else(
        pc.equal(normalised, ""),
        normalised,
        pc.binary_join_element_wise(normalised, "", " "),
    )
    return pc.split_pattern(with_eos, " ")


def train_unigrams(docs: DataFrame, smoothing: float = 0.1) -> CountModel:
    """Train a unigram model by counting words and EOS tokens. An empty or null text contributes only an EOS token.

    The weights are `n_tokens`, `n_known` (seen in training) and `unigram_log10`, the log of
    (count + smoothing) / (total tokens + smoothing * (distinct tokens + 1)).
    """
    counts, total_tokens, vocab_size = count_keys(docs, _tokens, "string")
    probability = f"(nvl(count, 0) + {literal(float(smoothing))}) / {literal(total_tokens + smoothing * (vocab_size + 1.0))}"

    def compute_weights(keys: DataFrame) -> DataFrame:
        return keys.join(counts, "key", "left").selectExpr(
            "key",
            "1 AS n_tokens",
            "int(count IS NOT NULL) AS n_known",
            f"log10({probability}) AS unigram_log10",
        )

    return CountModel(_tokens, counts, total_tokens, compute_weights)
