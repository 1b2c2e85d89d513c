"""Count-based language models of any size, and document scoring with them.

A model splits a text into keys, such as words or byte n-grams, and assigns weights to each key. A document's
score is the sum of the weights of its keys. A bounded number of the most frequent keys are broadcast and looked up
map-side; all others go through a join. Texts are never shuffled, and models are never pruned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.llm.batches import (
    SMALL_BATCH_CONF,
    lists_of,
    map_column,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from hoofprint.llm.documents import text
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import defaults

KeyExtractor = Callable[[pa.Array], pa.ListArray]

# Limits on the broadcast part of a model: the number of keys, and the bytes per key.
MAX_BROADCAST_KEYS = 1 << 19
BROADCAST_KEY_BYTES = 32
# Maximum number of partial counts a task buffers for pre-aggregation before the shuffle.
MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class CountModel:
    """A count-based model. `counts` holds each training `key` with its `count`, and `total` is their sum.

    `keys_of` returns at least one key per text. `weigh` takes distinct keys, whether or not seen in training, and
    returns each `key` with its weights.
    """

    keys_of: KeyExtractor
    counts: DataFrame
    total: int
    weigh: Callable[[DataFrame], DataFrame]


def _value_counts(keys: pa.Array) -> pa.Table:
    """Count the occurrences of each key. Integers are counted by sorting, which is several times faster than hashing."""
    if not pa.types.is_integer(keys.type):
        return pa.table(pc.value_counts(keys).flatten(), ["key", "count"])
    sorted_keys = np.sort(keys.to_numpy())
    starts = run_starts(sorted_keys)
    return pa.table(
        [sorted_keys[starts], np.diff(starts, append=len(sorted_keys))],
        ["key", "count"],
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.select(["key", "count_sum"]).rename_columns(["key", "count"])


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> tuple[DataFrame, int, int]:
    """Return the materialized `count` per `key` across all documents, the total count and the number of distinct keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, "text"):
            buffer.append(_value_counts(extract_keys(batch["text"]).flatten()))
            if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    partial_counts = docs.select(text()).mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    counts = partial_counts.groupBy("key").agg(*aliased_columns(count="sum(count)"))
    with defaults(docs.sparkSession, SMALL_BATCH_CONF):
        counts, metrics = materialize_with_metrics(
            materialize, counts, total="nvl(sum(count), 0)", distinct="count(*)"
        )
    return counts, metrics["total"], metrics["distinct"]


def _select_most_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent keys, selected using a count histogram with at most 504 buckets."""
    bucketed = counts.where(f"octet_length(key) <= {BROADCAST_KEY_BYTES}").selectExpr(
        "key", "int(8 * log2(count)) AS band"
    )
    for bucket, size in sorted(
        bucketed.groupBy("band").count().collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            return bucketed.where(f"band > {bucket}").select("key")
    return bucketed.select("key")


def _sum_broadcast_weights(keys: pa.ListArray, weights: pd.DataFrame) -> list:
    """Return each text's sum of every weight over the broadcast keys, followed by a list of its remaining keys."""
    values = keys.flatten()
    offsets = lengths_to_offsets(keys.value_lengths().to_numpy())
    if pa.types.is_integer(values.type):
        row_indices = weights.index.get_indexer(values.to_numpy())
    else:
        dict_encoded = values.dictionary_encode()
        row_indices = weights.index.get_indexer(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )[dict_encoded.indices.to_numpy()]
    rare_indices = np.flatnonzero(row_indices < 0)
    sums = [
        np.add.reduceat(np.append(weights[name], 0.0)[row_indices], offsets[:-1])
        for name in weights
    ]
    return [
        *sums,
        lists_of(values.take(rare_indices), np.searchsorted(rare_indices, offsets)),
    ]


def _sum_rare_key_weights(rare_keys: DataFrame, model: CountModel) -> DataFrame:
    """Sum each weight over every `key` of each `row`, returning the sums as `rare_<weight>` columns."""
    key_counts, metrics = materialize_with_metrics(
        materialize, rare_keys.groupBy("key").count(), total="sum(count)"
    )
    weights = model.weigh(key_counts.select("key"))
    weighted_keys = salted_join(
        rare_keys,
        weights,
        ["key"],
        ["row"],
        hot=find_hot_keys(key_counts, ["key"], metrics["total"]),
    )
    return weighted_keys.groupBy("row").agg(
        *aliased_columns(
            **{f"rare_{name}": f"sum({name})" for name in weights.columns[1:]}
        )
    )


def sum_weights(
    docs: DataFrame, *models: CountModel, common_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Sum each weight of each model per document, as doubles, in a single pass over the texts."""
    tables = [
        model.weigh(_select_most_frequent_keys(model.counts, common_keys)).toArrow()
        for model in models
    ]
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        [table.to_pandas().set_index("key").astype(float).copy() for table in tables]
    )
    key_extractors = [model.keys_of for model in models]
    weight_names = [table.column_names[1:] for table in tables]

    def look_up_weights(texts: pa.Array) -> list:
        return [
            column
            for extract_keys, table in zip(key_extractors, broadcast_weights.value)
            for column in _sum_broadcast_weights(extract_keys(texts), table)
        ]

    output_fields = []
    for model_index, (model, names) in enumerate(zip(models, weight_names)):
        key_type = model.counts.schema["key"].dataType.simpleString()
        output_fields += [
            *(f"{name} double" for name in names),
            f"keys_{model_index} array<{key_type}>",
        ]
    partial_scores = map_column(
        docs.select("doc_id", text()), "text", look_up_weights, ", ".join(output_fields)
    )
    with defaults(docs.sparkSession, SMALL_BATCH_CONF):
        indexed = materialize(
            partial_scores.selectExpr("*", "monotonically_increasing_id() AS row")
        )

    scored = indexed
    for model_index, (model, names) in enumerate(zip(models, weight_names)):
        rare_sums = _sum_rare_key_weights(
            indexed.selectExpr("row", f"explode(keys_{model_index}) AS key"), model
        )
        total_cols = columns(
            **{name: f"{name} + nvl(rare_{name}, 0)" for name in names}
        )
        scored = scored.join(rare_sums, "row", "left").withColumns(total_cols)
    return scored.select("doc_id", *(name for names in weight_names for name in names))
