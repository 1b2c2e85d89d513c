"""Token alignment between two tokenizers, A and B, based on byte offsets.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is an A token and a B token whose byte
ranges overlap. Cross-tokenizer distillation and embedding transfer need both, along with the frequency of each link.

Each task processes whole batches with Arrow kernels. It flattens the token id lists, computes token end offsets with
a per-document cumulative sum, and merges the two sides with a hash join on document and end offset.
Token id pairs are pre-aggregated within each task, and Spark merges the partial counts.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.llm.batches import (
    lists_of,
    map_column,
    lengths_to_offsets,
    slice_batches,
)
from hoofprint.llm.documents import text
from hoofprint.llm.tokenizer_files import Encoders, TokenizerFile
from hoofprint.operators.skew import salted_join
from hoofprint.scratch import materialize, materialize_with_metrics

# Maximum number of pair counts to broadcast, at 17 bytes each. The remaining counts are looked up with a join.
MAX_BROADCAST_PAIRS = 1 << 20
# A task flushes its partial counts once they exceed this many pairs after merging.
PARTIAL_PAIRS = 1 << 19

ALIGNMENT_SCHEMA = """a_ids array<int>, b_ids array<int>, groups string, n_groups bigint,
             pairs array<bigint>, occurrences array<int>"""
_GROUPS_SCHEMA = "groups array<struct<start: int, end: int, content: binary, a_ids: array<int>, b_ids: array<int>>>"
# Separator after an id in `groups`: within a side, after the A side, after the B side, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


def _offsets(doc_indices: pa.Array | pa.ChunkedArray, num_docs: int) -> np.ndarray:
    """Return the offsets that group rows, sorted by document, into one list for each of `num_docs` documents."""
    return np.searchsorted(doc_indices.to_numpy(), np.arange(num_docs + 1))


def _decodes_to_text(
    ids: pa.ListArray, token_bytes: pa.Array, texts: pa.Array
) -> pa.Array:
    """Return whether each text's tokens decode back to exactly that text."""
    token_lists = lists_of(
        token_bytes.take(pc.list_flatten(ids)),
        lengths_to_offsets(pc.list_value_length(ids).to_numpy()),
    )
    return pc.equal(
        pc.binary_join(token_lists, b""), texts.cast(pa.binary())
    ).fill_null(False)


def _token_end_offsets(ids: pa.ListArray, token_bytes: pa.Array, side: str) -> pa.Table:
    """Return one row per token: its index in the batch, and a join `key` packing its document and end offset."""
    doc_indices = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(
        pc.binary_length(token_bytes).cast(pa.int64()).take(pc.list_flatten(ids))
    )
    doc_starts = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(ids.offsets)
    ends = pc.subtract(cumulative_bytes, doc_starts.take(doc_indices))
    return pa.table(
        {
            "key": pc.add(pc.shift_left(doc_indices, 32), ends),
            side: np.arange(len(ends), dtype=np.int32),
        }
    )


def _merge_token_boundaries(a_ends: pa.Table, b_ends: pa.Table) -> pa.Table:
    """Return one row per link, in text order. A link `closes` a group if both of its tokens end at the same offset.

    Each token boundary on either side ends one link. A side with no boundary there is backfilled with the next token to end.
    """
    ends = (
        a_ends.join(b_ends, "key", join_type="full outer", use_threads=False)
        .combine_chunks()
        .sort_by("key")
    )
    return pa.table(
        {
            "doc": pc.shift_right(ends["key"], 32),
            "a": pc.fill_null_backward(ends["a"]),
            "b": pc.fill_null_backward(ends["b"]),
            "closes": pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"])),
        }
    )


class _Aligner:
    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        self.a, self.b = a, b

    @cached_property
    def encode(self) -> Encoders:
        return Encoders(self.a, self.b)

    @cached_property
    def spellings(self) -> pa.Array:
        """String lookup table of every token id followed by each of the `_SEPARATORS`."""
        vocab_size = max(len(self.a.token_bytes), len(self.b.token_bytes))
        ids, separator_indices = np.divmod(
            np.arange(vocab_size * len(_SEPARATORS)), len(_SEPARATORS)
        )
        return pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()),
            pa.array(_SEPARATORS).take(separator_indices),
            "",
        )

    def spelt_groups(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray, groups: pa.Table
    ) -> pa.Array:
        """Serialize each text's groups to a string, interleaving the A and B ids group by group."""
        last_a = groups["a"].to_numpy()
        last_b = groups["b"].to_numpy()
        a_offsets = a_ids.offsets.to_numpy()
        b_offsets = b_ids.offsets.to_numpy()
        a_codes, b_codes = (
            pc.list_flatten(ids).to_numpy() * len(_SEPARATORS) for ids in (a_ids, b_ids)
        )
        a_codes[last_a] += _SEPARATORS.index("|")
        b_codes[last_b] += np.where(
            np.isin(last_b + 1, b_offsets),
            _SEPARATORS.index(""),
            _SEPARATORS.index(";"),
        )

        sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        ).ravel()
        from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        codes = np.empty(len(from_b), np.int32)
        codes[~from_b], codes[from_b] = a_codes, b_codes
        return pc.binary_join(
            lists_of(self.spellings.take(codes), a_offsets + b_offsets), ""
        )

    def linked(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray, pa.Table]:
        """Return each text's A and B token ids, and their links from `_merge_token_boundaries`."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        a_ids, b_ids = self.encode(prefixed)
        is_lossless = pc.and_(
            _decodes_to_text(a_ids, self.a.token_bytes, prefixed),
            _decodes_to_text(b_ids, self.b.token_bytes, prefixed),
        )
        is_valid = pc.and_(is_lossless, pc.not_equal(prefixed, " "))
        a_ids, b_ids = (
            pc.if_else(is_valid, ids, pa.scalar([], ids.type)) for ids in (a_ids, b_ids)
        )

        links = _merge_token_boundaries(
            _token_end_offsets(a_ids, self.a.token_bytes, "a"),
            _token_end_offsets(b_ids, self.b.token_bytes, "b"),
        )
        return a_ids, b_ids, links

    def listed_groups(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each text's groups as `_GROUPS_SCHEMA`, splitting the batch's ids after every link that closes a group."""
        a_ids, b_ids, links = self.linked(texts)
        groups = links.filter(links["closes"])
        a_group_offsets, b_group_offsets = (
            np.append(0, groups[side].to_numpy() + 1) for side in "ab"
        )
        content = pc.binary_join(
            lists_of(self.a.token_bytes.take(a_ids.flatten()), a_group_offsets), b""
        )
        offsets = _offsets(groups["doc"], len(texts))
        byte_offsets = lengths_to_offsets(pc.binary_length(content).to_numpy())
        doc_starts = byte_offsets[offsets][groups["doc"].to_numpy()]
        fields = {
            "start": pa.array(byte_offsets[:-1] - doc_starts, pa.int32()),
            "end": pa.array(byte_offsets[1:] - doc_starts, pa.int32()),
            "content": content,
            "a_ids": lists_of(a_ids.flatten(), a_group_offsets),
            "b_ids": lists_of(b_ids.flatten(), b_group_offsets),
        }
        return [
            lists_of(
                pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
            )
        ]

    def __call__(self, texts: pa.Array) -> list:
        a_ids, b_ids, links = self.linked(texts)
        groups = links.filter(links["closes"])
        linked_a = pc.list_flatten(a_ids).take(links["a"])
        linked_b = pc.list_flatten(b_ids).take(links["b"])
        pair_counts = (
            pa.table(
                {
                    "doc": links["doc"],
                    "pair": pc.add(
                        pc.shift_left(linked_a.cast(pa.int64()), 32), linked_b
                    ),
                }
            )
            .group_by(["doc", "pair"], use_threads=False)
            .aggregate([([], "count_all")])
            .combine_chunks()
            .sort_by("doc")
        )
        group_by_document = partial(
            lists_of, offsets=_offsets(pair_counts["doc"], len(texts))
        )
        return [
            a_ids,
            b_ids,
            self.spelt_groups(a_ids, b_ids, groups),
            np.diff(_offsets(groups["doc"], len(texts))),
            group_by_document(pair_counts["pair"].combine_chunks()),
            group_by_document(
                pair_counts["count_all"].combine_chunks().cast(pa.int32())
            ),
        ]


def align(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers. Return `doc_id` and the `ALIGNMENT_SCHEMA` columns.

    `groups` serializes the ids as `a1,a2|b1;a3|b2,b3`. `pairs` holds the distinct linked id pairs, packed as
    `a_id << 32 | b_id`, and `occurrences` holds each pair's link count. Special token strings are treated as ordinary
    text. A text that is null or empty, or does not round-trip byte for byte through both tokenizers, has no tokens: its
    lists and `groups` are empty.
    """
    return map_column(
        docs.select("doc_id", text()), "text", _Aligner(a, b), ALIGNMENT_SCHEMA
    )


def aligned_groups(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Return one row per `align` group: `doc_id`, a 1-based `group_no`, the bytes covered, and the A and B ids.

    `content` is the `[start, end)` byte range of the space-prefixed UTF-8 text, and may end mid-character. Texts
    without tokens produce no rows, and duplicate documents produce duplicate rows. Other columns are dropped.
    """
    groups_df = map_column(
        docs.select("doc_id", text()),
        "text",
        _Aligner(a, b).listed_groups,
        _GROUPS_SCHEMA,
    )
    return groups_df.selectExpr("doc_id", "posexplode(groups)").selectExpr(
        "doc_id", "pos + 1 AS group_no", "col.*"
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        counts = pa.concat_tables(tables, promote_options="default")
        sums = counts.group_by("pair", use_threads=False).aggregate(
            [("count_all", "sum")]
        )
        return sums.select(["pair", "count_all_sum"]).rename_columns(
            ["pair", "count_all"]
        )

    buffer = []
    for batch in slice_batches(batches, "pairs"):
        pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
        buffer.append(
            pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        )
        if sum(map(len, buffer)) > 2 * PARTIAL_PAIRS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > PARTIAL_PAIRS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked `pair` with its `a_id`, `b_id` and the number of `documents` (rows) that contain it.

    `best` marks the pair with the highest document frequency for each `a_id`, including ties.
    """
    partial_counts = aligned.select("pairs").mapInArrow(
        _partial_counts, "pair bigint, count_all bigint"
    )
    merged = partial_counts.groupBy("pair").agg(
        *aliased_columns(documents="sum(count_all)")
    )
    counts = materialize(
        merged.withColumns(
            columns(a_id="int(shiftright(pair, 32))", b_id=f"int(pair % {1 << 32})")
        )
    )
    max_counts = counts.groupBy("a_id").agg(*aliased_columns(highest="max(documents)"))
    return salted_join(counts, max_counts, ["a_id"], ["b_id"]).selectExpr(
        "pair", "a_id", "b_id", "documents", "documents = highest AS best"
    )


def _score_broadcast_pairs(common: Broadcast, links: pa.StructArray) -> list:
    """Return each document's link count, its sums over the broadcast pairs, and a list of its remaining pairs."""
    pairs, occurrences = links.flatten()
    doc_indices, pairs, occurrences = (
        pc.list_parent_indices(pairs),
        pc.list_flatten(pairs),
        pc.list_flatten(occurrences),
    )
    pair_stats = common.value.take(pc.index_in(pairs, common.value["pair"]))
    offsets = _offsets(doc_indices, len(links))

    def sum_per_document(weights: pa.ChunkedArray | int) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(
                pc.multiply(occurrences, weights).fill_null(0).to_numpy()
            )[offsets]
        )

    is_rare = pair_stats["pair"].is_null().combine_chunks()
    rare_pairs = pa.StructArray.from_arrays(
        [pairs, occurrences], ["pair", "occurrences"]
    ).filter(is_rare)
    rare_lists = lists_of(rare_pairs, _offsets(doc_indices.filter(is_rare), len(links)))
    return [
        sum_per_document(1),
        sum_per_document(pair_stats["best"].cast(pa.int32())),
        sum_per_document(pair_stats["documents"]),
        rare_lists,
    ]


def with_link_statistics(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace `pairs` and `occurrences` with per-row link statistics, based on `count_token_pairs` over all rows.

    `n_links` counts the links, `n_best` counts those whose pair is `best`, and `count_sum` sums their pairs' document
    frequencies. All are zero for a row without tokens. Duplicate rows count as separate documents. The input is
    materialized, so drop unneeded columns first.

    At most `max_broadcast_pairs` counts are broadcast; the limit does not affect the result. The rest are joined. Each
    accounts for at most 1 / `max_broadcast_pairs` of all `pairs` entries, so none is a hot key.
    """
    passthrough_cols = [
        f"`{name}`" for name in aligned.columns if name not in ("pairs", "occurrences")
    ]
    indexed = materialize(
        aligned.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    counts, metrics = materialize_with_metrics(
        materialize,
        count_token_pairs(indexed),
        pairs="count(*)",
        entries="nvl(sum(documents), 0)",
    )
    count_threshold = (
        0
        if metrics["pairs"] <= max_broadcast_pairs
        else metrics["entries"] // max_broadcast_pairs
    )
    common_counts = (
        counts.filter(f"documents > {count_threshold}")
        .select("pair", "documents", "best")
        .toArrow()
        .combine_chunks()
    )

    scored = map_column(
        indexed.selectExpr(
            *passthrough_cols, "_row", "struct(pairs, occurrences) AS _links"
        ),
        "_links",
        partial(
            _score_broadcast_pairs,
            aligned.sparkSession.sparkContext.broadcast(common_counts),
        ),
        "n_links bigint, n_best bigint, count_sum bigint, _rare array<struct<pair: bigint, occurrences: int>>",
    )
    scored = materialize(scored)
    rare_sums = (
        scored.selectExpr("_row", "inline(_rare)")
        .join(counts.filter(f"documents <= {count_threshold}"), "pair")
        .groupBy("_row")
        .agg(
            *aliased_columns(
                _best="sum(if(best, occurrences, 0))",
                _sum="sum(documents * occurrences)",
            )
        )
    )
    return scored.join(rare_sums, "_row", "left").selectExpr(
        *passthrough_cols,
        "n_links",
        "n_best + nvl(_best, 0) AS n_best",
        "count_sum + nvl(_sum, 0) AS count_sum",
    )
