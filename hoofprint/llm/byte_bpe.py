"""Byte-level BPE encoding in overlapping chunks, so that one long text can be distributed across many tasks.

Each chunk is pre-tokenised as if a pre-token began at its first character, which may be wrong. However, the split
pattern has no lookbehind, so once adjacent chunks agree on a boundary in their overlap, they agree on all later
ones. The first such boundary is the split point. Only the boundaries in overlaps are shuffled to find the split
points, and each chunk then encodes the pieces (pre-tokens) between its two split points.

A pre-token longer than the overlap leaves no split point. The rest of the text, starting from the previous split
point, is then encoded as a single chunk.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import aliased_columns, struct
from hoofprint.llm.batches import (
    lists_of,
    map_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from hoofprint.llm.documents import text
from hoofprint.llm.pre_tokens import pre_tokenise
from hoofprint.llm.vocabulary import Vocabulary
from hoofprint.scratch import materialize
from hoofprint.session import get_shuffle_partitions

# A boundary this close to the end of a chunk may depend on truncated text, e.g. "'l" followed by another "l".
LOOKAHEAD = 3
# Maximum total bytes of pieces whose token ids a task caches across batches.
REMEMBERED_BYTES = 1 << 21

_CHUNKS_SCHEMA = "cut array<struct<start: int, text: string>>"
_BOUNDARIES_SCHEMA = "text string, head array<int>, tail array<int>"
_TOKEN_IDS_SCHEMA = "token_ids array<int>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every `stride` characters and extend `overlap` characters into the next. Neither affects the ids."""

    stride: int = 1 << 15
    overlap: int = 256

    def __post_init__(self):
        if not LOOKAHEAD < self.overlap <= self.stride:
            raise ValueError(
                f"The overlap must be over {LOOKAHEAD} characters and at most the stride."
            )


class _Encoder:
    """Encodes lists of pieces as lists of token ids. Caches the first pieces seen, since frequent ones appear early."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, chunks: pa.ListArray) -> pa.ListArray:
        dict_encoded = chunks.flatten().dictionary_encode()
        # Probe with the cached pieces, so the hash table is built only on the batch's few distinct pieces.
        batch_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        ids = pa.concat_arrays([self._ids, self._vocabulary.encode_pieces(new_pieces)])
        if self._pieces.nbytes + new_pieces.nbytes <= REMEMBERED_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids

        encoded = ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        piece_offsets = lengths_to_offsets(chunks.value_lengths().to_numpy())
        return lists_of(
            encoded.flatten(),
            lengths_to_offsets(encoded.value_lengths().to_numpy())[piece_offsets],
        )


def _encode_single_chunks(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    encoder = _Encoder(vocabulary)
    return map_column(
        df, "text", lambda texts: [encoder(pre_tokenise(texts))], _TOKEN_IDS_SCHEMA
    )


def _split_into_chunks(chunking: ChunkingConfig, texts: pa.Array) -> list:
    def split_text(content: str) -> list[tuple[int, str]]:
        starts = range(0, max(len(content) - chunking.overlap, 1), chunking.stride)
        return [
            (start, content[start : start + chunking.stride + chunking.overlap])
            for start in starts
        ]

    return [list(map(split_text, texts.to_pylist()))]


class _PositionedPieces:
    """The flattened `pieces` of a batch of chunks, with each one's chunk index (`owners`) and character offset in it (`starts`)."""

    def __init__(self, texts: pa.Array):
        chunks = pre_tokenise(texts)
        self._offsets = lengths_to_offsets(chunks.value_lengths().to_numpy())
        self.pieces, self.owners = chunks.flatten(), offsets_to_parent_indices(
            self._offsets
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(self.pieces).to_numpy())
        self.starts = char_offsets[:-1] - char_offsets[self._offsets[self.owners]]

    def by_chunk(self, values: pa.Array, mask: np.ndarray) -> pa.ListArray:
        """Filter per-piece `values` by `mask` and group them into one list per chunk."""
        return lists_of(values.filter(mask), lengths_to_offsets(mask)[self._offsets])


def _find_boundaries(chunking: ChunkingConfig, texts: pa.Array) -> list:
    """Return each chunk's text and the piece start offsets in its two overlaps, relative to each overlap's start."""
    positioned = _PositionedPieces(texts)

    def get_overlap_boundaries(start: int) -> pa.ListArray:
        positions = positioned.starts - start
        return positioned.by_chunk(
            pa.array(positions, pa.int32()),
            (positions >= 0) & (positions <= chunking.overlap - LOOKAHEAD),
        )

    return [texts, get_overlap_boundaries(0), get_overlap_boundaries(chunking.stride)]


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Return each chunk's `begin` and `stop` offsets in the full text, up to the first missing split point.

    The last chunk returned for a text has a null `stop`, and is marked `stranded` if the text has further chunks.
    """
    window = "OVER (PARTITION BY row ORDER BY start)"
    return (
        chunks.selectExpr(
            "row",
            "start",
            f"if(start = 0, 0, start + array_min(array_intersect(lag(tail) {window}, head))) AS begin",
        )
        .selectExpr(
            "*",
            f"lead(begin) {window} AS stop",
            f"lead(begin IS NULL, 1, false) {window} AS stranded",
            f"every(begin IS NOT NULL) {window} AS reached",
        )
        .filter("reached")
    )


def _encode_between_split_points(
    encoder: _Encoder, chunks: pa.StructArray
) -> list[pa.ListArray]:
    """Encode the pieces between each chunk's split points. Pre-tokenising again is cheaper than storing and shuffling them."""
    texts, begins, stops = chunks.flatten()
    positioned = _PositionedPieces(texts)
    begins, stops = (
        split_points.to_numpy()[positioned.owners] for split_points in (begins, stops)
    )
    return [
        encoder(
            positioned.by_chunk(
                positioned.pieces,
                (positioned.starts >= begins) & (positioned.starts < stops),
            )
        )
    ]


def _encode_in_chunks(
    df: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig
) -> DataFrame:
    df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS row"))
    raw_chunks = (
        map_column(
            df.select("row", "text"),
            "text",
            partial(_split_into_chunks, chunking),
            _CHUNKS_SCHEMA,
        )
        .selectExpr("row", "inline(cut)")
        .repartition(get_shuffle_partitions(df.sparkSession), "row", "start")
    )
    chunks = materialize(
        map_column(
            raw_chunks, "text", partial(_find_boundaries, chunking), _BOUNDARIES_SCHEMA
        )
    )
    split_points = _find_split_points(chunks)

    chunk = struct(
        text="text", begin="begin - start", stop="nvl(stop - start, length(text))"
    )
    bounded_chunks = chunks.join(
        split_points.filter("NOT stranded"), ["row", "start"]
    ).select("row", "start", *aliased_columns(chunk=chunk))
    remainders = df.join(split_points.filter("stranded"), "row").selectExpr(
        "row", "start", "substr(text, begin + 1) AS text"
    )
    encoded_chunks = map_column(
        bounded_chunks,
        "chunk",
        partial(_encode_between_split_points, _Encoder(vocabulary)),
        _TOKEN_IDS_SCHEMA,
    ).union(_encode_single_chunks(remainders, vocabulary))
    ordered_ids = (
        "flatten(sort_array(collect_list(struct(start, token_ids))).token_ids)"
    )
    return df.join(
        encoded_chunks.groupBy("row").agg(*aliased_columns(token_ids=ordered_ids)),
        "row",
    ).drop("row", "text")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each document's `token_ids`, identical to a single-pass encoding. A null or empty text has no tokens.

    Special token strings are treated as ordinary text. A text that fits in a single chunk needs no split points
    and is encoded by the task that reads it.
    """
    df = docs.select("doc_id", "text")
    needs_chunking = F.expr(
        f"nvl(octet_length(string(text)), 0) > {chunking.stride + chunking.overlap}"
    )
    short_docs, long_docs = (
        df.filter(condition).select("doc_id", text())
        for condition in (~needs_chunking, needs_chunking)
    )
    return _encode_single_chunks(short_docs, vocabulary).unionByName(
        _encode_in_chunks(long_docs, vocabulary, chunking)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `token_ids` with `decoded`, the concatenated raw token bytes, overwriting any existing `decoded` column.

    A token may contain part of a character, so only complete texts are guaranteed to be valid UTF-8. An empty list
    decodes to empty bytes. A null list, or one with a null or unknown id, decodes to null.
    """
    return map_column(
        df.drop("decoded"),
        "token_ids",
        lambda token_ids: [vocabulary.decode(token_ids)],
        "decoded binary",
    )
