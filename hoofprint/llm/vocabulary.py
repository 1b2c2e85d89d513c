"""A byte-level BPE vocabulary that encodes text pieces as token ids and decodes ids back to bytes."""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hoofprint.llm.batches import (
    flatten_bytes,
    lists_of,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
)

# Pieces up to this many bytes are merged in vectorized passes, one merge per piece per pass. Longer ones use a heap.
SHORT_PIECE_LENGTH = 64
NO_MERGE = 2**31 - 1


class Vocabulary:
    """A BPE vocabulary where a token's rank is its id. The lowest-ranked adjacent pair merges first, leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes."
            )
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [rank_to_token.get(rank) for rank in range(max(rank_to_token) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype="int64")
        self._merged = np.array([*merges.values(), NO_MERGE])

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Load a file with a base64 token and its rank on each line. `directory` defaults to `TOKENIZER_DIR`."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.rpartition(b" ") for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_short(
        self, ids: np.ndarray, piece_indices: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to many pieces at once. Return their token ids and piece indices in completion order."""
        finished = []
        ranks = np.full(len(ids), NO_MERGE)
        stale = np.arange(len(ids))
        while len(ids):
            stale = stale[(stale >= 0) & (stale < len(ids) - 1)]
            stale = stale[piece_indices[stale] == piece_indices[stale + 1]]
            ranks[stale] = self._merges(ids[stale], ids[stale + 1])

            starts = run_starts(piece_indices)
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_merges >> 32 != NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append((ids[~is_active], piece_indices[~is_active]))

            positions = best_merges[can_merge] & 0xFFFFFFFF
            ids[positions], ranks[positions], is_active[positions + 1] = (
                ranks[positions],
                NO_MERGE,
                False,
            )
            remaining = np.flatnonzero(is_active)
            positions = np.searchsorted(remaining, positions)
            ids = ids[remaining]
            piece_indices = piece_indices[remaining]
            ranks = ranks[remaining]
            stale = np.concatenate([positions - 1, positions])
        return finished

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one piece in O(n log n) time, using a heap and a doubly linked list."""
        ids, size = piece.tolist(), len(piece)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._merges(piece[:-1], piece[1:]).tolist(), NO_MERGE]
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = rank, None, NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                pair = (
                    ids[left] << 32 | ids[next_pos[left]]
                    if left >= 0 and next_pos[left] < size
                    else -1
                )
                if pair in self._pairs:
                    ranks[left] = int(self._merged[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, ranks[left] << 32 | left)
                else:
                    ranks[left] = NO_MERGE
        return np.array([token for token in ids if token is not None])

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. Pieces are deduplicated, and those already in the vocabulary skip merging."""
        dict_encoded = pieces.cast(pa.binary()).dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        ids = self._byte_ids[data]
        piece_indices = offsets_to_parent_indices(offsets)
        vocab_ids = (
            pc.index_in(dict_encoded.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        is_long = np.diff(offsets) > SHORT_PIECE_LENGTH

        short_mask = ((vocab_ids < 0) & ~is_long)[piece_indices]
        parts = [
            (vocab_ids[vocab_ids >= 0], np.flatnonzero(vocab_ids >= 0)),
            *self._merge_short(ids[short_mask], piece_indices[short_mask]),
        ]
        for piece_index in np.flatnonzero((vocab_ids < 0) & is_long):
            merged = self._merge_long(
                ids[offsets[piece_index] : offsets[piece_index + 1]]
            )
            parts.append((merged, np.full(len(merged), piece_index)))

        ids, piece_indices = map(np.concatenate, zip(*parts))
        ids_by_piece = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        return lists_of(
            ids_by_piece,
            lengths_to_offsets(np.bincount(piece_indices, minlength=len(vocab_ids))),
        ).take(dict_encoded.indices)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Return null for a null list or one with a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            lists_of(
                tokens,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)
