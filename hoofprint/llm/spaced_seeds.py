"""Spaced seeds: hashes of selected words in a sequence, which are unaffected by substitutions of the other words.

A mask such as 111010111 hashes the words at its 1 positions and ignores the rest. A window's masks are chosen so
that at least one placement avoids all the substitutions, wherever they occur.

A size-limited Bloom filter tests whether a seed may occur in a benchmark. It has no false negatives; an oversized
benchmark only raises the false positive rate.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoofprint.functions.sql import Expr, aliased_columns
from hoofprint.llm.words import mix64

FILTER_BITS_PER_SEED = 256
# Right shifts applied to a seed to derive its Bloom filter probe positions.
PROBE_SHIFTS = (0, 15, 30)


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching rules: a document overlaps an item if `window` consecutive words have at most `substitutions` mismatches.

    A shorter item forms a single window with proportionally fewer substitutions: by default, one for seven or more
    words. Items below that length must match exactly, so a one-word item matches every occurrence of that word.

    A seed is a hot key if it occurs in more than `crowd` distinct benchmark windows. The Bloom filter uses at most
    2 ** `filter_bits` bits. Neither setting affects the results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    filter_bits: int = 29
    crowd: int = 16

    def __post_init__(self):
        for size in range(1, self.window + 1):
            placements = [int(placement, 2) for placement in self.placings(size)]
            for match_mask in self.complete_masks(size):
                if all(placement & ~int(match_mask, 2) for placement in placements):
                    raise ValueError(
                        f"These masks miss a passage with substitutions under the zeros of {match_mask}."
                    )

    def tolerated(self, size: int) -> int:
        return size * self.substitutions // self.window

    def tolerates(self, matches: Expr) -> Expr:
        """Build a predicate that checks an array of per-word match flags against the substitution limit."""
        return f"size(array_remove({matches}, true)) <= size({matches}) * {self.substitutions} div {self.window}"

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return the seed masks for a window of `size` words.

        For a short window with one substitution, the mask skips every third word, so one of three placements avoids
        any given word. Other short windows are split into equal parts, at least one of which has no substitution.
        """
        if size == self.window:
            return self.masks
        if self.tolerated(size) == 1 and size > 4:
            return (("110" * size)[: size - 2].rstrip("0"),)
        return ("1" * (size // (self.tolerated(size) + 1)),)

    def placings(self, size: int) -> list[str]:
        """Return each mask at every offset in the window, zero-padded to `size`."""
        masks = self.masks_for(size)
        return [
            ("0" * shift + mask).ljust(size, "0")
            for mask in masks
            for shift in range(size - len(mask) + 1)
        ]

    def complete_masks(self, size: int) -> list[str]:
        """Return one mask per combination of substituted positions. Windows that match under any of them overlap."""
        ignored_sets = combinations(range(size), self.tolerated(size))
        return [
            "".join("0" if i in ignored else "1" for i in range(size))
            for ignored in ignored_sets
        ]


def _hash_multipliers(mask: str) -> np.ndarray:
    """Return the multiplier for each word's hash. Multipliers are specific to the mask; padding only shifts them."""
    indices = np.flatnonzero(np.array(list(mask)) == "1")
    multipliers = np.zeros(len(mask), np.uint64)
    multipliers[indices] = (
        mix64(
            (indices - indices[0] + int(mask.strip("0"), 2) * 256 % 2**62).astype(
                np.uint64
            )
        )
        | 1
    )
    return multipliers.view(np.int64)


def rolling_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each position in `word_hashes` where the mask fits."""
    n_seeds = max(len(word_hashes) - len(mask) + 1, 0)
    seeds = np.zeros(n_seeds, np.int64)
    for offset, multiplier in enumerate(_hash_multipliers(mask)):
        if multiplier:
            seeds += word_hashes[offset : offset + n_seeds] * multiplier
    return seeds


def window_seeds(
    windows: pa.ListArray, masks_of: Callable[[int], list[str]]
) -> np.ndarray:
    """Return a (window index, seed, mask id) column for each window and each mask for its size."""
    sizes = windows.value_lengths().to_numpy()
    parts = [np.empty((3, 0), np.int64)]
    for size in np.unique(sizes).tolist():
        indices, masks = np.flatnonzero(sizes == size), masks_of(size)
        seeds = windows.take(indices).flatten().to_numpy().reshape(-1, size) @ np.stack(
            list(map(_hash_multipliers, masks)), 1
        )
        mask_ids = [int("1" + mask, 2) % 2**63 for mask in masks]
        parts.append(
            np.stack(
                [
                    np.repeat(indices, len(masks)),
                    seeds.ravel(),
                    np.tile(mask_ids, len(indices)),
                ]
            )
        )
    return np.hstack(parts)


def build_bloom_filter(
    seeds: DataFrame, n_seeds: int, max_log2_bits: int
) -> np.ndarray:
    """Build the filter as 64-bit words. Bits are aggregated on the cluster, so at most one row per word is collected."""
    n_bits = 1 << max(
        min((n_seeds * FILTER_BITS_PER_SEED).bit_length(), max_log2_bits), 6
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}L" for shift in PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(*aliased_columns(word="int(bit div 64)"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    positions = np.arange(len(seeds))
    seeds = seeds.view(np.uint64)
    for shift in PROBE_SHIFTS:
        bit_indices = (seeds >> shift).view(np.int64) & (64 * len(bloom) - 1)
        hits = np.flatnonzero((bloom[bit_indices >> 6] >> (bit_indices & 63)) & 1)
        positions, seeds = positions[hits], seeds[hits]
    return positions
