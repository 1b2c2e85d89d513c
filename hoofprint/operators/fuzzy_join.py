"""Exact Jaro-Winkler similarity join of names that share a blocking key.

Names are deduplicated first. A block with many distinct names is split into tiles that are distributed across
tasks. Each tile is scored in one vectorised step, and only pairs that meet the threshold are emitted. When only
the first match is needed, candidates are probed in order and the search stops early, including across tiles.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.operators.rows import number_rows_per_key
from hoofprint.scratch import materialize, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Winkler's common-prefix boost, applied only when the Jaro similarity exceeds BOOST_THRESHOLD.
PREFIX_WEIGHT = 0.1
PREFIX_LENGTH = 4
BOOST_THRESHOLD = 0.7

NAMES_PER_TILE = 256
PAIRS_PER_STEP = 200_000
# Tile shape (left names, candidates) for first-match probing. Wider tiles benefit more from early termination.
PROBE_TILE_SHAPE = (1024, 16_384)
INITIAL_PROBES = 4
# Growth factor of the candidate range between passes over a block that is wider than a tile.
WAVE_GROWTH = 8


class _EncodedNames:
    """Names encoded as a flat array of code points, with a 64-bit character bitmask per name."""

    def __init__(self, names: Sequence[str]):
        self.lengths = np.fromiter(map(len, names), np.int64, len(names))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.points = np.frombuffer("".join(names).encode("utf-32-le"), np.int32)
        # Characters are hashed into 32 buckets. Each bit marks the first or second occurrence of a bucket.
        buckets = np.repeat(np.arange(len(names)), self.lengths) * 32 + self.points % 32
        counts = np.bincount(buckets, minlength=32 * len(names)).reshape(-1, 32)
        self.letters = (
            np.packbits(np.hstack([counts > 0, counts > 1]), axis=1)
            .view(np.uint64)
            .ravel()
        )
        self.unlisted = self.lengths - np.bitwise_count(self.letters)

    def matrix(self, indices: np.ndarray, width: int, pad_value: int) -> np.ndarray:
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        offsets = np.arange(width)
        code_points = self.points.take(
            self.starts[unique_indices, None] + offsets, mode="clip"
        )
        return np.where(
            offsets < self.lengths[unique_indices, None],
            code_points,
            np.int32(pad_value),
        )[inverse]


def _score(
    a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray
) -> np.ndarray:
    """Compute row-wise Jaro-Winkler similarity. The longer name in each pair must fill the matrix width."""
    num_pairs, width = a.shape
    match_distance = max(width // 2 - 1, 0)
    rows = np.arange(num_pairs)
    a_matched = np.zeros(a.shape, bool)
    b_unmatched = b.copy()
    for i in range(int(a_lengths.max())):
        start = max(i - match_distance, 0)
        is_equal = b_unmatched[:, start : i + match_distance + 1] == a[:, i, None]
        first_match = is_equal.argmax(axis=1)
        a_matched[:, i] = has_match = is_equal[rows, first_match]
        b_unmatched[rows[has_match], start + first_match[has_match]] = -3
    matches = a_matched.sum(axis=1)
    transpositions = (
        np.bincount(
            np.repeat(rows, matches), a[a_matched] != b[b_unmatched != b], num_pairs
        )
        // 2
    )
    jaro = (
        matches / a_lengths
        + matches / b_lengths
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3
    prefix_lengths = (
        (a[:, :PREFIX_LENGTH] == b[:, :PREFIX_LENGTH]).cumprod(axis=1).sum(axis=1)
    )
    return np.where(
        jaro > BOOST_THRESHOLD, jaro + prefix_lengths * PREFIX_WEIGHT * (1 - jaro), jaro
    )


def _similarity_upper_bound(
    a: _EncodedNames, b: _EncodedNames, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each pair's similarity by assuming that all shared characters match in order."""
    max_matches = np.bitwise_count(a.letters[i] & b.letters[j]) + np.minimum(
        a.unlisted[i], b.unlisted[j]
    )
    jaro = (max_matches / a.lengths[i] + max_matches / b.lengths[j] + 1) / 3
    same_first_char = a.points[a.starts[i]] == b.points[b.starts[j]]
    return jaro + same_first_char * PREFIX_LENGTH * PREFIX_WEIGHT * (1 - jaro)


def jaro_winkler(
    left: Sequence[str],
    right: Sequence[str],
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    cutoff: float = 0.0,
) -> np.ndarray:
    """Compute the similarity of `left[left_indices[n]]` and `right[right_indices[n]]`, comparing code points.

    Names must be non-empty. Pairs that cannot reach `cutoff`, typically most of them, are pruned and assigned 0.
    """
    return _compute_similarities(
        _EncodedNames(left), _EncodedNames(right), left_indices, right_indices, cutoff
    )


def _compute_similarities(
    a: _EncodedNames,
    b: _EncodedNames,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    cutoff: float,
) -> np.ndarray:
    candidate_pairs = np.flatnonzero(
        _similarity_upper_bound(a, b, left_indices, right_indices) >= cutoff - 1e-12
    )
    widths = np.maximum(
        a.lengths[left_indices[candidate_pairs]],
        b.lengths[right_indices[candidate_pairs]],
    )
    scores = np.zeros(len(left_indices))
    for width in np.unique(widths):
        pairs = candidate_pairs[widths == width]
        i, j = left_indices[pairs], right_indices[pairs]
        scores[pairs] = _score(
            a.matrix(i, width, -1), b.matrix(j, width, -2), a.lengths[i], b.lengths[j]
        )
    return scores


def _find_matches_in_tiles(tiles: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    heights, widths = (
        tiles[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("names", "others")
    )
    pair_counts = heights * widths
    tile_indices = np.repeat(np.arange(len(tiles)), pair_counts)
    row, column = np.divmod(
        np.arange(len(tile_indices))
        - (np.cumsum(pair_counts) - pair_counts)[tile_indices],
        widths[tile_indices],
    )
    left_indices = (np.cumsum(heights) - heights)[tile_indices] + row
    right_indices = (np.cumsum(widths) - widths)[tile_indices] + column
    names = tiles["names"].flatten()
    candidates = tiles["others"].flatten()
    scores = jaro_winkler(
        names.to_pylist(),
        candidates.field("name").to_pylist(),
        left_indices,
        right_indices,
        threshold,
    )
    is_match = scores >= threshold
    return (
        tiles.drop_columns(["names", "others"])
        .take(tile_indices[is_match])
        .append_column("name", names.take(left_indices[is_match]))
        .append_column(
            "other_name", candidates.field("name").take(right_indices[is_match])
        )
        .append_column("other_id", candidates.field("id").take(right_indices[is_match]))
        .append_column("similarity", pa.array(scores[is_match]))
    )


def find_first_matches(
    left: Sequence[str],
    right: Sequence[str],
    starts: np.ndarray,
    ends: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, int]:
    """Return the index of each left name's first match in its range of `right` (or -1), and the comparison count.

    All names are probed together with a doubling step size, so each makes at most about twice the necessary comparisons.
    """
    a, b = _EncodedNames(left), _EncodedNames(right)
    first_matches = np.full(len(left), -1)
    starts = starts.copy()
    step = INITIAL_PROBES
    num_comparisons = 0
    while len(pending := np.flatnonzero((first_matches < 0) & (starts < ends))):
        step = min(step, max(PAIRS_PER_STEP // len(pending), 1))
        counts = np.minimum(ends[pending] - starts[pending], step)
        left_indices = np.repeat(pending, counts)
        right_indices = (
            starts[left_indices]
            + np.arange(len(left_indices))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        hits = np.flatnonzero(
            _compute_similarities(a, b, left_indices, right_indices, threshold)
            >= threshold
        )
        matched_indices, first_hits = np.unique(left_indices[hits], return_index=True)
        first_matches[matched_indices] = right_indices[hits[first_hits]]
        starts[pending] += counts
        step = 2 * step
        num_comparisons = num_comparisons + len(left_indices)
    return first_matches, num_comparisons


def _find_first_matches_in_tiles(
    tiles: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    heights, widths = (
        tiles[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("names", "others")
    )
    tile_indices = np.repeat(np.arange(len(tiles)), heights)
    ends = np.cumsum(widths)
    names = tiles["names"].flatten()
    candidates = tiles["others"].flatten()
    search_bounds = (ends - widths)[tile_indices], ends[tile_indices]
    first_matches, _ = find_first_matches(
        names.to_pylist(),
        candidates.field("name").to_pylist(),
        *search_bounds,
        threshold,
    )
    matched_indices = np.flatnonzero(first_matches >= 0)
    return (
        tiles.drop_columns(["names", "others"])
        .take(tile_indices[matched_indices])
        .append_column("name", names.take(matched_indices))
        .append_column(
            "other_id", candidates.field("id").take(first_matches[matched_indices])
        )
    )


def _filter_matchable(rows: DataFrame, block: Sequence[str]) -> DataFrame:
    return rows.filter(
        " AND ".join(["name != ''", *(f"{key} IS NOT NULL" for key in block)])
    )


def _tiles(
    left: DataFrame, right: DataFrame, block: Sequence[str], height: int, width: int
) -> DataFrame:
    """Split blocks into tiles of about `height` names by `width` id-sorted candidates, covering each pair once."""
    combined = left.selectExpr(
        *block, "name", "true AS is_left", "bigint(NULL) AS id"
    ).union(right.selectExpr(*block, "name", "false", "id"))
    distinct_names = (
        _filter_matchable(combined, block)
        .groupBy(*block, "is_left", "name")
        .agg(*aliased_columns(id="min(id)"))
    )
    oversized_blocks = (
        distinct_names.groupBy(*block)
        .agg(
            *aliased_columns(
                down=f"ceil(count_if(is_left) / {height})",
                across=f"ceil(count(id) / {width})",
            )
        )
        .filter("down > 1 OR across > 1")
    )
    hash_bucket = "pmod(xxhash64(name), greatest(if(is_left, down, across), 1))"
    return (
        distinct_names.join(oversized_blocks, list(block), "left")
        .selectExpr(
            "*",
            "explode(sequence(0, greatest(if(is_left, across, down), 1) - 1)) AS band",
        )
        .withColumns(
            columns(
                tile_row=f"if(is_left, {hash_bucket}, band)",
                tile_column=f"if(is_left, band, {hash_bucket})",
            )
        )
        .repartition(*block, "tile_row", "tile_column")
        .groupBy(*block, "tile_row", "tile_column")
        .agg(
            *aliased_columns(
                names="collect_list(name) FILTER (WHERE is_left)",
                others="sort_array(collect_list(struct(id, name)) FILTER (WHERE NOT is_left))",
            )
        )
        .filter("size(names) > 0 AND size(others) > 0")
        .select(*block, "names", "others")
    )


def _split_batches_by_load(
    batches: Iterator[pa.RecordBatch], load_fn: np.ufunc
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `load_fn(height, width)` sums to about `PAIRS_PER_STEP` over the tiles in each slice."""
    for batch in batches:
        loads = load_fn(
            batch["names"].value_lengths().to_numpy(),
            batch["others"].value_lengths().to_numpy(),
        )
        _, starts, counts = np.unique(
            np.cumsum(loads) // PAIRS_PER_STEP, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def _block_key_schema(tiles: DataFrame, block: Sequence[str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in tiles.dtypes if name in block)


def find_similar_names(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    threshold: float,
    names_per_tile: int = NAMES_PER_TILE,
) -> DataFrame:
    """Find the distinct name pairs within each block whose similarity is at least `threshold`.

    Both inputs need the `block` columns and `name`; `right` also needs a bigint `id`. Empty names and null keys
    never match. Returns the `block` columns, `name`, `other_name`, its lowest id as `other_id`, and `similarity`.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_matches_in_tiles(batch, threshold)
            for batch in _split_batches_by_load(batches, np.multiply)
        )

    tiles = _tiles(left, right, block, names_per_tile, names_per_tile)
    match_schema = "name string, other_name string, other_id bigint, similarity double"
    return tiles.mapInArrow(
        score_batches, f"{_block_key_schema(tiles, block)}, {match_schema}"
    )


def _probe_tiles(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    threshold: float,
    tile: tuple[int, int],
) -> DataFrame:
    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_first_matches_in_tiles(batch, threshold)
            for batch in _split_batches_by_load(batches, np.add)
        )

    tiles = _tiles(left, right, block, *tile)
    tile_matches = tiles.mapInArrow(
        probe_batches,
        f"{_block_key_schema(tiles, block)}, name string, other_id bigint",
    )
    return tile_matches.groupBy(*block, "name").agg(
        *aliased_columns(other_id="min(other_id)")
    )


def find_first_similar(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    threshold: float,
    tile: tuple[int, int] = PROBE_TILE_SHAPE,
) -> DataFrame:
    """Return the lowest `other_id` that `find_similar_names` would give per block and `name`, stopping early.

    Tiles processed in parallel cannot short-circuit each other. If a block is wider than a tile, its candidates are
    probed in id order over several passes, carrying forward only unmatched names. `right` is counted eagerly.
    """
    keys, (_, width) = [*block, "name"], tile
    if (
        _filter_matchable(right, block)
        .groupBy(*block)
        .count()
        .filter(f"count > {width}")
        .isEmpty()
    ):
        return _probe_tiles(left, right, block, threshold, tile)

    distinct_candidates = materialize(
        _filter_matchable(right, block)
        .groupBy(*keys)
        .agg(*aliased_columns(id="min(id)"))
    )
    ranked_candidates, candidate_metrics = materialize_with_metrics(
        materialize,
        number_rows_per_key(distinct_candidates, "place", block, ["id", "name"]),
        last="max(place)",
    )
    unmatched = _filter_matchable(left, block).select(*keys).distinct()
    matches = []
    lower_bound = 0
    while True:
        upper_bound = max(width, lower_bound * WAVE_GROWTH)
        candidates = ranked_candidates.filter(
            f"place > {lower_bound} AND place <= {upper_bound}"
        )
        matches.append(
            materialize(_probe_tiles(unmatched, candidates, block, threshold, tile))
        )
        unmatched, unmatched_metrics = materialize_with_metrics(
            materialize, unmatched.join(matches[-1], keys, "anti"), names="count(*)"
        )
        if upper_bound >= candidate_metrics["last"] or not unmatched_metrics["names"]:
            return reduce(DataFrame.union, matches)
        lower_bound = upper_bound
