"""Exact top-k vector search with coarse-to-fine pruning on segment means and standard deviations.

When two vectors are split into the same segments, their squared distance over a segment of n components is at least
n * ((difference of means)^2 + (difference of standard deviations)^2). Finer segments give a tighter bound. Since
|x - y|^2 = |x|^2 + |y|^2 - 2 x.y, a lower bound on the distance gives an upper bound on the inner product. A pair
is pruned at the first resolution level that shows it cannot reach the query's current k-th best score.

The search is tiled over blocks of queries and candidates. Each task holds one query block, sized to fit in memory,
and streams the candidates, so neither side is broadcast and each task emits at most k rows per query.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoofprint.functions.sql import aliased_columns
from hoofprint.scratch import materialize, materialize_with_metrics

METRICS = ("inner_product", "euclidean")
# Candidates are shuffled once per query block.
QUERY_BLOCK_BYTES = 1 << 26
QUERY_BLOCK_ROWS = 1 << 18
CANDIDATE_BLOCK_ROWS = 1 << 17
# Maximum number of candidates and queries compared in one vectorised step.
STEP_ROWS = 512
STEP_QUERIES = 1024
# Growth factor of the segment count between resolution levels. Also the minimum segment length.
REFINEMENT_FACTOR = 4
# Above this fraction of unpruned pairs, a dense matrix product is faster than selecting individual pairs.
DENSE_FRACTION = 1 / 64
ROUNDING_TOLERANCE = 1e-9
# Integer-valued vectors whose squared norms sum to less than this have exact scores in double precision.
EXACT_DOUBLE_LIMIT = 2.0**52


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so their distances lower-bound the true distances."""
    boundaries = np.arange(segments + 1) * vectors.shape[1] // segments
    lengths = np.diff(boundaries)
    means = np.add.reduceat(vectors, boundaries[:-1], axis=1) / lengths
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, lengths, axis=1)) ** 2, boundaries[:-1], axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)])


def _build_resolution_levels(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment statistics from coarse to fine, followed by the original vectors."""
    levels, segments = [], 1
    while segments * REFINEMENT_FACTOR <= vectors.shape[1]:
        levels.append(segment_statistics(vectors, segments))
        segments *= REFINEMENT_FACTOR
    return [*levels, vectors]


class BlockSearch:
    """Tracks the running top-k candidates for each query in a block. Higher scores are better.

    For integer-valued vectors (`whole`), the rounding error of a score beyond double precision is stored as its
    remainder.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        metric: str,
        whole: bool = False,
    ):
        self.query_ids = query_ids
        self.whole = whole
        self.levels = _build_resolution_levels(queries)
        self.squares = (queries**2).sum(axis=1)
        self.euclidean = metric == "euclidean"
        self.scores = np.full((len(queries), k), -np.inf)
        self.remainders = np.zeros((len(queries), k))
        self.ids = np.zeros((len(queries), k), np.int64)
        self.candidates_seen = 0
        self.pairs_surviving = 0

    def offer(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        levels: list[np.ndarray] | None = None,
    ) -> None:
        """Update the top k with a batch of candidates, reusing precomputed resolution `levels` if given.

        The first chunks are small because there is no pruning threshold yet.
        """
        levels, start = levels or _build_resolution_levels(vectors), 0
        while start < len(ids):
            chunk = slice(
                start,
                start + min(STEP_ROWS, self.candidates_seen + self.scores.shape[1]),
            )
            self._admit(
                *self._contenders(ids[chunk], [level[chunk] for level in levels])
            )
            self.candidates_seen += len(ids[chunk])
            start = chunk.stop

    def _contenders(
        self, ids: np.ndarray, levels: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, candidate id, score and remainder of each pair not pruned at any level."""
        sq_norm_sums = self.squares[:, None] + (levels[-1] ** 2).sum(axis=1)
        kth_scores = self.scores[:, -1:]
        thresholds = (
            (kth_scores + sq_norm_sums) / 2 if self.euclidean else kth_scores
        ) - ROUNDING_TOLERANCE * sq_norm_sums
        active = self.query_ids[:, None] != ids
        products = np.zeros(active.shape)
        for query_level, candidate_level in zip(self.levels, levels):
            n_active = np.count_nonzero(active)
            if n_active > DENSE_FRACTION * active.size:
                products = query_level @ candidate_level.T
            else:
                for column in np.flatnonzero(active.any(axis=0)):
                    rows = np.flatnonzero(active[:, column])
                    products[rows, column] = query_level[rows] @ candidate_level[column]
            active &= products >= thresholds
        self.pairs_surviving += n_active
        rows, columns = np.nonzero(active)
        products = products[rows, columns]
        sq_norm_sums = sq_norm_sums[rows, columns]
        scores = 2 * products - sq_norm_sums if self.euclidean else products
        remainders = np.zeros(len(rows))
        for pair in np.flatnonzero(self.whole & (sq_norm_sums >= EXACT_DOUBLE_LIMIT)):
            scores[pair], remainders[pair] = self._whole_score(
                self.levels[-1][rows[pair]], levels[-1][columns[pair]]
            )
        return rows, ids[columns], scores, remainders

    def _whole_score(
        self, query: np.ndarray, vector: np.ndarray
    ) -> tuple[float, float]:
        pairs = zip(map(int, query), map(int, vector))
        score = sum(-((a - b) ** 2) if self.euclidean else a * b for a, b in pairs)
        return float(score), float(score - int(float(score)))

    def _admit(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        remainders: np.ndarray,
    ) -> None:
        current = (self.ids, self.scores, self.remainders)
        kth_ids, kth_scores, kth_remainders = (values[rows, -1] for values in current)
        margin = np.where(
            scores == kth_scores, remainders - kth_remainders, scores - kth_scores
        )
        is_better = (margin > 0) | ((margin == 0) & (ids < kth_ids))
        updated_rows = np.unique(rows[is_better])
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(updated_rows, k), rows[is_better]])
        ids, scores, remainders = merged = [
            np.concatenate([old[updated_rows].ravel(), new[is_better]])
            for old, new in zip(current, (ids, scores, remainders))
        ]
        order = np.lexsort((ids, -remainders, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        for old, new in zip(current, merged):
            old[updated_rows] = new[top_indices]

    def found(self) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self.scores > -np.inf)
        values = (
            array[rows, ranks] for array in (self.ids, self.scores, self.remainders)
        )
        return pa.record_batch(
            [self.query_ids[rows], *values],
            names=["query_id", "vec_id", "score", "remainder"],
        )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    dimensions = pc.list_value_length(batch["embedding"])
    for dimension in pc.unique(dimensions).to_pylist():
        group = batch.filter(pc.equal(dimensions, dimension))
        vectors = (
            pc.list_flatten(group["embedding"])
            .to_numpy()
            .reshape(len(group), dimension)
        )
        yield dimension, group["vec_id"].to_numpy(), vectors


def _search_tile(
    start: Callable[..., BlockSearch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one tile, reusing candidate statistics across queries. Query rows must precede candidate rows."""
    searches = defaultdict(list)
    for batch in batches:
        for dimension, ids, vectors in _group_by_dimension(
            batch.filter(batch["is_query"])
        ):
            chunks = (
                slice(offset, offset + STEP_QUERIES)
                for offset in range(0, len(ids), STEP_QUERIES)
            )
            searches[dimension] += (
                start(ids[chunk], vectors[chunk]) for chunk in chunks
            )
        for dimension, ids, vectors in _group_by_dimension(
            batch.filter(pc.invert(batch["is_query"]))
        ):
            levels = _build_resolution_levels(vectors)
            for search in searches[dimension]:
                search.offer(ids, vectors, levels)
    yield from (search.found() for group in searches.values() for search in group)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    query_block_rows: int = QUERY_BLOCK_ROWS,
    candidate_block_rows: int = CANDIDATE_BLOCK_ROWS,
    whole: bool = False,
) -> DataFrame:
    """Return each query's top k candidates, or all if there are fewer, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. Results are ranked by inner
    product (descending) or squared Euclidean distance (ascending), with ties broken by the smaller id. Scores are
    doubles by default. If all components are integers representable as doubles, set `whole` to get exact 64-bit
    integer scores. A score that overflows is null but is still ranked by its 106 most significant bits.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Each query is compared with
    candidates of the same dimension, excluding those with its own id. Duplicate candidates are preserved; queries
    are deduplicated by id, keeping the greatest vector. If either input is empty, the result is empty.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {METRICS}.")
    deduplicated = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(*aliased_columns(embedding="max(embedding)"))
    )
    queries, stats = materialize_with_metrics(
        materialize,
        deduplicated,
        rows="count(*)",
        bytes="nvl(sum(8 * size(embedding)), 0)",
    )
    query_blocks = math.ceil(
        max(1, stats["rows"] / query_block_rows, stats["bytes"] / QUERY_BLOCK_BYTES)
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = math.ceil(
        max(candidates.count() / candidate_block_rows, parallelism / query_blocks)
    )
    n_tiles = query_blocks * candidate_blocks

    first_tile = f"pmod(hash(vec_id), {query_blocks}) * {candidate_blocks}"
    query_rows = queries.selectExpr(
        "*",
        "true AS is_query",
        f"explode(sequence({first_tile}, {first_tile} + {candidate_blocks - 1})) AS tile",
    )
    first_tile = f"pmod(hash(vec_id, embedding), {candidate_blocks})"
    candidate_rows = _filter_valid_vectors(candidates).selectExpr(
        "*",
        "false AS is_query",
        f"explode(sequence({first_tile}, {n_tiles - 1}, {candidate_blocks})) AS tile",
    )
    search = partial(
        _search_tile, partial(BlockSearch, k=k, metric=metric, whole=whole)
    )
    tile_results = (
        query_rows.union(candidate_rows)
        .repartitionById(n_tiles, "tile")
        .sortWithinPartitions("is_query", ascending=False)
        .mapInArrow(
            search, "query_id bigint, vec_id bigint, score double, remainder double"
        )
    )
    score = (
        "if(abs(score) < pow(2, 63), bigint(score) + bigint(remainder), NULL)"
        if whole
        else "score"
    )
    return tile_results.selectExpr(
        "query_id",
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, remainder DESC, vec_id) AS rank",
        "vec_id",
        (
            f"if(score < 0, -{score}, 0) AS score"
            if metric == "euclidean"
            else f"{score} AS score"
        ),
    ).filter(f"rank <= {k}")
