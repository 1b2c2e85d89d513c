"""Mix sources according to target weights, with token-level precision.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, its documents are counted
by exact length, `knapsack.fit_budget` sets a quota per length, and a seeded hash selects the documents. Only a
source's length histogram is processed in a single task: n tokens have at most sqrt(2n) distinct lengths.

Sampling reduces to one hash *cutoff* per stratum (source and length). Documents are only compared with their own
cutoff, so a text is shuffled only if that cutoff cannot be broadcast or falls among duplicates of its row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, columns, literal, literals, aliased_columns
from hoofprint.llm.batches import SMALL_BATCH_CONF, flatten_bytes
from hoofprint.llm.documents import text
from hoofprint.llm.knapsack import RESERVE_TOKENS, fit_budget
from hoofprint.operators.rows import number_rows, number_rows_per_key
from hoofprint.scratch import checkpoint, materialize, materialize_with_metrics
from hoofprint.session import defaults, get_shuffle_partitions

# Broadcast size limit for cutoffs, at `CUTOFF_ROW_BYTES` plus the source name per row. The rest use a regular join.
BROADCAST_BYTES = 1 << 25
CUTOFF_ROW_BYTES = 128

_STRATUM_KEYS = ["pool", "size"]
# Wrapping the source in a struct makes the join key null-safe.
_POOL_EXPR = "struct(string(source) AS source)"
_QUOTA_SCHEMA = "pool struct<source: string>, size bigint, source_size bigint, target double, epochs int, quota bigint"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of `budget_share` times the corpus tokens, with at most `max_repeats` copies per document.

    `size` is an expression for a document's token count and defaults to its word count. Repeat counts within a source
    differ by at most one, unless that misses the target by more than the relative `tolerance`, which can happen with
    one very large document. `reserve` is passed to `knapsack.fit_budget`.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    size: Expr | None = None
    tolerance: float = 0.001
    reserve: int = RESERVE_TOKENS

    def __post_init__(self):
        if not 0 <= self.budget_share < float("inf") or self.max_repeats < 1:
            raise ValueError(
                "The budget must be finite and not negative, and max_repeats at least 1."
            )


def assign_cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = docs.selectExpr(
        "string(source) AS source", "isnull(source) AS unnamed"
    ).distinct()
    weight_expr = (
        f"array({literals(map(float, cycle))})[int((place - 1) % {len(cycle)})]"
    )
    return number_rows(sources, "place", ["unnamed", "source"]).select(
        "source", *aliased_columns(weight=weight_expr)
    )


def _compute_token_targets(
    length_counts: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess until no source exceeds its cap."""
    valid_weights = weights.selectExpr(
        f"{_POOL_EXPR} AS pool", "double(weight) AS weight"
    ).filter("weight > 0 AND weight < double('Infinity')")
    source_sizes = length_counts.groupBy("pool").agg(
        *aliased_columns(source_size="sum(size * documents)")
    )
    weighted_sources = source_sizes.join(
        valid_weights.groupBy("pool").agg(*aliased_columns(weight="sum(weight)")),
        "pool",
        "left",
    )
    sources, metrics = materialize_with_metrics(
        materialize,
        weighted_sources.fillna(0.0, ["weight"]),
        tokens="nvl(sum(source_size), 0)",
    )

    cap = f"{config.max_repeats} * source_size"
    tokens_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND {cap} <= weight * {literal(tokens_per_weight)}"
        totals = sources.selectExpr(
            f"sum(if({is_capped}, {cap}, 0))", f"sum(if({is_capped}, 0, weight))"
        )
        capped_tokens, uncapped_weight = totals.first()
        next_tokens_per_weight = (
            (config.budget_share * metrics["tokens"] - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.select(
                "pool",
                "source_size",
                *aliased_columns(
                    target=f"least({cap}, weight * {literal(tokens_per_weight)})"
                ),
            )
        tokens_per_weight = next_tokens_per_weight


def _compute_sample_counts(
    config: MixtureConfig, sizes: np.ndarray, counts: np.ndarray, target: int
) -> np.ndarray:
    """Return how many documents of each size to sample from one source, including repeats."""

    def fit_counts(available: np.ndarray, budget: int) -> np.ndarray:
        selected_counts = np.zeros_like(counts)
        selected_counts[sizes > 0] = fit_budget(
            sizes[sizes > 0], available[sizes > 0], budget, config.reserve
        )
        return selected_counts

    def absolute_error(sample_counts: np.ndarray) -> int:
        return abs(int(sizes @ sample_counts) - target)

    epochs, remainder = divmod(target, max(int(sizes @ counts), 1))
    balanced_counts = epochs * counts + fit_counts(counts, remainder)
    if absolute_error(balanced_counts) <= config.tolerance * target:
        return balanced_counts
    return min(
        balanced_counts,
        fit_counts(config.max_repeats * counts, target),
        key=absolute_error,
    )


def _compute_source_quotas(config: MixtureConfig, length_counts: pa.Table) -> pa.Table:
    """For each size in one source, compute the full `epochs` and the `quota` of documents that get an extra copy."""
    length_counts = length_counts.sort_by(
        [("first_draw", "ascending"), ("size", "ascending")]
    )
    sizes = length_counts["size"].to_numpy()
    counts = length_counts["documents"].to_numpy()
    epochs, quotas = np.divmod(
        _compute_sample_counts(
            config, sizes, counts, round(length_counts["target"][0].as_py())
        ),
        counts,
    )
    strata = length_counts.select(["pool", "size", "source_size", "target"])
    return strata.append_column("epochs", [epochs.astype(np.int32)]).append_column(
        "quota", [quotas]
    )


def _count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(in_word > prev_in_word[:-1]), offsets))
    )


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    """Return the columns for a document's `size`, source key (`pool`) and seeded hash (`draw`)."""
    size = (
        F.expr(f"greatest(bigint({config.size}), 0)")
        if config.size
        else F.arrow_udf(_count_words, "bigint")(text())
    )
    return [
        size.alias("size"),
        *aliased_columns(
            pool=_POOL_EXPR, draw=f"xxhash64({config.seed}L, doc_id, text)"
        ),
    ]


def _with_band(sampling_rows: DataFrame) -> DataFrame:
    """Bucket the hashes into equal-width ranges, so that ranking a very large stratum is spread across tasks."""
    bits = get_shuffle_partitions(sampling_rows.sparkSession).bit_length()
    return sampling_rows.withColumns(columns(band=f"shiftright(draw, {64 - bits})"))


def _find_quota_boundary(doc_counts: DataFrame, order_by: str) -> DataFrame:
    """Return each stratum's first row where cumulative `documents` exceed `quota`, with the remaining quota."""
    preceding_count = (
        f"sum(documents) OVER (PARTITION BY pool, size ORDER BY {order_by}) - documents"
    )
    remaining_quotas = doc_counts.withColumns(
        columns(quota=f"quota - ({preceding_count})")
    )
    return remaining_quotas.filter("quota >= 0 AND quota < documents").drop("documents")


def _compute_cutoffs(
    sampling_rows: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each stratum's source statistics, document count (`alike`) and hash cutoff (`cut`).

    Documents hashing below the cutoff get `epochs` + 1 copies, as do `quota` of those hashing exactly to it.
    That quota is zero unless the cutoff falls among duplicate rows.
    """
    banded = _with_band(sampling_rows)
    band_counts = materialize(
        banded.groupBy(*_STRATUM_KEYS, "band").agg(
            *aliased_columns(documents="count(*)", first_draw="min(draw)")
        )
    )
    length_counts = band_counts.groupBy(*_STRATUM_KEYS).agg(
        *aliased_columns(documents="sum(documents)", first_draw="min(first_draw)")
    )

    def compute_quotas(source_counts: pa.Table) -> pa.Table:
        return _compute_source_quotas(config, source_counts)

    quotas = (
        length_counts.join(
            _compute_token_targets(length_counts, weights, config), "pool"
        )
        .groupBy("pool")
        .applyInArrow(compute_quotas, _QUOTA_SCHEMA)
    )
    stratum_count = columns(alike="sum(documents) OVER (PARTITION BY pool, size)")
    boundary_bands = _find_quota_boundary(
        band_counts.drop("first_draw")
        .join(quotas, _STRATUM_KEYS)
        .withColumns(stratum_count),
        "band",
    )
    hash_counts = banded.groupBy(*_STRATUM_KEYS, "band", "draw").agg(
        *aliased_columns(documents="count(*)")
    )
    return (
        _find_quota_boundary(
            hash_counts.join(boundary_bands, [*_STRATUM_KEYS, "band"]), "draw"
        )
        .drop("band")
        .withColumnRenamed("draw", "cut")
    )


def _with_copies(sampling_rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join each document to its row from `_compute_cutoffs` and add its number of `copies`.

    If not all cutoffs can be broadcast, those of the largest strata are, so the remaining join has no hot key.
    """
    max_row_bytes = f"{CUTOFF_ROW_BYTES} + nvl(max(octet_length(pool.source)), 0)"
    metric_exprs = {
        "cuts": "count(*)",
        "bytes": max_row_bytes,
        "documents": "sum(alike)",
        "tied": "sum(quota)",
    }
    cutoffs, metrics = materialize_with_metrics(materialize, cutoffs, **metric_exprs)
    max_broadcast_rows = BROADCAST_BYTES // metrics["bytes"]
    count_threshold = (
        0
        if metrics["cuts"] <= max_broadcast_rows
        else metrics["documents"] // max(max_broadcast_rows, 1)
    )
    joined = sampling_rows.join(
        F.broadcast(cutoffs.filter(f"alike > {count_threshold}")), _STRATUM_KEYS, "left"
    )
    if count_threshold:
        fallback_joined = (
            joined.filter("cut IS NULL")
            .select(sampling_rows.columns)
            .join(cutoffs, _STRATUM_KEYS)
        )
        joined = joined.filter("cut IS NOT NULL").unionByName(fallback_joined)
    with_copies = joined.withColumns(columns(copies="epochs + int(draw < cut)"))
    if not metrics["tied"]:
        return with_copies

    is_tied = "draw = cut AND quota > 0"
    tied = checkpoint(
        joined.filter(is_tied).selectExpr(
            "*", "monotonically_increasing_id() AS serial"
        )
    )
    ranked_ties = number_rows_per_key(tied, "place", _STRATUM_KEYS, ["serial"])
    resolved_ties = ranked_ties.withColumns(
        columns(copies="epochs + int(place <= quota)")
    ).select(with_copies.columns)
    return with_copies.filter(f"NOT ({is_tied})").union(resolved_ties)


def _materialize_sampling_rows(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    with defaults(docs.sparkSession, SMALL_BATCH_CONF):
        return materialize(docs.select("doc_id", *_sampling_columns(config)))


def mixture_report(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Report each document's `size`, its source's `source_size` and `target`, tokens `taken`, `copies` and `source`.

    `weights` has `source` and `weight` columns; weights for the same source are summed. A source without a positive,
    finite weight has a target of zero. Null is treated as a separate source. If all sources reach their cap, the
    mixture is smaller than the budget.

    Null and negative sizes count as zero, and such documents are included only in full epochs. Duplicate rows are
    separate documents. Sampling depends on the seed, IDs and texts, not on row order or partitioning.
    """
    sampling_rows = _materialize_sampling_rows(docs, config)
    return _with_copies(
        sampling_rows, _compute_cutoffs(sampling_rows, weights, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "pool.source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Build the mixture, repeating each document according to its `copies` in `mixture_report`."""
    sampling_rows = docs.select(
        F.struct("*").alias("document"), *_sampling_columns(config)
    )
    with_copies = _with_copies(
        sampling_rows,
        _compute_cutoffs(_materialize_sampling_rows(docs, config), weights, config),
    )
    return with_copies.selectExpr(
        "explode(array_repeat(document, copies)) AS document"
    ).select("document.*")
