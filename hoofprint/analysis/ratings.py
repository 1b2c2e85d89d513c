"""Iterative ratings computed over the full graph of races.

None of the algorithms enumerates the pairs of runners in a race. Each iteration joins the current ratings to the
runs, combines them with a window over each race, aggregates per horse or jockey, and checkpoints the result.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.operators.rows import broadcast_if_small, never_broadcast
from hoofprint.scratch import checkpoint, materialize, materialize_with_metrics

DAMPING = 0.85
PAGERANK_ITERATIONS = 20

BASE_RATING = 100
MAX_MARGIN = 30
# Regularisation weight that shrinks a lightly raced horse's rating towards the mean.
SHRINKAGE = 2
RATING_TOLERANCE = 1e-7

ELO_INITIAL_RATING = 1500
ELO_SCALE = 400
ELO_DAMPING_RIDES = 20
RIVALS_PER_TILE = 256

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

# Including the block in the window key lets Spark reuse the existing partitioning and avoid a shuffle.
BLOCK_RACE_KEY = "block, race_id"


@dataclass(frozen=True)
class _PartitionedEntries:
    """Entries partitioned into `count` blocks of complete races, which stay fixed across iterations.

    An iteration shuffles one value per (horse, block) pair in each direction. Blocks are date ranges, so a career
    spans few of them, and even a horse with very many runs sends only one value to each block.
    """

    entries: DataFrame
    count: int

    def with_values(self, horses: DataFrame, **values: Expr) -> DataFrame:
        """Join per-horse `values` onto the entries. `horses` must have a `blocks` array column."""
        block_values = horses.select(
            "horse_id", *aliased_columns(**values, block="explode(blocks)")
        )
        return self.entries.join(
            block_values.repartitionById(self.count, "block").hint("shuffle_hash"),
            ["block", "horse_id"],
        )


@contextmanager
def _cache_by_race(
    entries: DataFrame, *sort_cols: str
) -> Iterator[_PartitionedEntries]:
    """Materialize and cache entries, partitioned by block and sorted by race, to avoid repeated shuffles and sorts."""
    materialized, metrics = materialize_with_metrics(
        materialize, entries, rows="count(*)"
    )
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        2,
        min(parallelism, metrics["rows"] // MIN_ROWS_PER_TASK),
        metrics["rows"] // MAX_ROWS_PER_TASK,
    )
    partitioned = materialized.repartitionByRange(
        num_blocks, "race_date", "race_id"
    ).drop("race_date")
    with_block_id = materialize(
        partitioned.withColumns(columns(block="spark_partition_id()"))
    )
    cached = (
        with_block_id.repartitionById(num_blocks, "block")
        .sortWithinPartitions("block", "race_id", *sort_cols)
        .persist()
    )
    try:
        yield _PartitionedEntries(cached, num_blocks)
    finally:
        cached.unpersist()


def _aggregate_by_horse(entries: DataFrame, **measures: Expr) -> DataFrame:
    """Return one row per horse, with the `blocks` it ran in and the sum of each measure over its entries."""
    sums = aliased_columns(**{name: f"sum({name})" for name in measures})
    block_totals = (
        entries.select("block", "horse_id", *aliased_columns(**measures))
        .groupBy("block", "horse_id")
        .agg(*sums)
    )
    return block_totals.groupBy("horse_id").agg(
        *aliased_columns(blocks="collect_list(block)"), *sums
    )


def _with_entry_sum(
    horses: DataFrame, entries: DataFrame, name: str, amount: Expr
) -> DataFrame:
    """Add or replace the column `name` with the sum of `amount` over each horse's entries."""
    sums = (
        entries.select("horse_id", *aliased_columns(amount=amount))
        .groupBy("horse_id")
        .agg(*aliased_columns(**{name: "sum(amount)"}))
    )
    return horses.drop(name).join(never_broadcast(sums), "horse_id")


def compute_form_pagerank(
    runs: DataFrame, passes: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank over edges from each placed horse to every horse that finished ahead of it.

    A run's inflow is the cumulative sum of contributions from the runners behind it, excluding the horse's own.
    """

    def sum_behind(amount: str, partition_key: str) -> str:
        frame = "ORDER BY height RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"nvl(sum({amount}) OVER (PARTITION BY {partition_key} {frame}), 0)"

    rank_within = "rank() OVER (PARTITION BY {} ORDER BY place)".format
    placed_runs = runs.dropna(subset=["horse_id", "place"]).withColumns(
        columns(height="-place")
    )
    edge_counts = aliased_columns(
        ahead=f"{rank_within('capture_id')} - {rank_within('capture_id, horse_id')}",
        all_behind=sum_behind("1", "capture_id"),
        own_behind=sum_behind("1", "capture_id, horse_id"),
    )
    inflow_expr = f"{sum_behind('gift', BLOCK_RACE_KEY)} - own_behind * gift"
    with _cache_by_race(
        placed_runs.select("race_id", "race_date", "horse_id", "height", *edge_counts),
        "height",
    ) as blocks:
        degrees = _aggregate_by_horse(
            blocks.entries, lost="ahead", beaten="all_behind - own_behind"
        )
        horses, metrics = materialize_with_metrics(
            checkpoint, degrees, horses="count(*)"
        )
        num_horses = max(metrics["horses"], 1)
        score_expr = literal(1 / num_horses)
        for _ in range(passes):
            contributions = blocks.with_values(
                horses, gift=f"nvl(try_divide({score_expr}, lost), 0)"
            )
            inflows = _with_entry_sum(horses, contributions, "received", inflow_expr)
            horses, metrics = materialize_with_metrics(
                checkpoint, inflows, received="nvl(sum(received), 0)"
            )
            # Scores sum to 1, so any mass not propagated along an edge is redistributed uniformly.
            score_expr = f"({literal((1 - DAMPING * metrics['received']) / num_horses)} + {literal(DAMPING)} * received)"
    return horses.select("horse_id", "beaten", *aliased_columns(score=score_expr))


def compute_collateral_ratings(
    runs: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Estimate each horse's ability in lengths by ridge regression on `race level - ability = lengths behind`.

    With the race levels eliminated, the system is symmetric and diagonally dominant by a margin of SHRINKAGE.
    The error in any rating is therefore bounded by the largest residual divided by SHRINKAGE, which gives the
    convergence criterion. The solver is the Chronopoulos and Gear (1989) variant of preconditioned conjugate
    gradients, which needs one pass over the data and one global aggregation per iteration.
    """
    margins = runs.dropna(subset=["horse_id", "place", "ovr_btn"]).select(
        "race_id",
        "race_date",
        "horse_id",
        *aliased_columns(behind=f"least(ovr_btn, {MAX_MARGIN})"),
    )
    race_window = f"OVER (PARTITION BY {BLOCK_RACE_KEY})"
    with _cache_by_race(margins) as blocks:
        measures = {
            "runs": "1",
            "diagonal": f"1 - 1 / count(*) {race_window}",
            "residual": f"avg(behind) {race_window} - behind",
        }
        initial_state = _aggregate_by_horse(blocks.entries, **measures).withColumns(
            columns(
                diagonal=f"{SHRINKAGE} + diagonal",
                ability="0D",
                direction="0D",
                direction_image="0D",
            )
        )
        state = checkpoint(initial_state)
        scaled_residual = "(residual / diagonal)"
        matvec = f"((runs + {SHRINKAGE}) * residual / diagonal - field_means)"
        prev_norm_sq = prev_step_size = None
        while True:
            with_field_means = _with_entry_sum(
                state,
                blocks.with_values(state, guess=scaled_residual),
                "field_means",
                f"avg(guess) {race_window}",
            )
            state, metrics = materialize_with_metrics(
                checkpoint,
                with_field_means,
                worst="nvl(max(abs(residual)), 0)",
                size=f"sum(residual * {scaled_residual})",
                curvature=f"sum({matvec} * {scaled_residual})",
            )
            if metrics["worst"] <= SHRINKAGE * tolerance:
                return state.select(
                    "horse_id",
                    "runs",
                    *aliased_columns(rating=f"{BASE_RATING} + ability"),
                )
            beta = metrics["size"] / prev_norm_sq if prev_norm_sq else 0.0
            step_size = metrics["size"] / (
                metrics["curvature"]
                - (beta * metrics["size"] / prev_step_size if prev_step_size else 0)
            )
            prev_norm_sq, prev_step_size = metrics["size"], step_size
            direction = f"({scaled_residual} + {literal(beta)} * direction)"
            direction_matvec = f"({matvec} + {literal(beta)} * direction_image)"
            state = state.withColumns(
                columns(
                    direction=direction,
                    direction_image=direction_matvec,
                    ability=f"ability + {literal(step_size)} * {direction}",
                    residual=f"residual - {literal(step_size)} * {direction_matvec}",
                )
            )


def _apply_yearly_elo_update(
    entries: DataFrame, ratings: DataFrame, num_jockeys: int
) -> DataFrame:
    """Return every jockey's rating after one year of races, with their ride count for that year.

    An entry's expected score is summed over an array of its race's ratings. Oversized fields are split into tiles
    to bound the array size and spread the race across tasks. Between a jockey's own rides, both the actual and
    the expected scores average 0.5, so they cancel out.
    """
    tile_ratings_expr = "collect_list(if(tile = own_tile, struct(rating, rides), NULL)) OVER (PARTITION BY race_id, tile)"
    expected_score_expr = (
        f"other.rides / (1 + power(10, (other.rating - rating) / {ELO_SCALE}))"
    )
    score_diff_expr = f"(if(tile = 0, result, 0) - rides * aggregate(others, 0D, (sum, other) -> sum + {expected_score_expr})) / rivals"
    rating_delta_expr = (
        f"{ELO_SCALE} * sum(surprise) / (sum(counted) + {ELO_DAMPING_RIDES})"
    )
    return (
        entries.join(
            broadcast_if_small(ratings.select("jockey_id", "rating"), num_jockeys),
            "jockey_id",
            "left",
        )
        .withColumns(
            columns(
                rating=f"nvl(rating, {ELO_INITIAL_RATING})",
                tile="explode(sequence(0, tiles - 1))",
            )
        )
        .withColumns(columns(others=tile_ratings_expr))
        .select(
            "jockey_id",
            "rating",
            *aliased_columns(
                counted="if(tile = 0, rides, 0)", surprise=score_diff_expr
            ),
        )
        .union(ratings.selectExpr("jockey_id", "rating", "0", "0D"))
        .groupBy("jockey_id")
        .agg(
            *aliased_columns(
                rides="sum(counted)", rating=f"max(rating) + {rating_delta_expr}"
            )
        )
    )


def _build_elo_entries(runs: DataFrame, rivals_per_tile: int) -> DataFrame:
    """Return one row per race and jockey with at least one rival. `result` scores 1 per run beaten and 0.5 per tie."""
    race_partition = "PARTITION BY capture_id"
    place_desc_window = f"OVER ({race_partition} ORDER BY place DESC)"
    return (
        runs.dropna(subset=["jockey_id", "place"])
        .withColumns(
            columns(
                result=f"(rank() {place_desc_window} - 1 + count(*) {place_desc_window}) / 2",
                year="year(race_date)",
            )
        )
        .groupBy("capture_id", "race_id", "jockey_id", "year")
        .agg(*aliased_columns(rides="count(*)", result="sum(result)"))
        .withColumns(
            columns(
                rivals=f"sum(rides) OVER ({race_partition}) - rides",
                tiles=f"ceil(count(*) OVER ({race_partition}) / {rivals_per_tile})",
                own_tile=f"(row_number() OVER ({race_partition} ORDER BY jockey_id) - 1) div {rivals_per_tile}",
            )
        )
        .filter("rivals > 0")
    )


def compute_elo_ratings(
    runs: DataFrame, rivals_per_tile: int = RIVALS_PER_TILE
) -> DataFrame:
    """Compute each jockey's year-end Elo rating for every year they rode, scoring races with start-of-year ratings."""
    materialize_by_year = partial(materialize, partition_by="year")
    entries, entry_metrics = materialize_with_metrics(
        materialize_by_year,
        _build_elo_entries(runs, rivals_per_tile),
        years="collect_set(year)",
    )
    ratings = entries.selectExpr("jockey_id", "0L AS rides", "0D AS rating").limit(0)
    num_jockeys = 0
    history = [ratings.selectExpr("jockey_id", "0 AS year", "rides", "rating")]
    for year in sorted(entry_metrics["years"]):
        updated = _apply_yearly_elo_update(
            entries.filter(f"year = {year}"), ratings, num_jockeys
        )
        ratings, rating_metrics = materialize_with_metrics(
            checkpoint, updated, jockeys="count(*)"
        )
        num_jockeys = rating_metrics["jockeys"]
        history.append(
            ratings.filter("rides > 0").selectExpr(
                "jockey_id", f"{year}", "rides", "rating"
            )
        )
    return reduce(DataFrame.union, history)
