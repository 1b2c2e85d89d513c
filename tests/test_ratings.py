"""Test the iterative ratings and head-to-head counts against brute-force pairwise implementations."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from hoofprint.analysis import ratings
from hoofprint.analysis.head_to_head import head_to_head
from hoofprint.analysis.queries import (
    collateral_form_ratings,
    horse_form_pagerank,
    jockey_elo_ratings,
)
from hoofprint.archive.captures import load_archived_runs
from hoofprint.operators import rows
from hoofprint.sources.tables import Tables
from tests.builders import header, line, write_tables
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_records,
    collect_tuples,
)
from tests.scans import find_nodes_with_column, session_without_aqe


def fields(data_dir, *required_columns):
    """Return runs grouped by race, excluding runs with a null in any required column."""
    runs_by_race = defaultdict(list)
    for run in run_reference_query("typed_runs", data_dir):
        if all(run[column] is not None for column in required_columns):
            runs_by_race[run["race_id"]].append(run)
    return list(runs_by_race.values())


def test_pagerank_matches_power_iteration_on_adjacency_matrix(spark, awkward):
    races = fields(awkward, "horse_id", "place")
    horses = sorted({run["horse_id"] for race in races for run in race})
    adjacency = np.zeros((len(horses), len(horses)))
    for race in races:
        for loser, winner in itertools.permutations(race, 2):
            if (
                loser["place"] > winner["place"]
                and loser["horse_id"] != winner["horse_id"]
            ):
                adjacency[
                    horses.index(loser["horse_id"]), horses.index(winner["horse_id"])
                ] += 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(len(horses), 1 / len(horses))
    for _ in range(20):
        scores = 0.15 / len(horses) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    expected = [
        {"horse_id": horse, "beaten": int(beaten), "score": float(score)}
        for horse, beaten, score in zip(horses, adjacency.sum(axis=0), scores)
    ]
    assert_same_rows(collect_records(horse_form_pagerank(spark, awkward)), expected)


def test_pagerank_distributes_dangling_node_score_evenly_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    data_dir = write_tables(
        tmp_path,
        race_headers=[header(1, 1)],
        runner_lines=[line(1, n, horse_id=n) for n in (1, 2)],
    )
    pagerank_df = ratings.compute_form_pagerank(
        load_archived_runs(Tables(spark, data_dir)), passes=1
    )
    assert collect_tuples(pagerank_df) == [
        (1, 1, pytest.approx(0.075 + 0.85 * 0.75)),
        (2, 0, pytest.approx(0.075 + 0.85 * 0.25)),
    ]


def test_collateral_ratings_match_closed_form_solution(spark, awkward):
    races = fields(awkward, "horse_id", "place", "ovr_btn")
    runs = [(race_idx, run) for race_idx, race in enumerate(races) for run in race]
    run_counts = Counter(run["horse_id"] for _, run in runs)
    horses = list(run_counts)
    design = np.zeros((len(runs), len(horses) + len(races)))
    for run_idx, (race_idx, run) in enumerate(runs):
        design[run_idx, [horses.index(run["horse_id"]), len(horses) + race_idx]] = -1, 1
    lengths_behind = np.array([min(run["ovr_btn"], 30) for _, run in runs])
    solution = np.linalg.solve(
        design.T @ design + np.diag([2] * len(horses) + [0] * len(races)),
        design.T @ lengths_behind,
    )
    expected = [
        {"horse_id": horse, "runs": run_counts[horse], "rating": 100 + float(ability)}
        for horse, ability in zip(horses, solution)
    ]
    assert_same_rows(
        collect_records(collateral_form_ratings(spark, awkward)),
        expected,
        tolerance=2e-8,
    )


@pytest.mark.parametrize("rivals_per_tile", [3, 256])
def test_elo_matches_pairwise_reference(spark, awkward, rivals_per_tile):
    races = sorted(
        fields(awkward, "jockey_id", "place"), key=lambda race: race[0]["race_date"]
    )
    elo_by_jockey = defaultdict(lambda: 1500.0)
    expected = []
    for year, year_races in itertools.groupby(
        races, key=lambda race: race[0]["race_date"].year
    ):
        residuals_by_jockey = defaultdict(list)
        for race in year_races:
            for run in race:
                jockey_id = run["jockey_id"]
                pairwise_residuals = [
                    (1 + np.sign(rival["place"] - run["place"])) / 2
                    - 1
                    / (
                        1
                        + 10
                        ** (
                            (
                                elo_by_jockey[rival["jockey_id"]]
                                - elo_by_jockey[jockey_id]
                            )
                            / 400
                        )
                    )
                    for rival in race
                    if rival["jockey_id"] != jockey_id
                ]
                if pairwise_residuals:
                    residuals_by_jockey[jockey_id].append(
                        float(np.mean(pairwise_residuals))
                    )
        for jockey, residuals in residuals_by_jockey.items():
            elo_by_jockey[jockey] += 400 * sum(residuals) / (len(residuals) + 20)
            expected.append(
                {
                    "jockey_id": jockey,
                    "year": year,
                    "rides": len(residuals),
                    "rating": elo_by_jockey[jockey],
                }
            )
    assert_same_rows(
        collect_records(
            ratings.compute_elo_ratings(
                load_archived_runs(Tables(spark, awkward)), rivals_per_tile
            )
        ),
        expected,
    )


def test_head_to_head_is_exact_for_races_too_large_to_expand_into_pairs(spark, awkward):
    head_to_head_df = head_to_head(
        load_archived_runs(Tables(spark, awkward)), largest_field=6
    )
    assert_same_rows(
        collect_records(head_to_head_df),
        run_reference_query("horse_head_to_head", awkward),
    )


@pytest.mark.parametrize(
    "query", [horse_form_pagerank, collateral_form_ratings, jockey_elo_ratings]
)
def test_ratings_are_empty_without_placed_runs(spark, tmp_path, query):
    faller = line(1, 1, pos="F", horse_id=1, jockey_id=1)
    assert (
        query(
            spark,
            write_tables(tmp_path, race_headers=[header(1, 1)], runner_lines=[faller]),
        ).collect()
        == []
    )


@pytest.mark.parametrize("query", [collateral_form_ratings, horse_form_pagerank])
def test_iterations_do_not_shuffle_or_sort_runs_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, query
):
    def checkpoint_spy(state_df, original_checkpoint=ratings.checkpoint):
        shuffle_and_sort_counts.append(
            len(
                find_nodes_with_column(state_df, "Exchange", "race_id")
                + find_nodes_with_column(state_df, "Sort", "race_id")
            )
        )
        return original_checkpoint(state_df)

    shuffle_and_sort_counts = []
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ratings, "checkpoint", checkpoint_spy)
    lines = [
        line(race, n, horse_id=race + n, margin=str(n - 1))
        for race in (1, 2)
        for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, race_headers=[header(1, 1), header(2, 2)], runner_lines=lines
    )
    assert query(session_without_aqe(spark), data_dir).count() == 3
    assert len(shuffle_and_sort_counts) > 1 and not any(shuffle_and_sort_counts)
