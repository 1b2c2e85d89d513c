"""Pedigree and progeny reports. Parentage is resolved by majority vote across result lines."""

from pyspark.sql import DataFrame

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.operators import graph
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics

SIRE, DAM = 1, 2
INBREEDING_GENERATIONS = 5


def build_parent_edges(runs: DataFrame) -> DataFrame:
    """Build child-to-parent edges, flagged SIRE or DAM, by majority vote. Ties go to the lowest id.

    Each run counts as a vote for its horse's sire and dam and, through the damsire, for the dam's sire.
    """
    votes_expr = f"stack(3, horse_id, {SIRE}, sire_id, horse_id, {DAM}, dam_id, dam_id, {SIRE}, damsire_id)"
    return (
        runs.selectExpr(f"{votes_expr} AS (node, flag, parent)")
        .filter("node != parent")
        .groupBy("node", "flag", "parent")
        .agg(*aliased_columns(votes="count(*)"))
        .groupBy("node", "flag")
        .agg(*aliased_columns(parent="min_by(parent, struct(-votes, parent))"))
    )


def known_ancestors(runs: DataFrame) -> DataFrame:
    """Return each horse's ancestors at any depth, with the minimum distance in generations and the pedigree side."""
    side_expr = (
        f"CASE flag WHEN {SIRE} THEN 'sire' WHEN {DAM} THEN 'dam' ELSE 'both' END"
    )
    return graph.find_ancestors(build_parent_edges(runs)).select(
        *aliased_columns(
            horse_id="node", ancestor_id="ancestor", generations="steps", side=side_expr
        )
    )


def inbreeding(runs: DataFrame, generations: int = INBREEDING_GENERATIONS) -> DataFrame:
    """Find ancestors on both sides of a pedigree within `generations`, with minimum depth and path count per side."""
    side_conditions = {"sire": f"flag = {SIRE}", "dam": f"flag = {DAM}"}
    return (
        graph.find_paths(build_parent_edges(runs), generations)
        .filter("node != ancestor")
        .groupBy(*aliased_columns(horse_id="node", ancestor_id="ancestor"))
        .agg(
            *aliased_columns(
                **{
                    f"{side}_generation": f"min(steps) FILTER (WHERE {condition})"
                    for side, condition in side_conditions.items()
                }
            ),
            *aliased_columns(
                **{
                    f"{side}_paths": f"int(count_if({condition}))"
                    for side, condition in side_conditions.items()
                }
            ),
        )
        .filter("sire_paths > 0 AND dam_paths > 0")
    )


def dam_families(runs: DataFrame) -> DataFrame:
    """Assign each horse to a family: its connected component over dam edges, identified by the lowest horse id."""
    runs = materialize(
        runs.filter("horse_id IS NOT NULL").select(
            "horse_id", "sire_id", "dam_id", "damsire_id", "won"
        )
    )
    dam_edges = build_parent_edges(runs).filter(f"flag = {DAM}")
    horses = materialize(
        runs.selectExpr("horse_id AS node", "NULL AS parent", "won")
        .union(
            dam_edges.selectExpr("stack(2, node, parent, false, parent, NULL, false)")
        )
        .groupBy("node")
        .agg(*aliased_columns(parent="nvl(max(parent), node)", wins="count_if(won)"))
    )
    members = graph.components(horses).join(horses, "node")
    families = members.groupBy("component").agg(
        *aliased_columns(
            family_id="min(node)", family_size="count(*)", family_wins="sum(wins)"
        )
    )
    families, metrics = materialize_with_metrics(
        materialize, families, total="sum(family_size)"
    )
    hot_keys = find_hot_keys(
        families.selectExpr("component", "family_size AS count"),
        ["component"],
        metrics["total"],
    )
    return (
        salted_join(members, families, ["component"], ["node"], hot=hot_keys)
        .withColumns(columns(horse_id="node"))
        .select("horse_id", "family_id", "family_size", "family_wins")
    )


def progeny_records(runs: DataFrame) -> DataFrame:
    """Aggregate progeny results per sire and damsire. Pre-aggregating per horse reduces skew from popular sires."""
    unpivot_expr = (
        "stack(2, 'sire', sire_id, 'damsire', damsire_id) AS (relation, ancestor_id)"
    )
    horse_totals = (
        runs.selectExpr(
            unpivot_expr, "horse_id", "won", "pattern", "prize", "dist_f", "rpr"
        )
        .filter("ancestor_id IS NOT NULL")
        .groupBy("relation", "ancestor_id", "horse_id")
        .agg(
            *aliased_columns(
                runs="count(*)",
                wins="count_if(won)",
                pattern_wins="count_if(won AND pattern IS NOT NULL)",
                prize="sum(nvl(prize, 0))",
                won_furlongs="sum(dist_f) FILTER (WHERE won)",
                measured_wins="count(dist_f) FILTER (WHERE won)",
                best_rpr="max(rpr)",
            )
        )
    )
    rated_filter = "FILTER (WHERE best_rpr IS NOT NULL AND horse_id IS NOT NULL)"
    return horse_totals.groupBy("relation", "ancestor_id").agg(
        *aliased_columns(
            runs="sum(runs)",
            wins="sum(wins)",
            horses="count(horse_id)",
            winners="count(horse_id) FILTER (WHERE wins > 0)",
            pattern_wins="sum(pattern_wins)",
            prize="sum(prize)",
            mean_win_furlongs="try_divide(sum(won_furlongs), sum(measured_wins))",
            best_horse_id=f"min_by(horse_id, struct(-best_rpr, horse_id)) {rated_filter}",
        )
    )
