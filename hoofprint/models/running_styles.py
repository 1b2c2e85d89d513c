"""Identify running styles by clustering horses on the opening phrases of their in-running comments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hoofprint.functions.sql import columns, aliased_columns
from hoofprint.functions.text import substring_before, collapse_whitespace
from hoofprint.operators.rows import number_rows
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics
from hoofprint.session import run_concurrently

NUM_STYLES = 4
MIN_COMMENTS = 5
NUM_TOP_OPENINGS = 5
# A single k-means initialisation can merge two styles and split a third, so keep the best of several seeds.
SEEDS = (1, 2, 3)


def _count_openings(runs: DataFrame) -> DataFrame:
    return (
        runs.filter("horse_id IS NOT NULL")
        .groupBy(
            "horse_id",
            *aliased_columns(
                opening=collapse_whitespace(
                    f"lower({substring_before('comment_text', ',')})"
                )
            ),
        )
        .agg(*aliased_columns(uses="count(*)"))
    )


def build_opening_profiles(opening_counts: DataFrame) -> DataFrame:
    """Build a sparse vector of relative opening-phrase frequencies for each horse with enough comments."""
    vocabulary, metrics = materialize_with_metrics(
        materialize,
        opening_counts.groupBy("opening").count(),
        openings="count(*)",
        total="sum(count)",
    )
    vector_size = max(1, metrics["openings"])
    feature_indices = number_rows(vocabulary, "rank", ["opening"]).selectExpr(
        "opening", "int(rank - 1) AS dimension"
    )
    # Spark has no SQL constructor for a sparse vector, but can parse one from the JSON of its four fields.
    vector_json = f"""to_json(named_struct('features', named_struct(
        'type', 0, 'size', {vector_size}, 'indices', used.dimension, 'values', transform(used.uses, n -> n / comments))))"""
    return (
        salted_join(
            opening_counts,
            feature_indices,
            ["opening"],
            ["horse_id"],
            hot=find_hot_keys(vocabulary, ["opening"], metrics["total"]),
        )
        .groupBy("horse_id")
        .agg(
            *aliased_columns(
                comments="sum(uses)",
                used="sort_array(collect_list(struct(dimension, uses)))",
            )
        )
        .filter(f"comments >= {MIN_COMMENTS}")
        .withColumn(
            "parsed",
            F.from_json(
                F.expr(vector_json), StructType([StructField("features", VectorUDT())])
            ),
        )
        .select("horse_id", "comments", "parsed.features")
    )


def _summarise_clusters(styles: DataFrame, opening_counts: DataFrame) -> DataFrame:
    """Return each cluster's size and the opening phrases with the highest mean share among its horses."""
    rank = "row_number() OVER (PARTITION BY cluster ORDER BY shares DESC, opening)"
    top_openings = (
        styles.join(opening_counts, "horse_id")
        .groupBy("cluster", "opening")
        .agg(*aliased_columns(shares="sum(uses / comments)"))
        .withColumns(columns(rank=rank))
        .filter(f"rank <= {NUM_TOP_OPENINGS}")
        .groupBy("cluster")
        .agg(
            *aliased_columns(
                typical_openings="sort_array(collect_list(struct(rank, opening))).opening"
            )
        )
    )
    return (
        styles.groupBy("cluster")
        .agg(*aliased_columns(horses="count(*)"))
        .join(top_openings, "cluster")
    )


def cluster_running_styles(runs: DataFrame, report_path: str) -> DataFrame:
    """Assign each horse a k-means cluster from its runs' raw comments and write a cluster summary to `report_path`."""
    opening_counts = materialize(_count_openings(runs)).filter("opening != ''")
    profiles, metrics = materialize_with_metrics(
        materialize, build_opening_profiles(opening_counts), horses="count(*)"
    )
    if metrics["horses"]:
        fit_jobs = [
            partial(
                KMeans(k=NUM_STYLES, seed=seed, predictionCol="cluster").fit, profiles
            )
            for seed in SEEDS
        ]
        best_model = min(
            run_concurrently(runs.sparkSession, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        clustered = best_model.transform(profiles)
    else:
        clustered = profiles.withColumns(columns(cluster="0"))
    styles = clustered.select("horse_id", "comments", "cluster")
    _summarise_clusters(styles, opening_counts).write.parquet(report_path)
    return styles
