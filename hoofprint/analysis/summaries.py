"""Large-scale summaries: distinct counts, quantiles, frequent phrases and fuzzy name matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoofprint.functions.runner_cells import match_name
from hoofprint.functions.sql import literal, literals, aliased_columns
from hoofprint.functions.text import collapse_whitespace, regexp_replace
from hoofprint.operators.trigram_join import trigram_similarity_join
from hoofprint.scratch import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_SCHEMA = "region string, year string, runs bigint, horses binary"

PRICE_MEASURES = ("bsp", "pre_vol", "ip_vol")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

MIN_PHRASE_SUPPORT = 0.005
MIN_SUGGESTION_JACCARD = 0.6


def write_horse_sketches(runs: DataFrame, path: str) -> None:
    """Write a mergeable HyperLogLog sketch of the horses that ran in each region and year."""
    (
        runs.filter("horse_id IS NOT NULL")
        .groupBy(
            *aliased_columns(
                region="nvl(region, 'UNKNOWN')", year="string(year(race_date))"
            )
        )
        .agg(
            *aliased_columns(
                runs="count(*)", horses=f"hll_sketch_agg(horse_id, {SKETCH_BITS})"
            )
        )
        .write.parquet(path)
    )


def estimate_active_horses(spark: SparkSession, *sketch_paths: str) -> DataFrame:
    """Estimate distinct horses per region and year using only stored sketches. Rollup totals are labelled '*'."""
    return (
        spark.read.schema(SKETCH_SCHEMA)
        .parquet(*sketch_paths)
        .rollup("region", "year")
        .agg(
            *aliased_columns(
                runs="sum(runs)", horses="hll_sketch_estimate(hll_union_agg(horses))"
            )
        )
        .fillna("*", ["region", "year"])
    )


def estimate_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate quantiles of starting prices and traded volumes per region and year. Count, min and max are exact."""
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in PRICE_MEASURES)
    quantiles_expr = f"percentile_approx(value, array({literals(QUANTILES.values())}), {QUANTILE_ACCURACY})"
    return (
        prices.selectExpr(
            "region",
            "year(race_date) AS year",
            f"stack({len(PRICE_MEASURES)}, {stack_args}) AS (measure, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("region", "year", "measure")
        .agg(
            *aliased_columns(n="count(*)", lowest="min(value)"),
            *aliased_columns(
                **{name: f"{quantiles_expr}[{i}]" for i, name in enumerate(QUANTILES)},
                highest="max(value)",
            ),
        )
    )


def find_frequent_phrases(
    runs: DataFrame, min_support: float = MIN_PHRASE_SUPPORT
) -> DataFrame:
    """Return the comma-separated phrases that occur in the raw comments of at least a `min_support` fraction of runs.

    Counts are exact: map-side aggregation combines frequent phrases before the shuffle, so a sketch would save
    little. An empty phrase is added to every run so that its count gives the total number of runs.
    """
    normalized_comment = regexp_replace(
        collapse_whitespace("lower(nvl(comment_text, ''))"), " ?, ?", ","
    )
    phrase_counts = materialize(
        runs.selectExpr(
            f"explode(array_distinct(split(concat(',', {normalized_comment}), ','))) AS phrase"
        )
        .groupBy("phrase")
        .agg(*aliased_columns(runs="count(*)"))
    )
    total_runs = phrase_counts.filter("phrase = ''").select("runs").scalar()
    return phrase_counts.filter("phrase != ''").filter(
        F.col("runs") / total_runs >= min_support
    )


def suggest_name_matches(
    lines: DataFrame, prices: DataFrame, threshold: float = MIN_SUGGESTION_JACCARD
) -> DataFrame:
    """Suggest archive names by trigram similarity for each exchange name with no match in the raw runner lines."""
    known_names = (
        lines.select("horse")
        .distinct()
        .select(*aliased_columns(name=match_name("horse"), unknown="false"))
    )
    names = (
        known_names.union(prices.selectExpr("horse", "true"))
        .groupBy("name")
        .agg(*aliased_columns(is_left="every(unknown)"))
    )
    return trigram_similarity_join(materialize(names), threshold).toDF(
        "exchange_name", "known_name", "jaccard"
    )
