"""Find the racecard URLs that still need to be fetched."""

from functools import reduce

from pyspark.sql import DataFrame

from hoofprint.functions.sql import columns, literal, aliased_columns
from hoofprint.racecards.races import listed_races, page_details
from hoofprint.scratch import materialize
from hoofprint.sources.fetches import (
    CARD_PAGE_URL,
    CARD_RUNNERS_URL,
    CARD_STATS_URL,
    PROFILE_URL,
    UrlTemplate,
)
from hoofprint.sources.origin import Origin
from hoofprint.sources.tables import Tables

RACE_SOURCES = {
    "card_pages": CARD_PAGE_URL,
    "card_runners": CARD_RUNNERS_URL,
    "card_stats": CARD_STATS_URL,
}


def _get_targets_with_attempts(
    targets: DataFrame,
    tables: Tables,
    source: str,
    url_template: UrlTemplate,
    key_column: str,
) -> DataFrame:
    attempts = url_template.fitting(tables[source]).select(
        key_column, "fetch_id", "http_status"
    )
    combined_df = targets.select(key_column, "url").unionByName(
        attempts, allowMissingColumns=True
    )
    return combined_df.withColumnRenamed(key_column, "subject_id").withColumns(
        columns(source=literal(source))
    )


def find_unfetched_urls(tables: Tables) -> DataFrame:
    """Return one row per source and required race or horse with no successful fetch, including its attempt count.

    Every listed race requires its page, runners and statistics; every horse on a card page requires its profile.
    """
    origin = Origin.of(tables.spark)
    races = materialize(
        listed_races(tables["meeting_feeds"]).select(
            "race_id", "race_date", "venue_id", "course_key"
        )
    )
    profile_paths = (
        page_details(tables["card_pages"])
        .filter("page_ok")
        .selectExpr("explode(profile_paths) AS path")
    )
    horses = PROFILE_URL.fitting(
        profile_paths.select(
            *aliased_columns(url=f"concat({literal(origin.host)}, path)")
        )
    )
    source_dfs = [
        _get_targets_with_attempts(
            horses, tables, "horse_profiles", PROFILE_URL, "horse_id"
        )
    ]
    for source, url_template in RACE_SOURCES.items():
        targets = races.withColumns(
            columns(
                url=url_template.build(origin, course_id="venue_id", slug="course_key")
            )
        )
        source_dfs.append(
            _get_targets_with_attempts(targets, tables, source, url_template, "race_id")
        )
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("source", "subject_id")
        .agg(
            *aliased_columns(
                url="min(url)",
                attempts="count(fetch_id)",
                last_status="max_by(http_status, fetch_id)",
                successes="count_if(http_status = 200)",
            )
        )
        .filter("url IS NOT NULL AND successes = 0")
        .drop("successes")
    )
