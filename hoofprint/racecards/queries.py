"""Predefined racecards job runs and queries on the landed card sources of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoofprint.functions.sql import aliased_columns
from hoofprint.racecards import drift
from hoofprint.racecards.backlog import find_unfetched_urls
from hoofprint.scratch import materialize, new_scratch_path
from hoofprint.sources.tables import Tables

RECORD_FIELDS = """
    horse_id name number draw age sex_code dob form rpr ts ofr last_run jockey jockey_id claim jockey_allowance
    trainer trainer_id owner sire dam lbs headgear headgear_first non_runner reserve silk_url""".split()
BACKGROUND_FIELDS = """
    colour horse_region sire_id sire_region dam_id dam_region damsire damsire_id damsire_region breeder
    breeder_id owner_id trainer_rtf comment_text spotlight silk_path gelding_first_time wind_surgery_first
    wind_surgery_second""".split()

# Partial card schemas that the job runs below use to read back their output documents.
CARD_OVERVIEW_SCHEMA = """
    race_id bigint, date date, region string, course string, off_time string, course_id bigint,
    race_name string, race_type string, race_class string, age_band string, rating_band string,
    field_size int, handicap boolean, going string, surface string, distance string, distance_y int,
    pattern string, prize double, runners array<struct<horse_id: bigint, name: string, form: string>>"""
ENRICHED_RUNNERS_SCHEMA = """
    race_id bigint, runners array<struct<
        horse_id: bigint, name: string, sex: string, trainer_location: string, profile: string,
        prev_trainers: array<struct<trainer_id: bigint>>, medical: array<struct<type: string>>,
        quotes: array<struct<race_id: bigint>>,
        stats: struct<
            horse: struct<course: struct<wins: string, runs: string>>,
            jockey: struct<last_14_wins: string, last_14_runs: string>,
            trainer: struct<ovr_runs: string, ovr_profit: double>>>>"""
ESSENTIAL_RUNNERS_SCHEMA = """
    race_id bigint, date date, course string, off_time string, runners array<struct<
        name: string, horse_id: bigint, number: int, draw: int, form: string, ofr: int, lbs: int,
        jockey: string, trainer_id: bigint, sire: string, headgear_first: boolean, non_runner: boolean>>"""


def pending_card_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card pages, runner feeds, statistics and horse profiles that still need to be fetched."""
    return find_unfetched_urls(Tables(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of every field in the five card feeds to reveal added, removed and mistyped fields."""
    return drift.profile_field_types(drift.feed_documents(Tables(spark, data_dir)))
