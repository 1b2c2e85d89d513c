"""Registry of the predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoofprint.analysis import breeding, form, markets, people, tracks
from hoofprint.analysis import queries as analysis
from hoofprint.analysis.head_to_head import head_to_head
from hoofprint.archive import queries as archive
from hoofprint.exchange import queries as exchange
from hoofprint.models import queries as models
from hoofprint.plans import queries as plans
from hoofprint.racecards import queries as racecards
from hoofprint.results import queries as results

# Queries that depend only on typed runs. On a stored build they skip merging and parsing the raw cells.
TYPED_RUN_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "horse_form_history": form.form_history,
    "horse_condition_records": form.condition_records,
    "horse_trainer_spells": form.trainer_spells,
    "horse_head_to_head": head_to_head,
    "trainer_rolling_form": people.rolling_trainer_form,
    "season_leaderboards": people.leaderboards,
    "race_market_shares": markets.market_shares,
    "draw_bias": tracks.stall_bias,
    "racing_activity_summary": tracks.activity,
    "sire_progeny_records": breeding.progeny_records,
    "pedigree_ancestors": breeding.known_ancestors,
    "pedigree_inbreeding": breeding.inbreeding,
    "female_families": breeding.dam_families,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (results, plans, racecards, exchange, archive, analysis, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
