"""Four models that score races on or after a cutoff date, each trained only on earlier dates.

Each prediction function accepts `bounds` to override the default valid ranges of its columns or `label`. Out-of-range
values are treated as missing and reported alongside the saved model. Pass infinite bounds to accept every value.
"""

from datetime import date

from pyspark.sql import DataFrame

from hoofprint.archive.captures import RUN_KEY
from hoofprint.functions.race_cells import CODE_BY_TYPE, GOINGS_BY_SURFACE
from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.models.linear import Bounds, LinearModel, null_outside_bounds
from hoofprint.operators.history import totals_before
from hoofprint.scratch import materialize

RACE_WINDOW = "OVER (PARTITION BY race_id)"
FIELD_SIZE = f"count(*) {RACE_WINDOW}"

# Typical values used to centre the features.
TYPICAL_FIELD_SIZE = 10
TYPICAL_ODDS = 10
TYPICAL_YARDS = 2200
TYPICAL_YARDS_PER_SECOND = 17

# No real race or runner has a value outside these bounds.
PLAUSIBLE_BOUNDS = {
    "ofr": (0, 250),
    "rpr": (0, 250),
    "lbs": (70, 210),
    "age": (1, 25),
    "draw": (0, 60),
    "dec_odds": (1, 10_001),
    "dist_f": (1, 50),
    "dist_y": (200, 11_000),
}

MIN_PROBABILITY = 1e-6
LOWEST_PRICE, HIGHEST_PRICE = 1.01, 1000.0

GOING_FEATURES = {
    f"going_{going.lower().replace(' ', '_')}": f"lower(going) = {literal(going.lower())}"
    for goings in GOINGS_BY_SURFACE.values()
    for going in goings
}
JUMPS_TYPE_FEATURES = {
    f"is_{name.lower().replace(' ', '_')}": f"race_type = {literal(name)}"
    for name, code in CODE_BY_TYPE.items()
    if code == "jumps"
}

# Pseudo-counts for additive smoothing, which shrinks short histories towards the average.
SMOOTHING_RUNS = {"horse": 2, "jockey": 50, "trainer": 50}


def _clip(value: Expr, min_value: float, max_value: float) -> Expr:
    lower = literal(min_value)
    upper = literal(max_value)
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def _get_bounds(*names: str) -> dict[str, tuple[float, float]]:
    return {name: PLAUSIBLE_BOUNDS[name] for name in names}


def _centre_by_race(value: Expr) -> Expr:
    return f"({value}) - avg({value}) {RACE_WINDOW}"


WIN_MODEL = LinearModel(
    "binomial",
    "won",
    {
        "log_field": f"ln({FIELD_SIZE} / {TYPICAL_FIELD_SIZE})",
        **{f"relative_{name}": _centre_by_race(name) for name in ("ofr", "lbs", "age")},
        "relative_draw": f"({_centre_by_race('draw')}) / {FIELD_SIZE}",
        "unrated": _centre_by_race("int(ofr IS NULL)"),
        "wears_headgear": _centre_by_race("int(hg IS NOT NULL)"),
        "past_rating": _centre_by_race("try_divide(rating_sum, ratings)"),
        "experience": _centre_by_race("ln(1 + horse_runs)"),
        **{
            f"{entity}_record": _centre_by_race(
                f"nvl({entity}_merit / ({entity}_runs + {pseudo_count}), 0)"
            )
            for entity, pseudo_count in SMOOTHING_RUNS.items()
        },
    },
    _get_bounds("ofr", "rpr", "lbs", "age", "draw"),
)

NON_COMPLETION_MODEL = LinearModel(
    "binomial",
    "non_finisher",
    {
        "is_chase": JUMPS_TYPE_FEATURES["is_chase"],
        "soft_ground": "lps < 5",
        "heavy_ground": "contains(lower(going), 'heavy')",
        "extra_furlongs": "dist_f - 20",
        "log_field": f"ln({FIELD_SIZE} / {TYPICAL_FIELD_SIZE})",
        "log_odds": f"ln(dec_odds / {TYPICAL_ODDS})",
        **{f"relative_{name}": _centre_by_race(name) for name in ("ofr", "lbs", "age")},
    },
    _get_bounds("ofr", "lbs", "age", "dec_odds", "dist_f"),
)

# The label is the log ratio of actual to typical winning time. Outliers are timing errors, excluded from training.
WINNING_TIME_MODEL = LinearModel(
    "gaussian",
    f"ln(winning_secs * {TYPICAL_YARDS_PER_SECOND} / dist_y)",
    {
        "log_distance": f"ln(dist_y / {TYPICAL_YARDS})",
        "log_distance_squared": f"power(ln(dist_y / {TYPICAL_YARDS}), 2)",
        "lower_class": "try_cast(right(race_class, 1) AS int) - 4",
        **JUMPS_TYPE_FEATURES,
        **GOING_FEATURES,
    },
    _get_bounds("dist_y") | {"label": (-0.5, 0.5)},
    categories=["course_id"],
)

# The label is the log ratio of exchange price to bookmaker odds. Outliers are prices matched to the wrong horse.
EXCHANGE_PRICE_MODEL = LinearModel(
    "gaussian",
    "if(bsp > 1, ln(bsp / dec_odds), NULL)",
    {
        "log_odds": f"ln(dec_odds / {TYPICAL_ODDS})",
        "log_odds_squared": f"power(ln(dec_odds / {TYPICAL_ODDS}), 2)",
        "log_field": f"ln({FIELD_SIZE} / {TYPICAL_FIELD_SIZE})",
        "log_overround": f"ln(sum(1 / dec_odds) {RACE_WINDOW})",
    },
    _get_bounds("dec_odds") | {"label": (-1.0, 1.5)},
)


def _with_history_totals(
    runs_df: DataFrame, rating_bounds: tuple[float, float]
) -> DataFrame:
    """Add cumulative totals over earlier race dates for each horse, jockey and trainer.

    A run's `merit` is the fraction of the field it beat, minus 0.5. Non-finishers are ranked last.
    """
    base_df = materialize(
        runs_df.select(
            *RUN_KEY,
            *"race_date horse_id jockey_id trainer_id won rpr ofr lbs age draw hg".split(),
            *aliased_columns(
                merit=f"0.5D - (least(place, {FIELD_SIZE}) - 0.5D) / {FIELD_SIZE}"
            ),
        )
    )
    enriched_df = base_df
    for entity in SMOOTHING_RUNS:
        aggregations = {f"{entity}_runs": "count(*)", f"{entity}_merit": "sum(merit)"}
        if entity == "horse":
            rating = null_outside_bounds("rpr", rating_bounds)
            aggregations |= {
                "rating_sum": f"sum({rating})",
                "ratings": f"count({rating})",
            }
        enriched_df = enriched_df.join(
            totals_before(base_df, [f"{entity}_id"], **aggregations),
            [f"{entity}_id", "race_date"],
            "left",
        )
    return enriched_df


def predict_win_probabilities(
    runs_df: DataFrame, cutoff_date: date, model_path: str, bounds: Bounds | None = None
) -> DataFrame:
    """Predict each runner's win probability from pre-race features other than odds, normalised to sum to 1 per race."""
    model = WIN_MODEL.bounded(bounds)
    scored_df = model.predictions(
        _with_history_totals(runs_df, model.plausible["rpr"]),
        [*RUN_KEY, "won"],
        cutoff_date,
        model_path,
    )
    probability = f"greatest(prediction, {literal(MIN_PROBABILITY)})"
    return scored_df.select(
        *RUN_KEY,
        "won",
        *aliased_columns(
            win_chance=f"{probability} / sum({probability}) {RACE_WINDOW}"
        ),
    )


def predict_non_completion_risks(
    runs_df: DataFrame, cutoff_date: date, model_path: str, bounds: Bounds | None = None
) -> DataFrame:
    """Predict the probability that each runner in a hurdle or chase race fails to finish."""
    jumps_df = runs_df.filter("race_type IN ('Hurdle', 'Chase')")
    model = NON_COMPLETION_MODEL.bounded(bounds)
    scored_df = model.predictions(
        jumps_df, [*RUN_KEY, "non_finisher"], cutoff_date, model_path
    )
    return scored_df.withColumnRenamed("prediction", "risk")


def predict_winning_times(
    races_df: DataFrame,
    cutoff_date: date,
    model_path: str,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Predict the winning time of each race with a known distance, including races with no recorded time."""
    passthrough_columns = ["race_id", "winning_secs", "dist_y"]
    scored_df = WINNING_TIME_MODEL.bounded(bounds).predictions(
        races_df.filter("dist_y > 0"), passthrough_columns, cutoff_date, model_path
    )
    predicted_secs = f"exp(prediction) * dist_y / {TYPICAL_YARDS_PER_SECOND}"
    return scored_df.select(
        "race_id", "winning_secs", *aliased_columns(predicted_secs=predicted_secs)
    )


def predict_exchange_prices(
    priced_runs_df: DataFrame,
    cutoff_date: date,
    model_path: str,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Predict the exchange starting price of each run with odds, including runs with no recorded exchange price."""
    passthrough_columns = [*RUN_KEY, "dec_odds", "bsp"]
    model = EXCHANGE_PRICE_MODEL.bounded(bounds)
    scored_df = model.predictions(
        priced_runs_df.filter("dec_odds IS NOT NULL"),
        passthrough_columns,
        cutoff_date,
        model_path,
    )
    predicted_bsp = _clip("dec_odds * exp(prediction)", LOWEST_PRICE, HIGHEST_PRICE)
    return scored_df.withColumns(columns(predicted_bsp=predicted_bsp)).drop(
        "prediction"
    )
