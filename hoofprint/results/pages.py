"""Extraction rules for result pages, and selection of each race's current page.

A fetch is *usable* if it has a result URL and returned a complete page with a race header. A race's
*current page* is its latest usable fetch. Cells are extracted from the HTML before fetches are deduplicated.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from hoofprint.archive.runners import is_dead_heat_without_total
from hoofprint.functions.numbers import identifier
from hoofprint.functions.runner_cells import is_void
from hoofprint.functions.sql import (
    Expr,
    columns,
    transform_array,
    aliased_columns,
    struct,
)
from hoofprint.operators.extraction import (
    LEAD,
    TEXT,
    TEXT_NODES,
    Rule,
    ExtractionSpec,
    extract,
)
from hoofprint.operators.rows import first_per_key, latest
from hoofprint.scratch import materialize
from hoofprint.sources.fetches import RESULT_URL, prune_by_keys


def _class_rule(
    tag: str, class_name: str, spec: ExtractionSpec = LEAD, **options: bool
) -> Rule:
    return Rule(tag, "class", class_name, take=spec, **options)


def _selector_rule(
    tag: str, selector: str, spec: ExtractionSpec = LEAD, **options: bool
) -> Rule:
    return Rule(tag, "data-test-selector", selector, take=spec, **options)


def _group_runner_rules(
    cell_rules: Mapping[str, ExtractionSpec],
) -> dict[str, ExtractionSpec]:
    """Scope the rules to each runner's main row and following rows, so a missing cell cannot misalign other runners."""
    return {
        "runners": _class_rule(
            "tr", "rp-horseTable__mainRow", cell_rules, every=True, with_siblings=True
        )
    }


RACE_TIME_ATTRIBUTE = "data-analytics-race-date-time"
PROFILE_LINK_SELECTORS = {
    "horse": "link-horseName",
    "jockey": "link-jockeyName",
    "trainer": "link-trainerName",
    "owner": "link-silk",
}
PEDIGREE_ROW_SELECTOR = "block-pedigreeInfoFullResults"
COMMENT_ROW_CLASS = "rp-horseTable__commentRow ng-cloak"
LINK_FIELDS = {"name": LEAD, "href": "@href"}

MAIN_RULE = Rule(
    "main",
    RACE_TIME_ATTRIBUTE,
    take={
        "course": "@data-analytics-coursename",
        "race_time": f"@{RACE_TIME_ATTRIBUTE}",
    },
)
HEADER_TEXT_RULES = {
    "course_detail": _class_rule("span", "rp-raceTimeCourseName_distanceDetail", TEXT),
    "title": _class_rule("h2", "rp-raceTimeCourseName__title", TEXT),
    "class_text": _class_rule("span", "rp-raceTimeCourseName_class", TEXT),
    "bands": _class_rule(
        "span", "rp-raceTimeCourseName_ratingBandAndAgesAllowed", TEXT
    ),
    "distance": _selector_rule("span", "block-distanceInd", TEXT),
    "full_distance": _selector_rule("span", "block-fullDistanceInd", TEXT),
    "going": _class_rule("span", "rp-raceTimeCourseName_condition", TEXT),
    "obstacles": _class_rule("span", "rp-raceTimeCourseName_hurdles", TEXT),
    "ran_text": _selector_rule(
        "span", "rp-raceInfo__value rp-raceInfo__value_black", TEXT
    ),
}
RACE_INFO_RULE = _class_rule(
    "div",
    "rp-raceInfo",
    Rule("li", take=_class_rule("span", "rp-raceInfo__value", TEXT, every=True)),
)
RUNNER_TEXT_RULES = {
    "pos": _selector_rule("span", "text-horsePosition"),
    "draw": _class_rule("sup", "rp-horseTable__pos__draw"),
    "cloth": _class_rule("span", "rp-horseTable__saddleClothNo"),
    "country": _class_rule("span", "rp-horseTable__horse__country"),
    "sp": _class_rule("span", "rp-horseTable__horse__price"),
    "silk_url": _class_rule("img", "rp-horseTable__silk", "@src"),
    "age": _selector_rule("td", "horse-age"),
    "stones": Rule("span", "data-ending", "st", take=LEAD),
    "pounds": Rule("span", "data-ending", "lb", take=LEAD),
    "ofr": Rule("td", "data-ending", "OR", take=LEAD),
    "rpr": Rule("td", "data-ending", "RPR", take=LEAD),
    "ts": Rule("td", "data-ending", "TS", take=LEAD),
    "comment_text": _class_rule("tr", COMMENT_ROW_CLASS, Rule("td", take=LEAD)),
}
HEADGEAR_RULE = _class_rule(
    "span",
    "rp-horseTable__headGear",
    {"code": LEAD, "notes": Rule("*", take=LEAD, every=True, child=True)},
)
PEDIGREE_FIELDS = {
    "colour_sex": LEAD,
    "text": TEXT,
    "links": Rule("a", take={**LINK_FIELDS, "country": Rule("span")}, every=True),
}
RUNNER_NESTED_RULES = {
    "margins": _class_rule(
        "span",
        "rp-horseTable__pos__length",
        Rule("span", take=LEAD, every=True, child=True),
    ),
    "headgear": Rule("td", "class", contains="rp-horseTable__wgt", take=HEADGEAR_RULE),
    "pedigree": _selector_rule(
        "tr", PEDIGREE_ROW_SELECTOR, Rule("td", take=PEDIGREE_FIELDS)
    ),
    **{
        name: _selector_rule("a", selector, LINK_FIELDS)
        for name, selector in PROFILE_LINK_SELECTORS.items()
    },
}


def build_runner_rules(
    skipped_cells: Collection[str] = (),
) -> dict[str, ExtractionSpec]:
    """Build the extraction rules for a page's runners. `skipped_cells` are not read and are treated as missing."""
    rules = RUNNER_TEXT_RULES | RUNNER_NESTED_RULES
    cell_rules = {
        name: replace(rule, wanted=name not in skipped_cells)
        for name, rule in rules.items()
    }
    return {
        "prizes": _selector_rule("div", "text-prizeMoney", TEXT_NODES),
        **_group_runner_rules(cell_rules),
    }


# Rule sets for the page sections that a job can extract; combine them with `|`.
HEADER_RULES = {**HEADER_TEXT_RULES, "race_info": RACE_INFO_RULE}
RUNNER_RULES = build_runner_rules()
POSITION_RULES = _group_runner_rules({"pos": RUNNER_TEXT_RULES["pos"]})
PAGE_WIDE_LIST_RULES = {
    **{
        name: _selector_rule("a", selector, "@href", every=True)
        for name, selector in PROFILE_LINK_SELECTORS.items()
    },
    "pedigree": _selector_rule(
        "tr", PEDIGREE_ROW_SELECTOR, Rule("td", take=LEAD, every=True), every=True
    ),
    "comment": _class_rule(
        "tr", COMMENT_ROW_CLASS, Rule("td", take=LEAD, every=True), every=True
    ),
}

IS_VOID = is_void("get(page.runners, 0).pos")


def validate_fetches(
    result_pages: DataFrame,
    rules: Mapping[str, ExtractionSpec] | None = None,
    race_ids: DataFrame | None = None,
) -> DataFrame:
    """Return each fetch with a `page` struct extracted by `rules` and a `fault`, which is null for usable fetches.

    If `race_ids` is given, fetches of other races may be pruned.
    """
    fetches = prune_by_keys(RESULT_URL.parse(result_pages), race_ids)
    metadata_columns = [
        "fetch_id",
        "url",
        "fetched_at",
        "http_status",
        "course_id",
        "race_date",
        "race_id",
    ]
    bodies = fetches.select(
        *metadata_columns,
        *aliased_columns(
            whole="contains(body, '</main>')",
            body="if(url_fits AND http_status = 200, body, NULL)",
        ),
    )
    fault = """CASE WHEN race_id IS NULL THEN 'bad_url' WHEN http_status != 200 THEN 'http_error'
                    WHEN page.main IS NULL THEN 'no_header' WHEN NOT whole THEN 'cut_off' END"""
    return extract(bodies, "body", "page", {"main": MAIN_RULE, **(rules or {})}).select(
        *metadata_columns, "page", *aliased_columns(fault=fault)
    )


def select_current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest usable fetch for each race from the output of `validate_fetches`."""
    return latest(fetches.filter("fault IS NULL"), ["race_id"], ["fetch_id"])


def select_best_fetches(fetches: DataFrame) -> DataFrame:
    """Return each race's current page, falling back to its latest failed fetch."""
    return first_per_key(fetches, ["race_id"], ["fault IS NULL DESC", "fetch_id DESC"])


def _href_segment(href: Expr, index: int) -> Expr:
    return f"get(split({href}, '/'), {index})"


def _extract_link_id(href: Expr) -> Expr:
    return identifier(_href_segment(href, 3))


def _shares_total(runner: Expr) -> Expr:
    return is_dead_heat_without_total(
        f"get({runner}.margins, 0)", f"get({runner}.margins, 1)"
    )


def add_header_cells(pages: DataFrame) -> DataFrame:
    """Add the cells extracted by `HEADER_RULES`, using the column names of the `race_headers` table."""
    return pages.withColumns(
        columns(
            course="page.main.course",
            race_time="page.main.race_time",
            **{name: f"page.{name}" for name in HEADER_TEXT_RULES},
            winning_time="if(array_size(page.race_info) IN (2, 3), element_at(page.race_info, -2), NULL)",
        )
    )


def extract_runner_cells(pages: DataFrame) -> DataFrame:
    """Return one row per runner with the `RUNNER_RULES` cells, using the column names of the `runner_lines` table.

    `leading_cells` holds the margins that determine a runner's total. In a dead heat they may come from an earlier runner.
    """
    preceding_runners = (
        f"filter(slice(page.runners, 1, at), other -> NOT {_shares_total('other')})"
    )
    line_struct = struct(
        runner="runner",
        # The prize list is separate from the runner table, and its first item is a label.
        prize="get(page.prizes, at + 1)",
        leader=f"if({_shares_total('runner')}, try_element_at({preceding_runners}, -1), runner)",
    )
    # The first link is the sire only if the cell contains a dash, as in 'Sire - Dam (Damsire)'.
    sire_index = "if(contains(runner.pedigree.text, '-'), 0, -1)"
    links = {name: f"runner.{name}" for name in PROFILE_LINK_SELECTORS} | {
        name: f"get(runner.pedigree.links, {sire_index} + {offset})"
        for offset, name in enumerate(("sire", "dam", "damsire"))
    }
    runner_lines = f"transform(page.runners, (runner, at) -> {line_struct})"
    race_columns = [name for name in pages.columns if name != "page"]
    return (
        pages.selectExpr(
            *race_columns, f"posexplode({runner_lines}) AS (position, line)"
        )
        .selectExpr(*race_columns, "position + 1 AS line_no", "line.*")
        .withColumns(
            columns(
                **{name: f"runner.{name}" for name in RUNNER_TEXT_RULES},
                **{
                    name: f"{link}.name"
                    for name, link in links.items()
                    if name != "owner"
                },
                **{
                    f"{name}_id": _extract_link_id(f"{link}.href")
                    for name, link in links.items()
                },
                owner_slug=_href_segment("runner.owner.href", 4),
                colour_sex="runner.pedigree.colour_sex",
                dam_country=f"{links['dam']}.country",
                margin="get(runner.margins, 0)",
                margin_total="get(runner.margins, 1)",
                leading_cells="if(leader IS NULL, NULL, nvl(leader.margins, array()))",
                headgear="concat(runner.headgear.code, nvl(get(runner.headgear.notes, 1), ''))",
            )
        )
        .drop("runner", "leader")
    )


def classify_fetches(result_pages: DataFrame) -> DataFrame:
    """Return each fetch with a `verdict` (its fault, `superseded`, `void` or `ok`) and its race's `current_id`."""
    fetches = materialize(
        validate_fetches(result_pages, POSITION_RULES)
        .withColumns(columns(void=IS_VOID))
        .drop("page")
    )
    current_ids = (
        fetches.filter("fault IS NULL")
        .groupBy("race_id")
        .agg(*aliased_columns(current_id="max(fetch_id)"))
    )
    verdict = "coalesce(fault, CASE WHEN fetch_id < current_id THEN 'superseded' WHEN void THEN 'void' ELSE 'ok' END)"
    return fetches.join(materialize(current_ids), "race_id", "left").withColumns(
        columns(verdict=verdict)
    )


def get_refetch_urls(classified_fetches: DataFrame) -> DataFrame:
    """Return the URLs of races with no usable fetch, given the output of `classify_fetches`."""
    return (
        classified_fetches.filter("race_id IS NOT NULL AND current_id IS NULL")
        .select("url")
        .distinct()
    )


def check_column_alignment(result_pages: DataFrame) -> DataFrame:
    """Check whether each current page's page-wide column lists align with its runners when zipped by position."""
    list_exprs = {name: f"page.{name}" for name in ("horse", "owner")}
    # The page links every jockey and trainer twice.
    list_exprs |= {
        name: f"filter(page.{name}, (href, at) -> at % 2 = 0)"
        for name in ("jockey", "trainer")
    }
    list_exprs |= {name: f"flatten(page.{name})" for name in ("pedigree", "comment")}
    sizes = ", ".join(f"size({name})" for name in list_exprs)
    return (
        select_current_pages(
            validate_fetches(result_pages, POSITION_RULES | PAGE_WIDE_LIST_RULES)
        )
        .select("race_id", *aliased_columns(runners="size(page.runners)", **list_exprs))
        .withColumns(columns(zipped=f"least({sizes})"))
        .select(
            "race_id",
            "runners",
            "zipped",
            *aliased_columns(
                aligned=f"zipped = runners AND greatest({sizes}) = runners",
                horse_ids=transform_array(
                    "slice(horse, 1, zipped)", _extract_link_id("item")
                ),
                jockey_ids=transform_array(
                    "slice(jockey, 1, zipped)", _extract_link_id("item")
                ),
            ),
        )
    )
