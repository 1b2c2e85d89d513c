"""Tests for HTML and JSON extraction. Malformed markup and response bodies are synthetic."""

import random
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from hoofprint.operators.extraction import LEAD, TEXT_NODES, Rule, apply_rules, extract
from hoofprint.results import pages
from hoofprint.sources.feed_json import with_parsed_json
from hoofprint.sources.fetches import RESULT_URL, prune_by_keys
from hoofprint.sources.tables import FETCH_SCHEMA, Tables
from tests.builders import (
    make_fetch,
    make_df,
    make_result_page,
    make_result_path,
    make_runner_rows,
    write_tables,
)
from tests.comparison import collect_records, collect_tuples


def run_extraction(spark, spec, documents):
    df = make_df(
        spark, "source string, html string", [(html, html) for html in documents]
    )
    return {
        row["source"]: row["found"]
        for row in collect_records(extract(df, "html", "found", spec))
    }


def test_text_extraction_handles_nested_and_malformed_markup(spark):
    expected = {
        '<DIV CLASS="bad ad">a<div>b</div>c</DIV>d': ["abc"],
        "<div class=ad>out <div class='head'>in</div></div>": ["out in", "in"],
        "<section><div class=ad>unclosed <b>bold</section>after": ["unclosed bold"],
        "<div class=ad>a</span>b<br>c<!-- <div class=ad>x</div> -->d</div>": ["abcd"],
        "<script>'<div class=ad>x</div>'</script><style>/*<div class=ad>*/</style>": [],
        "<div title='a > b' class=ad>&nbsp;1 < 2 &amp;lt; &#x33;</div>": [
            "1 < 2 &lt; 3"
        ],
        "<div class=AD>case matters</div><div>none</div>": [],
        '<div class="ad"/>outside': [""],
        '<div class=ad>cut <a href="/x': ["cut"],
        "<div class=ad>open<!-- never closed": ["open"],
        "<" * 20_000 + '<a b="' * 20_000: [],
        None: [],
    }
    assert (
        run_extraction(spark, Rule("div", "class", contains="ad", every=True), expected)
        == expected
    )


class DivTextParser(HTMLParser):
    """Reference parser that collects the text of every div using a stack of open elements."""

    def __init__(self, html):
        super().__init__()
        self.open, self.divs = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag != "br":
            self.open.append((tag, []))
        if tag == "div":
            self.divs.append(self.open[-1][1])

    def handle_endtag(self, tag):
        if tag in dict(self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        for _, texts in self.open:
            texts.append(data)


def test_extraction_matches_stdlib_parser_on_random_markup(spark):
    fragments = [
        "<div>",
        "<DIV id='a>b'>",
        "</div>",
        "</Div >",
        "<span x=1>",
        "</span>",
        "<b>",
        "</b>",
        "<br>",
        "<div/>",
    ]
    fragments += [
        "<!-- <div> -->",
        "<script>a<b && '</div>&lt;'</script>",
        "one ",
        "\xa0two",
        "&amp;",
        "&#233;",
        " 1 < 2",
    ]
    rng = random.Random(1)
    documents = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    expected = {
        html: ["".join(texts).strip() for texts in DivTextParser(html).divs]
        for html in documents
    }
    assert run_extraction(spark, Rule("div", every=True), documents) == expected


def test_nested_rules_extract_leading_text_text_nodes_and_attributes(spark):
    html = '<ul id="a&amp;b"> one <!-- c -->two <li>x<i>y</i><li>z</li> three <br> four</ul><a href="?a=1&copy=2">'
    field_specs = {
        "id": "@id",
        "absent": "@title",
        "lead": LEAD,
        "nodes": TEXT_NODES,
        "children": Rule("*", every=True, child=True),
        "missing": Rule("table"),
    }
    assert run_extraction(
        spark,
        {"list": Rule("ul", take=field_specs), "link": Rule("a", take="@href")},
        [html],
    )[html] == {
        "list": {
            "id": "a&b",
            "absent": None,
            "lead": "one two",
            "nodes": ["one two", "three", "four"],
            "children": ["xy", "z", ""],
            "missing": None,
        },
        "link": "?a=1&copy=2",
    }


def test_first_match_rule_always_emits_a_row(spark):
    df = make_df(
        spark,
        "id int, html string",
        [(1, "<a href=/x></a><a></a><a href=/x>"), (2, None)],
    )
    rules = {"title": Rule("title"), "link": Rule("a", take="@href", every=True)}
    assert collect_tuples(apply_rules(df, "html", rules)) == [
        (1, "link", 1, "/x"),
        (1, "link", 2, "/x"),
        (1, "title", 1, ""),
        (2, "title", 1, ""),
    ]


def test_unknown_extraction_spec_is_rejected(spark):
    with pytest.raises(ValueError, match="cannot take"):
        run_extraction(spark, Rule("a", take="href"), ["<a>"])


def test_missing_cell_does_not_shift_values_between_runners(spark):
    without_jockey = make_runner_rows("1", "First").replace("link-jockeyName", "other")
    without_sire = make_runner_rows("2", "Second").replace(
        '<a href="/profile/horse/41/p">Big Sire (USA)</a> - ', ""
    )
    fetches_df = make_df(
        spark,
        FETCH_SCHEMA,
        [
            make_result_page(
                1, 10, without_jockey, without_sire, make_runner_rows("3", "Third")
            )
        ],
    )
    cells_df = pages.extract_runner_cells(
        pages.select_current_pages(
            pages.validate_fetches(fetches_df, pages.RUNNER_RULES)
        )
    )
    assert collect_tuples(
        cells_df,
        "line_no",
        "horse",
        "jockey_id",
        "sire_id",
        "dam_id",
        "damsire_id",
        "prize",
        "headgear",
    ) == [
        (1, "First", None, 41, 42, 43, "£4,187.20", "tp1"),
        (2, "Second", 11, None, 42, 43, "£900", "tp1"),
        (3, "Third", 11, 41, 42, 43, None, "tp1"),
    ]


def test_refetch_urls_include_only_races_without_usable_fetch(spark):
    complete_page = make_result_page(1, 10, make_runner_rows("1", "Winner"))
    fetches = [
        complete_page,
        make_result_page(2, 10, make_runner_rows("VOI", "Winner")),
        make_fetch(3, make_result_path(10), None, status=500),
        make_fetch(4, make_result_path(11), complete_page["body"][:900]),
        make_fetch(5, make_result_path(11), "<main class=loading></main>"),
        make_fetch(6, "/results/255/x/2024-02-30/12", complete_page["body"]),
    ]
    classified_df = pages.classify_fetches(make_df(spark, FETCH_SCHEMA, fetches))
    expected = ["superseded", "void", "http_error", "cut_off", "no_header", "bad_url"]
    assert collect_tuples(classified_df, "fetch_id", "verdict") == list(
        enumerate(expected, start=1)
    )
    assert collect_tuples(pages.get_refetch_urls(classified_df)) == [
        (fetches[3]["url"],)
    ]


def test_url_parsing_requires_full_match(spark):
    paths = [
        make_result_path(2**59),
        make_result_path(10**18),
        make_result_path(1) + "/",
        make_result_path(1) + "\n",
        make_result_path(1, "x"),
    ]
    parsed_df = RESULT_URL.parse(
        make_df(
            spark,
            FETCH_SCHEMA,
            [make_fetch(fetch_id, path, None) for fetch_id, path in enumerate(paths)],
        )
    )
    assert collect_tuples(parsed_df, "course_id", "race_id") == [(None, None)] * 4 + [
        ("255", 2**59)
    ]


def test_prune_by_keys_pushes_fetch_id_filters_down_to_parquet_scan(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        result_pages=[
            make_fetch(fetch_id, make_result_path(fetch_id % 7), "")
            for fetch_id in range(20)
        ],
    )
    keys_df = make_df(spark, "race_id bigint", [(6,)])
    pruned_df = prune_by_keys(
        RESULT_URL.parse(Tables(spark, data_dir)["result_pages"]), keys_df
    )
    pruned_df.explain("formatted")
    range_filters = (
        f"And(GreaterThanOrEqual(fetch_id,{fetch_id}),LessThanOrEqual(fetch_id,{fetch_id}))"
        for fetch_id in (6, 13)
    )
    assert f"Or({','.join(range_filters)})" in capsys.readouterr().out
    assert collect_tuples(pruned_df, "fetch_id") == [(6,), (13,)]


def test_only_well_formed_json_objects_are_parsed(spark):
    valid = {
        '{"a": 1}': {"a": 1},
        " {} ": {"a": None},
        '{"a": "wrong type"}': {"a": None},
    }
    invalid = [
        '{"a": 1',
        '{"a": 1, "b": {',
        '{"a": 1}x',
        '{"a": 1}}',
        "{'a': 1}",
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    parsed_df = with_parsed_json(
        make_df(spark, "body string", [(body,) for body in expected]),
        "body",
        "struct<a: int>",
    )
    assert {row["body"]: row["json"] for row in collect_records(parsed_df)} == expected


def test_worker_memory_is_bounded_for_large_batches(spark, monkeypatch):
    df = make_df(spark, "page int, html string", [])
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, func, schema: func)
    extract_batches = extract(df, "html", "links", Rule("a", take="@href", every=True))
    links = [f"{page}/{'x' * 20_000}" for page in range(3_000)]
    batch = pa.record_batch(
        {"page": range(len(links)), "html": [f'<a href="{link}">' for link in links]}
    )
    tracemalloc.start()
    try:
        extracted_rows = (
            row
            for output_batch in extract_batches([batch])
            for row in output_batch.to_pylist()
        )
        matching_pages = [
            row["page"]
            for row in extracted_rows
            if row["links"] == [links[row["page"]]]
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matching_pages == list(range(len(links)))
    assert peak_bytes < batch.nbytes / 2


def test_extract_limits_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(config_key, "5000000")
    for session in (default_session, custom_session):
        extract(make_df(session, "html string", []), "html", "title", Rule("title"))
    assert (
        default_session.conf.get(config_key),
        custom_session.conf.get(config_key),
    ) == (str(2 << 20), "5000000")
