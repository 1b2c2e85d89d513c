import random
from collections import Counter, defaultdict

import pytest

from hoofprint.llm.boilerplate import (
    BoilerplateRule,
    boilerplate_report,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpora import assert_documents_intact, count_values, documents


def reference_boilerplate_removal(rows: list[tuple], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    sites_by_line[""] = set()
    expected = Counter()
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def test_report_matches_brute_force_on_edge_cases(spark):
    rows = [
        (1, "menu\nown one\n\nfooter", "a"),
        (2, " menu\t\r\nown two\n\nfooter\nfooter", "b"),
        (2, " menu\t\r\nown two\n\nfooter\nfooter", "b"),
        (2, "another text of that id\nmenu", "b"),
        (None, "menu", None),
        (None, "no id\n\nmenu\n", None),
        (3, None, "c"),
        (4, "", ""),
        (5, "\n".join(f"menu\nline {i}" for i in range(20_000)), "a"),
    ]
    actual = count_values(
        boilerplate_report(documents(spark, rows), BoilerplateRule(min_sites=3))
    )
    assert actual == reference_boilerplate_removal(rows, 3)
    assert actual[2, "own two\n\nfooter\nfooter", 5, 1] == 2


def test_exact_counts_correct_low_precision_sketch_estimates(spark):
    rng = random.Random(1)
    site_counts = [5, *range(190, 211), 900]
    line_sites = {
        f"on {num_sites} sites": set(rng.sample(range(1000), num_sites))
        for num_sites in site_counts
    }
    rows = [
        (
            site,
            "\n".join(line for line in line_sites if site in line_sites[line]),
            f"s{site}",
        )
        for site in range(1000)
    ]
    actual = find_boilerplate_lines(
        documents(spark, rows), BoilerplateRule(min_sites=200, sketch_bits=6)
    ).collect()
    assert sorted(line.occurrences for line in actual) == [*range(200, 211), 900]
    assert all(
        line.sites == line.occurrences if line.exact else line.occurrences == 900
        for line in actual
    )
    assert not all(line.exact for line in actual)


def test_keep_first_retains_one_copy_of_duplicated_article(spark):
    duplicates = [
        (doc_id, "head\nbody\nhead", f"s{doc_id}") for doc_id in (None, 7, 3, 9)
    ]
    docs = documents(
        spark,
        [*duplicates, (8, "body\nmine", "s8"), (10, None, "s1"), (11, " \n", "s1")],
    )
    clean_df = remove_boilerplate(docs, BoilerplateRule(min_sites=3), keep_first=True)
    assert count_values(clean_df, "doc_id", "text") == Counter(
        [(3, "head\nbody"), (8, "mine"), (10, None), (11, " \n")]
    )
    assert_documents_intact(clean_df, docs)


def test_rejects_min_sites_of_one():
    with pytest.raises(ValueError):
        BoilerplateRule(min_sites=1)
