"""Removal of boilerplate lines shared by many sites, using only built-in Spark functions.

A line repeated within one site may be real content; a line repeated across many sites is a cookie notice or a menu.
Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are built map-side and merged by
the aggregation, so even the most frequent line shuffles only one small sketch per task. An exact distinct count
is computed only for lines whose estimate is too close to the threshold to classify.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import Expr, aliased_columns
from hoofprint.llm.documents import KEY, TEXT, key, pack_documents
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics

STANDARD_ERRORS = 6
_LINES = rf"split({TEXT}, '\n')"
# Sort key for the occurrences of a line: document id (nulls last), then text hash and position.
_LINE_LOCATION = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, position)"


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it occurs with at least `min_sites` distinct `site` values. Null counts as a value.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines are never boilerplate. Each sketch has 2 ** `sketch_bits` registers.
    """

    min_sites: int = 5
    site: Expr = "source"
    sketch_bits: int = 12

    def __post_init__(self):
        if self.min_sites < 2:
            raise ValueError("A line is shared by two sites at least.")

    def doubtful(self) -> tuple[int, int]:
        """Return the lower and upper bounds of the estimates that could be on the wrong side of the threshold."""
        error_factor = 1 + STANDARD_ERRORS * 1.04 / math.sqrt(2**self.sketch_bits)
        return math.floor(self.min_sites / error_factor), math.ceil(
            self.min_sites * error_factor
        )


def _hash_lines(docs: DataFrame, site: Expr) -> DataFrame:
    """Hash each non-blank line. The document key goes through a generator so codegen does not rehash the text per line."""
    doc_metadata = F.struct(
        "doc_id", *key(), *aliased_columns(site=f"xxhash64({site})")
    )
    return (
        docs.select("text", F.inline(F.array(doc_metadata)))
        .selectExpr(
            "*",
            rf"posexplode(transform({_LINES}, line -> btrim(line, ' \t\r'))) AS (position, line)",
        )
        .filter("line != ''")
        .selectExpr("doc_id", *KEY, "site", "position", "unhex(md5(line)) AS line_hash")
    )


def _profile_lines(
    docs: DataFrame, rule: BoilerplateRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the boilerplate lines, all occurrences of candidate lines, and the hot keys among the candidates."""
    lines = materialize(_hash_lines(docs, rule.site))
    lower_bound, upper_bound = rule.doubtful()
    estimate = f"hll_sketch_estimate(hll_sketch_agg(site, {rule.sketch_bits}))"
    line_stats = lines.groupBy("line_hash").agg(
        *aliased_columns(count="count(*)", estimate=estimate)
    )
    candidates, metrics = materialize_with_metrics(
        materialize, line_stats.filter(f"estimate >= {lower_bound}"), total="sum(count)"
    )
    hot_keys = find_hot_keys(candidates, ["line_hash"], metrics["total"])

    occurrences = materialize(
        salted_join(
            lines,
            candidates.drop("count"),
            ["line_hash"],
            [*KEY, "position"],
            hot=hot_keys,
        )
    )
    candidate_stats = occurrences.groupBy("line_hash", "estimate").agg(
        *aliased_columns(
            exact_sites=f"count(DISTINCT if(estimate <= {upper_bound}, site, NULL))",
            occurrences="count(*)",
            first=f"min({_LINE_LOCATION})",
        )
    )
    site_count_cols = aliased_columns(
        sites="if(exact_sites > 0, exact_sites, estimate)", exact="exact_sites > 0"
    )
    site_counts = candidate_stats.select(
        "line_hash", *site_count_cols, "occurrences", "first"
    )
    return site_counts.filter(f"sites >= {rule.min_sites}"), occurrences, hot_keys


def find_boilerplate_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return each boilerplate line's MD5, `sites` count, whether it is `exact`, `occurrences` and first location."""
    boilerplate, _, _ = _profile_lines(docs, rule)
    return boilerplate.selectExpr(
        "* EXCEPT (first)",
        "first.doc_id AS first_doc_id",
        "first.position + 1 AS first_line_no",
    )


def _strip_boilerplate_lines(
    docs: DataFrame, rule: BoilerplateRule, keep_first: bool
) -> DataFrame:
    """Return each packed `document` with its cleaned text, along with `n_lines` and `n_removed`."""
    boilerplate, occurrences, hot_keys = _profile_lines(docs, rule)
    lines_to_remove = salted_join(
        occurrences,
        boilerplate.select("line_hash", "first"),
        ["line_hash"],
        [*KEY, "position"],
        hot=hot_keys,
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(f"{_LINE_LOCATION} > first")
    removals = lines_to_remove.groupBy(*KEY).agg(
        *aliased_columns(removed="collect_set(position)")
    )

    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position])"
    cleaned_text = F.expr(
        rf"if(removed IS NULL, string(document.text), array_join({remaining_lines}, '\n'))"
    )
    return (
        pack_documents(docs)
        .join(materialize(removals), KEY, "left")
        .selectExpr("document", "removed", "document.text")
        .selectExpr("document", "removed", f"{_LINES} AS lines")
        .select(
            F.col("document").withField("text", cleaned_text).alias("document"),
            *aliased_columns(
                n_lines="bigint(size(lines))",
                n_removed="bigint(nvl(array_size(removed), 0))",
            ),
        )
    )


def boilerplate_report(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), keep_first: bool = False
) -> DataFrame:
    """Return each document's `text` without boilerplate lines, along with its original `n_lines` and `n_removed`.

    With `keep_first`, a line's first occurrence in the document with the smallest id is retained, which preserves
    one copy of an article duplicated across many sites. Other lines keep their order and content. A null or empty
    text counts as one blank line and is unchanged. Duplicate rows do not affect site counts and get the same result.
    """
    return _strip_boilerplate_lines(docs, rule, keep_first).select(
        "document.doc_id", "document.text", "n_lines", "n_removed"
    )


def remove_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), keep_first: bool = False
) -> DataFrame:
    """Clean each `text` as in `boilerplate_report`, and drop documents that contained only boilerplate."""
    cleaned = _strip_boilerplate_lines(docs, rule, keep_first).filter(
        r"n_removed = 0 OR document.text RLIKE '[^ \t\r\n]'"
    )
    return cleaned.select("document.*")
