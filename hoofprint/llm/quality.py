"""Score document quality by combining a text classifier with site-level priors.

The classifier predicts the odds that a text has a defect, assuming an average site. Bayes' rule then replaces that
average with the posterior rate for the document's host and path. A borderline page is therefore kept on a
high-quality site and dropped on a low-quality one.
"""

from pyspark.sql import DataFrame

from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.llm.documents import KEY, key, text, exclude_documents
from hoofprint.llm.site_priors import with_site_rates
from hoofprint.llm.text_classifier import TextClassifier, with_log_odds
from hoofprint.scratch import materialize

# The SQL condition that identifies each defect in a label table.
DEFECT_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}

# Expressions for the host and first path segment of documents that have a `url`.
URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "get(split(try_parse_url(url, 'PATH'), '/'), 1)"

# Site rates are clamped to [1 - MAX_RATE, MAX_RATE], so strong text evidence can always outweigh the prior.
MAX_RATE = 0.999


def _log_odds(rate: Expr) -> Expr:
    clamped = f"least(greatest({rate}, {literal(1 - MAX_RATE)}), {literal(MAX_RATE)})"
    return f"ln({clamped} / (1 - {clamped}))"


def _probability(log_odds: Expr) -> Expr:
    return f"1 / (1 + exp(-({log_odds})))"


def _site_columns(host: Expr, path: Expr) -> dict[str, Expr]:
    return {"host": f"nvl(string({host}), '')", "path": f"nvl(string({path}), '')"}


def _score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    site_exprs: dict[str, Expr],
    threshold: float,
) -> DataFrame:
    defects = list(classifier.faults)
    site_hashes = aliased_columns(
        **{level: f"xxhash64({expr})" for level, expr in site_exprs.items()}
    )
    scored = with_log_odds(
        docs.select("doc_id", *key(*site_exprs.values()), *site_hashes, text()),
        classifier,
    )
    text_probabilities = materialize(scored).withColumns(
        columns(**{f"{name}_text": _probability(name) for name in defects})
    )
    with_rates, priors = with_site_rates(
        text_probabilities, [f"{name}_text" for name in defects], KEY
    )

    score_exprs = {}
    for name in defects:
        prior_shift = f"{_log_odds(f'{name}_text_site_rate')} - {_log_odds(literal(priors[f'{name}_text'].mean))}"
        score_exprs |= {
            f"{name}_probability": _probability(f"{name} + {prior_shift}"),
            f"{name}_by_text": f"{name}_text",
            f"{name}_host_rate": f"{name}_text_host_rate",
            f"{name}_site_rate": f"{name}_text_site_rate",
        }
    keep_condition = " AND ".join(
        f"nvl({name}_probability, 0) <= {literal(float(threshold))}" for name in defects
    )
    return with_rates.select(
        "doc_id", *KEY, *aliased_columns(**score_exprs)
    ).selectExpr("doc_id", f"{keep_condition} AS keep", *score_exprs, *KEY)


def quality_report(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Expr = "source",
    path: Expr = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Report a `keep` flag for each document, true if no `<defect>_probability` exceeds the threshold.

    Each defect also has the classifier's text-only `<defect>_by_text`, and `<defect>_host_rate` and
    `<defect>_site_rate` from `with_site_rates`. For corpora without URLs, the source is used as the host and the
    language as the path; otherwise pass `URL_HOST` and `URL_PATH`. Null hosts, paths and texts are treated as empty,
    and duplicate rows all count towards their site. A defect that the classifier could not learn has null scores
    and rejects no documents.
    """
    return _score_documents(
        docs, classifier, _site_columns(host, path), threshold
    ).drop(*KEY)


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Expr = "source",
    path: Expr = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that `quality_report` flags as `keep`."""
    site_exprs = _site_columns(host, path)
    rejected_keys = (
        _score_documents(docs, classifier, site_exprs, threshold)
        .filter("NOT keep")
        .select(*KEY)
    )
    return exclude_documents(docs, materialize(rejected_keys), *site_exprs.values())
