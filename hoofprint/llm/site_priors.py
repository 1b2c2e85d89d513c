"""Hierarchical empirical Bayes priors for documents, based on their host and path.

Host rates vary around the corpus mean, path rates around their host's rate, and documents around their path's rate.
The three variance components are estimated from the corpus by nested ANOVA (Henderson, 1953) and control the
shrinkage at each level: paths with few documents shrink towards their host, and hosts with few documents towards
the corpus mean. If sites do not differ, all rates shrink to the mean. All statistics are computed from grouped sums.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize

SITE_KEYS = ["host", "path"]
# Lower bound on the document-level variance, so that a single document never determines its site's rate.
MIN_VARIANCE = 0.01


class VarianceComponents(NamedTuple):
    """The corpus mean and the variance of each level around its parent level."""

    mean: float
    hosts: float
    paths: float
    documents: float


def _expand_templates(names: Sequence[str], **templates: str) -> dict[str, Expr]:
    """Substitute each name for `{0}` in each template, keying the results by `<name>_<template name>`."""
    return {
        f"{name}_{suffix}": template.format(name)
        for name in names
        for suffix, template in templates.items()
    }


def _compute_moments(
    path_stats: DataFrame, names: Sequence[str]
) -> Mapping[str, float]:
    """Aggregate the group sizes and sums of squares of all three levels into a single mapping."""
    sums = _expand_templates(names, sum="sum({0}_sum)", squares="sum({0}_squares)")
    host_stats = path_stats.groupBy("host").agg(
        *aliased_columns(
            n="sum(count)", paths="count(*)", squared_sizes="sum(pow(count, 2))"
        ),
        *aliased_columns(
            **sums, **_expand_templates(names, paths="sum(pow({0}_sum, 2) / count)")
        ),
    )
    sizes = aliased_columns(
        n="sum(n)",
        paths="sum(paths)",
        hosts="count(*)",
        path_size_in_hosts="sum(squared_sizes / n)",
        path_size="sum(squared_sizes) / sum(n)",
        host_size="sum(pow(n, 2)) / sum(n)",
    )
    level_sum_squares = _expand_templates(
        names, paths="sum({0}_paths)", hosts="sum(pow({0}_sum, 2) / n)"
    )
    return (
        host_stats.agg(*sizes, *aliased_columns(**sums, **level_sum_squares))
        .fillna(0)
        .first()
        .asDict()
    )


def _estimate_variance_components(
    moments: Mapping[str, float], name: str
) -> VarianceComponents:
    """Estimate variance components by equating each level's sum of squares to its expectation.

    Components that cannot be estimated from the data are zero. The document variance is at least `MIN_VARIANCE`.
    """

    def safe_ratio(numerator: float, denominator: float) -> float:
        return max(numerator / denominator, 0.0) if denominator > 0.5 else 0.0

    n = moments["n"]
    n_paths = moments["paths"]
    n_hosts = moments["hosts"]
    total, ss_rows, ss_paths, ss_hosts = (
        moments[f"{name}_{suffix}"] for suffix in ("sum", "squares", "paths", "hosts")
    )
    mean = safe_ratio(total, n)
    doc_var = max(safe_ratio(ss_rows - ss_paths, n - n_paths), MIN_VARIANCE)
    path_var = safe_ratio(
        ss_paths - ss_hosts - (n_paths - n_hosts) * doc_var,
        n - moments["path_size_in_hosts"],
    )
    ss_lower_levels = (
        moments["path_size_in_hosts"] - moments["path_size"]
    ) * path_var + (n_hosts - 1) * doc_var
    return VarianceComponents(
        mean,
        safe_ratio(ss_hosts - total * mean - ss_lower_levels, n - moments["host_size"]),
        path_var,
        doc_var,
    )


def with_site_rates(
    df: DataFrame, names: Sequence[str], salt_columns: Sequence[str]
) -> tuple[DataFrame, dict[str, VarianceComponents]]:
    """Add two posterior means for each probability column in `names`, and also return the variance components.

    `df` must be materialised and have non-null `host` and `path` columns.

    `<name>_host_rate` is the host's rate given its other paths. `<name>_site_rate` is the path's rate given the host
    rate and the path's other rows. Each row is left out of its own prior to avoid double-counting its evidence.
    """
    sums = _expand_templates(names, sum="sum({0})", squares="sum({0} * {0})")
    path_stats = materialize(
        df.groupBy(*SITE_KEYS).agg(*aliased_columns(count="count(*)", **sums))
    )
    moments = _compute_moments(path_stats, names)
    variance_components = {
        name: _estimate_variance_components(moments, name) for name in names
    }

    evidence, host_posteriors, site_posteriors = {}, {}, {}
    for name, components in variance_components.items():
        mean, host_var, path_var, doc_var = map(literal, components)
        precision = f"1 / ({path_var} + {doc_var} / count)"
        evidence |= {
            f"{name}_precision": precision,
            f"{name}_pull": f"({name}_sum / count - {mean}) * {precision}",
        }
        posterior_var = (
            f"{host_var} / (1 + {host_var} * (all_{name}_precision - {name}_precision))"
        )
        host_posteriors |= {
            f"{name}_sum": f"{name}_sum",
            f"{name}_host_rate": f"{mean} + (all_{name}_pull - {name}_pull) * {posterior_var}",
            f"{name}_doubt": f"{path_var} + {posterior_var}",
        }
        residual = f"{name}_sum - {name} - (count - 1) * {name}_host_rate"
        weight = f"{name}_doubt / ({doc_var} + (count - 1) * {name}_doubt)"
        site_posteriors |= {
            f"{name}_host_rate": f"{name}_host_rate",
            f"{name}_site_rate": f"{name}_host_rate + ({residual}) * {weight}",
        }

    path_evidence = path_stats.withColumns(columns(**evidence))
    host_evidence = path_evidence.groupBy("host").agg(
        *aliased_columns(**{f"all_{column}": f"sum({column})" for column in evidence})
    )
    priors = salted_join(path_evidence, host_evidence, ["host"], ["path"]).select(
        *SITE_KEYS, "count", *aliased_columns(**host_posteriors)
    )
    joined = salted_join(
        df,
        priors,
        SITE_KEYS,
        salt_columns,
        hot=find_hot_keys(path_stats, SITE_KEYS, moments["n"]),
    )
    return (
        joined.select(*df.columns, *aliased_columns(**site_posteriors)),
        variance_components,
    )
