"""Helpers for inspecting physical plans and scan metrics."""

import re

from pyspark.sql import DataFrame, SparkSession


def session_without_aqe(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and AQE disabled, so plans do not change at runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def find_plan_nodes(df: DataFrame, name_prefix: str) -> list:
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        matches += [node] * node.nodeName().startswith(name_prefix)
    return matches


def find_nodes_with_column(df: DataFrame, name_prefix: str, column: str) -> list:
    return [
        node
        for node in find_plan_nodes(df, name_prefix)
        if re.search(rf"\b{column}#", node.output().toString())
    ]


def sum_scan_metric(df: DataFrame, metric: str = "numOutputRows") -> int:
    """Execute the DataFrame and sum a metric across its Parquet scan nodes."""
    df.collect()
    return sum(
        scan.metrics().apply(metric).value()
        for scan in find_plan_nodes(df, "Scan parquet")
    )
