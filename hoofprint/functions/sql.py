"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Expr = str
Constant = str | int | float | date


def literal(value: Constant) -> Expr:
    """Render a library constant as a SQL literal. Use `F.lit` for user-supplied values instead."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[Constant]) -> Expr:
    return ", ".join(map(literal, values))


def lookup(key: Expr, mapping: Mapping[str, Constant]) -> Expr:
    """Look up `key` in a constant map, returning null if it is missing."""
    return f"try_element_at(map({literals(item for entry in mapping.items() for item in entry)}), {key})"


def case_when(
    cases: Iterable[tuple[Expr, Constant]], default: Constant | None = None
) -> Expr:
    """Build a CASE expression that returns the constant for the first true condition, otherwise `default`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else literal(default)} END"


def struct(**fields: Expr) -> Expr:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def array_or_empty(array: Expr) -> Expr:
    return f"coalesce({array}, array())"


def transform_array(array: Expr, value: Expr) -> Expr:
    """Evaluate `value` for each array element, bound as `item`. A null array is treated as empty."""
    return array_or_empty(f"transform({array}, item -> {value})")


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def columns(**expressions: Expr) -> dict[str, Column]:
    """Convert named expressions to a column mapping for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def aliased_columns(**expressions: Expr) -> list[Column]:
    """Convert named expressions to aliased columns for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
