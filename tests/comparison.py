"""Comparing results with the plain SQL definitions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hoofprint.definitions import build_definition_sql

MAX_CONCURRENT_QUERIES = 6


def collect_records(rows: DataFrame, *order: str) -> list[dict]:
    found = rows.toArrow().to_pylist()
    return (
        sorted(found, key=lambda row: [row[name] for name in order]) if order else found
    )


def collect_tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Some columns, sorted, with null before any value."""
    found = map(tuple, (rows.select(*names) if names else rows).collect())
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(statement: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(name: str, data_dir: str | Path) -> list[dict]:
    return query_duckdb(build_definition_sql(name), data_dir)


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-10
) -> None:
    """Equal columns, types and values, in any order of rows. Doubles may differ by the order of summing."""

    def order(row: dict) -> tuple:
        values = list(row.values())
        exact = [None if isinstance(value, float) else [value] for value in values]
        return repr(exact), [value for value in values if isinstance(value, float)]

    actual = sorted(actual, key=order)
    expected = sorted(expected, key=order)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        for name, value in wanted.items():
            assert type(got[name]) is type(value), (name, got, wanted)
            if isinstance(value, float):
                assert math.isclose(
                    got[name], value, rel_tol=tolerance, abs_tol=1e-13
                ), (name, got, wanted)
            else:
                assert got[name] == value, (name, got, wanted)
    assert len(actual) == len(expected)


def run_queries_concurrently(
    queries: Mapping[object, Callable[[], DataFrame]],
) -> dict[object, Future]:
    """Run several queries at once, since one alone leaves most cores idle on small tables."""
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            key: pool.submit(lambda run=run: collect_records(run()))
            for key, run in queries.items()
        }
