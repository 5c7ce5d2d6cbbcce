"""Test helpers for comparing Spark results with each other and with DuckDB."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame

# Single-threaded planning dominates on tiny tables, so slow modules run this many queries at once.
TEST_CONCURRENCY = 6


class InjectedFailure(Exception):
    """Raised by a test to stop a job midway."""


def stop(*args, **kwargs):
    raise InjectedFailure()


class SqlResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_sql(data_dir: str, sql: str) -> SqlResult:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return SqlResult(result.columns, result.fetchall())


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match DuckDB, in any row order, with floats to nine digits."""

    def sort_rows(rows: Iterable) -> list[tuple]:
        return sorted(
            map(tuple, rows), key=lambda r: repr([v for v in r if type(v) is not float])
        )

    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.columns
    assert sort_rows(actual_df.collect()) == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if type(v) is float else v
            for v in row
        )
        for row in sort_rows(expected.rows)
    ]


def macro_f1(pairs: Iterable[tuple[int, int]]) -> float:
    """Compute a reference macro F1 score from (label, prediction) pairs."""
    pairs = list(pairs)
    occurrences = Counter(value for pair in pairs for value in pair)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    return sum(2 * true_positives[value] / n for value, n in occurrences.items()) / len(
        occurrences
    )


def track_concurrent_calls(monkeypatch, target: object, name: str) -> list[int]:
    """Patch ``target.name`` and return a list that records the active call count on each call."""
    original = getattr(target, name)
    active_calls = []
    counts = []

    def wrapper(*args, **kwargs):
        active_calls.append(name)
        counts.append(len(active_calls))
        try:
            return original(*args, **kwargs)
        finally:
            active_calls.pop()

    monkeypatch.setattr(target, name, wrapper)
    return counts
