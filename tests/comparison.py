"""Helpers for comparing job results with DuckDB reference queries over the same tables."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from idpair.definitions import load_job_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_job_sql(result: DataFrame, job, data_dir: str) -> None:
    """Assert that the result matches the job's reference SQL run on the same tables."""
    assert_matches_sql(result, load_job_sql(job), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns (names, order, types) and rows (including duplicates) match the query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        actual = connection.from_arrow(result.toArrow())
        assert_same_rows(_fetch_row_counts(actual), _fetch_row_counts(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in the given columns (all columns by default)."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def _fetch_row_counts(relation: duckdb.DuckDBPyRelation) -> list[tuple]:
    return relation.query(
        "compared", "SELECT *, count(*) FROM compared GROUP BY ALL"
    ).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
