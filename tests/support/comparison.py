"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from epiframe.definitions import get_sql_by_name
from epiframe.sources.csv_files import read_csv
from epiframe.sources.schemas import to_ddl
from tests.support.tables import TABLES, list_data_files

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as sorted tuples with nulls last."""
    return _sort_rows(
        map(tuple, (table.select(*columns) if columns else table).collect())
    )


def connect_duckdb(data_dir: str, *definitions: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table and named SQL definition."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(table.name)
    for name in definitions:
        connection.execute(f"CREATE VIEW {name} AS {get_sql_by_name(name)}")
    return connection


def read_csv_rows(output_dir: str) -> list[list[str]]:
    """Read all rows, including the header, from an output directory containing a single CSV file."""
    (path,) = list_data_files(output_dir)
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def assert_matches_sql(table: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order and float rounding."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert table.dtypes == _columns(relation)
        actual = rows(table)
        expected = _sort_rows(relation.fetchall())
    assert len(actual) == len(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=True)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []


def assert_csv_matches_sql(
    spark: SparkSession, output_dir: str, sql: str, data_dir: str
) -> None:
    """Assert that a CSV output matches the query result, as in ``assert_matches_sql``."""
    columns = dict(_columns(connect_duckdb(data_dir).sql(sql)))
    assert read_csv_rows(output_dir)[0] == list(columns)
    assert_matches_sql(read_csv(spark, output_dir, to_ddl(columns)), sql, data_dir)


def _columns(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    )
    return list(zip(relation.columns, types, strict=True))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )
