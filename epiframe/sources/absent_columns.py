"""Detect Parquet files with missing columns, which an explicit schema would otherwise read as nulls.

A column's default value applies only to files that lack the column. The sentinel defaults used here are at the
extremes of their types' ranges, so filtering on them skips every row group of a valid file using min/max statistics.
The check runs on the executors and reads little more than the file footers.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from epiframe.functions.text import any_of
from epiframe.sources.schemas import Columns, to_ddl

# SQL literals that never occur in the registers: the highest Unicode noncharacter and the minimum integer values.
_SENTINELS = {
    "string": f"'{chr(0x10FFFF)}absent'",
    "bigint": f"{-(2**63)}L",
    "int": f"{-(2**31)}",
}


def build_sentinel_schema(
    columns: Columns, required_cols: Collection[str]
) -> StructType:
    """Build a schema that fills a required column with a sentinel value when it is missing from a file."""
    schema = StructType.fromDDL(to_ddl(columns))
    for name in required_cols:
        schema[name].metadata = {"EXISTS_DEFAULT": _SENTINELS[columns[name]]}
    return schema


def find_first_incomplete_file(
    df: DataFrame, required_cols: Collection[str]
) -> tuple[str, list[str]] | None:
    """Return the path and missing columns of the first non-empty file that lacks required columns, or None.

    ``df`` must be read with a schema from ``build_sentinel_schema``.
    """
    missing_cols = array_compact(
        array(*(when(_is_column_missing(df, name), name) for name in required_cols))
    )
    incomplete_rows = df.filter(
        any_of(_is_column_missing(df, name) for name in required_cols)
    )
    return (
        incomplete_rows.select("_metadata.file_path", missing_cols)
        .orderBy("file_path")
        .first()
    )


def fail_on_missing_columns(df: DataFrame, required_cols: Collection[str]) -> DataFrame:
    """Wrap required columns so that evaluating one missing from its source file raises an error with the file path.

    ``df`` must be read with a schema from ``build_sentinel_schema``.
    """

    def require_column(name: str) -> Column:
        error = raise_error(
            concat(col("_metadata.file_path"), lit(f" lacks the column {name}"))
        )
        return when(_is_column_missing(df, name), error).otherwise(col(name))

    return df.withColumns({name: require_column(name) for name in required_cols})


def _is_column_missing(df: DataFrame, name: str) -> Column:
    return expr(f"`{name}` = {df.schema[name].metadata['EXISTS_DEFAULT']}")
