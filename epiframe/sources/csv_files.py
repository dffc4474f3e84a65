"""Read and write CSV with headers, preserving nulls, empty strings, whitespace, quotes and line breaks."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiframe.sources.filesystem import join

# Nulls are written as empty fields and empty strings as a pair of quotes.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads an unquoted empty field as null regardless of nullValue. With the default nullValue, quoted empty strings
# also become null, so set it to a Unicode noncharacter that does not occur in text.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": chr(0xFFFE),
    "mode": "FAILFAST",
}


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the table as CSV. Files follow the table's partitions, preserving row order."""
    table.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_csv_tables(
    tables: Mapping[str, DataFrame], output_dir: str, max_workers: int = 8
) -> None:
    """Write each table to ``<output_dir>/<name>`` concurrently, since a single small write underuses the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(table.sparkSession)(write_csv),
                table,
                join(output_dir, name),
            )
            for name, table in tables.items()
        ]
    for future in futures:
        future.result()


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or a folder of files with the same header.

    Without a schema, columns are read as strings and named from the header.
    """
    return spark.read.options(**READ_OPTIONS).csv(path, schema)
