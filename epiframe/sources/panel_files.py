"""Read and write the published panel: one CSV output per run year, using the source registers' column names."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epiframe.operators.unions import union_by_name
from epiframe.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS, read_csv
from epiframe.sources.errors import MissingColumnError
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.partitioned import Covers, PartitionedTable
from epiframe.sources.registers import SELECT_ALL, Selection
from epiframe.sources.schemas import empty_table

logger = logging.getLogger(__name__)

# The published header of each panel column.
HEADERS = {
    "state": "sg_uf_paciente",
    "year": "ano_vacina",
    "month": "mes",
    "doses": "total_doses",
    "admissions": "internacoes",
    "deaths": "obitos",
}
_COLUMN_TYPES = {
    "state": "string",
    "year": "int",
    "month": "int",
    "doses": "bigint",
    "admissions": "bigint",
    "deaths": "bigint",
}
_REQUIRED_COLUMNS = ("state", "year", "month", "doses")


def to_published_names(panel_df: DataFrame) -> DataFrame:
    """Rename the panel's columns to their published headers."""
    return panel_df.withColumnsRenamed(HEADERS)


def from_published_names(panel_df: DataFrame) -> DataFrame:
    """Rename published headers back to the panel's internal column names."""
    return panel_df.withColumnsRenamed(
        {header: name for name, header in HEADERS.items()}
    )


def partitioned_panel_table(
    spark: SparkSession, path: str, partition_keys: tuple[str, ...]
) -> PartitionedTable:
    """Return a CSV panel table with the published headers, partitioned by ``partition_keys``."""
    columns = dict.fromkeys(partition_keys, "string") | {
        HEADERS[name]: dtype for name, dtype in _COLUMN_TYPES.items()
    }
    sort_columns = tuple(HEADERS[name] for name in ("state", "year", "month"))
    return PartitionedTable(
        spark,
        path,
        columns,
        partition_keys,
        sort_columns,
        "csv",
        READ_OPTIONS,
        WRITE_OPTIONS,
    )


class YearlyPanels:
    """The yearly outputs in ``<output_dir>/panel/run_year=<year>``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = partitioned_panel_table(
            spark, join(output_dir, "panel"), ("run_year",)
        )

    def write(self, panel_df: DataFrame, covers: Covers | None = None) -> None:
        """Overwrite only the run year partitions that are present in ``panel_df`` or matched by ``covers``."""
        self._table.replace(to_published_names(panel_df), covers)

    def folders(self, selection: Selection = SELECT_ALL) -> dict[str, str]:
        """Return the partition directory of each selected year that has an output."""
        return {
            year: path
            for (year,), path in self._table.folders(
                selection.wanted("run_year")
            ).items()
        }

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the selected years into one DataFrame, skipping years that have no output."""
        requested_years = selection.wanted("run_year").get("run_year", ())
        paths = {
            year: join(self._table.path, f"run_year={year}") for year in requested_years
        } | self.folders(selection)
        if not paths:
            logger.warning("No panel has been published in %s", self._table.path)
        return read_panel_files(self._table.spark, paths)


def read_panel_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union panel files keyed by run year, reading each with its own header.

    Outcome columns missing from a file are filled with nulls. A year whose file is missing is skipped with a warning.
    """
    fs = FileSystem(spark)
    panel_dfs = [empty_table(spark, {"run_year": "string", **_COLUMN_TYPES})]
    for run_year, path in paths.items():
        if fs.exists(path) and fs.first_data_file(path):
            panel_dfs.append(
                _read_panel_file(spark, path).withColumn("run_year", lit(run_year))
            )
        else:
            logger.warning("There is no panel for %s at %s", run_year, path)
    return union_by_name(panel_dfs)


def _read_panel_file(spark: SparkSession, path: str) -> DataFrame:
    panel_df = from_published_names(read_csv(spark, path))
    missing_columns = [
        HEADERS[name] for name in _REQUIRED_COLUMNS if name not in panel_df.columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{path} lacks the panel columns {', '.join(missing_columns)}"
        )
    # Cast via decimal, because spreadsheets and DataFrame libraries often write integers as "12.0".
    numeric_columns = [
        name for name in _COLUMN_TYPES if name != "state" and name in panel_df.columns
    ]
    return panel_df.select(
        "state",
        *(
            col(name).cast("decimal(20, 0)").cast(_COLUMN_TYPES[name])
            for name in numeric_columns
        ),
    )
