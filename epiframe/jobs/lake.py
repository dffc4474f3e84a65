"""Partition the dose register so that jobs filtering by year or state can use partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.jobs.scope import States, Years
from epiframe.reports.ingestion import profile_raw_partitions
from epiframe.sources.errors import InputError, reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.partitioned import PartitionedTable
from epiframe.sources.registers import Register, Selection
from epiframe.sources.schemas import DOSES
from epiframe.sources.workspace import resolve_output_dir


@reporting_unreadable_files()
def build_dose_lake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
) -> DataFrame:
    """Copy the dose register into ``doses/ano=/mes=/uf=`` partitions and return a profile of each partition."""
    lake_dir = resolve_output_dir(spark, output_dir)
    selection = Selection(years, states)
    if join(lake_dir) == join(data_dir):
        raise InputError(
            f"The lake would be written over the register in {data_dir}; give another output folder"
        )
    write_doses_to_lake(Register(spark, data_dir, DOSES).read(selection), lake_dir)
    return profile_raw_partitions(Register(spark, lake_dir, DOSES).read(selection))


def write_doses_to_lake(raw_doses: DataFrame, lake_dir: str) -> None:
    """Write raw doses to ``<lake_dir>/doses``, overwriting only the partitions present in the input."""
    path = join(lake_dir, DOSES.name)
    column_types = dict(raw_doses.dtypes)
    PartitionedTable(
        raw_doses.sparkSession, path, column_types, DOSES.folder_keys
    ).replace(raw_doses)
