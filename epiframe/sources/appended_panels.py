"""Yearly panel outputs written incrementally by source state, with progress tracking."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.aggregation import sum_by
from epiframe.operators.panel import MEASURES, PANEL_KEYS
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.panel_files import (
    YearlyPanels,
    from_published_names,
    partitioned_panel_table,
)
from epiframe.sources.registers import SELECT_ALL, Selection
from epiframe.sources.workspace import JobStateStore


@dataclass(frozen=True)
class PartitionStatus:
    """Status of a (year, source state) partition: a dose count on success, an error on failure, neither if pending."""

    run_year: str
    source_state: str
    doses: int | None = None
    error: str | None = None

    def __str__(self) -> str:
        return f"{self.run_year} {self.source_state}: {self.error or f'{self.doses} doses'}"


class AppendedPanels:
    """The CSV outputs in ``<output_dir>/state_panels``, with one folder per run year and source state."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = partitioned_panel_table(
            spark, join(output_dir, "state_panels"), ("run_year", "source_state")
        )
        self._progress = JobStateStore(spark, join(self.table.path, "_progress"))

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the rows for the selected run years and source states."""
        return from_published_names(self.table.read(selection.wanted(*self.table.keys)))

    def progress(self) -> list[PartitionStatus]:
        """Return the latest status of every partition scheduled by a run."""
        return [
            PartitionStatus(**fields)
            for fields in json.loads(self._progress.latest() or "[]")
        ]

    def save_progress(self, statuses: list[PartitionStatus]) -> None:
        """Save the partition statuses as the latest progress snapshot."""
        self._progress.add(
            json.dumps([asdict(status) for status in statuses], indent=1)
        )

    def finished_folders(self, selection: Selection = SELECT_ALL) -> dict[str, str]:
        """Return the folders of the selected run years that have no failed or pending partitions."""
        incomplete_years = {
            status.run_year for status in self.progress() if status.doses is None
        }
        folders = self.table.folders(selection.wanted("run_year"), depth=1)
        return {
            year: folder
            for (year,), folder in folders.items()
            if year not in incomplete_years
        }


class PublishedPanels:
    """Reader for each run year's panel, from a full write or a completed incremental write, whichever is newer."""

    def __init__(
        self, spark: SparkSession, output_dir: str, selection: Selection = SELECT_ALL
    ) -> None:
        self._whole = YearlyPanels(spark, output_dir)
        self._appended = AppendedPanels(spark, output_dir)
        full_mtimes = _get_modification_times(spark, self._whole.folders(selection))
        appended_mtimes = _get_modification_times(
            spark, self._appended.finished_folders(selection)
        )
        self.years = sorted(full_mtimes.keys() | appended_mtimes.keys())
        self._appended_years = [
            year
            for year, mtime in appended_mtimes.items()
            if mtime > full_mtimes.get(year, -1)
        ]
        requested_years = selection.wanted("run_year").get("run_year", self.years)
        self._other_years = [
            year for year in requested_years if year not in self._appended_years
        ]

    def read(self) -> DataFrame:
        """Return one row per run year, state and month. Years without a panel are omitted."""
        appended = sum_by(
            self._appended.read(Selection(self._appended_years)), PANEL_KEYS, MEASURES
        )
        if self._appended_years and not self._other_years:
            return appended
        return self._whole.read(Selection(self._other_years)).unionByName(appended)


def _get_modification_times(
    spark: SparkSession, folders: dict[str, str]
) -> dict[str, int]:
    fs = FileSystem(spark)
    return {
        year: file.modified
        for year, folder in folders.items()
        if (file := fs.first_data_file(folder))
    }
