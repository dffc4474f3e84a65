"""Build the panel incrementally by source state, so that a long run can be interrupted and resumed."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.scope import States, Years, open_study
from epiframe.operators.aggregation import count_by
from epiframe.operators.panel import build_source_state_panels
from epiframe.sources.appended_panels import AppendedPanels, PartitionStatus
from epiframe.sources.errors import InputError, reporting_unreadable_files
from epiframe.sources.panel_files import to_published_names
from epiframe.sources.registers import Selection
from epiframe.sources.workspace import materialize, resolve_output_dir
from epiframe.study import Study

logger = logging.getLogger(__name__)

STATES_PER_BATCH = 14


class StatePanels:
    """Yearly CSV outputs in ``<output_dir>/state_panels``, to which each finished unit adds a folder.

    A unit is one source year and source state. It counts as finished once it is in the latest progress file, which
    is written after the unit's rows. A stop in between means that the unit is done again, and its folder replaced.
    """

    def __init__(self, study: Study, output_dir: str) -> None:
        self._study = study
        self._output = AppendedPanels(study.spark, output_dir)

    def steps(
        self, resume: bool = False, states_per_step: int = STATES_PER_BATCH
    ) -> Iterator[list[PartitionStatus]]:
        """Process pending partitions in batches, yielding the statuses of each batch once it is committed.

        Args:
            resume: Skip partitions completed by an earlier run. Otherwise, rebuild the selected years from scratch.
            states_per_step: Number of states per Spark job. Smaller batches lose less work if interrupted, but take
                longer overall.
        """
        partitions = self._study.deliveries
        years = sorted({year for year, _ in partitions})
        retained_statuses = [
            status
            for status in self.progress()
            if resume or status.run_year not in years
        ]
        tracked = {
            (status.run_year, status.source_state) for status in retained_statuses
        }
        if new_statuses := [
            PartitionStatus(*partition)
            for partition in partitions
            if partition not in tracked
        ]:
            self._output.save_progress(retained_statuses + new_statuses)
        for year in years:
            completed = self._finished_states(year)
            pending = [
                state
                for source_year, state in partitions
                if source_year == year and state not in completed
            ]
            for states in batched(pending, states_per_step):
                yield self._append(year, states)

    def finish(
        self, resume: bool = False, states_per_step: int = STATES_PER_BATCH
    ) -> None:
        """Run all ``steps``. Input errors do not block other partitions and are raised together at the end."""
        failures = [
            status
            for batch in self.steps(resume, states_per_step)
            for status in batch
            if status.error
        ]
        if failures:
            raise InputError("; ".join(map(str, failures)))

    def progress(self) -> list[PartitionStatus]:
        """Return the latest status of every tracked partition."""
        return self._output.progress()

    def read(self) -> DataFrame:
        """Read the panel output for the selected years."""
        return self._output.read(Selection(self._study.selection.years))

    def _append(self, year: str, states: Sequence[str]) -> list[PartitionStatus]:
        """Append a batch of partitions. On an input error, bisect the batch to isolate the failing partitions."""
        try:
            dose_counts = self._write(year, states)
            statuses = [
                PartitionStatus(year, state, dose_counts.get(state, 0))
                for state in states
            ]
        except InputError as error:
            if len(states) > 1:
                middle = len(states) // 2
                return self._append(year, states[:middle]) + self._append(
                    year, states[middle:]
                )
            statuses = [PartitionStatus(year, states[0], error=str(error))]
        unchanged = [
            status
            for status in self.progress()
            if status.run_year != year or status.source_state not in states
        ]
        self._output.save_progress(unchanged + statuses)
        for status in statuses:
            logger.log(logging.ERROR if status.error else logging.INFO, "%s", status)
        return statuses

    @reporting_unreadable_files()
    def _write(self, year: str, states: Sequence[str]) -> dict[str, int]:
        """Write a batch and return dose counts by state. A year's first batch overwrites it; later batches append."""
        study = replace(
            self._study, selection=Selection([year], states), outcomes_optional=True
        )
        panel = materialize(
            build_source_state_panels(study.doses(), study.outcomes(), study.campaign)
        )
        if self._finished_states(year):
            self._output.table.replace(to_published_names(panel))
        else:
            self._output.table.start_over(year, to_published_names(panel))
        return dict(count_by(panel, ["source_state"]).collect())

    def _finished_states(self, year: str) -> set[str]:
        return {
            status.source_state
            for status in self.progress()
            if status.run_year == year and status.doses is not None
        }


def append_state_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
    resume: bool = False,
    states_per_step: int = STATES_PER_BATCH,
) -> DataFrame:
    """Build each year's panel in batches of source states, saving progress so that an interrupted run can resume.

    Partitions with invalid input do not block the others, but the job ends with an error that lists them.
    """
    panels = StatePanels(
        open_study(spark, data_dir, years, states, campaign),
        resolve_output_dir(spark, output_dir),
    )
    panels.finish(resume, states_per_step)
    return panels.read()
