"""Select and validate the source years and states that a job processes."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from epiframe.campaign import Campaign
from epiframe.sources.errors import MissingInputError
from epiframe.sources.registers import SELECT_ALL, Selection
from epiframe.sources.schemas import DOSES
from epiframe.study import Study

type Years = Collection[int | str] | None
type States = Collection[str] | None


def open_study(
    spark: SparkSession, data_dir: str, years: Years, states: States, campaign: Campaign
) -> Study:
    """Create the study for a job. Missing outcome registers and missing states only produce warnings.

    An explicit selection with no dose data raises ``MissingInputError``, so a typo cannot look like a successful run.
    """
    study = Study(
        spark, data_dir, campaign, Selection(years, states), outcomes_optional=True
    )
    if study.selection != SELECT_ALL:
        if not study.deliveries:
            raise MissingInputError(f"{data_dir} has no doses for {study.selection}")
        study.register(DOSES).report_absent_states(study.selection)
    return study
