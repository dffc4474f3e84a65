"""Quarantine invalid dose records for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.scope import States, Years, open_study
from epiframe.operators.preparation import is_campaign_vaccine
from epiframe.reports.quality import count_rule_failures, with_failed_rules
from epiframe.sources.errors import reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.schemas import DOSES
from epiframe.sources.workspace import resolve_output_dir, store_table


@reporting_unreadable_files()
def dose_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Validate the campaign vaccine's records, write invalid ones to ``quarantine``, and count failures per rule.

    Records are not filtered by date, since the date itself is validated. Each invalid record is written once, in its
    raw form, with the list of rules it failed.
    """
    study = open_study(spark, data_dir, years, states, campaign)
    records = study.raw(DOSES).filter(is_campaign_vaccine(campaign))
    invalid = with_failed_rules(records, study.states(), study.municipalities()).filter(
        size("failed_rules") > 0
    )
    return count_rule_failures(
        records,
        store_table(invalid, join(resolve_output_dir(spark, output_dir), "quarantine")),
    )
