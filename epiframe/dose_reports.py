"""Build dose reports from the prepared store or the raw register, with optional year, state and dose filters."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.scope import States, Years
from epiframe.operators.aggregation import count_by_grouping_sets
from epiframe.operators.filters import NO_FILTER, DoseFilter
from epiframe.reports import (
    coverage,
    demographics,
    priorities,
    quality,
    records,
    uptake,
)
from epiframe.sources.errors import InputError
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.registers import Selection
from epiframe.study import Study

# Builds a report from prepared doses. The study supplies the campaign and the population tables.
type DoseReport = Callable[[DataFrame, Study], DataFrame]


def _make_dose_report(report: Callable[..., DataFrame], *args: object) -> DoseReport:
    return lambda doses, _: report(doses, *args)


DOSE_REPORTS: dict[str, DoseReport] = {
    "summary_metrics": lambda doses, study: uptake.summary_metrics(
        doses, study.campaign
    ),
    "doses_by_state": _make_dose_report(uptake.sorted_counts, ["state"]),
    "doses_by_state_month": _make_dose_report(
        uptake.sorted_counts, ["state", "year", "month"]
    ),
    "doses_by_region_month": _make_dose_report(
        uptake.sorted_counts, ["region", "year", "month"]
    ),
    "doses_by_age_band_state": _make_dose_report(
        uptake.sorted_counts, ["age_band", "state"]
    ),
    "doses_by_sex_state": _make_dose_report(uptake.sorted_counts, ["sex", "state"]),
    "region_totals": _make_dose_report(uptake.region_totals),
    "monthly_series": _make_dose_report(uptake.monthly_series),
    "region_month_pivot": _make_dose_report(uptake.region_month_pivot),
    "campaign_timeline": _make_dose_report(uptake.campaign_timeline),
    "yearly_dose_breakdown": _make_dose_report(uptake.yearly_dose_breakdown),
    "top_priority_groups": _make_dose_report(uptake.top_priority_groups),
    "same_month_comparison": lambda doses, study: uptake.same_month_comparison(
        doses, study.campaign.first_day.month, study.campaign.first_day.year
    ),
    "demographic_report": _make_dose_report(demographics.demographic_profile),
    "doses_by_age_band": _make_dose_report(demographics.doses_by_age_band),
    "doses_by_sex": _make_dose_report(demographics.doses_by_sex),
    "doses_by_race": _make_dose_report(demographics.doses_by_race),
    "doses_by_race_code": _make_dose_report(demographics.doses_by_race_code),
    "age_histogram": _make_dose_report(demographics.age_histogram),
    "age_five_numbers": _make_dose_report(demographics.age_five_numbers),
    "coverage_by_state": lambda doses, study: coverage.coverage_by_state(
        doses, study.states()
    ),
    "municipal_coverage": lambda doses, study: coverage.municipal_coverage(
        doses, study.municipalities()
    ),
    "coverage_inequality": lambda doses, study: coverage.coverage_inequality(
        doses, study.municipalities()
    ),
    "demographic_coverage": lambda doses, study: coverage.demographic_coverage(
        doses, study.population_groups()
    ),
    "cumulative_coverage": lambda doses, study: coverage.cumulative_coverage(
        doses, study.states(), study.campaign
    ),
    "municipal_service_gaps": lambda doses, study: coverage.service_gaps(
        doses, study.municipalities(), study.campaign
    ),
    "lowest_municipalities": _make_dose_report(priorities.lowest_municipalities),
    "keyword_exclusion_impact": _make_dose_report(quality.keyword_exclusion_impact),
    "filtered_dose_view": _make_dose_report(records.dose_view),
    "stratified_dose_sample": _make_dose_report(records.dose_sample),
}

# Grouping keys for the reports that only need dose counts and can be built from pre-aggregated data.
_REPORT_GROUP_KEYS = {
    "doses_by_state": ["state"],
    "doses_by_state_month": ["state", "year", "month"],
    "doses_by_region_month": ["region", "year", "month"],
    "doses_by_age_band_state": ["age_band", "state"],
    "doses_by_sex_state": ["sex", "state"],
    "region_totals": ["region"],
    "monthly_series": ["year", "month"],
    "region_month_pivot": ["region", "year", "month"],
    "campaign_timeline": ["region", "year", "month"],
    "yearly_dose_breakdown": ["state", "year", "month"],
    "top_priority_groups": ["year", "group_name"],
    "demographic_report": ["age_band", "sex", "race_code"],
    "doses_by_age_band": ["age_band"],
    "doses_by_sex": ["sex"],
    "doses_by_race": ["race_code"],
    "doses_by_race_code": ["race_code"],
    "age_histogram": ["year", "age"],
    "age_five_numbers": ["year", "region", "age"],
    "coverage_by_state": ["state"],
    "lowest_municipalities": ["municipality", "state"],
}


def build_report_from_store(
    spark: SparkSession,
    output_dir: str,
    name: str,
    years: Years = None,
    states: States = None,
    filters: DoseFilter = NO_FILTER,
    data_dir: str | None = None,
    campaign: Campaign = INFLUENZA,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build one of the ``DOSE_REPORTS`` from a prepared store populated by a batch or streaming job.

    Only partitions for the selected source years and states are read; missing partitions add no rows. Filters apply
    before any ranking. ``data_dir`` is only needed for population tables; without it, the built-in states are used.
    Pre-aggregated ``counts``, such as those from ``build_reports_from_store``, are used instead of the doses if given.
    """
    report = _get_report(name)
    store = PreparedStore(spark, output_dir)
    store.require(campaign)
    study = Study(
        spark,
        data_dir or output_dir,
        campaign,
        _build_selection(years, states, filters),
    )
    return report(
        filters.apply(store.read(study.selection)) if counts is None else counts, study
    )


def build_reports_from_store(
    spark: SparkSession,
    output_dir: str,
    names: Collection[str],
    years: Years = None,
    states: States = None,
    filters: DoseFilter = NO_FILTER,
    data_dir: str | None = None,
    campaign: Campaign = INFLUENZA,
) -> dict[str, DataFrame]:
    """Build several reports over the same doses with ``build_report_from_store`` and return them keyed by name.

    Count-based reports share a single scan of the selected partitions, which runs eagerly during this call. All other
    reports scan the partitions separately.
    """
    for name in names:
        _get_report(name)
    store = PreparedStore(spark, output_dir)
    selection = _build_selection(years, states, filters)
    store.require(campaign)
    grouping_sets = {
        name: _REPORT_GROUP_KEYS[name] for name in names if name in _REPORT_GROUP_KEYS
    }
    use_shared_scan = len(grouping_sets) > 1 and store.slices(selection)
    counts = (
        count_by_grouping_sets(filters.apply(store.read(selection)), grouping_sets)
        if use_shared_scan
        else {}
    )
    return {
        name: build_report_from_store(
            spark,
            output_dir,
            name,
            years,
            states,
            filters,
            data_dir,
            campaign,
            counts.get(name),
        )
        for name in names
    }


def build_report_from_register(
    spark: SparkSession,
    data_dir: str,
    name: str,
    years: Years = None,
    states: States = None,
    filters: DoseFilter = NO_FILTER,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Build the same report as ``build_report_from_store``, preparing doses on the fly from the raw register."""
    report = _get_report(name)
    study = Study(spark, data_dir, campaign, _build_selection(years, states, filters))
    return report(filters.apply(study.prepared_doses()), study)


def _get_report(name: str) -> DoseReport:
    if name not in DOSE_REPORTS:
        raise InputError(
            f"{name} is no report over prepared doses, so it takes no filters, slices or store"
        )
    return DOSE_REPORTS[name]


def _build_selection(years: Years, states: States, filters: DoseFilter) -> Selection:
    return Selection(years, filters.source_states if states is None else states)
