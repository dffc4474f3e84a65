"""Tests for reports on small inputs with hand-computed results, focusing on threshold boundaries."""

from datetime import date, datetime, timedelta

import pytest

from epiframe import INFLUENZA, Study
from epiframe.plans import (
    associations,
    burden,
    coverage,
    demographics,
    panels,
    people,
    quality,
    records,
    uptake,
)
from epiframe.reports.overview import panel_kpis
from epiframe.reports.priorities import gap_ranking, lowest_municipalities
from tests.support.comparison import rows
from tests.support.tables import admission, death, dose, municipality, stay


def make_flow_doses(origin: str, destination: str | None, count: int) -> list[dict]:
    return [
        dose(co_municipio_paciente=origin, co_municipio_estabelecimento=destination)
    ] * count


def test_state_without_population_has_null_coverage_and_ranks_last(spark, data):
    data_dir = data(doses=[dose()] * 9000 + [dose(sg_uf_paciente="AM")] * 10)
    assert rows(coverage.coverage_by_state(spark, data_dir)) == [
        ("AC", "Acre", 9000, 900_000, 1000.0, 1.0, 1),
        ("AM", "Amazonas", 10, None, None, None, 2),
    ]


def test_doses_are_counted_by_race_label_or_code(spark, data):
    data_dir = data(
        doses=[dose(co_raca_cor_paciente=code) for code in ("1", "99", "01", None)]
    )
    assert rows(demographics.doses_by_race(spark, data_dir)) == [
        ("Branca", 1, 2),
        ("Sem informação", 3, 1),
    ]
    by_code = rows(
        demographics.doses_by_race_code(spark, data_dir), "race_code", "race"
    )
    assert by_code == [
        ("01", "Outros"),
        ("1", "Branca"),
        ("99", "Sem info"),
        (None, "Outros"),
    ]


def test_region_month_pivot_sums_same_month_across_years(spark, data):
    data_dir = data(
        doses=[
            dose(dt_vacina=day) for day in ("2025-05-02", "2026-05-02", "2026-01-02")
        ]
    )
    assert rows(uptake.region_month_pivot(spark, data_dir)) == [
        ("Norte", 1, 0, 0, 0, 2, 0, 0, 0, 0, 0, 0, 0)
    ]


def test_year_without_doses_has_zero_counts_and_negative_change(spark, data):
    comparison_df = panels.yearly_comparison(spark, data(doses=[dose()] * 10))
    assert rows(comparison_df, "year", "doses", "states", "doses_change") == [
        (2025, 10, 1, None),
        (2026, 0, 0, -10),
    ]


def test_kpis_and_gap_ranking_handle_missing_outcome_columns(table):
    panel_df = table(
        "state string, year int, month int, doses bigint",
        ("AC", 2025, 5, 3),
        (None, 2025, 5, 1),
    )
    assert rows(panel_kpis(panel_df)) == [(4, 0, 0, 1)]
    assert rows(gap_ranking(panel_df), "state", "gap_score", "pos") == [("AC", 0.0, 1)]


def test_tied_municipalities_are_ranked_by_code(spark, data):
    doses_df = Study(
        spark,
        data(
            doses=[dose(co_municipio_paciente=code) for code in ("3", "1", "2", None)]
        ),
    ).doses()
    assert rows(lowest_municipalities(doses_df, count=2), "municipality", "pos") == [
        ("1", 1),
        ("2", 2),
    ]


def test_service_gap_requires_at_least_28_days(spark, data):
    data_dir = data(
        doses=[
            dose(dt_vacina=day) for day in ("2025-05-28", "2025-06-26", "2026-05-31")
        ]
    )
    assert rows(
        coverage.municipal_service_gaps(spark, data_dir),
        "municipality",
        "first_day",
        "last_day",
        "days",
    ) == [
        ("100001", date(2025, 5, 29), date(2025, 6, 25), 28),
        ("100001", date(2025, 6, 27), date(2026, 5, 30), 338),
        ("100002", INFLUENZA.first_day, INFLUENZA.last_day, 396),
    ]


def test_coverage_inequality_when_one_sixth_of_population_receives_all_doses(
    spark, data
):
    (state_row,) = rows(coverage.coverage_inequality(spark, data(doses=[dose()] * 60)))
    assert state_row == pytest.approx(("AC", 2, 1, 1.0, 5 / 6, 50.0))


def test_rollup_counts_distinct_people_per_area(spark, data):
    municipalities = [
        municipality("1"),
        municipality("2"),
        municipality("3", state="AM"),
    ]
    doses = [dose(co_municipio_paciente=code) for code in "11239"] + [
        dose(co_municipio_paciente="3", co_paciente=None)
    ]
    rollup_df = people.people_vaccinated_rollup(
        spark, data(doses=doses, municipalities=municipalities)
    )
    assert rows(rollup_df.filter("level != 'municipality'")) == [
        ("country", "all", 6, 1, 1),
        ("region", "Norte", 5, 1, 1),
        ("state", "AC", 3, 1, 0),
        ("state", "AM", 2, 1, 1),
    ]


def test_second_dose_completes_series_from_day_28_through_day_90(spark, data):
    first_dose_date = date(2025, 5, 15)
    doses = [
        dose(
            co_paciente=interval_days,
            co_dose_vacina=code,
            dt_vacina=str(first_dose_date + timedelta(days=days)),
        )
        for interval_days in (27, 28, 90, 91)
        for code, days in (("1", 0), ("1", 0), ("2", interval_days))
    ]
    data_dir = data(doses=doses)
    assert rows(people.series_completion(spark, data_dir)) == [
        ("AC", "2025-05", 4, 2, 50.0)
    ]
    intervals = rows(
        people.repeat_dose_intervals(spark, data_dir), "days_since_previous", "too_soon"
    )
    assert intervals == [(27, True), (28, False), (90, False), (91, False)]


def test_reconciliation_counts_each_dose_record_once(spark, data):
    doses = [*[dose()] * 3, dose(dt_vacina="2026-04-01"), dose(co_paciente=None)]
    doses.append(dose(ds_vacina="Haemophilus influenzae", co_paciente=None))
    assert rows(people.doses_to_people(spark, data(doses=doses))) == [
        ("AC", 6, 1, 1, 2, 1, 1)
    ]


def test_catchments_follow_largest_flow_only_to_more_populous_municipalities(
    spark, data
):
    municipalities = [
        municipality(code, population)
        for code, population in {"a": None, "b": 10, "c": 20, "d": 20}.items()
    ]
    doses = (
        make_flow_doses("a", "a", 9)
        + make_flow_doses("a", "b", 2)
        + make_flow_doses("a", "c", 2)
        + make_flow_doses("b", "c", 1)
    )
    data_dir = data(
        doses=doses + make_flow_doses("c", "d", 5), municipalities=municipalities
    )
    assert rows(people.vaccination_catchments(spark, data_dir)) == [
        ("a", "b", "c", 2, 3),
        ("b", "c", "c", 1, 3),
        ("c", None, "c", 0, 3),
        ("d", None, "d", 0, 1),
    ]


def test_low_coverage_threshold_is_exclusive_and_five_percent_link_threshold_is_inclusive(
    spark, data
):
    # Overall coverage is 0.1 doses per resident, so "d" at 0.08 is exactly on the 80% threshold and is excluded.
    dose_counts = {"a": 19, "b": 0, "c": 20, "d": 80, "e": 379}
    doses = [
        record
        for origin, count in dose_counts.items()
        for record in make_flow_doses(origin, None, count)
    ]
    doses += make_flow_doses("a", "b", 1) + make_flow_doses("c", "b", 1)
    clusters_df = people.low_coverage_clusters(
        spark, data(doses=doses, municipalities=list(map(municipality, dose_counts)))
    )
    assert rows(clusters_df) == [
        ("a", 20, "a", 2, 2000),
        ("b", 0, "a", 2, 2000),
        ("c", 21, "c", 1, 1000),
    ]


def test_replacement_chains_ignore_references_to_missing_records(spark, data):
    replacements = {1: 2, 2: 3, 3: 1, 4: 4, 5: 99, 6: 99}
    entry_times = {1: datetime(2025, 6, 1), 2: datetime(2025, 6, 1)}
    doses = [
        dose(
            co_documento=doc_id,
            co_troca_documento=replacements[doc_id],
            dt_entrada_rnds=entry_times.get(doc_id),
        )
        for doc_id in replacements
    ]
    chains_df = quality.dose_replacement_chains(spark, data(doses=doses))
    assert rows(chains_df) == [(1, 1, 3, False), (2, 1, 3, True), (3, 1, 3, False)]


def test_overlapping_billing_records_for_same_stay_count_as_one_bed(spark, data):
    billing_records = [
        stay(dt_inter="20250420", dt_saida="20250502", diag_princ="J189"),
        stay(dt_inter="20250502", dt_saida="20250503"),
        stay(n_aih=2, dt_inter="20250503", dt_saida="20250503"),
        stay(n_aih=3, dt_inter="20250510", dt_saida="20250501"),
        stay(n_aih=4, dt_inter="20260531", dt_saida="22050610"),
    ]
    assert rows(
        burden.daily_bed_occupancy(
            spark, data(hospital_stays=billing_records * 2)
        ).drop("state")
    ) == [
        (date(2025, 5, 1), 1, 0),
        (date(2025, 5, 2), 1, 1),
        (date(2025, 5, 3), 2, 2),
        (date(2026, 5, 31), 1, 1),
    ]


def test_week_exactly_two_standard_deviations_above_baseline_does_not_alert(
    spark, data
):
    # The baseline has a mean of 3 and a sample standard deviation of 2.
    baseline = [0, 6, 1, 5, 2, 4, 3, 3]
    week = date(2025, 5, 4)
    admissions = [
        admission(uf=state, sp_dtinter=f"{week + timedelta(weeks=offset):%Y%m%d}")
        for state, latest_count in (("AC", 7), ("SP", 8))
        for offset, count in enumerate([*baseline, latest_count], start=-8)
        for _ in range(count)
    ]
    alerts_df = burden.weekly_admission_alerts(spark, data(admissions=admissions))
    assert rows(alerts_df.filter("alert")) == [
        ("SP", week, 8, 3.0, pytest.approx(2.0), True)
    ]


def test_doses_at_least_two_weeks_before_peak_are_timely(spark, data):
    admissions = [
        admission(sp_dtinter=day)
        for day in ("20250601", "20250615", "20250629", "20250901", "20250901")
    ]
    data_dir = data(
        doses=[dose(dt_vacina="2025-06-01"), dose(dt_vacina="2025-06-02")],
        admissions=admissions,
    )
    assert rows(associations.campaign_timing(spark, data_dir)) == [
        ("AC", 2025, date(2025, 6, 15), 2, 5, 1, 50.0)
    ]


def test_delivery_status_flags_unexpected_undated_and_missing_partitions(spark, data):
    deaths = [death(), death(ano="2024"), death(uf="AM", dtobito=None)]
    report_df = records.delivery_status(spark, data(deaths=deaths)).filter(
        "register = 'deaths' AND source_state < 'B'"
    )
    assert rows(report_df, "source_year", "source_state", "status") == [
        ("2024", "AC", "unexpected"),
        ("2025", "AC", "delivered"),
        ("2025", "AM", "undated"),
        ("2026", "AC", "missing"),
        ("2026", "AM", "missing"),
    ]
