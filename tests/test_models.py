"""Test the models against brute-force results, against simple baselines on held-out data, and on degenerate input."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, count_if, lit, to_date, when

from epiframe import INFLUENZA, Study
from epiframe.codes import AGE_BANDS
from epiframe.models.admission_forecast import forecast_admissions
from epiframe.models.admission_rates import expected_admissions
from epiframe.models.death_risk import score_stays
from epiframe.models.nowcast import nowcast_doses
from epiframe.plans import estimates
from tests.support.comparison import connect_duckdb, rows
from tests.support.tables import admission, death, dose, municipality, stay


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(score: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.fixture(params=["large_dir", "dirty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


class TestAdmissionRates:
    def test_fit_maximizes_likelihood(self, spark, data_dir):
        totals = (
            connect_duckdb(data_dir, "municipal_totals")
            .sql("FROM municipal_totals WHERE elderly_population >= 0")
            .df()
        )
        result = to_pandas(estimates.admission_rate_model(spark, data_dir))
        fit = result.merge(totals, on=["municipality", "doses", "admissions"])
        assert len(fit) == len(result) == len(totals)

        coverage = fit.doses / fit.population / (fit.doses.sum() / fit.population.sum())
        design = np.column_stack(
            [np.ones(len(fit)), coverage, fit.elderly_population / fit.population]
        )
        coefficients = fit.loc[
            0, ["intercept", "coverage_effect", "elderly_effect"]
        ].to_numpy(float)
        np.testing.assert_allclose(
            fit.expected, fit.population * np.exp(design @ coefficients)
        )
        np.testing.assert_allclose(
            design.T @ fit.expected, design.T @ fit.admissions, rtol=1e-8
        )

    def test_estimates_are_null_without_admissions(self, spark, data):
        result = estimates.admission_rate_model(spark, data(doses=[dose()]))
        assert rows(result) == [
            ("100001", 1, 0, None, None, None, None),
            ("100002", 0, 0, None, None, None, None),
        ]

    @pytest.mark.parametrize("elsewhere", [0, 1])
    def test_fit_converges_with_outlier_municipality(self, table, elsewhere):
        totals = [
            (str(n), 1000, 1 + n * 37 % 300, 1 + n * n % 97, elsewhere)
            for n in range(200)
        ]
        schema = "municipality string, population bigint, elderly_population bigint, doses bigint, admissions bigint"
        result = to_pandas(
            expected_admissions(
                table(schema, *totals, ("extreme", 10, 1, 9000, 50)).coalesce(1)
            )
        )
        assert result.expected.sum() == pytest.approx(200 * elsewhere + 50)
        assert result.set_index("municipality").expected["extreme"] == pytest.approx(
            50, rel=1e-3
        )

    @pytest.mark.parametrize("towns", [1, 2, 3])
    def test_fit_matches_observed_total_with_too_few_municipalities(
        self, spark, data, towns
    ):
        municipalities = [
            municipality(f"10000{i}", 1000 * i) for i in range(1, towns + 1)
        ]
        input_dir = data(
            doses=[dose()], admissions=[admission()] * 3, municipalities=municipalities
        )
        assert to_pandas(
            estimates.admission_rate_model(spark, input_dir)
        ).expected.sum() == pytest.approx(3, rel=1e-4)


class TestCampaignProfiles:
    def test_clusters_converge_and_outperform_mean_month_baseline(
        self, spark, data_dir
    ):
        counts = connect_duckdb(data_dir, "municipal_panel").sql(
            "SELECT * FROM municipal_panel SEMI JOIN municipalities ON co_municipio = municipality"
        )
        monthly_doses = (
            counts.df()
            .pivot(index="municipality", columns="period", values="doses")
            .fillna(0)
        )
        monthly_doses = monthly_doses[monthly_doses.sum(axis=1) >= 20]
        profiles = monthly_doses.div(monthly_doses.sum(axis=1), axis=0)
        result = (
            to_pandas(estimates.campaign_profile_clusters(spark, data_dir))
            .set_index("municipality")
            .sort_index()
        )
        assert result.doses.to_dict() == monthly_doses.sum(axis=1).to_dict()
        assert set(result.cluster_id) == {0, 1, 2, 3}

        centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
        distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
        np.testing.assert_allclose(
            result.distance,
            distances[np.arange(len(result)), result.cluster_id],
            atol=1e-9,
        )
        assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99

        mean_month = monthly_doses @ np.arange(1, 14) / monthly_doses.sum(axis=1)
        baseline = 4 * (mean_month.rank(method="first") - 1) // len(monthly_doses)
        baseline_residuals = profiles - profiles.groupby(baseline).transform("mean")
        assert (result.distance**2).sum() <= (baseline_residuals.to_numpy() ** 2).sum()

    @pytest.mark.parametrize(
        ("months", "clusters"),
        [([], 0), ([5, 5, 5, 5, 9], 2), ([5] * 9 + [6, 7, 8], 4)],
    )
    def test_cluster_count_matches_distinct_profile_count(
        self, spark, data, months, clusters
    ):
        month_by_code = {f"2000{i:02d}": month for i, month in enumerate(months)}
        doses = [
            dose(co_municipio_paciente=code, dt_vacina=f"2025-{month:02d}-10")
            for code, month in month_by_code.items()
        ]
        input_dir = data(
            doses=doses * 20,
            municipalities=[municipality(code) for code in month_by_code],
        )
        result = estimates.campaign_profile_clusters(spark, input_dir).collect()
        assert {row.cluster_id for row in result} == set(range(clusters))
        assert [row.distance for row in result] == [0.0] * len(months)


class TestAgeImputation:
    def test_held_out_accuracy_meets_care_group_mode_baseline(self, spark, large_dir):
        baseline = connect_duckdb(large_dir, "campaign_doses").sql(
            """
            WITH known AS (SELECT ano, age_band, co_vacina_grupo_atendimento AS care FROM campaign_doses
                           WHERE age_number BETWEEN 0 AND 120),
                 usual AS (SELECT care, mode(age_band) AS band FROM known WHERE ano = '2025' GROUP BY ALL)
            SELECT count(*), count(*) FILTER (band = age_band)
            FROM known LEFT JOIN usual ON known.care IS NOT DISTINCT FROM usual.care WHERE ano <> '2025'"""
        )
        [(n_held_out, n_baseline_correct)] = baseline.fetchall()
        result = estimates.missing_age_imputation(spark, large_dir)
        n_known, n_correct = result.agg(
            count("known_band"), count_if(result.known_band == result.predicted_band)
        ).first()
        assert n_known == n_held_out
        assert n_correct >= n_baseline_correct

    def test_predicts_band_for_every_non_training_dose(self, spark, dirty_dir):
        expected = connect_duckdb(dirty_dir, "campaign_doses").sql("""
            SELECT co_documento, if(age_number BETWEEN 0 AND 120, age_band, NULL) AS known FROM campaign_doses
            WHERE ano <> '2025' OR known IS NULL ORDER BY ALL""")
        result = rows(estimates.missing_age_imputation(spark, dirty_dir))
        assert [row[:2] for row in result] == expected.fetchall()
        assert {row[2] for row in result} <= set(AGE_BANDS)

    def test_unseen_groups_fall_back_to_global_mode(self, spark, data):
        training_doses = [dose()] * 5 + [
            dose(co_vacina_grupo_atendimento="old", nu_idade_paciente="80")
        ] * 2
        unknown_age_doses = [
            dose(
                co_documento=i,
                co_vacina_grupo_atendimento=group,
                nu_idade_paciente="999",
            )
            for i, group in enumerate(["old", "new", None])
        ]
        result = estimates.missing_age_imputation(
            spark, data(doses=training_doses + unknown_age_doses)
        )
        assert rows(result) == [
            (0, None, "60+"),
            (1, None, "30-39"),
            (2, None, "30-39"),
        ]

    def test_prediction_is_null_without_training_rows(self, spark, data):
        assert rows(
            estimates.missing_age_imputation(spark, data(doses=[dose(ano="2026")]))
        ) == [(1, "30-39", None)]


class TestDeathRisk:
    def test_held_out_risk_outperforms_age_and_constant_baselines(
        self, spark, large_dir
    ):
        scored = to_pandas(estimates.hospital_death_risk(spark, large_dir)).dropna()
        assert roc_auc(scored.risk, scored.died == 1) > roc_auc(
            scored.age, scored.died == 1
        )
        assert ((scored.risk - scored.died) ** 2).mean() < scored.died.var(ddof=0)

    def test_risk_has_no_label_leakage_from_scored_stays(self, spark, dirty_dir):
        expected = connect_duckdb(dirty_dir, "typed_stays").sql("""
            SELECT n_aih, max(age), max(morte) FILTER (morte IN (0, 1)) FROM typed_stays WHERE broad
            GROUP BY ALL HAVING bool_or(ano <> '2025') ORDER BY ALL""").fetchall()
        stays = Study(spark, dirty_dir).hospital_stays()
        is_scored = col("n_aih").isin([row[0] for row in expected])
        relabeled_stays = stays.withColumn(
            "died", when(is_scored, 1).otherwise(col("died"))
        )
        original, altered = (
            rows(score_stays(df, INFLUENZA, "2025")) for df in (stays, relabeled_stays)
        )
        assert [row[:3] for row in original] == expected
        assert all(0 < row[3] < 1 for row in original)
        assert [row[3] for row in altered] == pytest.approx(
            [row[3] for row in original]
        )

    def test_training_without_deaths_gives_a_small_constant_risk(self, spark, data):
        stays = [stay(n_aih=i) for i in range(9)] + [
            stay(n_aih=9, ano="2026", idade=None, morte=None)
        ]
        assert rows(
            estimates.hospital_death_risk(spark, data(hospital_stays=stays))
        ) == [(9, None, None, 0.05)]


class TestAdmissionForecast:
    @pytest.mark.parametrize("kept", ["true", "state != 'SP' OR source_year != '2025'"])
    def test_forecast_outperforms_recent_mean_baseline(self, spark, large_dir, kept):
        study = Study(spark, large_dir)
        result = to_pandas(
            forecast_admissions(
                study.admissions().where(kept),
                study.states(),
                INFLUENZA,
                date(2026, 5, 3),
            )
        )
        assert len(result) == 27 * 4
        assert (result.forecast - result.actual).abs().sum() < (
            result.baseline - result.actual
        ).abs().sum()

    @pytest.mark.parametrize(
        "kept",
        [
            "event_date >= '2025-05-01'",
            "year(event_date) = 2026",
            "source_year = '2026'",
        ],
    )
    def test_missing_history_is_not_treated_as_zero(self, spark, large_dir, kept):
        study = Study(spark, large_dir)
        result = to_pandas(
            forecast_admissions(
                study.admissions().where(kept),
                study.states(),
                INFLUENZA,
                date(2026, 5, 3),
            )
        )
        assert result.actual.sum() >= 1000
        assert (result.forecast - result.actual).abs().sum() <= (
            result.baseline - result.actual
        ).abs().sum()

    def test_short_outbreak_of_distinct_stays_is_fully_counted(self, spark, data):
        week_starts = (date(2025, 3, 2) + timedelta(weeks=week) for week in range(61))
        background = [
            admission(sp_dtinter=f"{day:%Y%m%d}", ano=str(day.year))
            for day in week_starts
        ]
        outbreak = [
            admission(sp_naih=i, sp_dtinter="20260422", ano="2026") for i in range(400)
        ]
        result = estimates.weekly_admissions_forecast(
            spark, data(admissions=background + outbreak)
        ).where("state = 'AC'")
        assert rows(result, "forecast") == [pytest.approx((101,))] * 4

    @pytest.mark.parametrize(
        "day",
        [date(2025, 4, 20), date(2025, 5, 20), date(2025, 10, 1), date(2026, 5, 2)],
    )
    def test_forecast_is_robust_to_bulk_duplicates(self, spark, large_dir, day):
        study = Study(spark, large_dir)
        record = {
            "source_year": str(day.year),
            "state": "MG",
            "n_aih": 1,
            "icd_code": "J101",
            "event_date": day,
        }
        duplicates = spark.range(50_000).select(
            *(lit(value).alias(name) for name, value in record.items())
        )
        admissions = study.admissions().unionByName(
            duplicates, allowMissingColumns=True
        )
        result = to_pandas(
            forecast_admissions(admissions, study.states(), INFLUENZA, date(2026, 5, 3))
        )
        assert (result.forecast - result.actual).abs().sum() < (
            result.baseline - result.actual
        ).abs().sum()

    def test_forecast_has_no_leakage_from_future_weeks(self, spark, sample_dir):
        study = Study(spark, sample_dir)
        start = date(2026, 5, 3)
        with_future, without_future = (
            rows(
                forecast_admissions(df, study.states(), INFLUENZA, start),
                "state",
                "week_start",
                "forecast",
            )
            for df in (
                study.admissions(),
                study.admissions().where(col("event_date") < start),
            )
        )
        assert [row[2] for row in with_future] == pytest.approx(
            [row[2] for row in without_future]
        )

    def test_counts_are_exact_and_forecasts_valid_on_dirty_data(self, spark, dirty_dir):
        expected = connect_duckdb(dirty_dir, "weekly_admission_alerts").sql("""
            SELECT state, week_start, admissions,
                   sum(admissions) FILTER (week_start < '2026-05-03') OVER (PARTITION BY state) / 4
            FROM weekly_admission_alerts WHERE week_start >= '2026-04-05'
            QUALIFY week_start >= '2026-05-03' ORDER BY ALL""")
        result = rows(estimates.weekly_admissions_forecast(spark, dirty_dir))
        assert [row[:4] for row in result] == expected.fetchall()
        assert all(0 <= row[4] < np.inf for row in result)

    def test_forecast_is_flat_without_prior_year_data(self, spark, data):
        days = ["20260404", "20260405", "20260502", "20260503", "20260530", "20260531"]
        input_dir = data(admissions=[admission(sp_dtinter=day) for day in days])
        result = estimates.weekly_admissions_forecast(spark, input_dir)
        assert [row[2:] for row in rows(result)] == [
            (n, 0.5, 0.5) for n in (1, 0, 0, 1)
        ] + [(0, 0.0, 0.0)] * 16


class TestNowcast:
    @pytest.mark.parametrize(
        "copied_day", [None, date(2025, 6, 1), date(2026, 3, 1), date(2026, 4, 29)]
    )
    def test_estimates_halve_error_despite_bulk_duplicates(
        self, spark, large_dir, copied_day
    ):
        doses = (
            Study(spark, large_dir)
            .doses()
            .select("co_documento", "source_state", "dose_date", "entered_at")
        )
        entered_at = lit("2026-04-30").cast("timestamp_ntz")
        duplicates = spark.range(100_000).select(
            lit(0), lit("SP"), lit(copied_day), entered_at
        )
        result = to_pandas(nowcast_doses(doses.union(duplicates), date(2026, 5, 1)))
        totals = result.groupby("source_state")[
            ["reported", "final_doses", "estimate"]
        ].sum()
        assert (totals.estimate - totals.final_doses).abs().sum() <= (
            totals.final_doses - totals.reported
        ).sum() / 2

    @pytest.mark.parametrize(
        "delays",
        [(0, 0, 0, 0, 1, 1, 3, 3, 7, 14), (0, 2, 100, 200)],
        ids=["short", "long"],
    )
    @pytest.mark.parametrize("copies", [1, 3])
    def test_estimates_match_final_counts_when_campaign_starts_late_in_month(
        self, table, delays, copies
    ):
        days = (
            datetime(2025, 6, 1, 12) + timedelta(days=offset) for offset in range(334)
        )
        dose_times = [
            day
            for day in days
            for _ in range(400 if day >= datetime(2026, 4, 20) else 20)
        ]
        records = [
            (n, "AC", day.date(), day + timedelta(delays[n % len(delays)]))
            for n, day in enumerate(dose_times)
        ]
        schema = "co_documento long, source_state string, dose_date date, entered_at timestamp_ntz"
        result = to_pandas(
            nowcast_doses(table(schema, *records * copies), date(2026, 5, 1))
        )
        assert result.final_doses.sum() == 4780 * copies > 1.25 * result.reported.sum()
        assert list(result.estimate) == pytest.approx(
            list(result.final_doses), rel=0.001
        )

    def test_counts_are_exact_and_estimates_ignore_entries_after_cutoff(
        self, spark, dirty_dir
    ):
        expected = connect_duckdb(dirty_dir, "campaign_doses").sql(
            """
            SELECT source_state, dose_date, count(*) FILTER (dt_entrada_rnds < '2026-05-01') AS reported,
                   count(dt_entrada_rnds)
            FROM campaign_doses WHERE period = '2026-04' GROUP BY ALL HAVING reported > 0 ORDER BY ALL"""
        )
        result = rows(estimates.dose_count_nowcast(spark, dirty_dir))
        assert [row[:4] for row in result] == expected.fetchall()
        assert all(
            reported <= estimate < np.inf for *_, reported, _, estimate in result
        )

        cutoff = date(2026, 5, 1)
        snapshot = Study(spark, dirty_dir).doses().where(to_date("entered_at") < cutoff)
        assert [
            row[4] for row in rows(nowcast_doses(snapshot, cutoff))
        ] == pytest.approx([row[4] for row in result])

    def test_recovers_stationary_delay_distribution(self, spark, data):
        days = [datetime(2026, 4, 1) + timedelta(days=offset) for offset in range(30)]
        doses = [
            dose(
                dt_vacina=f"{day:%Y-%m-%d}", dt_entrada_rnds=day + timedelta(days=delay)
            )
            for day in days
            for delay in [0] * 20 + [3] * 10 + [20] * 10
        ]
        result = estimates.dose_count_nowcast(spark, data(doses=doses)).collect()
        assert {row.reported for row in result} == {20, 30, 40}
        assert [row.estimate for row in result] == pytest.approx([40] * 30, rel=1e-3)


class TestAvertedOutcomes:
    def test_cases_are_weighted_by_coverage_on_event_date(self, spark, data):
        # Half of the group's 1,000 residents receive two doses each, with protection starting on 29 May.
        days = ("2025-05-15", "2025-07-01")
        doses = [
            dose(co_paciente=patient_id, dt_vacina=day)
            for patient_id in range(500)
            for day in days
        ]
        stays = [
            stay(n_aih=i, dt_inter=day)
            for i, day in enumerate(["20250528"] + ["20250529"] * 8)
        ]
        result = estimates.averted_admissions(
            spark, data(doses=doses, hospital_stays=stays * 2, deaths=[death()])
        )
        group = result.where("state = 'AC' AND age_band = '30-39'")
        assert rows(
            group, "outcome", "population", "people_vaccinated", "observed", "averted"
        ) == [
            ("admissions", 1000, 500, 9, pytest.approx(8 * 0.2 / 0.8)),
            ("deaths", 1000, 500, 1, 0.0),
        ]

    def test_interval_contains_point_estimate(self, spark, data_dir):
        result = estimates.averted_admissions(spark, data_dir).collect()
        assert all(
            0 <= row.averted_low <= row.averted <= row.averted_high < np.inf
            for row in result
        )
        assert sum(row.averted for row in result) > 0


@pytest.mark.parametrize(
    "plan",
    [
        estimates.missing_age_imputation,
        estimates.hospital_death_risk,
        estimates.dose_count_nowcast,
    ],
)
def test_empty_source_tables_produce_no_estimates(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
