from dataclasses import replace
from datetime import date

import pytest

from epiframe import INFLUENZA, Campaign, Study
from epiframe.plans.panels import complete_rate_panel
from tests.support.comparison import rows
from tests.support.tables import admission, dose


def test_influenza_campaign_calendar():
    assert INFLUENZA.elapsed_days == 395
    assert list(INFLUENZA.years) == [2025, 2026]
    assert (INFLUENZA.periods[0], INFLUENZA.periods[-1], len(INFLUENZA.periods)) == (
        "2025-05",
        "2026-05",
        13,
    )
    assert INFLUENZA.whole_weeks == (date(2025, 5, 4), date(2026, 5, 24))


def test_sunday_to_saturday_campaign_has_no_partial_weeks():
    assert Campaign(date(2025, 5, 4), date(2025, 5, 17)).whole_weeks == (
        date(2025, 5, 4),
        date(2025, 5, 11),
    )


def test_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before it starts"):
        replace(INFLUENZA, last_day=date(2025, 4, 30))


def test_supports_custom_vaccine_date_range_and_diagnoses(spark, data):
    dengue_campaign = Campaign(
        date(2025, 1, 1),
        date(2025, 2, 28),
        vaccine_keywords=("dengue",),
        diagnoses=("A90",),
    )
    data_dir = data(
        doses=[
            dose(ds_vacina="Dengue atenuada", dt_vacina="2025-02-01"),
            dose(dt_vacina="2025-02-01"),
        ],
        admissions=[
            admission(sp_cidpri="A90", sp_dtinter="20250110"),
            admission(sp_dtinter="20250110"),
        ],
    )
    panel_df = complete_rate_panel(spark, data_dir, dengue_campaign).filter(
        "state = 'AC'"
    )
    assert rows(panel_df, "period", "doses", "admissions") == [
        ("2025-01", 0, 1),
        ("2025-02", 1, 0),
    ]


def test_excluded_keywords_filter_out_similarly_named_vaccines(spark, data):
    data_dir = data(doses=[dose(), dose(ds_vacina="Haemophilus influenzae b")])
    campaign = replace(INFLUENZA, excluded_keywords=("haemophilus",))
    assert rows(Study(spark, data_dir, campaign).doses(), "vaccine_name") == [
        ("Influenza trivalente",)
    ]
