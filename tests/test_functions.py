import re
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, month, year

from epiframe.codes import (
    INFLUENZA_AND_PNEUMONIA_CODES,
    INFLUENZA_CODES,
    INFLUENZA_KEYWORDS,
)
from epiframe.functions import ages, dates, ratios, text
from tests.support.comparison import rows


@pytest.fixture
def check(table):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = table(f"value {data_type}", *((value,) for value in cases))
        assert (
            dict(input_df.select("value", expression(col("value"))).collect()) == cases
        )

    return assert_cases


def test_keywords_ignore_case_but_not_accents(check):
    cases = {
        "vacina da gripe": True,
        "Haemophilus influenzae b": True,
        "Influênza": False,
        "Hepatite B": False,
    }
    check(
        lambda name: text.contains_any_keyword(name, INFLUENZA_KEYWORDS),
        cases | {None: None},
    )


def test_keyword_matching_follows_unicode_uppercasing(check):
    names = ["inFLUENza", "INFLUENZ A", "zona", "grıpe", "inﬂuenza", "ſal"]
    keywords = [*INFLUENZA_KEYWORDS, "SAL"]
    cases = {
        name: any(keyword in name.upper() for keyword in keywords) for name in names
    }
    check(lambda name: text.contains_any_keyword(name, keywords), cases)


def test_empty_keyword_list_matches_nothing(check):
    check(
        lambda name: text.contains_any_keyword(name, []), {"gripe": False, None: False}
    )


def test_influenza_codes_match_by_exact_prefix(check):
    cases = {
        "J101": True,
        "J111 ": True,
        "J10.1": True,
        "J189": False,
        "J09": False,
        "j100": False,
        " J10": False,
    }
    check(
        lambda code: text.starts_with_any(code, INFLUENZA_CODES), cases | {None: None}
    )


def test_broad_diagnosis_codes_include_pneumonia(check):
    cases = {
        "J101": True,
        "J189": True,
        "J09": True,
        "J19": False,
        "J1": False,
        "A09": False,
    }
    check(lambda code: text.starts_with_any(code, INFLUENZA_AND_PNEUMONIA_CODES), cases)


def test_unmapped_codes_get_default_label(check):
    check(
        lambda code: text.decode(code, {"1": "one"}, "other"),
        {"1": "one", "01": "other", None: "other"},
    )


def test_iso_date_parsing_is_strict(check):
    out_of_range = ["2025-13-45", "2026-02-30", "0000-01-01"]
    malformed = ["2025-5-15", "2025-05-1 ", "2025-05", "2026", "15/05/2025", "", None]
    valid = {"2025-05-15": date(2025, 5, 15), "2024-02-29 10:00:00": date(2024, 2, 29)}
    check(dates.iso_date, valid | dict.fromkeys(out_of_range + malformed))


def test_iso_date_parsing_matches_python_on_mutated_input(check):
    def parse(value: str) -> date | None:
        with suppress(ValueError):
            return (
                date.fromisoformat(value[:10])
                if re.match(r"\d{4}-\d\d-\d\d", value)
                else None
            )

    def mutate(value: str) -> set[str]:
        replacements = ["", "0", "3", "-", "+", " ", "T", "\n", "\x7f", "é", "1-", " 1"]
        return {
            value[:index] + token + value[index + 1 :]
            for index in range(11)
            for token in replacements
        }

    check(
        dates.iso_date,
        {
            value: parse(value)
            for variant in mutate("2025-02-19")
            for value in mutate(variant)
        },
    )


def test_compact_dates_require_eight_digits(check):
    invalid = dict.fromkeys(
        [
            "20251345",
            "1052025",
            "202505150",
            "2025051 ",
            "00000000",
            "2025-05-15",
            "",
            None,
        ]
    )
    check(dates.year_first_date, {"20250515": date(2025, 5, 15)} | invalid)
    check(dates.day_first_date, {"15052025": date(2025, 5, 15)} | invalid)


def test_period_label_is_null_for_a_null_date(check):
    check(
        lambda day: dates.period_label(year(day), month(day)),
        {date(2025, 5, 15): "2025-05", None: None},
        "date",
    )


def test_weeks_start_on_sunday(check):
    sunday = date(2025, 5, 4)
    check(
        dates.week_start,
        {
            sunday: sunday,
            date(2025, 5, 10): sunday,
            date(2025, 5, 3): date(2025, 4, 27),
        },
        "date",
    )


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    start, end = date(2025, 5, 1), date(2025, 5, 15)
    assert rows(
        spark.range(1).select(dates.explode_date_range(start, end, step=7))
    ) == [(start,), (date(2025, 5, 8),), (end,)]
    assert rows(spark.range(1).select(dates.explode_date_range(end, start))) == []


def test_seconds_since_ignores_session_time_zone_dst_gap(check):
    cases = {
        "2025-09-07 00:30:00.9": 88_200,
        "2025-09-08 00:00:00": 172_800,
        "2025-09-05 23:59:59.5": None,
    }
    check(
        lambda timestamp: dates.seconds_since(
            lit(date(2025, 9, 6)), timestamp.cast("timestamp_ntz")
        ),
        cases,
    )


def test_unparseable_ages_default_to_zero(check):
    parseable = {
        "30": 30,
        "30.9": 30,
        " 007 ": 7,
        "-1": -1,
        "-0.5": 0,
        ".5": 0,
        "12.": 12,
        "999": 999,
    }
    unparseable = ["abc", "5x", "5\n", "4,5", "30d", "1e2", "NaN", "9" * 25, "", None]
    check(ages.typed_age, parseable | dict.fromkeys(unparseable, 0))


def test_usable_ages_are_numeric_and_in_range(check):
    check(
        ages.is_usable_age,
        {
            "0": True,
            " 120.0": True,
            "120.5": False,
            "-0.5": False,
            "4,5": False,
            None: False,
        },
    )


def test_certificate_age_decodes_unit_prefix(check):
    cases = {
        "011": 0,
        "399": 0,
        "400": 0,
        "467": 67,
        "503": 103,
        "999": None,
        "45": None,
        "4300": None,
        None: None,
    }
    check(ages.certificate_age, cases)


def test_age_bands_cover_interior_and_boundary_values(check):
    ages_by_band = {
        "0-4": (-1, 0, 3, 4),
        "5-11": (5, 10, 11),
        "12-17": (12, 15, 17),
        "18-29": (18, 25, 29),
        "30-39": (30, 35, 39),
        "40-49": (40, 45, 49),
        "50-59": (50, 55, 59),
        "60+": (60, 70, 2**40),
        None: (None,),
    }
    check(
        ages.age_band,
        {age: band for band, band_ages in ages_by_band.items() for age in band_ages},
        "bigint",
    )


def test_age_band_accepts_custom_bands(check):
    check(
        lambda age: ages.age_band(age, {"minor": 0, "adult": 18}),
        {17: "minor", 18: "adult", 99: "adult"},
        "int",
    )


def test_age_band_order_is_numeric_not_lexicographic(check):
    check(
        ages.age_band_order,
        {"0-4": 1, "5-11": 2, "40-49": 6, "60+": 8, "F": None, None: None},
    )


def test_ratios_require_positive_denominator(check):
    check(
        lambda population: ratios.percent(lit(1), population),
        {4: 25.0, 0: None, -4: None, None: None},
        "int",
    )
