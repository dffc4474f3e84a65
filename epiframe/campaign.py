"""Campaign definition: the study period, the vaccine and the diagnoses it should prevent."""

from dataclasses import dataclass
from datetime import date, timedelta

from epiframe.codes import (
    INFLUENZA_AND_PNEUMONIA_CODES,
    INFLUENZA_CODES,
    INFLUENZA_KEYWORDS,
)

# Assumed lag between vaccination and the onset of protection.
DAYS_TO_PROTECTION = 14


@dataclass(frozen=True)
class Campaign:
    """Campaign configuration shared by all jobs and reports. Derive variants with ``dataclasses.replace``.

    Attributes:
        first_day: First day of the period.
        last_day: Last day of the period, inclusive.
        vaccine_keywords: Include doses whose vaccine name contains any of these keywords.
        excluded_keywords: Exclude doses whose vaccine name contains any of these, even if otherwise included.
        diagnoses: ICD-10 prefixes of the target disease.
        broad_diagnoses: ICD-10 prefixes of the target disease and its common complications.
    """

    first_day: date
    last_day: date
    vaccine_keywords: tuple[str, ...] = INFLUENZA_KEYWORDS
    excluded_keywords: tuple[str, ...] = ()
    diagnoses: tuple[str, ...] = INFLUENZA_CODES
    broad_diagnoses: tuple[str, ...] = INFLUENZA_AND_PNEUMONIA_CODES

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The campaign ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def dose_definition(self) -> str:
        """A human-readable description of all the dose inclusion criteria."""
        included, excluded = (
            sorted(map(str.upper, keywords))
            for keywords in (self.vaccine_keywords, self.excluded_keywords)
        )
        return f"doses from {self.first_day} to {self.last_day} named {included} but not {excluded}"

    @property
    def elapsed_days(self) -> int:
        """Days between ``first_day`` and ``last_day``, one less than the inclusive day count."""
        return (self.last_day - self.first_day).days

    @property
    def whole_weeks(self) -> tuple[date, date]:
        """The start dates (Sundays) of the first and last complete weeks in the period."""
        return _get_week_start(self.first_day + timedelta(days=6)), _get_week_start(
            self.last_day - timedelta(days=6)
        )

    @property
    def years(self) -> range:
        """The calendar years that overlap the period."""
        return range(self.first_day.year, self.last_day.year + 1)

    @property
    def periods(self) -> list[str]:
        """The months that overlap the period, as ``yyyy-MM`` labels in chronological order."""
        labels = (
            f"{year:04d}-{month:02d}" for year in self.years for month in range(1, 13)
        )
        return [
            label
            for label in labels
            if f"{self.first_day:%Y-%m}" <= label <= f"{self.last_day:%Y-%m}"
        ]


def _get_week_start(day: date) -> date:
    return day - timedelta(days=day.isoweekday() % 7)


INFLUENZA = Campaign(first_day=date(2025, 5, 1), last_day=date(2026, 5, 31))
