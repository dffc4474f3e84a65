"""Tables updated incrementally with Structured Streaming as register files arrive."""

from epiframe.streaming.tables import (
    DistinctVaccinations,
    NationalPanel,
    PersonStatus,
    PreparedDoses,
    RollingWeekDoses,
)

TABLES = (
    PreparedDoses,
    NationalPanel,
    DistinctVaccinations,
    RollingWeekDoses,
    PersonStatus,
)

__all__ = [
    "TABLES",
    "DistinctVaccinations",
    "NationalPanel",
    "PersonStatus",
    "PreparedDoses",
    "RollingWeekDoses",
]
