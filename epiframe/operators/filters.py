"""User-selectable filters for reports on prepared doses."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class DoseFilter:
    """Report filter criteria. The default matches every dose.

    Attributes:
        source_states: States where the dose was reported. ``None`` matches all; an empty collection matches none.
        region: The patient's region of residence.
        age_bands: Age bands to include. An empty collection matches all.
        year: Calendar year of the dose date.
    """

    source_states: Collection[str] | None = None
    region: str | None = None
    age_bands: Collection[str] = ()
    year: int | None = None

    def apply(self, doses: DataFrame) -> DataFrame:
        """Return the prepared doses that match all active filters. Strings match exactly, and nulls never match."""
        if self.source_states is not None:
            doses = doses.filter(col("source_state").isin(list(self.source_states)))
        if self.region is not None:
            doses = doses.filter(col("region") == self.region)
        if self.age_bands:
            doses = doses.filter(col("age_band").isin(list(self.age_bands)))
        if self.year is not None:
            doses = doses.filter(col("year") == self.year)
        return doses


NO_FILTER = DoseFilter()
