"""Entry point for all reports and jobs: reads a data directory according to a campaign definition."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.operators.outcomes import (
    OutcomeRecords,
    parse_admissions,
    parse_deaths,
    parse_hospital_stays,
)
from epiframe.operators.panel import OUTCOMES, build_panel
from epiframe.operators.preparation import campaign_doses, prepare
from epiframe.sources import schemas
from epiframe.sources.built_in_states import built_in_states
from epiframe.sources.errors import MissingInputError
from epiframe.sources.registers import SELECT_ALL, Register, Selection, Slice

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Study:
    """Exposes the tables in a data directory as typed, lazily evaluated DataFrames.

    Attributes:
        spark: The Spark session used for reads.
        data_dir: The directory containing the registers and the population tables.
        campaign: The period, vaccine and diagnoses of interest.
        selection: The source partitions to read. Population tables are always read in full.
        outcomes_optional: Treat a missing admissions or deaths register as empty and log a warning.
    """

    spark: SparkSession
    data_dir: str
    campaign: Campaign = INFLUENZA
    selection: Selection = SELECT_ALL
    outcomes_optional: bool = False

    def register(self, table: schemas.Table) -> Register:
        """Return the reader for an input table."""
        return Register(self.spark, self.data_dir, table)

    def raw(self, table: schemas.Table) -> DataFrame:
        """Read the selected rows of an input table without transforming them."""
        return self.register(table).read(self.selection)

    @cached_property
    def deliveries(self) -> list[Slice]:
        """The selected (source year, source state) partitions present in the dose register, in sorted order."""
        return self.register(schemas.DOSES).slices(self.selection)

    def has_delivery(self, year: str, state: str | None = None) -> bool:
        """Return whether a selected dose partition exists for the source year and, if given, the source state."""
        return any(
            year == source_year and state in (None, source_state)
            for source_year, source_state in self.deliveries
        )

    def doses(self) -> DataFrame:
        """Return the campaign's typed dose records with all register columns."""
        return campaign_doses(self.raw(schemas.DOSES), self.campaign)

    def prepared_doses(self) -> DataFrame:
        """Return the campaign's doses enriched with their region, in the prepared store's schema."""
        return prepare(self.raw(schemas.DOSES), self.states(), self.campaign)

    def admissions(self) -> DataFrame:
        """Return typed hospital billing lines for all diagnoses."""
        return parse_admissions(self._raw_outcomes(schemas.ADMISSIONS))

    def deaths(self) -> DataFrame:
        """Return typed death certificates for all causes."""
        return parse_deaths(self._raw_outcomes(schemas.DEATHS))

    def hospital_stays(self) -> DataFrame:
        """Return typed hospital bills for all diagnoses."""
        return parse_hospital_stays(self.raw(schemas.HOSPITAL_STAYS))

    def outcomes(self, names: Iterable[str] = OUTCOMES) -> OutcomeRecords:
        """Return the requested outcome DataFrames (admissions, deaths or both), keyed by name."""
        readers = {"admissions": self.admissions, "deaths": self.deaths}
        return {name: readers[name]() for name in names}

    def panel(self, outcomes: Iterable[str] = OUTCOMES) -> DataFrame:
        """Aggregate doses and outcomes by run year, state and month."""
        return build_panel(self.doses(), self.outcomes(outcomes), self.campaign)

    def states(self) -> DataFrame:
        """Return one row per ``state``, with its ``state_name``, ``region`` and ``population``."""
        column_mapping = {
            "uf": "state",
            "no_uf": "state_name",
            "regiao": "region",
            "populacao": "population",
        }
        try:
            states_df = self.raw(schemas.STATES)
        except MissingInputError as error:
            logger.warning(
                "%s; using the built-in states with their rounded populations", error
            )
            states_df = built_in_states(self.spark)
        return states_df.withColumnsRenamed(column_mapping)

    def municipalities(self) -> DataFrame:
        """Return one row per ``municipality``, with its ``state``, ``population`` and ``elderly_population``."""
        column_mapping = {
            "co_municipio": "municipality",
            "no_municipio": "municipality_name",
            "uf": "state",
            "populacao": "population",
            "populacao_60_mais": "elderly_population",
        }
        return self.raw(schemas.MUNICIPALITIES).withColumnsRenamed(column_mapping)

    def population_groups(self) -> DataFrame:
        """Return the ``population`` by ``state``, ``age_band`` and ``sex``."""
        column_mapping = {
            "uf": "state",
            "faixa_etaria": "age_band",
            "sexo": "sex",
            "populacao": "population",
        }
        return self.raw(schemas.POPULATION_GROUPS).withColumnsRenamed(column_mapping)

    def care_group_targets(self) -> DataFrame:
        """Return the campaign's annual target population as ``target``, per ``state`` and ``group_code``."""
        return self.raw(schemas.CARE_GROUP_TARGETS).toDF(
            "state", "group_code", "group_name", "target"
        )

    def _raw_outcomes(self, table: schemas.Table) -> DataFrame:
        try:
            return self.raw(table)
        except MissingInputError as error:
            if not self.outcomes_optional:
                raise
            logger.warning("%s; going on without %s", error, table.name)
            return schemas.empty_table(self.spark, table.columns)
