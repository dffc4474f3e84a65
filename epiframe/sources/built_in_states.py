"""Fallback states table for data folders that contain only the registers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from epiframe.functions.literals import array_literal
from epiframe.sources.schemas import STATES, to_ddl

# Brazil's 27 federative units: code, name, region and rounded population. The population of Amazonas is missing, so
# its rates are null. A states table in the data folder overrides this one.
BRAZILIAN_STATES = (
    ("AC", "Acre", "Norte", 900_000),
    ("AL", "Alagoas", "Nordeste", 3_400_000),
    ("AM", "Amazonas", "Norte", None),
    ("AP", "Amapá", "Norte", 900_000),
    ("BA", "Bahia", "Nordeste", 14_900_000),
    ("CE", "Ceará", "Nordeste", 9_200_000),
    ("DF", "Distrito Federal", "Centro-Oeste", 3_300_000),
    ("ES", "Espírito Santo", "Sudeste", 4_100_000),
    ("GO", "Goiás", "Centro-Oeste", 7_300_000),
    ("MA", "Maranhão", "Nordeste", 7_200_000),
    ("MG", "Minas Gerais", "Sudeste", 21_300_000),
    ("MS", "Mato Grosso do Sul", "Centro-Oeste", 2_900_000),
    ("MT", "Mato Grosso", "Centro-Oeste", 2_800_000),
    ("PA", "Pará", "Norte", 8_800_000),
    ("PB", "Paraíba", "Nordeste", 4_100_000),
    ("PE", "Pernambuco", "Nordeste", 9_600_000),
    ("PI", "Piauí", "Nordeste", 3_300_000),
    ("PR", "Paraná", "Sul", 11_600_000),
    ("RJ", "Rio de Janeiro", "Sudeste", 17_400_000),
    ("RN", "Rio Grande do Norte", "Nordeste", 3_600_000),
    ("RO", "Rondônia", "Norte", 1_800_000),
    ("RR", "Roraima", "Norte", 650_000),
    ("RS", "Rio Grande do Sul", "Sul", 11_500_000),
    ("SC", "Santa Catarina", "Sul", 8_200_000),
    ("SE", "Sergipe", "Nordeste", 2_400_000),
    ("SP", "São Paulo", "Sudeste", 46_000_000),
    ("TO", "Tocantins", "Norte", 1_600_000),
)


def built_in_states(spark: SparkSession) -> DataFrame:
    """Return ``BRAZILIAN_STATES`` as a DataFrame with the same schema as an input states table."""
    rows = [dict(zip(STATES.columns, state, strict=True)) for state in BRAZILIAN_STATES]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(rows, f"struct<{to_ddl(STATES.columns)}>"))
    )
