"""Schemas of the input tables, using the publishers' original column names."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

type Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """The definition of an input table.

    Attributes:
        name: The file or directory name, without an extension.
        columns: Column names and their data types.
        folder_keys: The partition columns by which source data can be selected, outermost first.
        nullable_if_absent: Columns that are read as null if missing from a source file.
        dropped_if_absent: Columns that only some reports need. They are read as null from files that lack them. If all
            files lack one, it is dropped: those reports fail on the unresolved column and the others still run.
    """

    name: str
    columns: Columns
    folder_keys: tuple[str, ...] = ()
    nullable_if_absent: tuple[str, ...] = ()
    dropped_if_absent: tuple[str, ...] = ()


DOSES = Table(
    name="doses",
    columns={
        "co_documento": "bigint",
        "dt_vacina": "string",
        "ds_vacina": "string",
        "co_dose_vacina": "string",
        "ds_dose_vacina": "string",
        "sg_uf_paciente": "string",
        "co_municipio_paciente": "string",
        "tp_sexo_paciente": "string",
        "co_raca_cor_paciente": "string",
        "nu_idade_paciente": "string",
        "co_vacina_categoria_atendimento": "string",
        "ds_vacina_categoria_atendimento": "string",
        "co_vacina_grupo_atendimento": "string",
        "ds_vacina_grupo_atendimento": "string",
        "co_paciente": "bigint",
        "co_municipio_estabelecimento": "string",
        "co_lote_vacina": "string",
        "st_documento": "string",
        "co_troca_documento": "bigint",
        "dt_entrada_rnds": "timestamp_ntz",
        "ano": "string",
        "mes": "string",
        "uf": "string",
    },
    folder_keys=("ano", "mes", "uf"),
    dropped_if_absent=(
        "co_documento",
        "co_paciente",
        "co_municipio_estabelecimento",
        "co_lote_vacina",
        "st_documento",
        "co_troca_documento",
        "dt_entrada_rnds",
    ),
)

ADMISSIONS = Table(
    name="admissions",
    columns={
        "sp_naih": "bigint",
        "sp_cidpri": "string",
        "sp_dtinter": "string",
        "sp_m_pac": "string",
        "sp_atoprof": "string",
        "ano": "string",
        "uf": "string",
    },
    folder_keys=("ano", "uf"),
    nullable_if_absent=("sp_dtinter",),
    dropped_if_absent=("sp_naih", "sp_m_pac", "sp_atoprof"),
)

HOSPITAL_STAYS = Table(
    name="hospital_stays",
    columns={
        "n_aih": "bigint",
        "diag_princ": "string",
        "dt_inter": "string",
        "dt_saida": "string",
        "munic_res": "string",
        "idade": "int",
        "sexo": "string",
        "uti_dias": "int",
        "morte": "int",
        "ano": "string",
        "uf": "string",
    },
    folder_keys=("ano", "uf"),
    dropped_if_absent=("munic_res", "sexo", "uti_dias", "morte"),
)

DEATHS = Table(
    name="deaths",
    columns={
        "numerodo": "bigint",
        "causabas": "string",
        "dtobito": "string",
        "codmunres": "string",
        "idade": "string",
        "sexo": "string",
        "atestado": "string",
        "ano": "string",
        "uf": "string",
    },
    folder_keys=("ano", "uf"),
    nullable_if_absent=("dtobito", "idade"),
    dropped_if_absent=("numerodo", "codmunres", "sexo", "atestado"),
)

STATES = Table(
    name="states",
    columns={
        "uf": "string",
        "no_uf": "string",
        "regiao": "string",
        "populacao": "bigint",
    },
)

MUNICIPALITIES = Table(
    name="municipalities",
    columns={
        "co_municipio": "string",
        "no_municipio": "string",
        "uf": "string",
        "populacao": "bigint",
        "populacao_60_mais": "bigint",
    },
)

POPULATION_GROUPS = Table(
    name="population_groups",
    columns={
        "uf": "string",
        "faixa_etaria": "string",
        "sexo": "string",
        "populacao": "bigint",
    },
)

CARE_GROUP_TARGETS = Table(
    name="care_group_targets",
    columns={
        "uf": "string",
        "co_vacina_grupo_atendimento": "string",
        "ds_vacina_grupo_atendimento": "string",
        "populacao_alvo": "bigint",
    },
)
