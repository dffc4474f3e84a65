"""Builders for small synthetic input tables. Each builder's defaults produce a valid influenza record."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epiframe.codes import AGE_BANDS
from epiframe.sources import schemas

TABLES = (
    schemas.DOSES,
    schemas.ADMISSIONS,
    schemas.HOSPITAL_STAYS,
    schemas.DEATHS,
    schemas.STATES,
    schemas.MUNICIPALITIES,
    schemas.POPULATION_GROUPS,
    schemas.CARE_GROUP_TARGETS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def dose(**changes) -> dict:
    return {
        "co_documento": 1,
        "dt_vacina": "2025-05-15",
        "ds_vacina": "Influenza trivalente",
        "co_dose_vacina": "9",
        "ds_dose_vacina": "Dose única",
        "sg_uf_paciente": "AC",
        "co_municipio_paciente": "100001",
        "tp_sexo_paciente": "F",
        "co_raca_cor_paciente": "1",
        "nu_idade_paciente": "30",
        "co_vacina_categoria_atendimento": "1",
        "ds_vacina_categoria_atendimento": "Faixa etária",
        "co_vacina_grupo_atendimento": "10",
        "ds_vacina_grupo_atendimento": "Adultos",
        "co_paciente": 1,
        "co_municipio_estabelecimento": "100001",
        "co_lote_vacina": "LOT1",
        "st_documento": "final",
        "co_troca_documento": None,
        "dt_entrada_rnds": datetime(2025, 5, 15, 12),
        "ano": "2025",
        "mes": "05",
        "uf": "AC",
    } | changes


def admission(**changes) -> dict:
    return {
        "sp_naih": 1,
        "sp_cidpri": "J101",
        "sp_dtinter": "20250520",
        "sp_m_pac": "100001",
        "sp_atoprof": "0303",
        "ano": "2025",
        "uf": "AC",
    } | changes


def stay(**changes) -> dict:
    return {
        "n_aih": 1,
        "diag_princ": "J101",
        "dt_inter": "20250520",
        "dt_saida": "20250522",
        "munic_res": "100001",
        "idade": 30,
        "sexo": "F",
        "uti_dias": 0,
        "morte": 0,
        "ano": "2025",
        "uf": "AC",
    } | changes


def death(**changes) -> dict:
    return {
        "numerodo": 1,
        "causabas": "J110",
        "dtobito": "25052025",
        "codmunres": "100001",
        "idade": "430",
        "sexo": "F",
        "atestado": "J960/J110",
        "ano": "2025",
        "uf": "AC",
    } | changes


def municipality(
    code: str,
    population: int | None = 1000,
    state: str = "AC",
    elderly: int | None = 100,
) -> dict:
    return dict(
        zip(
            schemas.MUNICIPALITIES.columns,
            (code, f"Town {code}", state, population, elderly),
            strict=True,
        )
    )


STATES = [
    {"uf": "AC", "no_uf": "Acre", "regiao": "Norte", "populacao": 900_000},
    {"uf": "AM", "no_uf": "Amazonas", "regiao": "Norte", "populacao": None},
    {"uf": "BA", "no_uf": "Bahia", "regiao": "Nordeste", "populacao": 0},
    {"uf": "MG", "no_uf": "Minas Gerais", "regiao": "Sudeste", "populacao": 20_000_000},
    {"uf": "SP", "no_uf": "São Paulo", "regiao": "Sudeste", "populacao": 45_000_000},
]
_DEFAULT_ROWS = {
    "states": STATES,
    "municipalities": [municipality("100001"), municipality("100002", 5000)],
    "population_groups": [
        {"uf": state["uf"], "faixa_etaria": band, "sexo": sex, "populacao": 500}
        for state in STATES
        for band in AGE_BANDS
        for sex in "FM"
    ],
}


def write_file(
    path: Path, table: schemas.Table, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in table.columns.items()
            if name not in without
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows: list[dict] | None) -> str:
    """Write one Parquet file per table. Fact tables are empty by default; pass ``None`` to skip a table."""
    for table in TABLES:
        table_rows = rows.get(table.name, _DEFAULT_ROWS.get(table.name, []))
        if table_rows is not None:
            write_file(folder / f"{table.name}.parquet", table, table_rows)
    return str(folder)


def write_partitioned_table(
    data_dir: str | Path,
    table: schemas.Table,
    rows: list[dict],
    filename: str = "part.parquet",
) -> None:
    """Write a source table to Hive-style partition directories."""
    partitions = defaultdict(list)
    for row in rows:
        partitions[tuple(f"{key}={row[key]}" for key in table.folder_keys)].append(row)
    for path_parts, partition_rows in partitions.items():
        write_file(
            Path(data_dir, table.name, *path_parts, filename),
            table,
            partition_rows,
            without=table.folder_keys,
        )


def list_data_files(folder: str | Path) -> set[Path]:
    """List data files recursively. Spark uses new file names on every write, so equal sets mean no rewrite."""
    return set(Path(folder).rglob("part-*"))


def corrupt_file(path: Path) -> None:
    """Overwrite a file with placeholder text so that it is no longer valid Parquet."""
    path.write_text("this is not Parquet")
