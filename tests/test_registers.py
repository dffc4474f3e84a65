from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epiframe import Selection, Study
from epiframe.jobs.lake import build_dose_lake
from epiframe.jobs.panels import national_panel
from epiframe.plans.panels import undated_extract_outcomes
from epiframe.plans.records import ingest_exploration
from epiframe.sources.errors import (
    InputError,
    MissingColumnError,
    MissingInputError,
    UnreadableInputError,
    reporting_unreadable_files,
)
from epiframe.sources.registers import Register
from epiframe.sources.schemas import ADMISSIONS, DEATHS, DOSES
from tests.support.comparison import rows
from tests.support.tables import (
    admission,
    corrupt_file,
    list_data_files,
    death,
    dose,
    write_file,
    write_partitioned_table,
)

PARTITIONS = [
    ("2025", "05", "AC"),
    ("2025", "05", "SP"),
    ("2025", "11", "AC"),
    ("2026", "01", "AC"),
]
RAW_DOSES = [dose(ano=year, mes=month, uf=state) for year, month, state in PARTITIONS]


@pytest.fixture(
    params=[(), ("ano", "mes", "uf"), ("ano",), ("uf", "ano")],
    ids=lambda keys: "/".join(keys) or "flat",
)
def register(request, spark, tmp_path) -> Register:
    write_partitioned_table(
        tmp_path, replace(DOSES, folder_keys=request.param), RAW_DOSES
    )
    return Register(spark, str(tmp_path), DOSES)


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), PARTITIONS),
        (Selection([2025], ["AC"], [5]), PARTITIONS[:1]),
        (Selection(states=["AC"], months=range(5, 13)), [PARTITIONS[0], PARTITIONS[2]]),
        (Selection(states=["SP", "ZZ"]), [PARTITIONS[1]]),
        (Selection(["2026", "2030"]), PARTITIONS[3:]),
        (Selection(states=["ZZ"]), []),
        (Selection(states=[]), []),
    ],
)
def test_read_returns_only_selected_partitions(register, selection, expected):
    selected_df = register.read(selection)
    assert selected_df.dtypes == list(DOSES.columns.items())
    assert rows(selected_df, "ano", "mes", "uf") == expected


def test_lists_partitions_and_reports_missing_states(register, caplog):
    assert register.slices() == [("2025", "AC"), ("2025", "SP"), ("2026", "AC")]
    assert register.report_absent_states(Selection([2026], ["AC", "SP", "ZZ"])) == [
        "SP",
        "ZZ",
    ]
    assert "SP, ZZ" in caplog.text


def test_selection_rejects_bare_string_for_states():
    with pytest.raises(TypeError, match="lists"):
        Selection(states="AC")


def test_read_prunes_unselected_partitions(spark, tmp_path):
    write_partitioned_table(tmp_path, DOSES, RAW_DOSES)
    corrupt_file(tmp_path / "doses/ano=2025/mes=05/uf=AC/part.parquet")
    assert (
        Register(spark, str(tmp_path), DOSES).read(Selection(states=["SP"])).count()
        == 1
    )


def test_lake_matches_register_after_rerun(spark, dirty_dir, output):
    selection = Selection(["25", "2024"])
    for _ in range(2):
        build_dose_lake(spark, dirty_dir, output, selection.years)
    assert rows(Register(spark, output, DOSES).read()) == rows(
        Register(spark, dirty_dir, DOSES).read(selection)
    )


def test_lake_build_rejects_input_directory_as_output(spark, data):
    data_dir = data(doses=RAW_DOSES)
    with pytest.raises(InputError, match="another output folder"):
        build_dose_lake(spark, data_dir, f"{data_dir}/")


def test_missing_register_error_includes_table_name(spark, data):
    with pytest.raises(MissingInputError, match="No deaths table"):
        ingest_exploration(spark, data(deaths=None))


def test_missing_states_table_falls_back_to_built_in_lookup(spark, data, caplog):
    study = Study(spark, data(doses=[dose(sg_uf_paciente="TO")], states=None))
    region_counts_df = (
        study.states().select("region", "state").distinct().groupBy("region").count()
    )
    assert dict(rows(region_counts_df)) == {
        "Norte": 7,
        "Nordeste": 9,
        "Centro-Oeste": 4,
        "Sudeste": 4,
        "Sul": 3,
    }
    assert rows(study.prepared_doses(), "region") == [("Norte",)]
    assert "built-in states" in caplog.text


def test_missing_required_column_error_includes_column_name(spark, tmp_path):
    write_file(tmp_path / "doses.parquet", DOSES, [dose()], without=("ds_vacina",))
    with pytest.raises(MissingColumnError, match="ds_vacina"):
        Study(spark, str(tmp_path)).doses()


@pytest.mark.parametrize("in_folders", [True, False])
@pytest.mark.parametrize(
    ("table", "record", "column"),
    [
        (DOSES, dose, "ds_vacina"),
        (ADMISSIONS, admission, "sp_cidpri"),
        (DEATHS, death, "causabas"),
    ],
)
def test_missing_required_column_in_later_file_raises_and_leaves_output_unchanged(
    spark, data, output, table, record, column, in_folders
):
    data_dir = data(**{"doses": RAW_DOSES, table.name: None})
    partition_keys = table.folder_keys if in_folders else ()
    for state in ("AC", "SP"):
        write_partitioned_table(
            data_dir,
            replace(table, folder_keys=partition_keys),
            [record(uf=state)],
            f"{state}.parquet",
        )
    national_panel(spark, data_dir, output)
    files_before = list_data_files(output)

    (second_file,) = Path(data_dir, table.name).rglob("SP.parquet")
    write_file(second_file, table, [record(uf="SP")], without=(*partition_keys, column))
    with pytest.raises(
        MissingColumnError, match=f"SP.parquet lacks the {table.name} columns {column}$"
    ):
        national_panel(spark, data_dir, output)
    assert list_data_files(output) == files_before


def test_schema_validation_does_not_scan_rows(spark, tmp_path):
    write_partitioned_table(tmp_path, DOSES, RAW_DOSES)
    # Corrupt the first pages but leave the Parquet footer intact.
    with (tmp_path / "doses/ano=2025/mes=05/uf=SP/part.parquet").open("r+b") as file:
        file.write(b"PAR1" + bytes(900))
    doses_df = Register(spark, str(tmp_path), DOSES).read()
    with pytest.raises(UnreadableInputError), reporting_unreadable_files():
        doses_df.collect()


def test_optional_column_is_kept_if_present_in_any_file(spark, tmp_path):
    write_file(
        tmp_path / "doses/1.parquet",
        DOSES,
        [dose()],
        without=("co_paciente", "co_lote_vacina"),
    )
    write_file(
        tmp_path / "doses/2.parquet",
        DOSES,
        [dose(co_paciente=7)],
        without=("co_lote_vacina",),
    )
    doses_df = Register(spark, str(tmp_path), DOSES).read()
    assert (
        rows(doses_df, "co_paciente") == [(7,), (None,)]
        and "co_lote_vacina" not in doses_df.columns
    )


def test_core_reports_require_only_analysis_columns(spark, data, output):
    data_dir = data(doses=None)
    write_file(
        Path(data_dir, "doses.parquet"),
        DOSES,
        [dose()],
        without=DOSES.dropped_if_absent,
    )
    assert Study(spark, data_dir).prepared_doses().count() == 1
    assert "co_paciente" not in Study(spark, data_dir).doses().columns
    assert rows(build_dose_lake(spark, data_dir, output), "rows_read") == [(1,)]


def test_reads_extracts_with_uppercase_columns_or_no_date_column(spark, data):
    data_dir = data(admissions=None)
    dated_file, undated_file = (
        Path(data_dir, f"admissions/ano=2025/uf={state}/part.parquet")
        for state in ("SP", "AC")
    )
    write_file(
        undated_file, ADMISSIONS, [admission()], without=("ano", "uf", "sp_dtinter")
    )
    write_file(dated_file, ADMISSIONS, [admission()], without=("ano", "uf"))
    extract = pq.ParquetFile(dated_file).read()
    pq.write_table(
        extract.rename_columns([name.upper() for name in extract.column_names]),
        dated_file,
    )
    counts_df = undated_extract_outcomes(spark, data_dir)
    assert rows(counts_df, "state", "month", "undated") == [
        ("AC", 1, True),
        ("SP", 5, False),
    ]
