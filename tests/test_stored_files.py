"""Tests for CSV I/O, panel files, legacy layouts, batch tables and the shared directory."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import xxhash64

from epiframe.sources.batch_tables import BatchLog, UpsertTable, range_bucket
from epiframe.sources.csv_files import read_csv, write_csv
from epiframe.sources.errors import MissingColumnError
from epiframe.sources.filesystem import FileSystem
from epiframe.sources.layouts import read_mixed_layouts
from epiframe.sources.panel_files import read_panel_files
from epiframe.sources.workspace import materialize, get_shared_dir
from tests.support.comparison import rows
from tests.support.tables import corrupt_file, list_data_files

COLUMNS = {"key": "string", "value": "int"}


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, table, output):
    texts = [
        None,
        "",
        " ",
        "MG ",
        " MG",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "null",
        "#",
        "Indígena 𝔸",
    ]
    original_df = table(
        "text string, number int", *((text, None) for text in texts), ("x", 1)
    )
    write_csv(original_df, output)
    assert rows(read_csv(spark, output, original_df.schema)) == rows(original_df)


def test_panel_columns_are_resolved_from_each_file_header(spark, tmp_path, caplog):
    header = "sg_uf_paciente,ano_vacina,mes,total_doses,internacoes,obitos"
    (tmp_path / "2025.csv").write_text(f"{header}\nAC,2025,5,10,3.0,1\n")
    (tmp_path / "2026.csv").write_bytes(
        b"total_doses,mes,ano_vacina,sg_uf_paciente\r\n7,1,2026,SP\r\n2,,,\r\n"
    )
    panel_df = read_panel_files(
        spark,
        {year: str(tmp_path / f"{year}.csv") for year in ("2024", "2025", "2026")},
    )
    assert rows(panel_df) == [
        ("2025", "AC", 2025, 5, 10, 3, 1),
        ("2026", "SP", 2026, 1, 7, None, None),
        ("2026", None, None, None, 2, None, None),
    ]
    assert "no panel for 2024" in caplog.text


def test_panel_file_without_doses_column_is_rejected(spark, tmp_path):
    (tmp_path / "panel.csv").write_text("sg_uf_paciente,ano_vacina,mes\nAC,2025,5\n")
    with pytest.raises(MissingColumnError, match="total_doses"):
        read_panel_files(spark, {"2025": str(tmp_path / "panel.csv")})


def test_layouts_are_resolved_per_batch(spark, table, output):
    batches = {
        f"{output}/older": table(
            "ano smallint, sg_uf string, co_municipio_ibge int", (2025, "AC", 100001)
        ),
        f"{output}/both": table(
            "sg_uf string, SG_UF_PACIENTE string, ano_vacina int", ("old", None, 2026)
        ),
    }
    for path, batch_df in batches.items():
        batch_df.write.parquet(path)
    combined_df = read_mixed_layouts(
        spark, list(batches), ["state", "year"], ["municipality", "group_name"]
    )
    assert dict(combined_df.dtypes)["year"] == "int"
    assert rows(combined_df) == [("AC", 2025, "100001", None), (None, 2026, None, None)]
    with pytest.raises(MissingColumnError, match="older.*tp_sexo_paciente, co_sexo"):
        read_mixed_layouts(spark, list(batches), ["sex"])


def test_batch_log_ignores_partial_writes_and_appends_idempotently(
    spark, table, output
):
    log = BatchLog(spark, output, COLUMNS)
    log.append(table("key string, value int", ("a", 0)), 0)
    table("key string, value int", ("half", 1)).write.parquet(f"{output}/batch=1")
    assert rows(log.read()) == [("a", 0, 0)]

    for value in (1, 2):
        log.append(table("key string, value int", ("b", value)), 1)
    assert rows(log.read()) == [("a", 0, 0), ("b", 1, 1)]
    with pytest.raises(ValueError, match="lacks batch 2"):
        log.append(table("key string, value int"), 3)


def test_upsert_table_keeps_latest_value_per_key_across_compactions(
    spark, table, output
):
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None], ["b"], [], [None, "c"], ["a"], ["b", "d"], [None]]
    ):
        upsert_table = UpsertTable(spark, output, COLUMNS, ["key"], compact_every=2)
        assert upsert_table.next_batch() == batch_id
        upsert_table.upsert(
            table("key string, value int", *((key, batch_id) for key in keys)), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        actual = rows(upsert_table.read())
        assert (dict(actual), len(actual)) == (expected, len(expected))


def test_incomplete_compaction_is_ignored_then_overwritten(spark, table, output):
    upsert_table = UpsertTable(spark, output, COLUMNS, ["key"], compact_every=2)
    upsert_table.upsert(table("key string, value int", ("a", 0)), 0)
    table("key string, value int", ("half", 1)).write.parquet(
        f"{output}/fold=1/key_range=0"
    )
    assert rows(upsert_table.read()) == [("a", 0)]
    upsert_table.upsert(table("key string, value int", ("b", 1)), 1)
    assert rows(upsert_table.read()) == [("a", 0), ("b", 1)]
    assert all("fold=1" in file for file in upsert_table.read().inputFiles())


def test_small_upserts_do_not_read_other_key_ranges_or_large_base_files(
    spark, table, output
):
    columns = {"id": "bigint", "value": "bigint"}
    upsert_table = UpsertTable(
        spark,
        output,
        columns,
        ["id"],
        compact_every=2,
        key_range=range_bucket("id", width=10_000),
    )
    upsert_table.upsert(spark.range(20_000).withColumn("value", xxhash64("id")), 0)
    base_files = {file: file.read_bytes() for file in list_data_files(output)}
    for file in base_files:
        corrupt_file(file)
    for batch_id in (1, 2, 3):
        upsert_table.upsert(table("id long, value long", (5, batch_id)), batch_id)
    assert all(
        "key_range=0" in file
        for file in upsert_table.read(near=spark.range(3)).inputFiles()
    )

    for file, content in base_files.items():
        file.write_bytes(content)
    assert len(upsert_table.read().inputFiles()) == len(base_files) + 1
    assert (
        upsert_table.read().count(),
        rows(upsert_table.read().filter("id = 5")),
    ) == (20_000, [(5, 3)])


def test_reading_compacted_log_needs_few_files_and_storage_calls(
    spark, table, output, monkeypatch
):
    log = BatchLog(spark, output, COLUMNS, compact_every=4)
    for batch_id in range(14):
        log.append(table("key string, value int", ("a", batch_id)), batch_id)
    checked_paths = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    log_df = log.read()
    assert rows(log_df) == [("a", batch_id, batch_id) for batch_id in range(14)]
    assert len(log_df.inputFiles()) < 5 and len(checked_paths) <= 8


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_shared_dir_config_is_required_except_in_local_mode():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)

    session.sparkContext.master = "local[2]"
    get_shared_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()
