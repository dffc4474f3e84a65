"""Tests for interdependent outputs: appended panels, the release, cache imports and reports built from the store."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epiframe import Study, streaming
from epiframe.dose_reports import (
    DOSE_REPORTS,
    build_report_from_register,
    build_report_from_store,
    build_reports_from_store,
)
from epiframe.jobs.cache_import import import_cache
from epiframe.jobs.dashboard import dashboard_export
from epiframe.jobs.panels import consolidate_panels, national_panel
from epiframe.jobs.prepare import load_or_prepare, prepare_doses
from epiframe.jobs.release import national_release
from epiframe.jobs.state_panels import StatePanels, append_state_panels
from epiframe.operators.filters import DoseFilter
from epiframe.plans import discover_plans
from epiframe.sources.errors import InputError, MissingColumnError, MissingInputError
from epiframe.sources.layouts import CURRENT_COLUMN_NAMES, LEGACY_COLUMN_NAMES
from epiframe.sources.prepared_store import PARTITION_KEYS, PreparedStore
from epiframe.sources.schemas import DOSES
from tests.support.comparison import read_csv_rows, rows
from tests.support.tables import (
    admission,
    list_data_files,
    dose,
    write_file,
    write_partitioned_table,
)

TWO_YEAR_DOSES = [
    dose(),
    dose(uf="SP"),
    dose(uf="SP", sg_uf_paciente="SP"),
    *[dose(ano="2026", dt_vacina="2026-01-02")] * 4,
]


def read_doses_by_year(output_dir: str, job_name: str) -> list[list[str]]:
    return [
        row[:2]
        for row in read_csv_rows(f"{output_dir}/{job_name}/yearly_comparison")[1:]
    ]


def test_consolidation_and_dashboard_read_appended_panels(spark, data, output):
    append_state_panels(
        spark,
        data(doses=TWO_YEAR_DOSES, admissions=[admission()]),
        output,
        states_per_step=1,
    )
    consolidated_rows = rows(
        consolidate_panels(spark, output), "run_year", "state", "doses", "admissions"
    )
    assert consolidated_rows == [
        ("2025", "AC", 2, 1),
        ("2025", "SP", 1, 0),
        ("2026", "AC", 4, 0),
    ]

    dashboard_export(spark, data(doses=TWO_YEAR_DOSES), output)
    assert ["total", "all", "7", "1", "0", "2"] in read_csv_rows(
        f"{output}/dashboard/overview"
    )
    assert (
        sum(
            int(row[3])
            for row in read_csv_rows(f"{output}/dashboard/campaign_timeline")[1:]
        )
        == 7
    )


def test_dashboard_backfills_year_with_incomplete_panel(spark, data, output):
    data_dir = data(doses=TWO_YEAR_DOSES)
    national_panel(spark, data_dir, output, years=[2026])
    next(StatePanels(Study(spark, data_dir), output).steps(states_per_step=1))
    dashboard_export(spark, data_dir, output)
    assert read_doses_by_year(output, "dashboard") == [["2025", "3"], ["2026", "4"]]


def test_release_appends_only_unpublished_panels(spark, data, output):
    data_dir = data(doses=TWO_YEAR_DOSES)
    append_state_panels(spark, data_dir, output, years=[2025])
    files_before = list_data_files(f"{output}/state_panels")
    first_run_rows = rows(national_release(spark, data_dir, output))
    files_after = list_data_files(f"{output}/state_panels")

    assert (
        "total",
        "all",
        7,
        0,
        0,
        7,
        None,
    ) in first_run_rows and files_before < files_after
    assert read_doses_by_year(output, "release") == [["2025", "3"], ["2026", "4"]]
    assert len(read_csv_rows(f"{output}/consolidated_panel")) == 1 + 4
    assert rows(national_release(spark, data_dir, output)) == first_run_rows
    assert list_data_files(f"{output}/state_panels") == files_after


def test_release_fails_when_panel_and_store_counts_differ(spark, data, output):
    prepare_doses(spark, data(doses=[dose()]), output)
    with pytest.raises(
        InputError, match="2 doses for total 'all', but the prepared store has 1"
    ):
        national_release(spark, data(doses=[dose()] * 2), output)
    assert not Path(output, "release").exists()


class TestCacheImport:
    @pytest.fixture
    def cache(self, spark, data, tmp_path) -> Path:
        """Write a cache with 2025 in the legacy schema and 2026 with pandas-style timestamp dates and float years."""
        prepared_df = Study(spark, data(doses=TWO_YEAR_DOSES[::3])).prepared_doses()
        legacy_df = (
            prepared_df.where("source_year = '2025'")
            .drop("group_name")
            .withColumnsRenamed(LEGACY_COLUMN_NAMES)
        )
        pandas_types = {"dt_vacina": pa.timestamp("ns"), "ano_vacina": pa.float64()}
        for year, df, types in (
            ("2025", legacy_df, {}),
            ("2026", prepared_df.where("source_year = '2026'"), pandas_types),
        ):
            table = (
                df.drop(*PARTITION_KEYS)
                .withColumnsRenamed(CURRENT_COLUMN_NAMES)
                .toArrow()
            )
            schema = pa.schema(
                {
                    field.name: types.get(field.name, field.type)
                    for field in table.schema
                }
            )
            (tmp_path / f"cache/cache_pni_{year}").mkdir(parents=True)
            pq.write_table(
                table.cast(schema), tmp_path / f"cache/cache_pni_{year}/uf_AC.parquet"
            )
        return tmp_path / "cache"

    def test_import_is_idempotent_and_matches_prepared_doses(
        self, spark, cache, tmp_path, output
    ):
        for _ in range(2):
            profile_df = import_cache(spark, str(cache), output)
        assert rows(profile_df, "source_year", "doses", "group_names") == [
            ("2025", 1, 0),
            ("2026", 2, 1),
        ]
        stored_df = PreparedStore(spark, output).read()
        prepared_df = Study(spark, str(tmp_path / "data")).prepared_doses()
        assert stored_df.dtypes == prepared_df.dtypes
        assert rows(stored_df.drop("group_name")) == rows(
            prepared_df.drop("group_name")
        )
        assert [
            row[2] for row in read_csv_rows(f"{output}/analysis/monthly_series")
        ] == ["period", "2025-05", "2026-01"]

    def test_missing_required_column_reports_file_and_writes_nothing(
        self, spark, cache, output
    ):
        file = cache / "cache_pni_2026/uf_AC.parquet"
        pq.write_table(pq.read_table(file).drop_columns("tp_sexo_paciente"), file)
        with pytest.raises(
            MissingColumnError, match="cache_pni_2026/uf_AC.parquet.*co_sexo"
        ):
            import_cache(spark, str(cache), output)
        assert not list_data_files(output)


class TestReportsFromTheStore:
    @pytest.fixture(scope="class")
    def store_dir(self, spark, dirty_dir, tmp_path_factory) -> str:
        output_dir = str(tmp_path_factory.mktemp("store"))
        prepare_doses(spark, dirty_dir, output_dir)
        return output_dir

    @pytest.mark.parametrize("name", DOSE_REPORTS)
    def test_report_from_store_matches_report_from_register(
        self, spark, dirty_dir, store_dir, name
    ):
        actual_df = build_report_from_store(spark, store_dir, name, data_dir=dirty_dir)
        expected_df = discover_plans()[name](spark, dirty_dir)
        if name == "filtered_dose_view":
            expected_df = build_report_from_register(spark, dirty_dir, name)
        assert actual_df.dtypes == expected_df.dtypes
        for actual_row, expected_row in zip(
            rows(actual_df), rows(expected_df), strict=True
        ):
            assert actual_row == expected_row or actual_row == pytest.approx(
                expected_row
            )

    @pytest.mark.parametrize("streamed", [False, True])
    def test_reads_only_selected_partitions(self, spark, data, output, streamed):
        data_dir = data(doses=None)
        write_partitioned_table(
            data_dir, DOSES, [*TWO_YEAR_DOSES, dose(uf="SP", nu_idade_paciente="70")]
        )
        if streamed:
            streaming.PreparedDoses(spark, data_dir, output).catch_up()
        else:
            prepare_doses(spark, data_dir, output)
        assert PreparedStore(spark, output).slices() == [
            ("2025", "AC"),
            ("2025", "SP"),
            ("2026", "AC"),
        ]
        assert (
            load_or_prepare(
                Study(spark, data_dir), PreparedStore(spark, output)
            ).count()
            == 8
        )

        filter_args = (
            [2025],
            ["SP", "ZZ"],
            DoseFilter(region="Norte", age_bands=["30-39"]),
        )
        view_df = build_report_from_store(
            spark, output, "filtered_dose_view", *filter_args
        )
        assert rows(view_df, "source_state", "state", "dose_date") == [
            ("SP", "AC", date(2025, 5, 15))
        ]
        assert rows(view_df) == rows(
            build_report_from_register(
                spark, data_dir, "filtered_dose_view", *filter_args
            )
        )
        assert all(
            "source_year=2025/source_state=SP" in file for file in view_df.inputFiles()
        )
        assert (
            rows(build_report_from_store(spark, output, "monthly_series", states=[]))
            == []
        )

    def test_large_streamed_partition_is_split_across_files_and_fully_counted(
        self, spark, data, output, settings
    ):
        settings(
            {
                "spark.sql.files.maxPartitionBytes": "1m",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            }
        )
        data_dir = data(doses=None)
        large_batch = [
            dose(co_documento=record_id, uf="SP") for record_id in range(500)
        ]
        for file_index in range(8):
            write_file(
                Path(data_dir, f"doses/{file_index}.parquet"),
                DOSES,
                [*large_batch, dose()],
            )
        streaming.PreparedDoses(spark, data_dir, output).catch_up()

        series_df = build_report_from_store(
            spark, output, "monthly_series", states=["SP"]
        )
        assert rows(series_df, "period", "doses") == [("2025-05", 4000)]
        assert rows(
            build_report_from_store(spark, output, "monthly_series"), "period", "doses"
        ) == [("2025-05", 4008)]
        assert max(
            pq.read_metadata(file).num_rows for file in list_data_files(output)
        ) <= 2 * len(large_batch)

    @pytest.fixture(scope="class")
    @classmethod
    def asked_together(cls, spark, dirty_dir, store_dir) -> dict:
        return build_reports_from_store(
            spark, store_dir, list(DOSE_REPORTS), data_dir=dirty_dir
        )

    @pytest.mark.parametrize("name", DOSE_REPORTS)
    def test_batched_report_matches_standalone_report(
        self, spark, dirty_dir, store_dir, asked_together, name
    ):
        standalone_df = build_report_from_store(
            spark, store_dir, name, data_dir=dirty_dir
        )
        batched_df = asked_together[name]
        assert batched_df.dtypes == standalone_df.dtypes
        assert batched_df.sameSemantics(standalone_df) or rows(batched_df) == rows(
            standalone_df
        )

    def test_count_reports_share_one_scan_and_preserve_nulls_and_duplicates(
        self, spark, data, output
    ):
        null_fields = dict.fromkeys(
            ["sg_uf_paciente", "co_municipio_paciente", "ds_vacina_grupo_atendimento"]
        )
        doses = [
            dose(),
            dose(),
            dose(**null_fields),
            dose(dt_vacina="2025-13-45"),
            dose(uf="SP"),
        ]
        prepare_doses(spark, data(doses=[*doses, dose(nu_idade_paciente="70")]), output)
        names = [
            "monthly_series",
            "doses_by_state",
            "lowest_municipalities",
            "top_priority_groups",
        ]

        reports = build_reports_from_store(
            spark,
            output,
            names,
            states=["AC", "ZZ"],
            filters=DoseFilter(age_bands=["30-39"]),
        )
        (shared_input_files,) = {
            frozenset(report_df.inputFiles()) for report_df in reports.values()
        }
        assert shared_input_files.isdisjoint(
            PreparedStore(spark, output).read().inputFiles()
        )
        assert rows(reports["monthly_series"], "period", "doses") == [("2025-05", 3)]
        assert rows(reports["doses_by_state"], "pos", "state", "doses") == [
            (1, None, 1),
            (2, "AC", 3),
        ]
        assert rows(reports["lowest_municipalities"], "municipality", "doses") == [
            ("100001", 3)
        ]
        expected_groups = [(1, dose()["ds_vacina_grupo_atendimento"], 2), (2, None, 1)]
        assert (
            rows(reports["top_priority_groups"], "pos", "group_name", "doses")
            == expected_groups
        )

        for no_match_kwargs in ({"states": []}, {"filters": DoseFilter(year=1999)}):
            assert not any(
                map(
                    rows,
                    build_reports_from_store(
                        spark, output, names, **no_match_kwargs
                    ).values(),
                )
            )

    def test_batched_reports_raise_on_missing_store_or_unknown_name(
        self, spark, store_dir, output
    ):
        with pytest.raises(MissingInputError, match="no prepared store"):
            build_reports_from_store(spark, output, ["monthly_series", "age_histogram"])
        with pytest.raises(InputError, match="hospital_severity is no report"):
            build_reports_from_store(
                spark, store_dir, ["monthly_series", "hospital_severity"]
            )

    def test_standalone_report_raises_on_missing_store_or_unknown_name(
        self, spark, store_dir, output
    ):
        with pytest.raises(MissingInputError, match="no prepared store"):
            build_report_from_store(spark, output, "monthly_series")
        with pytest.raises(InputError, match="hospital_severity is no report"):
            build_report_from_store(spark, store_dir, "hospital_severity")
