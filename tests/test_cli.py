import pytest

from epiframe.cli import JOBS, main
from epiframe.plans import discover_plans
from epiframe.sources.schemas import DOSES
from tests.support.comparison import read_csv_rows
from tests.support.tables import dose, write_partitioned_table


def test_list_prints_all_reports(capsys):
    assert main(["list"]) == 0
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= set(discover_plans())


@pytest.mark.parametrize("command", [*JOBS, "report", "stream"])
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
class TestRuns:
    def test_job_applies_year_state_and_campaign_options(self, data, output):
        doses = [
            dose(),
            dose(uf="SP"),
            dose(ano="2026"),
            dose(ds_vacina="Haemophilus influenzae"),
        ]
        options = [
            "--years",
            "2025",
            "--states",
            "AC",
            "--excluded-keywords",
            "haemophilus",
        ]
        assert (
            main(
                [
                    "national-panel",
                    "--data",
                    data(doses=doses),
                    "--output",
                    output,
                    *options,
                ]
            )
            == 0
        )
        assert main(["consolidate", "--output", output]) == 0
        assert read_csv_rows(f"{output}/consolidated_panel")[1:] == [
            ["2025", "AC", "2025", "5", "2025-05", "1", "0", "0"]
        ]

    def test_all_jobs_can_share_output_directory(self, data, output):
        data_dir = data(doses=[dose()])
        for command in JOBS:
            source_args = {
                "consolidate": [],
                "import-cache": ["--cache", data_dir],
            }.get(command, ["--data", data_dir])
            assert main([command, *source_args, "--output", output, "--rows", "0"]) == 0

    def test_report_prints_to_stdout_or_writes_csv(self, data, output, capsys):
        command = [
            "report",
            "monthly_series",
            "--data",
            data(doses=[dose(), dose(dt_vacina="2025-04-01")]),
        ]
        assert main(command) == 0
        assert "2025-05" in capsys.readouterr().out
        assert main([*command, "--first-day", "2025-04-01", "--output", output]) == 0
        assert [
            row[2] for row in read_csv_rows(f"{output}/reports/monthly_series")
        ] == ["period", "2025-04", "2025-05"]

    def test_report_applies_filters_or_rejects_them_when_unsupported(
        self, data, output, caplog
    ):
        options = [
            "--data",
            data(doses=[dose(), dose(uf="SP")]),
            "--output",
            output,
            "--source-states",
            "AC",
        ]
        assert main(["report", "filtered_dose_view", *options]) == 0
        assert [
            row[0] for row in read_csv_rows(f"{output}/reports/filtered_dose_view")
        ] == ["source_state", "AC"]
        assert main(["report", "hospital_severity", *options]) == 1
        assert "takes no filters" in caplog.text

    def test_dose_report_filters_raw_data_and_store_identically(self, data, output):
        data_dir = data(
            doses=[
                dose(),
                dose(uf="SP"),
                dose(ano="2026"),
                dose(nu_idade_paciente="70"),
            ]
        )
        assert (
            main(["prepare", "--data", data_dir, "--output", output, "--rows", "0"])
            == 0
        )
        options = [
            "--output",
            output,
            "--years",
            "2025",
            "--states",
            "AC",
            "--age-bands",
            "30-39",
        ]
        for source_args in (["--data", data_dir], ["--store", output]):
            assert main(["report", "monthly_series", *source_args, *options]) == 0
            assert read_csv_rows(f"{output}/reports/monthly_series")[1:] == [
                ["2025", "5", "2025-05", "1", "1"]
            ]

    def test_stream_requires_directory_source(self, data, output, caplog):
        assert (
            main(
                [
                    "stream",
                    "person_status",
                    "--data",
                    data(doses=[dose()]),
                    "--output",
                    output,
                ]
            )
            == 1
        )
        assert "needs a folder" in caplog.text

    def test_stream_processes_available_data_and_exits(self, data, output, capsys):
        data_dir = data(doses=None)
        write_partitioned_table(data_dir, DOSES, [dose()])
        assert (
            main(["stream", "prepared_doses", "--data", data_dir, "--output", output])
            == 0
        )
        assert "Norte" in capsys.readouterr().out

    def test_missing_input_logs_error_and_returns_nonzero_exit_code(
        self, data, output, caplog
    ):
        assert main(["prepare", "--data", data(doses=None), "--output", output]) == 1
        assert "No doses table" in caplog.text
