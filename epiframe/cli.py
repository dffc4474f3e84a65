"""Command-line interface with one subcommand per job, plus ``report``, ``stream`` and ``list``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame

from epiframe import streaming
from epiframe.campaign import INFLUENZA, Campaign
from epiframe.codes import AGE_BANDS
from epiframe.dose_reports import (
    DOSE_REPORTS,
    build_report_from_register,
    build_report_from_store,
)
from epiframe.jobs.analysis import analysis_report
from epiframe.jobs.cache_import import import_cache
from epiframe.jobs.current_records import dose_register_upsert
from epiframe.jobs.dashboard import dashboard_export
from epiframe.jobs.lake import build_dose_lake
from epiframe.jobs.panels import consolidate_panels, national_panel, yearly_gap_analysis
from epiframe.jobs.prepare import (
    monthly_doses_export,
    prepare_doses,
    refresh_prepared_doses,
)
from epiframe.jobs.release import national_release
from epiframe.jobs.state_panels import STATES_PER_BATCH, append_state_panels
from epiframe.jobs.summaries import approx_people_vaccinated, report_filter_cube
from epiframe.jobs.validation import dose_validation
from epiframe.operators.filters import NO_FILTER, DoseFilter
from epiframe.plans import discover_plans
from epiframe.session import build_session
from epiframe.sources.csv_files import write_csv
from epiframe.sources.errors import InputError, reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.workspace import store_table

logger = logging.getLogger(__name__)

JOBS = {
    "build-lake": build_dose_lake,
    "validate": dose_validation,
    "prepare": prepare_doses,
    "import-cache": import_cache,
    "refresh": refresh_prepared_doses,
    "monthly-doses": monthly_doses_export,
    "national-panel": national_panel,
    "state-panels": append_state_panels,
    "yearly-analysis": yearly_gap_analysis,
    "consolidate": consolidate_panels,
    "release": national_release,
    "analysis": analysis_report,
    "dashboard": dashboard_export,
    "filter-cube": report_filter_cube,
    "people-sketches": approx_people_vaccinated,
    "current-records": dose_register_upsert,
}
STREAMS = {table.name: table for table in streaming.TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if the input is missing or invalid."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("epiframe").setLevel(logging.INFO)
    try:
        with reporting_unreadable_files():
            arguments.run(arguments)
    except InputError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.command]
    builders = {"campaign": _build_campaign, "filters": _build_dose_filter}
    _, *parameters = inspect.signature(job).parameters
    kwargs = {
        name: (
            builders[name](arguments) if name in builders else getattr(arguments, name)
        )
        for name in parameters
    }
    _show_table(job(build_session(), **kwargs), arguments.rows)


def _run_report(arguments: argparse.Namespace) -> None:
    report = _build_report(arguments)
    if arguments.output_dir is None:
        _show_table(report, arguments.rows)
    else:
        write = write_csv if arguments.format == "csv" else store_table
        write(report, join(arguments.output_dir, "reports", arguments.name))


def _build_report(arguments: argparse.Namespace) -> DataFrame:
    campaign = _build_campaign(arguments)
    filter_args = (arguments.years, arguments.states, _build_dose_filter(arguments))
    if arguments.store_dir is not None:
        store_dir = arguments.store_dir
        data_dir = arguments.data_dir
        return build_report_from_store(
            build_session(), store_dir, arguments.name, *filter_args, data_dir, campaign
        )
    if arguments.data_dir is None:
        raise InputError("A report needs --data or --store")
    if filter_args != (None, None, NO_FILTER):
        return build_report_from_register(
            build_session(), arguments.data_dir, arguments.name, *filter_args, campaign
        )
    plan = discover_plans()[arguments.name]
    kwargs = (
        {"campaign": campaign}
        if "campaign" in inspect.signature(plan).parameters
        else {}
    )
    return plan(build_session(), arguments.data_dir, **kwargs)


def _run_stream(arguments: argparse.Namespace) -> None:
    table = STREAMS[arguments.name](
        build_session(),
        arguments.data_dir,
        arguments.output_dir,
        _build_campaign(arguments),
    )
    table.run(arguments.every)
    _show_table(table.read(), arguments.rows)


def _list_commands(_: argparse.Namespace) -> None:
    for title, entries in (("Reports", discover_plans()), ("Streams", STREAMS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(
                f"  {name:<28}{'*' if name in DOSE_REPORTS else ' '} {_get_doc_summary(entry)}"
            )
    print("* also takes years, states, filters and a prepared store")


def _show_table(df: DataFrame, num_rows: int) -> None:
    if num_rows > 0:
        df.show(num_rows, truncate=40)


def _build_campaign(arguments: argparse.Namespace) -> Campaign:
    cli_values = {
        field.name: getattr(arguments, field.name) for field in fields(Campaign)
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in cli_values.items()
        if value
    }
    try:
        return replace(INFLUENZA, **overrides)
    except ValueError as error:
        raise InputError(str(error)) from error


def _build_dose_filter(arguments: argparse.Namespace) -> DoseFilter:
    return DoseFilter(
        arguments.source_states,
        arguments.region,
        arguments.age_bands,
        arguments.dose_year,
    )


def _get_doc_summary(entry: Callable) -> str:
    return inspect.getdoc(entry).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epiframe", description="Vaccination campaign analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable, parameters: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        _add_options(subparser, parameters)
        return subparser

    for name, job in JOBS.items():
        add_command(
            name,
            _get_doc_summary(job),
            _run_job,
            [*inspect.signature(job).parameters, "rows"],
        )

    parameters = [
        "data_dir",
        "store_dir",
        "years",
        "states",
        "campaign",
        "filters",
        "rows",
    ]
    report_parser = add_command(
        "report", "Show or write one report.", _run_report, parameters
    )
    report_parser.add_argument(
        "name",
        choices=discover_plans(),
        metavar="NAME",
        help="a report named by the list command",
    )
    report_parser.add_argument(
        "--output",
        dest="output_dir",
        metavar="DIR",
        help="write it to DIR/reports/NAME",
    )
    report_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")

    parameters = ["data_dir", "output_dir", "campaign", "rows"]
    stream_parser = add_command(
        "stream",
        "Keep a table current as register files land.",
        _run_stream,
        parameters,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "5 minutes"; else stop once caught up',
    )

    add_command(
        "list", "Name and describe all reports and streams.", _list_commands, []
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameters: Sequence[str]) -> None:
    """Add the CLI options that correspond to the given job parameters."""
    add = parser.add_argument
    if "data_dir" in parameters:
        required = "cache_dir" not in parameters and "store_dir" not in parameters
        add(
            "--data",
            dest="data_dir",
            metavar="DIR",
            required=required,
            help="the folder with the input tables",
        )
    if "cache_dir" in parameters:
        add(
            "--cache",
            dest="cache_dir",
            metavar="DIR",
            required=True,
            help="the folder with cache_pni_YEAR folders",
        )
    if "store_dir" in parameters:
        add(
            "--store",
            dest="store_dir",
            metavar="DIR",
            help="take the doses from this output folder's prepared store",
        )
    if "output_dir" in parameters:
        add(
            "--output",
            dest="output_dir",
            metavar="DIR",
            required=True,
            help="the folder that all outputs go below",
        )
    if "years" in parameters:
        add("--years", nargs="+", metavar="YEAR", help="source years (default: all)")
    if "states" in parameters:
        add("--states", nargs="+", metavar="STATE", help="source states (default: all)")
    if "resume" in parameters:
        add("--resume", action="store_true", help="keep what an earlier run finished")
    if "states_per_step" in parameters:
        add(
            "--states-per-step",
            type=int,
            default=STATES_PER_BATCH,
            metavar="N",
            help="states that are stored at once",
        )
    if "rows" in parameters:
        add(
            "--rows",
            type=int,
            default=20,
            help="how many rows of the result to print (default: 20)",
        )
    if "filters" in parameters:
        add = parser.add_argument_group("filters on doses").add_argument
        add(
            "--source-states",
            nargs="+",
            metavar="STATE",
            help="states where the dose was filed",
        )
        add("--region", help="region of residence")
        add(
            "--age-bands",
            nargs="+",
            choices=AGE_BANDS,
            default=(),
            metavar="BAND",
            help="such as 0-4 or 60+",
        )
        add(
            "--dose-year",
            type=int,
            metavar="YEAR",
            help="calendar year of the dose date",
        )
    if "campaign" in parameters:
        add = parser.add_argument_group(
            "campaign (default: influenza, May 2025 to May 2026)"
        ).add_argument
        add("--first-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
        add("--last-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
        add("--vaccine-keywords", nargs="+", metavar="WORD")
        add("--excluded-keywords", nargs="+", metavar="WORD")
        add("--diagnoses", nargs="+", metavar="ICD_PREFIX")
        add("--broad-diagnoses", nargs="+", metavar="ICD_PREFIX")
