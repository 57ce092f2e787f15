"""Command-line interface with one subcommand per job and the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from thermocast.jobs import JOBS, Job
from thermocast.plans.release import GatesFailed
from thermocast.session import get_session
from thermocast.settings import CO2_PATH, TEMPERATURE_PATH
from thermocast.sources.folders import read_series_folders
from thermocast.sources.inputs import Inputs
from thermocast.sources.model_store import ModelStore
from thermocast.sources.store import read_saved
from thermocast.streaming.runner import Pace

EXIT_GATES_FAILED = 1
EXIT_REFUSED = 2


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_job_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    argument_kwargs = {"default": option.default, "help": "default: %(default)s"}
    if option.default is option.empty:
        argument_kwargs = {"required": True}
    if option.annotation is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as every '5 minutes'",
        )
    elif option.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(option.annotation) is Sequence:
        parser.add_argument(flag, nargs="+", metavar="NAME", **argument_kwargs)
    else:
        value_type, *_ = get_args(option.annotation) or [option.annotation]
        parser.add_argument(flag, type=value_type, **argument_kwargs)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    input_group = parser.add_argument_group("input")
    input_group.add_argument(
        "--data-dir", help="folder of the input tables, each as <name>.parquet"
    )
    input_group.add_argument(
        "--from-store",
        metavar="STORE",
        help="take histories, models and records from a model store",
    )
    input_group.add_argument(
        "--months-table",
        metavar="TABLE",
        help="take histories from a stored frame or monthly table",
    )
    input_group.add_argument(
        "--responses-table",
        metavar="TABLE",
        help="take response documents from a stored table",
    )
    input_group.add_argument(
        "--series-folders",
        metavar="ROOT",
        help="take the CSV files from ROOT/<series_id>/",
    )
    input_group.add_argument(
        "--temperature-path",
        default=TEMPERATURE_PATH,
        help="in a series' folder: %(default)s",
    )
    input_group.add_argument(
        "--co2-path", default=CO2_PATH, help="in a series' folder: %(default)s"
    )
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--export", metavar="PATH", help="write the whole result to this new folder"
    )
    result_group.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="of the export",
    )
    result_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="without an export, print this many rows",
    )
    spark_group = parser.add_argument_group("Spark")
    spark_group.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="thermocast", description="Prepare, model and forecast monthly series."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    common_parser = _build_common_parser()
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        if "out_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--out-dir",
                required=True,
                help="folder for the tables that the job writes",
            )
        for option in _get_job_options(job):
            _add_job_option(job_parser, option)
    return parser


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    tables = {}
    if args.from_store:
        tables.update(ModelStore(spark, args.from_store).as_inputs().tables)
    if args.months_table:
        tables["months"] = read_saved(spark, args.months_table)
    if args.responses_table:
        tables["forecast_responses"] = read_saved(spark, args.responses_table)
    if args.series_folders:
        paths = args.temperature_path, args.co2_path
        tables["data_files"] = read_series_folders(spark, args.series_folders, *paths)
    return Inputs(args.data_dir, tables)


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    kwargs = {"out_dir": args.out_dir} if "out_dir" in args else {}
    for option in _get_job_options(job):
        if option.annotation is Pace:
            kwargs[option.name] = Pace(args.files_per_batch, args.every)
        else:
            kwargs[option.name] = getattr(args, option.name)
    return kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("thermocast").setLevel(logging.INFO)
    job = JOBS[args.job]
    spark = get_session(f"thermocast {args.job}", dict(args.conf))
    try:
        result_df = job(
            spark, _build_inputs(spark, args), **_build_job_kwargs(job, args)
        )
    except (GatesFailed, ValueError, AnalysisException) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return EXIT_GATES_FAILED if isinstance(error, GatesFailed) else EXIT_REFUSED
    if args.export:
        result_df.write.option("header", True).save(args.export, args.format)
    elif args.show:
        result_df.show(args.show, truncate=40)
    return 0
