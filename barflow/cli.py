"""Command-line interface: ``python -m barflow <job> --input <folder> --output <folder>``."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barflow.plans import (
    cleaning,
    dashboard,
    evaluation,
    features,
    indicators,
    ingest,
    linear,
    lstm,
    offline,
    profiling,
    sarima,
    training_data,
)
from barflow.session import build_session
from barflow.sources.output import Output
from barflow.sources.scratch import working_data
from barflow.streaming import bar_log, forecasts, polled_dashboard, trade_bars, upkeep
from barflow.streaming.pace import Pace

Jobs = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (
    ingest,
    cleaning,
    profiling,
    indicators,
    features,
    training_data,
    linear,
    sarima,
    lstm,
    offline,
    evaluation,
    dashboard,
    upkeep,
    bar_log,
    forecasts,
    polled_dashboard,
    trade_bars,
)

# Job parameters exposed as CLI options for the jobs that accept them.
JOB_OPTIONS = {
    "features_dir": {
        "help": "train on this saved CSV feature table instead of deriving one"
    },
    "run_stamp": {"help": "archive the report under this yyyyMMdd_HHmmss stamp"},
    "shards": {"type": int, "help": "how many parts of the data train side by side"},
    "steps": {"type": int, "help": "how many bars to forecast"},
    "tape_goes_on": {
        "action": "store_true",
        "help": "leave the last minutes' bars open",
    },
}


def jobs() -> Jobs:
    """Return all jobs by name: public job-module functions that take ``(spark, data_dir)``."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(available: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in available.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        command.add_argument(
            "--output", required=True, help="the folder for results and reports"
        )
        for option in sorted(JOB_OPTIONS.keys() & parameters.keys()):
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag, default=parameters[option].default, **JOB_OPTIONS[option]
            )
        if "pace" in parameters:
            command.add_argument(
                "--live", action="store_true", help="run until asked to stop"
            )
            command.add_argument(
                "--refresh-seconds", type=int, default=Pace.refresh_seconds
            )
            command.add_argument(
                "--files-per-batch", type=int, help="work off a backlog in steps"
            )
    return parser


def _parse_pace(args: argparse.Namespace) -> Pace:
    trigger_config = Pace(args.live, args.refresh_seconds, args.files_per_batch)
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: trigger_config.stop.set())
    return trigger_config


@working_data()
def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run a job. If it does not write its own output, save its result under the job name."""
    available = available or jobs()
    args = _build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    spark = build_session(f"barflow {args.job}")

    job = available[args.job]
    parameters = inspect.signature(job).parameters
    options = {name: getattr(args, name) for name in JOB_OPTIONS if name in parameters}
    if "pace" in parameters:
        options["pace"] = _parse_pace(args)
    if "output_dir" in parameters:
        job(spark, args.input, args.output, **options)
    else:
        result_df = job(spark, args.input, **options)
        Output.at(spark, args.output).save(args.job, result_df)
