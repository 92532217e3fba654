"""Run one job: ``python -m shelfrank JOB --data DIR [--store DIR] [--output DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from shelfrank.jobs import JOBS
from shelfrank.session import build_session
from shelfrank.sources.store import Store

# Maps the type annotation of a job's keyword-only parameter to its ``add_argument`` kwargs.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job and two for inspecting a store."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Run a ranking or learning job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job)
        command.set_defaults(run=partial(_run_job, job))
        command.add_argument(
            "--data", dest="data_dir", required=True, help="the input tables"
        )
        command.add_argument(
            "--store", dest="store_dir", help="the tables that jobs publish"
        )
        command.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
    for name, handler in {"show_log": _show_log, "show_unused": _show_unused}.items():
        command = _add_command(subparsers, name, handler)
        command.set_defaults(run=handler)
        command.add_argument("--store", dest="store_dir", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse CLI arguments and run the subcommand using the active Spark session or a new one."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    options.pop("run")(SparkSession.getActiveSession() or build_session(), **options)


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    """Add a subcommand with the handler's docstring and one option per keyword-only parameter."""
    description = inspect.getdoc(handler)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option in inspect.signature(handler).parameters.values():
        if option.kind is option.KEYWORD_ONLY:
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_OPTION_KWARGS_BY_TYPE[option.annotation],
            )
    return command


def _run_job(job: Callable, spark: SparkSession, output: str | None, **options) -> None:
    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _show_log(spark: SparkSession, store_dir: str) -> None:
    """Show a store's latest run log entries and their metrics."""
    Store(spark, store_dir).run_log().orderBy("version", ascending=False).show(
        truncate=False
    )


def _show_unused(spark: SparkSession, store_dir: str) -> None:
    """List the directories in a store that its current tables no longer reference."""
    for folder in Store(spark, store_dir).unused_folders():
        print(folder)


if __name__ == "__main__":
    main()
