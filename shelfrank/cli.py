"""Command-line interface. Each job is a subcommand whose parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    backtest,
    end_to_end,
    evaluation,
    explanation,
    features,
    impressions,
    inputs,
    pair_log,
    scoring,
    screening,
    sessions,
    signals,
    terms,
    training,
)
from shelfrank.session import build_session
from shelfrank.streaming import enrichment, lists, totals

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    end_to_end,
    inputs,
    signals,
    pair_log,
    sessions,
    impressions,
    terms,
    features,
    screening,
    training,
    scoring,
    evaluation,
    explanation,
    backtest,
    totals,
    enrichment,
    lists,
)

JOBS: dict[str, Job] = {
    job.__name__: job for module in _JOB_MODULES for job in module.JOBS
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
    purpose: str = "Learn to rank shop search results.",
) -> None:
    """Run the job named in ``argv`` and show or save the resulting DataFrame."""
    args = _build_parser(jobs, purpose).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = {"spark.log.level": "WARN"} | dict(
        entry.split("=", 1) for entry in args.conf
    )
    spark = spark or build_session(args.master, spark_conf)

    job, job_args = jobs[args.job], vars(args) | {"spark": spark}
    result_df = job(
        **{
            name: (
                spark.read.parquet(job_args[name])
                if p.annotation is DataFrame
                else job_args[name]
            )
            for name, p in inspect.signature(job).parameters.items()
            if name in job_args
        }
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)


def _build_parser(jobs: Mapping[str, Job], purpose: str) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of all jobs")
    group.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="else print this many"
    )
    group.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    group.add_argument(
        "--conf", metavar="KEY=VALUE", action="append", default=[], help="for Spark"
    )

    parser = argparse.ArgumentParser("shelfrank", description=purpose)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a scalar or DataFrame parameter.

    Other types, such as a tuning grid, can only be passed through the Python API.
    """
    flag = f"--{parameter.name}".replace("_", "-")
    default = parameter.default
    param_type = (
        get_args(parameter.annotation)[0] if default is None else parameter.annotation
    )
    if param_type is DataFrame:
        parser.add_argument(flag, metavar="PATH", required=True, help="a Parquet table")
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif param_type in (str, int, float) and default is parameter.empty:
        parser.add_argument(flag, type=param_type, required=True)
    elif param_type in (str, int, float):
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(flag, type=param_type, default=default, help=help_text)
