"""Run the study, individual jobs, loads, merges and streams on a vehicle registry.

A TABLE is a Parquet path if it contains a slash, and a catalog name otherwise. Its columns may
use registry names, like electric_range, or CSV headers, like "Electric Range".
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltscope.plans.index import JOBS
from voltscope.registry import pricing
from voltscope.registry.cleaning import clean_registry
from voltscope.registry.schema import UPLOAD_LAYOUT, rename_from_titles
from voltscope.registry.study import run_study
from voltscope.registry.upkeep import RangeSummary, merge_feed, initialize_registry
from voltscope.runtime import build_session, small_frame
from voltscope.sources.csv_uploads import load_uploads
from voltscope.sources.keyed import KeyedTable
from voltscope.sources.stored import StoredTable, open_table, list_unused_folders
from voltscope.streaming.counts import (
    DailyMissingCounts,
    MonthlyRegistrations,
    TopCities,
)
from voltscope.streaming.feed import DEFAULT_BATCH_BYTES, read_feed
from voltscope.streaming.records import CleanRecords, PriceScores
from voltscope.streaming.vehicles import CountyRanges, CurrentVehicles

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

STREAMS = {
    "clean-records": CleanRecords,
    "price-scores": PriceScores,
    "current-vehicles": CurrentVehicles,
    "county-ranges": CountyRanges,
    "monthly-registrations": MonthlyRegistrations,
    "top-cities": TopCities,
    "missing-counts": DailyMissingCounts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voltscope").setLevel(logging.INFO)
    result_df = options.command(spark or build_session("voltscope"), options)
    result_df.show(options.rows, truncate=options.width)


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the full study and write all results."""
    registrations_df = _read_registry(spark, options)
    return run_study(
        registrations_df, options.output, options.database, resume=options.resume
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed jobs on a folder of Parquet tables."""
    result_df = JOBS[options.job](spark, options.data)
    return (
        StoredTable(spark, options.output).replace(result_df)
        if options.output
        else result_df
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV uploads into a typed table and quarantine malformed lines."""
    table = StoredTable(spark, options.output, options.name)
    quarantine = StoredTable(spark, options.quarantine)
    return load_uploads(spark, options.uploads, UPLOAD_LAYOUT, table, quarantine)


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean the registry and write the result."""
    table = StoredTable(spark, options.output, options.name)
    return table.replace(clean_registry(_read_registry(spark, options)))


def _estimate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a price estimate for every vehicle with a range and a model year."""
    registrations_df = _read_registry(spark, options)
    if options.fit:
        pricing.publish_price_estimator(registrations_df, options.model)
    estimates_df = pricing.estimate_prices(registrations_df, options.model)
    return StoredTable(spark, options.output, options.name).replace(estimates_df)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the change feed into a registry table, initialized from --registry on the first run."""
    registry = KeyedTable(spark, options.output, options.name)
    if not registry.exists():
        initialize_registry(registry, _read_registry(spark, options))
    return merge_feed(registry, open_table(spark, options.feed))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply any subset of the feed to the range summary, initialized from --registry."""
    summary = RangeSummary(spark, options.output)
    if not summary.ledger.exists():
        summary.start(_read_registry(spark, options))
    return summary.add_messages(open_table(spark, options.feed))


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream feed files from a folder. Rerun with the same --output to resume."""
    job = STREAMS[options.stream](spark, options.output)
    if isinstance(job, PriceScores) and options.registry:
        job.ensure_model(_read_registry(spark, options))
    feed_df = read_feed(spark, options.feed, options.batch_bytes)
    job.start(feed_df, options.every, options.partitions).awaitTermination()
    return job.result()


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a stored table's unused folders without deleting them."""
    folders = [(folder,) for folder in list_unused_folders(spark, options.table)]
    folders_df = small_frame(spark, folders, "folder string")
    return (
        StoredTable(spark, options.output).replace(folders_df)
        if options.output
        else folders_df
    )


def _read_registry(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.registry:
        raise SystemExit("The first run needs --registry")
    return rename_from_titles(open_table(spark, options.registry))


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs that 'run' accepts.").set_defaults(
        command=None
    )
    shared_args = {
        "--registry": {"metavar": "TABLE", "help": "the registrations"},
        "--feed": {"metavar": "TABLE", "help": "the change feed"},
        "--data": {"metavar": "FOLDER", "help": "holds the tables as <name>.parquet"},
        "--uploads": {
            "metavar": "PATH",
            "help": "a CSV file, a folder of them, or a glob",
        },
        "--output": {"metavar": "FOLDER", "help": "where the result is stored"},
        "--table": {
            "metavar": "FOLDER",
            "help": "a table that this library has stored",
        },
        "--quarantine": {"metavar": "FOLDER", "help": "where broken lines are stored"},
        "--model": {"metavar": "FOLDER", "help": "where the price model is stored"},
        "--name": {"help": "also publish the result as this catalog table"},
        "--database": {
            "help": "also publish the results as tables of this catalog database"
        },
    }

    def add_command(
        name: str, command: Command, required: str, optional: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        for flag in [*required.split(), *optional.split()]:
            subparser.add_argument(
                flag, required=flag in required.split(), **shared_args[flag]
            )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        subparser.set_defaults(command=command, width=40)
        return subparser

    study = add_command(
        "study", _study, required="--registry --output", optional="--database"
    )
    study.add_argument(
        "--resume", action="store_true", help="keep what the last run has stored"
    )

    add_command(
        "load", _load, required="--uploads --output --quarantine", optional="--name"
    )
    add_command("clean", _clean, required="--registry --output", optional="--name")
    add_command(
        "merge", _merge, required="--feed --output", optional="--registry --name"
    )
    add_command("refresh", _refresh, required="--feed --output", optional="--registry")

    add_command(
        "unused", _unused, required="--table", optional="--output"
    ).set_defaults(width=0)

    run = add_command("run", _run, required="--data", optional="--output")
    run.add_argument("job", choices=JOBS, metavar="JOB")

    estimate = add_command(
        "estimate", _estimate, required="--registry --model --output", optional="--name"
    )
    estimate.add_argument(
        "--fit", action="store_true", help="fit and store a new model first"
    )

    stream = add_command(
        "stream", _stream, required="--feed --output", optional="--registry"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--partitions", type=int, help="tasks per batch, fixed at the first start"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="how much a batch may read",
    )
    return parser
