"""Command-line interface. A failed data check exits with status 1 and prints the check's name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from waybill.catalog import JOBS, JOBS_BY_TOPIC
from waybill.errors import DataCheckError, StageFailedError
from waybill.history import compaction
from waybill.plans import (
    daily,
    etl,
    extracts,
    model_tests,
    models,
    synthetic,
    transfers,
)
from waybill.session import build_session
from waybill.sources import csv_extract, tables
from waybill.sources.database import Database, Ranges
from waybill.streaming import feeds
from waybill.streaming.runtime import await_queries

Arguments = argparse.Namespace

_OPTIONS = {
    "job": {"choices": JOBS, "metavar": "JOB", "help": "a name from the list command"},
    "stream": {"choices": feeds.STREAMS},
    "statement": {"help": "SQL that names the models"},
    "--source": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--target": {"required": True, "help": "folder that receives the outputs"},
    "--landing": {"required": True, "help": "folder in which the files arrive"},
    "--keep-in": {
        "help": "folder for what the job stores; by default a new shared folder"
    },
    "--output": {
        "help": "new folder for the result as Parquet; by default its start is printed"
    },
    "--intake": {
        "action": "store_true",
        "help": "read the intake in place of the stored tables",
    },
    "--register-in": {
        "metavar": "SCHEMA",
        "help": "enter the models in this catalog schema",
    },
    "--run-id": {
        "help": "the id of a stopped run resumes it; by default a new run starts"
    },
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the same day resumes its run",
    },
    "--dataset": {
        "required": True,
        "help": "folder of a dataset by region, year and month",
    },
    "--rows-per-file": {"type": int, "default": compaction.ROWS_PER_FILE},
    "--attempts": {"type": int, "default": daily.DailyRun.max_attempts},
    "--retry-wait": {
        "type": float,
        "default": daily.DailyRun.retry_wait_seconds,
        "metavar": "S",
    },
    "--shipments": {"type": int, "default": synthetic.DEFAULT_SHIPMENT_COUNT},
    "--customers": {"type": int, "default": synthetic.DEFAULT_CUSTOMER_COUNT},
    "--seed": {"type": int, "default": synthetic.SEED},
    "--loaded-at": {"type": datetime.fromisoformat, "default": synthetic.LOAD_TIME},
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--properties": {
        "type": Path,
        "help": "JSON file with JDBC options, such as the password",
    },
    "--enforce-keys": {
        "action": "store_true",
        "help": "declare primary and foreign keys",
    },
    "--ranges": {
        "nargs": 4,
        "default": Ranges(),
        "metavar": ("COLUMN", "LOWER", "UPPER", "N"),
    },
    "--every": {"help": 'run for good, with a batch this often, as in "1 minute"'},
    "--slack": {
        "help": 'promise that no new row lands further out of order, as in "2 days"'
    },
}


def _read_star_schema(spark: SparkSession, given: Arguments) -> tables.Star:
    return (tables.read_intake_star if given.intake else tables.read_star)(
        spark, given.source
    )


def _make_database(spark: SparkSession, given: Arguments) -> Database:
    properties = json.loads(given.properties.read_text()) if given.properties else {}
    return Database(spark, given.url, properties)


def _run(spark: SparkSession, given: Arguments) -> None:
    """Run a registered job and print its result or write it to Parquet."""
    job = JOBS[given.job]
    accepts_target = "target" in inspect.signature(job).parameters
    result = job(
        spark, given.source, **({"target": given.keep_in} if accepts_target else {})
    )
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(50, truncate=False)


def _etl(spark: SparkSession, given: Arguments) -> None:
    """Clean, validate, transform and publish shipments; print the carrier and regional reports."""
    outputs = etl.run_etl(_read_star_schema(spark, given), given.target)
    outputs.carrier_report.show(truncate=False)
    outputs.regional_report.show(truncate=False)


def _models(spark: SparkSession, given: Arguments) -> None:
    """Build the enriched shipments and the performance mart."""
    models.build_models(spark, given.source, given.target, given.intake)
    if given.register_in:
        models.register_models(spark, given.target, given.register_in)


def _test_models(spark: SparkSession, given: Arguments) -> None:
    """Run data tests against previously built models."""
    published_models = models.open_models(spark, given.target)
    model_tests.run_model_tests(published_models, given.target).show(truncate=False)


def _query(spark: SparkSession, given: Arguments) -> None:
    """Run a SQL statement against previously built models."""
    models.open_models(spark, given.target)
    spark.sql(given.statement).show(50, truncate=False)


def _report_daily_run(run: daily.DailyRun, given: Arguments) -> None:
    retry_options = {
        "max_attempts": given.attempts,
        "retry_wait_seconds": given.retry_wait,
    }
    replace(run, register_in=given.register_in, **retry_options).run()
    run.report().show(truncate=False)


def _daily(spark: SparkSession, given: Arguments) -> None:
    """Run the ETL job, the models and their tests, with retries."""
    run_id = given.run_id or uuid.uuid4().hex
    _report_daily_run(daily.DailyRun(spark, given.source, given.target, run_id), given)


def _daily_from_database(spark: SparkSession, given: Arguments) -> None:
    """Extract the source tables from a database, then run the daily pipeline, with retries."""
    database = _make_database(spark, given)
    ranges = Ranges(*given.ranges)
    _report_daily_run(
        daily.DailyRun.from_database(database, given.target, given.day, ranges=ranges),
        given,
    )


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Compact the small files of a partitioned dataset without changing its data."""
    compaction.compact_dataset(spark, given.dataset, given.rows_per_file).show(
        50, truncate=False
    )


def _generate(spark: SparkSession, given: Arguments) -> None:
    """Populate a new environment with synthetic tables and their CSV extract."""
    sizes = (given.shipments, given.customers)
    star = synthetic.generate_environment(
        spark, given.target, *sizes, given.seed, given.loaded_at
    )
    tables.row_counts(**star._asdict()).show()


def _load_database(spark: SparkSession, given: Arguments) -> None:
    """Recreate the four source tables in a database and verify them."""
    database = _make_database(spark, given)
    transfers.database_bulk_load(
        spark, given.source, database, given.enforce_keys
    ).show()


def _extract_database(spark: SparkSession, given: Arguments) -> None:
    """Extract the four source tables from a database for use as job input."""
    ranges = {"shipments": Ranges(*given.ranges)}
    star = transfers.extract_tables(_make_database(spark, given), given.target, ranges)
    tables.row_counts(**star._asdict()).show()


def _load_csv(spark: SparkSession, given: Arguments) -> None:
    """Load a directory of CSV extract files, quarantining invalid lines."""
    lines = csv_extract.read_lines(spark, given.landing)
    carriers = tables.read_table(spark, given.source, "carriers")
    tables.row_counts(
        **extracts.load_lines(lines, carriers, given.target)._asdict()
    ).show()


def _stream(spark: SparkSession, given: Arguments) -> None:
    """Start or resume a streaming job on a landing directory."""
    paths = (given.landing, given.source, given.target)
    await_queries(
        feeds.start_stream(spark, given.stream, *paths, given.every, given.slack)
    )


_COMMANDS = {
    "run": (_run, "job --source --keep-in --output"),
    "etl": (_etl, "--source --target --intake"),
    "models": (_models, "--source --target --intake --register-in"),
    "test-models": (_test_models, "--target"),
    "daily": (
        _daily,
        "--source --target --run-id --attempts --retry-wait --register-in",
    ),
    "daily-from-database": (
        _daily_from_database,
        "--url --properties --ranges --target --day --attempts --retry-wait --register-in",
    ),
    "query": (_query, "statement --target"),
    "compact": (_compact, "--dataset --rows-per-file"),
    "generate": (_generate, "--target --shipments --customers --seed --loaded-at"),
    "load-database": (_load_database, "--source --url --properties --enforce-keys"),
    "extract-database": (_extract_database, "--target --url --properties --ranges"),
    "load-csv": (_load_csv, "--landing --source --target"),
    "stream": (_stream, "stream --landing --source --target --every --slack"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "waybill", description="Shipment data jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that the run command knows.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _list_jobs() -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a session if ``spark`` is not given."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(f"waybill {args.command}"), args)
    except (DataCheckError, StageFailedError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
