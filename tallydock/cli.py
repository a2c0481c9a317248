"""Command-line interface. See ``python -m tallydock --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydock.campaign.tables import CUSTOMERS, EVENTS, OFFERS, read_campaign
from tallydock.freight import checks, ingest, load, warehouse
from tallydock.freight.export import STANDARD_RULES
from tallydock.freight.tables import EXPORT_LAYOUT, EXPORT_SCHEMA, read_stored
from tallydock.operators.cleaning import TextCleaningRules
from tallydock.operators.constraints import IntegrityError
from tallydock.plans.registry import discover_jobs
from tallydock.session import build_session
from tallydock.sources.csv import read_csv
from tallydock.sources.jdbc import SETTING_PREFIX, get_configured_database
from tallydock.sources.store import TableStore
from tallydock.streaming import campaign, freight
from tallydock.streaming.source import read_parquet_stream

_OPTION_TYPES = {"int": int, "str": str, "date": date.fromisoformat}
_OPTION_TYPES |= {f"{name} | None": parse for name, parse in _OPTION_TYPES.items()}
_STREAMS = (
    "csv",
    "entities",
    "shipments",
    "events",
    "offer-summary",
    "offer-influence",
    "activity",
)


def _parse_key_value_args(arguments: Sequence[str]) -> dict[str, str]:
    if not all("=" in argument for argument in arguments):
        raise SystemExit(f"Expected NAME=VALUE, but got {' '.join(arguments)}")
    return dict(argument.split("=", 1) for argument in arguments)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    store = TableStore(spark, args.target)
    fill_values = (
        STANDARD_RULES.filled if args.fill is None else _parse_key_value_args(args.fill)
    )
    rules = TextCleaningRules(tuple(args.title_case), fill_values)
    layout = replace(EXPORT_LAYOUT, date_format=args.date_format)
    if args.mode == "per-file":
        load.load_files_strictly(read_csv(spark, args.input, layout), store, rules)
        load.batch_outcomes(store).show(100, truncate=False)
        return 0 if store.read(load.BATCHES).filter("NOT accepted").isEmpty() else 1
    if args.mode != "database":
        ingest.load_csv(
            args.input,
            store,
            rules,
            layout,
            args.mode,
            args.namespace,
            args.load_id,
            args.strict,
        )
    elif database := get_configured_database(spark):
        ingest.load_csv_to_database(
            args.input, store, database, rules, layout, args.strict
        )
    else:
        raise SystemExit(f"--mode database needs the setting {SETTING_PREFIX}url")
    warehouse.compute_partition_totals(store).orderBy(
        "table_name", "partition_name"
    ).show(100, truncate=False)
    return 0


def _run_validation(spark: SparkSession, args: argparse.Namespace) -> int:
    report_store = TableStore(spark, args.target)
    passed = checks.run_quality_gate(read_stored(spark, args.warehouse), report_store)
    report_store.read("validation").orderBy("check_name").show(truncate=False)
    print("passed" if passed else "failed")
    return 0 if passed else 1


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    sink_options = {"store": TableStore(spark, args.target), "interval": args.interval}
    if args.stream == "csv":
        return freight.ingest_csv(args.input, **sink_options)
    if args.stream in ("entities", "shipments"):
        job = (
            freight.split_entities
            if args.stream == "entities"
            else freight.track_shipments
        )
        return job(
            read_parquet_stream(spark, args.input, EXPORT_SCHEMA), **sink_options
        )
    events = read_parquet_stream(spark, args.input, EVENTS.schema)
    if args.stream == "activity":
        return campaign.count_activity(events, **sink_options)
    if not args.campaign:
        raise SystemExit(f"The stream {args.stream} needs --campaign")
    if args.stream == "events":
        return campaign.ingest_events(
            events,
            read_campaign(spark, args.campaign, CUSTOMERS, OFFERS),
            **sink_options,
        )
    job = (
        campaign.summarize_offers
        if args.stream == "offer-summary"
        else campaign.detect_influence
    )
    return job(events, **read_campaign(spark, args.campaign, OFFERS), **sink_options)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    _start_stream(spark, args).awaitTermination()
    return 0


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job parameters that can be parsed from CLI options, skipping the session and data directory."""
    return [
        p
        for p in list(inspect.signature(job).parameters.values())[2:]
        if p.annotation in _OPTION_TYPES
    ]


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = discover_jobs()[args.job]
    result = job(
        spark,
        args.data_dir,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallydock", description="Warehouse and campaign jobs on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load_parser = subparsers.add_parser(
        "load", help="load a folder of CSV exports into a warehouse"
    )
    load_parser.set_defaults(handler=_run_load)
    load_parser.add_argument("input", help="folder of CSV files")
    load_parser.add_argument("target", help="folder of the warehouse")
    load_parser.add_argument(
        "--mode",
        choices=[*ingest.MODES, "per-file", "database"],
        default="replace",
        help="how the export meets the warehouse; per-file loads each file on its own, all or nothing; "
        "database replaces it and goes on into a JDBC database that enforces the references",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line or record, changing no table",
    )
    load_parser.add_argument(
        "--title-case", nargs="*", default=STANDARD_RULES.title_cased, metavar="COLUMN"
    )
    load_parser.add_argument(
        "--fill", nargs="*", metavar="COLUMN=VALUE", help="values for missing text"
    )
    load_parser.add_argument(
        "--date-format", help="a Spark date pattern such as dd/MM/yyyy; ISO by default"
    )
    load_parser.add_argument(
        "--namespace",
        default="logistics",
        help="database in which to register the tables",
    )
    load_parser.add_argument(
        "--load-id",
        help="give the same id again to resume a replacing load that stopped",
    )

    validate_parser = subparsers.add_parser(
        "validate", help="run the quality gate on a warehouse; exits with 1 if it fails"
    )
    validate_parser.set_defaults(handler=_run_validation)
    validate_parser.add_argument("warehouse", help="folder of the warehouse")
    validate_parser.add_argument("target", help="folder for the report")

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current from the files that land in a folder"
    )
    stream_parser.set_defaults(handler=_run_stream)
    stream_parser.add_argument("stream", choices=_STREAMS)
    stream_parser.add_argument("input", help="folder in which files land")
    stream_parser.add_argument(
        "target", help="folder for the tables and the stream's progress"
    )
    stream_parser.add_argument(
        "--campaign", help="folder with the loyalty customers and offers"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, work off what has landed and stop",
    )

    job_subparsers = subparsers.add_parser(
        "run", help="run one job on a data folder"
    ).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        job_parser = job_subparsers.add_parser(name, help=summary, description=summary)
        job_parser.set_defaults(handler=_run_job)
        job_parser.add_argument("data_dir", help="folder with the input tables")
        job_parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise its first rows are shown",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            job_parser.add_argument(
                flag, type=_OPTION_TYPES[option.annotation], default=option.default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the data failed a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallydock").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=_parse_key_value_args(args.conf)
    )
    try:
        return args.handler(spark, args)
    except IntegrityError as error:
        print(error, file=sys.stderr)
        return 1
