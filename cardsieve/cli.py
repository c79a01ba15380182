"""Screen card transactions, from tables or from streams."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import time, timedelta
from importlib import import_module

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cardsieve import queries
from cardsieve.operators.codec import UnusableRecord
from cardsieve.operators.screening import DEFAULT_SHARDS
from cardsieve.plans.backfill import Backfill
from cardsieve.plans.incremental import VerdictTable
from cardsieve.plans.interchange import (
    export_summaries,
    export_transactions,
    ingest_summaries,
    ingest_transactions,
)
from cardsieve.plans.screening import screen_table, shard_table
from cardsieve.rules import DEFAULT_RULES, INCOMING_TOPIC, STAGING_TOPIC, Mode, Rules
from cardsieve.schemas import TRANSACTION_SCHEMA, SchemaMismatch, enforce_schema
from cardsieve.session import build_session
from cardsieve.sources.batch_log import BatchLog
from cardsieve.sources.tables import stream_files
from cardsieve.sources.topics import open_topic_store
from cardsieve.streaming.alerts import start_trailing_counts, start_velocity_alerts
from cardsieve.streaming.audit import start_audit
from cardsieve.streaming.monitor import HotCardMonitor, VerdictMonitor
from cardsieve.streaming.resends import start_dropping_resends
from cardsieve.streaming.runner import Run
from cardsieve.streaming.screening import (
    Clock,
    Screening,
    UnknownPartitionCount,
    start_verdicts,
)
from cardsieve.streaming.sessions import CardSessionizer
from cardsieve.streaming.summaries import start_running_summaries

Command = Callable[[SparkSession, argparse.Namespace], None]

VIEWS = (
    "verdicts",
    "alerts",
    "trailing-counts",
    "totals",
    "originals",
    "sessions",
    "monitor",
    "hot-cards",
)

_EXPECTED_ERRORS = (
    SchemaMismatch,
    UnusableRecord,
    UnknownPartitionCount,
    AnalysisException,
    StreamingQueryException,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand given in `argv` and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "threshold" in args:
        try:
            args.rules = _rules(args)
        except ValueError as exc:
            parser.error(str(exc))
    try:
        args.command(build_session(settings=dict(args.conf)), args)
    except _EXPECTED_ERRORS as exc:
        print(f"cardsieve: {exc}", file=sys.stderr)
        return 1
    return 0


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a table of transactions into one folder per route."""
    screen_table(spark.read.parquet(args.input), args.output, args.rules)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the verdicts from an archive of raw records, replacing those of an earlier backfill."""
    Backfill(spark, args.output, args.rules).rebuild(
        spark.read.parquet(args.input), args.strict
    )


def _redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the quarantined records of a backfill, and screen them among its verdicts."""
    Backfill(spark, args.backfill, args.rules).redrive()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load transactions into a verdict table, restating the counts that late ones change."""
    table = VerdictTable(spark, args.output, args.rules)
    txns = _read_transactions(spark, args)
    if args.name:
        table.load(txns, args.name)
    else:
        table.load_weeks(txns)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode raw transaction records into a typed table and a quarantine."""
    ingest_transactions(spark.read.parquet(args.input), args.output, args.rules)


def _ingest_summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode raw card summaries into a typed table and a quarantine."""
    ingest_summaries(spark.read.parquet(args.input), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write transactions as keyed JSON records."""
    export_transactions(_read_transactions(spark, args), args.output)


def _export_summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each card's totals as a JSON record."""
    export_summaries(_read_transactions(spark, args), args.output)


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write transactions to one folder per shard of the staging topic."""
    shard_table(_read_transactions(spark, args), args.output, args.shards)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a topic of raw records, with all rules or with one of the two stages."""
    output_store = open_topic_store(spark, args.output, dict(args.kafka_option))
    num_shards = args.shards
    if (
        args.stage == "one"
        and (num_shards := num_shards or output_store.partition_count(STAGING_TOPIC))
        is None
    ):
        raise UnknownPartitionCount(
            f"stage one needs --shards, the number of partitions of {STAGING_TOPIC}"
        )
    # Stage two defaults to arrival time because staged records may lack a purchase timestamp.
    clock = Clock(
        args.clock or (Clock.ARRIVAL if args.stage == "two" else Clock.PURCHASE)
    )
    job = Screening(
        args.rules, clock, timedelta(hours=args.lateness_hours), args.strict, num_shards
    )
    start_query = {
        "both": job.start,
        "one": job.start_stage_one,
        "two": job.start_stage_two,
    }[args.stage]
    start_query(
        _read_record_stream(
            spark, args, STAGING_TOPIC if args.stage == "two" else INCOMING_TOPIC
        ),
        output_store,
        _build_run_config(args),
    ).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live view current from a folder that receives files of typed transactions."""
    txns = stream_files(spark, args.input, TRANSACTION_SCHEMA, args.batch_bytes)
    batch_log = BatchLog(spark, args.output)
    sessionizer = CardSessionizer(spark, args.output, args.rules)
    run_config = replace(_build_run_config(args), late_rows=f"{args.output}/_late")
    match args.view:
        case "verdicts":
            query = start_verdicts(txns, batch_log.append, run_config, args.rules)
        case "alerts":
            query = start_velocity_alerts(txns, batch_log, run_config, args.rules)
        case "trailing-counts":
            query = start_trailing_counts(txns, batch_log, run_config, args.rules)
        case "totals":
            query = start_running_summaries(txns, batch_log, run_config)
        case "originals":
            query = start_dropping_resends(txns, batch_log, run_config)
        case "sessions":
            query = sessionizer.start(txns, run_config)
        case "monitor":
            query = VerdictMonitor(spark, args.output).start(
                txns, run_config, args.rules
            )
        case "hot-cards":
            query = HotCardMonitor(spark, args.output).start(txns, run_config)
    query.awaitTermination()
    if args.view == "sessions":
        sessionizer.store_open_sessions(run_config)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log every raw record of a topic as text. The lines hold card ids."""
    start_audit(
        _read_record_stream(spark, args, INCOMING_TOPIC),
        BatchLog(spark, args.output),
        _build_run_config(args),
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder, and show or write its result."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `cardsieve.queries` that take `(spark, data_dir)`, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _read_transactions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return enforce_schema(spark.read.parquet(args.input), TRANSACTION_SCHEMA)


def _read_record_stream(
    spark: SparkSession, args: argparse.Namespace, default_topic: str
) -> DataFrame:
    return open_topic_store(
        spark, args.input, dict(args.kafka_option), args.batch_bytes
    ).stream(args.topic or default_topic)


def _build_run_config(args: argparse.Namespace) -> Run:
    trigger_interval = (
        None if args.every_seconds is None else timedelta(seconds=args.every_seconds)
    )
    return Run(
        args.checkpoint, trigger_interval, timedelta(minutes=args.disorder_minutes)
    )


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(
        banned_countries=tuple(args.banned_countries),
        curfew_start=args.curfew[0],
        curfew_end=args.curfew[1],
        time_zone=args.time_zone,
        threshold=args.threshold,
        period=timedelta(minutes=args.period_minutes),
        mode=Mode(args.mode),
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, not {text!r}"
        )
    return int(text)


def _add_tables(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="a Parquet file or folder")
    parser.add_argument("output", help="the folder to write to")


def _add_topics(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input", help="kafka://host:port, or a folder with one subfolder per topic"
    )
    parser.add_argument("output", help="where to write; may be the same place")
    parser.add_argument(
        "--topic",
        help=f"the topic to read, if not {INCOMING_TOPIC}, or {STAGING_TOPIC} for stage two",
    )
    parser.add_argument(
        "--kafka-option", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )


def _add_run(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="a shared folder for progress; reuse it to resume",
    )
    parser.add_argument(
        "--every-seconds",
        type=float,
        help="keep running; without this, stop when caught up",
    )
    parser.add_argument(
        "--disorder-minutes",
        type=float,
        default=15,
        help="how far one partition may lag",
    )
    parser.add_argument(
        "--batch-bytes",
        type=_positive,
        help="the most that one batch reads of a folder's files",
    )


def _add_rules(parser: argparse.ArgumentParser) -> None:
    defaults = DEFAULT_RULES
    add_argument = parser.add_argument_group("rules").add_argument
    add_argument(
        "--banned-countries",
        nargs="*",
        default=defaults.banned_countries,
        metavar="NAME",
        help="matched exactly",
    )
    add_argument(
        "--curfew",
        nargs=2,
        type=time.fromisoformat,
        default=(defaults.curfew_start, defaults.curfew_end),
        metavar="HH:MM",
        help="its first minute, and the first minute after it",
    )
    add_argument(
        "--time-zone", default=defaults.time_zone, help="the IANA zone of the curfew"
    )
    add_argument(
        "--threshold",
        type=int,
        default=defaults.threshold,
        help="transactions allowed per card and period",
    )
    add_argument(
        "--period-minutes",
        type=float,
        default=defaults.period / timedelta(minutes=1),
        help="time between resets",
    )
    add_argument(
        "--mode",
        choices=[mode.value for mode in Mode],
        default=defaults.mode.value,
        help="how the curfew acts",
    )


def _add_strict(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail at an unusable record instead of quarantining it",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *arg_builders: Callable[[argparse.ArgumentParser], None],
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--conf",
            type=_pair,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    add_command("screen", _screen, _add_tables, _add_rules)
    add_command("backfill", _backfill, _add_tables, _add_rules, _add_strict)
    add_command("redrive", _redrive, _add_rules).add_argument(
        "backfill", help="the folder that a backfill wrote to"
    )
    load_parser = add_command("load", _load, _add_tables, _add_rules)
    load_parser.add_argument(
        "--name",
        help="load the input as one increment of this name, instead of week by week",
    )

    stream_parser = add_command(
        "stream", _stream, _add_topics, _add_run, _add_rules, _add_strict
    )
    stream_parser.add_argument(
        "--stage", choices=["both", "one", "two"], default="both"
    )
    stream_parser.add_argument(
        "--clock",
        choices=[clock.value for clock in Clock],
        help="purchase, or arrival for stage two",
    )
    stream_parser.add_argument(
        "--lateness-hours",
        type=float,
        default=24,
        help="how long counts wait for late records",
    )
    stream_parser.add_argument(
        "--shards",
        type=_positive,
        help="partitions of the staging topic, which stage one needs",
    )
    add_command("audit", _audit, _add_topics, _add_run)
    watch_parser = add_command("watch", _watch, _add_tables, _add_run, _add_rules)
    watch_parser.add_argument("--view", required=True, choices=VIEWS)

    add_command("ingest", _ingest, _add_tables, _add_rules)
    add_command("ingest-summaries", _ingest_summaries, _add_tables)
    add_command("export", _export, _add_tables)
    add_command("export-summaries", _export_summaries, _add_tables)
    shard_parser = add_command("shard", _shard, _add_tables)
    shard_parser.add_argument(
        "--shards",
        type=_positive,
        default=DEFAULT_SHARDS,
        help="partitions of the staging topic",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", help="a folder with card_txns.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    return parser
