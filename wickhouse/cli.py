"""The command line: one subcommand per job, taking the locations of its input and tables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickhouse import schemas
from wickhouse.plans import (
    catalog,
    end_to_end,
    feed,
    ingestion,
    maintenance,
    rollups,
    silver,
)
from wickhouse.plans.extracts import write_ordered_extract
from wickhouse.plans.imports import merge_archive, merge_exports
from wickhouse.plans.warehouse import Warehouse
from wickhouse.registry import QUERIES
from wickhouse.session import tune_local_session
from wickhouse.sources.datasets import FILE_FORMATS, read_files, stream_files
from wickhouse.storage.files import join_path, save_table
from wickhouse.storage.table import Table
from wickhouse.streaming.bars import DailyGold, HourlyBars, MoveAlerts
from wickhouse.streaming.loads import stream_into_bronze, stream_into_silver
from wickhouse.streaming.monitors import ExchangeSpread, OpenGaps, SeriesStatus

LIVE_TABLES = {
    "hourly-bars": HourlyBars,
    "daily-gold": DailyGold,
    "move-alerts": MoveAlerts,
    "open-gaps": OpenGaps,
    "series-status": SeriesStatus,
    "exchange-spread": ExchangeSpread,
}

_RELOCATABLE_TABLES = ("bronze", "fact", "dim_time")

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse.at(spark, args.warehouse, args.prefix)
    moved = {
        name: getattr(warehouse, name).moved_to(path)
        for name in _RELOCATABLE_TABLES
        if (path := getattr(args, name))
    }
    return replace(warehouse, **moved)


def _recent_bronze(warehouse: Warehouse, args: Namespace) -> Table:
    bronze = warehouse.bronze
    return bronze.within(day for day in bronze.partitions() if day >= args.since)


def _read_input(spark: SparkSession, args: Namespace, schema: StructType) -> DataFrame:
    return read_files(spark, args.input, schema, args.format)


def _stream_input(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return stream_files(spark, args.input, schema, args.format)


def plan_fetches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Work out the next request for each series in a table of markets."""
    bronze = _build_warehouse(spark, args).bronze.read()
    return ingestion.plan_fetches(
        _read_input(spark, args, schemas.MARKET_SCHEMA), bronze
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load landed exchange responses into bronze."""
    warehouse = _build_warehouse(spark, args)
    payloads = _read_input(spark, args, schemas.PAYLOAD_SCHEMA)
    ingestion.ingest_payloads(payloads, warehouse.bronze, warehouse.payload_rejects)


def load_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load decoded candles into bronze."""
    warehouse = _build_warehouse(spark, args)
    deliveries = _read_input(spark, args, schemas.DELIVERY_SCHEMA)
    if args.mode == "corrections":
        return feed.upsert_corrections(deliveries, warehouse.bronze)
    if args.mode == "whole-batches":
        return feed.load_batches_atomically(
            deliveries, warehouse.bronze, warehouse.failed_batches
        )
    return feed.insert_deliveries(deliveries, warehouse.bronze)


def import_exports(spark: SparkSession, args: Namespace) -> None:
    """Turn lines of history exports into a candle table, setting incomplete lines aside."""
    paths = join_path(args.target, "candles"), join_path(args.target, "incomplete")
    ingestion.import_exports(
        _read_input(spark, args, schemas.EXPORT_LINE_SCHEMA), *paths
    )


def load_fact(spark: SparkSession, args: Namespace) -> None:
    """Load bronze's minute candles into the silver fact table."""
    warehouse = _build_warehouse(spark, args)
    if args.mode == "high-water":
        silver.load_fact_by_mark(warehouse.bronze, warehouse.fact)
    else:
        bronze = _recent_bronze(warehouse, args).read()
        silver.load_fact_by_key(
            bronze, warehouse.fact.covering(bronze), warehouse.fact_rejects
        )


def load_dim_time(spark: SparkSession, args: Namespace) -> None:
    """Extend the time dimension to every timestamp in bronze."""
    warehouse = _build_warehouse(spark, args)
    bronze = _recent_bronze(warehouse, args).read()
    silver.extend_dim_time(bronze, warehouse.dim_time, warehouse.epoch_rejects)


def refresh_rollups(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five bar tables from silver."""
    warehouse = _build_warehouse(spark, args)
    rollups.rebuild_bars(
        warehouse.fact.read(), warehouse.dim_time.read(), warehouse.bars
    )


def patch_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Patch the stored daily gold bars with the candles that the next fact load will add."""
    warehouse = _build_warehouse(spark, args)
    if warehouse.daily_gold.is_new():
        rollups.build_daily_gold(warehouse.fact.read(), warehouse.daily_gold)
    return rollups.update_daily_gold(
        warehouse.bronze.read(), warehouse.fact, warehouse.daily_gold
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables and views in the session's catalog."""
    catalog.publish(_build_warehouse(spark, args))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take landed responses through every layer to the gold views."""
    payloads = _read_input(spark, args, schemas.PAYLOAD_SCHEMA)
    return end_to_end.run_warehouse(
        payloads, _build_warehouse(spark, args), args.incremental
    )


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume the fact load, extend the time dimension and refresh the bars and their views."""
    return end_to_end.catch_up(_build_warehouse(spark, args))


def rezone(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut the stored and published bars in another zone, now and in every later refresh."""
    zone = None if args.zone == "UTC" else args.zone
    return catalog.read_gold_views(
        end_to_end.rezone(_build_warehouse(spark, args), zone)
    )


def import_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a table of candles into bronze. Stored candles stay as they are."""
    return merge_archive(
        _read_input(spark, args, schemas.CANDLE_SCHEMA),
        _build_warehouse(spark, args).bronze,
    )


def import_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge lines of history exports into bronze, and count them per exchange."""
    warehouse = _build_warehouse(spark, args)
    lines = _read_input(spark, args, schemas.EXPORT_LINE_SCHEMA)
    return merge_exports(lines, warehouse.bronze, warehouse.export_rejects)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge bronze's small files into large sorted ones, and verify the result."""
    return maintenance.compact(_recent_bronze(_build_warehouse(spark, args), args))


def extract(spark: SparkSession, args: Namespace) -> None:
    """Export the bronze candles above the fact table's mark in time order."""
    warehouse = _build_warehouse(spark, args)
    write_ordered_extract(
        silver.minutes_above_mark(warehouse.bronze, warehouse.fact), args.target
    )


def stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest the responses in a landing folder that no earlier run has seen."""
    stream_into_bronze(
        _stream_input(spark, args, schemas.PAYLOAD_SCHEMA),
        _build_warehouse(spark, args),
        args.every,
    )


def stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Load the bronze files that no earlier run has seen into silver."""
    warehouse = _build_warehouse(spark, args)
    # Files that a compaction or correction has replaced come back under new names.
    bronze = stream_files(
        spark, warehouse.bronze.path, schemas.CANDLE_SCHEMA, ignoreMissingFiles="true"
    )
    stream_into_silver(bronze, warehouse, args.every)


def live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a live table up to date from a folder of decoded candles."""
    table = LIVE_TABLES[args.table](spark, args.target)
    table.follow(_stream_input(spark, args, schemas.DELIVERY_SCHEMA), args.every)
    return table.read()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the warehouse and run a SQL statement on it."""
    publish(spark, args)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a dataset folder."""
    return QUERIES[args.name](spark, args.data)


def _build_shared_parsers() -> dict[str, ArgumentParser]:
    names = ["warehouse", "input", "target", "since", "stream", "result"]
    groups = {name: ArgumentParser(add_help=False) for name in names}
    add = {name: group.add_argument for name, group in groups.items()}
    add["warehouse"]("--warehouse", required=True, help="folder that holds the layers")
    add["warehouse"]("--prefix", default="", help="prefix of the catalog namespaces")
    for table in _RELOCATABLE_TABLES:
        add["warehouse"](
            f"--{table.replace('_', '-')}", help="keep this table at another location"
        )
    add["input"]("--input", required=True, help="file or folder to read")
    add["input"]("--format", choices=FILE_FORMATS, default="parquet")
    add["target"]("--target", required=True, help="folder to write to")
    add["since"](
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="skip bronze days before this",
    )
    add["stream"]("--every", help='keep polling at this interval, such as "30 seconds"')
    add["result"](
        "--output",
        help="store the resulting rows here instead of showing the first few",
    )
    return groups


def build_parser() -> ArgumentParser:
    """The parser for all subcommands."""
    parser = ArgumentParser(
        prog="wickhouse", description="A Spark warehouse for price candles."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _build_shared_parsers()

    def add(command: Command, *options: str) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            parents=[shared[name] for name in options],
        )
        subparser.set_defaults(command=command)
        return subparser

    add(plan_fetches, "warehouse", "input", "result")
    add(ingest, "warehouse", "input")
    add(load_feed, "warehouse", "input", "result").add_argument(
        "--mode",
        choices=["first-wins", "whole-batches", "corrections"],
        default="first-wins",
    )
    add(import_exports, "input", "target")
    add(import_archive, "warehouse", "input", "result")
    add(import_history, "warehouse", "input", "result")
    add(load_fact, "warehouse", "since").add_argument(
        "--mode", choices=["key", "high-water"], default="key"
    )
    add(load_dim_time, "warehouse", "since")
    add(refresh_rollups, "warehouse")
    add(patch_gold, "warehouse", "result")
    add(publish, "warehouse")
    add(run, "warehouse", "input", "result").add_argument(
        "--incremental",
        action="store_true",
        help="read only the days that the responses mention",
    )
    add(catch_up, "warehouse", "result")
    add(rezone, "warehouse", "result").add_argument(
        "--zone",
        required=True,
        help='"UTC", an offset such as "+08:00", or a region\'s zone name',
    )
    add(compact, "warehouse", "since", "result")
    add(extract, "warehouse", "target")
    add(stream_bronze, "warehouse", "input", "stream")
    add(stream_silver, "warehouse", "stream")
    add(live, "input", "target", "stream", "result").add_argument(
        "table", choices=LIVE_TABLES
    )
    add(sql, "warehouse", "result").add_argument("statement")
    named = add(query, "result")
    named.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    named.add_argument("--data", required=True, help="folder with the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in the session that ``spark-submit`` configured, or in a local one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickhouse").setLevel(logging.INFO)
    spark = tune_local_session(SparkSession.builder.appName("wickhouse").getOrCreate())
    result = args.command(spark, args)
    if result is not None and args.output:
        save_table(result, args.output)
    elif result is not None:
        result.show(truncate=False)
