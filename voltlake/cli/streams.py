"""CLI commands that run streaming queries."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake import schemas
from voltlake.cli.options import (
    BRONZE_OPTION,
    CHECKPOINT_OPTION,
    DATABASE_OPTION,
    GOLD_OPTION,
    OUTPUT_OPTION,
    SILVER_OPTION,
    Command,
    resolve_database,
    resolve_topic,
    gold_for_writing,
    location,
    option,
    topic_options,
    trigger,
)
from voltlake.sources.files import stream_files
from voltlake.streaming import aggregates, layers
from voltlake.streaming.battery_alerts import BatteryAlertStream
from voltlake.streaming.chain import STAGES, Lake
from voltlake.streaming.outage_alerts import start_outage_alerts
from voltlake.streaming.running import (
    APPEND_TRIGGER_SECONDS,
    AVAILABLE_NOW,
    UPSERT_TRIGGER_SECONDS,
)
from voltlake.streaming.trips import start_trips
from voltlake.streaming.vehicle_windows import VehicleWindowStream


def _read_bronze_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(
        spark, args.bronze, schemas.BRONZE_SCHEMA, max_files=args.max_files
    )


def _read_silver_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(
        spark, args.silver, schemas.SILVER_SCHEMA, max_files=args.max_files
    )


def _build_declared_schema(args: Namespace) -> StructType:
    extra_payload_schema = (
        StructType.fromDDL(args.more_readings) if args.more_readings else None
    )
    return schemas.extend_message_schema(args.more_texts, extra_payload_schema)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.root, args.max_files, _build_declared_schema(args))


def land(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw topic into Bronze."""
    topic = resolve_topic(args)
    layers.start_landing(
        spark,
        topic,
        args.bronze,
        args.checkpoint,
        args.every,
        declared=_build_declared_schema(args),
    ).awaitTermination()


def clean(spark: SparkSession, args: Namespace) -> None:
    """Stream Bronze into typed, range-checked Silver."""
    layers.start_cleaning(
        spark,
        args.bronze,
        args.silver,
        args.checkpoint,
        args.every,
        max_files=args.max_files,
        newest_first=not args.oldest_first,
        strict=args.strict,
        declared=_build_declared_schema(args),
    ).awaitTermination()


def chain(spark: SparkSession, args: Namespace) -> int:
    """Drain the topic through Bronze and Silver and rebuild Gold. Fails if a layer is empty."""
    counts = _build_lake(spark, args).run(
        resolve_topic(args), resolve_database(spark, args)
    )
    print(counts)
    return 1 if counts.empty_layers else 0


def status(spark: SparkSession, args: Namespace) -> int:
    """Show each streaming layer's path and the row counts of all layers. Fails if one is empty."""
    lake = Lake(spark, args.root)
    for name in STAGES:
        print(f"{name}: {lake.stage(name).data}")
    counts = lake.counts()
    print(counts)
    return 1 if counts.empty_layers else 0


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run the Bronze and Silver streams under one root until either stops."""
    spark.streams.resetTerminated()
    queries = _build_lake(spark, args).start(resolve_topic(args))
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def reset(spark: SparkSession, args: Namespace) -> None:
    """Give a stopped stage and its downstream stages new outputs and checkpoints for a full replay."""
    for stage in Lake(spark, args.root).reset(args.stage):
        print(f"no longer used: {stage.data} {stage.checkpoint}")


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Stream Bronze into Silver, deduplicating events."""
    layers.start_deduplicating(
        _read_bronze_stream(spark, args),
        args.silver,
        args.keyless,
        args.checkpoint,
        args.every,
    ).awaitTermination()


def upsert_gold(spark: SparkSession, args: Namespace) -> None:
    """Upsert into both Gold tables directly from the Bronze stream."""
    bronze = _read_bronze_stream(spark, args)
    with gold_for_writing(spark, args) as gold:
        layers.start_gold_upserts(
            bronze,
            gold,
            args.checkpoint,
            args.every,
            database=resolve_database(spark, args),
        ).awaitTermination()


def vehicle_windows(spark: SparkSession, args: Namespace) -> None:
    """Append finalized one-minute windows per vehicle, writing late rows to a separate output."""
    stream = VehicleWindowStream(
        spark, args.output, args.late, args.checkpoint, args.lateness
    )
    stream.start(
        _read_silver_stream(spark, args), AVAILABLE_NOW if args.close else args.every
    ).awaitTermination()
    if args.close:
        stream.close()


def fleet_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain fleet-wide aggregates over one-minute windows."""
    silver = _read_silver_stream(spark, args)
    aggregates.start_fleet_windows(
        silver, args.output, args.checkpoint, args.every
    ).awaitTermination()


def latest_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest reading for each vehicle."""
    silver = _read_silver_stream(spark, args)
    aggregates.start_latest_state(
        silver, args.output, args.checkpoint, args.every
    ).awaitTermination()


def ingest_health(spark: SparkSession, args: Namespace) -> None:
    """Track the topic's message volume and acceptance rate over sliding windows."""
    messages = resolve_topic(args).stream(spark)
    aggregates.start_ingest_health(
        messages, args.output, args.checkpoint, args.every
    ).awaitTermination()


def trips(spark: SparkSession, args: Namespace) -> None:
    """Maintain a trips table, extending and merging trips as late readings arrive."""
    start_trips(
        _read_silver_stream(spark, args), args.output, args.checkpoint, args.every
    ).awaitTermination()


def outage_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert when a vehicle has sent no events for ten minutes."""
    silver = _read_silver_stream(spark, args)
    start_outage_alerts(
        silver, args.output, args.checkpoint, args.every
    ).awaitTermination()


def battery_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert when a battery runs low, suppressing further alerts until it recovers."""
    stream = BatteryAlertStream(
        spark, args.output, args.checkpoint, args.low, args.recovered
    )
    stream.start(_read_silver_stream(spark, args), args.every).awaitTermination()


_ROOT_OPTION = location("--root", "the folder that holds all layers")
_KEYLESS_OPTION = location(
    "--keyless", "the folder for rows without an event id or time"
)
_SCHEMA_OPTIONS = [
    option(
        "--more-texts",
        "further top-level fields",
        nargs="+",
        default=[],
        metavar="NAME",
    ),
    option(
        "--more-readings",
        "further payload fields, like 'tire_psi array<int>'",
        metavar="DDL",
    ),
]
_MAX_BRONZE_FILES_OPTION = option(
    "--max-files", "the most Bronze files per batch of Silver", type=int
)
_LAKE_OPTIONS = [
    topic_options,
    _ROOT_OPTION,
    _MAX_BRONZE_FILES_OPTION,
    *_SCHEMA_OPTIONS,
]
_APPEND_OPTIONS = [CHECKPOINT_OPTION, trigger(APPEND_TRIGGER_SECONDS), *_SCHEMA_OPTIONS]
_UPSERT_OPTIONS = [
    CHECKPOINT_OPTION,
    trigger(UPSERT_TRIGGER_SECONDS),
    option("--max-files", "the most input files per batch", type=int),
]
_CLEANING_OPTIONS = [
    option(
        "--max-files",
        "the most input files per batch; 0 for all (default 1)",
        type=int,
        default=1,
    ),
    option(
        "--oldest-first",
        "take the oldest files first, not the newest",
        action="store_true",
    ),
    option(
        "--strict",
        "also drop rows that lack an id or an event time",
        action="store_true",
    ),
]
_LATENESS_OPTIONS = [
    location("--late", "the folder for rows that came too late"),
    option(
        "--lateness",
        "seconds for which a window stays open",
        type=int,
        default=VehicleWindowStream.lateness_seconds,
    ),
    option(
        "--close",
        "the input has ended: drain it and emit the open windows",
        action="store_true",
    ),
]
_BATTERY_THRESHOLD_OPTIONS = [
    option(
        "--low",
        "alert below this percentage",
        type=int,
        default=BatteryAlertStream.low_percent,
    ),
    option(
        "--recovered",
        "close the alert from this percentage",
        type=int,
        default=BatteryAlertStream.recovered_percent,
    ),
]

COMMANDS = (
    Command("land", land, [topic_options, BRONZE_OPTION, *_APPEND_OPTIONS]),
    Command(
        "clean",
        clean,
        [BRONZE_OPTION, SILVER_OPTION, *_APPEND_OPTIONS, *_CLEANING_OPTIONS],
    ),
    Command("chain", chain, [*_LAKE_OPTIONS, DATABASE_OPTION]),
    Command("status", status, [_ROOT_OPTION]),
    Command("follow", follow, _LAKE_OPTIONS),
    Command(
        "reset",
        reset,
        [_ROOT_OPTION, option("stage", "the first stage to replay", choices=STAGES)],
    ),
    Command(
        "deduplicate",
        deduplicate,
        [BRONZE_OPTION, SILVER_OPTION, _KEYLESS_OPTION, *_UPSERT_OPTIONS],
    ),
    Command(
        "upsert-gold",
        upsert_gold,
        [BRONZE_OPTION, GOLD_OPTION, DATABASE_OPTION, *_UPSERT_OPTIONS],
    ),
    Command(
        "vehicle-windows",
        vehicle_windows,
        [SILVER_OPTION, OUTPUT_OPTION, *_UPSERT_OPTIONS, *_LATENESS_OPTIONS],
    ),
    Command(
        "fleet-windows", fleet_windows, [SILVER_OPTION, OUTPUT_OPTION, *_UPSERT_OPTIONS]
    ),
    Command(
        "latest-state", latest_state, [SILVER_OPTION, OUTPUT_OPTION, *_UPSERT_OPTIONS]
    ),
    Command(
        "ingest-health",
        ingest_health,
        [
            topic_options,
            OUTPUT_OPTION,
            CHECKPOINT_OPTION,
            trigger(UPSERT_TRIGGER_SECONDS),
        ],
    ),
    Command("trips", trips, [SILVER_OPTION, OUTPUT_OPTION, *_UPSERT_OPTIONS]),
    Command(
        "outage-alerts", outage_alerts, [SILVER_OPTION, OUTPUT_OPTION, *_UPSERT_OPTIONS]
    ),
    Command(
        "battery-alerts",
        battery_alerts,
        [SILVER_OPTION, OUTPUT_OPTION, *_UPSERT_OPTIONS, *_BATTERY_THRESHOLD_OPTIONS],
    ),
)
