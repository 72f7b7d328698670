"""Batch commands that write and maintain tables."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from voltlake import schemas
from voltlake.cli.options import (
    BRONZE_OPTION,
    DATABASE_OPTION,
    GOLD_OPTION,
    OUTPUT_OPTION,
    SAVE_OR_SHOW_OPTION,
    SILVER_OPTION,
    SUMMARIES_OPTION,
    Command,
    assignment,
    resolve_database,
    resolve_gold_tables,
    resolve_silver,
    resolve_topic,
    gold_for_writing,
    location,
    option,
    require_database,
    save_or_show,
    topic_options,
)
from voltlake.jobs import compaction, gold
from voltlake.jobs.backlog import EventTable
from voltlake.jobs.declared_tables import load_window_tables
from voltlake.jobs.edits import Delete, Update, apply_edits
from voltlake.jobs.erasure import Archive
from voltlake.jobs.quarantine import (
    clean_with_quarantine,
    redrive_dead_letters,
    write_dead_letters,
)
from voltlake.jobs.summaries import write_summaries
from voltlake.operators.gold import VEHICLE_KEY
from voltlake.operators.messages import encode_events
from voltlake.sources.files import read_files
from voltlake.sources.releases import exclusive_run


def rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Recompute both Gold tables from all of Silver, in place and in the database."""
    with gold_for_writing(spark, args) as tables:
        gold.rebuild_gold(resolve_silver(spark, args), tables)


def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Run a scheduled Gold refresh with locking and retries. A failed run leaves Gold intact."""
    gold.refresh_gold(
        spark,
        args.silver,
        args.gold,
        resolve_database(spark, args),
        retries=args.retries,
        retry_delay_seconds=args.retry_delay,
    )


def merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge a numbered incremental load of Silver rows into both Gold tables."""
    with gold_for_writing(spark, args) as tables:
        if not gold.merge_load(resolve_silver(spark, args), args.load, tables):
            print(f"load {args.load} had been applied already")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill Gold for a date range, deduplicating identical Silver rows."""
    with gold_for_writing(spark, args, create=False) as tables:
        gold.backfill_days(
            resolve_silver(spark, args), tables, args.first_day, args.last_day
        )


def edit_gold(spark: SparkSession, args: Namespace) -> None:
    """Delete or update rows in the per-vehicle or fleet Gold table."""
    edit = Delete(args.where) if args.delete else Update(args.where, dict(args.set))
    with gold_for_writing(spark, args, create=False) as tables:
        table = tables.fleet if args.fleet else tables.vehicle
        (affected_count,) = apply_edits(table, [edit], VEHICLE_KEY)
    print(f"{affected_count} rows touched")


def sync_gold(spark: SparkSession, args: Namespace) -> None:
    """Sync changed Gold date partitions from the lake to the serving database."""
    with exclusive_run(spark, args.gold):
        gold.sync_database(
            resolve_gold_tables(spark, args), require_database(spark, args)
        )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Create a date-partitioned Bronze, Silver and Gold archive that supports vehicle erasure."""
    bronze = read_files(spark, args.bronze, schemas.BRONZE_SCHEMA)
    Archive.under(spark, args.archive).create(bronze, resolve_silver(spark, args))


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the given vehicles from all archive layers and from the serving database."""
    with exclusive_run(spark, f"{args.archive}/gold"):
        layers = Archive.under(spark, args.archive)
        if not layers.silver.exists():
            raise SystemExit(f"there is no archive under {args.archive}")
        report = layers.erase(args.vehicle_ids)
        gold.sync_database(layers.gold, resolve_database(spark, args))
        save_or_show(report, args)


def load_windows(spark: SparkSession, args: Namespace) -> None:
    """Reload both predefined SQL window tables, preserving their column types and indexes."""
    database = require_database(spark, args)
    report = load_window_tables(resolve_silver(spark, args), database, args.refused)
    report.groupBy("table_name").sum().show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Encode Silver events as JSON messages and publish them to the topic."""
    resolve_topic(args).publish(encode_events(resolve_silver(spark, args)))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Clean all of Bronze into a new Silver directory, quarantining rejected rows with reasons."""
    bronze = read_files(spark, args.bronze, schemas.BRONZE_SCHEMA)
    print(clean_with_quarantine(bronze, args.silver, args.rejects))


def dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Store the raw bytes of topic messages that cannot be parsed without data loss."""
    dead_letters_df = write_dead_letters(resolve_topic(args).read(spark), args.output)
    dead_letters_df.groupBy("reason").count().show()


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable dead-letter messages and republish them to the topic."""
    if not redrive_dead_letters(spark, args.letters, resolve_topic(args)):
        print(f"{args.letters} had been sent already")


def store_events(spark: SparkSession, args: Namespace) -> None:
    """Build a table with the latest delivery of each Silver event, ready for backlog merges."""
    EventTable(spark, args.events, args.keyless).create(resolve_silver(spark, args))


def merge_backlog(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Bronze backlog into the event table, replacing redelivered events."""
    backlog = read_files(spark, args.bronze, schemas.BRONZE_SCHEMA)
    with exclusive_run(spark, args.events):
        EventTable(spark, args.events, args.keyless).merge(backlog, args.name)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small Silver files into a date-partitioned table and validate the result."""
    print(compaction.compact_silver(spark, args.silver, args.output, args.file_bytes))


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Store hourly sketches of the vehicles and event ids in a numbered load of Silver rows."""
    write_summaries(resolve_silver(spark, args), args.summaries, args.load)


def _add_edit_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--where", required=True, metavar="SQL", help="the rows to edit"
    )
    parser.add_argument("--fleet", action="store_true", help="edit the fleet table")
    operation_group = parser.add_mutually_exclusive_group(required=True)
    operation_group.add_argument("--delete", action="store_true", help="remove them")
    operation_group.add_argument(
        "--set", nargs="+", type=assignment, metavar="COLUMN=SQL", help="update them"
    )


_RETRY_OPTIONS = [
    option(
        "--retries", "further attempts after a failure (default 1)", type=int, default=1
    ),
    option(
        "--retry-delay",
        "seconds before each (default %(default)s)",
        type=float,
        default=gold.RETRY_DELAY_SECONDS,
    ),
]
_LOAD_OPTION = option("--load", "the load's number", type=int, required=True)
_DATE_RANGE_OPTIONS = [
    option("--first-day", "the first UTC day", type=date.fromisoformat, required=True),
    option(
        "--last-day",
        "the last UTC day, included",
        type=date.fromisoformat,
        required=True,
    ),
]
_REFUSED_OPTION = location(
    "--refused", "the folder for rows that do not fit their table"
)
_REJECTS_OPTION = location("--rejects", "the quarantine folder")
_DEAD_LETTERS_OPTION = location("--letters", "the folder that dead-letters wrote")
_EVENT_TABLE_OPTIONS = [
    location("--events", "the table with one row per event"),
    location("--keyless", "the folder for rows without an event id or time"),
]
_ARCHIVE_OPTION = location("--archive", "the folder that holds all layers by day")
_VEHICLE_IDS_OPTION = option(
    "vehicle_ids", "the vehicles to erase", nargs="+", metavar="VEHICLE"
)
_BACKLOG_NAME_OPTION = option("--name", "a name for this backlog", required=True)
_FILE_BYTES_OPTION = option(
    "--file-bytes",
    "the file size to aim for",
    type=int,
    default=compaction.TARGET_FILE_BYTES,
)

COMMANDS = (
    Command(
        "rebuild-gold", rebuild_gold, [SILVER_OPTION, GOLD_OPTION, DATABASE_OPTION]
    ),
    Command(
        "refresh-gold",
        refresh_gold,
        [SILVER_OPTION, GOLD_OPTION, DATABASE_OPTION, *_RETRY_OPTIONS],
    ),
    Command(
        "merge-load",
        merge_load,
        [SILVER_OPTION, GOLD_OPTION, DATABASE_OPTION, _LOAD_OPTION],
    ),
    Command(
        "backfill",
        backfill,
        [SILVER_OPTION, GOLD_OPTION, DATABASE_OPTION, *_DATE_RANGE_OPTIONS],
    ),
    Command("edit-gold", edit_gold, [GOLD_OPTION, DATABASE_OPTION, _add_edit_options]),
    Command("sync-gold", sync_gold, [GOLD_OPTION, DATABASE_OPTION]),
    Command("archive", archive, [BRONZE_OPTION, SILVER_OPTION, _ARCHIVE_OPTION]),
    Command(
        "erase",
        erase,
        [_ARCHIVE_OPTION, _VEHICLE_IDS_OPTION, DATABASE_OPTION, SAVE_OR_SHOW_OPTION],
    ),
    Command(
        "load-windows", load_windows, [SILVER_OPTION, DATABASE_OPTION, _REFUSED_OPTION]
    ),
    Command("publish", publish, [SILVER_OPTION, topic_options]),
    Command("quarantine", quarantine, [BRONZE_OPTION, SILVER_OPTION, _REJECTS_OPTION]),
    Command("dead-letters", dead_letters, [topic_options, OUTPUT_OPTION]),
    Command("redrive", redrive, [_DEAD_LETTERS_OPTION, topic_options]),
    Command("store-events", store_events, [SILVER_OPTION, *_EVENT_TABLE_OPTIONS]),
    Command(
        "merge-backlog",
        merge_backlog,
        [BRONZE_OPTION, *_EVENT_TABLE_OPTIONS, _BACKLOG_NAME_OPTION],
    ),
    Command("compact", compact, [SILVER_OPTION, OUTPUT_OPTION, _FILE_BYTES_OPTION]),
    Command("summarize", summarize, [SILVER_OPTION, SUMMARIES_OPTION, _LOAD_OPTION]),
)
