"""The CLI command definition and the options shared between commands."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltlake import schemas
from voltlake.jobs.gold import Gold, GoldTables, ServedGold, sync_database
from voltlake.sources.database import URL_VARIABLE, Database
from voltlake.sources.files import read_files
from voltlake.sources.releases import BlueGreenReleases, exclusive_run
from voltlake.sources.topic import DEFAULT_TOPIC_NAME, BrokerTopic, FolderTopic, Topic
from voltlake.streaming.running import AVAILABLE_NOW

Option = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand. ``run`` returns the exit status, and its docstring is the help text."""

    name: str
    run: Callable[[SparkSession, Namespace], int | None]
    options: Sequence[Option]


def option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def location(name: str, help_text: str) -> Option:
    return option(name, help_text, required=True, metavar="URI")


def assignment(text: str) -> tuple[str, str]:
    """Split ``NAME=VALUE`` at the first equals sign."""
    name, value = text.split("=", 1)
    return name.strip(), value


BRONZE_OPTION = location("--bronze", "the Bronze folder")
SILVER_OPTION = location("--silver", "the Silver folder")
GOLD_OPTION = location("--gold", "the folder that holds both Gold tables")
CHECKPOINT_OPTION = location("--checkpoint", "the stream's own checkpoint folder")
OUTPUT_OPTION = location("--output", "the folder to write")
SUMMARIES_OPTION = location("--summaries", "the folder of hourly summaries")
SAVE_OR_SHOW_OPTION = option(
    "--output",
    "a new folder for the result; without it, the first rows are shown",
    metavar="URI",
)
DATABASE_OPTION = option(
    "--jdbc-url", f"the serving database; by default ${URL_VARIABLE}", metavar="URL"
)


def gold_source(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--gold", metavar="URI", help="the folder that holds both Gold tables"
    )
    source_group.add_argument(
        "--served", action="store_true", help="read Gold from the serving database"
    )
    DATABASE_OPTION(parser)


def topic_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topic-folder", metavar="URI", help="Parquet standing in for the topic"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC_NAME, help="the topic's name")
    parser.add_argument(
        "--max-messages", type=int, help="the most messages per batch from Kafka"
    )
    parser.add_argument(
        "--max-topic-files", type=int, help="the same, in files of a folder"
    )


def trigger(default_seconds: int) -> Option:
    def add_arguments(parser: ArgumentParser) -> None:
        trigger_group = parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--every",
            type=int,
            default=default_seconds,
            metavar="SECONDS",
            help="the time between batches (default %(default)s)",
        )
        trigger_group.add_argument(
            "--drain",
            dest="every",
            action="store_const",
            const=AVAILABLE_NOW,
            help="stop when the input is used up",
        )

    return add_arguments


def resolve_topic(args: Namespace) -> Topic:
    if args.brokers:
        return BrokerTopic(args.brokers, args.topic, args.max_messages)
    return FolderTopic(args.topic_folder, args.topic, args.max_topic_files)


def resolve_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read Silver from a plain directory or from the current release of a compacted table."""
    return read_files(
        spark, BlueGreenReleases(spark, args.silver).resolve(), schemas.SILVER_SCHEMA
    )


def resolve_gold_tables(
    spark: SparkSession, args: Namespace, *, create: bool = False
) -> GoldTables:
    """Return the Gold tables.

    Exits if they are missing and ``create`` is false, so a mistyped path is not read as empty.
    """
    gold = GoldTables.under(spark, args.gold)
    if not (create or gold.vehicle.exists()):
        raise SystemExit(f"there are no Gold tables under {args.gold}")
    return gold


def resolve_gold_source(spark: SparkSession, args: Namespace) -> Gold:
    return (
        ServedGold(require_database(spark, args))
        if args.served
        else resolve_gold_tables(spark, args)
    )


@contextmanager
def gold_for_writing(
    spark: SparkSession, args: Namespace, *, create: bool = True
) -> Iterator[GoldTables]:
    """Yield the Gold tables under an exclusive write lock, then sync the database, if any."""
    with exclusive_run(spark, args.gold):
        gold = resolve_gold_tables(spark, args, create=create)
        yield gold
        sync_database(gold, resolve_database(spark, args))


def resolve_database(spark: SparkSession, args: Namespace) -> Database | None:
    url = args.jdbc_url or os.environ.get(URL_VARIABLE)
    return Database.at(spark, url) if url else None


def require_database(spark: SparkSession, args: Namespace) -> Database:
    if database := resolve_database(spark, args):
        return database
    raise SystemExit(f"this command needs --jdbc-url or ${URL_VARIABLE}")


def save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
