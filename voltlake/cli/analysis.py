"""Analysis commands that do not modify their source tables."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession

from voltlake import schemas
from voltlake.cli.options import (
    DATABASE_OPTION,
    GOLD_OPTION,
    OUTPUT_OPTION,
    SAVE_OR_SHOW_OPTION,
    SILVER_OPTION,
    SUMMARIES_OPTION,
    Command,
    assignment,
    resolve_gold_tables,
    resolve_silver,
    resolve_gold_source,
    gold_source,
    location,
    option,
    require_database,
    save_or_show,
)
from voltlake.jobs.analyst_sql import GoldSqlSession
from voltlake.jobs.dashboard_export import export_dashboard
from voltlake.jobs.gold import serving_drift
from voltlake.jobs.summaries import read_activity_counts
from voltlake.models import low_battery
from voltlake.operators.saved_charts import evaluate_charts, log_invalid_definitions
from voltlake.plans.catalog import get_named_queries, get_query_parameters
from voltlake.sources.files import read_files


def _parse_parameter(default: object, raw_value: str) -> object:
    """Parse a parameter value into the type of its default. Tuples are comma-separated."""
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value) if raw_value else None
    if isinstance(default, tuple):
        return tuple(raw_value.split(","))
    return type(default)(raw_value)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    named_query = get_named_queries()[args.name]
    defaults = get_query_parameters(named_query)
    if unknown_params := dict(args.set).keys() - defaults.keys():
        raise SystemExit(
            f"{args.name} takes {sorted(defaults)}, not {sorted(unknown_params)}"
        )
    overrides = {
        name: _parse_parameter(defaults[name], raw_value)
        for name, raw_value in args.set
    }
    save_or_show(named_query(spark, args.data_dir, **overrides), args)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute all dashboard panels from the Gold tables and publish the results together."""
    print(export_dashboard(spark, resolve_gold_source(spark, args), args.output))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc SQL against both Gold tables."""
    sql_session = GoldSqlSession(spark, resolve_gold_source(spark, args))
    for name, definition in args.view:
        sql_session.save_view(name, definition)
    if args.table:
        sql_session.save_table(args.table, args.statement, args.output)
    else:
        save_or_show(sql_session.query(args.statement), args)


def charts(spark: SparkSession, args: Namespace) -> None:
    """Evaluate saved charts against Gold and log any invalid definitions."""
    definitions = read_files(spark, args.definitions, schemas.SAVED_CHARTS_SCHEMA)
    log_invalid_definitions(definitions)
    vehicle_gold = resolve_gold_source(spark, args).vehicle_rows()
    save_or_show(evaluate_charts(vehicle_gold, definitions), args)


def drift(spark: SparkSession, args: Namespace) -> None:
    """Report differences in per-vehicle Gold between the serving database and the lake."""
    gold = resolve_gold_tables(spark, args)
    save_or_show(serving_drift(gold, require_database(spark, args)), args)


def activity(spark: SparkSession, args: Namespace) -> None:
    """Estimate distinct vehicles and event ids per period from stored hourly summaries."""
    save_or_show(read_activity_counts(spark, args.summaries), args)


def train_risk(spark: SparkSession, args: Namespace) -> None:
    """Train and save the low-battery model."""
    examples = low_battery.build_hourly_examples(resolve_silver(spark, args))
    low_battery.train_risk_model(examples, args.cutoff, args.model)


def score_risk(spark: SparkSession, args: Namespace) -> None:
    """Score vehicle hours with the saved low-battery model."""
    examples = low_battery.build_hourly_examples(resolve_silver(spark, args))
    save_or_show(low_battery.score_risk(examples, args.since, args.model), args)


_QUERY_OPTIONS = [
    option(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_named_queries()),
        metavar="NAME",
    ),
    location("--data-dir", "the folder that holds the input tables"),
    option(
        "--set",
        "parameters of the query",
        nargs="+",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
    ),
]
_SQL_OPTIONS = [
    option("statement", "the query"),
    option(
        "--view",
        "define a view first",
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=SQL",
    ),
    option("--table", "save the answer as a catalog table of this name"),
]
_DEFINITIONS_OPTION = location("--definitions", "the table of saved charts")
_MODEL_OPTION = location("--model", "the model's folder")
_CUTOFF_OPTION = option(
    "--cutoff",
    "learn from rows before this time",
    type=datetime.fromisoformat,
    required=True,
)
_SINCE_OPTION = option(
    "--since",
    "score the hours from this time",
    type=datetime.fromisoformat,
    required=True,
)

COMMANDS = (
    Command("query", query, [*_QUERY_OPTIONS, SAVE_OR_SHOW_OPTION]),
    Command("dashboard", dashboard, [gold_source, OUTPUT_OPTION]),
    Command("sql", sql, [gold_source, *_SQL_OPTIONS, SAVE_OR_SHOW_OPTION]),
    Command("charts", charts, [gold_source, _DEFINITIONS_OPTION, SAVE_OR_SHOW_OPTION]),
    Command("drift", drift, [GOLD_OPTION, DATABASE_OPTION, SAVE_OR_SHOW_OPTION]),
    Command("activity", activity, [SUMMARIES_OPTION, SAVE_OR_SHOW_OPTION]),
    Command("train-risk", train_risk, [SILVER_OPTION, _MODEL_OPTION, _CUTOFF_OPTION]),
    Command(
        "score-risk",
        score_risk,
        [SILVER_OPTION, _MODEL_OPTION, _SINCE_OPTION, SAVE_OR_SHOW_OPTION],
    ),
)
