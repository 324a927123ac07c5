"""Command-line interface: refresh a warehouse, run reports and forecasts, stream stage events, or run any query."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.catalog import QUERIES
from hirelake.plans import bronze, layers, upkeep
from hirelake.plans.forecast import run_forecast
from hirelake.plans.refresh import refresh, run_log
from hirelake.plans.reports import REPORTS, run_reports
from hirelake.plans.review import validate_exports, write_review_queue
from hirelake.schemas import EXPORTS, GOLD, LOOKUPS, SILVER
from hirelake.session import build_session
from hirelake.settings import DEFAULTS, Settings
from hirelake.silver.recruiting import clean_stage_events
from hirelake.sources.exports import read_export, write_csv
from hirelake.sources.lookups import Lookups
from hirelake.sources.scratch import release_scratch
from hirelake.sources.warehouse import MODEL_TABLES, Warehouse
from hirelake.streaming import ingest, stage_durations, status, weekly_flow
from hirelake.streaming.inbox import EventInbox
from hirelake.tables import Tables

Arguments = argparse.Namespace

_LIVE_TABLES = {
    "events": ingest.event_table,
    "statuses": status.status_table,
    "weekly": weekly_flow.weekly_table,
    "durations": stage_durations.duration_table,
}

# Tables that supply each command's default as-of date. Commands not listed here use silver and gold.
_AS_OF_SOURCE_BY_COMMAND = {
    "refresh": EXPORTS,
    "bronze": EXPORTS,
    "silver": EXPORTS,
    "validate": EXPORTS,
    "gold": SILVER,
}


def _output_results(df: DataFrame, args: Arguments) -> None:
    if args.output is None:
        df.show(args.rows, truncate=120)
    elif args.format == "csv":
        write_csv(df, args.output, mode="errorifexists")
    else:
        df.write.parquet(args.output)


def _load_lookups(spark: SparkSession, args: Arguments) -> Lookups | None:
    """Load the lookup tables from ``--lookups``, if set, failing before any write if the folder contains none."""
    lookups = None if args.lookups is None else Lookups(spark, args.lookups)
    if lookups and not lookups.supplied():
        raise FileNotFoundError(
            f"{args.lookups} holds none of the lookup tables {', '.join(LOOKUPS)}"
        )
    return lookups


def _cmd_refresh(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    lookups = _load_lookups(spark, args)
    run = refresh(
        args.exports,
        warehouse,
        settings.as_of,
        args.trigger,
        lookups,
        dict(args.file),
        not args.single_line,
    )
    print(
        f"run {run.log_id}: {run.rows_silver} silver and {run.rows_gold} gold rows in {run.duration_seconds:.1f} s"
    )


def _cmd_bronze(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    lookups = _load_lookups(spark, args) or Lookups(spark, args.exports)
    with warehouse.transaction(settings.as_of) as txn:
        bronze.load_bronze(
            args.exports, txn, dict(args.file), multiline=not args.single_line
        )
        txn.store_lookups(lookups)


def _cmd_layer(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    tables = Tables.from_bronze(warehouse, warehouse.lookups(), settings)
    if args.command == "silver":
        loaded = layers.load_silver(tables, warehouse, args.table or tuple(SILVER))
    else:
        loaded = layers.load_gold(
            tables.reading(warehouse, SILVER), warehouse, args.table or tuple(GOLD)
        )
    layers.write_checks(tables.reading(warehouse, loaded), warehouse, loaded)


def _cmd_report(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    run_reports(Warehouse(spark, args.warehouse), args.name or REPORTS, settings)


def _cmd_forecast(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    projection = run_forecast(
        Warehouse(spark, args.warehouse), settings.as_of, settings.forecast
    )
    projection.show(settings.forecast.months * len(settings.forecast.scenarios))


def _cmd_review(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    write_review_queue(
        Tables.open(spark, args.warehouse, settings), Warehouse(spark, args.warehouse)
    )


def _cmd_validate(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    validate_exports(
        Tables.from_bronze(warehouse, warehouse.lookups(), settings), warehouse
    )


def _cmd_stream(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    inbox = EventInbox(spark, args.inbox, poll_interval=args.every)
    table = _LIVE_TABLES[args.job](spark, warehouse.path("live", args.job))
    lookups = warehouse.lookups()
    checkpoint_path = warehouse.path("progress", args.job)
    if args.job == "events":
        stream = ingest.start_event_ingest(inbox, table, lookups, checkpoint_path)
    elif args.job == "statuses":
        stream = status.start_status_upsert(inbox, table, lookups, checkpoint_path)
    else:
        departments = weekly_flow.snapshot_application_departments(
            Tables.open(spark, args.warehouse).application_context()
        )
        stream = weekly_flow.start_weekly_flow(
            inbox, table, departments, lookups, checkpoint_path
        )
    stream.awaitTermination()


def _cmd_merge(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    table = stage_durations.duration_table(spark, warehouse.path("live", "durations"))
    events = clean_stage_events(
        read_export(spark, args.folder, "stage_events"), warehouse.lookups()
    )
    stage_durations.merge_event_batch(table, events, args.delivery)


def _cmd_live(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    table = _LIVE_TABLES[args.table](
        spark, Warehouse(spark, args.warehouse).path("live", args.table)
    )
    _output_results(
        (
            stage_durations.read_durations(table)
            if args.table == "durations"
            else table.read()
        ),
        args,
    )


def _cmd_export(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    tables = Tables.open(spark, args.data, settings)
    selected_tables = {
        name: tables.raw(name) if name in EXPORTS else tables[name]
        for name in args.table or EXPORTS
    }
    bronze.export_csv(spark, selected_tables, args.folder)


def _cmd_query(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    _output_results(QUERIES[args.name](spark, args.data, settings), args)


def _cmd_sql(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    Warehouse(spark, args.warehouse).register_views()
    _output_results(spark.sql(args.statement), args)


def _cmd_log(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    _output_results(run_log(Warehouse(spark, args.warehouse)), args)


def _cmd_history(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    for commit_id, tables in Warehouse(spark, args.warehouse).superseded().items():
        print(commit_id, *tables)


def _cmd_restore(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    upkeep.restore(Warehouse(spark, args.warehouse), args.commit)


def _cmd_status(spark: SparkSession, args: Arguments, settings: Settings) -> None:
    _output_results(upkeep.list_inventory(Warehouse(spark, args.warehouse)), args)


def _parse_file_arg(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    if table not in EXPORTS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with a table among {', '.join(EXPORTS)}"
        )
    return table, file_name


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    groups = ("all", "exports", "warehouse", "result")
    parents = {name: argparse.ArgumentParser(add_help=False) for name in groups}
    forecast = DEFAULTS.forecast
    add = parents["all"].add_argument
    add(
        "--master",
        help="Spark master; by default that of spark-submit, or else this machine",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        help="the day the exports were taken; by default the warehouse's",
    )
    add(
        "--first-month",
        type=date.fromisoformat,
        help="day the forecast starts; by default it follows --as-of",
    )
    add("--months", type=int, default=forecast.months, help="months to forecast")
    add(
        "--lookback",
        type=int,
        default=forecast.lookback_months,
        help="months of history behind the forecast",
    )
    add(
        "--target",
        type=int,
        default=forecast.target,
        help="headcount target of the forecast",
    )
    add = parents["exports"].add_argument
    add("exports", help="folder of CSV exports")
    add("--lookups", help="folder of lookup tables, if they are not beside the exports")
    add(
        "--file",
        type=_parse_file_arg,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="an export's file name",
    )
    add(
        "--single-line",
        action="store_true",
        help="no cell holds a line break, so large files may be split",
    )
    parents["warehouse"].add_argument("warehouse", help="root folder of the warehouse")
    add = parents["result"].add_argument
    add("--output", help="write the result to this new folder instead of showing it")
    add("--format", choices=("parquet", "csv"), default="parquet")
    add("--rows", type=int, default=50, help="rows to show")
    return parents


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    parents = _build_parent_parsers()

    def add_command(name: str, handler, help_text: str, *groups: str):
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[parents[group] for group in ("all", *groups)]
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add = add_command(
        "refresh",
        _cmd_refresh,
        "rebuild bronze, silver and gold from CSV exports",
        "exports",
        "warehouse",
    )
    add("--trigger", default="manual", help="what started the run, for the audit log")
    add_command(
        "bronze",
        _cmd_bronze,
        "land the CSV exports that are present",
        "exports",
        "warehouse",
    )
    for layer, tables in (("silver", SILVER), ("gold", GOLD)):
        add = add_command(
            layer,
            _cmd_layer,
            f"rebuild the {layer} layer and write its checks",
            "warehouse",
        )
        add(
            "--table",
            action="append",
            choices=tables,
            help="only this table; may be repeated",
        )
    add = add_command("report", _cmd_report, "write the standing reports", "warehouse")
    add(
        "--name",
        action="append",
        choices=REPORTS,
        help="only this report; may be repeated",
    )
    add_command("forecast", _cmd_forecast, "write the headcount forecast", "warehouse")
    add_command(
        "validate",
        _cmd_validate,
        "list the bronze cells that break the data dictionary",
        "warehouse",
    )
    add_command(
        "review",
        _cmd_review,
        "write the worklist of records that need a person",
        "warehouse",
    )
    add = add_command(
        "stream",
        _cmd_stream,
        "keep a live table current from arriving stage events",
        "warehouse",
    )
    add("job", choices=("events", "statuses", "weekly"))
    add("inbox", help="folder in which Parquet files of stage events arrive")
    add("--every", help="keep running and poll at this interval, such as '1 minute'")
    add = add_command(
        "merge",
        _cmd_merge,
        "merge a delivery of events into the live stage durations",
        "warehouse",
    )
    add("folder", help="folder that holds the delivery as a stage_events export")
    add("delivery", type=int, help="the delivery's number")
    add_command("live", _cmd_live, "show or copy a live table", "warehouse", "result")(
        "table", choices=_LIVE_TABLES
    )
    add = add_command("export", _cmd_export, "write tables as CSV")
    add("data", help="folder of exports, or a warehouse")
    add("folder", help="where the CSV datasets go")
    add(
        "--table",
        action="append",
        choices=[*EXPORTS, *SILVER, *GOLD],
        help="by default the nine raw tables",
    )
    add = add_command("query", _cmd_query, "run a query by name", "result")
    add("name", choices=QUERIES, metavar="name", help="see the list command")
    add("data", help="folder of exports, or a warehouse")
    add_command(
        "sql",
        _cmd_sql,
        "run Spark SQL over the warehouse's tables",
        "warehouse",
        "result",
    )("statement")
    add_command("log", _cmd_log, "show the audit log", "warehouse", "result")
    add_command(
        "history",
        _cmd_history,
        "list the commits whose replaced tables are still kept",
        "warehouse",
    )
    add = add_command(
        "restore",
        _cmd_restore,
        "put back the tables that a commit replaced",
        "warehouse",
    )
    add("commit", help="see the history command")
    add_command(
        "status",
        _cmd_status,
        "show each stored table's rows and as-of date",
        "warehouse",
        "result",
    )
    subparsers.add_parser("list", help="list the queries")
    return parser


def _settings(spark: SparkSession, args: Arguments) -> Settings:
    """Build settings from the CLI options. The as-of date defaults to that of the command's input tables."""
    warehouse = Warehouse(spark, args.warehouse if "warehouse" in args else args.data)
    settings = (
        DEFAULTS.at(args.as_of)
        if args.as_of
        else warehouse.settings(
            _AS_OF_SOURCE_BY_COMMAND.get(args.command, MODEL_TABLES)
        )
    )
    horizon = {
        "first_month": args.first_month or settings.forecast.first_month,
        "months": args.months,
    }
    forecast = replace(
        settings.forecast, target=args.target, lookback_months=args.lookback, **horizon
    )
    return replace(settings, forecast=forecast)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:38}{query.__doc__}" for name, query in QUERIES.items()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        args.run(spark, args, _settings(spark, args))
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"hirelake {args.command}: {error}") from error
    finally:
        release_scratch(spark)
