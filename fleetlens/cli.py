"""Command-line interface: ``python -m fleetlens <command> --inputs <folder> --warehouse <folder>``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from fleetlens.catalog import REPORTS
from fleetlens.folders import Folder
from fleetlens.functions.clock import to_day
from fleetlens.operators.events import DayRange, ValidTimeRange
from fleetlens.plans import (
    backfill,
    catch_up,
    expiry,
    export,
    extract,
    ingest,
    log_upkeep,
    maintenance,
    nightly,
    publish,
    refresh,
    reports,
)
from fleetlens.quality.analysis_table import compare_analyses
from fleetlens.session import build_session
from fleetlens.sources import schemas
from fleetlens.sources.database import Database
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.warehouse import Warehouse
from fleetlens.streaming import loads, outages, windows
from fleetlens.streaming.day_ordered import DayOrderedJob, FeedOrderPolicy
from fleetlens.streaming.job import read_file_stream

Command = Callable[[Inputs, Warehouse, Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "log": lambda folder, inputs, warehouse, options: loads.LogIngest(
        folder, inputs, warehouse.log, _build_valid_time_range(warehouse, options)
    ),
    "safety-report": lambda folder, _, warehouse, options: loads.SafetyReportFeed(
        folder, warehouse.safety_report
    ),
    "device-status": lambda folder, *_: loads.DeviceStatus(folder),
    "daily-offline": lambda folder, inputs, _, options: outages.DailyOffline(
        folder, inputs.fleet, _build_feed_order(options)
    ),
    "long-outages": lambda folder, inputs, _, options: outages.LongOutageAlerts(
        folder, order=_build_feed_order(options)
    ),
    "power-cuts": lambda folder, inputs, _, options: outages.PowerCutFollowUps(
        folder, order=_build_feed_order(options)
    ),
    "alarm-windows": lambda folder, inputs, *_: windows.AlarmWindows(
        folder, inputs.fleet
    ),
    "flapping": lambda folder, inputs, _, options: windows.FlappingSessions(
        folder, order=_build_feed_order(options)
    ),
}

# Parsers for ``--set name=value``, keyed by the report parameter's type annotation.
_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=int(seconds)),
    tuple[int, ...]: lambda numbers: tuple(map(int, numbers.split(","))),
}


def _build_database(options: Namespace) -> Database | None:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return (
        Database(options.url, properties, options.readers, dict(options.table))
        if options.url
        else None
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _days(options: Namespace) -> DayRange | None:
    return options.days and DayRange(*options.days)


def _build_feed_order(options: Namespace) -> FeedOrderPolicy:
    return FeedOrderPolicy(set_aside=options.set_aside)


def _build_valid_time_range(warehouse: Warehouse, options: Namespace) -> ValidTimeRange:
    first_day = warehouse.log.day_range().first or date.today() - timedelta(days=366)
    return ValidTimeRange(
        options.earliest or datetime.combine(first_day, time.min), options.latest
    )


def _get_complete_day_events(inputs: Inputs) -> DataFrame:
    """Exclude today's events until the next nightly run, since a partially processed day would look complete."""
    return inputs.events.filter(~to_day("eventtime").eqNullSafe(date.today()))


def _run_nightly(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> None:
    """Process yesterday's data, resuming the run if it was interrupted."""
    added = nightly.run_nightly(
        inputs.spark,
        options.run_date,
        inputs,
        warehouse.folder.path,
        database=_build_database(options),
        retries=nightly.RetryPolicy(
            options.retries, timedelta(seconds=options.retry_seconds)
        ),
        companies_per_write=options.companies_per_write,
    )
    print(
        f"added {added.visibility.count()} visibility rows and {added.safety.count()} harsh alarms"
    )


def _run_catch_up(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Process all pending windows in the ledger."""
    summary_df = catch_up.catch_up(
        inputs.spark, inputs, warehouse.folder.path, _build_database(options)
    )
    days = {run.report_date for run in summary_df.collect()}
    if missed_count := reports.top_up_safety_report(
        warehouse.log, warehouse.safety_report, days
    ).count():
        print(
            f"added {missed_count} harsh alarms to days that the safety report had already passed"
        )
    return summary_df


def _run_backfill(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the analysis table for a date range."""
    backfill.backfill(warehouse.over(inputs), warehouse.analysis, _days(options))


def _run_late_events(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Ingest late-arriving events into the log and correct the affected analysis rows."""
    return backfill.ingest_late_events(inputs, warehouse)


def _run_reload_reports(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> None:
    """Rewrite previously loaded days of both reports after a backfill or late events."""
    last_day = options.until or warehouse.analysis.newest_day() or options.since
    reports.reload_reports(
        warehouse.over(inputs), warehouse, DayRange(options.since, last_day)
    )


def _run_merge(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Upsert source events into the log, quarantine those with invalid timestamps and correct the analysis."""
    valid_range = _build_valid_time_range(warehouse, options)
    actions_df = maintenance.ingest_source_events(
        _get_complete_day_events(inputs), inputs.positions, warehouse, valid_range
    )
    maintenance.correct_stale_devices(inputs, warehouse)
    return (
        actions_df.union(warehouse.quarantined_events.read().select("id", "verdict"))
        .groupBy("action")
        .count()
    )


def _run_maintenance(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Archive, merge, rebuild the analysis and reload both reports in a single run."""
    valid_range = _build_valid_time_range(warehouse, options)
    return maintenance.run_maintenance(
        inputs, warehouse, options.cutoff, valid_range, _get_complete_day_events(inputs)
    )


def _run_expire(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List superseded folders that are past their grace period and safe to delete."""
    return expiry.expire_superseded_data(
        warehouse, timedelta(hours=options.grace_hours)
    )


def _run_erase(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Delete offboarded companies' rows from the log, its archive, the analysis table and both reports."""
    companies_df = inputs.spark.createDataFrame(
        [(company_id,) for company_id in options.companies], "company_id long"
    )
    counts_df = expiry.erase_companies(companies_df, inputs.fleet, warehouse)
    print(
        "superseded files still hold the erased rows; remove the folders that `expire --grace-hours 0` lists"
    )
    return counts_df


def _run_publish(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> None:
    """Publish the analysis table and both reports to a database."""
    days = options.days and _days(options).dates()
    tables = {name: table.read(days) for name, table in warehouse.results().items()}
    publish.publish_tables(
        tables, _build_database(options), days, column_types=dict(options.type)
    )


def _run_compaction(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Compact the log, removing duplicates."""
    return log_upkeep.compact(warehouse.log.read(), warehouse.log)


def _run_retention(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> None:
    """Move old events from the log to its archive."""
    log_upkeep.archive_before(warehouse, options.cutoff)


def _run_load_database(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> None:
    """Load events in a time range directly from the source database."""
    extract.load_from_database(_build_database(options), *options.range, warehouse.log)


def _run_load_dumps(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> None:
    """Load a CSV dump of events with a JSON Lines dump of positions."""
    ingest.load_from_dumps(options.events, options.positions, warehouse)


def _run_refresh(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Refresh the fleet tables from the input folder, or the fleet tables and settings from a database."""
    if database := _build_database(options):
        return refresh.refresh_from_database(database, warehouse)
    table_names = refresh.FLEET_TABLES + (
        refresh.AUXILIARY_TABLES if options.auxiliary else ()
    )
    return refresh.refresh_tables(inputs.as_stored, table_names, warehouse)


def _run_vehicle_updates(
    inputs: Inputs, warehouse: Warehouse, options: Namespace
) -> DataFrame:
    """Upsert extracted vehicle records into the vehicle master table and update its attribute history."""
    refresh.vehicle_attribute_history(inputs.spark, inputs, warehouse.folder.path)
    return (
        refresh.vehicle_master_upsert(inputs.spark, inputs, warehouse.folder.path)
        .groupBy("action")
        .count()
    )


def _run_export(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Export the visibility report as CSV files per company and month."""
    return export.export_report(
        warehouse.visibility_report.read(), Folder(inputs.spark, options.to)
    )


def _run_compare(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the differences between a legacy job's analysis table and the warehouse's."""
    legacy_df = schemas.require_schema(
        inputs.spark.read.parquet(options.legacy), schemas.ANALYSIS, options.legacy
    )
    return compare_analyses(legacy_df, warehouse.analysis.read())


def _run_stream(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a streaming job on a folder of incoming Parquet files."""
    folder = warehouse.folder / "streams" / options.name
    job = _STREAMING_JOBS[options.name](
        folder, warehouse.over(inputs), warehouse, options
    )
    trigger_interval = (
        timedelta(seconds=options.every_seconds) if options.every_seconds else None
    )
    job.start(
        read_file_stream(inputs.spark, options.feed, job.feed_schema),
        trigger_interval,
        options.partitions,
    ).awaitTermination()
    if options.end_of_feed and isinstance(job, DayOrderedJob):
        job.close_day()
    return job.read()


def _run_report(inputs: Inputs, warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compute a report by name, using warehouse tables where available."""
    report = REPORTS[options.name]
    parameters = inspect.signature(report).parameters
    parsers = {
        name: parse
        for name, param in parameters.items()
        if (parse := _TYPE_PARSERS.get(param.annotation))
    }
    kwargs = (
        {"warehouse_dir": warehouse.folder.path}
        if "warehouse_dir" in parameters
        else {}
    )
    for setting in options.set:
        name, _, text = setting.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"{options.name} has no parameter {name}; it has: {', '.join(parsers) or 'none'}"
            )
        kwargs[name] = parsers[name](text)
    return report(inputs.spark, warehouse.over(inputs, _days(options)), **kwargs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetlens", description="Fleet visibility analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    key_value_kwargs = {"action": "append", "type": _parse_key_value, "default": []}

    def add_command(name: str, run: Command, as_reader: bool = False) -> ArgumentParser:
        options = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run, as_reader=as_reader)
        options.add_argument(
            "--inputs", required=True, help="folder of <table>.parquet inputs"
        )
        options.add_argument(
            "--warehouse",
            required=run is not _run_report,
            help="folder of the written tables",
        )
        options.add_argument(
            "--output",
            help="new folder for the command's result as Parquet; default: show its top",
        )
        return options

    def add_database_args(
        options: ArgumentParser, required: bool = False
    ) -> ArgumentParser:
        options.add_argument(
            "--url", required=required, help="JDBC URL of the database"
        )
        options.add_argument(
            "--properties",
            type=Path,
            help="JSON file of connection properties, such as the password",
        )
        options.add_argument(
            "--readers", type=int, default=Database.readers, help="parallel connections"
        )
        options.add_argument(
            "--table",
            **key_value_kwargs,
            metavar="NAME=THEIRS",
            help="the database's name for a table",
        )
        return options

    def add_day_range_args(options: ArgumentParser) -> ArgumentParser:
        options.add_argument(
            "--days",
            nargs=2,
            type=date.fromisoformat,
            metavar=("FIRST", "LAST"),
            help="default: all",
        )
        return options

    def add_time_range_args(options: ArgumentParser) -> ArgumentParser:
        options.add_argument(
            "--earliest",
            type=datetime.fromisoformat,
            help="plausible time; default: the log's start",
        )
        options.add_argument(
            "--latest",
            type=datetime.fromisoformat,
            help="plausible time; default: a day from now",
        )
        return options

    options = add_database_args(add_command("nightly", _run_nightly))
    options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    options.add_argument("--retries", type=int, default=nightly.RetryPolicy.times)
    options.add_argument(
        "--retry-seconds", type=float, default=nightly.RetryPolicy.delay.total_seconds()
    )
    options.add_argument("--companies-per-write", type=int, help="default: all at once")
    add_database_args(add_command("catch-up", _run_catch_up))
    add_day_range_args(add_command("backfill", _run_backfill))
    add_command("late-events", _run_late_events)
    options = add_command("reload-reports", _run_reload_reports)
    options.add_argument("--since", type=date.fromisoformat, required=True)
    options.add_argument(
        "--until", type=date.fromisoformat, help="default: the newest analysed day"
    )
    add_time_range_args(add_command("merge", _run_merge))
    add_time_range_args(add_command("maintain", _run_maintenance)).add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True
    )
    add_command("expire", _run_expire).add_argument(
        "--grace-hours", type=float, default=24
    )
    add_command("erase", _run_erase).add_argument(
        "--companies", nargs="+", type=int, required=True
    )
    options = add_day_range_args(
        add_database_args(
            add_command("publish", _run_publish, as_reader=True), required=True
        )
    )
    options.add_argument(
        "--type",
        **key_value_kwargs,
        metavar="SPARK=SQL",
        help="a column type, such as string=TEXT",
    )
    add_command("compact", _run_compaction)
    add_command("retain", _run_retention).add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True
    )
    options = add_database_args(
        add_command("load-database", _run_load_database), required=True
    )
    options.add_argument(
        "--range",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        required=True,
    )
    options = add_command("load-dumps", _run_load_dumps)
    options.add_argument("--events", required=True)
    options.add_argument("--positions", required=True)
    options = add_database_args(add_command("refresh", _run_refresh))
    options.add_argument(
        "--auxiliary", action="store_true", help="also the five other tables"
    )
    add_command("vehicles", _run_vehicle_updates)
    add_command("export", _run_export, as_reader=True).add_argument(
        "--to", required=True
    )
    options = add_command("compare", _run_compare, as_reader=True)
    options.add_argument(
        "--legacy", required=True, help="the other job's table, as Parquet"
    )
    options = add_time_range_args(add_command("stream", _run_stream))
    options.add_argument("name", choices=_STREAMING_JOBS)
    options.add_argument("--feed", required=True)
    options.add_argument(
        "--every-seconds",
        type=int,
        help="default: work off what has arrived, then stop",
    )
    options.add_argument(
        "--partitions", type=int, help="of the shuffles; default: the session's"
    )
    options.add_argument(
        "--set-aside",
        action="store_true",
        help="keep rows that break the order apart; default: stop",
    )
    options.add_argument(
        "--end-of-feed",
        action="store_true",
        help="then let time run to the end of the last day",
    )
    options = add_day_range_args(add_command("report", _run_report, as_reader=True))
    options.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    inputs = Inputs(build_session(), options.inputs)
    if options.as_reader:
        warehouse = Warehouse(inputs.spark, options.warehouse, as_reader=True)
    else:
        warehouse = nightly.init_warehouse(inputs, options.warehouse)
    result_df = options.run(inputs, warehouse, options)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(truncate=40)
