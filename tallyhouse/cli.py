"""Command-line interface for running jobs from a scheduler."""

from __future__ import annotations

import argparse
import configparser
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import database, deliveries, load, maintenance, publish, refresh
from tallyhouse.plans import (
    cohorts,
    dimensions,
    lifecycle,
    models,
    profiling,
    rfm,
    spending,
    storage,
    streams,
    transactions,
)
from tallyhouse.schema import (
    CALENDAR,
    CUSTOMER_FEED,
    FACT_TRANSACTION,
    LOADS,
    TRANSACTION_FEED,
    Calendar,
    Table,
)
from tallyhouse.session import build_session, build_local_session
from tallyhouse.sources import catalog, views
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import loads, reports
from tallyhouse.streaming.base import read_deliveries, read_feeds
from tallyhouse.streaming.warehouse import WarehouseLoad

QueryBuilder = Callable[[SparkSession, str], DataFrame]

_MAX_DISPLAY_ROWS = 60

# Maps each streaming job to its input table and a factory that takes a warehouse and the parsed arguments.
_STREAMING_JOBS = {
    "fact_load": (
        TRANSACTION_FEED,
        lambda w, args: loads.FactLoad(w, args.folder, _calendar(args)),
    ),
    "new_customers": (
        CUSTOMER_FEED,
        lambda w, args: loads.NewCustomers(w, args.folder),
    ),
    "monthly_trends": (
        TRANSACTION_FEED,
        lambda w, args: reports.MonthlyTrends(w.spark, args.folder, _calendar(args)),
    ),
    "segment_spend": (
        TRANSACTION_FEED,
        lambda w, args: reports.SegmentSpend(w, args.folder, _calendar(args)),
    ),
    "churn_flags": (
        TRANSACTION_FEED,
        lambda w, args: reports.ChurnFlags(w, args.folder, args.as_of, _calendar(args)),
    ),
    "cohort_retention": (
        FACT_TRANSACTION,
        lambda w, args: reports.CohortRetention(w.spark, args.folder),
    ),
}


def get_query_registry() -> dict[str, QueryBuilder]:
    """Return all predefined queries, keyed by name."""
    modules = (
        rfm,
        cohorts,
        lifecycle,
        spending,
        profiling,
        dimensions,
        transactions,
        storage,
        streams,
        models,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    run(build_local_session(args.local) if args.local else build_session(), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print its result, if any."""
    result_df = args.handler(Warehouse(spark, args.warehouse), args)
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Customer and transaction analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings that suit it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parse_date = date.fromisoformat

    def add_command(
        name: str, handler: Callable, with_calendar: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument("warehouse", help="the warehouse's folder")
        if with_calendar:
            sub.add_argument(
                "--calendar",
                nargs=2,
                type=parse_date,
                default=CALENDAR,
                metavar=("START", "END"),
            )
        sub.set_defaults(handler=handler)
        return sub

    sub = add_command("declare", _declare)
    sub.add_argument("--namespace", default="analytics")

    sub = add_command("load", _load, with_calendar=True)
    sub.add_argument("--customers", nargs="+", required=True, metavar="CSV")
    sub.add_argument("--transactions", nargs="+", required=True, metavar="CSV")
    sub.add_argument("--name", help="a name by which the load can be undone")

    sub = add_command("load-feeds", _load_feeds, with_calendar=True)
    sub.add_argument("--customers", metavar="PARQUET")
    sub.add_argument("--transactions", metavar="PARQUET")
    sub.add_argument("--name", help="a name by which the load can be undone")

    sub = add_command("load-deliveries", _load_deliveries, with_calendar=True)
    sub.add_argument("--transactions", required=True, metavar="PARQUET")

    sub = add_command("hold", _hold)
    sub.add_argument("--customers", required=True, metavar="PARQUET")
    sub.add_argument("--transactions", required=True, metavar="PARQUET")

    sub = add_command("upsert", _upsert)
    sub.add_argument("--customers", required=True, metavar="PARQUET")

    sub = add_command("correct", _correct, with_calendar=True)
    sub.add_argument("--transactions", required=True, metavar="PARQUET")

    add_command("loads", _loads)
    sub = add_command("undo", _undo)
    sub.add_argument("name", help="the load's name, as the command loads shows it")

    sub = add_command("copy", _copy, with_calendar=True)
    sub.add_argument("--output", required=True)

    add_command("dedupe", _dedupe)
    add_command("recluster", _recluster)
    add_command("validate", _validate)

    sub = add_command("publish", _publish)
    sub.add_argument("--output", required=True)
    sub.add_argument("--as-of", type=parse_date, default=date.today())

    sub = add_command("refresh", _refresh)
    sub.add_argument("--output", required=True)

    sub = add_command("export", _export)
    sub.add_argument(
        "--connection",
        required=True,
        help="an INI file whose [database] has url, user and so on",
    )
    sub.add_argument(
        "--enforce",
        action="store_true",
        help="declare every rule, and set aside the rows that break one",
    )

    sub = add_command("stream", _stream, with_calendar=True)
    sub.add_argument("job", choices=_STREAMING_JOBS)
    sub.add_argument("--inbox", required=True, help="where Parquet deliveries arrive")
    sub.add_argument(
        "--folder", required=True, help="where the job keeps its progress and tables"
    )
    sub.add_argument(
        "--every", help='keep running, with a batch at an interval such as "5 minutes"'
    )
    sub.add_argument("--as-of", type=parse_date)

    sub = add_command("stream-warehouse", _stream_warehouse, with_calendar=True)
    sub.add_argument("--customers", required=True, metavar="INBOX")
    sub.add_argument("--transactions", required=True, metavar="INBOX")
    sub.add_argument("--folder", required=True, help="where the job keeps its progress")
    sub.add_argument(
        "--every", help='keep running, with a batch at an interval such as "5 minutes"'
    )

    sub = add_command("sql", _sql)
    sub.add_argument("statement")
    sub.add_argument("--as-of", type=parse_date)

    sub = add_command("query", _query)
    sub.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sub.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )
    for option in ("--as-of", "--earlier", "--start", "--end"):
        sub.add_argument(
            option, type=parse_date, help="for the queries that take this date"
        )
    return parser.parse_args(argv)


def _declare(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Register the warehouse tables in the Spark catalog."""
    catalog.create_star_schema(warehouse.spark, args.namespace, args.warehouse)
    return catalog.describe_star_schema(warehouse.spark, args.namespace)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load customer and transaction CSV files."""
    paths = (args.customers, args.transactions)
    stats = load.load_warehouse(
        warehouse.spark,
        *paths,
        args.warehouse,
        calendar=_calendar(args),
        name=args.name,
    )
    return load.build_load_audit(warehouse.spark, [stats])


def _load_feeds(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load typed feeds of customers, transactions or both."""
    customers_df = _read_feed(warehouse, CUSTOMER_FEED, args.customers)
    transactions_df = _read_feed(warehouse, TRANSACTION_FEED, args.transactions)
    stats = load.load_rows(
        warehouse,
        customers_df,
        transactions_df,
        calendar=_calendar(args),
        name=args.name,
    )
    return load.build_load_audit(warehouse.spark, [stats])


def _load_deliveries(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load each delivery of a transaction feed atomically."""
    return deliveries.load_deliveries(
        warehouse,
        _read_feed(warehouse, TRANSACTION_FEED, args.transactions),
        _calendar(args),
    )


def _hold(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Split the transactions of late-arriving customers into released and waiting tables."""
    feed_df = _read_feed(warehouse, TRANSACTION_FEED, args.transactions)
    deliveries.retry_skipped_transactions(
        warehouse, feed_df, _read_feed(warehouse, CUSTOMER_FEED, args.customers)
    )


def _upsert(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Upsert a customer feed into the customer dimension."""
    merged_df = maintenance.upsert_customers(
        warehouse, _read_feed(warehouse, CUSTOMER_FEED, args.customers)
    )
    return merged_df.groupBy("outcome").count()


def _correct(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update existing transactions with redelivered amounts and dates."""
    maintenance.apply_corrections(
        warehouse,
        _read_feed(warehouse, TRANSACTION_FEED, args.transactions),
        _calendar(args),
    )


def _loads(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List committed transaction loads, latest first."""
    return warehouse.read(LOADS).orderBy("first_key", ascending=False)


def _undo(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back a load by deleting its transactions from the fact table."""
    maintenance.undo_load(warehouse, args.name)


def _copy(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Copy the full star schema to a new warehouse."""
    maintenance.copy_warehouse(warehouse, args.output, _calendar(args))


def _dedupe(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Deduplicate the fact table."""
    maintenance.dedupe_fact(warehouse)


def _recluster(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite the fact table, clustered by date and amount."""
    maintenance.recluster_fact(warehouse)


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fail if a warehouse table has a type mismatch or constraint violation."""
    maintenance.validate_warehouse(warehouse)


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Write the nine reports."""
    return publish.publish_reports(warehouse, args.as_of, args.output)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Refresh the materialized customer activity summary and monthly trends report."""
    refresh.refresh_customer_activity(warehouse, f"{args.output}/customer_activity")
    return refresh.refresh_monthly_trends(warehouse, f"{args.output}/monthly_trends")


def _export(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Export the warehouse to a relational database."""
    config = configparser.ConfigParser(interpolation=None)
    config.optionxform = str
    with open(args.connection, encoding="utf-8") as file:
        config.read_file(file)
    export = (
        database.export_enforced_schema if args.enforce else database.export_to_database
    )
    return export(warehouse, **config["database"])


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the deliveries in an input directory."""
    table, job_factory = _STREAMING_JOBS[args.job]
    job = job_factory(warehouse, args)
    job.start(
        read_deliveries(warehouse.spark, table, args.inbox), args.every
    ).awaitTermination()
    return job.result()


def _stream_warehouse(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Stream both feeds into the warehouse, buffering transactions until their customer arrives."""
    job = WarehouseLoad(warehouse, args.folder, calendar=_calendar(args))
    feeds = read_feeds(
        warehouse.spark,
        {CUSTOMER_FEED: args.customers, TRANSACTION_FEED: args.transactions},
    )
    job.start(feeds, args.every).awaitTermination()
    return job.result().groupBy("state").count()


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables, report views and date-range functions."""
    views.register_views(warehouse, args.as_of)
    return warehouse.spark.sql(args.statement)


def _query(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query."""
    build_query = get_query_registry()[args.name]
    date_args = {
        name: value
        for name in ("as_of", "earlier", "start", "end")
        if (value := getattr(args, name))
    }
    unsupported_args = (
        date_args.keys() - inspect.signature(build_query).parameters.keys()
    )
    if unsupported_args:
        raise SystemExit(
            f"{args.name} does not take {', '.join(sorted(unsupported_args))}"
        )
    result_df = build_query(warehouse.spark, args.warehouse, **date_args)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _calendar(args: argparse.Namespace) -> Calendar:
    return Calendar(*args.calendar)


def _read_feed(
    warehouse: Warehouse, table: Table, path: str | None
) -> DataFrame | None:
    return (
        None
        if path is None
        else warehouse.spark.read.schema(table.schema).parquet(path)
    )
