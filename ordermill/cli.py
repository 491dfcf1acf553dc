"""The command line: one subcommand for each job that a team would schedule."""

import argparse
import datetime
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill.analysis import queries as analysis_queries
from ordermill.errors import OrdermillError, VerificationError
from ordermill.estimates import queries as estimate_queries
from ordermill.functions.labels import format_decimal
from ordermill.load import history, incremental, migrate, snapshot, validation
from ordermill.load import queries as load_queries
from ordermill.models import queries as model_queries
from ordermill.operators.columns import conform_to_schema
from ordermill.plans.filters import ALL, SELECTION_COLUMNS, Filters
from ordermill.plans.views import load_order_lines, load_product_catalog, open_warehouse
from ordermill.reconcile import queries as reconcile_queries
from ordermill.reconcile.status import OK
from ordermill.reconcile.totals import verify_migration
from ordermill.reports import queries as report_queries
from ordermill.reports.options import filter_options
from ordermill.reports.pages import PAGES, Dashboard
from ordermill.reports.refresh import label_columns, refresh_dashboard
from ordermill.reports.saved_dashboards import publish_saved_dashboards
from ordermill.schemas import REPORT_FILTERS, SOURCE_TABLES, Tables
from ordermill.session import build_session
from ordermill.sources.jdbc import JdbcDatabase
from ordermill.sources.keyed import OrderTable
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.text import TextSource, export_text
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.control_totals import ControlTotals
from ordermill.streaming.job import LandingFolder
from ordermill.streaming.monthly_revenue import MonthlyOrdersRevenue
from ordermill.streaming.order_lines import OrderFacts
from ordermill.streaming.order_states import OrderStates
from ordermill.streaming.shipper_speed import ShipperSpeed

QUERIES = {
    name: function
    for module in (
        load_queries,
        reconcile_queries,
        report_queries,
        analysis_queries,
        estimate_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    job.name: job
    for job in (
        OrderFacts,
        OrderStates,
        ControlTotals,
        MonthlyOrdersRevenue,
        ShipperSpeed,
    )
}


class Commands:
    """The subcommands. Each one's first docstring line is its help text."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.args.master)

    def migrate(self) -> None:
        """Replace the eight warehouse tables from a source, and publish the views."""
        load = migrate.resume_migration if self.args.resume else migrate.migrate_tables
        self._show(load(self._source(), self._warehouse()))

    def verify(self) -> None:
        """Compare the warehouse with its source; the exit status is 1 on any mismatch."""
        checks = verify_migration(self._source(), self._warehouse())
        self._show(checks.orderBy("check_type", "check_name"))
        failed = sorted(
            check.check_name for check in checks.collect() if check.status != OK
        )
        if failed:
            raise VerificationError(f"The warehouse differs in: {', '.join(failed)}.")

    def merge_orders(self) -> None:
        """Insert, update and delete the warehouse's orders until they equal the source's."""
        table = OrderTable(self._warehouse(), "order_headers")
        merged = incremental.merge_orders(self._source()["order_headers"], table)
        self._show(merged.groupBy("action").count().orderBy("action"))

    def repair_lines(self) -> None:
        """Replace the warehouse's lines of the orders in which they differ from the source's."""
        table = OrderTable(self._warehouse(), "order_details")
        self._show(incremental.repair_lines(self._source()["order_details"], table))

    def apply_changes(self) -> None:
        """Catch the warehouse's orders up with the source's change log."""
        table = OrderTable(self._warehouse(), "order_headers")
        orders = incremental.apply_changes(self._source()["order_changes"], table)
        self._show(
            orders.selectExpr("count(*) AS orders", "count(last_change_id) AS changed")
        )

    def history(self) -> None:
        """Store every version of every order, from the source's orders and its change log."""
        source = self._source()
        headers = source["order_headers"]
        changes = source["order_changes"]
        versions = history.store_order_history(headers, changes, self._warehouse())
        self._show(versions.groupBy("is_current").count().orderBy("is_current"))

    def fold(self) -> None:
        """Rewrite a table with the edits that merges, change logs or streams left beside it."""
        OrderTable(self._warehouse(), self.args.table).fold()

    def validate_lines(self) -> None:
        """Load order lines into a table of accepted ones and a quarantine."""
        self._show(validation.load_validated_lines(self._source(), self._warehouse()))

    def export(self) -> None:
        """Copy the warehouse's tables to a database, or to a new folder of text files."""
        warehouse = self._warehouse()
        target = self.args.target
        for spec in SOURCE_TABLES:
            rows = warehouse[spec.name].select(*spec.columns)
            if target.startswith("jdbc:"):
                print(migrate.export_table(rows, spec, self._database(target)))
            else:
                export_text(rows, f"{target}/{spec.name}")

    def snapshot(self) -> None:
        """Store the order-line view by month; later runs rewrite only the months that differ."""
        warehouse = self._warehouse()
        lines = load_order_lines(warehouse)
        if snapshot.SNAPSHOT_TABLE in warehouse and not self.args.full:
            months = snapshot.refresh_changed_months(lines, warehouse)
        else:
            months = snapshot.summarize_snapshot(
                snapshot.store_snapshot(lines, warehouse)
            )
        self._show(months.orderBy("month"))

    def page(self) -> None:
        """Show the reports of one dashboard page."""
        warehouse = self._warehouse()
        filters = self._filters()
        if self.args.from_snapshot:
            lines = snapshot.read_snapshot(warehouse, filters)
            dashboard = Dashboard.over(lines, load_product_catalog(warehouse))
        else:
            dashboard = Dashboard.open(warehouse)
        for name, report in dashboard.page(self.args.name, filters).items():
            print(name)
            self._show(label_columns(report.orderBy(report.columns[0])))

    def options(self) -> None:
        """List the choices of one dashboard filter."""
        lines = load_order_lines(self._warehouse())
        self._show(filter_options(lines, self.args.name, self._filters()))

    def refresh(self) -> None:
        """Store every report of the dashboard, and its filters' choices."""
        self._show(
            refresh_dashboard(self._warehouse(), self.args.output, self._filters())
        )

    def dashboards(self) -> None:
        """Store a finished dashboard for every saved filter state."""
        saved = conform_to_schema(
            self.spark.read.parquet(self.args.states), REPORT_FILTERS
        )
        namespace = f"{self.args.namespace}_dashboards"
        stored = publish_saved_dashboards(
            self._warehouse(), saved, self.args.output, namespace
        )
        self._show(stored.groupBy("filter_id").count().orderBy("filter_id"))

    def sql(self) -> None:
        """Run SQL against the warehouse's tables and views."""
        self._deliver(self._warehouse().sql(self.args.statement))

    def query(self) -> None:
        """Run a ready-made query straight on a folder of Parquet tables."""
        self._deliver(QUERIES[self.args.name](self.spark, self.args.folder))

    def queries(self) -> None:
        """List the ready-made queries."""
        print("\n".join(f"{name:32}{query.__doc__}" for name, query in QUERIES.items()))

    def stream(self) -> None:
        """Apply the files that arrive in a landing folder to a warehouse table."""
        job = STREAMS[self.args.name](self._warehouse())
        job.start(
            LandingFolder(self.spark, self.args.landing), self.args.every
        ).awaitTermination()
        self._show(job.result())

    def superseded(self) -> None:
        """List the warehouse's folders that are out of use, for a retention policy."""
        for folder in self._warehouse().superseded():
            print(folder)

    def _warehouse(self) -> Warehouse:
        return open_warehouse(self.spark, self.args.warehouse, self.args.namespace)

    def _database(self, url: str) -> JdbcDatabase:
        settings = json.loads(self.args.jdbc.read_text()) if self.args.jdbc else {}
        return JdbcDatabase(self.spark, url, **settings)

    def _source(self) -> Tables:
        location = self.args.source
        if location.startswith("jdbc:"):
            return self._database(location)
        if self.args.text:
            return TextSource(self.spark, location)
        return ParquetSource(self.spark, location, strict=True)

    def _filters(self) -> Filters:
        return Filters.from_saved(vars(self.args))

    def _show(self, result: DataFrame) -> None:
        doubles = (name for name, kind in result.dtypes if kind == "double")
        readable = {
            name: format_decimal(result[f"`{name}`"], "#,##0.####") for name in doubles
        }
        result.withColumns(readable).show(self.args.rows, truncate=False)

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            self._show(result)


def _build_parser() -> argparse.ArgumentParser:
    def options(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    common = options()
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument("--rows", type=int, default=100, help="how many rows to print")
    warehouse = options(common)
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--namespace", default="sales", help="its name in the catalog"
    )
    jdbc = options(warehouse)
    jdbc.add_argument(
        "--jdbc", type=Path, help="JSON file of options, table_names and connections"
    )
    source = options(jdbc)
    source.add_argument(
        "--source", required=True, help="a folder of tables, or a JDBC URL"
    )
    source.add_argument(
        "--text", action="store_true", help="the folder holds text, not Parquet"
    )
    filters = options(warehouse)
    for selection in SELECTION_COLUMNS:
        filters.add_argument(f"--{selection}", default=ALL)
    for end in ("--start-date", "--end-date"):
        filters.add_argument(
            end, type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
        )
    output = options()
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = subcommands.add_parser(name, parents=parents, help=run.__doc__)
        added.set_defaults(run=run)
        return added

    command(Commands.migrate, source).add_argument("--resume", action="store_true")
    command(Commands.verify, source)
    command(Commands.merge_orders, source)
    command(Commands.repair_lines, source)
    command(Commands.apply_changes, source)
    command(Commands.history, source)
    command(Commands.fold, warehouse).add_argument("table")
    command(Commands.validate_lines, source)
    command(Commands.export, jdbc).add_argument("target", help="a JDBC URL or a folder")
    command(Commands.snapshot, warehouse).add_argument("--full", action="store_true")
    page = command(Commands.page, filters)
    page.add_argument("name", choices=PAGES)
    page.add_argument("--from-snapshot", action="store_true")
    command(Commands.options, filters).add_argument("name", choices=SELECTION_COLUMNS)
    command(Commands.refresh, filters).add_argument(
        "output", help="the dashboard's folder"
    )
    dashboards = command(Commands.dashboards, warehouse)
    dashboards.add_argument("states", help="a Parquet table of saved filter states")
    dashboards.add_argument("output", help="the dashboards' folder")
    command(Commands.sql, warehouse, output).add_argument("statement")
    query = command(Commands.query, common, output)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `ordermill queries`"
    )
    query.add_argument("folder")
    command(Commands.queries)
    stream = command(Commands.stream, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("landing", help="the folder in which files arrive")
    stream.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    command(Commands.superseded, warehouse)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(Commands(args))
    except OrdermillError as error:
        print(f"ordermill: {error}", file=sys.stderr)
        return 1
    return 0
