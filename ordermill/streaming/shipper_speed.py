"""Maintain average days to ship per company as orders ship, change carrier or are deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import DAYS_TO_SHIP
from ordermill.operators.changes import get_latest_changes
from ordermill.plans import star
from ordermill.plans.dimensions import SHIPPER
from ordermill.schemas import Tables
from ordermill.sources.keyed import OrderTable
from ordermill.sources.shared import passing_stages
from ordermill.streaming.running_report import RunningReport


def _shipment_delta_sql(shipment: str, sign: int) -> str:
    """Build SQL for the delta row that adds (1) or retracts (-1) a shipment's contribution."""
    signed_line_count = f"{sign} * line_count"
    return f"""struct(
        {shipment}.company AS shipping_company,
        {signed_line_count} AS line_count,
        IF({shipment}.days IS NULL, {signed_line_count}, 0) AS unshipped_lines,
        coalesce({shipment}.days, 0) * {signed_line_count} AS ship_days)"""


class ShipperSpeed(RunningReport):
    """Bootstraps from the static orders in `at_rest`, then applies the CDC stream.

    The large tables are read only on the first run. After that, each change retracts its order's
    previous contribution and adds the new one, unless a newer change was already applied. Each
    batch scans a narrow table of per-order contributions and upserts only those that changed. The
    report is committed first, so a replay after a failure in between still sees the old values.
    """

    name = "shipper_speed"
    by = ("shipping_company",)

    @property
    def orders(self) -> OrderTable:
        return OrderTable(self.warehouse, f"{self.name}_orders")

    @property
    def tables(self) -> list[str]:
        return [self.name, self.orders.edits]

    def _shipments(self, headers_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each order's company and days to ship. Company is null if undated or deleted."""
        joined_df = star.join_dimensions(
            headers_df, self.at_rest, [SHIPPER], ["shipping_company"]
        )
        company = "IF(order_date IS NULL, NULL, shipping_company)"
        shipment = f"struct({company} AS company, {DAYS_TO_SHIP} AS days) AS shipment"
        return joined_df.selectExpr("order_id", shipment, *extra_columns)

    def prepare(self) -> None:
        if self.orders.name not in self.warehouse:
            # Keep lines without a header, since a later change may insert their order.
            lines_df = self.at_rest["order_details"]
            counts_df = lines_df.groupBy("order_id").agg(
                F.count("*").alias("line_count")
            )
            orders_df = counts_df.join(
                self._shipments(self.at_rest["order_headers"]), "order_id", "left"
            )
            self.orders.create(
                orders_df.selectExpr("*", "bigint(NULL) AS last_change_id")
            )
        if self.name not in self.warehouse:
            deltas_df = self.orders.read().selectExpr(
                f"inline(array({_shipment_delta_sql('shipment', 1)}))"
            )
            self.warehouse.replace(self.name, self.add_up(deltas_df))

    def events(self, streams: Tables) -> DataFrame:
        return streams["order_changes"].select(
            "change_id",
            "change_type",
            "order_id",
            "order_date",
            "shipped_date",
            "ship_via",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lacks(self.orders.name, batch_id):
            return
        stored_df = self.orders.read()
        previous_df = stored_df.selectExpr(
            "order_id", "line_count", "shipment AS earlier", "last_change_id AS applied"
        )
        with passing_stages(self.warehouse.spark) as stage:
            # Materialize the changes so Spark knows their size and can broadcast a typical batch.
            changes_df = stage(
                self._shipments(get_latest_changes(batch_df), "last_change_id")
            )
            is_newer = "applied IS NULL OR last_change_id > applied"
            updated_df = stage(
                previous_df.join(changes_df, "order_id").filter(is_newer)
            )
            if self.lacks(self.name, batch_id):
                deltas_sql = f"{_shipment_delta_sql('earlier', -1)}, {_shipment_delta_sql('shipment', 1)}"
                self.add(
                    updated_df.selectExpr(f"inline(array({deltas_sql}))"), batch_id
                )
            self.orders.upsert(updated_df.select(*stored_df.columns), batch_id=batch_id)

    def result(self) -> DataFrame:
        report_df = self.warehouse[self.name].filter(
            "shipping_company IS NOT NULL AND line_count > 0"
        )
        return report_df.selectExpr(
            "shipping_company",
            "line_count",
            "unshipped_lines",
            "try_divide(ship_days, line_count - unshipped_lines) AS avg_days_to_ship",
        )
