"""Monthly snapshot of joined order lines, so that many reports can reuse one run of the joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import order_month
from ordermill.functions.measures import LINE_COUNT, NET_REVENUE, ORDERS, total
from ordermill.operators.grouping import summarize
from ordermill.plans.filters import Filters, apply_filters
from ordermill.reconcile.rows import compare_fingerprints
from ordermill.reconcile.status import OK
from ordermill.sources.shared import materialize
from ordermill.sources.warehouse import Warehouse

SNAPSHOT_TABLE = "order_lines_snapshot"

_BREAKDOWN_COLUMNS = (
    "customer_country",
    "employee_name",
    "shipping_company",
    "category_name",
)
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _BREAKDOWN_COLUMNS)
COMPLETE_LINES = total("complete_lines", f"count_if({_IS_COMPLETE})")


def store_snapshot(
    lines: DataFrame,
    warehouse: Warehouse,
    name: str = SNAPSHOT_TABLE,
    month_folders: bool = True,
) -> DataFrame:
    """Overwrite the snapshot and return it. Lines without a date get the month 'unknown'.

    With `month_folders`, the table is partitioned by month, so months can be read and refreshed
    individually. This shuffles every column, which isn't worth it for a snapshot that is only
    read once, in full.
    """
    lines_with_month = lines.withColumn("month", order_month())
    return warehouse.replace(
        name, lines_with_month, partition_by="month" if month_folders else None
    )


def read_snapshot(
    warehouse: Warehouse, filters: Filters = Filters(), name: str = SNAPSHOT_TABLE
) -> DataFrame:
    """Read the lines that match `filters`, pruning month partitions outside the date range."""
    lines = warehouse[name]
    if filters.has_range:
        start_month, end_month = (
            day.isoformat()[:7] for day in (filters.start_date, filters.end_date)
        )
        lines = lines.filter(F.col("month").between(start_month, end_month))
    return apply_filters(lines, filters)


def summarize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return the line count, order count, complete line count and net revenue per month.

    A line is complete if none of the main breakdown columns is null.
    """
    return summarize(
        snapshot, ["month"], [LINE_COUNT, ORDERS, COMPLETE_LINES, NET_REVENUE]
    )


def refresh_changed_months(
    lines: DataFrame, warehouse: Warehouse, name: str = SNAPSHOT_TABLE
) -> DataFrame:
    """Sync the snapshot with `lines`, overwriting only the month partitions that changed.

    Returns each month's `action` ('added', 'removed', 'rewritten' or 'kept') and its line counts
    before and after the refresh. All changed partitions are replaced in one atomic step.
    """
    source_lines = lines.withColumn("month", order_month())
    month_actions = materialize(
        compare_fingerprints(
            source_lines, warehouse[name], "month", F.col("month")
        ).selectExpr(
            "month",
            f"""CASE WHEN target_rows = 0 THEN 'added'
                     WHEN source_rows = 0 THEN 'removed'
                     WHEN status = '{OK}' THEN 'kept'
                     ELSE 'rewritten' END AS action""",
            "target_rows AS lines_before",
        )
    )
    # Safe to collect: there is at most one row per calendar month.
    changed_months = [
        row.month for row in month_actions.filter("action != 'kept'").collect()
    ]
    if changed_months:
        warehouse.replace_partitions(
            name,
            source_lines.filter(F.col("month").isin(changed_months)),
            changed_months,
        )
    line_counts = (
        warehouse[name].groupBy("month").agg(F.count("*").alias("lines_after"))
    )
    return month_actions.join(line_counts, "month", "left").fillna(0)
