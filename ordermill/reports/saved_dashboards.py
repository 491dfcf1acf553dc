"""Build the dashboard for every saved filter in a single pass over the order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_label
from ordermill.functions.measures import (
    AVG_DAYS_TO_SHIP,
    PERFORMANCE_MEASURES,
    REVENUE_PER_ORDER,
)
from ordermill.operators.grouping import TOTAL_LABEL, aggregate, union_all
from ordermill.operators.ranking import amount_sort_key, top_k, with_position
from ordermill.plans.filters import ALL
from ordermill.reports.overview import build_cards_column
from ordermill.reports.selections import sales_per_saved_filter
from ordermill.schemas import Tables
from ordermill.sources.shared import stage
from ordermill.sources.warehouse import Warehouse

DASHBOARDS = "saved_filter_dashboards"
TOP_K = 5

_MEASURES = (*PERFORMANCE_MEASURES, AVG_DAYS_TO_SHIP, REVENUE_PER_ORDER)
_PERFORMANCE_COLUMNS = tuple(measure.name for measure in PERFORMANCE_MEASURES)
_PER_ORDER_COLUMNS = ("orders", "net_revenue", "revenue_per_order")
# (page, report) -> (breakdown, measures, sort expression), excluding KPI cards. Ties sort by label.
_REPORTS = {
    ("overview", "country"): ("country", ("net_revenue",), "0"),
    ("overview", "month"): ("month", ("orders", "gross_revenue"), "0"),
    ("overview", "shipper"): ("shipper", ("avg_days_to_ship",), "avg_days_to_ship"),
    ("category_product", "top"): ("product", ("orders",), "-orders"),
    ("category_product", "bottom"): ("product", ("orders",), "orders"),
    ("category_product", "performance"): ("category", _PERFORMANCE_COLUMNS, "0"),
    ("employees", "top"): ("employee", ("orders",), "-orders"),
    ("employees", "bottom"): ("employee", ("orders",), "orders"),
    ("employees", "performance"): ("title", _PERFORMANCE_COLUMNS, "0"),
    ("employees", "waterfall"): ("title", ("net_revenue",), "net_revenue"),
    ("employees", "per_order"): ("employee", _PER_ORDER_COLUMNS, "-revenue_per_order"),
}
_BREAKDOWNS_WITH_TOTAL = ("category", "title")
_REPORT_KEYS = ("filter_id", "page", "report")


def build_saved_dashboards(tables: Tables, saved_filters: DataFrame) -> DataFrame:
    """Return all sales report rows for each saved filter, numbered by `position` within a report.

    KPIs are returned as cards. A filter that matches nothing still gets zero-valued cards and total
    rows. Sort values are compared to six decimal places, and ties are broken by ascending label.
    """
    aggregates = _aggregate_breakdowns(tables, saved_filters)
    order_by = ["is_total", F.asc_nulls_last("sort_key"), "label"]
    top_k_ids = [
        report_id for report_id in _REPORTS if report_id[1] in ("top", "bottom")
    ]
    reports = [
        _build_report_rows(
            aggregates,
            [report_id for report_id in _REPORTS if report_id not in top_k_ids],
        )
    ]
    for report_id in top_k_ids:
        breakdown, _, sort_expr = _REPORTS[report_id]
        breakdown_df = aggregates.filter(F.col("breakdown") == breakdown)
        top_k_df = top_k(
            breakdown_df, [F.expr(sort_expr), "label"], TOP_K, ["filter_id"]
        )
        reports.append(_build_report_rows(top_k_df, [report_id]))
    kpis = aggregates.filter("breakdown = 'all'").fillna(0)
    card_rows = F.inline(build_cards_column()).alias(
        "position", "label", "card_value", "card_text"
    )
    parts = [
        kpis.select("filter_id", *_report_id_columns("overview", "kpi"), card_rows),
        with_position(union_all(reports), order_by, _REPORT_KEYS),
    ]
    output_columns = (
        "position",
        "label",
        "card_value",
        "card_text",
        *(m.name for m in _MEASURES),
    )
    return union_all(parts).select(*_REPORT_KEYS, *output_columns)


def publish_saved_dashboards(
    tables: Tables,
    saved_filters: DataFrame,
    output_folder: str,
    namespace: str = "sales_dashboards",
) -> DataFrame:
    """Write the `build_saved_dashboards` output, replacing any previous run, and read it back."""
    warehouse = Warehouse(saved_filters.sparkSession, output_folder, namespace)
    return warehouse.replace(DASHBOARDS, build_saved_dashboards(tables, saved_filters))


def _report_id_columns(page: str, report: str) -> list[Column]:
    return [F.lit(page).alias("page"), F.lit(report).alias("report")]


def _build_report_rows(
    aggregates: DataFrame, report_ids: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the rows and `sort_key` of the given `_REPORTS` in one pass over the aggregates."""
    specs = [_REPORTS[report_id] for report_id in report_ids]
    measure_names = [
        m.name for m in _MEASURES if any(m.name in measures for _, measures, _ in specs)
    ]
    stack_args = []
    for report_id, (breakdown, measures, sort_expr) in zip(report_ids, specs):
        stack_args += [F.col("breakdown") == breakdown, *_report_id_columns(*report_id)]
        stack_args += [amount_sort_key(F.expr(f"double({sort_expr})"), decimals=6)]
        stack_args += [
            F.col(name) if name in measures else F.lit(None) for name in measure_names
        ]
    stacked = F.stack(F.lit(len(report_ids)), *stack_args).alias(
        "fits", "page", "report", "sort_key", *measure_names
    )
    filtered_df = aggregates.filter(
        F.col("breakdown").isin([breakdown for breakdown, _, _ in specs])
    )
    return (
        filtered_df.select("filter_id", "label", "is_total", stacked)
        .filter("fits")
        .drop("fits")
    )


def _aggregate_breakdowns(tables: Tables, saved_filters: DataFrame) -> DataFrame:
    """Aggregate by filter, breakdown and label, with total rows. Products only get order counts."""
    breakdowns = {
        "all": F.lit(ALL),
        "country": F.col("customer_country"),
        "month": month_label("order_date"),
        "shipper": F.col("shipping_company"),
        "product": F.col("product_name"),
        "category": F.col("category_name"),
        "employee": F.col("employee_name"),
        "title": F.col("employee_title"),
    }
    group_keys = ["filter_id", "breakdown", "label"]
    order_level = ["all", "country", "month", "shipper", "employee", "title"]
    sales = stage(
        sales_per_saved_filter(
            tables, saved_filters, breakdowns, ["product"], order_level
        )
    )
    product_sales = sales.filter("breakdown = 'product'")
    other_sales = sales.filter("breakdown != 'product'")
    is_total_expr = f"explode(IF(breakdown IN {_BREAKDOWNS_WITH_TOTAL}, array(false, true), array(false))) AS is_total"
    required_rows = [
        ("all", ALL, False),
        *((breakdown, TOTAL_LABEL, True) for breakdown in _BREAKDOWNS_WITH_TOTAL),
    ]
    placeholder_expr = f"inline(array({', '.join(map(str, required_rows))})) AS (breakdown, label, is_total)"
    expanded_df = union_all(
        [
            other_sales.selectExpr("*", is_total_expr),
            saved_filters.selectExpr("filter_id", placeholder_expr),
        ]
    )
    labelled_df = expanded_df.withColumn(
        "label", F.expr(f"IF(is_total, '{TOTAL_LABEL}', label)")
    )
    aggregates = stage(aggregate(labelled_df, [*group_keys, "is_total"], _MEASURES))
    return union_all(
        [
            aggregates,
            product_sales.selectExpr(*group_keys, "false AS is_total", "orders"),
        ]
    )
