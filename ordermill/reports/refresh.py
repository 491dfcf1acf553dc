"""Precompute and persist the dashboard, so it can be served without scanning the order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.load.snapshot import read_snapshot, store_snapshot
from ordermill.operators.grouping import union_with_labels
from ordermill.plans.filters import Filters
from ordermill.plans.views import load_order_lines, load_product_catalog
from ordermill.reports.options import cascading_options, sidebar_options
from ordermill.reports.pages import PAGES, Dashboard, drop_display_only_reports
from ordermill.session import run_concurrently
from ordermill.sources.warehouse import Release, Warehouse

# Maps each column to its display heading on the dashboard.
HEADINGS = {
    "position": "Position",
    "category_name": "Category Name",
    "product_name": "Product Name",
    "employee_name": "Employee Name",
    "employee_title": "Title",
    "customer_country": "Country",
    "shipping_company": "Shipping Company",
    "month": "Month",
    "metric": "Metric",
    "value": "Value",
    "label": "Label",
    "is_total": "Is Total",
    "orders": "Orders",
    "quantity": "Quantity",
    "gross_revenue": "Gross Revenue",
    "discount_amount": "Discount ($)",
    "net_revenue": "Net Revenue",
    "revenue_per_order": "Net Revenue per order",
    "avg_days_to_ship": "Average Days to Ship",
    "units_in_stock": "Units In Stock",
    "units_on_order": "Units On Order",
    "bar_start": "Bar Start",
    "bar_end": "Bar End",
}

_FILTER_OPTION_BUILDERS = {
    "filter_options": sidebar_options,
    "dependent_filter_options": cascading_options,
}


def label_columns(report: DataFrame) -> DataFrame:
    """Rename a report's columns to their display headings."""
    return report.toDF(*(HEADINGS.get(column, column) for column in report.columns))


def refresh_dashboard(
    warehouse: Warehouse, output_folder: str, filters: Filters = Filters()
) -> DataFrame:
    """Snapshot both views, write every report with `filters` applied, and return report row counts.

    `output_folder` becomes a warehouse with the namespace `<namespace>_dashboard`. It holds a
    `<page>_<report>` table for each report, plus the filter options. The previous refresh's reports
    are replaced only after all of the new ones have been written.
    """
    spark = warehouse.spark
    lines, catalog = load_order_lines(warehouse), load_product_catalog(warehouse)
    output = Warehouse(spark, output_folder, f"{warehouse.namespace}_dashboard")
    lines = store_snapshot(lines, output, month_folders=False)
    catalog = output.replace("product_catalog_snapshot", catalog)
    dashboard = Dashboard.over(read_snapshot(output, filters), catalog)

    def write_section(section: str) -> dict[str, Release]:
        if section in _FILTER_OPTION_BUILDERS:
            return {
                section: output.write(section, _FILTER_OPTION_BUILDERS[section](lines))
            }
        page = dashboard.page(section, filters)
        tables = {
            f"{section}_{name}": label_columns(report) for name, report in page.items()
        }
        releases = run_concurrently(
            spark, lambda name: output.write(name, tables[name]), tables
        )
        return dict(zip(tables, releases))

    sections = [*PAGES, *_FILTER_OPTION_BUILDERS]
    releases_by_section = dict(
        zip(sections, run_concurrently(spark, write_section, sections))
    )
    for releases in releases_by_section.values():
        for table, release in releases.items():
            output.publish(table, release)

    def count_report_rows(page: str) -> DataFrame:
        count_expr = F.count("*").alias("row_count")
        counts = {
            name.removeprefix(f"{page}_"): output[name].agg(count_expr)
            for name in releases_by_section[page]
        }
        return union_with_labels(drop_display_only_reports(counts), "report")

    return union_with_labels({page: count_report_rows(page) for page in PAGES}, "page")
