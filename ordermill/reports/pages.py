"""The dashboard's three pages, each a set of named reports.

A page reads the filtered lines once and materializes subtotals that all of its reports derive from,
so the reports stay consistent even while the warehouse is being reloaded. Each report has its own
grouping set, so it counts an order once even if the order's header is duplicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    DISTINCT_ORDERS,
    ORDERS,
    SUBTOTAL_MEASURES,
    Measure,
)
from ordermill.operators.grouping import (
    aggregate,
    expand_grouping_sets,
    union_with_labels,
    union_all,
)
from ordermill.operators.joins import repartition_if_needed
from ordermill.operators.ranking import with_position_single_partition
from ordermill.plans import star
from ordermill.plans.filters import ALL, Filters, apply_filters
from ordermill.plans.skew import get_table_skew, build_skew_profile
from ordermill.plans.views import load_product_catalog, require_views
from ordermill.reports import employees, overview, products
from ordermill.schemas import Tables
from ordermill.sources.shared import materialize
from ordermill.sources.warehouse import Warehouse

Page = dict[str, DataFrame]

PAGES = ("overview", "category_product", "employees")

# Reports that only reformat another report's values for display.
DISPLAY_ONLY = ("cards",)

# Columns that are aliased to `label` when a page is flattened.
_LABEL_COLUMNS = (
    "customer_country",
    "month",
    "shipping_company",
    "product_name",
    "category_name",
    "employee_name",
    "employee_title",
)
_LAYOUT_COLUMNS = ("position", "is_total", "bar_start", "bar_end")


@dataclass(frozen=True)
class Dashboard:
    """Builds the three dashboard pages.

    `lines` returns the filtered lines with the requested attributes, like `star.line_sales`.
    `orders` does the same, but may pre-aggregate the lines by order. `stored` means the lines are
    persisted, and therefore cheap to scan twice.
    """

    lines: Callable[..., DataFrame]
    orders: Callable[..., DataFrame]
    catalog: DataFrame
    stored: bool = False

    @classmethod
    def open(cls, warehouse: Warehouse) -> "Dashboard":
        """Create a dashboard from a warehouse.

        Spark runs all six joins of the order-line view even if a page needs only three, so pages
        read the same rows from the underlying tables, using only the joins they need.

        Raises NotPublishedError unless a load has published the warehouse's views.
        """
        require_views(warehouse)
        return cls.of_tables(warehouse, load_product_catalog(warehouse))

    @classmethod
    def of_tables(cls, tables: Tables, catalog: DataFrame | None = None) -> "Dashboard":
        """Create a dashboard from any set of tables, such as a source that hasn't been loaded."""

        def load_orders(*attributes: str, filters: Filters = Filters()) -> DataFrame:
            sales = star.order_sales(tables, *attributes, filters=filters)
            return repartition_if_needed(
                sales, get_table_skew(tables, "order_details").tasks(), "order_id"
            )

        catalog = star.product_catalog(tables) if catalog is None else catalog
        return cls(
            partial(star.line_sales, tables, by_order=True), load_orders, catalog
        )

    @classmethod
    def over(cls, lines: DataFrame, catalog: DataFrame) -> "Dashboard":
        """Create a dashboard from pre-joined, persisted order lines, such as a snapshot."""

        def filter_lines(*attributes: str, filters: Filters) -> DataFrame:
            return apply_filters(lines, filters)

        return cls(filter_lines, filter_lines, catalog, stored=True)

    def page(self, name: str, filters: Filters = Filters()) -> Page:
        """Build the page `name`, which must be one of `PAGES`."""
        if name not in PAGES:
            raise ValueError(
                f"There is no page {name}; choose from {', '.join(PAGES)}."
            )
        return getattr(self, name)(filters)

    def overview(self, filters: Filters = Filters()) -> Page:
        """Build the KPI summary and cards, country revenue, monthly trend and shipper ranking."""
        dimensions = ["customer_country", "order_date", "shipping_company"]
        orders = self.orders("customer_country", "shipping_company", filters=filters)
        orders_with_month = orders.withColumn(
            "order_date", F.trunc("order_date", "month")
        )
        sales = self._subtotals_by_each(orders_with_month, dimensions, overall=True)
        grand_total = sales.filter(
            " AND ".join(f"{dimension} IS NULL" for dimension in dimensions)
        )
        return {
            "kpi": overview.kpi_summary(grand_total),
            "cards": overview.kpi_cards(grand_total),
            "country": overview.revenue_by_country(sales),
            "month": overview.monthly_orders_revenue(sales),
            "shipper": overview.shippers_by_speed(sales),
        }

    def category_product(self, filters: Filters = Filters()) -> Page:
        """Build product ranking, category performance and stock reports. Stock is unfiltered."""
        dimensions = ["product_name", "category_name"]
        sales = self._subtotals_by_each(
            self.lines(*dimensions, filters=filters), dimensions
        )
        return {
            **_split_top_bottom(products.top_bottom_products(sales)),
            "performance": _sort_total_last(
                products.category_performance_with_total(sales)
            ),
            "stock": _sort_total_last(products.inventory_with_total(self.catalog)),
        }

    def employees(self, filters: Filters = Filters()) -> Page:
        """Build employee ranking, title performance, waterfall and revenue-per-order reports."""
        dimensions = ["employee_title", "employee_name"]
        sales = self._subtotals_by_each(
            self.orders(*dimensions, filters=filters), dimensions
        )
        return {
            **_split_top_bottom(employees.top_bottom_employees(sales)),
            "performance": _sort_total_last(
                employees.title_performance_with_total(sales)
            ),
            "waterfall": employees.revenue_waterfall(sales).withColumnRenamed(
                "step", "position"
            ),
            "per_order": employees.employees_by_order_value(sales),
        }

    def _subtotals_by_each(
        self, sales: DataFrame, dimensions: Sequence[str], overall: bool = False
    ) -> DataFrame:
        """Materialize subtotals with one grouping set per dimension, leaving the others null.

        If `overall` is true, also include the grand total.
        """
        grouping_sets = [[dimension] for dimension in dimensions] + [[]] * overall
        additive_measures = [
            measure for measure in SUBTOTAL_MEASURES if measure != ORDERS
        ]

        def compute_subtotals(df: DataFrame, *measures: Measure) -> DataFrame:
            return aggregate(
                expand_grouping_sets(df, dimensions, grouping_sets),
                dimensions,
                measures,
            )

        if not self.stored:
            return materialize(
                compute_subtotals(sales, DISTINCT_ORDERS, *additive_measures)
            )
        # Only the distinct counts need partitioning by order, so keep amounts out of that shuffle.
        num_partitions = build_skew_profile(sales, stored=True).tasks()
        order_keys = repartition_if_needed(
            sales.select("order_id", *dimensions), num_partitions, "order_id"
        )
        return materialize(
            union_all(
                [
                    compute_subtotals(order_keys, DISTINCT_ORDERS),
                    compute_subtotals(sales, *additive_measures),
                ]
            )
        )


def drop_display_only_reports(page: Page) -> Page:
    """Return the page without its `DISPLAY_ONLY` reports."""
    return {name: report for name, report in page.items() if name not in DISPLAY_ONLY}


def flatten(page: Page) -> DataFrame:
    """Union a page's reports into one table, with nulls for measures that a report lacks."""

    def select_with_label(report: DataFrame) -> DataFrame:
        position_columns = ["position"] if "position" in report.columns else []
        return report.selectExpr(
            *position_columns, _label_expr(report), *_get_measure_columns(report)
        )

    return union_with_labels(
        {
            name: select_with_label(report)
            for name, report in drop_display_only_reports(page).items()
        },
        "report",
    )


def unpivot_page(page: Page) -> DataFrame:
    """Unpivot a page to long format: `report`, `label`, `is_total`, `measure` and `value`."""

    def unpivot_report(report: DataFrame) -> DataFrame:
        stack_rows = [
            f"'{measure}', double({measure})"
            for measure in _get_measure_columns(report)
        ]
        return report.selectExpr(
            _label_expr(report),
            "is_total" if "is_total" in report.columns else "false AS is_total",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, value)",
        )

    return union_with_labels(
        {
            name: unpivot_report(report)
            for name, report in drop_display_only_reports(page).items()
        },
        "report",
    )


def _label_expr(report: DataFrame) -> str:
    column = next(
        (column for column in report.columns if column in _LABEL_COLUMNS), f"'{ALL}'"
    )
    return f"{column} AS label"


def _get_measure_columns(report: DataFrame) -> list[str]:
    return [
        column
        for column in report.columns
        if column not in (*_LABEL_COLUMNS, *_LAYOUT_COLUMNS)
    ]


def _split_top_bottom(ranking: DataFrame) -> Page:
    return {
        side: ranking.filter(f"side = '{side}'").drop("side")
        for side in ("top", "bottom")
    }


def _sort_total_last(report: DataFrame) -> DataFrame:
    return with_position_single_partition(report, ["is_total", report.columns[0]])
