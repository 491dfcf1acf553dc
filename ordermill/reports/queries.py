"""Entry points that run the dashboard reports directly on a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import star
from ordermill.plans.filters import SELECTION_COLUMNS, Filters
from ordermill.plans.views import publish_in_place
from ordermill.reports import employees, options, overview, products, selections
from ordermill.reports.pages import Dashboard, flatten
from ordermill.reports.refresh import refresh_dashboard
from ordermill.reports.saved_dashboards import publish_saved_dashboards
from ordermill.schemas import ORDER_DETAILS
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.shared import new_scratch_path
from ordermill.sources.warehouse import Warehouse

# Default filters for the scheduled reports.
REPORTING_PERIOD = Filters(start_date=date(1996, 10, 11), end_date=date(1997, 12, 27))
HOME_MARKET = Filters(country="Veldoria")
LEAD_CATEGORY = Filters(category="Hot Drinks")
LEAD_PRODUCT_IN_HOME_MARKET = Filters(
    category=LEAD_CATEGORY.category,
    product="Orvane Amber Tea",
    country=HOME_MARKET.country,
    employee="Ilvane",
    start_date=REPORTING_PERIOD.start_date,
    end_date=REPORTING_PERIOD.end_date,
)


def _orders(spark: SparkSession, folder: str, *attributes: str) -> DataFrame:
    return star.order_sales(ParquetSource(spark, folder), *attributes)


def _load_lines_by_order(
    spark: SparkSession, folder: str, *attributes: str
) -> DataFrame:
    return star.line_sales(ParquetSource(spark, folder), *attributes, by_order=True)


def _load_filter_values(spark: SparkSession, folder: str) -> DataFrame:
    return star.get_used_dimension_values(
        ParquetSource(spark, folder), *SELECTION_COLUMNS.values()
    )


def _load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return star.product_catalog(ParquetSource(spark, folder))


def _dashboard(spark: SparkSession, folder: str) -> Dashboard:
    return Dashboard.open(publish_in_place(ParquetSource(spark, folder)))


def overview_page(
    spark: SparkSession, folder: str, filters: Filters = REPORTING_PERIOD
) -> DataFrame:
    """Build the overview page: KPIs, revenue by country, monthly trend and shipping speed."""
    return flatten(_dashboard(spark, folder).overview(filters)).drop("position")


def category_product_page(
    spark: SparkSession, folder: str, filters: Filters = HOME_MARKET
) -> DataFrame:
    """Build the product page: product rankings, category performance and unfiltered stock."""
    return flatten(_dashboard(spark, folder).category_product(filters))


def employees_page(
    spark: SparkSession, folder: str, filters: Filters = LEAD_CATEGORY
) -> DataFrame:
    """Build the employees page: rankings, title performance, waterfall and revenue per order."""
    return flatten(_dashboard(spark, folder).employees(filters))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write every dashboard report using the default filters, and return their row counts."""
    warehouse = publish_in_place(ParquetSource(spark, folder))
    return refresh_dashboard(warehouse, new_scratch_path(spark, "dashboard"))


def filtered_order_lines(
    spark: SparkSession, folder: str, filters: Filters = LEAD_PRODUCT_IN_HOME_MARKET
) -> DataFrame:
    """Return the order lines that match the dashboard filters."""
    return star.line_sales(ParquetSource(spark, folder), filters=filters).select(
        *ORDER_DETAILS.columns,
        "order_date",
        "customer_id",
        "employee_id",
        "net_revenue"
    )


def sidebar_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for each sidebar filter, and the default date range."""
    return options.sidebar_options(_load_filter_values(spark, folder))


def cascading_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return filter options for products by category, cities by country and employees by title."""
    return options.cascading_options(_load_filter_values(spark, folder))


def product_options(
    spark: SparkSession, folder: str, chosen: Filters = LEAD_CATEGORY
) -> DataFrame:
    """Return the sidebar's product options for the selected category."""
    lines = star.order_lines(
        ParquetSource(spark, folder), ["category_name", "product_name"]
    )
    return options.filter_options(lines, "product", chosen)


def kpis_per_saved_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six KPIs for every saved filter."""
    source = ParquetSource(spark, folder)
    return selections.kpis_per_saved_filter(source, source["report_filters"])


def saved_filter_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all three dashboard pages for every saved filter."""
    source = ParquetSource(spark, folder)
    output_path = new_scratch_path(spark, "dashboards")
    namespace = output_path.rpartition("/")[2]
    return publish_saved_dashboards(
        source, source["report_filters"], output_path, namespace
    )


def filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the KPIs for every combination of category, country, title and year."""
    lines = _load_lines_by_order(
        spark, folder, "category_name", "customer_country", "employee_title"
    )
    return Warehouse.scratch(spark, "cube").replace(
        "filter_cube", selections.filter_cube(lines)
    )


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six KPIs in one row."""
    return overview.kpi_summary(_orders(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per KPI, with its display label."""
    return overview.kpi_cards(_orders(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sum net revenue by customer country."""
    return overview.revenue_by_country(_orders(spark, folder, "customer_country"))


def revenue_by_country_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sum net revenue by customer country and city."""
    sales = _orders(spark, folder, "customer_country", "customer_city")
    return overview.revenue_by_country_city(sales)


def monthly_orders_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and gross revenue per calendar month."""
    return overview.monthly_orders_revenue(_orders(spark, folder))


def shippers_by_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Rank shipping companies by average days from order to shipment."""
    return overview.shippers_by_speed(_orders(spark, folder, "shipping_company"))


def ship_days_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, average and maximum days to ship."""
    return overview.ship_days_gauge(_orders(spark, folder))


def orders_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders that contain each product."""
    return products.orders_by_product(
        _load_lines_by_order(spark, folder, "product_name")
    )


def top_bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and bottom five products by order count."""
    return products.top_bottom_products(
        _load_lines_by_order(spark, folder, "product_name")
    )


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by order count for each customer country."""
    lines = _load_lines_by_order(spark, folder, "customer_country", "product_name")
    return products.top_products_per_country(lines)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, quantity, discount, and gross and net revenue by category, with a total."""
    return products.category_performance_with_total(
        _load_lines_by_order(spark, folder, "category_name")
    )


def category_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the performance measures by product, category and grand total."""
    lines = _load_lines_by_order(spark, folder, "category_name", "product_name")
    return products.category_product_rollup(lines)


def compact_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product's units sold and list price, with compact display labels."""
    source = ParquetSource(spark, folder)
    return products.labelled_price_list(star.line_sales(source), source["products"])


def inventory_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units in stock and on order by category, with a total."""
    return products.inventory_with_total(_load_catalog(spark, folder))


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units in stock by category."""
    return products.stock_by_category(_load_catalog(spark, folder))


def inventory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up units in stock and on order by product, category and grand total."""
    return products.inventory_rollup(_load_catalog(spark, folder))


def orders_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per employee name."""
    return employees.orders_by_employee(_orders(spark, folder, "employee_name"))


def top_bottom_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and bottom five employee names by order count."""
    return employees.top_bottom_employees(_orders(spark, folder, "employee_name"))


def title_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, quantity, discount, and gross and net revenue by title, with a total."""
    return employees.title_performance_with_total(
        _orders(spark, folder, "employee_title")
    )


def title_employee_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the performance measures by employee name, job title and grand total."""
    sales = _orders(spark, folder, "employee_title", "employee_name")
    return employees.title_employee_rollup(sales)


def titles_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank job titles by net revenue, ascending."""
    return employees.titles_by_revenue(_orders(spark, folder, "employee_title"))


def revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Build waterfall chart data for net revenue by job title, with a final total bar."""
    return employees.revenue_waterfall(_orders(spark, folder, "employee_title"))


def employee_revenue_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank employee names by net revenue per order."""
    return employees.employees_by_order_value(_orders(spark, folder, "employee_name"))
