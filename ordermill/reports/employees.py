"""Sales reports by job title and employee. Employees who share a first name are grouped together.

Each report takes filtered order lines, or pre-aggregated subtotals with its grouping columns.
"""

from pyspark.sql import DataFrame

from ordermill.functions.measures import (
    NET_REVENUE,
    ORDERS,
    PERFORMANCE_MEASURES,
    REVENUE_PER_ORDER,
)
from ordermill.operators.grouping import hierarchy_rollup, summarize, with_total_row
from ordermill.operators.ranking import (
    amount_sort_key,
    add_row_numbers,
    top_and_bottom,
    with_position,
)


def orders_by_employee(sales: DataFrame) -> DataFrame:
    """Count orders per employee first name."""
    return summarize(sales, ["employee_name"], [ORDERS])


def top_bottom_employees(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom `k` employee names by order count, among those with orders."""
    return top_and_bottom(orders_by_employee(sales), "employee_name", "orders", k)


def title_performance(sales: DataFrame) -> DataFrame:
    """Aggregate orders, quantity, gross revenue, discount and net revenue by job title."""
    return summarize(sales, ["employee_title"], PERFORMANCE_MEASURES)


def title_performance_with_total(sales: DataFrame) -> DataFrame:
    """Return `title_performance` with a total row of column sums."""
    return with_total_row(title_performance(sales), "employee_title")


def title_employee_rollup(sales: DataFrame) -> DataFrame:
    """Roll up the performance measures by employee name, job title and grand total."""
    levels = {"title": "employee_title", "employee": "employee_name"}
    return hierarchy_rollup(sales, levels, PERFORMANCE_MEASURES)


def revenue_by_title(sales: DataFrame) -> DataFrame:
    """Sum net revenue by job title."""
    return summarize(sales, ["employee_title"], [NET_REVENUE])


def titles_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank job titles by net revenue, ascending."""
    return with_position(
        revenue_by_title(sales), [amount_sort_key("net_revenue"), "employee_title"]
    )


def revenue_waterfall(sales: DataFrame) -> DataFrame:
    """Build waterfall chart data with one bar per job title, in ascending order of net revenue.

    Each bar starts at the running total of the preceding bars. The final total bar starts at 0.
    """
    bars = with_total_row(revenue_by_title(sales), "employee_title")
    sort_keys = ["is_total", amount_sort_key("net_revenue"), "employee_title"]
    start_expr = "IF(is_total, 0, sum_before)"
    return add_row_numbers(bars, sort_keys, accumulate="net_revenue").selectExpr(
        "int(position) AS step",
        "employee_title",
        "net_revenue",
        f"{start_expr} AS bar_start",
        f"{start_expr} + net_revenue AS bar_end",
        "is_total",
    )


def employee_revenue_per_order(sales: DataFrame) -> DataFrame:
    """Compute order count, net revenue and net revenue per order by employee first name."""
    return summarize(sales, ["employee_name"], [ORDERS, NET_REVENUE, REVENUE_PER_ORDER])


def employees_by_order_value(sales: DataFrame) -> DataFrame:
    """Rank employee first names by net revenue per order, descending."""
    sort_keys = [amount_sort_key("revenue_per_order").desc(), "employee_name"]
    return with_position(employee_revenue_per_order(sales), sort_keys)
