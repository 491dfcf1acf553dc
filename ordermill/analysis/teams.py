"""Employee reporting hierarchy and team sales rollups."""

from pyspark.sql import DataFrame

from ordermill.functions.measures import NET_REVENUE, ORDERS
from ordermill.operators.grouping import summarize
from ordermill.operators.hierarchy import resolve_hierarchy
from ordermill.sources.shared import stage


def resolve_reporting_chains(employees: DataFrame) -> DataFrame:
    """Resolve each employee's top-level manager and depth, flagging broken chains and cycles."""
    chains = resolve_hierarchy(
        employees.selectExpr("employee_id AS id", "reports_to AS parent")
    )
    return chains.selectExpr(
        "id AS employee_id", "status", "int(depth) AS depth", "top_id"
    )


def compute_team_performance(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each employee's own order count and their team's size, orders and net revenue.

    A team is the employee plus all direct and indirect reports. Employees in a reporting cycle
    all belong to each other's teams.
    """
    employee_sales = summarize(sales, ["employee_id"], [ORDERS, NET_REVENUE])
    nodes = stage(
        employees.join(employee_sales, "employee_id", "left").selectExpr(
            "employee_id AS id",
            "reports_to AS parent",
            "1L AS team_size",
            "coalesce(orders, 0) AS team_orders",
            "coalesce(net_revenue, 0) AS team_net_revenue",
        )
    )
    teams = resolve_hierarchy(nodes, ["team_size", "team_orders", "team_net_revenue"])
    return teams.join(
        nodes.selectExpr("id", "team_orders AS own_orders"), "id"
    ).selectExpr(
        "id AS employee_id",
        "team_size",
        "own_orders",
        "team_orders",
        "team_net_revenue",
    )
