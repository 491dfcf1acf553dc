"""Audit a set of tables for referential integrity and for order lines dropped from reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import with_amounts
from ordermill.operators.grouping import union_all
from ordermill.plans import star
from ordermill.plans.dimensions import LINE_DIMENSIONS
from ordermill.schemas import SPECS, Tables

# (child table, foreign key, parent table). Each foreign key references the parent's first column.
RELATIONSHIPS = (
    ("order_details", "order_id", "order_headers"),
    ("order_details", "product_id", "products"),
    ("order_headers", "customer_id", "customers"),
    ("order_headers", "employee_id", "employees"),
    ("order_headers", "ship_via", "shippers"),
    ("products", "category_id", "categories"),
    ("products", "supplier_id", "suppliers"),
    ("employees", "reports_to", "employees"),
)

# Maps each dashboard breakdown to its grouping column. Lines where it is null are excluded.
_ORDER_BREAKDOWNS = {
    "country": "customer_country",
    "employee": "employee_name",
    "title": "employee_title",
    "shipper": "shipping_company",
}
_LINE_BREAKDOWNS = {"product": "product_name", "category": "category_name"}


def audit_relationship(
    tables: Tables, child_table: str, foreign_key: str, parent_table: str
) -> DataFrame:
    """Return one row counting null and dangling foreign keys and unreferenced parent rows.

    The tables are unioned and aggregated by key, so skewed keys do not cause a bottleneck.
    """
    child_df = tables[child_table].selectExpr(
        f"{foreign_key} AS key", "1 AS uses", "0 AS parents"
    )
    parent_df = tables[parent_table].selectExpr(SPECS[parent_table].id_column, "0", "1")
    key_counts_df = (
        child_df.union(parent_df)
        .groupBy("key")
        .agg(F.expr("sum(uses) AS uses"), F.expr("sum(parents) AS parents"))
    )
    is_dangling = "key IS NOT NULL AND parents = 0"
    return key_counts_df.selectExpr(
        f"'{child_table}' AS table_name",
        f"'{foreign_key}' AS column_name",
        f"'{parent_table}' AS parent_table",
        "coalesce(sum(uses), 0) AS total_rows",
        "coalesce(sum(uses) FILTER (WHERE key IS NULL), 0) AS null_rows",
        f"coalesce(sum(uses) FILTER (WHERE {is_dangling}), 0) AS dangling_rows",
        f"count_if({is_dangling}) AS dangling_keys",
        "coalesce(sum(parents) FILTER (WHERE uses = 0 OR key IS NULL), 0) AS unused_parents",
    )


def audit_relationships(tables: Tables) -> DataFrame:
    """Run `audit_relationship` on every foreign key, since the warehouse does not enforce them."""
    return union_all(
        audit_relationship(tables, *relationship) for relationship in RELATIONSHIPS
    )


def audit_view_losses(tables: Tables) -> DataFrame:
    """Report the lines, orders and net revenue retained at each stage from raw table to breakdown.

    'raw' is all lines, 'view' those with a matching order and 'dated' those included in the headline
    metrics. Each remaining stage covers the dated lines whose breakdown column is not null.
    """
    lines_df = star.join_dimensions(
        with_amounts(tables["order_details"]),
        tables,
        LINE_DIMENSIONS,
        _LINE_BREAKDOWNS.values(),
    )
    subsets = {
        stage: f"{column} IS NOT NULL" for stage, column in _LINE_BREAKDOWNS.items()
    }
    subsets["all"] = "true"
    order_totals_df = lines_df.groupBy("order_id").agg(
        *(
            F.expr(f"count_if({line_filter}) AS {subset}_lines")
            for subset, line_filter in subsets.items()
        ),
        *(
            F.expr(f"sum(net_revenue) FILTER (WHERE {line_filter}) AS {subset}_revenue")
            for subset, line_filter in subsets.items()
        ),
    )
    headers_df = star.orders(tables, *_ORDER_BREAKDOWNS.values()).withColumn(
        "found", F.lit(True)
    )

    # Map each stage to its (order filter, line subset).
    has_date = "order_date IS NOT NULL"
    stages = {
        "raw": ("true", "all"),
        "view": ("found", "all"),
        "dated": (has_date, "all"),
        **{
            stage: (f"{has_date} AND {column} IS NOT NULL", "all")
            for stage, column in _ORDER_BREAKDOWNS.items()
        },
        **{stage: (has_date, stage) for stage in _LINE_BREAKDOWNS},
    }
    metrics_sql = ", ".join(
        f"""struct(
            '{stage}' AS stage,
            coalesce(sum({subset}_lines) FILTER (WHERE {order_filter}), 0) AS line_count,
            count_if({order_filter} AND {subset}_lines > 0) AS orders,
            coalesce(sum({subset}_revenue) FILTER (WHERE {order_filter}), 0) AS net_revenue)"""
        for stage, (order_filter, subset) in stages.items()
    )
    return (
        order_totals_df.join(headers_df, "order_id", "left")
        .selectExpr(f"array({metrics_sql}) AS stages")
        .selectExpr("inline(stages)", "stages[0].line_count AS raw_lines")
        .selectExpr(
            "stage",
            "line_count",
            "raw_lines - line_count AS lines_lost",
            "orders",
            "net_revenue",
        )
    )
