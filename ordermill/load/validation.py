"""Load order lines, quarantining those that reports would silently drop or misprice."""

from pyspark.sql import DataFrame

from ordermill.functions.amounts import with_amounts
from ordermill.functions.measures import GROSS_REVENUE, LINE_COUNT, QUANTITY
from ordermill.operators.grouping import summarize
from ordermill.operators.joins import lookup_join
from ordermill.plans.skew import get_table_skew
from ordermill.schemas import ORDER_DETAILS, Tables
from ordermill.sources.warehouse import Warehouse

ACCEPTED = "accepted"
ACCEPTED_TABLE = "accepted_order_details"
QUARANTINE_TABLE = "quarantined_order_details"

# Rules are evaluated in order; the first match is the line's rejection reason.
REJECTION_RULES = {
    "no_order": "order_found IS NULL",
    "no_order_date": "order_date IS NULL",
    "no_product": "product_found IS NULL",
    "missing_amount": "unit_price IS NULL OR quantity IS NULL OR discount IS NULL",
    "bad_discount": "discount NOT BETWEEN 0 AND 1",
}


def classify_lines(tables: Tables) -> DataFrame:
    """Return every order line with its `outcome`: a key of `REJECTION_RULES`, or 'accepted'."""
    skew = get_table_skew(tables, "order_details")
    lines = skew.rows
    products = tables["products"].selectExpr("product_id", "true AS product_found")
    orders = tables["order_headers"].selectExpr(
        "order_id", "order_date", "true AS order_found"
    )
    for lookup_df, key in ((products, "product_id"), (orders, "order_id")):
        hot_keys = skew.to_salt(lookup_df, key)
        num_partitions = skew.tasks_to_join(lookup_df)
        lines = lookup_join(
            lines,
            lookup_df,
            key,
            spread_by=ORDER_DETAILS.columns,
            hot=hot_keys,
            tasks=num_partitions,
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    outcome_sql = f"CASE {when_clauses} ELSE '{ACCEPTED}' END AS outcome"
    return lines.selectExpr(*ORDER_DETAILS.columns, outcome_sql)


def load_validated_lines(source: Tables, target: Warehouse) -> DataFrame:
    """Overwrite the accepted and quarantine tables, and return their totals per outcome.

    The lines are classified and written once; each table is one partition of that write.
    """
    classified = classify_lines(source).selectExpr(
        "*", f"outcome = '{ACCEPTED}' AS is_accepted"
    )
    written = target.write(
        "validated_order_details", classified, "is_accepted", rebalance=False
    )
    target.publish(ACCEPTED_TABLE, written.partition("true", ORDER_DETAILS.ddl))
    quarantine_ddl = f"{ORDER_DETAILS.ddl}, outcome string"
    target.publish(QUARANTINE_TABLE, written.partition("false", quarantine_ddl))

    accepted = target[ACCEPTED_TABLE].selectExpr("*", f"'{ACCEPTED}' AS outcome")
    loaded_lines = with_amounts(accepted.union(target[QUARANTINE_TABLE]))
    return summarize(loaded_lines, ["outcome"], [LINE_COUNT, QUANTITY, GROSS_REVENUE])
