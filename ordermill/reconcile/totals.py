"""Reconcile a source with its warehouse copy using row counts and control totals.

Amounts are summed exactly. A floating-point sum depends on summation order, and over many
rows that error alone would exceed the one-cent tolerance.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import (
    MAX_EXACT_TERM,
    exact_sum_to_double,
    make_exact_sum_struct,
    exact_sum,
    merge_exact_sums,
)
from ordermill.functions.dates import order_month
from ordermill.operators.grouping import union_with_labels
from ordermill.plans.views import load_order_lines
from ordermill.reconcile.status import OK, status
from ordermill.schemas import ORDER_DETAILS, SOURCE_TABLES, Tables, TableSpec
from ordermill.sources.jdbc import JdbcDatabase
from ordermill.sources.shared import materialize
from ordermill.sources.warehouse import Warehouse

TOLERANCE = Decimal("0.01")
# Relative tolerance for exact-sum residuals, which are doubles and can differ for identical input.
RESIDUAL_ERROR = 1e-13

# Maps each control total to its display name in the verification report.
METRICS = {
    "gross": "Gross Revenue",
    "discount": "Discount",
    "net": "Net Revenue",
    "orders": "Orders",
    "quantity": "Quantity",
}

# These formulas deliberately duplicate the view's. If they were shared, a bug in the view
# definition would affect both sides and go undetected.
_GROSS = "{quantity} * {unit_price}"
_DISCOUNT = _GROSS + " * {discount}"
_AMOUNTS = {"gross": _GROSS, "discount": _DISCOUNT, "net": f"{_GROSS} - {_DISCOUNT}"}
_VIEW_AMOUNTS = {
    "gross": "gross_revenue",
    "discount": "discount_amount",
    "net": "net_revenue",
}


def _build_amount_exprs(columns: Mapping[str, str]) -> dict[str, str]:
    return {name: template.format_map(columns) for name, template in _AMOUNTS.items()}


_SOURCE_AMOUNTS = _build_amount_exprs(
    {column: column for column in ORDER_DETAILS.columns}
)


def _aggregate_by_order(lines: DataFrame, amount_exprs: dict[str, str]) -> DataFrame:
    sum_exprs = [
        F.expr(f"{exact_sum(amount)} AS {name}")
        for name, amount in amount_exprs.items()
    ]
    count_exprs = [F.expr("1L AS orders"), F.expr("sum(quantity) AS quantity")]
    return lines.groupBy("order_id").agg(*sum_exprs, *count_exprs)


def _sum_metrics(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    sum_exprs = (
        merge_exact_sums(m) if m in _AMOUNTS else f"coalesce(sum({m}), 0)"
        for m in METRICS
    )
    return orders.groupBy(*by).agg(
        *(F.expr(sql).alias(name) for sql, name in zip(sum_exprs, METRICS))
    )


def source_control_totals(order_details: DataFrame) -> DataFrame:
    """Compute one row of `METRICS` over the raw order lines, including orphaned lines."""
    return _sum_metrics(_aggregate_by_order(order_details, _SOURCE_AMOUNTS))


def control_totals_statement(table: str, columns: Mapping[str, str]) -> str:
    """Build standard SQL for the control totals, splitting amounts into exact and residual parts.

    `columns` maps each column of `order_details` to its name in the database.
    """
    double_casts = {
        c: f"CAST({columns[c]} AS DOUBLE PRECISION)" for c in ("unit_price", "discount")
    }
    agg_exprs = []
    for name, amount in _build_amount_exprs({**columns, **double_casts}).items():
        in_range_amount = (
            f"CASE WHEN ABS({amount}) < {MAX_EXACT_TERM} THEN {amount} ELSE 0 END"
        )
        exact = f"CAST({in_range_amount} AS DECIMAL(31, 8))"
        residual = f"{amount} - CAST({exact} AS DOUBLE PRECISION)"
        agg_exprs += [
            f"SUM({exact}) AS {name}_exact",
            f"SUM({residual}) AS {name}_rest",
        ]
    agg_exprs.append(f"COUNT(DISTINCT {columns['order_id']}) AS order_count")
    agg_exprs.append(
        f"SUM(CAST({columns['quantity']} AS DECIMAL(31, 0))) AS unit_count"
    )
    return f"SELECT {', '.join(agg_exprs)} FROM {table}"


def database_control_totals(database: JdbcDatabase) -> DataFrame:
    """Push `source_control_totals` down to the database, so no order lines are transferred."""
    return database.query(ORDER_DETAILS, control_totals_statement).selectExpr(
        *(
            f"{make_exact_sum_struct(f'{name}_exact', f'{name}_rest')} AS {name}"
            for name in _AMOUNTS
        ),
        "bigint(order_count) AS orders",
        "coalesce(bigint(unit_count), 0) AS quantity",
    )


def target_control_totals(order_lines: DataFrame) -> DataFrame:
    """Compute one row of `METRICS` over the joined view, to expose dropped or duplicated lines."""
    return _sum_metrics(_aggregate_by_order(order_lines, _VIEW_AMOUNTS))


def _align_values(
    source: DataFrame, target: DataFrame, by: Sequence[str], default: str
) -> DataFrame:
    """Pair the source and target `value` for each `by` key, using `default` for missing values."""
    combined = union_with_labels({"source": source, "target": target}, "side")
    value_exprs = (
        F.expr(
            f"coalesce(max(value) FILTER (WHERE side = '{side}'), {default}) AS {side}_value"
        )
        for side in ("source", "target")
    )
    return combined.groupBy(*by).agg(*value_exprs)


def _row_count(tables: Tables, spec: TableSpec) -> DataFrame:
    if isinstance(tables, JdbcDatabase):
        return tables.spark.sql(f"SELECT {tables.count(spec)}L AS value")
    return tables[spec.name].selectExpr("count(*) AS value")


def reconcile_row_counts(source: Tables, target: Tables) -> DataFrame:
    """Return each table's source and target row counts, and whether they match."""

    def count_rows(tables: Tables) -> DataFrame:
        return union_with_labels(
            {spec.name: _row_count(tables, spec) for spec in SOURCE_TABLES},
            "table_name",
        )

    aligned = _align_values(count_rows(source), count_rows(target), ["table_name"], "0")
    row_counts = aligned.toDF("table_name", "source_rows", "target_rows")
    return row_counts.withColumn("status", status(F.expr("source_rows = target_rows")))


def reconcile_metrics(
    source_totals: DataFrame,
    target_totals: DataFrame,
    by: Sequence[str] = (),
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return one row per control total, 'OK' if the difference is strictly below `tolerance`."""
    metric_structs = ", ".join(
        f"('{title}' AS metric, {name if name in _AMOUNTS else make_exact_sum_struct(name)} AS value)"
        for name, title in METRICS.items()
    )
    source, target = (
        totals.selectExpr(*by, f"inline(array({metric_structs}))")
        for totals in (source_totals, target_totals)
    )
    source_sum = F.col("source_value")
    target_sum = F.col("target_value")
    residual_diff = source_sum.rest - target_sum.rest
    is_rounding_error = (source_sum.rest == target_sum.rest) | (
        F.abs(residual_diff) < F.abs(source_sum.rest) * RESIDUAL_ERROR
    )
    diff = (source_sum.exact - target_sum.exact).cast("double") + F.when(
        is_rounding_error, 0.0
    ).otherwise(residual_diff)
    return _align_values(
        source, target, [*by, "metric"], make_exact_sum_struct("0")
    ).select(
        *by,
        "metric",
        *(
            F.expr(exact_sum_to_double(column)).alias(column)
            for column in ("source_value", "target_value")
        ),
        status(F.round(F.abs(diff), 10) < float(tolerance)).alias("status"),
    )


def reconcile_verdict(row_counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Union the row count and metric checks, adding an overall pass flag for each check type."""
    columns = ("check_name", "source_value", "target_value", "status")
    checks_by_type = {
        "row_count": row_counts.toDF(*columns),
        "metric": metrics.toDF(*columns),
    }
    checks = materialize(union_with_labels(checks_by_type, "check_type"))
    failed_types = {
        check.check_type for check in checks.filter(f"status != '{OK}'").collect()
    }
    return checks.withColumns(
        {
            f"{check_type}s_match": F.lit(check_type not in failed_types)
            for check_type in checks_by_type
        }
    )


def verify_migration(source: Tables, target: Warehouse) -> DataFrame:
    """Verify a warehouse against its source by row counts and control totals, modifying neither.

    Target totals are computed from the published view, so they reflect what its users see.
    """
    if isinstance(source, JdbcDatabase):
        source_totals = database_control_totals(source)
    else:
        source_totals = source_control_totals(source["order_details"])
    metrics = reconcile_metrics(
        source_totals, target_control_totals(load_order_lines(target))
    )
    return reconcile_verdict(reconcile_row_counts(source, target), metrics)


def summarize_verification(checks: DataFrame) -> DataFrame:
    """Summarize the result of `verify_migration` in a single row."""
    total_exprs = (
        f"max({side}_value) FILTER (WHERE check_name = '{title}')"
        f"{'::bigint' if name in ('orders', 'quantity') else ''} AS {side}_{name}"
        for name, title in METRICS.items()
        for side in ("source", "target")
    )
    return checks.selectExpr(
        "sum(bigint(target_value)) FILTER (WHERE check_type = 'row_count') AS rows_written",
        "bool_and(row_counts_match) AS row_counts_match",
        *total_exprs,
        "bool_and(metrics_match) AS metrics_match",
    )


def reconcile_by_month(source: Tables, target: Tables) -> DataFrame:
    """Compare source and target control totals per order month, to help locate a mismatch.

    As in `verify_migration`, every source line is counted (orphaned lines under 'unknown'), while a
    target line is counted once per header row with a matching order id.
    """

    def compute_monthly_totals(tables: Tables, join_type: str) -> DataFrame:
        headers = tables["order_headers"].withColumn(
            "order_date", F.trunc("order_date", "month")
        )
        header_counts = headers.groupBy("order_id", "order_date").agg(
            F.count("*").alias("copies")
        )
        orders = _aggregate_by_order(tables["order_details"], _SOURCE_AMOUNTS).join(
            header_counts, "order_id", join_type
        )
        # Weight the sums by header count to avoid fanning out the lines in a join.
        weight = "int(coalesce(copies, 1))"
        weighted = _sum_metrics(orders, ["order_date", "copies"]).selectExpr(
            "order_date",
            "orders",
            f"quantity * {weight} AS quantity",
            *(
                make_exact_sum_struct(
                    f"{name}.exact::decimal(27, 8) * {weight}",
                    f"{name}.rest * {weight}",
                )
                + f" AS {name}"
                for name in _AMOUNTS
            ),
        )
        return _sum_metrics(weighted.withColumn("month", order_month()), ["month"])

    return reconcile_metrics(
        compute_monthly_totals(source, "left"),
        compute_monthly_totals(target, "inner"),
        by=["month"],
    )
