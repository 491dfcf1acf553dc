"""SQL expressions for order line amounts, days to ship and exact sums."""

from pyspark.sql import DataFrame

# SQL text, so that DataFrame plans and catalog views share one definition. Nulls propagate:
# a line with a null discount has a gross revenue but a null net revenue.
GROSS_REVENUE = "unit_price * quantity"
DISCOUNT_AMOUNT = f"{GROSS_REVENUE} * discount"
LINE_AMOUNTS = {
    "gross_revenue": GROSS_REVENUE,
    "discount_amount": DISCOUNT_AMOUNT,
    "net_revenue": f"{GROSS_REVENUE} - {DISCOUNT_AMOUNT}",
}
DAYS_TO_SHIP = "datediff(shipped_date, order_date)"

# An exact sum is a decimal plus a double residual for what the decimal can't hold: digits beyond
# the eighth decimal place, and terms so large that they must be corrupt.
EXACT_SUM = "struct<exact: decimal(32, 8), rest: double>"
MAX_EXACT_TERM = "1e10"


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add unrounded gross revenue, discount amount and net revenue from the line's unit price."""
    return lines.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in LINE_AMOUNTS.items())
    )


def exact_sum(amount: str) -> str:
    """Return SQL that sums doubles of any magnitude into an order-independent `EXACT_SUM`.

    Casting each term to a decimal would be several times slower, so the integer and fractional
    parts (in units of 1e-8) are summed separately as integers.
    """
    in_range_amount = f"IF(abs({amount}) < {MAX_EXACT_TERM}, {amount}, 0D)"
    integer_part = f"rint({in_range_amount})"
    fractional_part = f"rint(({in_range_amount} - {integer_part}) * 1e8)"
    integer_sum, fractional_sum = (
        f"sum(bigint({part}))::decimal(19, 0)"
        for part in (integer_part, fractional_part)
    )
    residual = f"sum({amount} - ({integer_part} + {fractional_part} / 1e8))"
    return make_exact_sum_struct(
        f"{integer_sum} + {fractional_sum} * 0.00000001BD", residual
    )


def make_exact_sum_struct(exact: str, residual: str = "0D") -> str:
    """Return SQL that builds an `EXACT_SUM` struct from its two parts, treating null as 0."""
    return f"struct(coalesce({exact}, 0)::decimal(32, 8) AS exact, coalesce({residual}, 0D) AS rest)"


def merge_exact_sums(sum_column: str) -> str:
    """Return SQL that aggregates a column of `EXACT_SUM` structs into one."""
    return make_exact_sum_struct(f"sum({sum_column}.exact)", f"sum({sum_column}.rest)")


def exact_sum_to_double(sum_expr: str) -> str:
    """Return SQL that converts an `EXACT_SUM` to a double."""
    return f"double({sum_expr}.exact) + {sum_expr}.rest"
