"""Display labels for numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_decimal(value: Column, pattern: str) -> Column:
    """Format with a pattern such as '0.00', using half-even rounding on the exact binary value."""
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def compact_label(value: Column, prefix: str = "") -> Column:
    """Format millions like '1.4M', thousands like '51.3K' and anything smaller as an integer.

    The suffix is chosen before rounding, so 999,999 is '1000.0K'. Negatives never get a suffix.
    """
    number = value.cast("double")
    formatted = (
        F.when(number >= 1e6, format_decimal(number / 1e6, "0.0M"))
        .when(number >= 1e3, format_decimal(number / 1e3, "0.0K"))
        .otherwise(format_decimal(number, "0"))
    )
    return F.concat(F.lit(prefix), formatted)
