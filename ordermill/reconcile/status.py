"""Status values for reconciliation checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
MISMATCH = "MISMATCH"


def status(is_match: Column) -> Column:
    """Return 'OK' where `is_match` is true, and 'MISMATCH' where it is false or null."""
    return F.when(is_match, OK).otherwise(MISMATCH)
