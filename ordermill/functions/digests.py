"""Row hashes and content fingerprints for groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each row is hashed once per seed. Hashes are summed in bit chunks, so that a group of trillions of
# rows doesn't overflow a long.
_HASH_SEEDS = (1, 2)
_HASH_CHUNK_BITS = 21


def row_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of a row."""
    # Spark's hash skips nulls, so add a null flag per column to capture which ones are null.
    fields = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    return f"xxhash64({seed}, {fields})"


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group of rows into a checksum of 32 hex digits.

    Row hashes are summed, not XORed, so the result ignores row order but reflects duplicates. This
    detects accidental corruption; it does not protect against deliberate collisions.
    """
    chunk_sums = ", ".join(
        f"sum(shiftright({row_hash(columns, seed)}, {shift}) & {2**_HASH_CHUNK_BITS - 1})"
        for seed in _HASH_SEEDS
        for shift in range(0, 64 - _HASH_CHUNK_BITS, _HASH_CHUNK_BITS)
    )
    return F.expr(f"md5(concat_ws(':', count(*), {chunk_sums}))")
