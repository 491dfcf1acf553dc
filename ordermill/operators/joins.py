"""Many-to-one joins that handle data skew by salting hot keys."""

import math
from collections.abc import MutableMapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hot keys are detected from a sample of about this many bytes of the key column. Size estimates can
# be far too high, so the sample fraction has a minimum that is still cheap relative to the join.
SAMPLE_BYTES = 1 << 17
MIN_SAMPLE_FRACTION = 0.001
MIN_SAMPLE_OCCURRENCES = 10
MAX_SALTS = 4096
# A task can sort this many rows and count their distinct orders in a few hundred megabytes.
ROWS_PER_TASK = 250_000
# Relative memory cost of a row that is only sorted.
SORT_WEIGHT = 0.25


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed values of `key`, whose rows a join distributes over `salts` buckets."""

    key: str
    hashes: tuple[int, ...] = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def salt(self, spread_by: Sequence[str]) -> str:
        """Return SQL for a row's salt. Unlike a random salt, it is stable across task retries."""
        return f"IF({self._is_hot(self.key)}, pmod(hash({', '.join(spread_by)}), {self.salts}), 0)"

    def every_salt(self, kind: str | None = None) -> str:
        """Return SQL that replicates a lookup row for each salt value its key can have.

        Equal keys of different types hash differently, so pass the data type of the salted side's
        key as `kind` if the lookup side's type may differ.
        """
        key = f"try_cast({self.key} AS {kind})" if kind else self.key
        return f"explode(sequence(0, IF({self._is_hot(key)}, {self.salts - 1}, 0)))"

    def value_if_hot(self) -> str:
        """Return SQL that evaluates to the row's key if it is hot, and null otherwise."""
        return f"IF({self._is_hot(self.key)}, {self.key}, NULL)"

    def _is_hot(self, key: str) -> str:
        return f"xxhash64({key}) IN ({', '.join(f'{value}L' for value in self.hashes)})"


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions in the session of `rows`."""
    return _get_sql_conf(rows).numShufflePartitions()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and the columns that are read."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits within the session's auto-broadcast join threshold."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def estimate_num_partitions(rows: DataFrame, count: float) -> int | None:
    """Return the number of partitions for `count` rows, or None if the session provides enough.

    A session starts with a fixed number of shuffle partitions and coalesces them by compressed
    size, down to one per core. With those defaults, memory use per task grows with the table.
    """
    required = math.ceil(count / ROWS_PER_TASK)
    available = min(
        get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    return required if required > available else None


def repartition_if_needed(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` for a join or aggregation. Without `tasks`, leave that to Spark."""
    return rows.repartition(tasks, *keys) if tasks else rows


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find the values of `key`, including null, that would fill a shuffle partition on their own.

    Detection is based on a sample. It only affects how work is distributed, never the join result,
    so a stale result is safe to use.
    """
    return SkewProfile(rows, [key]).hot(key)


def hot_hashes(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> dict[str, list[int]]:
    """Return the hashes of the hot values of each key column, in a single pass over `rows`."""
    keys_df = rows.select(*keys)
    sample_fraction = SAMPLE_BYTES * len(keys) / max(estimate_size_bytes(keys_df), 1)
    hashes_sql = ", ".join(f"xxhash64({key})" for key in keys)
    # Fewer than `partitions` values per column can exceed the average partition size, so the limit
    # never drops a hot key.
    counts = (
        keys_df.sample(
            fraction=min(1.0, max(sample_fraction, MIN_SAMPLE_FRACTION)), seed=0
        )
        .selectExpr(f"posexplode(array({hashes_sql})) AS (number, hash)")
        .groupingSets([["number", "hash"], []], "number", "hash")
        .agg(F.count("*").alias("size"))
        .orderBy(F.isnotnull("hash"), F.desc("size"))
        .take(1 + partitions * len(keys))
    )
    skew_threshold = (
        max(counts[0].size / len(keys) / partitions, MIN_SAMPLE_OCCURRENCES)
        if counts
        else 0
    )
    hot_counts = [row for row in counts[1:] if row.size > skew_threshold]
    return {
        key: [row.hash for row in hot_counts if row.number == index]
        for index, key in enumerate(keys)
    }


@dataclass(frozen=True)
class SkewProfile:
    """The hot values of all `keys` of `rows`, computed lazily in a single pass.

    Results are cached in `notes`. Pass a stored table's notes to share them between jobs. If
    `stored` is set, the rows are cheap to count, so join partition counts are sized to the data.
    """

    rows: DataFrame
    keys: Sequence[str]
    notes: MutableMapping = field(default_factory=dict)
    stored: bool = False

    def tasks(self, weight: float = 1) -> int | None:
        """Return `estimate_num_partitions` for the rows, given a relative memory cost of `weight`.

        Returns None if the rows aren't stored or are small enough to broadcast.
        """
        if not self.stored or can_broadcast(self.rows):
            return None
        if "row_count" not in self.notes:
            self.notes["row_count"] = self.rows.count()
        return estimate_num_partitions(self.rows, self.notes["row_count"] * weight)

    def tasks_to_join(self, parents: DataFrame, weight: float = 1) -> int | None:
        """Return the partition count for a join with `parents`, or None if it can be broadcast."""
        return None if can_broadcast(parents) else self.tasks(weight)

    def hot(self, key: str) -> HotKeys:
        partitions = max(get_shuffle_partitions(self.rows), self.tasks() or 0)
        cache_key = f"hot_keys_of_{partitions}_partitions"
        if cache_key not in self.notes:
            self.notes[cache_key] = hot_hashes(self.rows, self.keys, partitions)
        return HotKeys(
            key, tuple(self.notes[cache_key][key]), min(16 * partitions, MAX_SALTS)
        )

    def to_salt(self, parents: DataFrame, key: str) -> HotKeys:
        """Return the keys to salt in a join with `parents`; empty if either side can be broadcast."""
        if can_broadcast(parents) or can_broadcast(self.rows):
            return HotKeys(key)
        return self.hot(key)


def find_keys_to_salt(rows: DataFrame, parents: DataFrame, key: str) -> HotKeys:
    """Shortcut for `SkewProfile.to_salt` when `rows` is joined only once."""
    return SkewProfile(rows, [key]).to_salt(parents, key)


def lookup_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
    tasks: int | None = None,
    salt_as: str | None = None,
) -> DataFrame:
    """Left or inner join `rows` to the lookup table `parents`, which has few rows per `key`.

    `parents` is broadcast if it fits within the session's threshold. Otherwise both sides are
    shuffled: rows with a hot key are salted by their `spread_by` columns, and the matching lookup
    rows are replicated for every salt value. Skew among rows that also share their `spread_by`
    values is left to adaptive query execution. `tasks` fixes the number of join partitions, with no
    coalescing or splitting. If there are hot keys, the salt is kept in a column named `salt_as`.

    Detecting hot keys evaluates `rows`. If `rows` is itself a join result, pass the `hot` keys of
    its source table.
    """
    if hot is None:
        hot = find_keys_to_salt(rows, parents, key)

    def repartition_and_join(
        left: DataFrame, right: DataFrame, *keys: str
    ) -> DataFrame:
        if tasks and not can_broadcast(right):
            right = repartition_if_needed(right, tasks, *keys)
        return repartition_if_needed(left, tasks, *keys).join(right, list(keys), how)

    if not hot:
        return repartition_and_join(rows, parents, key)
    key_type = rows.schema[key].dataType.simpleString()
    salted = rows.selectExpr("*", f"{hot.salt(spread_by)} AS _salt")
    replicated = parents.selectExpr("*", f"{hot.every_salt(key_type)} AS _salt")
    joined = repartition_and_join(salted, replicated, key, "_salt")
    return (
        joined.withColumnRenamed("_salt", salt_as) if salt_as else joined.drop("_salt")
    )


def anti_join(
    rows: DataFrame, excluded: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the `rows` whose `key` isn't in `excluded`, handling skew like `lookup_join`."""
    excluded_keys = excluded.selectExpr(key, "true AS _excluded")
    flagged = lookup_join(rows, excluded_keys, key, spread_by=rows.columns, hot=hot)
    return flagged.filter("_excluded IS NULL").selectExpr(*rows.columns)
