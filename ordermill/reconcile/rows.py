"""Row-level comparison of source and target tables, using null-safe equality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.digests import fingerprint, row_hash
from ordermill.operators.joins import lookup_join
from ordermill.reconcile.status import status
from ordermill.sources.shared import stage


def union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both tables using the source's columns, flagging each row's origin in `_in_source`."""
    columns = source.columns
    return source.selectExpr(*columns, "true AS _in_source").union(
        target.selectExpr(*columns, "false")
    )


def compare_keyless(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct rows whose source and target occurrence counts differ, with both counts."""
    return (
        union_source_and_target(source, target)
        .groupBy(*source.columns)
        .agg(
            F.expr("count_if(_in_source) AS source_copies"),
            F.expr("count_if(NOT _in_source) AS target_copies"),
        )
        .filter("source_copies != target_copies")
    )


def _find_candidate_mismatch_keys(
    source: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Return all keys except those with exactly one row per side and matching row hashes."""
    is_match = f"count(*) = 2 AND count_if(_in_source) = 1 AND bit_xor({row_hash(source.columns)}) = 0"
    key_matches_df = (
        union_source_and_target(source, target)
        .groupBy(key)
        .agg(F.expr(f"{is_match} AS agree"))
    )
    return key_matches_df.filter("NOT agree").select(key)


def compare_by_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return mismatched keys. `key` must be unique in the source, but may repeat in the target.

    `status` is 'missing' for source-only keys, 'extra' for target-only keys, 'repeated' for keys
    duplicated in the target, and 'changed' otherwise. `changed_columns` lists the columns in which
    any target row differs from the source row.

    Most keys match, so hashes are compared first, and full rows only for candidate mismatches.
    """
    candidates_df = stage(_find_candidate_mismatch_keys(source, target, key))
    value_columns = [column for column in source.columns if column != key]
    source_values_df = source.join(candidates_df, key, "left_semi").select(
        key, F.struct(*value_columns).alias("ours")
    )
    joined_df = lookup_join(
        target,
        stage(candidates_df.join(source_values_df, key, "left")),
        key,
        "inner",
        spread_by=value_columns,
    )
    changed_columns_sql = ", ".join(
        f"IF(bool_or(NOT ours.{column} <=> {column}), '{column}', NULL)"
        for column in value_columns
    )
    target_summary_df = joined_df.groupBy(key).agg(
        F.expr("bool_or(ours IS NOT NULL) AS in_source"),
        F.expr("count(*) AS copies"),
        F.expr(f"concat_ws(',', {changed_columns_sql}) AS differing"),
    )
    return candidates_df.join(target_summary_df, key, "left").selectExpr(
        key,
        """CASE WHEN copies IS NULL THEN 'missing'
                WHEN NOT in_source THEN 'extra'
                WHEN copies > 1 THEN 'repeated'
                ELSE 'changed' END AS status""",
        "coalesce(copies, 0) AS target_rows",
        "IF(in_source, differing, '') AS changed_columns",
    )


def compare_fingerprints(
    source: DataFrame, target: DataFrame, group_alias: str, group_expr: Column
) -> DataFrame:
    """Compare row counts and content fingerprints by `group_expr`, aliased as `group_alias`.

    Each side is aggregated independently, so only the per-group summaries are joined.
    """

    def aggregate_side(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(group_expr.alias(group_alias)).agg(
            F.count("*").alias(f"{side}_rows"),
            fingerprint(source.columns).alias(f"{side}_fingerprint"),
        )

    return (
        aggregate_side(source, "source")
        .join(aggregate_side(target, "target"), group_alias, "full")
        .selectExpr(
            group_alias,
            "coalesce(source_rows, 0) AS source_rows",
            "coalesce(target_rows, 0) AS target_rows",
            "source_fingerprint",
            "target_fingerprint",
        )
        .withColumn("status", status(F.expr("source_fingerprint = target_fingerprint")))
    )


def compare_id_ranges(
    source: DataFrame, target: DataFrame, key: str, range_size: int = 100
) -> DataFrame:
    """Compare fingerprints for each range of `range_size` IDs to narrow down mismatches."""
    range_start = F.expr(f"{key} - pmod({key}, {range_size})")
    return compare_fingerprints(source, target, "range_start", range_start)
