"""Detect orders duplicated under a different ID, which inflate totals without repeating a key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.amounts import with_amounts
from ordermill.functions.digests import fingerprint
from ordermill.functions.measures import LINE_COUNT, NET_REVENUE, build_agg_columns
from ordermill.operators.joins import lookup_join
from ordermill.sources.shared import stage


def find_duplicate_orders(headers_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return orders that duplicate one with a lower ID, with the lowest ID as `original_id`.

    Orders are duplicates if, ignoring IDs, they have the same set of header rows and the same
    multiset of lines. They are compared by fingerprint, so neither a very large order nor a large
    group of duplicates is ever collected into a single task.
    """

    def build_content_fingerprint(df: DataFrame):
        return fingerprint(df.drop("order_id").columns)

    header_hashes_df = (
        headers_df.distinct()
        .groupBy("order_id")
        .agg(build_content_fingerprint(headers_df).alias("headers"))
    )
    line_summary_df = (
        with_amounts(details_df)
        .groupBy("order_id")
        .agg(
            build_content_fingerprint(details_df).alias("lines"),
            *build_agg_columns([LINE_COUNT, NET_REVENUE], details_df)
        )
    )
    orders_df = stage(
        header_hashes_df.join(line_summary_df, "order_id").selectExpr(
            "order_id",
            "unhex(md5(concat(headers, lines))) AS content",
            "line_count",
            "net_revenue",
        )
    )
    duplicate_groups_df = (
        orders_df.groupBy("content")
        .agg(F.min("order_id").alias("original_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        lookup_join(
            orders_df, duplicate_groups_df, "content", "inner", spread_by=["order_id"]
        )
        .filter("order_id > original_id")
        .select("order_id", "original_id", "group_size", "line_count", "net_revenue")
    )
