"""Skew-tolerant helpers for pairwise comparison of the rows within a bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join


def drop_singleton_buckets(df: DataFrame, id_column: str) -> DataFrame:
    """Drop every `bucket` that has only one row, and add `bucket_size` to the remaining rows.

    `df` is read more than once. `id_column` identifies a row within its bucket.
    """
    bucket_sizes = (
        df.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return lookup_join(df, bucket_sizes, "bucket", "inner", spread_by=[id_column])


def replicate_to_tiles(df: DataFrame, id_column: str, rows_per_part: int) -> DataFrame:
    """Replicate rows into small tiles, so that every pair of rows in a `bucket` shares a `tile`.

    Each bucket is split into parts of about `rows_per_part` rows, and each pair of parts forms a
    tile. A smaller bucket is a single tile and isn't replicated. Singleton buckets are dropped.
    """
    num_parts = F.ceil(F.col("bucket_size") / rows_per_part)
    return (
        drop_singleton_buckets(df, id_column)
        .withColumn("part", F.pmod(F.xxhash64(id_column), num_parts))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .filter((F.col("part") != F.col("partner")) | (num_parts == 1))
        .withColumn(
            "tile",
            F.least("part", "partner") * num_parts + F.greatest("part", "partner"),
        )
        .select(*df.columns, "tile")
    )
