"""Shared helpers for document text, word splitting and document keys."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table `<name>.parquet` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column, with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid column name collisions."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Build a non-null join key that uses a text hash to distinguish documents sharing an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_by_doc_ids(documents: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Semi-join to `selected_docs` on `doc_id`, broadcasting small id sets to avoid a shuffle."""
    ids = selected_docs.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return documents.join(
        F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi"
    )


def stash_columns(documents: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` and give the original columns temporary names to avoid collisions."""
    return documents.select("*", *columns.values()).toDF(
        *_get_stashed_names(documents), *columns
    )


def restore_columns(
    stashed_df: DataFrame, documents: DataFrame, **overrides: Column
) -> DataFrame:
    """Undo `stash_columns`: restore the columns of `documents`, applying any `overrides`."""
    name_pairs = zip(documents.columns, _get_stashed_names(documents))
    return stashed_df.select(
        *(
            overrides.get(name, F.col(stashed_name)).alias(name)
            for name, stashed_name in name_pairs
        )
    )


def _get_stashed_names(documents: DataFrame) -> list[str]:
    return [f"_{i}" for i in range(len(documents.columns))]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. A regex would take twice as long."""
    for char in string.whitespace.replace(" ", ""):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def has_word(text: Column) -> Column:
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Catalyst may inline a regular column's expression into a later filter, or into a lambda, where
    it would run for every element of an array. It does neither with the output of a generator.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample `max_rows` distinct rows, or all if there are fewer, independently of partitioning."""
    distinct_df = df.distinct()
    row_hash = F.xxhash64(*df.columns)
    # Pre-filter so that the final limit doesn't fetch `max_rows` rows from every partition.
    approx_count = df.agg(F.approx_count_distinct(row_hash)).first()[0]
    candidates = distinct_df.filter(
        F.pmod(row_hash, F.lit(max(approx_count, 1))) < 2 * max_rows + 20
    )
    return candidates.orderBy(row_hash).limit(max_rows)
