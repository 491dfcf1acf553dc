"""Detect inconsistent spellings of a name, which would split one report group into several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.grouping import drop_null_keys, union_all
from ordermill.schemas import Tables
from ordermill.sources.shared import materialize

# The columns that reports group and filter by.
GROUPING_COLUMNS = (
    ("categories", "category_name"),
    ("products", "product_name"),
    ("customers", "country"),
    ("customers", "city"),
    ("employees", "title"),
    ("employees", "first_name"),
    ("shippers", "company_name"),
)

# This collation ignores case and Unicode normalization form, but is accent-sensitive.
_CASE_INSENSITIVE_COLLATION = "UNICODE_CI"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}+\z"


def find_name_variants(tables: Tables) -> DataFrame:
    """Return the non-canonical spellings of each name in `GROUPING_COLUMNS`.

    A variant differs from the canonical spelling only in case, surrounding whitespace or Unicode
    normalization form. The canonical spelling is the most frequent one, with ties going to the
    first in sort order. Variants are not corrected: reports still compare names exactly.
    """
    names = union_all(
        drop_null_keys(tables[table], [column]).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS spelling",
        )
        for table, column in GROUPING_COLUMNS
    )
    spelling_counts = materialize(
        names.groupBy(*names.columns).agg(F.count("*").alias("row_count"))
    )
    trimmed = F.regexp_replace("spelling", _TRIM_PATTERN, "")
    spellings = spelling_counts.withColumn(
        "name", F.collate(trimmed, _CASE_INSENSITIVE_COLLATION)
    )
    group_keys = ["table_name", "column_name", "name"]
    canonical = spellings.groupBy(*group_keys).agg(
        F.expr("min_by(spelling, struct(-row_count, spelling)) AS usual_spelling"),
        F.expr("max(row_count) AS usual_row_count"),
    )
    return (
        spellings.join(canonical, group_keys)
        .filter("spelling != usual_spelling")
        .drop("name")
    )
