"""Read and write tables as folders of delimited text, for file exchange with other systems.

Files have upper-case headers and standard CSV quoting. Null is written as `\\N`, and backslash,
line feed, carriage return and NUL are escaped as `\\\\`, `\\n`, `\\r` and `\\0`. Each record is
therefore a single line, which keeps large files splittable across tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.columns import (
    coerce_dates,
    conform_to_schema,
    lowercase_columns,
)
from ordermill.schemas import SPECS, TableSpec

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
# Backslash escape codes for control characters, the same in SQL literals and in the files.
_CONTROL_LETTERS = "nr0"


def _escape_sql(column: str) -> str:
    expr = rf"replace(`{column}`, '\\', r'\\')"
    for letter in _CONTROL_LETTERS:
        expr = rf"replace({expr}, '\{letter}', r'\{letter}')"
    return expr


def _unescape_sql(column: str) -> str:
    piece_expr = "piece"
    for letter in _CONTROL_LETTERS:
        piece_expr = rf"replace({piece_expr}, r'\{letter}', '\{letter}')"
    # Split on escaped backslashes first so that `\\n` isn't decoded as a line feed.
    unescaped_expr = rf"transform(split(`{column}`, r'\\\\'), piece -> {piece_expr})"
    return rf"IF(contains(`{column}`, '\\'), array_join({unescaped_expr}, '\\'), `{column}`)"


def _map_string_columns(df: DataFrame, build_expr: Callable[[str], str]) -> DataFrame:
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {column: F.expr(build_expr(column)) for column in string_columns}
    )


def export_text(df: DataFrame, folder: str, delimiter: str = ",") -> None:
    """Write `df` as delimited text to a folder that must not already exist."""
    export_df = _map_string_columns(df, _escape_sql).toDF(
        *(column.upper() for column in df.columns)
    )
    export_df.write.csv(folder, sep=delimiter, **_CSV_OPTIONS)


def read_text(
    spark: SparkSession, folder: str, spec: TableSpec, delimiter: str = ","
) -> DataFrame:
    """Read an exported table. Mismatched headers or unparseable values fail the job."""
    raw_schema = ", ".join(f"{column.upper()} string" for column in spec.columns)
    raw_df = spark.read.csv(
        folder,
        raw_schema,
        sep=delimiter,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return _map_string_columns(
        conform_to_schema(coerce_dates(lowercase_columns(raw_df)), spec), _unescape_sql
    )


@dataclass(frozen=True)
class TextSource:
    """A source that reads each exported table from a subfolder named after the table."""

    spark: SparkSession
    folder: str
    delimiter: str = ","

    def __getitem__(self, name: str) -> DataFrame:
        return read_text(
            self.spark, f"{self.folder}/{name}", SPECS[name], self.delimiter
        )
