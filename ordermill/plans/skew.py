"""Skew profiles for source tables. Hot keys are detected once per table and cached."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ordermill.operators.joins import HotKeys, SkewProfile
from ordermill.plans.dimensions import LINE_DIMENSIONS, ORDER_DIMENSIONS
from ordermill.schemas import Tables

_JOIN_KEYS = (
    "order_id",
    *(dim.foreign_key for dim in (*ORDER_DIMENSIONS, *LINE_DIMENSIONS)),
)


class TableOverlay:
    """Overrides some of `tables` while preserving the cached metadata of the rest."""

    def __init__(self, overrides: Mapping[str, DataFrame], tables: Tables):
        self.replaced, self.tables = overrides, tables
        self._notes: dict[str, dict] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.replaced[name] if name in self.replaced else self.tables[name]

    def notes(self, name: str) -> dict:
        """Return a table's metadata cache, where jobs store statistics such as hot keys."""
        if name in self.replaced or not hasattr(self.tables, "notes"):
            return self._notes.setdefault(name, {})
        return self.tables.notes(name)


def build_skew_profile(
    df: DataFrame, cache: dict | None = None, stored: bool = False
) -> SkewProfile:
    """Build a skew profile covering all join keys in `df`."""
    join_keys = [key for key in _JOIN_KEYS if key in df.columns]
    return SkewProfile(df, join_keys, {} if cache is None else cache, stored)


def get_table_skew(tables: Tables, name: str) -> SkewProfile:
    """Return a table's skew profile. Sources and warehouses cache its statistics in `notes`."""
    df = tables[name]
    return build_skew_profile(
        df, tables.notes(name) if hasattr(tables, "notes") else None, stored=True
    )


def choose_salt_columns(
    skew: SkewProfile, hot_keys: HotKeys, columns: Sequence[str]
) -> Sequence[str]:
    """Choose which of a table's `columns` are used to compute the salt for hot keys.

    The first column (the table's ID) is enough unless it is also skewed, as with the lines of a
    very large order. Only then are the remaining columns read.
    """
    return (
        columns
        if hot_keys and columns[0] in skew.keys and skew.hot(columns[0])
        else columns[:1]
    )
