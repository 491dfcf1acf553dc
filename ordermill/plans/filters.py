"""The dashboard's filter state."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel value that disables a filter in a saved state.
ALL = "All"

# Maps each selection to the order line column it filters on.
SELECTION_COLUMNS = {
    "category": "category_name",
    "product": "product_name",
    "country": "customer_country",
    "city": "customer_city",
    "title": "employee_title",
    "employee": "employee_name",
}


@dataclass(frozen=True)
class Filters:
    """Exact-match filters (disabled when None) and an order date range.

    The range is inclusive. If neither date is set, only orders with a null date are excluded.
    If just one is set, the range is incomplete and no date filter is applied.
    """

    category: str | None = None
    product: str | None = None
    country: str | None = None
    city: str | None = None
    title: str | None = None
    employee: str | None = None
    start_date: datetime.date | None = None
    end_date: datetime.date | None = None

    @classmethod
    def from_saved(cls, state: Mapping) -> "Filters":
        """Build filters from a saved state, where 'All' disables a filter."""
        selected = {
            name: state[name]
            for name in SELECTION_COLUMNS
            if state.get(name, ALL) != ALL
        }
        return cls(
            **selected,
            start_date=state.get("start_date"),
            end_date=state.get("end_date")
        )

    @property
    def selections(self) -> dict[str, str]:
        """The active filter values, keyed by column name."""
        values = {
            column: getattr(self, name) for name, column in SELECTION_COLUMNS.items()
        }
        return {column: value for column, value in values.items() if value is not None}

    @property
    def line_selections(self) -> dict[str, str]:
        """The line-level `selections`: category and product."""
        return Filters(category=self.category, product=self.product).selections

    @property
    def has_range(self) -> bool:
        return self.start_date is not None and self.end_date is not None

    def condition(self) -> Column:
        """Build the predicate that applies these filters to order lines."""
        if self.has_range:
            date_condition = F.col("order_date").between(self.start_date, self.end_date)
        elif self.start_date is None and self.end_date is None:
            date_condition = F.isnotnull("order_date")
        else:
            date_condition = F.lit(True)
        return date_condition & build_filter_condition(self.selections)


def build_filter_condition(selections: Mapping[str, str]) -> Column:
    """Build a predicate that requires each column to equal its selected value."""
    condition = F.lit(True)
    for column, value in selections.items():
        condition &= F.col(column) == value
    return condition


def apply_filters(lines_df: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return the order lines that match `filters`."""
    return lines_df.filter(filters.condition())
