"""Load, reconcile and report on order-entry data with Apache Spark."""

from ordermill.plans.filters import Filters, apply_filters
from ordermill.plans.views import open_warehouse
from ordermill.session import build_session
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.text import TextSource
from ordermill.sources.warehouse import Warehouse

__all__ = [
    "Filters",
    "ParquetSource",
    "TextSource",
    "Warehouse",
    "apply_filters",
    "build_session",
    "open_warehouse",
]
