"""Reconcile user-facing dashboard metrics between the source and the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.grouping import union_with_labels
from ordermill.plans.filters import Filters
from ordermill.reconcile.status import status
from ordermill.reconcile.totals import TOLERANCE
from ordermill.reports.pages import PAGES, Dashboard, unpivot_page
from ordermill.session import run_concurrently

# Relative tolerance: reports sum doubles, so identical lines can give slightly different totals.
SUMMATION_TOLERANCE = 1e-12


def compare_dashboards(
    source: Dashboard,
    target: Dashboard,
    filters: Filters = Filters(),
    pages: Sequence[str] = PAGES,
) -> DataFrame:
    """Compare every report metric in source and target, marking differences under a cent 'OK'.

    A metric present on only one side, such as a product in just one top five, is null on the
    other. This detects errors that shift sales between groups without changing the totals.
    """
    dashboards = {"source": source, "target": target}

    def compute_page_metrics(page: str) -> DataFrame:
        return union_with_labels(
            {
                side: unpivot_page(dashboards[side].page(page, filters))
                for side in dashboards
            },
            "side",
        )

    page_dfs = run_concurrently(
        source.catalog.sparkSession, compute_page_metrics, pages
    )
    tolerance_sql = f"greatest({TOLERANCE}D, abs(source_value) * {SUMMATION_TOLERANCE})"
    within_tolerance = f"round(abs(source_value - target_value), 6) < {tolerance_sql}"
    return (
        union_with_labels(dict(zip(pages, page_dfs)), "page")
        .groupBy("page", "report", "label", "is_total", "measure")
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE side = '{side}') AS {side}_value")
                for side in dashboards
            )
        )
        .withColumn(
            "status",
            status(F.expr(f"source_value <=> target_value OR {within_tolerance}")),
        )
    )
