"""Enrich order lines as they arrive and append them to a fact table."""

import operator
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermill.functions.amounts import LINE_AMOUNTS
from ordermill.operators.grouping import union_all
from ordermill.operators.joins import anti_join
from ordermill.plans import star
from ordermill.plans.dimensions import ORDER_COLUMNS
from ordermill.plans.skew import TableOverlay, get_table_skew
from ordermill.schemas import ORDER_DETAILS, Tables, TableSpec
from ordermill.sources.shared import Stage, passing_stages
from ordermill.sources.warehouse import COMPANION_PROPERTY, Release
from ordermill.streaming.job import StreamJob

_DIMENSION_ATTRIBUTES = (
    "customer_country",
    "employee_name",
    "shipping_company",
    "product_name",
    "category_name",
)
_MEDIAN_ID = "percentile_approx(order_id, 0.5)"
# Ranges around the median hold at most half the IDs each. A much larger share means a bad center.
MAX_RANGE_SHARE = 0.75

ORDER_FACTS = TableSpec(
    "order_facts",
    {
        **ORDER_DETAILS.types,
        "order_date": "date",
        **dict.fromkeys(_DIMENSION_ATTRIBUTES, "string"),
        **dict.fromkeys(LINE_AMOUNTS, "double"),
        "days_to_ship": "int",
    },
)


class OrderFacts(StreamJob):
    """Appends each line exactly once, with its order date and dimension attributes from `at_rest`.

    Lines without a matching order are buffered in a second table and retried on every later batch
    and on every start, even without new input. Each fact table release references its pending-line
    files, so a failure between the two commits neither loses nor duplicates rows.
    """

    name = ORDER_FACTS.name
    waiting = f"{name}_waiting"

    @property
    def tables(self) -> list[str]:
        return [self.name, self.waiting]

    def prepare(self) -> None:
        ddl = f"{ORDER_FACTS.ddl}, has_waited boolean, batch bigint"
        self.warehouse.declare(self.name, ddl, partition_by="batch")
        self.warehouse.declare(self.waiting, ORDER_DETAILS.ddl)
        self._publish_waiting()
        pending_df = self.warehouse[self.waiting]
        if not pending_df.isEmpty():
            self._enrich(pending_df.filter("false"), only_if_any=True)

    def events(self, streams: Tables) -> DataFrame:
        return streams["order_details"]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.lacks(self.name, batch_id):
            self._enrich(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.warehouse[self.name].select(*ORDER_FACTS.columns)

    def line_statuses(self) -> DataFrame:
        """Return all lines with a status: 'direct' or 'late' if enriched, otherwise 'waiting'."""
        facts_df = self.warehouse[self.name]
        pending_df = self.warehouse[self.waiting]
        enriched_df = facts_df.selectExpr(
            "*", "IF(has_waited, 'late', 'direct') AS status"
        )
        lines_df = union_all(
            [enriched_df, pending_df.selectExpr("*", "'waiting' AS status")]
        )
        enrichment_columns = ORDER_FACTS.columns[len(ORDER_DETAILS.columns) :]
        return lines_df.select(*ORDER_DETAILS.columns, "status", *enrichment_columns)

    def _enrich(
        self, batch_df: DataFrame, only_if_any: bool = False, **properties
    ) -> None:
        """Enrich and append the new and pending lines that have a matching order."""
        pending_df = self.warehouse[self.waiting].selectExpr("*", "true AS has_waited")
        lines_df = pending_df.unionByName(
            batch_df.selectExpr("*", "false AS has_waited")
        )
        with passing_stages(self.warehouse.spark) as stage:
            line_count, middle = lines_df.selectExpr("count(*)", _MEDIAN_ID).first()
            headers_df, order_count = self._headers_of(lines_df, middle, stage)
            if only_if_any and headers_df.isEmpty():
                return
            tables = TableOverlay(
                {"order_details": lines_df, "order_headers": headers_df}, self.at_rest
            )
            tables.notes("order_details")["row_count"] = line_count
            tables.notes("order_headers")["row_count"] = order_count
            enriched_df = star.order_lines(
                tables, [*_DIMENSION_ATTRIBUTES, "has_waited"]
            )
            hot_keys = get_table_skew(tables, "order_details").to_salt(
                headers_df.select("order_id"), "order_id"
            )
            unmatched_df = anti_join(
                lines_df.drop("has_waited"), headers_df, "order_id", hot_keys
            )
            pending_release = self.warehouse.write(
                self.waiting, unmatched_df.hint("rebalance")
            )
            properties[COMPANION_PROPERTY] = asdict(pending_release)
            facts_df = enriched_df.select(*ORDER_FACTS.columns, "has_waited")
            self.warehouse.append(self.name, facts_df, **properties)
        self._publish_waiting()

    def _publish_waiting(self) -> None:
        companion = self.warehouse.properties(self.name).get(COMPANION_PROPERTY)
        if (
            companion
            and companion["folders"] != self.warehouse.release(self.waiting).folders
        ):
            self.warehouse.publish(self.waiting, Release(**companion))

    def _headers_of(
        self, lines_df: DataFrame, middle: int | None, stage: Stage
    ) -> tuple[DataFrame, int]:
        """Return only the headers matching `lines_df`, to avoid dimension lookups for all orders.

        Also return the number of order IDs looked up, which is accurate enough for sizing tasks.
        """
        ids_df = stage(lines_df.select("order_id").distinct())
        ranges = compute_id_ranges(ids_df, middle)
        headers_df = self.at_rest["order_headers"].select("order_id", *ORDER_COLUMNS)
        matched_df = stage(
            headers_df.filter(build_id_range_filter(ranges)).join(
                ids_df, "order_id", "left_semi"
            )
        )
        return matched_df, sum(size for _, _, size in ranges)


def compute_id_ranges(orders_df: DataFrame, middle: int | None = None) -> list[Row]:
    """Return (min ID, max ID, count) ranges that cover every order ID in `orders_df`.

    IDs are bucketed by the order of magnitude of their distance from the median. This yields a few
    dozen ranges at most and keeps a single outlier from stretching a range over all IDs in between.

    `middle` is an optional median estimate. It is recomputed only if most IDs fall in one range.
    """

    def compute_ranges_around(center: int | None) -> list[Row]:
        distance = F.col("order_id").cast("double") - F.lit(center)
        magnitude = F.signum(distance) * F.floor(F.log10(F.abs(distance) + 1))
        aggregates = F.min("order_id"), F.max("order_id"), F.count("order_id")
        return (
            orders_df.groupBy(magnitude.alias("group"))
            .agg(*aggregates)
            .drop("group")
            .collect()
        )

    if middle is not None:
        ranges = compute_ranges_around(middle)
        sizes = [size for _, _, size in ranges]
        if max(sizes, default=0) <= max(1, MAX_RANGE_SHARE * sum(sizes)):
            return ranges
    return compute_ranges_around(orders_df.selectExpr(_MEDIAN_ID).first()[0])


def build_id_range_filter(orders: DataFrame | Sequence[Row]) -> Column:
    """Build a predicate that matches every order ID in `orders` and enables data skipping.

    Accepts either a DataFrame or precomputed ranges from `compute_id_ranges`.
    """
    ranges = compute_id_ranges(orders) if isinstance(orders, DataFrame) else orders
    predicates = (
        F.col("order_id").between(min_id, max_id) for min_id, max_id, _ in ranges
    )
    return reduce(operator.or_, predicates, F.lit(False))
