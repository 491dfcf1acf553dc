"""Tests for label formatting, exact sums and fingerprints."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions.amounts import exact_sum_to_double, exact_sum
from ordermill.functions.digests import fingerprint
from ordermill.functions.labels import compact_label, format_decimal
from tests.support import create_dataframe


def _collect_labels(spark, values, formatter):
    values_df = create_dataframe(spark, "value double", [(value,) for value in values])
    return [text for (text,) in values_df.select(formatter(F.col("value"))).collect()]


def test_compact_labels_choose_the_unit_before_rounding(spark):
    cases = {
        0.0: "$0",
        2.5: "$2",
        999.5: "$1000",
        1000.0: "$1.0K",
        1050.0: "$1.1K",
        1150.0: "$1.1K",
        1250.0: "$1.2K",
        999_999.0: "$1000.0K",
        1e6: "$1.0M",
        1.23456e12: "$1234560.0M",
        -1500.0: "$-1500",
        -0.3: "$-0",
        None: None,
    }
    assert _collect_labels(
        spark, cases, lambda value: compact_label(value, "$")
    ) == list(cases.values())


@pytest.mark.parametrize(
    "pattern, style", [("0", ".0f"), ("0.00", ".2f"), ("#,##0", ",.0f")]
)
def test_format_decimal_matches_python_float_rounding(spark, pattern, style):
    values = [number / 200 for number in range(-3000, 300_000, 7)]
    labels = _collect_labels(
        spark, values, lambda value: format_decimal(value, pattern)
    )
    assert labels == [format(value, style) for value in values]


def test_exact_sum_preserves_cent_precision_with_large_amounts(spark):
    amounts = [1e17, -1e17, *[0.01] * 1000]
    random.Random(0).shuffle(amounts)
    amounts_df = create_dataframe(
        spark, "amount double", [(amount,) for amount in amounts]
    )
    assert amounts_df.selectExpr(exact_sum("amount")).first()[0] == (Decimal(10), 0)


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([0.0123 * 0.00001] * 1000, 0.000123),
        ([4e-12] * 5, 2e-11),
        ([2e19, 1.5], 2e19),
        ([None], 0),
    ],
)
def test_exact_sum_does_not_round_or_overflow(spark, amounts, total):
    amounts_df = create_dataframe(
        spark, "amount double", [(amount,) for amount in amounts]
    )
    (actual,) = amounts_df.selectExpr(exact_sum_to_double(exact_sum("amount"))).first()
    assert actual == pytest.approx(total, rel=1e-12, abs=0)


def test_fingerprint_detects_content_changes_and_ignores_row_order(spark):
    cases = {
        "plain": [("a", "b"), ("c", None)],
        "reordered": [("c", None), ("a", "b")],
        "row twice more": [("a", "b"), ("c", None), ("x", "y"), ("x", "y")],
        "other row twice more": [("a", "b"), ("c", None), ("x", "z"), ("x", "z")],
        "columns swapped": [("b", "a"), ("c", None)],
        "null moved": [("a", "b"), (None, "c")],
        "null emptied": [("a", "b"), ("c", "")],
        "border moved": [("ab", ""), ("c", None)],
        "swapped between rows": [("c", "b"), ("a", None)],
    }
    records = [(name, *row) for name, case_rows in cases.items() for row in case_rows]
    groups = create_dataframe(
        spark, "name string, one string, two string", records
    ).groupBy("name")
    fingerprints = dict(groups.agg(fingerprint(["one", "two"])).collect())
    assert fingerprints["plain"] == fingerprints.pop("reordered")
    assert len(set(fingerprints.values())) == len(fingerprints)
