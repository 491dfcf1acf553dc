"""Tests for analysis and audit queries against hand-calculated results, including edge cases."""

import pytest

from ordermill.cli import QUERIES
from tests.corner_shop import HEADERS, LINES, TABLES, order
from tests.support import assert_rows, parse_date, write_dataset

EXPECTED_CORNER_SHOP_ROWS = {
    "monthly_category_growth": [
        ("Drinks", "2024-01", 130, None, None, 130),
        ("Drinks", "2024-02", 0, 130, None, 130),
        ("Drinks", "2024-03", 0, 0, None, 130),
        ("Snacks", "2024-01", 18, None, None, 18),
        ("Snacks", "2024-02", 0, 18, None, 18),
        ("Snacks", "2024-03", 60, 0, None, 78),
    ],
    "supplier_performance": [
        (1, "Farm", None, 2, 2, 16, 140, 10, 130),
        (2, "Mill", None, 1, 2, 4, 80, 2, 78),
    ],
    "discount_performance": [
        ("Drinks", 0.0, 1, 1, 2, 20, 0, 20),
        ("Drinks", 0.05, 1, 1, 10, 100, 5, 95),
        ("Drinks", 0.25, 1, 1, 4, 20, 5, 15),
        ("Snacks", 0.0, 1, 1, 3, 60, 0, 60),
        ("Snacks", 0.1, 1, 1, 1, 20, 2, 18),
    ],
    "product_revenue_concentration": [
        (1, "Tea", 115, 115, 115 / 215),
        (2, "Nuts", 78, 193, 193 / 215),
        (3, "Cola", 15, 208, 208 / 215),
        (4, "Mystery", 7, 215, 1),
    ],
    "manager_team_performance": [(1, 1, 1, 1, 53), (2, 3, 1, 3, 208), (3, 1, 1, 1, 60)],
    "order_totals": [
        (1, "A", parse_date("2024-01-01"), 3, 3, 7, 60, 7, 53, None, 2),
        (2, "B", parse_date("2024-01-31"), 1, 1, 10, 100, 5, 95, None, 10),
        (3, "C", parse_date("2024-03-01"), 1, 1, 3, 60, 0, 60, None, None),
        (4, "ZZ", parse_date("2024-03-15"), 1, 1, 1, 7, 0, 7, None, 1),
        (5, "A", None, 1, 1, 2, 10, 0, 10, None, None),
    ],
    "view_loss_audit": [
        ("raw", 8, 0, 6, 235),
        ("view", 7, 1, 5, 225),
        ("dated", 6, 2, 4, 215),
        ("product", 6, 2, 4, 215),
        *(
            (name, 5, 3, 3, 208)
            for name in ("country", "employee", "title", "shipper", "category")
        ),
    ],
    "top_products_per_country": [
        ("France", 1, "Tea", 2),
        ("France", 2, "Cola", 1),
        ("France", 3, "Nuts", 1),
        ("USA", 1, "Nuts", 1),
    ],
    "revenue_by_country_city": [
        ("France", "Lyon", 95),
        ("France", "Paris", 53),
        ("USA", "Paris", 60),
    ],
    "inventory_rollup": [
        ("product", "Drinks", "Cola", 7, 10),
        ("product", "Drinks", "Tea", 5, 0),
        ("product", "Snacks", "Nuts", 3, 0),
        ("product", "Snacks", "Unsold", 1, 0),
        ("category", "Drinks", None, 12, 10),
        ("category", "Snacks", None, 4, 0),
        ("total", None, None, 16, 10),
    ],
    "title_employee_rollup": [
        ("employee", "Manager", "Ann", 1, 10, 100, 5, 95),
        ("employee", "Rep", "Ann", 1, 7, 60, 7, 53),
        ("employee", "Rep", "Bo", 1, 3, 60, 0, 60),
        ("title", "Manager", None, 1, 10, 100, 5, 95),
        ("title", "Rep", None, 2, 10, 120, 7, 113),
        ("total", None, None, 3, 20, 220, 12, 208),
    ],
    "cascading_filter_options": [
        ("product", "Drinks", "Cola", 1),
        ("product", "Drinks", "Tea", 2),
        ("product", "Snacks", "Nuts", 1),
        ("city", "France", "Lyon", 1),
        ("city", "France", "Paris", 2),
        ("city", "USA", "Paris", 1),
        ("employee", "Manager", "Ann", 1),
        ("employee", "Rep", "Ann", 1),
        ("employee", "Rep", "Bo", 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_CORNER_SHOP_ROWS)
def test_query_matches_expected_corner_shop_rows(spark, shop_folder, name):
    assert_rows(QUERIES[name](spark, shop_folder), EXPECTED_CORNER_SHOP_ROWS[name])


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner for the corner shop dataset that accepts table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_dataset(tmp_path, TABLES | overrides)
    )


def _make_tea_order_line(order_id: int, quantity: int = 1) -> tuple:
    return order_id, 10, 10.0, quantity, 0.0


def test_calendar_rollup_aggregates_lines_by_each_non_null_date(run):
    rollup_df = run(
        "calendar_rollup",
        order_headers=[
            order(1, None, 1, "2024-03-31", "2024-04-01"),
            order(2, placed="2024-03-02"),
        ],
        order_details=[
            _make_tea_order_line(1),
            _make_tea_order_line(1),
            _make_tea_order_line(2),
        ],
        employees=[{"employee_id": 1, "hire_date": parse_date("2020-12-05")}],
    )
    expected = [
        ("order", "year", 2024, None, None, None, 2, 30),
        ("order", "quarter", 2024, 1, None, None, 2, 30),
        ("order", "month", 2024, 1, 3, None, 2, 30),
        ("order", "day", 2024, 1, 3, 2, 1, 10),
        ("order", "day", 2024, 1, 3, 31, 1, 20),
        ("shipped", "year", 2024, None, None, None, 1, 20),
        ("shipped", "quarter", 2024, 2, None, None, 1, 20),
        ("shipped", "month", 2024, 2, 4, None, 1, 20),
        ("shipped", "day", 2024, 2, 4, 1, 1, 20),
        ("hire", "year", 2020, None, None, None, 1, 20),
        ("hire", "quarter", 2020, 4, None, None, 1, 20),
        ("hire", "month", 2020, 4, 12, None, 1, 20),
        ("hire", "day", 2020, 4, 12, 5, 1, 20),
    ]
    assert_rows(rollup_df, expected)


def test_monthly_growth_uses_12_month_lag_and_resets_year_to_date(run):
    dates = ["2023-01-20", "2023-12-31", "2024-01-01"]
    headers = [
        order(order_id, placed=date) for order_id, date in enumerate(dates, start=1)
    ]
    lines = [
        _make_tea_order_line(1),
        _make_tea_order_line(2, 2),
        _make_tea_order_line(3, 3),
    ]
    growth_df = run(
        "monthly_category_growth", order_headers=headers, order_details=lines
    )
    expected = [
        ("Drinks", "2023-12", 20, 0, None, 30),
        ("Drinks", "2024-01", 30, 20, 10, 30),
    ]
    assert_rows(growth_df.filter("month >= '2023-12'"), expected)


def test_rolling_window_includes_day_30_and_excludes_day_31(run):
    date_filter = "end_date IN ('2024-01-30', '2024-01-31', '2024-03-15')"
    kpis_df = run("rolling_30_day_kpis").filter(date_filter)
    expected = [
        ("2024-01-30", 1, 1, 53),
        ("2024-01-31", 1, 1, 95),
        ("2024-03-15", 2, 2, 67),
    ]
    assert_rows(
        kpis_df, [(parse_date(end_date), *metrics) for end_date, *metrics in expected]
    )


@pytest.mark.parametrize("newest_without_lines", [None, "2024-04-02", "2025-01-01"])
def test_stock_cover_uses_90_day_window_ending_at_last_sale(run, newest_without_lines):
    dates = ["2024-03-30", "2024-01-01", "2023-12-31", newest_without_lines]
    low_stock = {"units_in_stock": 4, "units_on_order": 2, "reorder_level": 6}
    stock_cover_df = run(
        "stock_cover",
        order_headers=[
            order(order_id, placed=date) for order_id, date in enumerate(dates)
        ],
        order_details=[
            _make_tea_order_line(0, 1),
            _make_tea_order_line(1, 2),
            _make_tea_order_line(2, 100),
            (0, 11, 1.0, -1, 0.0),
        ],
        products=[
            {"product_id": 10} | low_stock,
            {"product_id": 11, "discontinued": 1} | low_stock,
            (12,),
        ],
    )
    expected = [
        (10, 3, 6, 180, True),
        (11, -1, 6, None, False),
        (12, 0, 0, None, False),
    ]
    assert_rows(stock_cover_df.drop("product_name"), expected)


def test_revenue_share_is_null_when_total_revenue_is_zero(run):
    ranked_df = run(
        "product_revenue_concentration",
        order_details=[_make_tea_order_line(1), (1, 11, 5.0, -2, 0.0)],
    )
    assert_rows(ranked_df, [(1, "Tea", 10, 10, None), (2, "Cola", -10, 0, None)])


def test_null_discount_lines_count_toward_gross_but_not_net_revenue(run):
    discounts_df = run(
        "discount_performance", order_details=[(1, 10, 10.0, 2, None)] * 2
    )
    assert_rows(discounts_df, [("Drinks", None, 2, 1, 4, 40, 0, 0)])


def test_shipment_on_due_date_is_on_time_and_null_due_date_is_unclassified(run):
    shipments = [("01-10", "01-10"), ("01-11", "01-10"), ("01-14", "01-10")]
    shipments += [("01-12", None), (None, None)]
    headers = [
        order(order_id, None, None, "2024-01-05", shipped and f"2024-{shipped}", 1)
        | {"required_date": parse_date(due and f"2024-{due}"), "freight": 1.5}
        for order_id, (shipped, due) in enumerate(shipments)
    ]
    expected = [("Fast", "2024-01", 5, 1, 1, 2, 2.5, 7.5)]
    assert_rows(run("shipper_timeliness", order_headers=headers), expected)


def test_backlog_excludes_orders_shipped_before_order_date(run):
    headers = [
        order(1, None, None, "2024-01-01", "2024-01-03", 1),
        order(2, None, None, "2024-01-02", "2023-12-30", 1),
        order(6, None, None, "2024-01-03", None, 1),
    ]
    expected = [("2024-01-01", 1, 7), ("2024-01-02", 1, 7), ("2024-01-03", 1, 0)]
    backlog_df = run("open_order_backlog", order_headers=headers)
    assert_rows(
        backlog_df,
        [("Fast", parse_date(date), *metrics) for date, *metrics in expected],
    )


def test_duplicate_header_inflates_monthly_amounts_but_not_order_count(run):
    reconciliation_df = run(
        "reconcile_by_month", warehouse_orders=[*HEADERS, HEADERS[2]]
    )
    expected = [
        ("2024-03", "Gross Revenue", 67, 127),
        ("2024-03", "Net Revenue", 67, 127),
        ("2024-03", "Quantity", 4, 7),
        ("unknown", "Gross Revenue", 20, 10),
        ("unknown", "Net Revenue", 20, 10),
        ("unknown", "Orders", 2, 1),
        ("unknown", "Quantity", 3, 2),
    ]
    assert reconciliation_df.count() == 15
    assert_rows(
        reconciliation_df.filter("status = 'MISMATCH'").drop("status"), expected
    )


def test_line_reconciliation_reports_old_and_new_values(run):
    changed_line = (1, 10, 10.0, 2, None)
    diff_df = run(
        "reconcile_line_rows", warehouse_details=[changed_line, *LINES[1:], LINES[3]]
    )
    assert_rows(diff_df, [(*LINES[0], 1, 0), (*changed_line, 0, 1), (*LINES[3], 1, 2)])


def test_cohort_retention_counts_customer_returning_after_inactive_month(run):
    headers = [*HEADERS, order(99, "B", placed="2024-03-31")]
    assert_rows(
        run("customer_cohort_retention", order_headers=headers),
        [
            ("2024-01", 0, 2, 2, 1, 2, 148),
            ("2024-01", 1, 2, 0, 0, 0, 0),
            ("2024-01", 2, 2, 1, 0.5, 1, 10),
            ("2024-03", 0, 1, 1, 1, 1, 60),
        ],
    )
