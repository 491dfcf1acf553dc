"""Test the dashboard reports on a dataset small enough to verify by hand."""

from collections import ChainMap, Counter

import pytest

from ordermill import Filters, apply_filters
from ordermill.errors import NotPublishedError
from ordermill.functions.measures import Measure
from ordermill.operators.grouping import summarize
from ordermill.plans import star
from ordermill.plans.views import publish_in_place
from ordermill.reports import employees, options, overview, products, selections
from ordermill.reports.pages import Dashboard
from tests.corner_shop import HEADERS, order
from tests.support import assert_rows, parse_date, rows, table

JANUARY_PARAMS = {
    "start_date": parse_date("2024-01-01"),
    "end_date": parse_date("2024-01-31"),
}


@pytest.fixture
def all_lines(shop):
    return star.order_lines(shop)


@pytest.fixture
def lines(all_lines):
    return apply_filters(all_lines)


@pytest.fixture(params=["lines", "subtotals"])
def sales(request, shop, lines):
    attributes = (
        "customer_country",
        "shipping_company",
        "employee_name",
        "employee_title",
    )
    return lines if request.param == "lines" else star.order_sales(shop, *attributes)


def test_order_lines_require_matching_header_but_not_dimensions(all_lines):
    assert len(all_lines.columns) == 28
    assert [order_id for order_id, *_ in rows(all_lines)] == [1, 1, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "filters, order_ids",
    [
        (Filters(), [1, 1, 1, 2, 3, 4]),
        (Filters(**JANUARY_PARAMS), [1, 1, 1, 2]),
        (Filters(start_date=parse_date("2024-03-01")), [1, 1, 1, 2, 3, 4, 5]),
        (
            Filters(
                start_date=parse_date("2024-03-01"), end_date=parse_date("2024-01-01")
            ),
            [],
        ),
        (Filters(category="Snacks"), [1, 3]),
        (Filters(product="Tea"), [1, 2]),
        (Filters(country="France", city="Paris"), [1, 1, 1]),
        (Filters(country="france"), []),
        (Filters(employee="Ann"), [1, 1, 1, 2]),
        (Filters(title="Manager", employee="Ann"), [2]),
        (Filters.from_saved({"category": "All", "country": "USA"}), [3]),
    ],
)
def test_filters_select_matching_order_lines(shop, all_lines, filters, order_ids):
    assert [
        order_id for order_id, *_ in rows(apply_filters(all_lines, filters))
    ] == order_ids
    line_counts_df = star.order_sales(shop, filters=filters).select(
        "order_id", "line_count"
    )
    assert dict(rows(line_counts_df)) == Counter(order_ids)


def test_kpis_use_line_price_and_average_over_lines(sales):
    assert_rows(overview.kpi_summary(sales), [(4, 21, 227, 12, 215, 3.4)])
    assert_rows(overview.ship_days_gauge(sales), [(1, 3.4, 10)])


def test_kpis_are_zero_for_empty_input(sales):
    empty_df = sales.filter("false")
    assert_rows(overview.kpi_summary(empty_df), [(0, 0, 0, 0, 0, 0)])
    assert [card.label for card in overview.kpi_cards(empty_df).collect()] == [
        "0"
    ] * 5 + ["0.00"]


def test_breakdowns_drop_null_group_keys(sales):
    assert_rows(overview.revenue_by_country(sales), [("France", 148), ("USA", 60)])


def test_monthly_revenue_is_sorted_without_gap_filling(sales):
    monthly_rows = overview.monthly_orders_revenue(sales).collect()
    assert list(map(tuple, monthly_rows)) == [("2024-01", 2, 160), ("2024-03", 2, 67)]


def test_shipper_without_shipments_ranks_last(sales):
    assert_rows(overview.shippers_by_speed(sales), [(1, "Fast", 4), (2, "Slow", None)])


def test_top_and_bottom_products_break_ties_by_name_ascending(lines):
    expected = [("top", 1, "Nuts", 2), ("bottom", 1, "Cola", 1)]
    assert_rows(products.top_bottom_products(lines, k=1), expected)


def test_total_row_sums_order_counts_while_rollup_counts_distinct_orders(lines):
    assert_rows(
        products.category_performance_with_total(lines),
        [
            ("Drinks", False, 2, 16, 140, 10, 130),
            ("Snacks", False, 2, 4, 80, 2, 78),
            ("Total", True, 4, 20, 220, 12, 208),
        ],
    )
    grand_total_df = products.category_product_rollup(lines).filter("level = 'total'")
    assert_rows(grand_total_df, [("total", None, None, 3, 20, 220, 12, 208)])


def test_inventory_includes_unsold_products_and_treats_nulls_as_zero(shop):
    expected = [
        ("Drinks", False, 12, 10),
        ("Snacks", False, 4, 0),
        ("Total", True, 16, 10),
    ]
    assert_rows(products.inventory_with_total(star.product_catalog(shop)), expected)


def test_product_catalog_joins_supplier_when_requested(shop):
    product_suppliers_df = star.product_catalog(shop, "supplier_company").select(
        "product_id", "supplier_company"
    )
    assert_rows(
        product_suppliers_df,
        [(10, "Farm"), (11, "Farm"), (12, "Mill"), (13, None), (14, "Mill")],
    )


def test_employees_with_same_name_are_grouped_together(sales):
    expected = [(1, "Ann", 2, 148, 74), (2, "Bo", 1, 60, 60)]
    assert_rows(employees.employees_by_order_value(sales), expected)


def test_waterfall_ends_with_total_starting_at_zero(sales):
    assert_rows(
        employees.revenue_waterfall(sales),
        [
            (1, "Manager", 95, 0, 95, False),
            (2, "Rep", 113, 95, 208, False),
            (3, "Total", 208, 0, 208, True),
        ],
    )


def test_summarize_supports_custom_measure_and_grouping(lines):
    max_quantity = Measure("largest", "max(quantity)", "max(largest)")
    assert_rows(
        summarize(lines, ["employee_id"], [max_quantity]), [(1, 4), (2, 10), (3, 3)]
    )


@pytest.mark.parametrize(
    "name, chosen, choices",
    [
        ("category", Filters(), ["Drinks", "Snacks"]),
        ("product", Filters(country="USA"), ["Cola", "Mystery", "Nuts", "Tea"]),
        ("product", Filters(category="Drinks"), ["Cola", "Tea"]),
        ("country", Filters(), ["France", "USA"]),
        ("city", Filters(country="USA"), ["Paris"]),
        ("title", Filters(), ["Manager", "Rep"]),
        ("employee", Filters(title="Manager"), ["Ann"]),
    ],
)
def test_filter_options_cascade_only_from_parent_filter(
    all_lines, name, chosen, choices
):
    option_rows = options.filter_options(all_lines, name, chosen).collect()
    assert [value for (value,) in option_rows] == choices


def test_saved_filter_and_cube_kpis_match_individually_applied_filters(
    spark, shop, all_lines, lines
):
    defaults = dict.fromkeys(
        ["category", "product", "country", "city", "title", "employee"], "All"
    )
    overrides = [
        {},
        {"category": "Drinks"},
        {"country": "France", "title": "Rep"},
        {"country": "?"},
    ]
    saved_filters = [
        defaults | override | {"filter_id": filter_id}
        for filter_id, override in enumerate(overrides)
    ]
    expected = [
        tuple(
            overview.kpi_summary(
                apply_filters(all_lines, Filters.from_saved(saved_filter))
            ).first()
        )
        for saved_filter in saved_filters
    ]
    for num_unmatched in (0, 2000):
        unmatched_filters = [
            defaults | {"filter_id": -1 - n, "city": f"Town {n}"}
            for n in range(num_unmatched)
        ]
        saved_filters_df = table(
            spark, "report_filters", saved_filters + unmatched_filters
        )
        all_kpis_df = selections.kpis_per_saved_filter(shop, saved_filters_df)
        actual_df = all_kpis_df.filter("filter_id >= 0 OR orders > 0")
        assert_rows(
            actual_df, [(filter_id, *kpis) for filter_id, kpis in enumerate(expected)]
        )

    cube = selections.filter_cube(lines)
    for saved_filter, kpis in zip(saved_filters, expected):
        assert_rows(
            selections.cube_lookup(cube, **Filters.from_saved(saved_filter).selections),
            [kpis],
        )


def test_dashboard_raises_actionable_error_when_views_are_missing(warehouse):
    with pytest.raises(NotPublishedError, match="Run the migration first"):
        Dashboard.open(warehouse)


def test_order_with_multiple_header_versions_counts_once_per_group(spark, shop):
    header_versions = [
        order(1, "C", 2, "2024-03-02", None, 2),
        order(1, "B", 3, "2024-01-09", None, 2),
    ]
    headers_df = table(spark, "order_headers", [*HEADERS, *header_versions])
    dashboard = Dashboard.of_tables(ChainMap({"order_headers": headers_df}, shop))
    overview_page = dashboard.overview()
    employees_page = dashboard.employees()
    assert overview_page["kpi"].first().orders == 4
    assert_rows(overview_page["month"], [("2024-01", 2, 220), ("2024-03", 3, 127)])
    assert_rows(employees_page["top"], [(1, "Ann", 2), (2, "Bo", 2)])
    orders_by_title_df = employees_page["performance"].select(
        "employee_title", "orders"
    )
    assert_rows(orders_by_title_df, [("Manager", 2), ("Rep", 2), ("Total", 4)])


def test_overview_formats_kpi_labels_and_ranks_shippers(shop):
    page = Dashboard.of_tables(shop).overview()
    assert [label for *_, label in rows(page["cards"])] == [
        "227",
        "12",
        "215",
        "4",
        "21",
        "3.40",
    ]
    assert_rows(page["shipper"], [(1, "Fast", 4), (2, "Slow", None)])


def test_filters_do_not_affect_inventory_report(shop):
    page = Dashboard.open(publish_in_place(shop)).category_product(
        Filters(category="Snacks")
    )
    assert [name for _, name, *_ in rows(page["performance"])] == ["Snacks", "Total"]
    assert [name for _, name, *_ in rows(page["stock"])] == [
        "Drinks",
        "Snacks",
        "Total",
    ]
