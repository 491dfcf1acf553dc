"""Synthetic retail dataset, small enough to verify by hand. Each row covers a specific test case."""

from tests.support import parse_date


def _make_records(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def order(
    order_id, customer=None, employee=None, placed=None, shipped=None, shipper=None
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        "employee_id": employee,
        "order_date": parse_date(placed),
        "shipped_date": parse_date(shipped),
        "ship_via": shipper,
    }


def make_change(change_id: int, change_type: str, header: dict) -> dict:
    return {"change_id": change_id, "change_type": change_type, **header}


HEADERS = [
    order(1, "A", 1, "2024-01-01", "2024-01-03", 1),
    order(2, "B", 2, "2024-01-31", "2024-02-10", 1),
    order(3, "C", 3, "2024-03-01", None, 2),
    order(4, "ZZ", None, "2024-03-15", "2024-03-16", None),
    order(5, "A", 3, None, None, 1),
]

LINES = [
    (1, 10, 10.0, 2, 0.0),
    (1, 11, 5.0, 4, 0.25),
    (1, 12, 20.0, 1, 0.1),
    (2, 10, 10.0, 10, 0.05),
    (3, 12, 20.0, 3, 0.0),
    (4, 13, 7.0, 1, 0.0),
    (5, 11, 5.0, 2, 0.0),
    (99, 10, 10.0, 1, 0.0),
]

TABLES = {
    "categories": [(1, "Drinks"), (2, "Snacks"), (3, "Unused")],
    "suppliers": [(1, "Farm"), (2, "Mill")],
    "shippers": [(1, "Fast"), (2, "Slow")],
    "products": _make_records(
        "product_id product_name supplier_id category_id unit_price units_in_stock units_on_order",
        (10, "Tea", 1, 1, 99.0, 5, 0),
        (11, "Cola", 1, 1, 99.0, 7, 10),
        (12, "Nuts", 2, 2, 99.0, 3, None),
        (13, "Mystery", None, None, 99.0, 100, 1),
        (14, "Unsold", 2, 2, 99.0, 1, None),
    ),
    "customers": _make_records(
        "customer_id city country",
        ("A", "Paris", "France"),
        ("B", "Lyon", "France"),
        ("C", "Paris", "USA"),
    ),
    "employees": _make_records(
        "employee_id first_name last_name title reports_to",
        (1, "Ann", "Lee", "Rep", 2),
        (2, "Ann", "Roy", "Manager", None),
        (3, "Bo", "Kim", "Rep", 2),
    ),
    "order_headers": HEADERS,
    "order_details": LINES,
    "warehouse_orders": HEADERS,
    "warehouse_details": LINES,
}
