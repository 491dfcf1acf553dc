"""Synthetic tables with edge cases, data quality issues and key skew."""

import datetime
import random

from ordermill.plans.filters import ALL
from ordermill.schemas import SPECS

# Synthetic names that differ only in case, whitespace or Unicode form, or resemble sentinel values.
EDGE_CASE_NAMES = [
    "",
    " ",
    "Total",
    "All",
    "null",
    r"\N",
    "Caf\u00e9",
    "Cafe\u0301",
    "caf\u00e9 ",
]
EDGE_CASE_NAMES += ["\uff21pple", "\U0001f375 tea", 'say "hi", \\n\t\r\nbye', "O'Neil"]

_SELECTIONS = {
    "category": ("category_name", "Hot Drinks"),
    "product": ("product_name", "Orvane Amber Tea"),
    "country": ("country", "Veldoria"),
    "city": ("city", "Port Elvane"),
    "title": ("title", "Team Lead"),
    "employee": ("first_name", "Ilvane"),
}
_DEFAULT_NAMES = dict(_SELECTIONS.values())
_IDS = {
    "category_id": [1, 2, 3, 4, 5, 6],
    "customer_id": ["AAA", "aaa", "AAA ", "", *"BCDEFGHIJK"],
    "employee_id": list(range(-2, 18)),
    "supplier_id": [1, 2, 3],
    "shipper_id": [1, 2, 3, 4, 5],
    "product_id": [*range(1, 25), 2**40],
    "order_id": [7, 0, -1, -100, -101, 2**62, *range(100, 1000, 6)],
}
_FOREIGN_KEYS = {name: name for name in _IDS} | {
    "ship_via": "shipper_id",
    "reports_to": "employee_id",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_date() -> datetime.date:
        return datetime.date(1996, 6, 1) + datetime.timedelta(rng.randrange(940))

    def make_value(column: str, dtype: str):
        if column != "order_id" and rng.random() < 0.1:
            return None
        if column in _FOREIGN_KEYS:
            ids = _IDS[_FOREIGN_KEYS[column]]
            unknown_id = "???" if dtype == "string" else 5000 + rng.randrange(3)
            return rng.choices([ids[0], unknown_id, rng.choice(ids)], [7, 1, 12])[0]
        if column == "discount":
            return rng.choice([0.0, 0.0, 0.125, 0.25, 1.0, 5.0, -0.5])
        if dtype == "string":
            return rng.choice(
                [_DEFAULT_NAMES.get(column, "plain"), rng.choice(EDGE_CASE_NAMES)]
            )
        return {
            "date": make_date,
            "timestamp_ntz": lambda: datetime.datetime(1999, 1, 1),
            "int": lambda: rng.randrange(-3, 40),
            "bigint": lambda: 0,
            "double": lambda: rng.randrange(-40, 8000) / 4,
        }[dtype]()

    def make_row(name: str, **overrides) -> dict:
        return {
            col: make_value(col, dtype) for col, dtype in SPECS[name].types.items()
        } | overrides

    def make_corrupted_copy(name: str) -> list[dict]:
        corrupted_rows = []
        for source in tables[name]:
            column = rng.choice(SPECS[name].columns)
            altered = source | {column: make_row(name)[column]}
            outcomes = [[source], [], [source] * 2, [altered], [source, altered]]
            corrupted_rows += rng.choices(outcomes, [30, 1, 1, 1, 1])[0]
        return corrupted_rows

    dimensions = [
        "categories",
        "customers",
        "employees",
        "suppliers",
        "shippers",
        "products",
    ]
    tables = {
        name: [
            make_row(name, **{SPECS[name].id_column: key})
            for key in _IDS[SPECS[name].id_column]
        ]
        for name in [*dimensions, "order_headers"]
    }
    lines = [make_row("order_details") for _ in range(600)]
    tables["order_details"] = lines + rng.sample(lines, 40) + lines[:1] * 60
    tables["warehouse_orders"] = make_corrupted_copy("order_headers")
    tables["warehouse_details"] = make_corrupted_copy("order_details")
    changes = [
        make_row("order_changes", change_id=change_id, change_type=rng.choice("IUUD"))
        for change_id in rng.sample(range(1000), 150)
    ]
    tables["order_changes"] = changes + rng.choices(changes, k=50)
    tables["report_filters"] = [
        {
            "filter_id": filter_id,
            "start_date": rng.choice([None, make_date()]),
            "end_date": rng.choice([None, make_date()]),
            **{
                name: rng.choices(
                    [ALL, default_value, rng.choice(EDGE_CASE_NAMES)], [14, 5, 1]
                )[0]
                for name, (_, default_value) in _SELECTIONS.items()
            },
        }
        for filter_id in range(60)
    ]
    for records in tables.values():
        rng.shuffle(records)
    return tables
