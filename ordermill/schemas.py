"""Schema definitions for the order-entry tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """Table lookup by name, as provided by a source, a warehouse or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, as an ordered mapping of column names to Spark SQL types."""

    name: str
    types: Mapping[str, str]

    @classmethod
    def of(cls, name: str, ddl: str) -> "TableSpec":
        """Create a spec from a DDL string such as 'id bigint, name string'."""
        return cls(name, dict(column.split() for column in ddl.split(",")))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        """The first column: the primary key, or the parent order's ID for order lines."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


# The eight tables of the order-entry database, with columns in source order.
CATEGORIES = TableSpec.of(
    "categories", "category_id bigint, category_name string, description string"
)
CUSTOMERS = TableSpec.of(
    "customers",
    """customer_id string, company_name string, contact_name string, contact_title string,
    address string, city string, region string, postal_code string, country string,
    phone string, fax string""",
)
EMPLOYEES = TableSpec.of(
    "employees",
    """employee_id bigint, last_name string, first_name string, title string,
    title_of_courtesy string, birth_date date, hire_date date,
    address string, city string, region string, postal_code string, country string,
    home_phone string, extension string, notes string, reports_to bigint, photo_path string""",
)
SUPPLIERS = TableSpec.of(
    "suppliers",
    """supplier_id bigint, company_name string, contact_name string, contact_title string,
    address string, city string, region string, postal_code string, country string,
    phone string, fax string, homepage string""",
)
SHIPPERS = TableSpec.of(
    "shippers", "shipper_id bigint, company_name string, phone string"
)
PRODUCTS = TableSpec.of(
    "products",
    """product_id bigint, product_name string, supplier_id bigint, category_id bigint,
    quantity_per_unit string, unit_price double,
    units_in_stock int, units_on_order int, reorder_level int, discontinued int""",
)
ORDER_HEADERS = TableSpec.of(
    "order_headers",
    """order_id bigint, customer_id string, employee_id bigint,
    order_date date, required_date date, shipped_date date, ship_via bigint, freight double,
    ship_name string, ship_address string, ship_city string, ship_region string,
    ship_postal_code string, ship_country string""",
)
ORDER_DETAILS = TableSpec.of(
    "order_details",
    "order_id bigint, product_id bigint, unit_price double, quantity int, discount double",
)

# Tables copied by a migration, in foreign key dependency order (parents first).
SOURCE_TABLES = (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    SUPPLIERS,
    SHIPPERS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_DETAILS,
)

# Names of the warehouse copies of the two large tables when stored alongside the source.
WAREHOUSE_COPIES = {
    "order_headers": "warehouse_orders",
    "order_details": "warehouse_details",
}

# The source's change log for order headers: inserts ('I'), updates ('U') and deletes ('D').
ORDER_CHANGES = TableSpec.of(
    "order_changes",
    f"change_id bigint, changed_at timestamp_ntz, change_type string, {ORDER_HEADERS.ddl}",
)

# Saved dashboard filters.
REPORT_FILTERS = TableSpec.of(
    "report_filters",
    """filter_id bigint, category string, product string, country string, city string,
    title string, employee string, start_date date, end_date date""",
)

SPECS = {spec.name: spec for spec in (*SOURCE_TABLES, ORDER_CHANGES, REPORT_FILTERS)}
