"""Dimension tables for order lines and the attributes each one provides."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from ordermill import schemas
from ordermill.schemas import TableSpec


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined on `foreign_key`. `attributes` maps aliases to source columns."""

    table: TableSpec
    foreign_key: str
    attributes: Mapping[str, str]

    def select_list(self, aliases: Collection[str]) -> list[str]:
        """Build SQL to select the primary key as `foreign_key`, plus the requested attributes."""
        attribute_exprs = (
            f"{column} AS {alias}"
            for alias, column in self.attributes.items()
            if alias in aliases
        )
        return [f"{self.table.id_column} AS {self.foreign_key}", *attribute_exprs]


CUSTOMER = Dimension(
    schemas.CUSTOMERS,
    "customer_id",
    {
        "customer_company": "company_name",
        "customer_contact": "contact_name",
        "customer_title": "contact_title",
        "customer_city": "city",
        "customer_country": "country",
    },
)
# Reports identify employees by first name only, so employees who share one are grouped together.
EMPLOYEE = Dimension(
    schemas.EMPLOYEES,
    "employee_id",
    {
        "employee_last_name": "last_name",
        "employee_name": "first_name",
        "employee_title": "title",
        "hire_date": "hire_date",
        "employee_city": "city",
    },
)
SHIPPER = Dimension(schemas.SHIPPERS, "ship_via", {"shipping_company": "company_name"})
PRODUCT = Dimension(
    schemas.PRODUCTS,
    "product_id",
    {
        "product_name": "product_name",
        "category_id": "category_id",
        "supplier_id": "supplier_id",
    },
)
CATEGORY = Dimension(
    schemas.CATEGORIES,
    "category_id",
    {"category_name": "category_name", "category_description": "description"},
)
SUPPLIER = Dimension(
    schemas.SUPPLIERS,
    "supplier_id",
    {"supplier_company": "company_name", "supplier_country": "country"},
)

# Listed in join order: a dimension must follow the one that provides its foreign key.
ORDER_DIMENSIONS = (CUSTOMER, EMPLOYEE, SHIPPER)
LINE_DIMENSIONS = (PRODUCT, CATEGORY, SUPPLIER)

# Order header columns added to each order line.
ORDER_COLUMNS = ("order_date", "shipped_date", "customer_id", "employee_id", "ship_via")

LINE_ATTRIBUTES = (
    *CUSTOMER.attributes,
    *EMPLOYEE.attributes,
    *SHIPPER.attributes,
    "product_name",
    "category_id",
    "category_name",
)

CATALOG_COLUMNS = (
    "product_id",
    "product_name",
    "supplier_id",
    "category_id",
    "unit_price",
    "units_in_stock",
    "units_on_order",
    *CATEGORY.attributes,
)
