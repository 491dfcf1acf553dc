"""The sales data model: table joins, published views and order line filters."""
