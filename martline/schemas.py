"""Declared table specs of the normalized model and the star schema.

A spec lists each column's Spark type, whether it may be null, the value that a
row without the column gets and, for text, its declared width in characters. The
quality checks and the loads read the specs, so a table's keys, NOT NULL columns,
widths and defaults are stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    nullable: bool = False
    width: int | None = None
    default: str | int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


CUSTOMERS = TableSpec("customers", (
    Col("customer_id", S, width=20), Col("customer_name", S, width=100), Col("segment", S, width=20),
), key=("customer_id",))

LOCATIONS = TableSpec("locations", (
    Col("location_id", L), Col("city", S, width=100), Col("state", S, width=100),
    Col("country", S, width=100), Col("postal_code", S, nullable=True, width=20),
    Col("region", S, width=50), Col("market", S, width=20),
), key=("location_id",))

SHIPPERS = TableSpec("shippers", (Col("shipper_id", L), Col("ship_mode", S, width=30)),
                     key=("shipper_id",))

SUPPLIERS = TableSpec("suppliers", (Col("supplier_id", L), Col("supplier_name", S, width=150)),
                      key=("supplier_id",))

CATEGORIES = TableSpec("categories", (
    Col("category_id", L), Col("category_name", S, width=50), Col("sub_category", S, width=50),
), key=("category_id",))

PRODUCTS = TableSpec("products", (
    Col("product_id", S, width=20), Col("product_name", S, width=200), Col("category_id", L),
    Col("supplier_id", L, nullable=True),
), key=("product_id",), foreign_keys=(
    ForeignKey("category_id", "categories", "category_id"),
    ForeignKey("supplier_id", "suppliers", "supplier_id"),
))

ORDERS = TableSpec("orders", (
    Col("order_id", S, width=25), Col("customer_id", S, width=20), Col("location_id", L),
    Col("shipper_id", L), Col("order_date", D), Col("ship_date", D),
    Col("order_priority", S, width=15),
), key=("order_id",), foreign_keys=(
    ForeignKey("customer_id", "customers", "customer_id"),
    ForeignKey("location_id", "locations", "location_id"),
    ForeignKey("shipper_id", "shippers", "shipper_id"),
))

ORDER_LINES = TableSpec("order_lines", (
    Col("line_id", L), Col("order_id", S, width=25), Col("product_id", S, width=20),
    Col("sales", _dec(12, 2)), Col("quantity", I), Col("discount", _dec(5, 2), default=0),
    Col("profit", _dec(12, 2)), Col("shipping_cost", _dec(10, 2), default=0),
), key=("line_id",), foreign_keys=(
    ForeignKey("order_id", "orders", "order_id"),
    ForeignKey("product_id", "products", "product_id"),
))

# Parents before children: the order the normalized load writes in.
NORMALIZED = (CUSTOMERS, LOCATIONS, SHIPPERS, SUPPLIERS, CATEGORIES, PRODUCTS, ORDERS, ORDER_LINES)

DIM_DATE = TableSpec("dim_date", (
    Col("date_key", I), Col("full_date", D), Col("year", I), Col("quarter", I),
    Col("quarter_name", S, width=2), Col("month", I), Col("month_name", S, width=10),
    Col("month_short", S, width=3), Col("week", I), Col("day_of_month", I),
    Col("day_of_week", I), Col("day_name", S, width=10), Col("is_weekend", I, default=0),
), key=("date_key",))

DIM_PRODUCT = TableSpec("dim_product", (
    Col("product_key", L), Col("product_id", S, width=20), Col("product_name", S, width=200),
    Col("sub_category", S, width=50), Col("category", S, width=50),
    Col("supplier_name", S, width=150, default="Unknown"),
), key=("product_key",), unique=(("product_id",),))

DIM_CUSTOMER = TableSpec("dim_customer", (
    Col("customer_key", L), Col("customer_id", S, width=20), Col("customer_name", S, width=100),
    Col("segment", S, width=20), Col("valid_from", D), Col("valid_to", D, nullable=True),
    Col("is_current", I, default=1),
), key=("customer_key",))

DIM_LOCATION = TableSpec("dim_location", (
    Col("location_key", L), Col("city", S, width=100), Col("state", S, width=100),
    Col("country", S, width=100), Col("market", S, width=20), Col("region", S, width=50),
    Col("postal_code", S, width=20, default="N/A"),
), key=("location_key",))

DIM_SHIPMODE = TableSpec("dim_shipmode", (
    Col("ship_mode_key", L), Col("ship_mode", S, width=30), Col("order_priority", S, width=15),
), key=("ship_mode_key",), unique=(("ship_mode", "order_priority"),))

FACT_SALES = TableSpec("fact_sales", (
    Col("sales_key", L), Col("order_id", S, width=25), Col("product_key", L),
    Col("customer_key", L), Col("location_key", L), Col("ship_mode_key", L),
    Col("order_date_key", I), Col("ship_date_key", I), Col("sales", _dec(12, 2)),
    Col("quantity", I), Col("discount", _dec(6, 4), default=0), Col("profit", _dec(12, 2)),
    Col("shipping_cost", _dec(10, 2), default=0), Col("delivery_days", I, default=0),
), key=("sales_key",), foreign_keys=(
    ForeignKey("product_key", "dim_product", "product_key"),
    ForeignKey("customer_key", "dim_customer", "customer_key"),
    ForeignKey("location_key", "dim_location", "location_key"),
    ForeignKey("ship_mode_key", "dim_shipmode", "ship_mode_key"),
    ForeignKey("order_date_key", "dim_date", "date_key"),
    ForeignKey("ship_date_key", "dim_date", "date_key"),
))

STAR = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER, DIM_LOCATION, DIM_SHIPMODE, FACT_SALES)

SPECS = {spec.name: spec for spec in NORMALIZED + STAR}
