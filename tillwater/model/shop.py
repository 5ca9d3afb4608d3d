"""Schema definitions for the ten tables in the shop database."""

from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from tillwater.model.spec import Default, Field, OnDelete, Table

# Allowed values for the status and payment method columns.
ORDER_STATUSES = (
    "PENDING",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
    "RETURNED",
)
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "BANK_TRANSFER", "GIFT_CARD")
PAYMENT_STATUSES = ("PENDING", "COMPLETED", "FAILED", "REFUNDED")
SHIPPING_STATUSES = (
    "PREPARING",
    "IN_TRANSIT",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
    "FAILED",
)

MONEY = DecimalType(10, 2)
LARGE_MONEY = DecimalType(12, 2)


def _id(name: str) -> Field:
    return Field(name, LongType(), required=True, unique=True)


def _foreign_key(name: str, parent: str, **constraints) -> Field:
    return Field(name, LongType(), parent=parent, **constraints)


def _text(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, StringType(), max_length=max_length, **constraints)


def _money(name: str, data_type: DecimalType = MONEY, **constraints) -> Field:
    return Field(name, data_type, minimum=0, **constraints)


def _time(name: str) -> Field:
    return Field(name, TimestampType())


def _timestamp(name: str) -> Field:
    return Field(name, TimestampType(), required=True, default=Default.NOW)


CATEGORIES = Table(
    "categories",
    (
        _id("category_id"),
        _text("name", 100, required=True, unique=True),
        _text("description"),
        _foreign_key("parent_id", "categories", on_delete=OnDelete.SET_NULL),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ),
)

SUPPLIERS = Table(
    "suppliers",
    (
        _id("supplier_id"),
        _text("company_name", 150, required=True),
        _text("contact_name", 100),
        _text("email", 150, unique=True),
        _text("phone", 30),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ),
)

PRODUCTS = Table(
    "products",
    (
        _id("product_id"),
        _text("sku", 50, required=True, unique=True),
        _text("name", 255, required=True),
        _text("description"),
        _foreign_key("category_id", "categories", required=True),
        _foreign_key("supplier_id", "suppliers"),
        _money("price", required=True),
        _money("cost_price"),
        Field("is_active", BooleanType(), required=True, default=True),
        _timestamp("created_at"),
        _timestamp("updated_at"),
        _time("deleted_at"),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        _id("customer_id"),
        _text("first_name", 100, required=True),
        _text("last_name", 100, required=True),
        _text("email", 150, required=True, unique=True),
        _text("phone", 30),
        _text("city", 100),
        _text("state", 100),
        _text("country", 100),
        _text("postal_code", 20),
        _timestamp("created_at"),
        _timestamp("updated_at"),
        _time("deleted_at"),
    ),
)

INVENTORY = Table(
    "inventory",
    (
        _id("inventory_id"),
        _foreign_key(
            "product_id",
            "products",
            required=True,
            unique=True,
            on_delete=OnDelete.CASCADE,
        ),
        Field("quantity", IntegerType(), required=True, default=0, minimum=0),
        Field("reserved_quantity", IntegerType(), required=True, default=0, minimum=0),
        Field("reorder_level", IntegerType(), default=10),
        _timestamp("updated_at"),
    ),
)

ORDERS = Table(
    "orders",
    (
        _id("order_id"),
        _foreign_key("customer_id", "customers", required=True),
        _text(
            "order_status", 30, required=True, default="PENDING", allowed=ORDER_STATUSES
        ),
        _money("total_amount", LARGE_MONEY, required=True),
        _money("discount_amount", required=True, default=Decimal("0.00")),
        _money("tax_amount", required=True, default=Decimal("0.00")),
        _text("shipping_address", required=True),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        _id("order_item_id"),
        _foreign_key("order_id", "orders", required=True, on_delete=OnDelete.CASCADE),
        _foreign_key("product_id", "products", required=True),
        Field("quantity", IntegerType(), required=True, minimum=1),
        _money("unit_price", required=True),
        _money("total_price", required=True),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        _id("payment_id"),
        _foreign_key("order_id", "orders", required=True),
        _text("payment_method", 50, required=True, allowed=PAYMENT_METHODS),
        _text("payment_status", 30, required=True, allowed=PAYMENT_STATUSES),
        _text("transaction_reference", 100, unique=True),
        _money("amount", LARGE_MONEY, required=True),
        _timestamp("payment_date"),
        _timestamp("updated_at"),
    ),
)

SHIPPING = Table(
    "shipping",
    (
        _id("shipping_id"),
        _foreign_key("order_id", "orders", required=True, unique=True),
        _text("carrier", 50, required=True),
        _text("tracking_number", 100, unique=True),
        _text("shipping_status", 30, required=True, allowed=SHIPPING_STATUSES),
        _time("estimated_delivery"),
        _time("shipped_at"),
        _time("delivered_at"),
        _timestamp("updated_at"),
    ),
)

REVIEWS = Table(
    "reviews",
    (
        _id("review_id"),
        _foreign_key("product_id", "products", required=True),
        _foreign_key("customer_id", "customers", required=True),
        Field("rating", ShortType(), required=True, minimum=1, maximum=5),
        _text("review_text"),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ),
)

SILVER_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
EXTRACTED_TABLES = (*SILVER_TABLES, PAYMENTS, SHIPPING, INVENTORY, REVIEWS)
TABLES = {table.name: table for table in (*EXTRACTED_TABLES, CATEGORIES, SUPPLIERS)}


def children(
    parent: Table, on_delete: OnDelete | None = None
) -> list[tuple[Table, Field]]:
    """Return (table, foreign key) pairs referencing ``parent``, filtered by ``on_delete`` if set."""
    return [
        (table, field)
        for table in TABLES.values()
        for field in table.fields
        if field.parent == parent.name and on_delete in (None, field.on_delete)
    ]
