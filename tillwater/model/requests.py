"""Write request types sent by the shop application, and their input fields."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillwater.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SHIPPING,
)
from tillwater.model.spec import Field, Table

# IDs have dedicated columns. All other inputs are passed as strings in ``params``.
ID_INPUTS = ("order_id", "customer_id", "product_id", "category_id", "supplier_id")

_PARAM = StructType(
    [StructField("col", StringType()), StructField("val", StringType())]
)
REQUEST_SCHEMA = StructType(
    [
        StructField("write_id", LongType()),
        StructField("txn_id", LongType()),
        StructField("issued_at", TimestampType()),
        StructField("table_name", StringType()),
        StructField("verb", StringType()),
        *(StructField(name, LongType()) for name in ID_INPUTS),
        StructField("params", ArrayType(_PARAM)),
    ]
)


@dataclass(frozen=True)
class RequestKind:
    """A write operation on a table, with the input fields it accepts."""

    table: Table
    verb: str
    inputs: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.inputs]

    @property
    def text_inputs(self) -> list[Field]:
        return [field for field in self.inputs if field.name not in ID_INPUTS]


def _request_kind(
    table: Table, verb: str, columns: str, *extra_fields: Field
) -> RequestKind:
    """Build a request kind from the table's column definitions, dropping defaults for updates."""
    inputs = [table[column] for column in columns.split()]
    if verb == "UPDATE":
        inputs = [replace(field, default=None) for field in inputs]
    return RequestKind(table, verb, (*inputs, *extra_fields))


NEW_CUSTOMER = _request_kind(
    CUSTOMERS,
    "INSERT",
    "first_name last_name email phone city state country postal_code",
)
NEW_PRODUCT = _request_kind(
    PRODUCTS,
    "INSERT",
    "category_id supplier_id sku name description price cost_price is_active",
)
NEW_REVIEW = _request_kind(
    REVIEWS, "INSERT", "product_id customer_id rating review_text"
)
NEW_ORDER = _request_kind(
    ORDERS, "INSERT", "customer_id order_status discount_amount shipping_address"
)
NEW_ITEM = _request_kind(ORDER_ITEMS, "INSERT", "product_id quantity unit_price")
NEW_PAYMENT = _request_kind(
    PAYMENTS, "INSERT", "payment_method payment_status transaction_reference"
)
NEW_SHIPMENT = _request_kind(
    SHIPPING,
    "INSERT",
    "carrier tracking_number shipping_status shipped_at",
    Field("transit_days", IntegerType()),
)
STOCK_UPDATE = _request_kind(
    INVENTORY, "UPSERT", "product_id quantity reserved_quantity reorder_level"
)
STATUS_UPDATE = _request_kind(ORDERS, "UPDATE", "order_id order_status")
DELETES = {
    table: _request_kind(table, "DELETE", table.key)
    for table in (ORDERS, PRODUCTS, CUSTOMERS, CATEGORIES)
}

# A checkout consists of requests of these kinds within a single transaction.
CHECKOUT_KINDS = (NEW_ORDER, NEW_ITEM, NEW_PAYMENT, NEW_SHIPMENT)
ROW_KINDS = (NEW_CUSTOMER, NEW_PRODUCT, NEW_REVIEW, STOCK_UPDATE, *CHECKOUT_KINDS)
KINDS = (*ROW_KINDS, STATUS_UPDATE, *DELETES.values())
