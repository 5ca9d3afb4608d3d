"""Edge-case shop data: ties, duplicates, nulls, orphans, extreme values and boundary timestamps.

All names, emails, phone numbers and malformed values are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support import record, make_write_request
from tillwater.model import requests as kinds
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

EDGE_CASE_CUSTOMER_IDS = [*range(1, 24), 2**40]
EDGE_CASE_PRODUCT_IDS = [*range(1, 16), 2**33 + 1]
EDGE_CASE_ORDER_IDS = [*range(1, 70), 2**45, 2**45 + 2**30]
CATEGORY_PARENTS = {
    2: None,
    3: 2,
    11: 3,
    12: 11,
    13: 14,
    14: 13,
    15: 14,
    16: 16,
    17: 404,
    18: 12,
}
UNKNOWN_ID = 404

CURSOR = datetime(2025, 6, 15, tzinfo=UTC)
_DAYS = [
    (1, 31),
    (2, 1),
    (3, 9),
    (4, 1),
    (5, 1),
    (6, 1),
    (6, 2),
    (6, 15),
    (6, 22),
    (7, 1),
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    -60,
    -60.000001,
    600,
    1800,
    1800.000001,
    3600,
    9000,
]

_BAD_PRICES = ["99999999.995", "1e3", ".5", "5.", "-1"]

# Maps each input field to (valid values, invalid values).
_STRING_VALUES = {
    "first_name": (["Ana", " ", "é" * 100], [None, "é" * 101]),
    "last_name": (["Ng", ""], [None]),
    "email": ([f"p{n}@example.test" for n in range(18, 34)], [None, "e" * 151]),
    "phone": (["555 0100", None], ["1" * 31]),
    "city": (["Oslo", None, "😀" * 100], ["😀" * 101]),
    "sku": ([f"S{n}" for n in range(10, 24)], [None]),
    "name": (["Lamp"], ["n" * 256]),
    "price": (["5", " 2.345 ", "-0.004", "99999999.994"], _BAD_PRICES),
    "cost_price": (["1.005", None], ["", "1,5", "-0.005"]),
    "is_active": (["true", " false "], ["TRUE", "1", None]),
    "rating": (["1", " 05"], ["0", "6", "32768", "3.0", "+3"]),
    "review_text": (["Fine", None, ""], [""]),
    "quantity": (
        ["1", "2", " 3 ", "007"],
        ["-1", "2147483648", "2147483647", "1\n", "\t1", "٣"],
    ),
    "reserved_quantity": (["0", "-0", "9"], [None, "x"]),
    "reorder_level": (["-5", None, "20"], ["low"]),
    "order_status": (
        ["PENDING", "DELIVERED", "RETURNED"],
        ["delivered", "DELIVERED ", None],
    ),
    "discount_amount": (["0", "0", "5.06", "5.07"], ["-1", None, "free"]),
    "shipping_address": (["1 Elm Row\nOslo\r\n", ""], [None]),
    "unit_price": (["5.00", "4.995", "12", "99999999.99"], ["", None]),
    "payment_method": (["PAYPAL"], ["CASH"]),
    "payment_status": (["COMPLETED"], [None]),
    "transaction_reference": ([None, *(f"T{n}" for n in range(35, 70))], ["t" * 101]),
    "carrier": ([" Post "], [None]),
    "tracking_number": ([None, *(f"K{n}" for n in range(35, 70))], ["k" * 101]),
    "shipping_status": (["PREPARING"], ["LOST"]),
    "shipped_at": (
        ["2025-03-08 23:30:00", " 2024-02-29 00:00:00", "9999-12-30 23:59:59", None],
        [
            "2025-02-29 00:00:00",
            "2025-03-08",
            "2025-03-08 24:00:00",
            "0000-01-01 00:00:00",
        ],
    ),
    "transit_days": (["1", "2", "-3", "2147483647", "-2147483648", None], ["2-3"]),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the tables for an export, using low-cardinality values so collisions are common."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return datetime(2025, *pick(_DAYS), tzinfo=UTC) + timedelta(
            seconds=pick(_OFFSET_SECONDS)
        )

    def random_amount() -> str:
        return pick(["0.00", "10.00", "10.00", "20.00", "0.06", "-7.50", "99999999.99"])

    def random_record(table, key, choices):
        values = {
            name: spec() if callable(spec) else pick(spec)
            for name, spec in choices.items()
        }
        return record(table, key, **{"updated_at": random_timestamp()} | values)

    def generate_bronze_rows(table, ids, **choices):
        """Generate a few versions per id that differ in a few columns, with some duplicate rows."""
        rows = []
        for key in ids:
            row = random_record(table, key, choices)
            for landed_at in sorted(
                {random_timestamp() for _ in range(rng.randint(1, 4))}
            ):
                updates = random_record(table, key, choices)
                changed = [name for name in choices if rng.random() < 0.2]
                changed += ["updated_at"] * (rng.random() < 0.7)
                row = (
                    row
                    | {name: updates[name] for name in changed}
                    | {"landed_at": landed_at}
                )
                rows += [row] * pick([1, 1, 1, 2])
        rng.shuffle(rows)
        return rows

    def generate_source_rows(table, ids, **choices):
        return [random_record(table, key, choices) for key in ids]

    def nullable_timestamp(non_null_rate: float):
        return lambda: random_timestamp() if rng.random() < non_null_rate else None

    # Child rows never reference the last ids of each table, so those ids can be deleted.
    buyer_ids = EDGE_CASE_CUSTOMER_IDS[:16]
    sold_product_ids = EDGE_CASE_PRODUCT_IDS[:6]
    paid_order_ids = EDGE_CASE_ORDER_IDS[:45]
    order_choices = {
        "customer_id": [*buyer_ids, 1, 1, 1, 2**40, UNKNOWN_ID],
        "order_status": ["DELIVERED"] * 6
        + ["RETURNED", "CANCELLED", "PENDING", "DELIVERED "],
        "total_amount": random_amount,
        "discount_amount": ["0.00", "5.00"],
        "tax_amount": ["0.00", "0.80", "0.40"],
        "shipping_address": ['1 "Elm" Row\nOslo ', "", "Straße 5"],
        "created_at": random_timestamp,
    }
    orders = generate_bronze_rows(ORDERS, EDGE_CASE_ORDER_IDS[2:], **order_choices)
    latest_orders = {
        row["order_id"]: row
        for row in sorted(orders, key=lambda row: row["updated_at"])
    }
    shipments = generate_source_rows(
        SHIPPING,
        range(1, 41),
        carrier=["Post", " POST ", "Vélo", "VÉLO", ""],
        tracking_number=[None, *(f"K{n}" for n in range(40))],
        shipping_status=["DELIVERED", "FAILED", "failed", "Lost"],
        estimated_delivery=nullable_timestamp(0.8),
        shipped_at=nullable_timestamp(0.8),
        delivered_at=nullable_timestamp(0.8),
    )
    inventory = generate_source_rows(
        INVENTORY,
        range(1, 11),
        quantity=[0, 5, -(2**31), 2**31 - 1],
        reserved_quantity=[0, 7, 2**31 - 1],
        reorder_level=[None, 5, 10],
    )
    return {
        "bronze_customers": generate_bronze_rows(
            CUSTOMERS,
            EDGE_CASE_CUSTOMER_IDS,
            email=[" P1@Example.test ", " ", "É@x.test", "é@x.test"]
            + [f"p{n}@example.test" for n in range(24)],
            phone=[
                None,
                "",
                "000-0",
                "n/a",
                "(555) 0100",
                "5550100",
                "555 0101",
                "555-0102",
            ],
            city=[None, "Oslo", "oslo", ""],
            country=[None, "", " ", "Île", " ÎLE ", "Unknown"],
            deleted_at=nullable_timestamp(0.25),
        ),
        "bronze_products": generate_bronze_rows(
            PRODUCTS,
            EDGE_CASE_PRODUCT_IDS,
            sku=[f"S{n}" for n in range(18)],
            name=["Lamp", "Lamp", "Mug 😀"],
            category_id=[2, 12, 12, 15, UNKNOWN_ID],
            supplier_id=[None, 1, 2],
            price=random_amount,
            cost_price=[None, "3.00", "-1.00"],
            is_active=[True, True, False],
            deleted_at=nullable_timestamp(0.2),
        ),
        "bronze_orders": orders,
        "bronze_order_items": generate_bronze_rows(
            ORDER_ITEMS,
            [*range(1, 330), 2**50],
            order_id=[*EDGE_CASE_ORDER_IDS[5:], UNKNOWN_ID],
            product_id=[
                *sold_product_ids * 20,
                *EDGE_CASE_PRODUCT_IDS[6:10],
                UNKNOWN_ID,
            ],
            quantity=[1, 1, 2, 0, -1, 2**31 - 1],
            unit_price=random_amount,
            total_price=random_amount,
            created_at=random_timestamp,
        ),
        "src_orders": [
            latest_orders.get(row["order_id"], row) if rng.random() < 0.6 else row
            for row in generate_source_rows(
                ORDERS,
                EDGE_CASE_ORDER_IDS[:3] + EDGE_CASE_ORDER_IDS[6:],
                **order_choices,
            )
        ],
        "src_payments": generate_source_rows(
            PAYMENTS,
            range(1, 150),
            order_id=[*paid_order_ids, UNKNOWN_ID],
            payment_method=["PAYPAL", "GIFT_CARD", "cash", "Cash"],
            payment_status=["COMPLETED", "COMPLETED", "FAILED", "completed"],
            transaction_reference=[None, *(f"T{n}" for n in range(40))],
            amount=random_amount,
            payment_date=random_timestamp,
        ),
        "src_shipping": [
            row | {"order_id": key} for row, key in zip(shipments, paid_order_ids)
        ],
        "src_inventory": [
            row | {"product_id": key}
            for row, key in zip(inventory, EDGE_CASE_PRODUCT_IDS[3:])
        ],
        "src_reviews": generate_source_rows(
            REVIEWS,
            range(1, 70),
            product_id=[*sold_product_ids, UNKNOWN_ID],
            customer_id=[*buyer_ids[:5], UNKNOWN_ID],
            rating=[0, 1, 1, 2, 4, 5, 5, 10],
            review_text=[
                None,
                "",
                "  ",
                "\t",
                "Broke, awful!",
                "GREAT",
                "届きました 😀",
                "...",
            ],
            created_at=random_timestamp,
        ),
        "src_categories": [
            record(CATEGORIES, key, name=pick("ABCDEFGH"), parent_id=parent)
            for key, parent in CATEGORY_PARENTS.items()
        ],
        "etl_watermarks": [
            {
                "table_name": name,
                "watermark_value": watermark,
                "last_run": random_timestamp(),
            }
            for name, watermark in {
                "orders": CURSOR,
                "Orders": random_timestamp(),
                "payments": random_timestamp(),
                "products": CURSOR + timedelta(days=400),
                "inventory": CURSOR + timedelta(days=400),
            }.items()
        ],
        "write_requests": _generate_write_requests(rng),
    }


def _generate_write_requests(rng: random.Random) -> list[dict]:
    """Generate interleaved transactions: checkouts, single statements and mixed request kinds."""
    ids = {
        "order_id": [*EDGE_CASE_ORDER_IDS[35:], UNKNOWN_ID, None],
        "customer_id": [*EDGE_CASE_CUSTOMER_IDS, UNKNOWN_ID, None],
        "product_id": [*EDGE_CASE_PRODUCT_IDS, UNKNOWN_ID],
        "category_id": [*CATEGORY_PARENTS, UNKNOWN_ID],
        "supplier_id": [None, 1, UNKNOWN_ID],
    }
    standalone_kinds = [
        kind for kind in kinds.KINDS if kind not in kinds.CHECKOUT_KINDS
    ]
    planned = []
    for txn_id in range(260):
        if rng.random() < 0.3:
            txn_kinds = [kind for kind in kinds.CHECKOUT_KINDS if rng.random() < 0.93]
            txn_kinds += rng.choices(kinds.KINDS, k=rng.choice([0, 0, 1]))
        else:
            txn_kinds = rng.choices(standalone_kinds, k=rng.choice([1, 1, 2, 3]))
        minutes = txn_id + rng.randint(0, 40)
        issued_at = datetime(2025, 7, 2, tzinfo=UTC) + timedelta(minutes=minutes)
        planned += [
            (txn_id + rng.uniform(0, 6), txn_id, issued_at, kind) for kind in txn_kinds
        ]

    requests = []
    for write_id, (_, txn_id, issued_at, kind) in enumerate(
        sorted(planned, key=lambda p: p[0]), 7
    ):
        inputs = {name: rng.choice(choices) for name, choices in ids.items()}
        for field in kind.text_inputs:
            valid, invalid = _STRING_VALUES.get(field.name, ([None], [None]))
            is_optional = field.default is not None or not field.required
            if rng.random() > (0.25 if is_optional else 0.01):
                inputs[field.name] = rng.choice(
                    invalid if rng.random() < 0.05 else valid
                )
        request = make_write_request(
            3 * write_id, kind, txn_id, issued_at=issued_at, **inputs
        )
        extra_column = rng.choice(list(_STRING_VALUES))
        extra_param = {
            "col": extra_column,
            "val": rng.choice(_STRING_VALUES[extra_column][1]),
        }
        if write_id % 3 == 0:
            request["params"].append(extra_param)
        request |= rng.choice(
            [{}] * 60 + [{"params": None}, {"verb": "insert"}, {"table_name": "x"}]
        )
        requests += [request] * rng.choice([1, 1, 1, 2])
    rng.shuffle(requests)
    return requests
