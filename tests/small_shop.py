"""A small Bronze dataset whose expected Gold output can be verified by hand."""

from decimal import Decimal

from tests.support import at, record
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS


def order(key: int | None, status: str, hours: float, **overrides) -> dict:
    return record(ORDERS, key, order_status=status, updated_at=at(hours), **overrides)


def item(
    key: int,
    order_id: int,
    product_id: int,
    quantity: int,
    total_price: str,
    hours: float,
) -> dict:
    values = {"order_id": order_id, "product_id": product_id, "quantity": quantity}
    return record(
        ORDER_ITEMS, key, total_price=total_price, updated_at=at(hours), **values
    )


def make_product(key: int, name: str, hours: float) -> dict:
    return record(PRODUCTS, key, name=name, updated_at=at(hours))


HISTORY = {
    ORDERS: [
        order(1, "PENDING", 1),
        order(1, "DELIVERED", 3),
        order(2, "DELIVERED", 1),
        order(2, "RETURNED", 4),
        order(3, "DELIVERED", 2),
        order(3, "DELIVERED", 2),
        order(4, "CANCELLED", 4),
    ],
    ORDER_ITEMS: [
        item(1, 1, 10, 2, "20.00", 1),
        item(2, 1, 11, 1, "5.50", 1),
        item(3, 2, 10, 4, "40.00", 1),
        item(4, 3, 10, 1, "10.00", 2),
        item(4, 3, 10, 3, "30.00", 3),
        item(5, 4, 12, 1, "7.00", 4),
        item(6, 99, 11, 2, "11.00", 4),
        item(7, 3, 77, 1, "3.00", 4),
    ],
    PRODUCTS: [
        make_product(10, "Lamp", 1),
        make_product(10, "Desk lamp", 3),
        make_product(11, "Mug", 1),
        make_product(11, "Mug", 4),
        make_product(12, "Rug", 1),
        make_product(12, "Rug", 1),
    ],
}

GOLD_ROWS = [(10, "Desk lamp", 5, Decimal("50.00")), (11, "Mug", 1, Decimal("5.50"))]
