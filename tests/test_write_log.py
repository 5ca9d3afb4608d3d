"""Test that applying a write log in bulk matches executing its statements serially."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import record, make_write_request, rows, measure_job, write_export
from tillwater.model import requests as kinds
from tillwater.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillwater.sources.export import Export
from tillwater.writes import replay
from tillwater.writes.checkout import estimated_delivery
from tillwater.writes.log import OUTCOMES, apply_log
from tillwater.writes.queries import apply_write_log
from tillwater.writes.statements import parse_statements

STORED_TABLES = {name: table for name, table in TABLES.items() if name != "suppliers"}
FOREIGN_KEYS = {
    "products": {"category_id": "categories"},
    "reviews": {"product_id": "products", "customer_id": "customers"},
    "inventory": {"product_id": "products"},
    "orders": {"customer_id": "customers"},
    "order_items": {"product_id": "products"},
}
UNIQUE_COLUMNS = {
    "customers": ["email"],
    "products": ["sku"],
    "payments": ["transaction_reference"],
    "shipping": ["tracking_number", "order_id"],
}
ON_DELETE_RESTRICT = {
    "orders": ["payments", "shipping"],
    "products": ["order_items", "reviews"],
    "customers": ["orders", "reviews"],
    "categories": ["products"],
}
ON_DELETE_CASCADE = {"orders": "order_items", "products": "inventory"}


class SerialReferenceModel:
    """Reference model that applies the shop's business rules one statement at a time.

    Inserted rows use their negated write id as a placeholder primary key.
    """

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        self.outcomes = {}

    def run(self, statements: list[dict]) -> None:
        transactions = defaultdict(list)
        for statement in sorted(statements, key=lambda stmt: stmt["write_id"]):
            transactions[statement["txn_id"]].append(statement)
        for transaction in sorted(
            transactions.values(), key=lambda txn: txn[-1]["write_id"]
        ):
            snapshot = dict(self.tables)
            outcomes = {
                stmt["write_id"]: self.execute(stmt, transaction)
                for stmt in transaction
            }
            if "failed" in outcomes.values():
                self.tables = snapshot
                outcomes = {
                    k: v if v == "failed" else "rolled_back"
                    for k, v in outcomes.items()
                }
            self.outcomes |= outcomes

    def has(self, name: str, column: str, value) -> bool:
        return value is not None and any(
            row[column] == value for row in self.tables[name]
        )

    def set(self, name: str, column: str, value, **changes) -> None:
        self.tables[name] = [
            r | changes if r[column] == value else r for r in self.tables[name]
        ]

    def remove(self, name: str, column: str, value) -> None:
        self.tables[name] = [row for row in self.tables[name] if row[column] != value]

    def execute(self, statement: dict, transaction: list[dict]) -> str:
        if statement["problem"]:
            return "failed"
        if statement["verb"] in ("INSERT", "UPSERT"):
            return self.insert(statement, transaction)
        name = statement["table_name"]
        issued_at = statement["issued_at"]
        key = STORED_TABLES[name].key
        target_id = statement[key]
        if not self.has(name, key, target_id):
            return "skipped"
        if statement["verb"] == "UPDATE":
            self.set(
                name,
                key,
                target_id,
                order_status=statement["order_status"],
                updated_at=issued_at,
            )
            return "applied"
        if any(self.has(child, key, target_id) for child in ON_DELETE_RESTRICT[name]):
            return "failed"
        self.remove(name, key, target_id)
        if name in ON_DELETE_CASCADE:
            self.remove(ON_DELETE_CASCADE[name], key, target_id)
        if name == "categories":
            self.set(name, "parent_id", target_id, parent_id=None, updated_at=issued_at)
        return "applied"

    def insert(self, statement: dict, transaction: list[dict]) -> str:
        name = statement["table_name"]
        issued_at = statement["issued_at"]
        table = STORED_TABLES[name]
        row = statement | dict.fromkeys(
            ("created_at", "updated_at", "payment_date"), issued_at
        )
        if name in ("orders", "order_items", "payments", "shipping"):
            row = derive_checkout_values(row, transaction)
            if row is None:
                return "failed"
        if any(
            self.has(name, column, row[column])
            for column in UNIQUE_COLUMNS.get(name, [])
        ):
            return "skipped" if name in ("customers", "products") else "failed"
        if not all(
            self.has(parent, fk, row[fk])
            for fk, parent in FOREIGN_KEYS.get(name, {}).items()
        ):
            return "failed"
        values = {column: row.get(column) for column in table.columns[1:]}
        if name == "inventory" and self.has(name, "product_id", row["product_id"]):
            self.set(name, "product_id", row["product_id"], **values)
        else:
            self.tables[name] = [
                *self.tables[name],
                {table.key: -row["write_id"]} | values,
            ]
        return "applied"


def derive_checkout_values(row: dict, transaction: list[dict]) -> dict | None:
    """Return the checkout row with values derived from its transaction, or None if invalid."""
    orders, items, shipments = (
        [
            stmt
            for stmt in transaction
            if (stmt["table_name"], stmt["verb"]) == (name, "INSERT")
        ]
        for name in ("orders", "order_items", "shipping")
    )
    if len(orders) != 1 or not items:
        return None
    total = sum((item["quantity"] or 0) * (item["unit_price"] or 0) for item in items)
    net = Decimal(total - (orders[0]["discount_amount"] or 0))
    tax = (net * Decimal("0.08")).quantize(Decimal("0.01"), ROUND_HALF_UP)
    row = row | {"order_id": -orders[0]["write_id"], "amount": total}
    if row["table_name"] == "orders":
        if not any(stmt["problem"] for stmt in transaction) and not 0 <= tax < 10**8:
            return None
        address = row["shipping_address"].replace("\n", ", ")
        return row | {
            "total_amount": total,
            "tax_amount": tax,
            "shipping_address": address,
        }
    if row["table_name"] == "order_items":
        line_total = row["quantity"] * row["unit_price"]
        return row | {"total_price": line_total} if line_total < 10**8 else None
    return (
        None if row["write_id"] in [stmt["write_id"] for stmt in shipments[1:]] else row
    )


def run_serially(export: Export) -> SerialReferenceModel:
    parsed_df = parse_statements(export.write_requests().distinct())
    model = SerialReferenceModel(
        {n: export.stored(t).toArrow().to_pylist() for n, t in STORED_TABLES.items()}
    )
    model.run(
        parsed_df.withColumn("estimated_delivery", estimated_delivery())
        .toArrow()
        .to_pylist()
    )
    return model


@pytest.mark.parametrize(("seed", "stretch"), [(1, replay.STRETCH_ENTRIES), (2, 2)])
def test_bulk_apply_matches_serial_execution(
    spark, store, tmp_path, monkeypatch, seed, stretch
):
    monkeypatch.setattr(replay, "STRETCH_ENTRIES", stretch)
    tables = generate_edge_case_tables(seed)
    export = Export(spark, write_export(tmp_path / "export", **tables))
    existing_inventory_ids = {row["inventory_id"] for row in tables["src_inventory"]}
    model = run_serially(export)

    outcomes_df = apply_log(store, export.write_requests(), export.stored)
    assert dict(rows(outcomes_df, "write_id", "outcome")) == model.outcomes
    assert set(model.outcomes.values()) == {
        "applied",
        "skipped",
        "failed",
        "rolled_back",
    }

    generated_ids = {
        -write_id: new_id
        for write_id, new_id in rows(outcomes_df, "write_id", "new_id")
    }

    def normalize_row(row: dict) -> frozenset:
        ids = {
            name: generated_ids.get(value, value)
            for name, value in row.items()
            if name.endswith("_id")
        }
        if "inventory_id" in row and row["inventory_id"] not in existing_inventory_ids:
            ids["inventory_id"] = "new"
        return frozenset((row | ids).items())

    for name, table in STORED_TABLES.items():
        actual_rows = store.read(name).toArrow().to_pylist()
        assert Counter(map(normalize_row, actual_rows)) == Counter(
            map(normalize_row, model.tables[name])
        )
        assert len({row[table.key] for row in actual_rows} - {None}) == len(actual_rows)


def test_long_checkout_conflict_chain_resolves_with_bounded_stage_count(
    spark, store, tmp_path
):
    """Each checkout shares a payment reference with the next, so every second one succeeds."""
    log = []
    for txn in range(1000):
        payment_fields = {"payment_method": "PAYPAL", "payment_status": "COMPLETED"}
        log += [
            make_write_request(
                4 * txn, kinds.NEW_ORDER, txn, customer_id=1, shipping_address="x"
            ),
            make_write_request(
                4 * txn + 1,
                kinds.NEW_ITEM,
                txn,
                product_id=1,
                quantity="1",
                unit_price="1",
            ),
            make_write_request(
                4 * txn + 2,
                kinds.NEW_PAYMENT,
                txn,
                transaction_reference=f"{txn}",
                **payment_fields,
            ),
            make_write_request(
                4 * txn + 3,
                kinds.NEW_PAYMENT,
                txn,
                transaction_reference=f"{txn+1}",
                **payment_fields,
            ),
        ]
    tables = {
        "bronze_customers": [record(CUSTOMERS, 1)],
        "bronze_products": [record(PRODUCTS, 1)],
    }
    export = Export(
        spark, write_export(tmp_path / "export", write_requests=log, **tables)
    )

    metrics = measure_job(
        spark, lambda: apply_log(store, export.write_requests(), export.stored)
    )
    outcomes = dict(rows(store.read(OUTCOMES), "write_id", "outcome"))
    assert outcomes == run_serially(export).outcomes
    assert Counter(outcomes.values())["applied"] == 2000 and metrics.stages < 500


def test_constraint_checks_account_for_earlier_deletes(spark, tmp_path):
    def make_signup(write_id, txn_id=None):
        # The name and email are made up for the test.
        customer = {"first_name": "Ana", "last_name": "Ng", "email": "ana@example.test"}
        return make_write_request(write_id, kinds.NEW_CUSTOMER, txn_id, **customer)

    def make_delete(write_id, table, txn_id=None):
        return make_write_request(
            write_id, kinds.DELETES[table], txn_id, **{table.key: 1}
        )

    cases = [
        (make_signup(1), "skipped", "email:exists"),
        (make_delete(2, CUSTOMERS), "failed", "customer_id:in_use"),
        (make_delete(3, ORDERS, txn_id=3), "rolled_back", None),
        (
            make_write_request(4, kinds.STOCK_UPDATE, 3, product_id=404),
            "failed",
            "product_id:unknown",
        ),
        (make_delete(5, ORDERS, txn_id=5), "applied", None),
        (make_delete(6, PRODUCTS), "failed", "product_id:in_use"),
        (make_delete(7, CUSTOMERS, txn_id=5), "applied", None),
        (make_signup(8, txn_id=5), "applied", None),
        (make_signup(9), "skipped", "email:exists"),
        (make_delete(10, PRODUCTS), "applied", None),
        (make_delete(11, PRODUCTS), "skipped", "product_id:unknown"),
        (
            make_write_request(12, kinds.STOCK_UPDATE, product_id=1),
            "failed",
            "product_id:unknown",
        ),
    ]
    export_dir = write_export(
        tmp_path,
        bronze_customers=[record(CUSTOMERS, 1, email="ana@example.test")],
        bronze_products=[record(PRODUCTS, 1)],
        bronze_order_items=[record(ORDER_ITEMS, 1), record(ORDER_ITEMS, 2)],
        src_orders=[record(ORDERS, 1)],
        write_requests=[request for request, _, _ in cases],
    )
    assert rows(
        apply_write_log(spark, export_dir), "write_id", "outcome", "reason"
    ) == [(request["write_id"], outcome, reason) for request, outcome, reason in cases]


def test_empty_log_has_no_outcomes(spark, empty_export):
    assert apply_write_log(spark, empty_export).isEmpty()
