"""The canonical entities that every ERP's feeds are mapped onto."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.conditions import quality_score
from millrace.functions.money import (
    amount,
    normalize_currency,
    coalesce_zero,
    parse_rate,
)
from millrace.functions.text import concat_key

TEXT = "string"
TIMESTAMP = "timestamp_ntz"
DECIMAL = "decimal(18,4)"


@dataclass(frozen=True)
class Entity:
    """The canonical schema of a business entity.

    Attributes:
        columns: the columns a feed supplies, excluding source_system and delivery metadata.
        derive: returns the derived columns by name, computed from ``columns``.
        tracked: for master data, the columns whose changes create a new version (SCD Type 2).
        surrogate_key: the name of a stable numeric id, if the canonical table has one.
    """

    name: str
    key: list[str]
    columns: dict[str, str]
    derive: Callable[[], dict[str, Column]] = dict
    tracked: list[str] = field(default_factory=list)
    surrogate_key: str | None = None

    @property
    def number_column(self) -> str:
        """The key column that holds the document number or master record id."""
        return next(name for name in self.key if name != "source_system")


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, TEXT)


def _decimal_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, DECIMAL)


def _derive_order_columns() -> dict[str, Column]:
    return {
        "order_date": F.to_date("ordered_at"),
        "currency_code": normalize_currency("source_currency"),
        "exchange_rate": parse_rate("source_rate"),
        "data_quality_score": quality_score("order_number", "customer_id"),
    }


def _derive_invoice_columns() -> dict[str, Column]:
    """Derive invoice columns. Balance and status are null if the ERP does not record payments."""
    invoice_amount = F.col("invoice_amount")
    tracks_payments = F.col("records_payments")
    status = F.when(F.col("paid_amount") >= invoice_amount, "Paid").otherwise(
        "Outstanding"
    )
    return {
        "invoice_date": F.to_date("invoiced_at"),
        "outstanding_amount": F.when(
            tracks_payments, amount(invoice_amount - coalesce_zero("paid_amount"))
        ),
        "payment_status": F.when(tracks_payments, status),
        "data_quality_score": quality_score("invoice_number"),
    }


def _derive_inventory_columns() -> dict[str, Column]:
    return {
        "natural_key": concat_key(["product_sku", "warehouse_code"]),
        "snapshot_date": F.to_date("last_updated"),
        "data_quality_score": quality_score("product_sku", "warehouse_code"),
    }


ORDER = Entity(
    "sales_order",
    key=["source_system", "order_number"],
    columns={
        **_string_columns(
            "order_number", "customer_id", "order_status", "warehouse_code"
        ),
        **_string_columns("source_currency", "source_rate"),
        "ordered_at": TIMESTAMP,
        "ship_date": "date",
        "total_amount": DECIMAL,
    },
    derive=_derive_order_columns,
)

INVOICE = Entity(
    "invoice",
    key=["source_system", "invoice_number"],
    columns={
        **_string_columns(
            "invoice_number", "order_number", "customer_id", "currency_code"
        ),
        **_decimal_columns("invoice_amount", "tax_amount", "paid_amount"),
        "invoiced_at": TIMESTAMP,
        "payment_date": TIMESTAMP,
        "records_payments": "boolean",
        "names_customer": "boolean",
    },
    derive=_derive_invoice_columns,
    surrogate_key="invoice_key",
)

ORDER_LINE = Entity(
    "sales_order_line",
    key=["source_system", "order_number", "line_number"],
    columns={
        **_string_columns("order_number", "product_sku"),
        "line_number": "int",
        **_decimal_columns(
            "quantity", "unit_price", "discount_amount", "tax_amount", "line_amount"
        ),
    },
)

SHIPMENT = Entity(
    "shipment",
    key=["source_system", "shipment_number", "line_number"],
    columns={
        **_string_columns(
            "shipment_number", "order_number", "product_sku", "warehouse_code"
        ),
        **_string_columns("carrier", "tracking_number"),
        "line_number": "int",
        "order_line_number": "int",
        "ship_date": "date",
        "quantity_shipped": DECIMAL,
    },
)

PURCHASE_LINE = Entity(
    "purchase_order_line",
    key=["source_system", "po_number", "line_number"],
    columns={
        **_string_columns(
            "po_number", "vendor_id", "product_sku", "source_currency", "status"
        ),
        "line_number": "int",
        "po_date": "date",
        **_decimal_columns(
            "quantity_ordered", "quantity_received", "unit_cost", "line_amount"
        ),
    },
    derive=lambda: {"currency_code": normalize_currency("source_currency")},
)

INVENTORY = Entity(
    "inventory",
    key=["inventory_id"],
    columns={
        **_string_columns("inventory_id", "product_sku", "warehouse_code"),
        **_decimal_columns(
            "quantity_on_hand", "quantity_reserved", "quantity_available", "unit_cost"
        ),
        "last_updated": TIMESTAMP,
    },
    derive=_derive_inventory_columns,
)

PRODUCT = Entity(
    "product",
    key=["natural_key"],
    columns={
        **_string_columns(
            "natural_key", "product_name", "category", "subcategory", "unit_of_measure"
        ),
        **_decimal_columns("standard_cost", "list_price"),
        "supplier_id": TEXT,
        **_decimal_columns("reorder_point", "minimum_stock"),
    },
    tracked=["standard_cost", "list_price"],
)

CUSTOMER = Entity(
    "customer",
    key=["natural_key"],
    columns={
        **_string_columns("natural_key", "party_name", "category", "region", "segment"),
        **_string_columns(
            "address", "city", "postal_code", "country", "phone", "email"
        ),
    },
    tracked=["address", "city", "postal_code", "country"],
)

VENDOR = Entity(
    "vendor",
    key=["natural_key"],
    columns=_string_columns(
        "natural_key", "party_name", "category", "payment_terms", "phone", "email"
    ),
    tracked=["party_name", "payment_terms"],
)

LOCATION = Entity(
    "location",
    key=["natural_key"],
    columns={
        **_string_columns("natural_key", "party_name", "category"),
        **_string_columns("address", "city", "postal_code", "country", "region"),
    },
    tracked=["party_name", "region", "country"],
)

TRANSACTION_ENTITIES = (ORDER, INVOICE, ORDER_LINE, SHIPMENT, PURCHASE_LINE, INVENTORY)
MASTER_ENTITIES = (PRODUCT, CUSTOMER, VENDOR, LOCATION)
ENTITIES = {entity.name: entity for entity in TRANSACTION_ENTITIES + MASTER_ENTITIES}
