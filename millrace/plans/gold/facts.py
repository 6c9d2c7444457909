"""Fact table definitions: grain, transformations and data quality checks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import not_null_sql, passes_all_checks, all_not_null
from millrace.functions.money import compute_amount
from millrace.model import (
    DECIMAL,
    INVENTORY,
    ORDER,
    ORDER_LINE,
    PURCHASE_LINE,
    SHIPMENT,
    Entity,
)
from millrace.operators.joins import lookup_join
from millrace.operators.latest import get_last_per_group
from millrace.plans.gold.dimensions import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_VENDOR,
    Dimension,
)
from millrace.settings import BASE_CURRENCY, UNKNOWN_KEY
from millrace.sources.records import RecordSource
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse

STOCK_POSITION_KEY = ["product_sku", "warehouse_code"]
READING_ORDER = ["last_updated", "change_id"]
STOCK_MEASURES = [
    "quantity_on_hand",
    "quantity_reserved",
    "quantity_available",
    "unit_cost",
]

ORDER_CHECKS = {
    "missing_date": "order_date IS NOT NULL",
    "negative_amount": "total_amount >= 0",
}
LINE_CHECKS = {
    "negative_measure": "least(quantity_ordered, unit_price, total_amount) >= 0"
}


@dataclass(frozen=True)
class Fact:
    """A fact table, partitioned by month.

    Attributes:
        key: the surrogate key column.
        date: the event date column.
        build: builds the fact rows from the active records of ``entities``, passed in that order.
        scope: columns shared by the fact and all its entities, such that a fact row depends only
            on records with matching values. Incremental loads rebuild the affected scopes.
        checks: named SQL conditions; rows that fail any of them are rejected.
        priced: whether the fact references the currency dimension.
        quantity: the quantity measure column.
    """

    name: str
    key: str
    grain: list[str]
    date: str
    entities: list[Entity]
    build: Callable[..., DataFrame]
    scope: list[str]
    checks: dict[str, str]
    dimensions: list[Dimension]
    priced: bool = True
    quantity: str = "quantity_ordered"

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table, with each month clustered by the incremental load's lookup column."""
        cluster_column = (
            self.date if self.date in self.scope else self.entities[-1].number_column
        )
        layout = {
            "partition_by": "month_key",
            "cluster_by": cluster_column,
            "surrogate_key": self.key,
        }
        return warehouse.table(f"gold_fact_{self.name}", self.grain, **layout)

    def rows(self, source: RecordSource) -> DataFrame:
        """Build the valid fact rows from the source, before surrogate keys are added."""
        fact_df = self.build(*(source.live(entity) for entity in self.entities))
        return fact_df.filter(passes_all_checks(self.checks))

    def unpriced_rows(self, source: RecordSource) -> DataFrame:
        """Return ``rows`` without the shipment pricing joins, which never add or drop rows."""
        if self.entities[0] is SHIPMENT:
            return source.live(SHIPMENT).filter(passes_all_checks(self.checks))
        return self.rows(source)


def line_measures(lines: DataFrame) -> DataFrame:
    """Select order line columns, renamed to match the sales fact schema."""
    return lines.selectExpr(
        *ORDER_LINE.key,
        "product_sku",
        "quantity AS quantity_ordered",
        "unit_price",
        "line_amount AS total_amount",
        "discount_amount",
        "tax_amount",
    )


def _build_sales_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    headers_df = orders.select(
        *ORDER.key,
        "order_date",
        "customer_id",
        "warehouse_code",
        "currency_code",
        "order_status",
    )
    return lookup_join(line_measures(lines), headers_df, ORDER.key)


def _build_order_book(orders: DataFrame, *details: str) -> DataFrame:
    columns = ["order_date", "customer_id", "total_amount", "order_status"]
    return orders.select(*ORDER.key, *columns, *details)


def _build_sales_headers(orders: DataFrame) -> DataFrame:
    """Model each order as a single line with quantity 1, for sources without order lines."""
    return _build_order_book(orders, "warehouse_code", "currency_code").withColumns(
        {
            "order_line_number": F.lit(1),
            "product_key": F.lit(UNKNOWN_KEY).cast("bigint"),
            "quantity_ordered": F.lit(1).cast(DECIMAL),
            "unit_price": F.col("total_amount"),
            "discount_amount": F.lit(0).cast(DECIMAL),
        }
    )


def _build_closing_stock(readings: DataFrame) -> DataFrame:
    """Return the latest reading per product, warehouse and day.

    Readings with a null grain column are all kept so that validation can reject them.
    """
    grain = [*STOCK_POSITION_KEY, "snapshot_date"]
    incomplete_row_id = F.when(~all_not_null(grain), F.col("inventory_id"))
    return get_last_per_group(
        readings, [*grain, incomplete_row_id], READING_ORDER
    ).select(
        *grain,
        "source_system",
        "inventory_id",
        *STOCK_MEASURES,
        compute_amount("quantity_on_hand", "unit_cost").alias("inventory_value"),
    )


def _build_procurement(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *PURCHASE_LINE.key,
        "po_date",
        "vendor_id",
        "product_sku",
        "quantity_ordered",
        "quantity_received",
        "unit_cost",
        "line_amount AS total_amount",
        "currency_code",
        "status",
    )


def with_unit_price(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the matching order line's unit price to each shipment line, or null if unmatched."""
    prices_df = lines.selectExpr(
        *ORDER.key, "line_number AS order_line_number", "unit_price"
    )
    return lookup_join(shipments, prices_df, [*ORDER.key, "order_line_number"])


def _build_shipments(
    shipments: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    priced_df = with_unit_price(
        shipments.select("source_system", *SHIPMENT.columns), lines
    )
    headers_df = orders.select(*ORDER.key, "customer_id", "currency_code")
    return lookup_join(priced_df, headers_df, ORDER.key).withColumns(
        {
            "total_amount": compute_amount("quantity_shipped", "unit_price"),
            "currency_code": F.coalesce("currency_code", F.lit(BASE_CURRENCY)),
        }
    )


SALES = Fact(
    "sales",
    key="sales_order_key",
    grain=ORDER_LINE.key,
    date="order_date",
    entities=[ORDER_LINE, ORDER],
    build=_build_sales_lines,
    scope=ORDER.key,
    checks={"no_dated_order": "order_date IS NOT NULL", **LINE_CHECKS},
    dimensions=[DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION],
)

SALES_HEADER = Fact(
    "sales_header",
    key="sales_order_key",
    grain=ORDER.key,
    date="order_date",
    entities=[ORDER],
    build=_build_sales_headers,
    scope=ORDER.key,
    checks=ORDER_CHECKS,
    dimensions=[DIM_CUSTOMER, DIM_LOCATION],
)

# A narrow order-grain sales fact, refreshed by the high-frequency schedule.
ORDER_BOOK = Fact(
    "order_book",
    key="sales_order_key",
    grain=ORDER.key,
    date="order_date",
    entities=[ORDER],
    build=_build_order_book,
    scope=ORDER.key,
    checks=ORDER_CHECKS,
    dimensions=[DIM_CUSTOMER],
    priced=False,
)

STOCK = Fact(
    "inventory",
    key="inventory_key",
    grain=[*STOCK_POSITION_KEY, "snapshot_date"],
    date="snapshot_date",
    entities=[INVENTORY],
    build=_build_closing_stock,
    scope=[*STOCK_POSITION_KEY, "snapshot_date"],
    checks={
        "missing_position": not_null_sql(STOCK_POSITION_KEY),
        "missing_date": "snapshot_date IS NOT NULL",
    },
    dimensions=[DIM_PRODUCT, DIM_LOCATION],
    priced=False,
    quantity="quantity_on_hand",
)

PROCUREMENT = Fact(
    "procurement",
    key="procurement_key",
    grain=PURCHASE_LINE.key,
    date="po_date",
    entities=[PURCHASE_LINE],
    build=_build_procurement,
    scope=PURCHASE_LINE.key,
    checks={
        "missing_date": "po_date IS NOT NULL",
        "negative_quantity": "least(quantity_ordered, quantity_received) >= 0",
    },
    dimensions=[DIM_VENDOR, DIM_PRODUCT],
)

SHIPMENTS = Fact(
    "shipment",
    key="shipment_key",
    grain=SHIPMENT.key,
    date="ship_date",
    entities=[SHIPMENT, ORDER_LINE, ORDER],
    build=_build_shipments,
    scope=ORDER.key,
    checks={
        "missing_date": "ship_date IS NOT NULL",
        "negative_quantity": "quantity_shipped >= 0",
    },
    dimensions=[DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION],
    quantity="quantity_shipped",
)

STAR_FACTS = (SALES, PROCUREMENT, SHIPMENTS, STOCK)
FACTS = {fact.name: fact for fact in (*STAR_FACTS, SALES_HEADER, ORDER_BOOK)}
