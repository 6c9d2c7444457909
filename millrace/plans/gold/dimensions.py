"""Dimension tables: four SCD Type 2 dimensions, a Type 1 currency dimension and the calendar."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import settings
from millrace.functions import dates
from millrace.functions.money import coalesce_zero
from millrace.functions.text import coalesce_unknown
from millrace.model import (
    CUSTOMER,
    LOCATION,
    ORDER,
    PRODUCT,
    PURCHASE_LINE,
    VENDOR,
    Entity,
)
from millrace.operators.frames import constant_rows, union_all
from millrace.operators.keys import with_dense_keys
from millrace.operators.narrowing import KeySet
from millrace.operators.versions import open_versions, compute_scd2_updates
from millrace.plans.silver.orders import rate_quote
from millrace.settings import (
    BASE_CURRENCY,
    BASE_CURRENCY_NAME,
    CALENDAR_YEARS,
    UNKNOWN,
    UNKNOWN_KEY,
)
from millrace.sources.records import RecordSource
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse

# Entities whose rows have a currency code.
PRICED_ENTITIES = (ORDER, PURCHASE_LINE)

# Approximate sizes of a key hash and of a member (excluding its ID) in a broadcast hash table.
_HASH_BYTES, _MEMBER_BYTES = 16, 64

_RATE_QUOTE_SCHEMA = (
    "struct<ordered_at: timestamp_ntz, change_id: bigint, exchange_rate: decimal(18,8)>"
)


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension: any change in ``tracked`` creates a version with a new surrogate key.

    Attributes:
        id_column: the fact column that holds a member's natural key.
    """

    entity: Entity
    id_column: str
    name_column: str
    attributes: list[str]
    tracked: list[str]

    @property
    def key(self) -> str:
        return f"{self.entity.name}_key"

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            f"gold_dim_{self.entity.name}", [self.key], surrogate_key=self.key
        )

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the current version of each member, excluding the unknown member."""
        return versions_df.filter(f"is_current AND {self.key} <> {UNKNOWN_KEY}")

    def current_keys(
        self, warehouse: Warehouse, key_filter: KeySet | None = None
    ) -> DataFrame:
        """Return the lookup from natural key to current surrogate key for new fact rows.

        The lookup is broadcast if its estimated size fits the session's broadcast limit for key
        hashes, which avoids one shuffle of the fact rows per dimension.
        """
        table = self.table(warehouse)
        members_df = self.current(table.read(only=key_filter))
        keys_df = members_df.selectExpr(f"natural_key AS {self.id_column}", self.key)
        estimated_bytes = table.stored_rows * _MEMBER_BYTES + table.state.get(
            "id_bytes", inf
        )
        max_bytes = _HASH_BYTES * settings.get_tuning_value(
            warehouse.spark, settings.BROADCAST_KEYS
        )
        return F.broadcast(keys_df) if estimated_bytes <= max_bytes else keys_df

    def keys_for(
        self, warehouse: Warehouse, fact_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return ``current_keys`` for at least the members referenced by ``fact_df``."""
        table = self.table(warehouse)
        keys_df = fact_df.selectExpr(f"{self.id_column} AS natural_key")
        key_filter = (
            table.keys_of(keys_df, ["natural_key"], scratch) if table.is_large else None
        )
        return self.current_keys(warehouse, key_filter)


DIM_PRODUCT = Dimension(
    PRODUCT,
    id_column="product_sku",
    name_column="product_name",
    attributes=[
        "category",
        "subcategory",
        "unit_of_measure",
        "standard_cost",
        "supplier_id",
    ],
    tracked=["product_name", "standard_cost", "category"],
)
DIM_CUSTOMER = Dimension(
    CUSTOMER,
    id_column="customer_id",
    name_column="party_name",
    attributes=["region", "segment", "address", "city", "postal_code"],
    tracked=["address", "city", "postal_code", "region"],
)
DIM_VENDOR = Dimension(
    VENDOR,
    id_column="vendor_id",
    name_column="party_name",
    attributes=["category", "payment_terms"],
    tracked=["party_name", "payment_terms"],
)
DIM_LOCATION = Dimension(
    LOCATION,
    id_column="warehouse_code",
    name_column="party_name",
    attributes=["region", "country"],
    tracked=["party_name", "region", "country"],
)
DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_VENDOR, DIM_LOCATION)


def _build_unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the row that facts reference when their natural key is null or unmatched."""
    columns = {
        "natural_key": F.lit(UNKNOWN),
        dimension.key: F.lit(UNKNOWN_KEY),
        dimension.name_column: F.lit(UNKNOWN),
    }
    return open_versions(constant_rows(spark, columns), F.lit(0), dates.MIN_TIMESTAMP)


def merge_dimension(
    warehouse: Warehouse, source: RecordSource, dimension: Dimension, load: Load
) -> int:
    """Insert an SCD2 version for each new or changed member and expire its previous version.

    Members deleted in the source stay current because facts still reference them. The initial
    load also adds the unknown member. Returns the number of rows inserted or expired.
    """
    table = dimension.table(warehouse)
    key_column = dimension.key
    name_column = dimension.name_column
    value_columns = [name_column, *dimension.attributes]
    validity_columns = ["valid_from", "valid_to", "is_current"]

    def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
        if load.at.isoformat() < table.state.get("loaded_at", ""):
            raise ValueError(f"{table.name} already holds a load later than {load.at}")
        active_df = source.live(dimension.entity, since).select(
            "natural_key", *value_columns
        )
        members_df = active_df.withColumns(
            {
                name_column: coalesce_unknown(name_column),
                key_column: F.lit(None).cast("bigint"),
            }
        )
        if table.exists:
            current_df = dimension.current(
                table.read_near(members_df, ["natural_key"], scratch)
            )
            updates_df = compute_scd2_updates(
                current_df, members_df, ["natural_key"], dimension.tracked, load.at
            )
        else:
            initial_df = open_versions(members_df, F.lit(1), load.at)
            updates_df = union_all(
                [initial_df, _build_unknown_member(warehouse.spark, dimension)]
            )
        updates_df = updates_df.select(
            "natural_key",
            "version_number",
            key_column,
            *value_columns,
            *validity_columns,
        )
        keyed_df = with_dense_keys(
            updates_df, key_column, ["natural_key"], table.last_key, scratch
        )
        draft = table.upserting(
            keyed_df, id_bytes=coalesce_zero(F.sum(F.octet_length("natural_key")))
        )
        if not table.exists or "id_bytes" in table.state:
            draft.state["id_bytes"] = (
                table.state.get("id_bytes", 0) + draft.metrics["id_bytes"]
            )
        return draft

    return warehouse.load_table(
        table, load, prepare_draft, source.position(dimension.entity)
    )


def currency_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "gold_dim_currency", ["currency_code"], surrogate_key="currency_key"
    )


def merge_currencies(
    warehouse: Warehouse,
    source: RecordSource,
    load: Load,
    entities: Sequence[Entity] = PRICED_ENTITIES,
    as_of: datetime | None = None,
) -> int:
    """Upsert each currency referenced by the entities, with the latest rate quoted on an order.

    This is SCD Type 1: a newer quote overwrites the rate. The latest quote is stored with the
    row so that a late-arriving older quote cannot replace it. Quotes dated at or after ``as_of``
    (default: the load time) are held in a separate table and take effect in the first load after
    their date, even if it has no new data. The dimension is small enough to overwrite in full.
    """
    table = currency_table(warehouse)
    pending_table = warehouse.table("gold_future_quotes")
    currency_code = F.col("currency_code")
    as_of = as_of or load.at
    is_base = currency_code == BASE_CURRENCY
    is_effective = F.col("quote.ordered_at") < dates.timestamp_ntz_lit(as_of)
    rate = F.when(is_base, 1).otherwise(F.col("quote.exchange_rate"))
    quoted_at = F.when(is_base, dates.timestamp_ntz_lit(as_of)).otherwise(
        F.col("quote.ordered_at")
    )

    def read_currencies(entity: Entity, since: TableVersions) -> DataFrame:
        quote_columns = (
            [rate_quote(dates.MAX_TIMESTAMP).alias("quote")] if entity is ORDER else []
        )
        return (
            source.changes(entity, since)
            .filter(~is_base)
            .select(currency_code, *quote_columns)
        )

    def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
        base_row = {
            "currency_code": F.lit(BASE_CURRENCY),
            "currency_key": F.lit(None).cast("bigint"),
            "quote": F.lit(None).cast(_RATE_QUOTE_SCHEMA),
        }
        currency_dfs = [
            constant_rows(warehouse.spark, base_row),
            *(read_currencies(e, since) for e in entities),
        ]
        if ORDER in entities:
            _append_pending_quotes(
                read_currencies(ORDER, since).filter(~is_effective), pending_table
            )
        currency_dfs += [pending_table.read()] if pending_table.exists else []
        currency_dfs += [table.read().select(*base_row)] if table.exists else []
        latest_quote = F.max(F.when(is_effective, F.col("quote"))).alias("quote")
        by_currency = union_all(currency_dfs).groupBy(currency_code)
        merged_df = by_currency.agg(
            F.max("currency_key").alias("currency_key"), latest_quote
        )
        if (
            table.exists
            and not input_versions
            and merged_df.subtract(currency_dfs[-1]).isEmpty()
        ):
            return table.appending(table.read().limit(0))
        rates_df = merged_df.withColumns(
            {
                "currency_name": F.when(is_base, BASE_CURRENCY_NAME).otherwise(
                    currency_code
                ),
                "exchange_rate": rate.cast("decimal(18,8)"),
                "rate_date": F.to_date(quoted_at),
            }
        )
        keyed_df = with_dense_keys(
            rates_df, "currency_key", table.key, table.last_key, scratch
        )
        return table.replacing(keyed_df)

    if input_versions := source.position(*entities):
        input_versions[pending_table.name] = (
            pending_table.read().filter(is_effective).count()
            if pending_table.exists
            else 0
        )
    return warehouse.load_table(table, load, prepare_draft, input_versions)


def _append_pending_quotes(quotes_df: DataFrame, pending_table: Table) -> None:
    new_quotes_df = (
        quotes_df.subtract(pending_table.read())
        if pending_table.exists
        else quotes_df.distinct()
    )
    if (draft := pending_table.appending(new_quotes_df)).part.rows:
        pending_table.publish_addition(draft)


def build_calendar(
    spark: SparkSession, years: tuple[int, int] = CALENDAR_YEARS
) -> DataFrame:
    """Build one row per day in the inclusive year range, with calendar and fiscal periods."""
    date_range = F.sequence(F.lit(date(years[0], 1, 1)), F.lit(date(years[1], 12, 31)))
    day = F.col("full_date")
    return constant_rows(spark, {"full_date": F.explode(date_range)}).withColumns(
        {
            "date_key": dates.date_key(day),
            "day_of_week": F.dayofweek(day),
            "day_name": F.date_format(day, "EEEE"),
            "month": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "quarter": F.quarter(day),
            "year": F.year(day),
            "week_of_year": dates.sunday_week_of_year(day),
            "fiscal_year": dates.fiscal_year(day),
            "fiscal_quarter": dates.fiscal_quarter(day),
        }
    )


def calendar_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold_dim_date")


def load_calendar(
    warehouse: Warehouse, load: Load, years: tuple[int, int] | None = None
) -> int:
    """Write the date dimension, unless it already covers exactly these years.

    ``years`` defaults to the existing table's range, or to ``CALENDAR_YEARS`` for a new table.
    """
    table = calendar_table(warehouse)
    years = years or tuple(table.state.get("inputs", {}).values()) or CALENDAR_YEARS
    year_range = {"first_year": years[0], "last_year": years[1]}
    return warehouse.load_table(
        table,
        load,
        lambda *_: table.replacing(build_calendar(warehouse.spark, years)),
        year_range,
    )
