"""Rebuild canonical tables using only the staged payloads, for example after a mapping change."""

from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_erp_feeds
from millrace.model import INVENTORY, INVOICE, ORDER, Entity
from millrace.operators.frames import union_all
from millrace.plans.bronze.staging import StagingArea, load_bronze
from millrace.plans.silver.canonical import (
    Silver,
    can_dedup_and_sort_in_one_shuffle,
    compute_changed_records,
    estimate_change_count,
    prepare_for_write,
    silver_table,
)
from millrace.session import run_concurrently
from millrace.settings import DOCUMENT_CUTOFF
from millrace.sources.payloads import from_payload
from millrace.sources.records import REBUILDS
from millrace.sources.replay import JobCall, load_number_sql
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft
from millrace.storage.warehouse import Load, TableVersions, Warehouse

# (entity, date column, amount column, reference column) for each rebuilt table.
_REBUILD_REPORT_COLUMNS = (
    (ORDER, "order_date", "total_amount", "customer_id"),
    (INVOICE, "invoice_date", "invoice_amount", "order_number"),
    (INVENTORY, "snapshot_date", "unit_cost", "product_sku"),
)
REBUILD_ENTITIES = tuple(entity for entity, *_ in _REBUILD_REPORT_COLUMNS)


class PayloadSource(StagingArea):
    """A source that parses staged rows from their raw payloads and fails if one is missing."""

    def read(self, feed: Feed, since: TableVersions | None = None) -> DataFrame:
        missing_payload_error = F.raise_error(
            f"{feed.name} has staged rows without a payload"
        )
        parsed_row = from_payload(
            F.coalesce("raw_payload", missing_payload_error), feed.schema
        )
        return super().read(feed, since).select(F.inline(F.array(parsed_row)))


class MaterializedPayloadSource(PayloadSource):
    """A payload source that materializes full reads so that each feed is parsed only once."""

    def __init__(self, warehouse: Warehouse, scratch: Scratch):
        super().__init__(warehouse)
        self._scratch = scratch
        self._parsed: dict[str, DataFrame] = {}
        self._parsing = Lock()

    def read(self, feed: Feed, since: TableVersions | None = None) -> DataFrame:
        if since:
            return super().read(feed, since)
        with self._parsing:
            if feed.name not in self._parsed:
                self._parsed[feed.name] = self._scratch.pin(super().read(feed)).rows
            return self._parsed[feed.name]


def rebuild_silver(
    warehouse: Warehouse, load: Load, entities: Sequence[Entity] = REBUILD_ENTITIES
) -> int:
    """Overwrite canonical tables by reapplying the configured mappings to all stored payloads.

    No feeds are read, and staging tables and watermarks are unchanged. Surrogate keys are
    preserved, and the next load runs a full comparison of the facts against these tables.
    """

    def rebuild_table(entity: Entity) -> int:
        table = silver_table(warehouse, entity)
        payload_scratch = Scratch(warehouse.spark)
        source = MaterializedPayloadSource(warehouse, payload_scratch)

        def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
            changes = source.conformed(entity)
            has_surrogate_keys = entity.surrogate_key and table.exists
            estimated_rows = estimate_change_count(changes, source.size_bound(entity))
            in_order = not has_surrogate_keys and can_dedup_and_sort_in_one_shuffle(
                changes, table, estimated_rows
            )
            records = compute_changed_records(
                warehouse,
                entity,
                changes,
                load,
                scratch,
                afresh=True,
                in_order=in_order,
            )
            if has_surrogate_keys:
                existing_keys = table.read().select(*entity.key, entity.surrogate_key)
                records = records.join(existing_keys, entity.key, "left")
            draft = table.replacing(
                prepare_for_write(records, table, estimated_rows, in_order)
            )
            draft.state[REBUILDS] = table.state.get(REBUILDS, 0) + 1
            return draft

        with payload_scratch:
            return warehouse.load_table(
                table, load, prepare_draft, rejects=lambda _: source.rejects(entity)
            )

    with warehouse.step("silver_rebuild", load) as run:
        run.rows = sum(
            run_concurrently(
                warehouse.spark, (partial(rebuild_table, e) for e in entities)
            )
        )
        return run.rows


def rebuild_silver_from_payloads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage the ERP feeds and rebuild their canonical tables from the raw payloads.

    Returns each active record with its source payload and the number of the load that staged it.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    feeds = get_erp_feeds()
    for load, landing in call.loads(DOCUMENT_CUTOFF, only_new=True):
        load_bronze(call.warehouse, landing, feeds, load)
    rebuild_silver(call.warehouse, load)
    silver = Silver(call.warehouse)
    records = union_all(
        silver.live(entity).selectExpr(
            "feed",
            f"{entity.number_column} AS record_key",
            "change_id",
            "last_modified AS change_time",
            f"{date_column} AS record_date",
            f"{amount_column} AS amount",
            f"{reference_column} AS reference_id",
        )
        for entity, date_column, amount_column, reference_column in _REBUILD_REPORT_COLUMNS
    )
    lineage_columns = ["change_id", "load_id", "raw_payload"]
    staged = union_all(
        silver.read(f).select(F.lit(f.name).alias("feed"), *lineage_columns)
        for f in feeds
    )
    return records.join(staged, ["feed", "change_id"]).selectExpr(
        *records.columns[:3],
        f"{load_number_sql()} AS load_no",
        "raw_payload",
        *records.columns[3:],
    )
