"""Merge change records into the canonical silver tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.dates import MAX_TIMESTAMP, timestamp_ntz_lit
from millrace.model import CUSTOMER, ENTITIES, ORDER, SHIPMENT, Entity
from millrace.operators.deletions import get_deleted_records
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.keys import with_unique_keys
from millrace.operators.latest import (
    CHANGE_ORDER,
    latest,
    get_latest_sorted,
    filter_newer_records,
)
from millrace.operators.narrowing import KeySet
from millrace.operators.ordered import has_skewed_key
from millrace.operators.versions import build_scd2_versions
from millrace.plans.bronze.staging import StagingArea
from millrace.session import run_concurrently
from millrace.sources.records import REBUILDS, RecordSource, with_derived_columns
from millrace.storage.scratch import MaterializedFrame, Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse

# Maps customer columns to their ship-to column names on a shipment line.
_SHIP_TO_COLUMNS = {
    "party_name": "ship_to_name",
    "address": "ship_to_address",
    "city": "ship_to_city",
    "postal_code": "ship_to_postal_code",
}
# Columns stored in the deletion log in addition to the record key.
_DELETION_COLUMNS = [
    "source_system",
    "feed",
    *CHANGE_ORDER,
    "is_deleted",
    "extracted_at",
]


def silver_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table of latest record versions. Soft deletes stop late changes reviving a row."""
    layout = {"surrogate_key": entity.surrogate_key, "cluster_by": entity.number_column}
    return warehouse.table(f"silver_{entity.name}", entity.key, **layout)


def deletions_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the log of all deletions, kept because a late change may fall between any two."""
    return warehouse.table(
        f"silver_{entity.name}_deletions", cluster_by=entity.number_column
    )


def history_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the SCD Type 2 history table of a master data entity."""
    return warehouse.table(f"silver_{entity.name}_history", entity.key)


class Silver(StagingArea):
    """Record source that reads the latest records from silver and change history from staging."""

    def latest(
        self,
        entity: Entity,
        since: TableVersions | None = None,
        only: KeySet | None = None,
    ) -> DataFrame:
        table = silver_table(self.warehouse, entity)
        return table.read((since or {}).get(table.name, 0), only)

    def position(self, *entities: Entity) -> TableVersions:
        tables = [silver_table(self.warehouse, entity) for entity in entities]
        table_versions = {table.name: table.last_change for table in tables}
        rebuild_count = sum(table.state.get(REBUILDS, 0) for table in tables)
        return super().position(*entities) | table_versions | {REBUILDS: rebuild_count}

    def rejects(
        self, entity: Entity, since: TableVersions | None = None
    ) -> list[DataFrame]:
        return []


def _as_current_version(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "valid_from": F.col("last_modified"),
            "valid_to": timestamp_ntz_lit(MAX_TIMESTAMP),
            "version_change_id": F.col("change_id"),
        }
    )


def _with_load_metadata(records: DataFrame, load: Load) -> DataFrame:
    return records.withColumns(
        {"is_current": ~F.col("is_deleted"), "load_id": F.lit(load.id)}
    )


def estimate_change_count(changes: DataFrame, upper_bound: int | None) -> int:
    """Estimate the row count for plan selection, counting only if no upper bound is known."""
    return changes.count() if upper_bound is None else upper_bound


def can_dedup_and_sort_in_one_shuffle(
    changes: DataFrame, table: Table, row_count: int
) -> bool:
    """Return whether one shuffle can both deduplicate the changes and sort them for a new table."""
    keyed_changes = changes.filter(all_not_null(table.key))
    return table.pays_to_narrow(row_count) and not has_skewed_key(
        keyed_changes, table.key, row_count
    )


def compute_changed_records(
    warehouse: Warehouse,
    entity: Entity,
    changes: DataFrame,
    load: Load,
    scratch: Scratch,
    afresh: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Return the rows to upsert into a canonical table, or all rows for a full load.

    Deletions are written to the deletion log first. This is safe to retry after a failure.

    Args:
        in_order: produce the rows for an empty table already sorted in its clustering order.
    """
    table = silver_table(warehouse, entity)
    deletion_log = deletions_table(warehouse, entity)
    key = entity.key
    deletions = changes.filter(F.col("is_deleted") & all_not_null(key))
    deletions = deletions.select(
        *dict.fromkeys([*key, *_DELETION_COLUMNS])
    ).sortWithinPartitions(key)
    deletion_log.merge_small_parts()
    draft = (deletion_log.replacing if afresh else deletion_log.appending)(deletions)
    if draft.part.rows or afresh:
        deletion_log.publish(draft)

    sort_columns = list(dict.fromkeys([table.cluster_by, *key]))
    latest_changes = (
        get_latest_sorted(changes, sort_columns) if in_order else latest(changes, key)
    )
    existing, affected_keys = None, None
    preserved_columns = [entity.surrogate_key] if entity.surrogate_key else []
    if table.exists and not afresh:
        affected_keys = table.keys_of(changes, key, scratch) if table.is_large else None
        existing = table.read(only=affected_keys)
        latest_changes = filter_newer_records(
            latest_changes, existing, key, preserved_columns
        )
    frames = [_as_current_version(latest_changes.filter("NOT is_deleted"))]
    if deletion_log.head.parts:
        logged_deletions = MaterializedFrame(
            deletion_log.read(only=affected_keys), deletion_log.stored_rows, {}
        )
        logged_deletions = (
            scratch.pin(logged_deletions.rows) if affected_keys else logged_deletions
        )
        closed_records = _compute_closed_records(
            logged_deletions, changes, existing, key, preserved_columns, scratch
        )
        frames.append(
            table.clustered(closed_records, logged_deletions.size)
            if in_order
            else closed_records
        )
    return _with_load_metadata(with_derived_columns(union_all(frames), entity), load)


def _compute_closed_records(
    logged_deletions: MaterializedFrame,
    changes: DataFrame,
    existing: DataFrame | None,
    key: list[str],
    preserved_columns: list[str],
    scratch: Scratch,
) -> DataFrame:
    """Return new or changed soft-deleted rows, treating existing versions as additional changes."""
    deletions = logged_deletions.rows
    deleted_keys = KeySet.stored(logged_deletions, key, scratch)
    versions = deleted_keys.near(changes.filter("NOT is_deleted"))
    if existing is None:
        return get_deleted_records(versions, deletions, key)
    existing = scratch.pin(deleted_keys.near(existing)).rows
    change_columns = {
        "last_modified": F.col("valid_from"),
        "change_id": F.col("version_change_id"),
    }
    existing_versions = existing.filter("version_change_id IS NOT NULL").withColumns(
        change_columns
    )
    closed_records = get_deleted_records(
        versions.unionByName(existing_versions.select(changes.columns)), deletions, key
    )
    version_state = F.struct(*CHANGE_ORDER, "version_change_id", "valid_to")
    joined = closed_records.join(
        existing.select(*key, *preserved_columns, version_state.alias("_was")),
        key,
        "left",
    )
    return joined.filter(~version_state.eqNullSafe(F.col("_was"))).drop("_was")


def prepare_for_write(
    records: DataFrame, table: Table, max_rows: int, in_order: bool = False
) -> DataFrame:
    """Cluster records for the table and assign missing surrogate keys if the table uses them."""
    sorted_records = records if in_order else table.clustered(records, max_rows)
    surrogate_key = table.surrogate_key
    return (
        with_unique_keys(sorted_records, surrogate_key, table.last_key)
        if surrogate_key
        else sorted_records
    )


def merge_records(
    warehouse: Warehouse, source: RecordSource, entity: Entity, load: Load
) -> int:
    """Upsert the source's new changes and return the number of records written.

    Deletes are soft: the record keeps its last version, valid until the first subsequent deletion.
    The result is independent of the arrival order and batching of changes. Rows with a null key
    are dead-lettered.
    """
    table = silver_table(warehouse, entity)

    def build_draft(since: TableVersions, scratch: Scratch) -> Draft:
        changes = source.conformed(entity, since)
        change_count = estimate_change_count(changes, source.size_bound(entity, since))
        in_order = not table.exists and can_dedup_and_sort_in_one_shuffle(
            changes, table, change_count
        )
        changed_records = compute_changed_records(
            warehouse, entity, changes, load, scratch, in_order=in_order
        )
        return table.upserting(
            prepare_for_write(changed_records, table, change_count, in_order)
        )

    get_rejects = partial(source.rejects, entity)
    return warehouse.load_table(
        table, load, build_draft, source.position(entity), get_rejects
    )


def merge_shipments(
    warehouse: Warehouse, source: RecordSource, known: RecordSource, load: Load
) -> int:
    """Upsert shipment lines enriched with the ordering customer's address from ``known``.

    An existing line is rewritten when a change to its order or customer updates its address, so
    shipments, orders and customers can arrive in any order.
    """
    table = silver_table(warehouse, SHIPMENT)
    address = F.struct(*_SHIP_TO_COLUMNS.values())

    def with_ship_to_address(lines: DataFrame, orders: DataFrame) -> DataFrame:
        customers = known.members(
            CUSTOMER, "customer_id", *_SHIP_TO_COLUMNS
        ).withColumnsRenamed(_SHIP_TO_COLUMNS)
        lines_with_customer = lookup_join(
            lines, orders.select(*ORDER.key, "customer_id"), ORDER.key
        )
        return lookup_join(lines_with_customer, customers, ["customer_id"]).drop(
            "customer_id"
        )

    def build_draft(since: TableVersions, scratch: Scratch) -> Draft:
        changes = source.conformed(SHIPMENT, since)
        changed_lines = compute_changed_records(
            warehouse, SHIPMENT, changes, load, scratch
        )
        max_rows = (
            estimate_change_count(changes, source.size_bound(SHIPMENT, since))
            + table.stored_rows
        )
        if not table.exists:
            return table.upserting(
                table.clustered(
                    with_ship_to_address(changed_lines, known.live(ORDER)), max_rows
                )
            )
        changed_lines = scratch.pin(changed_lines).rows
        affected_keys = (
            _get_affected_order_keys(table, changed_lines, known, since, scratch)
            if since
            else None
        )
        existing = table.read(only=affected_keys)
        orders = known.live(ORDER, only=affected_keys)
        unchanged_lines = existing.join(
            changed_lines, SHIPMENT.key, "left_anti"
        ).withColumn("_was", address)
        lines = with_ship_to_address(
            union_all(
                [changed_lines, unchanged_lines.drop(*_SHIP_TO_COLUMNS.values())]
            ),
            orders,
        )
        upserts = lines.filter(~F.equal_null("_was", address)).drop("_was")
        return table.upserting(table.clustered(upserts, max_rows))

    input_versions = source.position(SHIPMENT) | known.position(ORDER, CUSTOMER)
    return warehouse.load_table(
        table, load, build_draft, input_versions, partial(source.rejects, SHIPMENT)
    )


def _get_affected_order_keys(
    table: Table,
    lines: DataFrame,
    known: RecordSource,
    since: TableVersions,
    scratch: Scratch,
) -> KeySet:
    """Return the keys of orders that appear in ``lines``, changed, or have a changed customer."""
    changed_customers = known.latest(CUSTOMER, since).selectExpr(
        "natural_key AS customer_id"
    )
    customer_orders = known.latest(
        ORDER, only=table.keys_of(changed_customers, ["customer_id"], scratch)
    )
    key_frames = (
        df.select(ORDER.key)
        for df in (lines, known.latest(ORDER, since), customer_orders)
    )
    return table.keys_of(union_all(key_frames), ORDER.key, scratch)


def version_records(
    warehouse: Warehouse,
    source: RecordSource,
    entity: Entity,
    load: Load,
    quarantine: bool = True,
) -> int:
    """Update a master data entity's SCD Type 2 history and return the number of rows written.

    A late-arriving change can split or merge earlier versions, so every record with a new change
    has its versions rebuilt from its full change history. All other records are left unchanged.
    """
    table = history_table(warehouse, entity)
    attributes = [
        "source_system",
        *(name for name in entity.columns if name not in entity.key),
    ]

    def build_draft(since: TableVersions, scratch: Scratch) -> Draft:
        def build_versions(
            changes: DataFrame, max_rows: int | None = None
        ) -> DataFrame:
            return build_scd2_versions(
                changes, entity.key, entity.tracked, attributes, scratch, max_rows
            )

        if not since:
            return table.replacing(
                build_versions(source.changes(entity), source.size_bound(entity))
            )
        affected_keys = (
            source.changes(entity, since)
            .filter(all_not_null(entity.key))
            .select(entity.key)
        )
        history = table.keys_of(affected_keys, entity.key, scratch).keep(
            source.changes(entity)
        )
        return table.upserting(
            build_versions(history), clearing=affected_keys.distinct()
        )

    get_rejects = partial(source.rejects, entity) if quarantine else None
    return warehouse.load_table(
        table, load, build_draft, source.position(entity), get_rejects
    )


def append_new_records(
    warehouse: Warehouse, table: Table, changes: DataFrame, load: Load
) -> int:
    """Insert the latest change for each key not already in the table, skipping deleted records."""

    def build_draft(since: TableVersions, scratch: Scratch) -> Draft:
        new_records = latest(changes, table.key).filter("NOT is_deleted")
        if table.exists:
            existing_keys = table.read_near(changes, table.key, scratch).select(
                table.key
            )
            new_records = new_records.join(existing_keys, table.key, "left_anti")
        return table.appending(
            _with_load_metadata(_as_current_version(new_records), load)
        )

    return warehouse.load_table(table, load, build_draft)


def load_silver(
    warehouse: Warehouse,
    load: Load,
    entities: Sequence[Entity] = tuple(ENTITIES.values()),
    keep_history: bool = True,
) -> int:
    """Merge newly staged rows into the canonical tables and return the number of rows written.

    Tables load concurrently, except that shipments load after orders and customers.
    """
    staging = StagingArea(warehouse)
    spark = warehouse.spark
    merge = partial(merge_records, warehouse, staging, load=load)

    def load_shipments_with_dependencies() -> int:
        rows_written = sum(
            run_concurrently(spark, [partial(merge, ORDER), partial(merge, CUSTOMER)])
        )
        return rows_written + merge_shipments(
            warehouse, staging, Silver(warehouse), load
        )

    chained_entities = (ORDER, CUSTOMER, SHIPMENT) if SHIPMENT in entities else ()
    tasks = [load_shipments_with_dependencies] if chained_entities else []
    tasks += [
        partial(merge, entity) for entity in entities if entity not in chained_entities
    ]
    tasks += [
        partial(version_records, warehouse, staging, entity, load, quarantine=False)
        for entity in entities
        if entity.tracked and keep_history
    ]
    with warehouse.step("silver_transform", load) as run:
        run.rows = sum(run_concurrently(spark, tasks))
        return run.rows
