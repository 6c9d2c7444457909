"""Load fact tables into the star schema: an initial full load, then incremental loads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import failed_check_names
from millrace.functions.dates import date_key
from millrace.functions.text import concat_key
from millrace.model import Entity
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.keys import with_unique_keys
from millrace.operators.narrowing import KeySet
from millrace.operators.versions import compare_snapshots
from millrace.plans.gold.dimensions import (
    DIMENSIONS,
    PRICED_ENTITIES,
    currency_table,
    load_calendar,
    merge_currencies,
    merge_dimension,
)
from millrace.plans.gold.facts import STAR_FACTS, Fact
from millrace.session import run_concurrently
from millrace.settings import UNKNOWN_KEY
from millrace.sources.payloads import to_payload
from millrace.sources.records import REBUILDS, RecordSource
from millrace.storage.scratch import Scratch
from millrace.storage.table import REJECTION_COLUMN, REMOVED_COLUMN, Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse


def merge_fact(
    warehouse: Warehouse, source: RecordSource, fact: Fact, load: Load
) -> int:
    """Sync the fact table with the source and return the number of rows written.

    Only changed rows are written. Surrogate keys are stable, and a dimension key is preserved
    as long as its natural key is unchanged. Rejected rows go to the dead-letter table.
    """
    table = fact.table(warehouse)
    input_versions = source.position(*fact.entities)

    def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
        is_incremental = (
            since
            and input_versions
            and since.get(REBUILDS) == input_versions.get(REBUILDS)
        )
        affected_scopes = (
            _get_affected_scopes(table, source, fact, since, scratch)
            if is_incremental
            else None
        )
        fact_df = fact.build(
            *(source.live(entity, only=affected_scopes) for entity in fact.entities)
        )
        if table.exists:
            changes_df = _compute_fact_changes(
                warehouse,
                table.read(only=affected_scopes),
                fact_df,
                fact,
                load,
                scratch,
            )
        else:
            key_lookups = [
                dimension.current_keys(warehouse) for dimension in fact.dimensions
            ]
            changes_df = _flag_rejected_rows(
                _with_dimension_keys(warehouse, fact_df, fact, key_lookups), fact, load
            )
        keyed_df = with_unique_keys(
            table.clustered(changes_df), fact.key, table.last_key
        )
        draft = table.upserting(keyed_df, rejected=F.count(REJECTION_COLUMN))
        if draft.metrics["rejected"]:
            dead_letters_df = table.set_aside(draft).select(
                "source_system",
                F.lit(table.name).alias("source_table"),
                concat_key(fact.entities[0].key).alias("source_id"),
                to_payload(fact_df.columns).alias("payload"),
                F.col(REJECTION_COLUMN).alias("error_message"),
            )
            warehouse.dead_letters.file(table.name, [dead_letters_df], load.at)
        return draft

    get_rejects = partial(source.rejects, fact.entities[0])
    # The initial load sees all existing dimension members, so there is nothing to repair.
    dimension_versions = (
        {} if table.exists else _get_dimension_versions(warehouse, fact)
    )
    return warehouse.load_table(
        table, load, prepare_draft, input_versions | dimension_versions, get_rejects
    )


def _get_dimension_versions(warehouse: Warehouse, fact: Fact) -> TableVersions:
    tables = [dimension.table(warehouse) for dimension in fact.dimensions]
    return {table.name: table.last_change for table in tables}


def _get_affected_scopes(
    table: Table,
    source: RecordSource,
    fact: Fact,
    since: TableVersions,
    scratch: Scratch,
) -> KeySet:
    """Return the current and previously loaded scope keys of the changed records."""
    changed_dfs = [source.latest(entity, since) for entity in fact.entities]
    entity_key = fact.entities[0].key
    if not set(fact.scope) <= set(entity_key):
        keys_df = changed_dfs[0].select(entity_key)
        changed_dfs.append(
            table.read_near(keys_df, entity_key, scratch).join(
                keys_df, entity_key, "left_semi"
            )
        )
    scopes_df = union_all(df.select(fact.scope) for df in changed_dfs)
    return table.keys_of(scopes_df, fact.scope, scratch)


def _compute_fact_changes(
    warehouse: Warehouse,
    existing_df: DataFrame,
    rebuilt_df: DataFrame,
    fact: Fact,
    load: Load,
    scratch: Scratch,
) -> DataFrame:
    """Return the diff between the rebuilt and existing fact rows, plus the rejected rows."""
    if any(dimension.table(warehouse).is_large for dimension in fact.dimensions):
        rebuilt_df = scratch.pin(rebuilt_df).rows
    key_lookups = [
        dimension.keys_for(warehouse, rebuilt_df, scratch)
        for dimension in fact.dimensions
    ]
    flagged_df = _flag_rejected_rows(
        _with_dimension_keys(warehouse, rebuilt_df, fact, key_lookups), fact, load
    )
    df = scratch.pin(flagged_df).rows
    valid_df = df.filter(F.isnull(REJECTION_COLUMN))
    rejected_df = df.filter(F.isnotnull(REJECTION_COLUMN))
    return union_all(
        [_diff_fact_rows(existing_df, valid_df, fact, rebuilt_df.columns), rejected_df]
    )


def _with_dimension_keys(
    warehouse: Warehouse, df: DataFrame, fact: Fact, key_lookups: Sequence[DataFrame]
) -> DataFrame:
    key_columns = [dimension.key for dimension in fact.dimensions]
    for dimension, lookup_df in zip(fact.dimensions, key_lookups):
        df = lookup_join(df, lookup_df, [dimension.id_column])
    if fact.priced:
        currencies_df = (
            currency_table(warehouse).read().select("currency_code", "currency_key")
        )
        df = lookup_join(df, currencies_df, ["currency_code"])
        key_columns.append("currency_key")
    resolved_keys = {key: F.coalesce(key, F.lit(UNKNOWN_KEY)) for key in key_columns}
    return df.withColumns({**resolved_keys, "date_key": date_key(fact.date)})


def _flag_rejected_rows(df: DataFrame, fact: Fact, load: Load) -> DataFrame:
    """Quarantine rows that fail a check by setting rejection reasons and a null ``month_key``."""
    month_key = F.when(F.isnull(REJECTION_COLUMN), F.expr("int(date_key DIV 100)"))
    flagged_df = df.withColumn(REJECTION_COLUMN, failed_check_names(fact.checks))
    return flagged_df.withColumns(
        {"month_key": month_key, "first_load_id": F.lit(load.id)}
    )


def _diff_fact_rows(
    existing_df: DataFrame,
    rebuilt_df: DataFrame,
    fact: Fact,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert or delete. New rows have no surrogate key yet."""

    def keep_old_value_if(condition: Column, name: str) -> Column:
        return F.when(condition, F.col(f"old.{name}")).otherwise(F.col(name))

    is_existing = F.isnotnull("old")
    is_removed = F.col(REMOVED_COLUMN)
    preserved_columns = {
        name: keep_old_value_if(is_removed, name) for name in (*fact.grain, "month_key")
    }
    preserved_columns |= {
        "first_load_id": keep_old_value_if(is_existing, "first_load_id"),
        fact.key: F.col(f"old.{fact.key}"),
    }
    for dimension in fact.dimensions:
        is_same_member = is_existing & F.equal_null(
            f"old.{dimension.id_column}", dimension.id_column
        )
        preserved_columns[dimension.key] = keep_old_value_if(
            is_same_member, dimension.key
        )
    return (
        compare_snapshots(existing_df, rebuilt_df, fact.grain, compare_columns)
        .filter("change_type <> 'same'")
        .select("new.*", "old", F.isnull("new").alias(REMOVED_COLUMN))
        .withColumns(preserved_columns)
        .drop("old")
    )


def resolve_late_arriving_members(warehouse: Warehouse, fact: Fact, load: Load) -> int:
    """Backfill keys for late-arriving dimension members, writing only the affected fact rows.

    The fact table is only searched for the ids of members added since the last repair.
    """
    table = fact.table(warehouse)

    def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
        late_dimensions = {}
        unresolved_dfs = [table.read().limit(0)]
        for dimension in fact.dimensions:
            dimension_table = dimension.table(warehouse)
            id_columns = [dimension.id_column]
            new_members_df = dimension_table.read(
                since.get(dimension_table.name, 0)
            ).filter("version_number = 1")
            new_ids = table.keys_of(
                new_members_df.selectExpr(f"natural_key AS {id_columns[0]}"),
                id_columns,
                scratch,
            )
            if new_ids.size:
                late_dimensions[dimension.key] = dimension
                unresolved_dfs.append(
                    table.read(only=new_ids).filter(F.col(dimension.key) == UNKNOWN_KEY)
                )
        df = unresolved_df = scratch.pin(union_all(unresolved_dfs).distinct()).rows
        for key, dimension in late_dimensions.items():
            lookup_df = dimension.keys_for(
                warehouse, unresolved_df, scratch
            ).withColumnRenamed(key, "_found")
            resolved_key = F.coalesce(F.nullif(key, F.lit(UNKNOWN_KEY)), "_found", key)
            df = lookup_join(df, lookup_df, [dimension.id_column]).withColumn(
                key, resolved_key
            )
            df = df.drop("_found")
        return table.upserting(table.clustered(df))

    repair_load = Load(f"{load.id}/repair", load.at)
    return warehouse.load_table(
        table, repair_load, prepare_draft, _get_dimension_versions(warehouse, fact)
    )


def get_required_entities(facts: Sequence[Fact]) -> list[Entity]:
    """Return the distinct entities needed to build the facts and their dimensions."""
    entities = [
        e
        for fact in facts
        for e in (*fact.entities, *(d.entity for d in fact.dimensions))
    ]
    return list({entity.name: entity for entity in entities}.values())


def load_gold(
    warehouse: Warehouse,
    source: RecordSource,
    load: Load,
    facts: Sequence[Fact] = STAR_FACTS,
    years: tuple[int, int] | None = None,
    repair: bool = True,
) -> int:
    """Load the referenced dimensions, then the facts, and return the number of rows written.

    Args:
        years: the first and last year of the calendar, passed to ``load_calendar``.
        repair: whether to backfill unknown keys in existing rows from late-arriving members.
    """

    def load_fact(fact: Fact) -> int:
        table_existed = fact.table(warehouse).exists
        rows_written = merge_fact(warehouse, source, fact, load)
        if repair and table_existed:
            rows_written += resolve_late_arriving_members(warehouse, fact, load)
        return rows_written

    entities = get_required_entities(facts)
    steps = [
        partial(merge_dimension, warehouse, source, dimension, load)
        for dimension in DIMENSIONS
        if dimension.entity in entities
    ]
    if any(fact.priced for fact in facts):
        priced_entities = [entity for entity in PRICED_ENTITIES if entity in entities]
        steps.append(
            partial(merge_currencies, warehouse, source, load, priced_entities)
        )
    steps.append(partial(load_calendar, warehouse, load, years))
    with warehouse.step("gold_load", load) as run:
        run.rows = sum(run_concurrently(warehouse.spark, steps))
        run.rows += sum(
            run_concurrently(
                warehouse.spark, (partial(load_fact, fact) for fact in facts)
            )
        )
        return run.rows
