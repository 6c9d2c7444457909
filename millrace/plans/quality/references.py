"""Referential integrity checks between canonical records and from facts to dimensions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import not_null_sql
from millrace.model import (
    CUSTOMER,
    ENTITIES,
    INVENTORY,
    INVOICE,
    LOCATION,
    ORDER,
    ORDER_LINE,
    PRODUCT,
    PURCHASE_LINE,
    SHIPMENT,
    VENDOR,
    Entity,
)
from millrace.operators.frames import sum_by_label, union_all
from millrace.plans.gold.dimensions import (
    DIMENSIONS,
    build_calendar,
    calendar_table,
    currency_table,
)
from millrace.plans.gold.facts import (
    PROCUREMENT,
    SALES,
    SHIPMENTS,
    STAR_FACTS,
    STOCK,
    Fact,
)
from millrace.plans.gold.loading import load_gold
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource, supplied_by
from millrace.sources.replay import JobCall
from millrace.storage.warehouse import Load, Warehouse


class ForeignKey(NamedTuple):
    """A foreign key from the ``columns`` of a child table to the ``key`` of a parent table."""

    child: str
    columns: Sequence[str]
    parent: str
    key: Sequence[str]
    applies: Column | None = None


def audit_references(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Count the child rows, null references and orphans for each named foreign key.

    Each table is scanned once for all its relations. Child and parent rows are then grouped by key
    value in a single aggregation, so skewed keys are partially aggregated before the shuffle.
    """

    def build_key_struct(
        relation_index: int, columns: Sequence[str], is_child: Column
    ) -> Column:
        casts_sql = ", ".join(f"string({column})" for column in columns)
        key_value = F.expr(
            f"IF({not_null_sql(columns)}, array({casts_sql}), NULL) AS value"
        )
        return F.struct(
            F.lit(relation_index).alias("number"), key_value, is_child.alias("is_child")
        )

    structs_by_table = defaultdict(list)
    for relation_index, (child, columns, parent, parent_key, condition) in enumerate(
        foreign_keys.values()
    ):
        child_flag = F.lit(True) if condition is None else F.when(condition, True)
        structs_by_table[child].append(
            build_key_struct(relation_index, columns, child_flag)
        )
        structs_by_table[parent].append(
            build_key_struct(relation_index, parent_key, F.lit(False))
        )
    key_counts_df = (
        union_all(
            tables[name].select(F.inline(F.array(*structs)))
            for name, structs in structs_by_table.items()
        )
        .filter("is_child IS NOT NULL")
        .groupBy("number", "value")
        .agg(
            F.count_if("is_child").alias("uses"),
            F.every("is_child").alias("has_no_parent"),
        )
    )
    child_count = F.col("uses")
    is_orphan = F.isnotnull("value") & F.col("has_no_parent")
    metrics_df = key_counts_df.select(
        F.get(F.lit(list(foreign_keys)), "number").alias("relation"),
        child_count.alias("child_rows"),
        F.when(F.isnull("value"), child_count).alias("null_refs"),
        F.when(is_orphan, child_count).alias("orphan_rows"),
        is_orphan.cast("int").alias("orphan_values"),
    )
    return sum_by_label(metrics_df, "relation", foreign_keys)


def audit_canonical_references(source: RecordSource) -> DataFrame:
    """Audit every foreign key between live canonical records."""

    def build_foreign_key(child: Entity, parent: Entity, *columns: str) -> ForeignKey:
        return ForeignKey(child.name, columns, parent.name, parent.key)

    order_warehouse_fk = build_foreign_key(ORDER, LOCATION, "warehouse_code")
    foreign_keys = {
        "order_customer": build_foreign_key(ORDER, CUSTOMER, "customer_id"),
        "order_warehouse": order_warehouse_fk._replace(
            applies=supplied_by(ORDER, "warehouse_code")
        ),
        "invoice_order": build_foreign_key(INVOICE, ORDER, *ORDER.key),
        "line_order": build_foreign_key(ORDER_LINE, ORDER, *ORDER.key),
        "line_product": build_foreign_key(ORDER_LINE, PRODUCT, "product_sku"),
        "shipment_order_line": build_foreign_key(
            SHIPMENT, ORDER_LINE, *ORDER.key, "order_line_number"
        ),
        "inventory_product": build_foreign_key(INVENTORY, PRODUCT, "product_sku"),
        "inventory_warehouse": build_foreign_key(INVENTORY, LOCATION, "warehouse_code"),
        "purchase_vendor": build_foreign_key(PURCHASE_LINE, VENDOR, "vendor_id"),
        "purchase_product": build_foreign_key(PURCHASE_LINE, PRODUCT, "product_sku"),
    }
    return audit_references(
        {name: source.live(entity) for name, entity in ENTITIES.items()}, foreign_keys
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphans for every foreign key between live records, before validation.

    Null references are counted separately from orphans, which reference a nonexistent parent.
    """
    return audit_canonical_references(Landing(spark, data_dir, checked=False))


def _split_relation_name(audit_df: DataFrame) -> DataFrame:
    return audit_df.selectExpr(
        "split_part(relation, '.', 1) AS table_name",
        "split_part(relation, '.', 2) AS foreign_key",
        "* EXCEPT (relation)",
    )


def audit_star_references(
    warehouse: Warehouse, real_members: bool = False
) -> DataFrame:
    """Audit the foreign keys from stored facts to stored dimensions, which are not enforced.

    With ``real_members``, rows that reference the unknown member also count as orphans.
    """
    tables, foreign_keys = {}, {}
    for fact in STAR_FACTS:
        child = fact.table(warehouse)
        parents = {"date_key": calendar_table(warehouse)}
        parents |= {
            dimension.key: dimension.table(warehouse) for dimension in fact.dimensions
        }
        parents |= {"currency_key": currency_table(warehouse)} if fact.priced else {}
        tables |= {table.name: table for table in (child, *parents.values())}
        for key, parent in parents.items():
            foreign_keys[f"fact_{fact.name}.{key}"] = ForeignKey(
                child.name, [key], parent.name, [key]
            )
    table_dfs = {name: table.read() for name, table in tables.items()}
    for dimension in DIMENSIONS if real_members else ():
        name = dimension.table(warehouse).name
        table_dfs[name] = table_dfs[name].filter(F.col(dimension.key) > 0)
    return _split_relation_name(audit_references(table_dfs, foreign_keys))


def dq_star_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the star schema and verify its foreign keys; the unknown member is a valid target."""
    return audit_star_references(
        JobCall.open(spark, data_dir, warehouse_dir, load).run(load_gold)
    )


def get_fact_dates(
    source: RecordSource, facts: Sequence[Fact] = STAR_FACTS
) -> dict[str, DataFrame]:
    """Return the ``full_date`` of every row that each fact would load, keyed by table name."""
    return {
        f"fact_{fact.name}": fact.unpriced_rows(source).select(
            F.col(fact.date).alias("full_date")
        )
        for fact in facts
    }


def _outside(calendar_df: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``count`` of rows per fact table whose date is missing from the calendar."""
    # The calendar is safe to broadcast at any data volume: there are only 3.7 million valid dates.
    calendar_dates_df = F.broadcast(calendar_df.select("full_date"))
    unmatched_dfs = (
        fact_df.join(calendar_dates_df, "full_date", "left_anti").select(
            F.lit(name).alias("table_name")
        )
        for name, fact_df in facts.items()
    )
    return sum_by_label(
        union_all(unmatched_dfs).withColumn("count", F.lit(1)), "table_name", facts
    )


def count_unresolved_fact_references(
    source: RecordSource, calendar_df: DataFrame
) -> DataFrame:
    """Count sales rows with no live dimension member, and other fact rows with no calendar date."""
    tables = {"sales": SALES.rows(source)}
    tables |= {dim.entity.name: source.live(dim.entity) for dim in SALES.dimensions}
    foreign_keys = {
        f"fact_sales.{dim.key}": ForeignKey(
            "sales", [dim.id_column], dim.entity.name, dim.entity.key
        )
        for dim in SALES.dimensions
    }
    unmatched_members_df = _split_relation_name(
        audit_references(tables, foreign_keys)
    ).selectExpr("table_name", "foreign_key", "null_refs + orphan_rows AS count")
    unmatched_dates_df = _outside(
        calendar_df, get_fact_dates(source, [STOCK, PROCUREMENT, SHIPMENTS])
    )
    return unmatched_members_df.unionByName(
        unmatched_dates_df.withColumn("foreign_key", F.lit("date_key"))
    ).selectExpr(
        "table_name", "foreign_key", "'orphaned' AS issue_type", "count AS record_count"
    )


def diag_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with no matching customer, product, warehouse or calendar date.

    These rows appear as 'Unknown' in dashboards or are omitted from date-based reports.
    """
    return count_unresolved_fact_references(
        Landing(spark, data_dir), build_calendar(spark)
    )


def count_calendar_gaps(
    calendar_df: DataFrame, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the gaps in a calendar, and the rows per fact table whose ``full_date`` it lacks."""
    next_dates_df = calendar_df.selectExpr("date_add(full_date, 1) AS full_date")
    range_ends_df = next_dates_df.join(calendar_df, "full_date", "left_anti")
    gaps_df = range_ends_df.selectExpr(
        "'dim_date' AS table_name",
        "'Missing dates' AS gap_type",
        "greatest(count(*) - 1, 0) AS gap_count",
    )
    unmatched_dates_df = _outside(calendar_df, facts).selectExpr(
        "table_name", "'Missing DateKey' AS gap_type", "count AS gap_count"
    )
    return gaps_df.unionByName(unmatched_dates_df)


def calendar_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily row counts per fact, to highlight days without data."""
    fact_dates = get_fact_dates(Landing(spark, data_dir))
    all_dates_df = union_all(
        dates_df.withColumn("fact", F.lit(name))
        for name, dates_df in fact_dates.items()
    )
    conditions = {
        f"{name.removeprefix('fact_')}_rows": F.col("fact") == name
        for name in fact_dates
    }
    daily_counts_df = all_dates_df.groupBy("full_date").agg(
        *(F.count_if(cond).alias(alias) for alias, cond in conditions.items())
    )
    return (
        build_calendar(spark)
        .join(daily_counts_df, "full_date", "left")
        .fillna(0, list(conditions))
    )
