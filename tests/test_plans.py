"""Tests for the physical plan properties that jobs rely on to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from millrace.model import CUSTOMER, INVENTORY
from millrace.operators.joins import lookup_join
from millrace.operators.latest import get_last_per_group
from millrace.plans.gold.fact_jobs import build_star_schema
from millrace.plans.gold.facts import PROCUREMENT
from millrace.plans.reports.receivables import receivables_ageing
from millrace.sources.landing import Landing
from millrace.sources.replay import JobCall
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_records_are_filtered_pruned_and_reduced_before_shuffle(
    spark, awkward, plan_of
):
    cities_df = Landing(spark, awkward).members(CUSTOMER, "id", "city")
    assert "EqualTo(party_type,customer)" in plan_of(cities_df)
    assert "address" not in plan_of(cities_df)
    partial_limit_pattern = r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial"
    assert re.search(partial_limit_pattern, plan_of(cities_df, "simple"))


def test_reject_filters_are_pushed_down_to_file_scan(spark, awkward, plan_of):
    [rejects_df] = Landing(spark, awkward).rejects(INVENTORY)
    pushed_filters = re.search("PushedFilters: .*", plan_of(rejects_df))[0]
    assert (
        "IsNull(inventory_id)" in pushed_filters
        and "LessThan(quantity_on_hand,0.0000)" in pushed_filters
    )


def test_irrelevant_feeds_are_not_scanned(spark, awkward, plan_of):
    plan = plan_of(receivables_ageing(spark, awkward))
    assert "sage_invoices" in plan and "sap_" not in plan


def test_lookup_uses_skew_join_despite_other_operations_on_join_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 20 > 0, 0, id) AS key", "id"
    )
    versions_df = session.range(5000).selectExpr("id AS key", "id AS version")
    lookup_df = get_last_per_group(versions_df, ["key"], ["version"])
    joined_df = lookup_join(
        lookup_join(skewed_df, lookup_df, ["key"]),
        lookup_df.toDF("key", "again"),
        ["key"],
    )
    totals_df = joined_df.groupBy("key").agg(
        F.sum("id"), F.max("version"), F.max("again")
    )
    totals_df.collect()
    assert plan_of(totals_df, "simple").count("SortMergeJoin(skew=true)") == 2


def test_large_batch_prefilters_table_before_anti_joining_upserts(strained, plan_of):
    table = Warehouse(strained).table("t", ["id"])
    for size in (1000, 100):
        table.publish(table.upserting(strained.range(size)))
    prefiltered_df = table.read_near(strained.range(50), ["id"], Scratch(strained))
    plan_pattern = (
        r"(?s)SortMergeJoin.*LeftAnti.*Exchange.*BroadcastHashJoin.*LeftSemi.*FileScan"
    )
    assert re.search(plan_pattern, plan_of(prefiltered_df, "simple"))


def test_month_filter_prunes_fact_partitions(spark, awkward, plan_of):
    job_call = JobCall(Landing(spark, awkward), Warehouse(spark))
    fact_df = PROCUREMENT.table(build_star_schema(job_call, PROCUREMENT)).read()
    assert re.search(
        r"PartitionFilters: .*= 202512", plan_of(fact_df.filter("month_key = 202512"))
    )
