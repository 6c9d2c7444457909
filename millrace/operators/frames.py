"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def constant_rows(spark: SparkSession, columns: Mapping[str, Column]) -> DataFrame:
    """Build a DataFrame of literals with one row, or several if a column is exploded."""
    return spark.range(1, numPartitions=1).withColumns(dict(columns)).drop("id")


def sum_by_label(df: DataFrame, label_col: str, labels: Iterable[str]) -> DataFrame:
    """Group by ``label_col`` and sum all other columns, returning zeros for labels with no rows."""
    labels_df = constant_rows(
        df.sparkSession, {label_col: F.explode(F.lit(list(labels)))}
    )
    sums = [F.sum(column).alias(column) for column in df.columns if column != label_col]
    return union_all([df, labels_df]).groupBy(label_col).agg(*sums).fillna(0)
