"""Exact quantiles of many columns and groups, without gathering any of them in one task.

Equal values are counted together first, so a value that very many rows hold is one row. These
rows are dealt into ranges of (group, value), which spreads a large group over many tasks; each
range then adds up its own counts, and gets the totals of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import nan_to_null
from tidemark.session import cut_lineage


def feature_values(rows: DataFrame, features: list[str], *keys: str) -> DataFrame:
    """(keys, feature, value) of every row and feature; NaN counts as null."""
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value")) for f in features))
    return rows.select(*keys, F.explode(pairs).alias("pair")).select(*keys, "pair.*")


def ranked_values(values: DataFrame, *keys: str) -> DataFrame:
    """(keys, value, n, up_to, total) of each distinct value that isn't null.

    ``n`` rows hold the value, ``up_to`` hold it or a smaller one, and the group has ``total``.
    """
    counted = values.where("value is not null").groupBy(*keys, "value").agg(F.count("*").alias("n"))
    # Written once: a task that ran again could otherwise draw other ranges.
    ranges = cut_lineage(counted.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()))
    totals = ranges.groupBy(*keys, "range").agg(F.sum("n").alias("size"))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("size").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select(*keys, "range", before.alias("before"), F.sum("size").over(group).alias("total"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    return ranges.withColumn("inside", inside).join(totals, [*keys, "range"]).select(*keys, "value", "n", (F.col("before") + F.col("inside")).alias("up_to"), "total")


def medians(values: DataFrame, *keys: str) -> DataFrame:
    """(keys, median): the middle value, or the mean of the two middle ones."""

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("up_to") >= rank) & (F.col("up_to") - F.col("n") < rank), F.col("value")))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return ranked_values(values, *keys).groupBy(*keys).agg((at(lower) * 0.5 + at(upper) * 0.5).alias("median"))
