"""Rank metrics per split: ROC AUC (average ranks for ties), average precision, Brier score.

Neither metric sorts the rows of a split in one task. Rows are first grouped by (split, score);
running totals are taken within narrow slices of the scores and added to those of the slices
before. Only the rows of one tie group are ordered together (for average precision's tie order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ["train", "validation", "test"]
ALL = "all"
SLICES = 4096  # per unit of score


def _score_groups(rows: DataFrame, include_all: bool) -> DataFrame:
    grouped = rows.groupBy("split", "s").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("y").cast("long")).alias("p")
    )
    if include_all:
        grouped = grouped.unionByName(
            grouped.groupBy("s").agg(F.sum("n").alias("n"), F.sum("p").alias("p")).select(F.lit(ALL).alias("split"), "s", "n", "p")
        )
    return grouped


def _with_totals_before(groups: DataFrame, descending: bool) -> DataFrame:
    """Add the sums of ``n`` and ``p`` over the scores of the split that come before each one."""
    groups = groups.withColumn("slice", F.coalesce(F.rint(F.col("s") * SLICES), F.lit(float("-inf"))))

    def before(column: str, *keys: str) -> Window:
        order = F.col(column).desc() if descending else F.col(column).asc()
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    slices = groups.groupBy("split", "slice").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    earlier = [F.coalesce(F.sum(c).over(before("slice", "split")), F.lit(0)).alias(f"{c}_slices") for c in ("n", "p")]
    inside = [(F.col(f"{c}_slices") + F.coalesce(F.sum(c).over(before("s", "split", "slice")), F.lit(0))).alias(f"{c}_before") for c in ("n", "p")]
    return groups.join(slices.select("split", "slice", *earlier), ["split", "slice"]).select("split", "s", "n", "p", *inside)


def roc_auc(rows: DataFrame, include_all: bool = True) -> DataFrame:
    """``rows`` has split, s (risk score) and y (0/1). One row per split: roc_auc."""
    ranked = _with_totals_before(_score_groups(rows, include_all), descending=False)
    ranked = ranked.withColumn("avg_rank", F.col("n_before") + (F.col("n") + F.lit(1)) / F.lit(2.0))
    totals = ranked.groupBy("split").agg(
        F.sum("p").alias("P"),
        (F.sum("n") - F.sum("p")).alias("N"),
        F.sum(F.col("p") * F.col("avg_rank")).alias("pos_rank_sum"),
    )
    auc = (F.col("pos_rank_sum") - F.col("P") * (F.col("P") + F.lit(1)) / F.lit(2.0)) / (F.col("P") * F.col("N"))
    return totals.select("split", F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("roc_auc"))


def average_precision(rows: DataFrame, include_all: bool = True) -> DataFrame:
    """Mean precision at each positive, by s descending, ties by company_id then week_start."""
    if include_all:
        rows = rows.unionByName(rows.withColumn("split", F.lit(ALL)))
    groups = rows.groupBy("split", "s").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("y").cast("long")).alias("p"))
    offsets = _with_totals_before(groups, descending=True).drop("n", "p")
    within = Window.partitionBy("split", "s").orderBy("company_id", "week_start")
    running = rows.select(
        "split",
        "s",
        "y",
        F.row_number().over(within).alias("j"),
        F.sum(F.col("y").cast("long")).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("p_within"),
    )
    placed = running.join(offsets, ["split", "s"])
    precision = (F.col("p_before") + F.col("p_within")) / (F.col("n_before") + F.col("j"))
    return placed.groupBy("split").agg(F.avg(F.when(F.col("y") == 1, precision)).alias("average_precision"))


def group_metrics(rows: DataFrame) -> DataFrame:
    """Per value of ``split``: rows, positive rate, AUC, AP and Brier score; the last three are null
    unless both outcomes occur."""
    basics = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("y").cast("double")).alias("positive_rate"),
        F.avg((F.col("s") - F.col("y")) ** 2).alias("brier"),
        F.countDistinct("y").alias("classes"),
    )
    joined = basics.join(roc_auc(rows, include_all=False), "split").join(average_precision(rows, include_all=False), "split")
    return joined.select("split", "rows", "positive_rate", *(F.when(F.col("classes") == 2, F.col(c)).alias(c) for c in ("roc_auc", "average_precision", "brier")))


def split_metrics(rows: DataFrame, *sets: str) -> DataFrame:
    """``group_metrics`` of train, validation and test, in this order; empty splits have 0 rows.

    With ``sets``, ``rows`` also has a column ``feature_set``, and each set gets its three splits.
    """
    names = [(x, s) for x in sets or [""] for s in SPLITS]
    order = rows.sparkSession.createDataFrame([(x, s, f"{x}/{s}", i) for i, (x, s) in enumerate(names)], "feature_set string, split string, _name string, _order int")
    found = group_metrics(rows.withColumn("split", F.concat_ws("/", F.col("feature_set") if sets else F.lit(""), "split"))).withColumnRenamed("split", "_name")
    columns = [*(["feature_set"] if sets else []), "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "positive_rate", "roc_auc", "average_precision", "brier"]
    return order.join(found, "_name", "left").orderBy("_order").select(*columns)
