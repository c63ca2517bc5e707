"""Population stability of the risk model's inputs: how far each week lies from the training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quantiles import feature_values, ranked_values

TENTHS = 10
LEAST_SHARE = 0.0001


def decile_edges(baseline: DataFrame) -> DataFrame:
    """(feature, edges): the smallest value that k tenths of the values don't exceed, for k = 1 to 9."""

    def edge(k: int) -> Column:
        return F.min(F.when(TENTHS * F.col("up_to") >= k * F.col("total"), F.col("value")))

    return ranked_values(baseline, "feature").groupBy("feature").agg(F.array(*(edge(k) for k in range(1, TENTHS))).alias("edges"))


def feature_drift(train: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """(feature, week_start, current_rows, null_share, psi) for each week of ``current``.

    A value's bin is the number of edges below it; nulls have a bin of their own. Features without
    any value in ``train`` are left out.
    """
    baseline = feature_values(train, features)
    edges = decile_edges(baseline)

    def binned(values: DataFrame, *keys: str) -> DataFrame:
        place = F.when(F.col("value").isNull(), TENTHS).otherwise(F.size(F.filter("edges", lambda e: e < F.col("value"))))
        counts = F.array(*(F.count_if(F.col("bin") == k) for k in range(TENTHS + 1)))
        rows = values.join(edges, "feature").select("feature", *keys, place.alias("bin"))
        return rows.groupBy("feature", *keys).agg(F.count("*").alias("rows"), counts.alias("bins"))

    def share(n: Column, rows: str) -> Column:
        return F.greatest(n / F.col(rows), F.lit(LEAST_SHARE))

    def distance(p: Column, q: Column) -> Column:
        return (share(q, "rows") - share(p, "train_rows")) * F.log(share(q, "rows") / share(p, "train_rows"))

    before = binned(baseline).select("feature", F.col("rows").alias("train_rows"), F.col("bins").alias("train_bins"))
    joined = binned(feature_values(current, features, "week_start"), "week_start").join(before, "feature")
    psi = F.aggregate(F.zip_with("train_bins", "bins", distance), F.lit(0.0), lambda total, x: total + x)
    return joined.select("feature", "week_start", F.col("rows").alias("current_rows"), (F.col("bins")[TENTHS] / F.col("rows")).alias("null_share"), psi.alias("psi"))
