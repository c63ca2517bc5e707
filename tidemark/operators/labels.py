"""Forward-looking labels on the dense panel: changes, cancel ratios, availability, outcomes.

All horizons share one window specification, so Spark plans one exchange and one sort for
every forward column. Labels look ahead and must never be used as features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import cents_to_amount, clip
from tidemark.operators.financials import company_window

HORIZONS = (4, 8, 12)
MIN_MRR = 50.0
# A company-week turns bad when, h weeks ahead, one of these holds.
MRR_FALL = -0.15
CUSTOMER_FALL = -0.20
CANCEL_RATIO = 0.12
TRAIN_HORIZON = 8


def with_labels(panel: DataFrame, horizons: tuple[int, ...] = HORIZONS, zero_fall_is_total_loss: bool = False) -> DataFrame:
    """Adds forward changes, forward cancel ratios, availability flags and bad-outcome labels.

    A fall to exactly zero gives a NULL change by default, so it does not mark the row bad;
    ``zero_fall_is_total_loss`` counts it as -100% instead.
    """
    w = company_window()
    cols = []
    mrr_now = F.nullif(F.col("mrr"), F.lit(0.0))
    cust_now = F.nullif(F.col("active_customers").cast("double"), F.lit(0.0))
    for h in horizons:
        mrr_next = F.lead("mrr", h).over(w)
        cust_next = F.lead("active_customers", h).over(w).cast("double")
        if not zero_fall_is_total_loss:
            mrr_next = F.nullif(mrr_next, F.lit(0.0))
            cust_next = F.nullif(cust_next, F.lit(0.0))
        ahead = w.rowsBetween(1, h)
        cancel = cents_to_amount(F.sum("cancellation_amount_cents").over(ahead))
        gross = cents_to_amount(F.sum("gross_revenue_cents").over(ahead))
        cols += [
            (F.try_divide(mrr_next, mrr_now) - F.lit(1.0)).alias(f"mrr_change_next_{h}w"),
            (F.try_divide(cust_next, cust_now) - F.lit(1.0)).alias(f"active_customer_change_next_{h}w"),
            F.try_divide(cancel, F.nullif(gross, F.lit(0.0))).alias(f"future_cancel_ratio_{h}w"),
            F.lead("week_start", h).over(w).isNotNull().alias(f"label_available_{h}w"),
        ]
    step = panel.select("*", *cols)
    big_enough = F.col("mrr") >= F.lit(MIN_MRR)
    outcome = []
    for h in horizons:
        bad = (
            F.coalesce(F.col(f"mrr_change_next_{h}w") <= F.lit(MRR_FALL), F.lit(False))
            | F.coalesce(F.col(f"active_customer_change_next_{h}w") <= F.lit(CUSTOMER_FALL), F.lit(False))
            | F.coalesce(F.col(f"future_cancel_ratio_{h}w") >= F.lit(CANCEL_RATIO), F.lit(False))
        )
        outcome.append(
            F.when(F.col(f"label_available_{h}w") & F.coalesce(big_enough, F.lit(False)) & bad, F.lit(1)).otherwise(F.lit(0)).alias(f"bad_outcome_{h}w")
        )
    step = step.select("*", *outcome)
    if TRAIN_HORIZON in horizons:
        step = step.withColumn(
            f"is_trainable_{TRAIN_HORIZON}w", F.col(f"label_available_{TRAIN_HORIZON}w") & F.coalesce(big_enough, F.lit(False))
        )
    return step


def with_forward_stress(df: DataFrame) -> DataFrame:
    """clip((-m - 0.08) / 0.35, 0, 1) with m the 8-week forward MRR change (NULL as 0)."""
    m = F.coalesce(F.col("mrr_change_next_8w"), F.lit(0.0))
    return df.withColumn("future_pressure", clip((-m - F.lit(0.08)) / F.lit(0.35), 0.0, 1.0))


def trainable_rows(labelled: DataFrame, horizon: int = TRAIN_HORIZON, require_rows: bool = True) -> DataFrame:
    """Rows usable for training at ``horizon``: label available, MRR at least 50, label set."""
    if horizon == TRAIN_HORIZON:
        cond = F.col(f"is_trainable_{horizon}w")
    else:
        cond = F.col(f"label_available_{horizon}w") & (F.col("mrr") >= F.lit(MIN_MRR))
    rows = labelled.where(cond & F.col(f"bad_outcome_{horizon}w").isNotNull())
    if require_rows and rows.isEmpty():
        raise ValueError("no trainable rows remain")
    return rows


def dataset_profile(labelled: DataFrame) -> DataFrame:
    trainable = F.col("is_trainable_8w")
    return labelled.agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.countDistinct("company_id").alias("companies"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_if(trainable).alias("trainable_rows"),
        F.avg(F.when(trainable, F.col("bad_outcome_8w").cast("double"))).alias("positive_rate"),
    )
