"""Threshold scorecard, credit tiers and the blend with the model's health score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import bucket_score, col, round2_half_even

# Sub-score of the first threshold met, in order; a value meeting none (or NULL) scores 18.
SUB_SCORE_LEVELS = [92, 75, 45]
SUB_SCORE_FLOOR = 18
# (output column, input column, thresholds, higher is better)
SUB_SCORES = [
    ("output_acceptance_score", "acceptance_rate", [0.70, 0.60, 0.45], True),
    ("engagement_score", "session_duration_change_pct", [0.0, -0.05, -0.20], True),
    ("sentiment_score", "frustration_score", [5.0, 10.0, 20.0], False),
    ("champion_user_score", "champion_user_rate", [0.40, 0.25, 0.10], True),
    ("mrr_trend_score", "mrr_change_pct", [0.0, -0.05, -0.20], True),
    ("concentration_score", "top_customer_concentration", [0.20, 0.35, 0.50], False),
]
RETENTION_WEIGHTS = (0.65, 0.35)  # champion users, MRR trend
# Weights of the scorecard, added in this order.
RULE_WEIGHTS = [
    ("output_acceptance_score", 0.25),
    ("engagement_score", 0.20),
    ("retention_score", 0.20),
    ("sentiment_score", 0.20),
    ("concentration_score", 0.15),
]
# Tier edges on the score: >= 85 tier 1, >= 70 tier 2, >= 55 tier 3, else tier 4.
TIER_EDGES = [85.0, 70.0, 55.0]
CREDIT_ACTIONS = ["Advance eligible", "Monitor", "Review", "Declined"]
ADVANCE_RATES = [0.875, 0.75, 0.575, 0.0]
RULE_WEIGHT, ML_WEIGHT = 0.65, 0.35

SIGNAL_SCORE_COLUMNS = [name for name, *_ in SUB_SCORES] + ["retention_score"]


def signal_score_columns() -> list[Column]:
    subs = [bucket_score(src, edges, SUB_SCORE_LEVELS, SUB_SCORE_FLOOR, hib).alias(name) for name, src, edges, hib in SUB_SCORES]
    return subs


def with_signal_scores(df: DataFrame) -> DataFrame:
    scored = df.select("*", *signal_score_columns())
    return scored.withColumn(
        "retention_score",
        F.lit(RETENTION_WEIGHTS[0]) * F.col("champion_user_score") + F.lit(RETENTION_WEIGHTS[1]) * F.col("mrr_trend_score"),
    )


def rule_score_expr() -> Column:
    total = None
    for name, weight in RULE_WEIGHTS:
        term = F.lit(weight) * F.col(name)
        total = term if total is None else total + term
    return round2_half_even(total)


def tier_expr(score: str | Column) -> Column:
    s = col(score)
    return (
        F.when(s >= F.lit(TIER_EDGES[0]), F.lit(1))
        .when(s >= F.lit(TIER_EDGES[1]), F.lit(2))
        .when(s >= F.lit(TIER_EDGES[2]), F.lit(3))
        .otherwise(F.lit(4))
    )


def action_expr(tier: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(a) for a in CREDIT_ACTIONS]), col(tier))


def advance_rate_expr(tier: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(r) for r in ADVANCE_RATES]), col(tier))


def with_rule_score(df: DataFrame) -> DataFrame:
    return df.withColumn("capital_ready_rule_score", rule_score_expr())


def with_credit_decision(df: DataFrame) -> DataFrame:
    step = df.withColumn("rule_tier", tier_expr("capital_ready_rule_score"))
    return step.select(
        "*",
        action_expr("rule_tier").alias("credit_action"),
        advance_rate_expr("rule_tier").alias("advance_rate_applied"),
    ).withColumn("tier_label", F.concat(F.lit("Tier "), F.col("rule_tier").cast("string"), F.lit(" - "), F.col("credit_action")))


def with_blended_score(df: DataFrame, probability: str = "ml_bad_outcome_probability_8w") -> DataFrame:
    """Blend of the scorecard with 100 x (1 - p); final tier, action and rate follow the blend."""
    step = df.withColumn("ml_health_score", F.lit(100.0) * (F.lit(1.0) - F.col(probability))).withColumn(
        "capital_ready_score",
        round2_half_even(F.lit(RULE_WEIGHT) * F.col("capital_ready_rule_score") + F.lit(ML_WEIGHT) * F.col("ml_health_score")),
    )
    step = step.withColumn("final_tier", tier_expr("capital_ready_score"))
    return step.select(
        "*",
        action_expr("final_tier").alias("final_credit_action"),
        advance_rate_expr("final_tier").alias("final_advance_rate"),
    )


def scorecard(df: DataFrame) -> DataFrame:
    """Sub-scores, rule score and credit decision on a panel with the six signal inputs."""
    return with_credit_decision(with_rule_score(with_signal_scores(df)))
