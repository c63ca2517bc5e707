"""The company-week scoring panel: financial panel plus behaviour, feedback and segment.

Every input joined here is already at (company, week) or company grain, so these joins are
between small tables (companies x weeks) and never touch raw lines or events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KEY = ["company_id", "week_start"]

SCORING_PANEL_COLUMNS = [
    "company_id",
    "week_start",
    "gross_revenue",
    "net_revenue",
    "cancellation_amount",
    "invoice_count",
    "active_customers",
    "top_customer_concentration",
    "cancellation_rate",
    "mrr",
    "arr",
    "mrr_change_pct",
    "active_customer_change_pct",
    "acceptance_rate",
    "regeneration_rate",
    "session_count",
    "session_duration_change_pct",
    "active_users",
    "events_per_session",
    "champion_user_rate",
    "frustration_score",
    "support_ticket_count",
    "company_segment",
]


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """The latest report per company-week (ties: larger frustration score, then ticket count)."""
    pick = F.max_by(
        F.struct("frustration_score", "support_ticket_count"),
        F.struct("reported_at", "frustration_score", "support_ticket_count"),
    )
    return (
        feedback.where(F.col("company_id").isNotNull() & F.col("week_start").isNotNull())
        .groupBy(*KEY)
        .agg(pick.alias("_fb"))
        .select(*KEY, F.col("_fb.frustration_score").alias("frustration_score"), F.col("_fb.support_ticket_count").alias("support_ticket_count"))
    )


def scoring_panel(financial: DataFrame, signals: DataFrame, feedback: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per financial panel row; behaviour and feedback are NULL where absent."""
    sig = signals.select(
        *KEY,
        "acceptance_rate",
        "session_count",
        "session_duration_change_pct",
        "active_users",
        "events_per_session",
        "champion_user_rate",
    )
    segments = profiles.select("company_id", "company_segment").dropDuplicates(["company_id"])
    joined = (
        financial.join(sig, KEY, "left")
        .join(latest_feedback(feedback), KEY, "left")
    )
    joined = joined.join(segments, "company_id", "left")
    return joined.withColumn("regeneration_rate", F.lit(1.0) - F.col("acceptance_rate"))
