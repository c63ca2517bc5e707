"""Offers for credit applications, and what moved the scores that they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import round2_half_even
from tidemark.operators.financials import company_window
from tidemark.operators.labels import HORIZONS, MIN_MRR
from tidemark.operators.portfolio import BREAKDOWN, advance_amount_expr
from tidemark.operators.scorecard import ADVANCE_RATES, CREDIT_ACTIONS, RULE_WEIGHTS


def application_offers(records: DataFrame, latest: DataFrame) -> DataFrame:
    """An offer for each application.

    The score of the applicant's company rests on behavioural data, so it only counts with consent;
    without it, a known company is offered a review. Unknown companies are declined.
    """
    scores = latest.select("company_id", F.col("arr").alias("measured_arr"), "capital_ready_rule_score", "rule_tier", "credit_action", "advance_rate_applied", F.lit(True).alias("known"))
    unknown, consent = F.col("known").isNull(), F.coalesce("behavioral_consent", F.lit(False))

    def term(declined: object, scored: str, review: object):
        return F.when(unknown, F.lit(declined)).when(consent, F.col(scored)).otherwise(F.lit(review))

    return records.join(scores, "company_id", "left").select(
        "application_id",
        "company_id",
        "company_name",
        "arr",
        "measured_arr",
        "behavioral_consent",
        term(0.0, "capital_ready_rule_score", None).alias("capital_ready_score"),
        term(4, "rule_tier", None).cast("int").alias("final_tier"),
        term(CREDIT_ACTIONS[3], "credit_action", CREDIT_ACTIONS[2]).alias("final_credit_action"),
        term(ADVANCE_RATES[3], "advance_rate_applied", ADVANCE_RATES[2]).alias("final_advance_rate"),
    ).withColumn("advance_amount", advance_amount_expr(F.col("arr"), F.col("final_advance_rate")))


def score_change_drivers(scored_panel: DataFrame) -> DataFrame:
    """One row per company, week with a week before it, and signal: its share of the score's change."""
    weights, w = dict(RULE_WEIGHTS), company_window()
    columns = [column for _, _, column in BREAKDOWN]
    before = scored_panel.select("company_id", "week_start", "capital_ready_rule_score", *columns, *(F.lag(c).over(w).alias(f"previous_{c}") for c in ["capital_ready_rule_score", *columns]))
    signals = F.array(
        *(
            F.struct(F.lit(key).alias("signal_key"), F.col(f"previous_{c}").alias("previous_value"), F.col(c).alias("current_value"), (F.lit(weights[c]) * (F.col(c) - F.col(f"previous_{c}"))).alias("contribution"))
            for key, _, c in BREAKDOWN
        )
    )
    change = round2_half_even(F.col("capital_ready_rule_score") - F.col("previous_capital_ready_rule_score"))
    rows = before.where("previous_capital_ready_rule_score is not null")
    return rows.select("company_id", "week_start", F.explode(signals).alias("signal"), change.alias("score_change")).select("company_id", "week_start", "signal.*", "score_change")


def credit_tier_outcomes(labelled_panel: DataFrame) -> DataFrame:
    """How often companies of each tier deteriorated within each horizon, and the advances exposed."""
    horizons = F.array(*(F.struct(F.lit(h).alias("horizon_weeks"), F.col(f"label_available_{h}w").alias("known"), F.col(f"bad_outcome_{h}w").alias("bad")) for h in HORIZONS))
    advance = F.round(advance_amount_expr(F.col("arr"), F.col("advance_rate_applied")) * 100).cast("long")
    rows = labelled_panel.where(F.col("mrr") >= MIN_MRR).select("rule_tier", advance.alias("cents"), F.explode(horizons).alias("h")).select("rule_tier", "cents", "h.*").where("known")
    found = rows.groupBy("horizon_weeks", "rule_tier").agg(
        F.count("*").alias("company_weeks"), F.avg(F.col("bad").cast("double")).alias("bad_rate"), F.sum("cents").alias("total"), F.sum(F.when(F.col("bad") == 1, F.col("cents"))).alias("at_risk")
    )
    tiers = rows.sparkSession.range(1).select(F.explode(F.lit(list(HORIZONS))).alias("horizon_weeks"), F.lit([1, 2, 3, 4]).alias("tiers")).select("horizon_weeks", F.explode("tiers").alias("rule_tier"))
    amounts = [(F.coalesce(c, F.lit(0)) / 100.0).cast("double").alias(name) for c, name in (("total", "advance_total"), ("at_risk", "advance_at_risk"))]
    return tiers.join(found, ["horizon_weeks", "rule_tier"], "left").select("horizon_weeks", "rule_tier", F.coalesce("company_weeks", F.lit(0)).cast("long").alias("company_weeks"), "bad_rate", *amounts)
