"""Queries that look back: sessions, cohorts, drift, score changes, offers and the replay of the risk
model. One function of ``(spark, data_dir)`` each, as in ``queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import evaluation as E
from tidemark.operators import portfolio as P
from tidemark.operators import risk as R
from tidemark.operators import signals as G
from tidemark.operators import underwriting as U
from tidemark.operators.audits import event_mapping_gaps as gaps_of
from tidemark.operators.audits import mrr_change_drivers as changes_of
from tidemark.operators.audits import score_versions as versions_of
from tidemark.operators.backtest import walk_forward
from tidemark.operators.drift import feature_drift as drift_of
from tidemark.operators.labels import MIN_MRR, trainable_rows
from tidemark.operators.lead_times import signal_lead_times as lead_times_of
from tidemark.operators.sessions import customer_cohorts as cohorts_of
from tidemark.operators.sessions import user_sessions as sessions_of
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.plans.queries import KEY, folder_output
from tidemark.session import cut_lineage
from tidemark.sources import tables as io


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user, found from the times of their events."""
    return sessions_of(ScoringPipeline.from_dir(spark, data_dir).events)


def signals_by_week_rule(spark: SparkSession, data_dir: str, week_rule: str = "W-SAT") -> DataFrame:
    """The weekly behavioural signals for weeks that end on the day the rule names."""
    p = ScoringPipeline.from_dir(spark, data_dir)
    return G.weekly_signals_per_company(p.events, p.mappings, week_rule).select(*G.SIGNAL_FIELDS)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers, and how much of their revenue, each company keeps month by month."""
    stage = ScoringPipeline.from_dir(spark, data_dir).financial
    return cohorts_of(stage.revenue, stage.assignment)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's inputs have moved from the training rows, week by week."""
    panel = ScoringPipeline.from_dir(spark, data_dir).materialized_panel
    rows = trainable_rows(panel)
    bounds = R.split_bounds(rows)
    current = panel.where((F.col("mrr") >= MIN_MRR) & (F.col("week_start") > F.lit(bounds.train_end)))
    return drift_of(rows.where(R.split_column(bounds) == "train"), current, R.NUMERIC_FEATURES)


def application_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """An offer for each credit application; behavioural data count only with consent."""
    p = ScoringPipeline.from_dir(spark, data_dir)
    offers = U.application_offers(P.application_records(p.applications, p.names), p.latest_scores)
    return io.write_table(offers, folder_output(spark, data_dir, "tables", "application_offers"))


def score_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each signal contributed to each company's weekly change of score."""
    return U.score_change_drivers(ScoringPipeline.from_dir(spark, data_dir).scored_panel)


def credit_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How companies of each credit tier fared afterwards, and what advances were exposed."""
    return U.credit_tier_outcomes(ScoringPipeline.from_dir(spark, data_dir).labelled_panel)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk that each week's model would have shown, beside the scorecard's and the outcome."""
    panel = ScoringPipeline.from_dir(spark, data_dir).materialized_panel
    scored = cut_lineage(
        walk_forward(panel).select(
            *KEY,
            "training_rows",
            F.col("probability").alias("ml_bad_outcome_probability_8w"),
            ((F.lit(100.0) - F.col("capital_ready_rule_score")) / F.lit(100.0)).alias("rule_risk"),
            F.when(F.col("is_trainable_8w"), F.col("bad_outcome_8w")).alias("bad_outcome_8w"),
        )
    )
    risks = F.array(*(F.struct(F.lit(name).alias("split"), F.col(c).alias("s")) for name, c in (("model", "ml_bad_outcome_probability_8w"), ("scorecard", "rule_risk"))))
    known = scored.where("bad_outcome_8w is not null").select(*KEY, F.col("bad_outcome_8w").alias("y"), F.explode(risks).alias("risk")).select(*KEY, "y", "risk.*")
    metrics = E.group_metrics(known)
    io.write_json_report(metrics.withColumnRenamed("split", "predictor"), folder_output(spark, data_dir, "reports", "walk_forward_metrics"))
    return scored


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well risk models on financial, behavioural or all features predict, split by split.

    Features are prepared once, and each model is fitted on its columns of the prepared rows.
    """
    panel = ScoringPipeline.from_dir(spark, data_dir).materialized_panel
    rows = trainable_rows(panel)
    rows = rows.withColumn("split", R.split_column(R.split_bounds(rows)))
    train = rows.where("split = 'train'")
    prep = R.fit_feature_prep(train)
    prepared = cut_lineage(prep.transform(train, ["bad_outcome_8w"]))
    sets = {
        "financial": prep.restricted(R.FINANCIAL_FEATURES),
        "behavioral": prep.restricted(R.BEHAVIORAL_FEATURES),
        "financial_behavioral": prep.restricted(R.FINANCIAL_FEATURES + R.BEHAVIORAL_FEATURES),
        "all": prep,
    }
    risks = F.array(*(F.struct(F.lit(name).alias("feature_set"), R.probability_expr(part, R.fit_logistic(prepared, part, "bad_outcome_8w")).alias("s")) for name, part in sets.items()))
    scored = rows.select(*KEY, "split", F.col("bad_outcome_8w").alias("y"), F.explode(risks).alias("risk")).select(*KEY, "split", "y", "risk.*")
    return E.split_metrics(cut_lineage(scored), *sets)


def mrr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, returning, growing, shrinking and lost customers behind each change of MRR."""
    stage = ScoringPipeline.from_dir(spark, data_dir).financial
    return changes_of(stage.partials, stage.assignment, stage.grid)


def score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which score, tier and action were known for each company and week at any time."""
    p = ScoringPipeline.from_dir(spark, data_dir)
    return versions_of(p.scoring_panel, p.feedback)


def event_mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names that go uncounted, or that a mapping names in vain."""
    p = ScoringPipeline.from_dir(spark, data_dir)
    return gaps_of(p.classified_events, p.resolved_mappings)


def signal_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each behavioural signal foretells the change of MRR, by weeks between them."""
    return lead_times_of(ScoringPipeline.from_dir(spark, data_dir).scoring_panel)
