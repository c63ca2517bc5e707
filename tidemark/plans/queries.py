"""One function per query: ``(spark, data_dir) -> DataFrame`` over the tables in ``data_dir``.

``data_dir`` holds one table per input (``invoice_lines.parquet`` and so on). Jobs that
write tables or reports write them below the session's shared folder.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ranking import global_position
from tidemark.operators import evaluation as E
from tidemark.operators import financials as FN
from tidemark.operators import labels as L
from tidemark.operators import portfolio as P
from tidemark.operators import risk as R
from tidemark.operators import scorecard as S
from tidemark.operators import signals as G
from tidemark.operators.panel import SCORING_PANEL_COLUMNS
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.session import output_path
from tidemark.sources import tables as io

KEY = ["company_id", "week_start"]
DENSE_COLUMNS = ["company_id", "week_start", *FN.MEASURES]
IDENTITY_NOTE = "Borrower company formed from invoice customers; signals from its own event mapping."


def folder_output(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path of its own for the outputs that belong to each input folder."""
    return output_path(spark, f"{zlib.crc32(data_dir.encode()):08x}", *parts)


def _pipe(spark: SparkSession, data_dir: str) -> ScoringPipeline:
    return ScoringPipeline.from_dir(spark, data_dir)


# sources and cleaning ---------------------------------------------------------------------
def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.scan_transactions(spark, _pipe(spark, data_dir).inputs.invoice_lines)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial.clean


def invoice_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = FN.invoice_line_rejects(_pipe(spark, data_dir).invoice_lines)
    return io.write_table(rejects, folder_output(spark, data_dir, "quarantine", "invoice_lines"))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial.revenue.select(*FN.LINE_REVENUE_COLUMNS)


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.week_bucket(_pipe(spark, data_dir).financial.clean)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial.customers.select("customer_id", "gross_revenue", "revenue_rank")


def assign_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial.assignment.select("customer_id", "gross_revenue", "revenue_rank", "company_id")


# financial panel ---------------------------------------------------------------------------
def weekly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial.weekly.select(*DENSE_COLUMNS)


def top_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial.weekly.select(*KEY, "top_customer_revenue")


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial_panel.select(*DENSE_COLUMNS)


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial_panel.select(*KEY, "top_customer_concentration", "cancellation_rate")


def mrr_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial_panel.select(*KEY, "rolling_4w_revenue", "mrr", "arr")


def mrr_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial_panel.select(*KEY, "mrr", "mrr_change_pct")


def active_customer_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial_panel.select(*KEY, "active_customers", "active_customer_change_pct")


def stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).financial_panel.select(*KEY, "current_pressure")


def latest_mrr_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which companies have the highest MRR in the latest week, and how fast is it changing?"""
    p = _pipe(spark, data_dir)
    latest = p.financial_panel.where(F.col("week_start") == p.latest_week)
    ranked = global_position(latest, [F.col("mrr").desc(), F.col("company_id").asc()])
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "company_id",
        "week_start",
        "mrr",
        "arr",
        "mrr_change_pct",
        "active_customer_change_pct",
    )


# behavioural signals ----------------------------------------------------------------------
def event_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).resolved_mappings


def events_in_range(
    spark: SparkSession,
    data_dir: str,
    company_id: str = "co_017",
    start: str = "2023-06-05 00:00:00",
    end: str = "2023-07-03 00:00:00",
) -> DataFrame:
    ev = _pipe(spark, data_dir).events
    ts = F.col("timestamp")
    return ev.where(
        (F.col("company_id") == F.lit(company_id))
        & (ts >= F.to_timestamp_ntz(F.lit(start)))
        & (ts < F.to_timestamp_ntz(F.lit(end)))
    ).select("company_id", "user_id", "event_name", "timestamp", "duration_seconds")


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = G.event_rejects(_pipe(spark, data_dir).events)
    return io.write_table(rejects, folder_output(spark, data_dir, "quarantine", "product_events"))


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).classified_events.select(*G.CLASSIFIED_COLUMNS)


def weekly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).weekly_events.select(
        *KEY, "total_events", "session_count", "accepted_count", "rejected_count", "active_users"
    )


def champion_user_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).weekly_events.select(*KEY, "users_with_sessions", "champion_users", "champion_user_rate")


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).weekly_events.select(*KEY, "avg_session_duration")


def session_duration_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).signals.select(*KEY, "session_duration_change_pct")


def signals_per_company_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).signals.select(*G.SIGNAL_FIELDS)


def weekly_signals(spark: SparkSession, data_dir: str, company_id: str = "co_017") -> DataFrame:
    p = _pipe(spark, data_dir)
    return G.weekly_signals_one_mapping(p.events, p.mappings, company_id).select(*G.SIGNAL_FIELDS)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.approx_active_users(_pipe(spark, data_dir).events)


def connector_signals_export(spark: SparkSession, data_dir: str, identity_note: str = IDENTITY_NOTE) -> DataFrame:
    """Whole connector job: events and mappings to the eleven-column signals table, written."""
    p = _pipe(spark, data_dir)
    signals = p.signals.select(*G.SIGNAL_FIELDS)
    G.check_output_contract(signals, p.resolved_mappings)
    export = G.connector_export(signals, p.resolved_mappings, identity_note)
    return io.write_table(export, folder_output(spark, data_dir, "tables", "behavioral_signals"))


def mean_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mean_acceptance(_pipe(spark, data_dir).signals)


# scoring panel and scorecard ---------------------------------------------------------------
def scoring_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).scoring_panel.select(*SCORING_PANEL_COLUMNS)


def signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).scored_panel.select(*KEY, *S.SIGNAL_SCORE_COLUMNS)


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).scored_panel.select(*KEY, "capital_ready_rule_score")


def credit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).scored_panel.select(
        *KEY, "capital_ready_rule_score", "rule_tier", "credit_action", "advance_rate_applied", "tier_label"
    )


# labels -------------------------------------------------------------------------------------
def forward_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = L.with_labels(_pipe(spark, data_dir).financial_panel)
    return lab.select(
        *KEY,
        *[f"mrr_change_next_{h}w" for h in L.HORIZONS],
        *[f"active_customer_change_next_{h}w" for h in L.HORIZONS],
    )


def forward_cancel_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = L.with_labels(_pipe(spark, data_dir).financial_panel)
    return lab.select(*KEY, *[f"future_cancel_ratio_{h}w" for h in L.HORIZONS])


def label_available(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = L.with_labels(_pipe(spark, data_dir).financial_panel)
    return lab.select(*KEY, *[f"label_available_{h}w" for h in L.HORIZONS], "is_trainable_8w")


def bad_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = L.with_labels(_pipe(spark, data_dir).financial_panel)
    return lab.select(*KEY, *[f"bad_outcome_{h}w" for h in L.HORIZONS])


def forward_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = L.with_forward_stress(L.with_labels(_pipe(spark, data_dir).financial_panel))
    return lab.select(*KEY, "future_pressure")


def trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = L.trainable_rows(_pipe(spark, data_dir).labelled_panel)
    return rows.select(*KEY, "mrr", "capital_ready_rule_score", "bad_outcome_8w")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = L.dataset_profile(L.with_labels(_pipe(spark, data_dir).financial_panel))
    return io.write_json_report(profile, folder_output(spark, data_dir, "reports", "dataset_profile"))


# portfolio ----------------------------------------------------------------------------------
def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = P.order_latest(_pipe(spark, data_dir).latest_scores.select(*P.LATEST_SCORE_COLUMNS))
    written = io.write_table(latest, folder_output(spark, data_dir, "tables", "latest_scores"))
    return P.order_latest(written)


def _records(p: ScoringPipeline) -> DataFrame:
    enriched = P.enrich_names(p.companies, p.names)
    return P.score_records(p.latest_scores, enriched, p.resolved_mappings)


def enrich_names(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return P.enrich_names(p.companies, p.names)


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(_pipe(spark, data_dir))


def trend_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard score record of every company for every week, oldest week first."""
    p = _pipe(spark, data_dir)
    records = P.score_records(p.scored_panel, P.enrich_names(p.companies, p.names), p.resolved_mappings)
    rest = [c for c in records.columns if c != "company_id"]
    return records.select("company_id", F.col("scoring_date").alias("week_start"), *rest).orderBy("week_start")


def ranked_scores(spark: SparkSession, data_dir: str, key: str = "score", direction: str = "desc") -> DataFrame:
    return P.ranked_scores(_records(_pipe(spark, data_dir)), key, direction)


def search_scores(spark: SparkSession, data_dir: str, query: str = "lab", action: str = "All") -> DataFrame:
    return P.search_scores(_records(_pipe(spark, data_dir)), query, action)


def company_score(spark: SparkSession, data_dir: str, company_id: str = "co_017") -> DataFrame:
    return P.company_score(_records(_pipe(spark, data_dir)), company_id)


def company_trend(spark: SparkSession, data_dir: str, company_id: str = "co_017") -> DataFrame:
    return P.company_trend(_pipe(spark, data_dir).scored_panel, company_id)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.portfolio_summary(_pipe(spark, data_dir).latest_scores)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.segment_summary(_pipe(spark, data_dir).latest_scores)


def portfolio_summary_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.portfolio_summary_by_week(_pipe(spark, data_dir).scored_panel)


def advance_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.advance_amount(_pipe(spark, data_dir).latest_scores)


def behavioral_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.behavioral_lift(_pipe(spark, data_dir).latest_scores)


def advance_capacity_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.advance_capacity_by_tier(_pipe(spark, data_dir).latest_scores)


def score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.score_band(_pipe(spark, data_dir).latest_scores)


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.tier_migration(_pipe(spark, data_dir).scored_panel)


def signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.signal_breakdown(_records(_pipe(spark, data_dir)))


def weakest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weakest_signals(_records(_pipe(spark, data_dir)))


def recommended_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.recommended_focus(_records(_pipe(spark, data_dir)))


def behavioral_records(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    export = G.connector_export(p.signals.select(*G.SIGNAL_FIELDS), p.resolved_mappings, IDENTITY_NOTE)
    enriched = P.enrich_names(p.companies, p.names)
    return P.behavioral_records(export, enriched)


def financial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    enriched = P.enrich_names(p.companies, p.names)
    return P.financial_records(p.scored_panel, enriched)


def top_company_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return P.top_company_trends(p.latest_scores, p.scored_panel)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.report_columns(_pipe(spark, data_dir).latest_scores)


def application_records(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return P.application_records(p.applications, p.names)


def application_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return P.application_kpis(P.application_records(p.applications, p.names))


def application_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return P.application_queue(P.application_records(p.applications, p.names), p.latest_scores)


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five serving tables as CSV, loads them back as typed, named records, and
    returns one row: the portfolio summary of the score records and each table's row count."""
    from tidemark.sources import serving

    p = _pipe(spark, data_dir)
    # Three tables read the scored panel: it is written once and read back by each.
    panel = p.materialized_panel
    latest = panel.where(F.col("week_start") == panel.select(F.max("week_start")).scalar())
    enriched = P.enrich_names(p.companies, p.names)
    export = G.connector_export(p.signals.select(*G.SIGNAL_FIELDS), p.resolved_mappings, IDENTITY_NOTE)
    tables = {
        "score_records": P.score_records(latest, enriched, p.resolved_mappings),
        "trend_records": P.trend_records(panel, enriched),
        "application_records": P.application_records(p.applications, p.names),
        "behavioral_records": P.behavioral_records(export, enriched),
        "financial_records": P.financial_records(panel, enriched),
    }
    paths = serving.write_serving_tables(tables, folder_output(spark, data_dir, "serving"))
    loaded = serving.load_serving_tables(spark, paths, p.names)
    scores = loaded["score_records"].select(
        "arr",
        "mrr",
        F.col("capital_ready_score").alias("capital_ready_rule_score"),
        F.col("final_tier").alias("rule_tier"),
        F.col("final_credit_action").alias("credit_action"),
    )
    # Each table's size is a scalar subquery beside the one-row summary.
    counts = [df.select(F.count(F.lit(1))).scalar().alias(f"{name}_rows") for name, df in loaded.items()]
    return P.portfolio_summary(scores).select("*", *counts)


# models and evaluation ---------------------------------------------------------------------
def _trainable_with_split(p: ScoringPipeline, horizon: int = L.TRAIN_HORIZON):
    rows = L.trainable_rows(p.materialized_panel, horizon)
    bounds = R.split_bounds(rows)
    return rows.withColumn("split", R.split_column(bounds)), bounds


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _trainable_with_split(_pipe(spark, data_dir))
    return R.time_split_summary(rows)


def _fitted(p: ScoringPipeline, horizon: int = L.TRAIN_HORIZON):
    rows, bounds = _trainable_with_split(p, horizon)
    prep = R.fit_feature_prep(rows.where(F.col("split") == "train"))
    return rows, prep, bounds


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, prep, _ = _fitted(_pipe(spark, data_dir))
    wide = prep.transform(rows, [*KEY, "split"])
    return R.long_features(wide, prep, [*KEY, "split"])


def approx_feature_medians(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate train medians per feature (percentile sketch), with exact value counts."""
    rows, _ = _trainable_with_split(_pipe(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in R.NUMERIC_FEATURES])
    long = train.select(F.explode(pairs).alias("p")).select("p.feature", "p.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    accuracy = int(round(1.0 / relative_error))
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("x", 0.5, accuracy).alias("median_approx"),
    )


def _save_model_metadata(spark: SparkSession, path: str, model_type: str, features: list[str], target: str) -> None:
    meta = spark.createDataFrame([(model_type, features, target)], "model_type string, features array<string>, target string")
    io.write_json_report(meta, path + "/metadata")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, prep, _ = _fitted(_pipe(spark, data_dir))
    train = prep.transform(rows.where(F.col("split") == "train"), [*KEY, "bad_outcome_8w"])
    fit = R.fit_logistic(train, prep, "bad_outcome_8w")
    path = folder_output(spark, data_dir, "models", "logistic_8w")
    fit.model.write().overwrite().save(path + "/model")
    _save_model_metadata(spark, path, "logistic_regression", prep.feature_names, "bad_outcome_8w")
    return R.coefficient_table(spark, fit)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, prep, _ = _fitted(_pipe(spark, data_dir))
    wide = prep.transform(rows, [*KEY, "split", "bad_outcome_8w"])
    model, assembler = R.fit_boosted_trees(wide, prep, "bad_outcome_8w")
    path = folder_output(spark, data_dir, "models", "boosted_trees_8w")
    model.write().overwrite().save(path + "/model")
    _save_model_metadata(spark, path, "gbt_classifier", prep.feature_names, "bad_outcome_8w")
    return R.gbt_probability(model, assembler, wide, [*KEY, "split"])


def _predicted_panel(p: ScoringPipeline, horizon: int = L.TRAIN_HORIZON, column: str = "ml_bad_outcome_probability_8w"):
    rows, prep, bounds = _fitted(p, horizon)
    label = f"bad_outcome_{horizon}w"
    train = prep.transform(rows.where(F.col("split") == "train"), [*KEY, label])
    fit = R.fit_logistic(train, prep, label)
    scored = p.materialized_panel.withColumn(column, R.probability_expr(prep, fit))
    return scored, rows, prep, fit, bounds


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, *_ = _predicted_panel(_pipe(spark, data_dir))
    return scored.select(*KEY, "ml_bad_outcome_probability_8w")


BLEND_COLUMNS = [
    "company_id",
    "week_start",
    "capital_ready_rule_score",
    "ml_bad_outcome_probability_8w",
    "ml_health_score",
    "capital_ready_score",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
    "advance_rate_applied",
]


def blended_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, *_ = _predicted_panel(_pipe(spark, data_dir))
    return S.with_blended_score(scored).select(*BLEND_COLUMNS)


def multi_horizon_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    panel = p.materialized_panel
    latest = panel.where(F.col("week_start") == panel.select(F.max("week_start")).scalar())
    cols = []
    for h in L.HORIZONS:
        rows, prep, _ = _fitted(p, h)
        label = f"bad_outcome_{h}w"
        fit = R.fit_logistic(prep.transform(rows.where(F.col("split") == "train"), [*KEY, label]), prep, label)
        cols.append(R.probability_expr(prep, fit).alias(f"risk_{h}w"))
    return latest.select(*KEY, *cols)


def _rule_rows(p: ScoringPipeline) -> DataFrame:
    rows, _ = _trainable_with_split(p)
    return rows.select(
        *KEY,
        "split",
        ((F.lit(100.0) - F.col("capital_ready_rule_score")) / F.lit(100.0)).alias("s"),
        F.col("bad_outcome_8w").alias("y"),
    )


def rule_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(_rule_rows(_pipe(spark, data_dir)))


def rule_score_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_precision(_rule_rows(_pipe(spark, data_dir)))


def rule_split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = E.split_metrics(_rule_rows(_pipe(spark, data_dir)))
    return io.write_json_report(metrics, folder_output(spark, data_dir, "reports", "rule_split_metrics"))


# whole jobs -----------------------------------------------------------------------------------
def build_scoring_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.plans import jobs

    return jobs.build_scoring_panel(
        spark, _pipe(spark, data_dir), folder_output(spark, data_dir, "tables", "scoring_panel"), folder_output(spark, data_dir, "reports", "dataset_profile")
    )


def train_and_publish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.plans import jobs

    panel_path = folder_output(spark, data_dir, "tables", "scoring_panel")
    jobs.build_scoring_panel(spark, _pipe(spark, data_dir), panel_path, folder_output(spark, data_dir, "reports", "dataset_profile"))
    return jobs.train_and_publish_scores(
        spark,
        panel_path,
        folder_output(spark, data_dir, "tables", "published_scores"),
        folder_output(spark, data_dir, "reports", "model_metrics"),
        folder_output(spark, data_dir, "models", "risk_8w"),
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the risk model, then score the whole stored panel from the saved files alone."""
    from tidemark.plans import jobs

    train_and_publish_scores(spark, data_dir)
    panel = jobs.read_panel(spark, folder_output(spark, data_dir, "tables", "scoring_panel"))
    return jobs.score_with_saved_model(spark, panel, folder_output(spark, data_dir, "models", "risk_8w"), folder_output(spark, data_dir, "tables", "saved_model_scores"))


# streams --------------------------------------------------------------------------------------
def invoice_stream_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.streaming import jobs as streams

    p = _pipe(spark, data_dir)
    return streams.invoice_stream_financials(spark, p.inputs.invoice_lines, folder_output(spark, data_dir, "streams"))


def events_stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.streaming import jobs as streams

    p = _pipe(spark, data_dir)
    return streams.events_stream_signals(spark, p.inputs.product_events, p.inputs.event_mappings, folder_output(spark, data_dir, "streams"))


# model evaluation and assignment balance ------------------------------------------------------
def model_split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, positive rate, AUC, average precision and Brier score of the logistic model."""
    _, rows, prep, fit, _ = _predicted_panel(_pipe(spark, data_dir))
    evaluated = rows.select(*KEY, "split", R.probability_expr(prep, fit).alias("s"), F.col("bad_outcome_8w").alias("y"))
    return E.split_metrics(evaluated)


def company_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, lifetime gross revenue and revenue share of each borrower company."""
    return FN.company_balance(_pipe(spark, data_dir).financial.assignment)
