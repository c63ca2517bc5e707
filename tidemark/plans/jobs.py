"""The whole batch jobs: build the labelled scoring panel; train, evaluate and publish scores.

``build_scoring_panel`` writes the panel (partitioned by week, so a refresh rewrites only
the weeks it changes) and its profile. ``train_and_publish_scores`` reads that stored panel
back with an explicit schema, fits on the train split only, and publishes the latest week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import evaluation as E
from tidemark.operators import labels as L
from tidemark.operators import risk as R
from tidemark.operators import scorecard as S
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.sources import tables as io

PANEL_DDL = (
    "company_id string, week_start date, gross_revenue double, net_revenue double, cancellation_amount double, "
    "invoice_count bigint, cancellation_count bigint, active_customers bigint, units_sold bigint, "
    "top_customer_revenue double, top_customer_concentration double, cancellation_rate double, "
    "rolling_4w_revenue double, mrr double, arr double, mrr_change_pct double, active_customer_change_pct double, "
    "acceptance_rate double, regeneration_rate double, session_count bigint, session_duration_change_pct double, "
    "active_users bigint, events_per_session double, champion_user_rate double, frustration_score double, "
    "support_ticket_count bigint, company_segment string, output_acceptance_score double, engagement_score double, "
    "sentiment_score double, champion_user_score double, mrr_trend_score double, concentration_score double, "
    "retention_score double, capital_ready_rule_score double, rule_tier int, credit_action string, "
    "advance_rate_applied double, mrr_change_next_4w double, mrr_change_next_8w double, mrr_change_next_12w double, "
    "active_customer_change_next_4w double, active_customer_change_next_8w double, "
    "active_customer_change_next_12w double, future_cancel_ratio_4w double, future_cancel_ratio_8w double, "
    "future_cancel_ratio_12w double, label_available_4w boolean, label_available_8w boolean, "
    "label_available_12w boolean, bad_outcome_4w int, bad_outcome_8w int, bad_outcome_12w int, "
    "is_trainable_8w boolean"
)
_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
}
PANEL_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind in (field.split() for field in PANEL_DDL.split(", "))]
)
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]

PUBLISHED_COLUMNS = [
    "company_id",
    "week_start",
    "mrr",
    "arr",
    "capital_ready_rule_score",
    "ml_bad_outcome_probability_8w",
    "ml_health_score",
    "capital_ready_score",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
    "acceptance_rate",
    "session_duration_change_pct",
    "champion_user_rate",
    "frustration_score",
    "top_customer_concentration",
    "mrr_change_pct",
]
TARGET = "bad_outcome_8w"

# Everything that scoring needs: fill values, scaling, segments and coefficients.
SAVED_MODEL = (
    "model_type string, features array<string>, target string, train_end string, validation_end string, "
    "numeric array<string>, medians map<string,double>, means map<string,double>, scales map<string,double>, "
    "categories array<string>, indicator_names array<string>, coefficients map<string,double>, intercept double"
)
KEY = ["company_id", "week_start"]
SCORE_COLUMNS = [
    *KEY,
    "capital_ready_rule_score",
    "ml_bad_outcome_probability_8w",
    "ml_health_score",
    "capital_ready_score",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
]


def panel_columns(labelled: DataFrame) -> DataFrame:
    return labelled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA.fields])


def write_panel(panel: DataFrame, path: str) -> None:
    panel.repartition("week_start").write.mode("overwrite").partitionBy("week_start").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def build_scoring_panel(spark: SparkSession, pipeline: ScoringPipeline, panel_path: str, profile_path: str) -> DataFrame:
    """Invoice lines and events to the labelled panel; writes it and its profile."""
    panel = panel_columns(pipeline.labelled_panel)
    write_panel(panel, panel_path)
    stored = read_panel(spark, panel_path)
    io.write_json_report(L.dataset_profile(stored), profile_path)
    return stored


def train_and_publish_scores(
    spark: SparkSession,
    panel_path: str,
    latest_path: str,
    metrics_path: str,
    model_path: str,
) -> DataFrame:
    """Fit the 8-week logistic model on the stored panel and publish the blended latest week."""
    panel = read_panel(spark, panel_path)
    trainable = L.trainable_rows(panel)
    bounds = R.split_bounds(trainable)
    rows = trainable.withColumn("split", R.split_column(bounds))
    train = rows.where(F.col("split") == "train")
    prep = R.fit_feature_prep(train)
    fit = R.fit_logistic(prep.transform(train, [*KEY, TARGET]), prep, TARGET)

    fit.model.write().overwrite().save(model_path + "/model")
    meta = spark.createDataFrame(
        [
            (
                "logistic_regression", prep.feature_names, TARGET, str(bounds.train_end), str(bounds.val_end),
                prep.numeric, prep.medians, prep.means, prep.scales, prep.categories, prep.indicator_names,
                fit.coefficients, fit.intercept,
            )
        ],
        SAVED_MODEL,
    )
    io.write_json_report(meta, model_path + "/metadata")

    probability = R.probability_expr(prep, fit)
    evaluated = rows.select(*KEY, "split", probability.alias("s"), F.col(TARGET).alias("y"))
    io.write_json_report(E.split_metrics(evaluated), metrics_path)

    scored = S.with_blended_score(panel.withColumn("ml_bad_outcome_probability_8w", probability))
    latest = scored.where(F.col("week_start") == panel.select(F.max("week_start")).scalar()).select(*PUBLISHED_COLUMNS)
    written = io.write_table(latest, latest_path)
    return written.orderBy(F.col("final_tier").asc(), F.col("capital_ready_score").desc(), F.col("company_id").asc())


def load_published_model(spark: SparkSession, model_path: str):
    """The saved 8-week model and its metadata row (type, features, target, split ends)."""
    from pyspark.ml.classification import LogisticRegressionModel

    meta = spark.read.schema(SAVED_MODEL).json(model_path + "/metadata").first()
    return LogisticRegressionModel.load(model_path + "/model"), meta


def score_with_saved_model(spark: SparkSession, panel: DataFrame, model_path: str, scores_path: str) -> DataFrame:
    """Score every row of ``panel`` with a saved model, without fitting anything, and write the scores.

    A segment that the model doesn't know has no indicator set. Raises ``ValueError`` with the names
    of the features that the panel lacks.
    """
    meta = spark.read.schema(SAVED_MODEL).json(model_path + "/metadata").first()
    missing = [c for c in [*meta.numeric, R.CATEGORY] if c not in panel.columns]
    if missing:
        raise ValueError(f"the panel lacks features of the saved model: {', '.join(missing)}")
    prep = R.FeaturePrep(meta.numeric, meta.medians, meta.means, meta.scales, meta.categories, meta.indicator_names)
    fit = R.LogisticFit(meta.features, meta.coefficients, meta.intercept)
    scored = S.with_blended_score(panel.withColumn("ml_bad_outcome_probability_8w", R.probability_expr(prep, fit)))
    return io.write_table(scored.select(*SCORE_COLUMNS), scores_path)
