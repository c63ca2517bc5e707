"""The five serving tables of the dashboard: written as header CSV, read back as typed records.

The dashboard loads score, trend, application, behavioural and financial records from CSV
files whose cells are all text. ``write_serving_tables`` writes them (overwriting); the
``*_records`` readers parse the text with the rules of ``tidemark.functions.coerce`` and add
display names from the name map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import coerce as C
from tidemark.operators.portfolio import DEMO_CATEGORY, chosen_names

SERVING_TABLES = ["score_records", "trend_records", "application_records", "behavioral_records", "financial_records"]


def read_serving_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV as text columns: cells trimmed, blank lines skipped, quotes honoured."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def _as_text(df: DataFrame) -> DataFrame:
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "array":
            c = F.array_join(c, ",")
        out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def write_serving_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each table as header CSV under ``folder``; list columns become comma lists."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        _as_text(df).write.mode("overwrite").option("header", True).csv(path)
        paths[name] = path
    return paths


def _named(df: DataFrame, names: DataFrame) -> DataFrame:
    """Map name and category beat the row's own; then the id and 'Demo company'."""
    picked = chosen_names(names).select("company_id", F.col("company_name").alias("_map_name"), F.col("company_category").alias("_map_cat"))
    joined = df.join(picked, "company_id", "left")
    own_name = C.text_from("company_name")
    own_cat = C.text_from("company_category")
    return joined.withColumn("company_name", F.coalesce("_map_name", own_name, "company_id")).withColumn(
        "company_category", F.coalesce("_map_cat", own_cat, F.lit(DEMO_CATEGORY))
    ).drop("_map_name", "_map_cat")


SCORE_CELLS = [
    "company_id",
    "company_name",
    "company_category",
    "scoring_date",
    "capital_ready_score",
    "composite_risk_score_legacy",
    "final_tier",
    "final_credit_action",
    "final_advance_rate",
    "output_acceptance_score",
    "engagement_score",
    "retention_score",
    "concentration_score",
    "sentiment_score",
    "arr",
    "mrr",
    "advance_rate_applied",
    "data_sources",
]


def _cells(raw: DataFrame, names: list[str]) -> DataFrame:
    """Adds absent cells as NULL text, so the coercion defaults apply to them."""
    missing = [F.lit(None).cast("string").alias(n) for n in names if n not in raw.columns]
    return raw.select("*", *missing) if missing else raw


def _score_fields() -> list[Column]:
    return [
        C.text_from("company_id", "unknown").alias("company_id"),
        F.to_date(C.text_from("scoring_date")).alias("scoring_date"),
        C.number_from("capital_ready_score").alias("capital_ready_score"),
        C.number_from("composite_risk_score_legacy").alias("composite_risk_score_legacy"),
        C.tier_from("final_tier").alias("final_tier"),
        C.text_from("final_credit_action", "Declined").alias("final_credit_action"),
        C.number_from("final_advance_rate").alias("final_advance_rate"),
        C.number_from("output_acceptance_score").alias("output_acceptance_score"),
        C.number_from("engagement_score").alias("engagement_score"),
        C.number_from("retention_score").alias("retention_score"),
        C.number_from("concentration_score").alias("concentration_score"),
        C.nullable_number_from("sentiment_score").alias("sentiment_score"),
        C.number_from("arr").alias("arr"),
        C.number_from("mrr").alias("mrr"),
        C.number_from("advance_rate_applied").alias("advance_rate_applied"),
        C.sources_from("data_sources").alias("data_sources"),
    ]


def score_records(raw: DataFrame, names: DataFrame) -> DataFrame:
    raw = _cells(raw, SCORE_CELLS)
    typed = raw.select(*_score_fields(), "company_name", "company_category")
    return _named(typed, names)


def trend_records(raw: DataFrame, names: DataFrame) -> DataFrame:
    raw = _cells(raw, SCORE_CELLS + ["week_start"])
    typed = raw.select(
        *_score_fields(),
        F.coalesce(F.to_date(C.text_from("week_start")), F.to_date(C.text_from("scoring_date"))).alias("week_start"),
        "company_name",
        "company_category",
    )
    return _named(typed, names)


def application_records(raw: DataFrame, names: DataFrame) -> DataFrame:
    raw = _cells(
        raw,
        ["application_id", "company_id", "company_name", "company_category", "company_identity_note", "arr", "behavioral_consent", "submission_date"],
    )
    typed = raw.select(
        C.text_from("application_id").alias("application_id"),
        C.text_from("company_id", "unknown").alias("company_id"),
        "company_name",
        "company_category",
        C.text_from("company_identity_note").alias("company_identity_note"),
        C.number_from("arr").alias("arr"),
        C.boolean_from("behavioral_consent").alias("behavioral_consent"),
        F.to_date(C.text_from("submission_date")).alias("submission_date"),
    )
    return _named(typed, names)


def behavioral_records(raw: DataFrame, names: DataFrame) -> DataFrame:
    raw = _cells(
        raw,
        ["company_id", "company_name", "company_category", "company_identity_note", "week_start", "acceptance_rate", "session_count",
         "session_duration_change_pct", "active_users", "events_per_session", "champion_user_rate", "data_sources"],
    )
    typed = raw.select(
        C.text_from("company_id", "unknown").alias("company_id"),
        C.text_from("company_identity_note").alias("company_identity_note"),
        F.to_date(C.text_from("week_start")).alias("week_start"),
        C.number_from("acceptance_rate").alias("acceptance_rate"),
        C.number_from("session_count").cast("long").alias("session_count"),
        C.number_from("session_duration_change_pct").alias("session_duration_change_pct"),
        C.number_from("active_users").cast("long").alias("active_users"),
        C.number_from("events_per_session").alias("events_per_session"),
        C.number_from("champion_user_rate").alias("champion_user_rate"),
        C.sources_from("data_sources").alias("data_sources"),
        "company_name",
        "company_category",
    )
    return _named(typed, names)


def financial_records(raw: DataFrame, names: DataFrame) -> DataFrame:
    money = [
        "gross_revenue",
        "net_revenue",
        "mrr",
        "arr",
        "mrr_change_pct",
        "cancellation_amount",
        "cancellation_rate",
        "active_customers",
        "top_customer_concentration",
        "capital_ready_score",
        "final_advance_rate",
    ]
    raw = _cells(raw, ["company_id", "company_name", "company_category", "week_start", "final_tier", "final_credit_action", *money])
    typed = raw.select(
        C.text_from("company_id", "unknown").alias("company_id"),
        F.to_date(C.text_from("week_start")).alias("week_start"),
        *[C.number_from(m).alias(m) for m in money],
        C.tier_from("final_tier").alias("final_tier"),
        C.text_from("final_credit_action", "Declined").alias("final_credit_action"),
        "company_name",
        "company_category",
    )
    return _named(typed, names)


READERS = {
    "score_records": score_records,
    "trend_records": trend_records,
    "application_records": application_records,
    "behavioral_records": behavioral_records,
    "financial_records": financial_records,
}


def load_serving_tables(spark: SparkSession, paths: dict[str, str], names: DataFrame) -> dict[str, DataFrame]:
    return {name: READERS[name](read_serving_csv(spark, path), names) for name, path in paths.items()}
