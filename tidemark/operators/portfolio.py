"""Portfolio and serving queries over the scored panel.

Inputs here are at company or company-week grain (the latest week holds one row per
company), so orderings over them are over tables bounded by the number of companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.coerce import boolean_from, number_from, text_from
from tidemark.functions.ranking import global_position
from tidemark.functions.expressions import is_finite, round2_half_even, round_cents_half_up, strip
from tidemark.operators.scorecard import ADVANCE_RATES, CREDIT_ACTIONS

DEMO_CATEGORY = "Demo company"
# Colour of each credit action on the dashboard, in action order.
ACTION_TONES = ["green", "blue", "amber", "red"]
# Score bands: >= 85 green, >= 55 amber, else red.
SCORE_TONE_EDGES = [(85.0, "green"), (55.0, "amber")]
# The five dashboard signals in display order: key, label, sub-score column.
BREAKDOWN = [
    ("outputAcceptance", "Output acceptance", "output_acceptance_score"),
    ("engagement", "Engagement", "engagement_score"),
    ("retention", "Retention", "retention_score"),
    ("concentration", "Concentration", "concentration_score"),
    ("sentiment", "Sentiment", "sentiment_score"),
]
NO_GUIDANCE = "No signal guidance is available for this record."
LATEST_SCORE_COLUMNS = [
    "company_id",
    "week_start",
    "mrr",
    "arr",
    "capital_ready_rule_score",
    "rule_tier",
    "credit_action",
    "advance_rate_applied",
    "acceptance_rate",
    "session_duration_change_pct",
    "champion_user_rate",
    "frustration_score",
    "top_customer_concentration",
    "mrr_change_pct",
]


# names ----------------------------------------------------------------------------------
def chosen_names(names: DataFrame) -> DataFrame:
    """Per company id, the usable map row with the latest update (ties: larger name)."""
    trimmed = names.select(
        "company_id",
        strip("company_name").alias("name"),
        strip("company_category").alias("category"),
        "updated_at",
    ).where(F.col("company_id").isNotNull() & F.col("name").isNotNull() & (F.col("name") != ""))
    # Latest update first, then the larger name; the category breaks any remaining tie.
    pick = F.max_by(F.struct("name", "category"), F.struct("updated_at", "name", "category"))
    return trimmed.groupBy("company_id").agg(pick.alias("_c")).select(
        "company_id",
        F.col("_c.name").alias("company_name"),
        F.when(F.col("_c.category").isNull() | (F.col("_c.category") == ""), F.lit(DEMO_CATEGORY))
        .otherwise(F.col("_c.category"))
        .alias("company_category"),
    )


def enrich_names(companies: DataFrame, names: DataFrame) -> DataFrame:
    """Display name and category per company, from the map or falling back to the id."""
    joined = companies.select("company_id").join(chosen_names(names), "company_id", "left")
    return joined.select(
        "company_id",
        F.coalesce("company_name", "company_id").alias("company_name"),
        F.coalesce("company_category", F.lit(DEMO_CATEGORY)).alias("company_category"),
        F.when(F.col("company_name").isNotNull(), F.lit("map")).otherwise(F.lit("id")).alias("name_source"),
    )


def with_names(df: DataFrame, enriched: DataFrame) -> DataFrame:
    """Adds company_name and company_category; ids without an entry fall back to id / demo."""
    joined = df.join(enriched.select("company_id", "company_name", "company_category"), "company_id", "left")
    return joined.withColumn("company_name", F.coalesce("company_name", "company_id")).withColumn(
        "company_category", F.coalesce("company_category", F.lit(DEMO_CATEGORY))
    )


def clean_list(c: Column) -> Column:
    """Items trimmed, empty items dropped, order kept."""
    return F.filter(F.transform(c, lambda x: strip(x)), lambda x: x.isNotNull() & (x != ""))


# latest scores ---------------------------------------------------------------------------
def order_latest(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("rule_tier").asc(), F.col("capital_ready_rule_score").desc(), F.col("company_id").asc())


def score_records(latest: DataFrame, enriched: DataFrame, resolved_mappings: DataFrame) -> DataFrame:
    sources = resolved_mappings.select("company_id", clean_list(F.col("analytics_sources")).alias("data_sources"))
    rec = with_names(latest, enriched)
    rec = rec.join(sources, "company_id", "left")
    return rec.select(
        "company_id",
        "company_name",
        "company_category",
        F.col("week_start").alias("scoring_date"),
        F.col("capital_ready_rule_score").alias("capital_ready_score"),
        round2_half_even(F.lit(100.0) - F.col("capital_ready_rule_score")).alias("composite_risk_score_legacy"),
        F.col("rule_tier").alias("final_tier"),
        F.col("credit_action").alias("final_credit_action"),
        F.col("advance_rate_applied").alias("final_advance_rate"),
        "output_acceptance_score",
        "engagement_score",
        "retention_score",
        "concentration_score",
        "sentiment_score",
        "arr",
        "mrr",
        "advance_rate_applied",
        F.coalesce("data_sources", F.array().cast("array<string>")).alias("data_sources"),
    )


SORT_KEYS = {
    "name": "company_name",
    "score": "capital_ready_score",
    "tier": "final_tier",
    "action": "final_credit_action",
    "arr": "arr",
    "mrr": "mrr",
    "risk": "composite_risk_score_legacy",
}


def ranked_scores(records: DataFrame, key: str = "score", direction: str = "desc") -> DataFrame:
    if key not in SORT_KEYS or direction not in ("asc", "desc"):
        raise ValueError(f"unknown sort {key!r} {direction!r}")
    column = F.col(SORT_KEYS[key])
    if key in ("name", "action"):
        # Binary order of UTF-8 text is the order of its code points.
        column = F.lower(column)
    ordered = column.asc() if direction == "asc" else column.desc()
    ranked = global_position(records, [ordered, F.col("company_id").asc()])
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "company_id",
        "company_name",
        "capital_ready_score",
        "final_tier",
        "final_credit_action",
        "arr",
        "mrr",
        "composite_risk_score_legacy",
    )


def search_scores(records: DataFrame, query: str = "lab", action: str = "All") -> DataFrame:
    q = (query or "").strip().lower()
    cond = F.lit(True)
    if q:
        needle = F.lit(q)
        cond = (
            F.lower("company_name").contains(needle)
            | F.lower("company_category").contains(needle)
            | F.lower("company_id").contains(needle)
            | F.lower("final_credit_action").contains(needle)
        )
    if action != "All":
        cond = cond & (F.col("final_credit_action") == F.lit(action))
    return records.where(cond).select(
        "company_id", "company_name", "company_category", "final_credit_action", "capital_ready_score"
    ).orderBy(F.col("capital_ready_score").desc(), F.col("company_id").asc())


def company_score(records: DataFrame, company_id: str = "co_017") -> DataFrame:
    """The record of ``company_id``; else the top-scored record, flagged found = false."""
    found = F.col("company_id") == F.lit(company_id)
    return (
        records.select(
            "company_id", "company_name", "capital_ready_score", "final_tier", "final_credit_action", "arr", "mrr", found.alias("found")
        )
        .orderBy(F.col("found").desc(), F.col("capital_ready_score").desc(), F.col("company_id").asc())
        .limit(1)
    )


def company_trend(scored_panel: DataFrame, company_id: str = "co_017") -> DataFrame:
    return (
        scored_panel.where(F.col("company_id") == F.lit(company_id))
        .select(
            "company_id",
            "week_start",
            F.date_format("week_start", "MM-dd").alias("week_label"),
            "capital_ready_rule_score",
            "rule_tier",
            F.floor(F.lit(100.0) - F.col("capital_ready_rule_score") + F.lit(0.5)).cast("int").alias("risk_pct"),
            "mrr",
        )
        .orderBy("week_start")
    )


# portfolio summaries ---------------------------------------------------------------------
def _summary_aggs() -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("company_count"),
        F.coalesce(F.avg("capital_ready_rule_score"), F.lit(0.0)).alias("average_score"),
        F.coalesce(F.sum("arr"), F.lit(0.0)).alias("total_arr"),
        F.coalesce(F.sum("mrr"), F.lit(0.0)).alias("total_mrr"),
    ]
    names = ["advance_eligible_count", "monitor_count", "review_count", "declined_count"]
    aggs += [F.count_if(F.col("credit_action") == F.lit(a)).alias(n) for a, n in zip(CREDIT_ACTIONS, names)]
    aggs += [F.count_if(F.col("rule_tier") == F.lit(t)).alias(f"tier{t}_count") for t in range(1, 5)]
    return aggs


def portfolio_summary(latest: DataFrame) -> DataFrame:
    return latest.agg(*_summary_aggs())


def segment_summary(latest: DataFrame) -> DataFrame:
    """Per company segment in the latest week: companies, mean score, ARR, declined share."""
    rows = latest.withColumn("company_segment", F.coalesce("company_segment", F.lit("unknown")))
    return rows.groupBy("company_segment").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg("capital_ready_rule_score").alias("average_score"),
        F.sum("arr").alias("total_arr"),
        (F.count_if(F.col("rule_tier") == F.lit(4)) / F.count(F.lit(1))).alias("declined_share"),
    )


def portfolio_summary_by_week(scored_panel: DataFrame) -> DataFrame:
    return scored_panel.groupBy("week_start").agg(*_summary_aggs())


def advance_amount_expr(arr: Column, rate: Column) -> Column:
    ok = is_finite(arr) & is_finite(rate) & (arr > 0) & (rate > 0)
    return F.when(ok, round_cents_half_up(arr / F.lit(2.0) * rate)).otherwise(F.lit(0.0))


def advance_amount(latest: DataFrame) -> DataFrame:
    return latest.select(
        "company_id", "arr", "advance_rate_applied", advance_amount_expr(F.col("arr"), F.col("advance_rate_applied")).alias("advance_amount")
    )


def behavioral_lift(latest: DataFrame) -> DataFrame:
    a = F.when(is_finite("arr") & (F.col("arr") > 0), F.col("arr")).otherwise(F.lit(0.0))
    without = round_cents_half_up(a / F.lit(2.0) * F.lit(ADVANCE_RATES[2]))
    with_b = round_cents_half_up(a / F.lit(2.0) * F.lit(ADVANCE_RATES[0]))
    step = latest.select("company_id", "arr", without.alias("without_behavioral"), with_b.alias("with_behavioral"))
    return step.withColumn("lift", round_cents_half_up(F.col("with_behavioral") - F.col("without_behavioral")))


def advance_capacity_by_tier(latest: DataFrame) -> DataFrame:
    amounts = latest.select("rule_tier", "arr", advance_amount_expr(F.col("arr"), F.col("advance_rate_applied")).alias("amt"))
    per_tier = amounts.groupBy("rule_tier").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("arr").alias("total_arr"), F.sum("amt").alias("total_advance")
    )
    tiers = latest.sparkSession.range(1, 5).select(F.col("id").cast("int").alias("rule_tier"))
    return (
        tiers.join(per_tier, "rule_tier", "left")
        .select(
            "rule_tier",
            F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
            F.coalesce("total_arr", F.lit(0.0)).alias("total_arr"),
            F.coalesce("total_advance", F.lit(0.0)).alias("total_advance"),
        )
        .orderBy("rule_tier")
    )


def score_band(latest: DataFrame) -> DataFrame:
    s = F.col("capital_ready_rule_score")
    tone = F.when(s >= F.lit(SCORE_TONE_EDGES[0][0]), F.lit(SCORE_TONE_EDGES[0][1])).when(
        s >= F.lit(SCORE_TONE_EDGES[1][0]), F.lit(SCORE_TONE_EDGES[1][1])
    ).otherwise(F.lit("red"))
    action_tone = F.element_at(
        F.map_from_arrays(F.array(*[F.lit(a) for a in CREDIT_ACTIONS]), F.array(*[F.lit(t) for t in ACTION_TONES])),
        F.col("credit_action"),
    )
    return latest.select("company_id", "capital_ready_rule_score", tone.alias("score_tone"), action_tone.alias("action_tone"))


def tier_migration(scored_panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("company_id").orderBy("week_start")
    moves = scored_panel.select(
        "week_start", F.lag("rule_tier").over(w).alias("from_tier"), F.col("rule_tier").alias("to_tier")
    ).where(F.col("from_tier").isNotNull())
    return moves.groupBy("week_start", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("companies"))


# signals of a record ---------------------------------------------------------------------
def _breakdown_array() -> Column:
    return F.array(
        *[
            F.struct(
                F.col(col).alias("value"),
                F.lit(pos).alias("position"),
                F.lit(key).alias("signal_key"),
                F.lit(label).alias("label"),
            )
            for pos, (key, label, col) in enumerate(BREAKDOWN, start=1)
        ]
    )


def signal_breakdown(records: DataFrame) -> DataFrame:
    return records.select("company_id", F.explode(_breakdown_array()).alias("s")).select(
        "company_id", "s.position", "s.signal_key", "s.label", "s.value"
    )


def _weakest(k: int) -> Column:
    # Structs sort by value, then position: ties keep the display order.
    non_null = F.filter(_breakdown_array(), lambda s: s["value"].isNotNull())
    return F.slice(F.array_sort(non_null), 1, k)


def weakest_signals(records: DataFrame, k: int = 2) -> DataFrame:
    return records.select("company_id", F.posexplode(_weakest(k)).alias("pos", "s")).select(
        "company_id", (F.col("pos") + 1).cast("int").alias("rank"), "s.signal_key", "s.label", "s.value"
    )


def recommended_focus(records: DataFrame, k: int = 2) -> DataFrame:
    labels = F.transform(_weakest(k), lambda s: F.lower(s["label"]))
    text = F.when(F.size(labels) == 0, F.lit(NO_GUIDANCE)).otherwise(
        F.concat(F.lit("Improve "), F.array_join(labels, " and "), F.lit(" to move closer to Tier 1 terms."))
    )
    return records.select("company_id", text.alias("recommendation"))


# records for the dashboard ---------------------------------------------------------------
def behavioral_records(export: DataFrame, enriched: DataFrame) -> DataFrame:
    rec = with_names(export, enriched)
    return rec.select(
        "company_id",
        "company_name",
        "company_category",
        "company_identity_note",
        "week_start",
        "acceptance_rate",
        "session_count",
        "session_duration_change_pct",
        "active_users",
        "events_per_session",
        "champion_user_rate",
        clean_list(F.split(F.col("data_sources"), ",")).alias("data_sources"),
    )


def financial_records(scored_panel: DataFrame, enriched: DataFrame) -> DataFrame:
    rec = with_names(scored_panel, enriched)
    return rec.select(
        "company_id",
        "company_name",
        "company_category",
        "week_start",
        "gross_revenue",
        "net_revenue",
        "mrr",
        "arr",
        "mrr_change_pct",
        "cancellation_amount",
        "cancellation_rate",
        F.col("active_customers").cast("double").alias("active_customers"),
        "top_customer_concentration",
        F.col("capital_ready_rule_score").alias("capital_ready_score"),
        F.col("rule_tier").alias("final_tier"),
        F.col("advance_rate_applied").alias("final_advance_rate"),
        F.col("credit_action").alias("final_credit_action"),
    )


def trend_records(scored_panel: DataFrame, enriched: DataFrame, weeks: int = 8) -> DataFrame:
    """Score fields per company for the latest ``weeks`` panel weeks, for trend charts."""
    recent = latest_weeks(scored_panel, weeks)
    rec = with_names(scored_panel.join(recent, "week_start", "left_semi"), enriched)
    return rec.select(
        "company_id",
        "company_name",
        "company_category",
        "week_start",
        F.col("capital_ready_rule_score").alias("capital_ready_score"),
        F.col("rule_tier").alias("final_tier"),
        F.col("credit_action").alias("final_credit_action"),
        F.col("advance_rate_applied").alias("final_advance_rate"),
        "arr",
        "mrr",
    )


def mean_acceptance(signals: DataFrame) -> DataFrame:
    ok = is_finite("acceptance_rate")
    return signals.agg(
        F.count_if(ok).alias("rows_used"),
        F.coalesce(F.avg(F.when(ok, F.col("acceptance_rate"))), F.lit(0.0)).alias("mean_acceptance_rate"),
    )


def latest_weeks(panel: DataFrame, weeks: int) -> DataFrame:
    """The ``weeks`` latest distinct weeks of a panel (a top-k over at most one row per week)."""
    return panel.select("week_start").distinct().orderBy(F.col("week_start").desc()).limit(weeks)


def top_company_trends(latest: DataFrame, scored_panel: DataFrame, companies: int = 10, weeks: int = 8) -> DataFrame:
    top = latest.orderBy(F.col("capital_ready_rule_score").desc(), F.col("company_id").asc()).limit(companies).select("company_id")
    recent = latest_weeks(scored_panel, weeks)
    rows = scored_panel.join(F.broadcast(top), "company_id", "left_semi").join(F.broadcast(recent), "week_start", "left_semi")
    return rows.select(
        "company_id",
        "week_start",
        "capital_ready_rule_score",
        "rule_tier",
        "credit_action",
        "mrr",
        "arr",
        "gross_revenue",
        "net_revenue",
        "mrr_change_pct",
        "acceptance_rate",
        "session_count",
        "active_users",
        "champion_user_rate",
    )


def _rounded_text(v: Column, digits: int) -> Column:
    """Rounded half away from zero to ``digits`` places, trailing '.0' dropped, no '-0'."""
    r = F.round(F.when(is_finite(v), v).otherwise(F.lit(0.0)), digits)
    text = F.regexp_replace(F.format_string(f"%.{digits}f", r), r"\.0+$", "") if digits else F.format_string("%.0f", r)
    return F.when(r == 0, F.lit("0")).otherwise(text)


def report_columns(latest: DataFrame) -> DataFrame:
    arr = F.round(F.when(is_finite("arr"), F.col("arr")).otherwise(F.lit(0.0)), 0)
    digits = F.format_number(F.abs(arr), 0)
    arr_text = F.when(arr < 0, F.concat(F.lit("-$"), digits)).otherwise(F.concat(F.lit("$"), digits))
    return latest.select(
        "company_id",
        arr_text.alias("arr_text"),
        F.concat(_rounded_text(F.col("mrr_change_pct") * F.lit(100.0), 1), F.lit("%")).alias("mrr_change_text"),
        _rounded_text(F.col("capital_ready_rule_score"), 1).alias("score_text"),
    )


# applications ----------------------------------------------------------------------------
def application_records(applications: DataFrame, names: DataFrame) -> DataFrame:
    """Typed applications; tax ids and e-mail addresses are never read."""
    picked = chosen_names(names).select("company_id", F.col("company_name").alias("_mapped"))
    apps = applications.select(
        "application_id",
        F.coalesce("company_id", F.lit("unknown")).alias("company_id"),
        text_from("company_name").alias("_own"),
        strip("company_identity_note").alias("company_identity_note"),
        number_from("arr").alias("arr"),
        boolean_from("behavioral_consent").alias("behavioral_consent"),
        "submission_date",
    )
    joined = apps.join(picked, "company_id", "left")
    return joined.select(
        "application_id",
        "company_id",
        F.coalesce("_mapped", "_own", "company_id").alias("company_name"),
        "company_identity_note",
        "arr",
        "behavioral_consent",
        "submission_date",
    )


def application_kpis(records: DataFrame) -> DataFrame:
    return records.agg(
        F.count(F.lit(1)).alias("application_count"),
        (F.count_if("behavioral_consent") / F.greatest(F.lit(1), F.count(F.lit(1)))).cast("double").alias("consent_rate"),
        F.coalesce(F.avg("arr"), F.lit(0.0)).alias("mean_arr"),
    )


def application_queue(records: DataFrame, latest: DataFrame, size: int = 5) -> DataFrame:
    scores = latest.select("company_id", "capital_ready_rule_score", "rule_tier", "advance_rate_applied")
    joined = records.join(scores, "company_id", "left")
    return (
        joined.select("application_id", "company_id", "company_name", "arr", "capital_ready_rule_score", "rule_tier", "advance_rate_applied")
        .orderBy(F.col("capital_ready_rule_score").desc_nulls_last(), F.col("application_id").asc())
        .limit(size)
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
