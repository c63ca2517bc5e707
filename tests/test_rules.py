"""Known answers and threshold edges on small rows built here."""

from __future__ import annotations

import math

from tidemark.operators import portfolio as P
from tidemark.operators import scorecard as S
from tidemark.operators import signals as G
from tidemark.sources.tables import MAPPING_SCHEMA

SCORE_INPUTS = (
    "company_id string, week_start date, acceptance_rate double, session_duration_change_pct double, "
    "frustration_score double, champion_user_rate double, mrr_change_pct double, top_customer_concentration double"
)


def _score(spark, rows):
    df = spark.createDataFrame(rows, SCORE_INPUTS)
    return {r.company_id: r for r in S.scorecard(df).collect()}


def test_worked_example_rule_blend_tier(spark):
    import datetime as dt

    rows = [("c1", dt.date(2024, 1, 1), 0.792, 0.272, 6.80, 0.444, 0.152, 0.532)]
    r = _score(spark, rows)["c1"]
    assert r.capital_ready_rule_score == 77.5
    assert r.rule_tier == 2 and r.credit_action == "Monitor" and r.advance_rate_applied == 0.75
    df = spark.createDataFrame([("c1", 77.5, 0.16206)], "company_id string, capital_ready_rule_score double, p double")
    b = S.with_blended_score(df, "p").first()
    assert b.capital_ready_score == 79.7
    assert b.final_tier == 2 and b.final_advance_rate == 0.75


def test_sub_score_edges_are_inclusive_and_missing_scores_18(spark):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    rows = [
        ("edge", d, 0.70, 0.0, 5.0, 0.40, 0.0, 0.20),
        ("below", d, 0.6999, -0.0001, 5.0001, 0.3999, -0.0001, 0.2001),
        ("missing", d, None, None, None, None, None, None),
        ("nan", d, float("nan"), float("nan"), float("nan"), float("nan"), float("nan"), float("nan")),
        ("floor", d, 0.0, -1.0, 60.0, 0.0, -1.0, 1.0),
    ]
    got = _score(spark, rows)
    e = got["edge"]
    assert (e.output_acceptance_score, e.engagement_score, e.sentiment_score) == (92.0, 92.0, 92.0)
    assert (e.champion_user_score, e.mrr_trend_score, e.concentration_score) == (92.0, 92.0, 92.0)
    b = got["below"]
    assert (b.output_acceptance_score, b.engagement_score, b.sentiment_score) == (75.0, 75.0, 75.0)
    for name in ("missing", "nan", "floor"):
        r = got[name]
        assert r.output_acceptance_score == r.sentiment_score == r.concentration_score == 18.0
        assert r.retention_score == 18.0
        assert r.capital_ready_rule_score == 18.0 and r.rule_tier == 4


def test_tier_edges(spark):
    df = spark.createDataFrame([(s,) for s in (85.0, 84.99, 70.0, 69.99, 55.0, 54.99, 18.0)], "s double")
    tiers = [r.t for r in df.select(S.tier_expr("s").alias("t")).collect()]
    assert tiers == [1, 2, 2, 3, 3, 4, 4]


def test_half_even_rounding_of_rule_score(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (77.505,)], "x double")
    from tidemark.functions.expressions import round2_half_even

    got = [r.y for r in df.select(round2_half_even("x").alias("y")).collect()]
    assert got == [round(0.125, 2), round(0.135, 2), round(77.505, 2)]


def test_advance_amount_and_lift(spark):
    df = spark.createDataFrame(
        [("a", 450000.0, 0.875), ("b", 450000.0, 0.0), ("c", -1.0, 0.875), ("d", float("inf"), 0.875)],
        "company_id string, arr double, advance_rate_applied double",
    )
    amounts = {r.company_id: r.advance_amount for r in P.advance_amount(df).collect()}
    assert amounts == {"a": 196875.0, "b": 0.0, "c": 0.0, "d": 0.0}
    lift = {r.company_id: r for r in P.behavioral_lift(df).collect()}
    assert (lift["a"].without_behavioral, lift["a"].with_behavioral, lift["a"].lift) == (129375.0, 196875.0, 67500.0)
    assert lift["c"].lift == 0.0 and lift["d"].with_behavioral == 0.0


def test_portfolio_summary_counts(spark):
    df = spark.createDataFrame(
        [("a", 450000.0, 37500.0, 90.0, 1, "Advance eligible"), ("b", 100000.0, 8333.0, 60.0, 3, "Review")],
        "company_id string, arr double, mrr double, capital_ready_rule_score double, rule_tier int, credit_action string",
    )
    s = P.portfolio_summary(df).first()
    assert s.company_count == 2 and s.total_arr == 550000.0 and s.average_score == 75.0
    assert (s.advance_eligible_count, s.monitor_count, s.review_count, s.declined_count) == (1, 0, 1, 0)
    assert (s.tier1_count, s.tier2_count, s.tier3_count, s.tier4_count) == (1, 0, 1, 0)
    empty = P.portfolio_summary(df.where("false")).first()
    assert empty.company_count == 0 and empty.average_score == 0.0 and empty.total_arr == 0.0


def test_score_band(spark):
    df = spark.createDataFrame(
        [("a", 90.0, "Advance eligible"), ("b", 70.0, "Monitor"), ("c", 40.0, "Declined")],
        "company_id string, capital_ready_rule_score double, credit_action string",
    )
    got = {r.company_id: (r.score_tone, r.action_tone) for r in P.score_band(df).collect()}
    assert got == {"a": ("green", "green"), "b": ("amber", "blue"), "c": ("red", "red")}


def test_weakest_signals_skip_null_and_keep_display_order(spark):
    df = spark.createDataFrame(
        [("a", 92.0, 75.0, 45.0, 18.0, None), ("b", 45.0, 45.0, 92.0, 92.0, 92.0), ("c", None, None, None, None, None)],
        "company_id string, output_acceptance_score double, engagement_score double, retention_score double, "
        "concentration_score double, sentiment_score double",
    )
    rows = P.weakest_signals(df).collect()
    a = [r.label for r in sorted((r for r in rows if r.company_id == "a"), key=lambda r: r.rank)]
    b = [r.signal_key for r in sorted((r for r in rows if r.company_id == "b"), key=lambda r: r.rank)]
    assert a == ["Concentration", "Retention"]
    assert b == ["outputAcceptance", "engagement"]
    assert not [r for r in rows if r.company_id == "c"]
    focus = {r.company_id: r.recommendation for r in P.recommended_focus(df).collect()}
    assert focus["a"] == "Improve concentration and retention to move closer to Tier 1 terms."
    assert focus["c"] == P.NO_GUIDANCE
    breakdown = P.signal_breakdown(df).where("company_id = 'a'").orderBy("position").collect()
    assert [r.value for r in breakdown] == [92.0, 75.0, 45.0, 18.0, None]


def test_event_mapping_defaults(spark):
    rows = [
        ("c1", None, ("", "end", None, ["rej"], None), (None, "Start", ">=3 sessions per week"), None),
        ("c2", ["mixpanel"], (None, "", ["ok"], None, "session_length_s"), (None, None, "weekly power users"), None),
        ("c3", [], ("go", None, [], [], ""), (None, "other", "at least 12 sessions weekly"), ["company_id"]),
    ]
    resolved = {r.company_id: r for r in G.event_mapping(spark.createDataFrame(rows, MAPPING_SCHEMA)).collect()}
    assert resolved["c1"].session_start_event == "Start" and resolved["c1"].session_end_event == "end"
    assert resolved["c1"].accepted_events == [] and resolved["c1"].champion_min_sessions == 3
    assert resolved["c2"].session_start_event == "session_start" and resolved["c2"].session_end_event is None
    assert resolved["c2"].duration_property == "session_length_s" and resolved["c2"].champion_min_sessions == 3
    assert resolved["c3"].session_start_event == "go" and resolved["c3"].duration_property == "duration_seconds"
    assert resolved["c3"].champion_min_sessions == 12 and resolved["c3"].output_contract == ["company_id"]
    assert resolved["c1"].output_contract == G.SIGNAL_FIELDS and resolved["c1"].analytics_sources == []


def test_application_parsing(spark):
    from tidemark.sources.tables import APPLICATION_SCHEMA, NAMES_SCHEMA

    # Made-up applications for the test.
    apps = [
        ("A1", " Own Name", "co_001", " note ", " 219981.97 ", "TRUE ", None),
        ("A2", "Other", None, "", "3.665728e+05", "yes", None),
        ("A3", "  ", "co_002", None, "Infinity", "true", None),
        ("A4", "X", "co_003", None, "n/a", "False", None),
        ("A5", "Y", "co_004", None, "-26601.79", None, None),
        ("A6", "Z", "co_005", None, "", "1", None),
        ("A7", "Z", "co_005", None, None, "True", None),
    ]
    names = [("co_001", " Mapped ", "Cat", True, None, None)]
    records = P.application_records(spark.createDataFrame(apps, APPLICATION_SCHEMA), spark.createDataFrame(names, NAMES_SCHEMA))
    recs = {r.application_id: r for r in records.collect()}
    assert recs["A1"].company_name == "Mapped" and recs["A1"].arr == 219981.97 and recs["A1"].behavioral_consent
    assert recs["A1"].company_identity_note == "note"
    assert recs["A2"].company_id == "unknown" and recs["A2"].arr == 366572.8 and not recs["A2"].behavioral_consent
    assert recs["A3"].company_name == "co_002" and recs["A3"].arr == 0.0 and recs["A3"].behavioral_consent
    assert recs["A4"].arr == 0.0 and recs["A5"].arr == -26601.79 and not recs["A5"].behavioral_consent
    assert recs["A6"].arr == 0.0 and recs["A7"].arr == 0.0 and not recs["A6"].behavioral_consent
    kpis = P.application_kpis(records).first()
    assert kpis.application_count == 7 and math.isclose(kpis.consent_rate, 3 / 7)


def test_report_columns_text(spark):
    df = spark.createDataFrame(
        [("a", 1234567.5, 0.152, 77.5), ("b", -1234.4, -0.04, 92.0), ("c", float("nan"), -0.0004, 18.04)],
        "company_id string, arr double, mrr_change_pct double, capital_ready_rule_score double",
    )
    got = {r.company_id: (r.arr_text, r.mrr_change_text, r.score_text) for r in P.report_columns(df).collect()}
    assert got["a"] == ("$1,234,568", "15.2%", "77.5")
    assert got["b"] == ("-$1,234", "-4%", "92")
    assert got["c"] == ("$0", "0%", "18")
