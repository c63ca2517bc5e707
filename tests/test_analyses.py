"""Look-back queries compared with plain Python on small rows made up for the tests, and their laws."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import compare
from tidemark.operators import risk as R
from tidemark.operators import sessions
from tidemark.operators.backtest import walk_forward
from tidemark.operators.drift import feature_drift
from tidemark.operators.quantiles import medians, ranked_values
from tidemark.operators.sessions import customer_cohorts, user_sessions
from tidemark.operators.underwriting import application_offers
from tidemark.plans import analyses as A
from tidemark.plans import queries as Q
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.sources.analytics_exports import import_exports, parse_exports
from tidemark.sources.tables import EVENT_SCHEMA, MAPPING_SCHEMA

START = datetime(2024, 1, 7, 23, 0)


def event(i, user="u", at=START, company="c"):
    return (str(i), company, user, "any", at, None)


def test_sessions_end_after_more_than_half_an_hour(spark):
    rng = random.Random(3)
    times, at = [], START
    for gap in [30 * 60, 30 * 60 + 1e-6, 0, 29, *(rng.choice([5, 1800, 1800.5, 90000]) for _ in range(200))]:
        times.append(at)
        at += timedelta(seconds=gap)
    rows = [event(i, at=t) for i, t in enumerate(times)]
    rows += rows[:50] + [event("x", user=None), event("y", at=None), event("z", company=None), event("other", user="U", at=START)]
    want, session = [], [times[0]]
    for t in times[1:]:
        if t - session[-1] > timedelta(minutes=30):
            want.append(session)
            session = []
        session.append(t)
    want = [(s[0], s[-1], len(s), (s[-1] - s[0]).total_seconds(), s[0].date() - timedelta(days=s[0].weekday())) for s in [*want, session]]
    found = user_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [tuple(r)[2:] for r in sorted(found, key=lambda r: r.session_start) if r.user_id == "u"] == want
    assert [r.event_count for r in found if r.user_id == "U"] == [1]


def test_more_events_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "EVENTS_PER_TASK", 10)
    rows = [event(i, user=f"u{i % 40}", at=START + timedelta(hours=i)) for i in range(400)]
    found = user_sessions(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert found.rdd.getNumPartitions() == 41
    assert found.count() == 400


def test_cohorts_keep_all_revenue(spark):
    rng = random.Random(5)
    lines = [(str(rng.randrange(30)), datetime(2023, rng.randrange(1, 13), 5), rng.choice([0, 100, 250])) for _ in range(200)]
    revenue = spark.createDataFrame(lines, "customer_id string, invoice_date timestamp_ntz, gross_line_revenue_cents long")
    company = {str(c): f"co_{c % 3}" for c in range(30)}
    months = Counter()
    for customer, at, cents in lines:
        months[customer, at.month] += cents
    months = {k: v for k, v in months.items() if v > 0}
    first = {c: min(m for d, m in months if d == c) for c in {c for c, _ in months}}
    last, want = max(at.month for _, at, _ in lines), {}
    for co, cohort in {(company[c], m) for c, m in first.items()}:
        members = [c for c, m in first.items() if (company[c], m) == (co, cohort)]
        for since in range(last - cohort + 1):
            active = [months[c, cohort + since] for c in members if (c, cohort + since) in months]
            want[co, date(2023, cohort, 1), since] = (len(members), len(active), sum(active) / 100)
    rows = customer_cohorts(revenue, spark.createDataFrame(list(company.items()), "customer_id string, company_id string")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in rows} == want
    assert all(r.customer_retention == r.revenue_retention == 1 for r in rows if r.months_since == 0)
    assert all(r.customer_retention == r.active_customers / r.cohort_customers for r in rows)


def test_quantiles_equal_a_sorted_list(spark):
    rng = random.Random(2)
    groups = {"many": [float(rng.randrange(40)) for _ in range(501)], "same": [7.0] * 400, "one": [-1.5], "two": [1.0, 2.0]}
    values = spark.createDataFrame([(g, v) for g, xs in groups.items() for v in [*xs, None]], "g string, value double")
    assert {r.g: r.median for r in medians(values, "g").collect()} == {g: float(np.median(xs)) for g, xs in groups.items()}
    for r in ranked_values(values, "g").collect():
        xs = groups[r.g]
        assert (r.n, r.up_to, r.total) == (xs.count(r.value), sum(x <= r.value for x in xs), len(xs))


def test_drift_equals_shares_of_sorted_bins(spark):
    rng = random.Random(4)
    week = date(2024, 1, 1)
    before = [rng.choice([None, float("nan"), 0.0, rng.gauss(0, 1)]) for _ in range(300)]
    after = [rng.choice([None, 0.0, rng.gauss(1, 1)]) for _ in range(80)]
    schema = "x double, empty double, week_start date"
    got = feature_drift(spark.createDataFrame([(v, None, week) for v in before], schema), spark.createDataFrame([(v, 1.0, week) for v in after], schema), ["x", "empty"]).collect()
    values = sorted(v for v in before if v is not None and not math.isnan(v))
    edges = [next(v for v in values if 10 * sum(x <= v for x in values) >= k * len(values)) for k in range(1, 10)]

    def shares(rows):
        bins = Counter(10 if v is None or math.isnan(v) else sum(e < v for e in edges) for v in rows)
        return [max(bins[b] / len(rows), 0.0001) for b in range(11)]

    psi = sum((q - p) * math.log(q / p) for p, q in zip(shares(before), shares(after), strict=True))
    assert len(got) == 1 and (got[0].feature, got[0].current_rows, got[0].null_share) == ("x", 80, after.count(None) / 80)
    assert got[0].psi == pytest.approx(psi) and psi >= 0


def test_offers_without_consent_ignore_the_score(spark):
    records = spark.createDataFrame([("1", "a", "A", 1000.0, True), ("2", "a", "A", 1000.0, False), ("3", "b", "B", 1000.0, True), ("4", "a", "A", None, None)], "application_id string, company_id string, company_name string, arr double, behavioral_consent boolean")
    schema = "company_id string, arr double, capital_ready_rule_score double, rule_tier int, credit_action string, advance_rate_applied double"
    results = []
    for score in ((90.0, 1, "Advance eligible", 0.875), (10.0, 4, "Declined", 0.0)):
        rows = application_offers(records, spark.createDataFrame([("a", 50.0, *score)], schema)).collect()
        results.append({r.application_id: tuple(r)[4:] for r in rows})
    assert results[0]["1"] == (50.0, True, 90.0, 1, "Advance eligible", 0.875, 437.5)
    assert results[0]["2"] == results[1]["2"] == (50.0, False, None, None, "Review", 0.575, 287.5)
    assert results[0]["3"] == (None, True, 0.0, 4, "Declined", 0.0, 0.0)
    assert results[0]["4"] == results[1]["4"] == (50.0, None, None, None, "Review", 0.575, 0.0)


def test_exports_are_imported_once_and_exactly(spark, tmp_path):
    # Made-up export lines of both services, some of them damaged on purpose.
    flat = {"insert_id": "1", "company_id": "a", "event_type": ' É "x"\n', "event_time": "2024-01-01 10:00:00.123456", "event_properties": {"len": 2.5}}
    nested = {"event": "done", "properties": {"insert_id": "2", "company_id": "b", "distinct_id": "u", "time": "1970-01-01 00:00:00", "duration_seconds": 1e-7, "other": {"deep": 1}}}
    broken = ['{"event": ', "", "[]", '{"event": "no id", "properties": {"company_id": "a"}}']
    lines = spark.createDataFrame([(x,) for x in [json.dumps(flat), json.dumps(nested), json.dumps(nested), *broken, broken[0]]], "value string")
    mappings = spark.createDataFrame([("a", ["amplitude"], (None, None, None, None, "len"), (None, None, None), None)], MAPPING_SCHEMA)
    paths = str(tmp_path / "events"), str(tmp_path / "unreadable")
    want = [("1", "a", None, ' É "x"\n', datetime(2024, 1, 1, 10, 0, 0, 123456), 2.5), ("2", "b", "u", "done", datetime(1970, 1, 1), 1e-7)]
    for _ in range(2):
        assert sorted(tuple(r) for r in import_exports(lines, mappings, *paths).collect()) == want
        assert sorted(r.value for r in spark.read.parquet(paths[1]).collect()) == sorted(broken)
    assert {r.value: r.reject_reason for r in parse_exports(lines, mappings)[1].collect()}[broken[3]] == "missing_insert_id"


def test_weeks_ending_on_sunday_give_the_usual_signals(spark, small_dir):
    usual = Q.signals_per_company_config(spark, small_dir)
    assert compare(A.signals_by_week_rule(spark, small_dir, "W-SUN").toPandas(), usual.toPandas()) == []
    totals = [{r[0]: r[1] for r in df.groupBy("company_id").agg(F.sum("session_count")).collect()} for df in (usual, A.signals_by_week_rule(spark, small_dir))]
    assert totals[0] == totals[1]


def test_score_changes_are_the_sum_of_their_drivers(spark, small_dir):
    rows = A.score_change_drivers(spark, small_dir).toPandas()
    weeks = Q.dense_panel(spark, small_dir).select("week_start").distinct().count()
    assert (rows.groupby("company_id").size() == 5 * (weeks - 1)).all()
    sums = rows.groupby(["company_id", "week_start"]).agg(total=("contribution", "sum"), change=("score_change", "first"))
    assert (sums.total - sums.change).abs().max() <= 0.02


def test_tier_outcomes_count_all_trainable_rows(spark, small_dir):
    rows = A.credit_tier_outcomes(spark, small_dir).toPandas()
    assert len(rows) == 12 and (rows.advance_at_risk <= rows.advance_total).all()
    assert (rows[rows.rule_tier == 4].advance_total == 0).all()
    assert rows[rows.horizon_weeks == 8].company_weeks.sum() == Q.dataset_profile(spark, small_dir).first().trainable_rows


def test_replayed_models_know_the_past_only(spark, small_dir):
    panel = ScoringPipeline.from_dir(spark, small_dir).materialized_panel
    columns = ["company_id", "week_start", "training_rows", "probability"]
    got = walk_forward(panel).select(*columns).toPandas()
    weeks = sorted(got.week_start.unique())
    week = weeks[len(weeks) // 2]
    seen = F.col("week_start") <= F.lit(week - timedelta(weeks=8))
    # The same model, fitted on its own.
    train = panel.where(seen & F.col("is_trainable_8w"))
    prep = R.fit_feature_prep(train)
    fit = R.fit_logistic(prep.transform(train, ["bad_outcome_8w"]), prep, "bad_outcome_8w")
    alone = panel.where(F.col("week_start") == F.lit(week)).select("company_id", R.probability_expr(prep, fit).alias("alone")).toPandas()
    both = got[got.week_start == week].merge(alone, on="company_id")
    assert len(both) == len(alone) and (both.training_rows == train.count()).all()
    assert (both.probability - both.alone).abs().max() < 1e-5
    # Outcomes that weren't known yet change nothing.
    changed = panel.withColumn("bad_outcome_8w", F.when(seen, F.col("bad_outcome_8w")).otherwise(1 - F.col("bad_outcome_8w")))
    again = walk_forward(changed).select(*columns).toPandas()
    both = got.merge(again, on=["company_id", "week_start"])
    early, late = both[both.week_start <= week], both[both.week_start > week]
    assert (early.probability_x - early.probability_y).abs().max() < 1e-9
    assert (late.probability_x - late.probability_y).abs().max() > 1e-3
