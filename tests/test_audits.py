"""Where figures come from: customers, reports and event names behind them."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from frames import compare
from tidemark.operators.audits import event_mapping_gaps, mrr_change_drivers
from tidemark.operators.signals import classify_with_mapping, event_mapping
from tidemark.plans import analyses as A
from tidemark.plans import queries as Q
from tidemark.sources.tables import EVENT_SCHEMA, MAPPING_SCHEMA

MONDAY = date(2024, 1, 1)


def test_mrr_changes_equal_a_count_of_all_customers(spark):
    rng = random.Random(9)
    weeks = [MONDAY + timedelta(weeks=i) for i in range(14)]
    rows = [(f"k{rng.randrange(6)}", rng.choice(weeks[1:-1]), rng.choice([0, 100, 300])) for _ in range(60)] + [("k0", weeks[0], 100), ("k1", weeks[-1], 50)]
    company = {f"k{i}": f"co_{i % 2}" for i in range(6)}
    grid = spark.createDataFrame([(c, w) for c in ("co_0", "co_1", "empty") for w in weeks], "company_id string, week_start date")
    revenue = defaultdict(int)
    for customer, week, cents in rows:
        revenue[customer, weeks.index(week)] += cents

    def mrr(customer, i):
        span = range(max(0, i - 3), i + 1)
        return sum(revenue[customer, k] for k in span) / len(span) / 100 * 4.345

    want = {(c, w): [0.0] * 7 for c in ("co_0", "co_1", "empty") for w in weeks[4:]}
    for customer, co in company.items():
        for i in range(4, len(weeks)):
            now, before = mrr(customer, i), mrr(customer, i - 4)
            new = not any(revenue[customer, k] for k in range(i - 3))
            place = (1 if new else 2) if before == 0 else 5 if now == 0 else 3 if now > before else 4
            sums = want[co, weeks[i]]
            sums[0], sums[6] = sums[0] + before, sums[6] + now
            sums[place] += abs(now - before)
    got = mrr_change_drivers(spark.createDataFrame(rows, "customer_id string, week_start date, gross_cents long"), spark.createDataFrame(list(company.items()), "customer_id string, company_id string"), grid).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}


def test_mrr_of_drivers_is_that_of_the_panel(spark, small_dir):
    rows = A.mrr_change_drivers(spark, small_dir).toPandas().merge(Q.mrr_arr(spark, small_dir).toPandas(), on=["company_id", "week_start"])
    assert len(rows) and (rows.mrr_x - rows.mrr_y).abs().max() < 1e-6
    assert (rows.previous_mrr + rows.new_mrr + rows.returning_mrr + rows.expansion_mrr - rows.contraction_mrr - rows.lost_mrr - rows.mrr_x).abs().max() < 1e-6


def test_last_version_of_a_score_is_the_current_one(spark, small_dir):
    versions = A.score_versions(spark, small_dir)
    columns = ["company_id", "week_start", "rule_tier", "credit_action"]
    assert compare(versions.where("known_until is null").select(*columns).toPandas(), Q.credit_decisions(spark, small_dir).select(*columns).toPandas()) == []
    rows = sorted(versions.collect())
    for a, b in zip(rows, rows[1:]):
        same = (a.company_id, a.week_start) == (b.company_id, b.week_start)
        assert a.known_until == (b.known_from if same else None)
        assert same or b.known_from == datetime.combine(b.week_start, datetime.min.time()) + timedelta(days=7)


def test_event_names_that_mappings_miss(spark):
    at = datetime(2024, 1, 1)
    names = ["begin", "Begin ", "other", "other", "good"]
    rows = [(str(i), "a", f"u{i}", name, at + timedelta(hours=i), None) for i, name in enumerate(names)] + [("x", "b", None, "begin", at, None)]
    mappings = spark.createDataFrame([("a", [], ("begin", "stop", ["good", "begin", "great"], [None], None), (None, None, None), None)], MAPPING_SCHEMA)
    resolved = event_mapping(mappings)
    classified = classify_with_mapping(spark.createDataFrame(rows, EVENT_SCHEMA), resolved)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in event_mapping_gaps(classified, resolved).collect()}
    assert got == {
        ("a", "Begin "): ("variant", "session_start", 1, 1, at + timedelta(hours=1), at + timedelta(hours=1)),
        ("a", "other"): ("unmapped", None, 2, 2, at + timedelta(hours=2), at + timedelta(hours=3)),
        ("a", "stop"): ("unseen", "session_end", 0, 0, None, None),
        ("a", "great"): ("unseen", "accepted", 0, 0, None, None),
        ("b", "begin"): ("unmapped", None, 1, 0, at, at),
    }


def test_uncounted_events_are_all_reported(spark, small_dir):
    unflagged = Q.classify_events(spark, small_dir).where("not (is_session_start or is_session_end or is_accepted or is_rejected)").count()
    assert A.event_mapping_gaps(spark, small_dir).agg(F.sum("event_count")).first()[0] == unflagged


def test_all_feature_sets_are_judged_on_the_same_rows(spark, small_dir):
    rows = A.feature_set_comparison(spark, small_dir).toPandas()
    assert len(rows) == 12
    assert (rows.groupby("split")[["rows", "positive_rate"]].nunique() == 1).all().all()
    everything = rows[rows.feature_set == "all"].drop(columns="feature_set").reset_index(drop=True)
    assert compare(everything, Q.model_split_metrics(spark, small_dir).toPandas()) == []
