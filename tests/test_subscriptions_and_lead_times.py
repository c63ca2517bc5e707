"""Recurring revenue and lead times of signals compared with plain Python on rows made up here."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tidemark.operators.lead_times import signal_lead_times
from tidemark.operators.subscriptions import subscription_financials

SUBSCRIPTIONS = "company_id string, customer_id long, monthly_price double, started_on date, ended_on date"
MONDAY = date(2024, 1, 1)


def test_recurring_revenue_equals_a_count_of_each_week(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        start = MONDAY + timedelta(rng.randrange(120))
        rows.append((f"c{rng.randrange(4)}", rng.randrange(9), rng.randrange(1, 9999) / 100, start, rng.choice([None, start + timedelta(rng.randrange(1, 60))])))
    rows += rows[:20] + [("late", 1, 5.0, MONDAY + timedelta(100), None)]
    nan = float("nan")
    unusable = [(None, 1, 1.0, MONDAY, None), ("x", None, 1.0, MONDAY, None), ("x", 1, nan, MONDAY, None), ("x", 1, float("inf"), MONDAY, None), ("x", 1, 0.0, MONDAY, None), ("x", 1, None, MONDAY, None), ("x", 1, 1.0, None, MONDAY)]
    days = [d for r in rows for d in r[3:] if d]
    first, last = (d - timedelta(d.weekday()) for d in (min(days), max(days)))
    want = {}
    for company in {r[0] for r in rows}:
        mrr = []
        for k in range((last - first).days // 7 + 1):
            monday, sunday = first + timedelta(7 * k), first + timedelta(7 * k + 6)
            own = [r for r in rows if r[0] == company and r[3] <= sunday]
            active = [r for r in own if r[4] is None or r[4] > sunday]
            cancelled = sum(r[4] is not None and monday <= r[4] <= sunday for r in own)
            paid = {}
            for r in active:
                paid[r[1]] = paid.get(r[1], 0) + r[2]
            mrr.append(sum(paid.values()))
            change = min(max(mrr[k] / mrr[k - 4] - 1, -1), 3) if k >= 4 and mrr[k - 4] else 0
            shares = cancelled / (len(active) + cancelled) if active or cancelled else 0, max(paid.values()) / mrr[k] if paid else 0
            want[company, monday] = (len(active), cancelled, len(paid), mrr[k], 12 * mrr[k], change, *shares)
    rows = [(*r[:4], r[4] or rng.choice([None, r[3]])) for r in rows]  # an end on the day of the start is none
    table = spark.createDataFrame(rows + unusable, SUBSCRIPTIONS)
    got = {(r[0], r[1]): tuple(r)[2:] for r in subscription_financials(table).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], abs=1e-9), key
    assert subscription_financials(table.limit(0)).count() == 0


def test_long_subscriptions_are_not_spread_over_their_weeks(spark):
    """Only the grid of companies and weeks has a row for each week; a subscription has a few in all."""
    weeks = 300
    rows = [("c", 1, 5.0, MONDAY, None), ("c", 2, 7.0, MONDAY + timedelta(21), MONDAY + timedelta(7 * 200)), ("c", 3, 1.0, MONDAY + timedelta(7 * (weeks - 1)), None)]
    result = subscription_financials(spark.createDataFrame(rows, SUBSCRIPTIONS))
    top = [round(r.top_customer_concentration * r.mrr, 9) for r in result.orderBy("week_start").collect()]
    assert top == [5.0] * 3 + [7.0] * 197 + [5.0] * 100
    generated = [line for line in result._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in line]
    assert sum("sequence(" in line for line in generated) == 1


def lead_times(spark, rows):
    panel = spark.createDataFrame(rows, "company_id string, week_start date, s double, still double, mrr_change_pct double")
    return {(r.signal, r.lead_weeks): (r.pair_count, r.correlation) for r in signal_lead_times(panel, ("s", "still"), 3).collect()}


def test_lead_times_count_movements_within_companies(spark):
    rng = np.random.default_rng(3)
    odd = [None, float("nan"), float("inf")]
    series = {c: [(odd[i % 3] if i % 7 == 6 else float(rng.normal()), float(rng.normal())) for i in range(n)] for c, n in (("a", 30), ("b", 9), ("c", 2), ("d", 1))}
    rows = [(c, MONDAY + timedelta(7 * i), x, 4.0, y) for c, values in series.items() for i, (x, y) in enumerate(values)]
    got = lead_times(spark, rows)
    assert len(got) == 8
    for lead in range(4):
        left, right = [], []
        for values in series.values():
            pairs = np.array([(x, values[i + lead][1]) for i, (x, _) in enumerate(values) if i + lead < len(values) and x is not None and np.isfinite(x)]).reshape(-1, 2)
            if len(pairs):
                left += list(pairs[:, 0] - pairs[:, 0].mean())
                right += list(pairs[:, 1] - pairs[:, 1].mean())
        assert got["s", lead] == (len(left), pytest.approx(np.corrcoef(left, right)[0, 1]))
        assert got["still", lead][1] is None
    moved = lead_times(spark, [(c, w, x + 1000 if c == "a" and x is not None else x, still, y) for c, w, x, still, y in rows])
    assert {k: v[1] for k, v in moved.items() if k[0] == "s"} == pytest.approx({k: v[1] for k, v in got.items() if k[0] == "s"})
    assert set(lead_times(spark, rows[:0]).values()) == {(0, None)}
