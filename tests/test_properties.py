"""Property checks with generated inputs: scorecard arithmetic and positions."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.ranking import global_position
from tidemark.operators import scorecard as S

SCORE_INPUTS = (
    "company_id string, week_start date, acceptance_rate double, session_duration_change_pct double, "
    "frustration_score double, champion_user_rate double, mrr_change_pct double, top_customer_concentration double"
)
value = st.one_of(st.none(), st.floats(min_value=-1.0, max_value=60.0, allow_nan=False))


def _bucket(x, edges, higher):
    if x is None:
        return 18.0
    for edge, score in zip(edges, (92.0, 75.0, 45.0)):
        if (x >= edge) if higher else (x <= edge):
            return score
    return 18.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(value, value, value, value, value, value), min_size=1, max_size=40))
def test_rule_score_matches_numpy(spark, rows):
    d = dt.date(2024, 1, 1)
    data = [(f"c{i}", d, *r) for i, r in enumerate(rows)]
    got = {r.company_id: r for r in S.scorecard(spark.createDataFrame(data, SCORE_INPUTS)).collect()}
    for cid, _, acc, eng, fru, cha, mrr, con in data:
        a = _bucket(acc, (0.70, 0.60, 0.45), True)
        e = _bucket(eng, (0.0, -0.05, -0.20), True)
        s = _bucket(fru, (5.0, 10.0, 20.0), False)
        c = _bucket(cha, (0.40, 0.25, 0.10), True)
        m = _bucket(mrr, (0.0, -0.05, -0.20), True)
        k = _bucket(con, (0.20, 0.35, 0.50), False)
        ret = 0.65 * c + 0.35 * m
        total = 0.25 * a + 0.20 * e + 0.20 * ret + 0.20 * s + 0.15 * k
        want = float(np.rint(total * 100.0) / 100.0)
        assert got[cid].capital_ready_rule_score == want
        tier = 1 if want >= 85 else 2 if want >= 70 else 3 if want >= 55 else 4
        assert got[cid].rule_tier == tier


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=200), st.integers(min_value=1, max_value=9))
def test_positions_are_a_permutation_in_order(spark, values, parts):
    df = spark.createDataFrame([(f"k{i:03d}", v) for i, v in enumerate(values)], "k string, v int")
    got = global_position(df, [F.col("v").desc(), F.col("k").asc()], partitions=parts).collect()
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, len(values) + 1))
    assert [(r.v, r.k) for r in by_pos] == sorted(((r.v, r.k) for r in got), key=lambda t: (-t[0], t[1]))


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
            st.integers(min_value=-10**12, max_value=10**12).map(str),
            st.sampled_from(["", " ", "n/a", "Infinity", "-inf", "1e999", "1.5.2", "+.5", " 7 "]),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_number_from_agrees_with_python_parsing(spark, texts):
    import math
    import re

    from tidemark.functions.coerce import DECIMAL_TEXT, number_from

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(number_from("t").alias("n")).collect()]
    for text, value in zip(texts, got):
        t = text.strip()
        want = float(t) if re.match(DECIMAL_TEXT, t) else 0.0
        want = want if math.isfinite(want) else 0.0
        assert value == want, text
