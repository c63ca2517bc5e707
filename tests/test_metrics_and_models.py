"""Rank metrics and positions against brute force; model fits against their optimality."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.ranking import global_position
from tidemark.operators import evaluation as E
from tidemark.operators import risk as R


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    ordered = sorted(rows, key=lambda r: (-r[0], r[2], r[3]))
    hits, precisions = 0, []
    for k, (_, y, _, _) in enumerate(ordered, start=1):
        if y == 1:
            hits += 1
            precisions.append(hits / k)
    return sum(precisions) / len(precisions) if precisions else None


@pytest.fixture(scope="module")
def scored_rows():
    rng = random.Random(7)
    rows = []
    for i in range(400):
        split = rng.choice(["train", "validation", "test"])
        s = round(rng.random(), 1)  # few distinct values: many ties
        y = 1 if rng.random() < 0.3 + 0.4 * s else 0
        rows.append((f"c{rng.randint(0, 30):02d}", f"2024-01-{rng.randint(1, 28):02d}", split, s, y))
    # Duplicated keys and a one-class split.
    rows += [("c00", "2024-01-01", "only", 0.5, 1), ("c01", "2024-01-01", "only", 0.2, 1)]
    return rows


def test_auc_and_ap_match_brute_force(spark, scored_rows):
    df = spark.createDataFrame(scored_rows, "company_id string, week_start string, split string, s double, y int")
    auc = {r.split: r.roc_auc for r in E.roc_auc(df).collect()}
    ap = {r.split: r.average_precision for r in E.average_precision(df).collect()}
    splits = {r[2] for r in scored_rows} | {"all"}
    for split in splits:
        sel = [(s, y, c, w) for c, w, sp, s, y in scored_rows if split in (sp, "all")]
        want_auc = _brute_auc([(s, y) for s, y, _, _ in sel])
        if want_auc is None:
            assert auc[split] is None
        else:
            assert math.isclose(auc[split], want_auc, rel_tol=1e-12)
        assert math.isclose(ap[split], _brute_ap(sel), rel_tol=1e-12)


def test_split_metrics_nulls_for_one_class_and_empty(spark):
    rows = [("a", "2024-01-01", "train", 0.2, 0), ("b", "2024-01-01", "train", 0.9, 1), ("c", "2024-01-08", "validation", 0.3, 1)]
    df = spark.createDataFrame(rows, "company_id string, week_start string, split string, s double, y int")
    got = {r.split: r for r in E.split_metrics(df).collect()}
    assert got["train"].roc_auc == 1.0 and math.isclose(got["train"].brier, (0.04 + 0.01) / 2)
    assert got["validation"].rows == 1 and got["validation"].roc_auc is None and got["validation"].brier is None
    assert got["test"].rows == 0 and got["test"].positive_rate is None


def test_global_position_matches_sorting_for_any_partition_count(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", float(rng.randint(0, 20))) for i in range(1500)]
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    df = spark.createDataFrame(rows, "k string, v double")
    for parts in (1, 3, 16):
        got = {r.k: r.position for r in global_position(df, [F.col("v").desc(), F.col("k").asc()], partitions=parts).collect()}
        assert got == want


def test_time_split_cut_offs(spark):
    import datetime as dt

    start = dt.date(2020, 1, 6)
    weeks = [start + dt.timedelta(weeks=i) for i in range(90)]
    df = spark.createDataFrame([(w,) for w in weeks], "week_start date")
    b = R.split_bounds(df)
    assert b.weeks == 90 and b.train_end == weeks[62] and b.val_end == weeks[int(90 * 0.85)]
    with pytest.raises(ValueError):
        R.split_bounds(df.limit(9))


def _planted(spark, n=600, seed=11):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    seg = rng.choice(["a", "b", None], size=n)
    z = -0.3 + 1.5 * x1 - 0.8 * x2 + np.where(seg == "a", 0.7, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    x2 = np.where(rng.random(n) < 0.1, np.nan, x2)
    rows = [(f"c{i}", float(a), None if math.isnan(b) else float(b), s, int(t)) for i, (a, b, s, t) in enumerate(zip(x1, x2, seg, y))]
    return spark.createDataFrame(rows, "company_id string, f1 double, f2 double, company_segment string, label int")


def test_logistic_fit_is_the_penalised_optimum(spark):
    df = _planted(spark)
    prep = R.fit_feature_prep(df, ["f1", "f2"])
    wide = prep.transform(df, ["company_id", "label"])
    fit = R.fit_logistic(wide, prep, "label")
    pdf = wide.toPandas()
    x = pdf[prep.feature_names].to_numpy(dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    w = np.array([fit.coefficients[f] for f in prep.feature_names])
    p = 1 / (1 + np.exp(-(x @ w + fit.intercept)))
    grad_w = x.T @ (p - y) / len(y) + 0.02 * w
    grad_b = (p - y).mean()
    assert np.max(np.abs(grad_w)) < 1e-6 and abs(grad_b) < 1e-6
    # Planted signs are recovered.
    assert fit.coefficients["f1"] > 0.5 and fit.coefficients["f2"] < -0.2
    # Scoring with the stored coefficients is exact.
    scored = df.select("company_id", R.probability_expr(prep, fit).alias("p")).toPandas()
    assert np.allclose(scored["p"].to_numpy(), p, rtol=1e-12, atol=1e-15)


def test_feature_prep_fits_on_train_only(spark):
    df = _planted(spark)
    prep = R.fit_feature_prep(df, ["f1", "f2"])
    pdf = df.toPandas()
    assert math.isclose(prep.medians["f2"], float(pdf["f2"].median()), rel_tol=1e-12)
    filled = pdf["f2"].fillna(pdf["f2"].median())
    assert math.isclose(prep.scales["f2"], float(filled.std()), rel_tol=1e-9)
    assert prep.categories == ["a", "b", "unknown"]
    unseen = spark.createDataFrame([("z", 0.0, None, "new", 0)], df.schema)
    row = prep.transform(unseen, ["company_id"]).first()
    assert [row[n] for n in prep.indicator_names] == [0.0, 0.0, 0.0]


def test_boosted_trees_are_deterministic_and_ignore_test_rows(spark):
    df = _planted(spark, n=300).withColumn("split", F.when(F.col("f1") > 1.0, "test").when(F.col("f1") > 0.5, "validation").otherwise("train"))
    prep = R.fit_feature_prep(df.where("split = 'train'"), ["f1", "f2"])
    wide = prep.transform(df, ["company_id", "split", "label"])
    m1, a1 = R.fit_boosted_trees(wide, prep, "label")
    m2, a2 = R.fit_boosted_trees(wide.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label"))), prep, "label")
    p1 = R.gbt_probability(m1, a1, wide, ["company_id"]).toPandas().sort_values("company_id")
    p2 = R.gbt_probability(m2, a2, wide, ["company_id"]).toPandas().sort_values("company_id")
    assert np.allclose(p1["probability"].to_numpy(), p2["probability"].to_numpy())
    assert ((p1["probability"] > 0) & (p1["probability"] < 1)).all()
