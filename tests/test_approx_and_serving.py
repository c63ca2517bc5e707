"""Approximate queries within their error bounds; the serving CSV round trip is exact."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from frames import compare
from tidemark.functions import coerce as C
from tidemark.operators import portfolio as P
from tidemark.operators import risk as R
from tidemark.plans import queries as Q
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.sources import serving


def test_approx_active_users_within_bounds(spark, odd_dir):
    approx = Q.approx_active_users(spark, odd_dir)
    exact = Q.weekly_event_counts(spark, odd_dir).select("company_id", "week_start", "active_users")
    joined = exact.join(approx, ["company_id", "week_start"], "full_outer").toPandas()
    assert joined["active_users"].notna().all() and joined["active_users_approx"].notna().all()
    err = (joined["active_users_approx"] - joined["active_users"]).abs()
    assert (err <= joined["active_users"].mul(0.15).clip(lower=1)).all()
    assert (err <= joined["active_users"].mul(0.05).clip(lower=1)).mean() >= 0.95


def test_approx_feature_medians_rank_condition(spark, small_dir):
    got = {r.feature: r for r in Q.approx_feature_medians(spark, small_dir).collect()}
    p = ScoringPipeline.from_dir(spark, small_dir)
    rows, _ = Q._trainable_with_split(p)
    train = rows.where(F.col("split") == "train").toPandas()
    for feature in R.NUMERIC_FEATURES:
        values = sorted(v for v in train[feature].astype(float) if not math.isnan(v))
        if not values:
            continue
        r = got[feature]
        n = len(values)
        assert r.value_count == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_approx]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_coercion_rules(spark):
    # Made-up cells as typed into a spreadsheet.
    cells = [(" 12.5 ",), ("1e3",), ("",), (None,), ("n/a",), ("Infinity",), ("-3",), ("2.9",), ("7",)]
    df = spark.createDataFrame(cells, "t string")
    got = df.select(
        C.number_from("t").alias("n"), C.nullable_number_from("t").alias("m"), C.tier_from("t").alias("tier")
    ).collect()
    assert [r.n for r in got] == [12.5, 1000.0, 0.0, 0.0, 0.0, 0.0, -3.0, 2.9, 7.0]
    assert [r.m for r in got][2:6] == [None, None, None, None]
    assert [r.tier for r in got] == [4, 4, 4, 4, 4, 4, 4, 2, 4]
    flags = spark.createDataFrame([("True",), ("TRUE ",), ("yes",), ("1",), (None,)], "t string")
    assert [r.b for r in flags.select(C.boolean_from("t").alias("b")).collect()] == [True, True, False, False, False]
    lists = spark.createDataFrame([(" mixpanel , amplitude ",), (",,",), (None,)], "t string")
    assert [r.s for r in lists.select(C.sources_from("t").alias("s")).collect()] == [["mixpanel", "amplitude"], [], []]


def test_serving_round_trip_is_exact(spark, small_dir):
    p = ScoringPipeline.from_dir(spark, small_dir)
    enriched = P.enrich_names(p.financial_panel.select("company_id").distinct(), p.names)
    records = P.score_records(p.latest_scores, enriched, p.resolved_mappings)
    folder = tempfile.mkdtemp(prefix="serving-")
    paths = serving.write_serving_tables({"score_records": records}, folder)
    loaded = serving.load_serving_tables(spark, paths, p.names)["score_records"]
    want = records.toPandas()
    got = loaded.select(*want.columns).toPandas()
    assert compare(got, want, rel=0, abs_=0) == []


def test_table_counts(spark):
    a = spark.range(3)
    b = spark.range(0)
    got = {r.table: r.rows for r in P.table_counts({"a": a, "b": b}).collect()}
    assert got == {"a": 3, "b": 0}


def test_events_read_from_csv_equal_parquet(spark, small_dir):
    from tidemark.sources import tables as io

    folder = tempfile.mkdtemp(prefix="csv-")
    parquet = io.read_events(spark, f"{small_dir}/product_events.parquet")
    # Spark writes milliseconds unless told otherwise; the events carry microseconds.
    writer = parquet.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
    writer.option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        f"{folder}/product_events.csv"
    )
    from_csv = io.read_events(spark, f"{folder}/product_events.csv")
    assert from_csv.schema == parquet.schema
    assert compare(from_csv.toPandas(), parquet.toPandas(), rel=1e-12, abs_=0) == []
