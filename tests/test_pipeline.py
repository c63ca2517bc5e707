"""Invariants of the whole pipeline, plan checks, streams and the weekly refresh."""

from __future__ import annotations

import datetime
import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import compare
from tidemark.plans import queries as Q
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.plans.refresh import REFRESH_COLUMNS, PanelRefresh
from tidemark.streaming import jobs as streams


def test_panel_is_dense_and_conserves_revenue(spark, small_dir):
    p = ScoringPipeline.from_dir(spark, small_dir)
    panel = p.financial_panel
    companies = panel.select("company_id").distinct().count()
    weeks = panel.select("week_start").distinct().count()
    assert panel.count() == companies * weeks
    total = panel.agg(F.sum("gross_revenue_cents")).first()[0]
    lines = p.financial.revenue.agg(F.sum("gross_line_revenue_cents")).first()[0]
    assert total == lines


def test_rows_split_between_clean_and_rejects(spark, odd_dir):
    p = ScoringPipeline.from_dir(spark, odd_dir)
    assert p.financial.clean.count() + Q.invoice_line_rejects(spark, odd_dir).count() == p.invoice_lines.count()
    assert p.classified_events.count() + Q.event_rejects(spark, odd_dir).count() == p.events.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Q.latest_scores(spark, small_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = Q.latest_scores(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare(a, b) == []


def test_future_rows_do_not_change_past_features(spark, small_dir):
    p = ScoringPipeline.from_dir(spark, small_dir)
    cutoff = p.financial.revenue.agg(F.max("week_start")).first()[0]
    lines = p.invoice_lines
    early = lines.where(F.col("InvoiceDate").isNull() | (F.to_date("InvoiceDate") < F.lit(cutoff)))
    from tidemark.operators.financials import FinancialStage

    full = p.financial_panel.where(F.col("week_start") < F.lit(cutoff))
    part = FinancialStage.from_lines(early).panel.where(F.col("week_start") < F.lit(cutoff))
    # Company assignment depends on lifetime revenue, so compare totals over all companies.
    a = full.groupBy("week_start").agg(F.sum("gross_revenue").alias("g"), F.sum("mrr").alias("m")).toPandas()
    b = part.groupBy("week_start").agg(F.sum("gross_revenue").alias("g"), F.sum("mrr").alias("m")).toPandas()
    assert compare(a, b, rel=1e-9, abs_=1e-6) == []


def test_time_split_is_ordered_and_disjoint(spark, small_dir):
    rows = {r.split: r for r in Q.time_split(spark, small_dir).collect()}
    assert rows["train"].last_week < rows["validation"].first_week <= rows["validation"].last_week < rows["test"].first_week


HEADLINE = ["dense_panel", "signals_per_company_config", "scoring_panel", "latest_scores", "rule_score_auc", "customer_revenue", "ranked_scores"]


@pytest.mark.parametrize("name", HEADLINE)
def test_plans_have_no_python_udf_and_no_single_partition_window(spark, small_dir, name):
    df = getattr(Q, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("], [], [" not in line for line in windows), windows


def _split_files(spark, src, folder, parts):
    """Writes a table as several files in arrival order: ``parts`` filters, one file each."""
    os.makedirs(folder, exist_ok=True)
    df = spark.read.parquet(src)
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(folder, f"part{i}", f), os.path.join(folder, f"{i:03d}.parquet"))


def test_invoice_stream_with_late_files_and_restart_equals_batch(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(scratch, "in")
    # Lines before mid-2023 arrive last, as late rows for old weeks.
    late = F.col("InvoiceDate") < F.lit("2023-06-01")
    _split_files(spark, f"{small_dir}/invoice_lines.parquet", source, [~late | late.isNull(), F.lit(False)])
    state = os.path.join(scratch, "state")
    first = streams.invoice_stream_financials(spark, source, state).count()
    assert first > 0
    _split_files(spark, f"{small_dir}/invoice_lines.parquet", os.path.join(scratch, "more"), [late])
    shutil.move(os.path.join(scratch, "more", "000.parquet"), os.path.join(source, "100.parquet"))
    # A restart with the same state folder picks up only the new file.
    got = streams.invoice_stream_financials(spark, source, state).toPandas()
    want = Q.weekly_financials(spark, small_dir).toPandas()
    assert compare(got[want.columns], want) == []


def test_event_stream_equals_batch(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(scratch, "in")
    half = F.xxhash64("insert_id") % 2 == 0
    _split_files(spark, f"{odd_dir}/product_events.parquet", source, [half, ~half | F.col("insert_id").isNull()])
    got = streams.events_stream_signals(spark, source, f"{odd_dir}/event_mappings.parquet", os.path.join(scratch, "state"))
    want = Q.signals_per_company_config(spark, odd_dir).toPandas()
    assert compare(got.toPandas()[want.columns], want, rel=1e-9, abs_=1e-9) == []


def test_refresh_resumes_and_equals_full_build(spark, small_dir):
    p = ScoringPipeline.from_dir(spark, small_dir)
    store = tempfile.mkdtemp(prefix="refresh-")
    bucket = F.abs(F.xxhash64("InvoiceNo")) % 3
    ebucket = F.abs(F.xxhash64("insert_id")) % 3
    batches = [(p.invoice_lines.where(bucket == b), p.events.where(ebucket == b)) for b in range(3)]
    refresh = PanelRefresh(spark, store, p.mappings, p.feedback, p.profiles)
    refresh.run(batches[:2])
    assert refresh.last_committed() == 1
    # A new process resumes after the last committed batch.
    resumed = PanelRefresh(spark, store, p.mappings, p.feedback, p.profiles)
    got = resumed.run(batches).select(*REFRESH_COLUMNS).toPandas()
    want = Q.build_scoring_panel(spark, small_dir).select(*REFRESH_COLUMNS).toPandas()
    assert resumed.last_committed() == 2
    assert compare(got, want) == []
    profile = spark.read.json(resumed.profile_path).first()
    assert profile.panel_rows == len(want) and math.isclose(profile.trainable_rows, want["is_trainable_8w"].sum())


def test_published_model_can_be_loaded(spark, small_dir):
    from tidemark.plans import jobs
    from tidemark.plans.queries import folder_output

    Q.train_and_publish_scores(spark, small_dir)
    model, meta = jobs.load_published_model(spark, folder_output(spark, small_dir, "models", "risk_8w"))
    assert meta.target == "bad_outcome_8w" and meta.model_type == "logistic_regression"
    assert len(meta.features) == model.numFeatures


def test_missing_invoice_columns_fail_with_sorted_names(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="lines-")
    spark.read.parquet(f"{small_dir}/invoice_lines.parquet").drop("Country", "CustomerID").write.parquet(f"{folder}/invoice_lines.parquet")
    with pytest.raises(ValueError, match=r"\['Country', 'CustomerID'\]"):
        Q.scan_transactions(spark, folder)


def test_training_fails_without_trainable_rows(spark, small_dir):
    from tidemark.operators import labels as L

    panel = ScoringPipeline.from_dir(spark, small_dir).labelled_panel.withColumn("is_trainable_8w", F.lit(False))
    with pytest.raises(ValueError, match="no trainable rows"):
        L.trainable_rows(panel)


def test_output_contract_field_missing_fails(spark, small_dir):
    from tidemark.operators import signals as G

    p = ScoringPipeline.from_dir(spark, small_dir)
    signals = p.signals.select(*G.SIGNAL_FIELDS).drop("champion_user_rate")
    with pytest.raises(ValueError, match="champion_user_rate"):
        G.check_output_contract(signals, p.resolved_mappings)


def test_hot_customer_joins_like_others_when_its_partition_is_split(spark, small_dir):
    from tidemark.operators.financials import weekly_from_partials

    p = ScoringPipeline.from_dir(spark, small_dir)
    want = p.financial.weekly.toPandas()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = weekly_from_partials(p.financial.partials, p.financial.assignment).toPandas()
        assert compare(got[want.columns], want) == []
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_session_end_rule_is_decided_per_company(spark):
    from tidemark.operators.signals import weekly_from_user_partials

    def partial(company, ends, end_sum, end_n, all_sum, all_n, has_end):
        return (company, datetime.date(2024, 1, 1), "u1", "duration_seconds", has_end, 3, 2, 1, ends, 0, 0, end_sum, end_n, all_sum, all_n)

    columns = "company_id string, week_start date, user_id string, duration_property string, has_end_event boolean, champion_min_sessions int, events long, session_starts long, session_ends long, accepted long, rejected long, end_duration_sum double, end_duration_n long, all_duration_sum double, all_duration_n long"
    rows = [
        partial("occurs", 1, 30.0, 1, 50.0, 2, True),  # its end event occurs: only that one counts
        partial("never", 0, 0.0, 0, 40.0, 2, True),  # named, but never occurs: all events count
        partial("unnamed", 0, 0.0, 0, 12.0, 3, False),
    ]
    got = {r.company_id: r.avg_session_duration for r in weekly_from_user_partials(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"occurs": 30.0, "never": 20.0, "unnamed": 4.0}
    whole = {r.company_id: r.avg_session_duration for r in weekly_from_user_partials(spark.createDataFrame(rows, columns), end_rule="input").collect()}
    assert whole == {"occurs": 30.0, "never": None, "unnamed": 4.0}


def test_white_space_of_any_kind_is_trimmed(spark):
    from tidemark.functions import coerce as C

    df = spark.createDataFrame([("\t\u00a0Acme\n", " \n12.5\t", "\u00a0TRUE\n", "a,\tb\n,\u00a0")], "name string, number string, flag string, sources string")
    row = df.select(C.text_from("name"), C.number_from("number"), C.boolean_from("flag"), C.sources_from("sources")).first()
    assert tuple(row) == ("Acme", 12.5, True, ["a", "b"])


def test_latest_week_of_the_trend_equals_the_score_records(spark, small_dir):
    trend = Q.trend_records(spark, small_dir)
    weeks = [r.week_start for r in trend.select("week_start").collect()]
    assert weeks == sorted(weeks)
    latest = trend.where(F.col("week_start") == max(weeks)).drop("week_start").toPandas()
    assert compare(latest, Q.score_records(spark, small_dir).toPandas()[latest.columns]) == []


def test_portfolio_laws(spark, small_dir):
    summary = Q.portfolio_summary(spark, small_dir).first()
    actions = summary.advance_eligible_count + summary.monitor_count + summary.review_count + summary.declined_count
    tiers = summary.tier1_count + summary.tier2_count + summary.tier3_count + summary.tier4_count
    assert actions == tiers == summary.company_count
    capacity = {r.rule_tier: r for r in Q.advance_capacity_by_tier(spark, small_dir).collect()}
    assert sorted(capacity) == [1, 2, 3, 4] and capacity[4].total_advance == 0.0
    companies = Q.dense_panel(spark, small_dir).select("company_id").distinct().count()
    per_week = Q.tier_migration(spark, small_dir).groupBy("week_start").agg(F.sum("companies").alias("n")).collect()
    assert per_week and all(r.n == companies for r in per_week)
    scores = Q.rule_score(spark, small_dir).agg(F.min("capital_ready_rule_score"), F.max("capital_ready_rule_score")).first()
    assert 18.0 <= scores[0] and scores[1] <= 92.0
    signals = Q.signals_per_company_config(spark, small_dir).toPandas()
    assert signals.notna().all().all()
    assert signals["acceptance_rate"].between(0, 1).all() and signals["champion_user_rate"].between(0, 1).all()


def test_empty_events_give_an_empty_export(spark, small_dir):
    from tidemark.operators import signals as G
    from tidemark.sources.tables import EVENT_SCHEMA

    p = ScoringPipeline.from_dir(spark, small_dir)
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    signals = G.weekly_signals_per_company(empty, p.mappings).select(*G.SIGNAL_FIELDS)
    G.check_output_contract(signals, p.resolved_mappings)
    export = G.connector_export(signals, p.resolved_mappings, "note")
    assert export.count() == 0 and len(export.columns) == 11


def test_continuous_invoice_stream(spark, small_dir):
    from tidemark.streaming.partial_state import stream_folder

    scratch = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(scratch, "in")
    _split_files(spark, f"{small_dir}/invoice_lines.parquet", source, [F.lit(True)])
    query = streams.invoice_stream_financials(spark, source, scratch, continuous=True)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(os.path.join(stream_folder(scratch, "invoice_financials", source), "output")).toPandas()
    want = Q.weekly_financials(spark, small_dir).toPandas()
    assert compare(got[want.columns], want) == []


def test_jobs_write_their_tables_and_reports(spark, small_dir):
    from tidemark.plans.queries import folder_output

    expected = {
        ("tables", "latest_scores"): Q.latest_scores,
        ("tables", "behavioral_signals"): Q.connector_signals_export,
        ("quarantine", "invoice_lines"): Q.invoice_line_rejects,
        ("quarantine", "product_events"): Q.event_rejects,
        ("reports", "rule_split_metrics"): Q.rule_split_metrics,
        ("reports", "dataset_profile"): Q.dataset_profile,
    }
    for parts, query in expected.items():
        returned = query(spark, small_dir).count()
        path = folder_output(spark, small_dir, *parts)
        stored = spark.read.json(path) if parts[0] == "reports" else spark.read.parquet(path)
        assert stored.count() == returned, parts
