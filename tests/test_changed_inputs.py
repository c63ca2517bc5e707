"""Jobs run again after their input has changed, and inputs with unusable numbers."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from frames import compare
from tidemark.functions.expressions import WEEK_RULES, week_start
from tidemark.operators import financials as FN
from tidemark.plans import queries as Q
from tidemark.plans.pipeline import ScoringPipeline
from tidemark.plans.refresh import REFRESH_COLUMNS, PanelRefresh
from tidemark.sources.tables import INVOICE_SCHEMA
from tidemark.streaming import jobs as streams
from tidemark.streaming import partial_state


@pytest.fixture
def growing_dir(spark, small_dir, tmp_path):
    """A copy of the tables whose lines and events can grow under the same names."""
    folder = str(tmp_path / "tables")
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)

    def use(share: int) -> str:
        for name in ("invoice_lines", "product_events"):
            table = spark.read.parquet(f"{small_dir}/{name}.parquet")
            table.where(F.pmod(F.xxhash64(*table.columns), F.lit(3)) < share).toPandas().to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us", index=False)
        return folder

    return use


def test_streams_follow_a_file_that_was_replaced(spark, growing_dir):
    for share in (1, 3):
        folder = growing_dir(share)
        assert compare(Q.invoice_stream_financials(spark, folder).toPandas(), Q.weekly_financials(spark, folder).toPandas()) == []
        assert compare(Q.events_stream_signals(spark, folder).toPandas(), Q.signals_per_company_config(spark, folder).toPandas()) == []


def test_refresh_applies_changed_batches_again(spark, growing_dir, tmp_path):
    for share in (1, 3):
        p = ScoringPipeline.from_dir(spark, growing_dir(share))
        early = [(p.invoice_lines.where("InvoiceDate < '2023-09-01'"), p.events.where("timestamp < '2023-09-01'")), (p.invoice_lines.where("InvoiceDate >= '2023-09-01' or InvoiceDate is null"), p.events.where("timestamp >= '2023-09-01' or timestamp is null"))]
        got = PanelRefresh(spark, str(tmp_path / "store"), p.mappings, p.feedback, p.profiles).run(early).select(*REFRESH_COLUMNS)
        assert compare(got.toPandas(), p.labelled_panel.select(*REFRESH_COLUMNS).toPandas()) == []


def test_refresh_goes_on_after_a_failure_and_drops_vanished_weeks(spark, small_dir, tmp_path, monkeypatch):
    p = ScoringPipeline.from_dir(spark, small_dir)

    def refresh(store: str, until: str, *edges: str):
        edges = ["1900-01-01", *edges, until]
        batches = [tuple(t.where((F.col(c) >= low) & (F.col(c) < high)) for t, c in ((p.invoice_lines, "InvoiceDate"), (p.events, "timestamp"))) for low, high in zip(edges, edges[1:])]
        return PanelRefresh(spark, str(tmp_path / store), p.mappings, p.feedback, p.profiles).run(batches).select(*REFRESH_COLUMNS).toPandas()

    refresh("store", "2100-01-01", "2023-06-01")
    apply = PanelRefresh.apply_batch

    def fail_later(self, batch_id, *args):
        if batch_id:
            raise RuntimeError("lost")
        apply(self, batch_id, *args)

    # The first batch has changed, and the job ends before the second one, which hasn't, is applied again.
    monkeypatch.setattr(PanelRefresh, "apply_batch", fail_later)
    with pytest.raises(RuntimeError):
        refresh("store", "2023-10-01", "2023-05-01")
    monkeypatch.undo()
    got = refresh("store", "2023-10-01", "2023-05-01")
    assert compare(got, refresh("new", "2023-10-01")) == []


def test_sums_of_many_batches_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partial_state, "MERGED", 2)
    sums = partial_state.StoredSums(spark, str(tmp_path / "sums"), lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))
    for number in [*range(7), 5, 6, 7, 8]:  # a job that starts again with batch 5
        n = number + (10 if number == 5 else 0)
        found = sums.add(number, spark.createDataFrame([("every", n), (f"only {number}", 1)], "key string, n long"))
    assert sums.tables(8) == [str(tmp_path / "sums" / "8" / "0")]
    rows = [(r.key, r.n) for r in found.collect()]
    assert sorted(rows) == sorted([("every", 28 + 10), ("every", 8), *((f"only {i}", 1) for i in range(9))])


def test_sums_that_are_read_once_are_merged_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partial_state, "MERGED", 2)
    merged = []

    def merge(rows):
        merged.append(rows.count())
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    source = str(tmp_path / "source")
    for number in range(9):
        spark.createDataFrame([("every", number), (f"only {number}", 1)], "key string, n long").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("key string, n long").option("maxFilesPerTrigger", 1).parquet(source)
    args = stream, lambda batch: batch, merge, lambda sums: sums, str(tmp_path / "state")
    for _ in range(2):  # the second run finds nothing new
        rows = partial_state.run_partial_stream(spark, *args).collect()
        assert sorted((r.key, r.n) for r in rows) == sorted([("every", 36), *((f"only {i}", 1) for i in range(9))])
    assert merged == [18]

    # Batches that are read one by one follow, with numbers after those of the stream.
    sums = partial_state.StoredSums(spark, str(tmp_path / "state" / "sums"), merge)
    for number in range(9, 17):
        found = sums.add(number, spark.createDataFrame([("every", number)], "key string, n long"))
        assert found.where("key = 'every'").agg(F.sum("n")).first()[0] == sum(range(number + 1))
        assert found.count() <= 10 + 5


def test_a_result_stays_while_another_folder_is_processed(spark, small_dir, growing_dir):
    held = Q.dataset_profile(spark, small_dir)
    before = held.collect()
    assert Q.dataset_profile(spark, growing_dir(1)).collect() != []
    assert held.collect() == before


def test_lines_with_unusable_numbers_are_rejected(spark):
    odd = [float("nan"), float("inf"), float("-inf"), 1e300]
    values = [(5.0, 1.0), *[(5.0, x) for x in odd], *[(x, 1.0) for x in odd]]
    rows = [(str(i), "item", None, 1, datetime(2024, 1, 8), price, customer, None) for i, (price, customer) in enumerate(values)]
    lines = spark.createDataFrame(rows, INVOICE_SCHEMA)
    reasons = {int(r.InvoiceNo): r.reject_reason for r in FN.invoice_line_rejects(lines).collect()}
    assert reasons == dict.fromkeys(range(1, 5), "missing_customer") | {5: "missing_price", 6: "missing_price", 7: "non_positive_price", 8: "missing_price"}
    assert [r.line_revenue for r in FN.line_revenue(FN.clean_transactions(lines)).collect()] == [5.0]


def test_weeks_start_after_the_day_that_the_rule_names(spark):
    days = spark.createDataFrame([(datetime(2024, 1, 13, 23, 59),)], "at timestamp_ntz")  # a Saturday
    got = days.select(*(week_start("at", rule).alias(rule) for rule in WEEK_RULES)).first().asDict()
    assert got == {"W-SUN": date(2024, 1, 8), "W-MON": date(2024, 1, 9), "W-TUE": date(2024, 1, 10), "W-WED": date(2024, 1, 11), "W-THU": date(2024, 1, 12), "W-FRI": date(2024, 1, 13), "W-SAT": date(2024, 1, 7)}
    with pytest.raises(ValueError):
        week_start("at", "W-XYZ")


def _count_results(monkeypatch) -> list[str]:
    """The paths that streams write results to, one entry for each time."""
    paths, write = [], partial_state.io.write_table
    monkeypatch.setattr(partial_state.io, "write_table", lambda df, path: (paths.append(path), write(df, path))[1])
    return paths


def _in_files(spark, table: str, folder: str, files: int) -> str:
    spark.read.parquet(table).repartition(files).write.parquet(folder)
    return folder


def test_event_stream_computes_its_result_once_for_many_files(spark, small_dir, tmp_path, monkeypatch):
    source = _in_files(spark, f"{small_dir}/product_events.parquet", str(tmp_path / "events"), 3)
    args = spark, source, f"{small_dir}/event_mappings.parquet", str(tmp_path / "state")

    def fail(df, path):
        raise RuntimeError("lost")

    # The first run ends when all files are read, before it has written a result.
    monkeypatch.setattr(partial_state.io, "write_table", fail)
    with pytest.raises(Exception, match="lost"):
        streams.events_stream_signals(*args)
    monkeypatch.undo()
    results = _count_results(monkeypatch)
    got = streams.events_stream_signals(*args).toPandas()
    assert len(results) == 1
    want = Q.signals_per_company_config(spark, small_dir).toPandas()
    assert compare(got[want.columns], want, rel=1e-9, abs_=1e-9) == []


def test_invoice_stream_computes_its_result_once_for_many_files(spark, small_dir, tmp_path, monkeypatch):
    source = _in_files(spark, f"{small_dir}/invoice_lines.parquet", str(tmp_path / "lines"), 3)
    results = _count_results(monkeypatch)
    got = streams.invoice_stream_financials(spark, source, str(tmp_path / "state")).toPandas()
    assert len(results) == 1
    want = Q.weekly_financials(spark, small_dir).toPandas()
    assert compare(got[want.columns], want) == []
