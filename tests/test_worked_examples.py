"""Weekly measures, labels and signals of a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tidemark.operators import signals as G
from tidemark.operators.evaluation import average_precision, roc_auc
from tidemark.operators.financials import FinancialStage, invoice_line_rejects
from tidemark.operators.labels import with_labels
from tidemark.sources.tables import EVENT_SCHEMA, INVOICE_SCHEMA, MAPPING_SCHEMA, invoice_schema, read_invoice_lines

SUNDAY, MONDAY = datetime(2024, 1, 7, 23, 59), datetime(2024, 1, 8)
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)


def test_weekly_financials_of_two_companies(spark):
    lines = [("1", 10, SUNDAY, 1), ("2", 5, MONDAY, 2), ("C3", 4, MONDAY, 3), ("4", 3, MONDAY, 4), ("C5", -1, MONDAY, 4), ("6", 2, SUNDAY, 5)]
    rows = [(no, "item", None, quantity, at, 10.0, float(customer), None) for no, quantity, at, customer in lines]
    stage = FinancialStage.from_lines(spark.createDataFrame(rows, INVOICE_SCHEMA), company_count=2)
    # The deal turns after each round: 1 | 2, then 4 | 3, then 5 |.
    assert {r.customer_id: r.company_id for r in stage.assignment.collect()} == {"1": "co_000", "2": "co_001", "3": "co_001", "4": "co_000", "5": "co_000"}
    columns = ["gross_revenue", "net_revenue", "cancellation_amount", "invoice_count", "cancellation_count", "active_customers", "units_sold", "top_customer_revenue"]
    got = {(r.company_id, r.week_start): tuple(r[c] for c in columns) for r in stage.panel.collect()}
    assert got == {
        ("co_000", FIRST): (120, 120, 0, 2, 0, 2, 12, 100),
        ("co_000", SECOND): (30, 20, 10, 2, 1, 1, 2, 30),
        ("co_001", FIRST): (0, 0, 0, 0, 0, 0, 0, 0),
        ("co_001", SECOND): (90, 90, 40, 2, 1, 2, 9, 50),
    }


def test_lines_that_name_their_company_are_not_dealt(spark, tmp_path):
    lines = [("1", 10, SUNDAY, 1, "x"), ("2", 5, MONDAY, 1, "y"), ("3", 4, MONDAY, 2, "y"), ("4", 1, MONDAY, 2, None)]
    rows = [(no, "item", None, quantity, at, 10.0, float(customer), None, company) for no, quantity, at, customer, company in lines]
    path = str(tmp_path / "lines.parquet")
    spark.createDataFrame(rows, invoice_schema(["company_id"])).write.parquet(path)
    stage = FinancialStage.from_lines(read_invoice_lines(spark, path))
    assert {(r.company_id, r.customer_id, r.gross_revenue) for r in stage.assignment.collect()} == {("x", "1", 100), ("y", "1", 50), ("y", "2", 40)}
    got = {(r.company_id, r.week_start): (r.gross_revenue, r.active_customers, r.top_customer_revenue) for r in stage.panel.collect()}
    assert got == {("x", FIRST): (100, 1, 100), ("x", SECOND): (0, 0, 0), ("y", FIRST): (0, 0, 0), ("y", SECOND): (90, 2, 50)}
    assert [r.reject_reason for r in invoice_line_rejects(read_invoice_lines(spark, path)).collect()] == ["missing_company"]


def test_csv_columns_are_read_by_name(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("company_id,Note,CustomerID,UnitPrice,Quantity,InvoiceNo,Country,InvoiceDate\nx,n,7,2.5,4, 1,France,2024-01-08T10:00:00\n")
    row = read_invoice_lines(spark, str(path)).first()
    assert (row.InvoiceNo, row.Quantity, row.UnitPrice, row.CustomerID, row.StockCode, row.Country, row.company_id) == (" 1", 4, 2.5, 7.0, None, "France", "x")


@pytest.mark.parametrize("total_loss", [False, True])
def test_labels_one_week_ahead(spark, total_loss):
    weeks = {
        "revenue": [(100.0, 10, 0), (84.0, 10, 0), (0.0, 10, 0), (49.0, 10, 0), (40.0, 10, 0)],
        "customers": [(100.0, 10, 0), (100.0, 9, 0), (100.0, 7, 0)],
        "cancelled": [(100.0, 10, 5000), (100.0, 10, 1199), (100.0, 10, 1200)],
    }
    rows = [(c, date(2024, 1, 1 + 7 * i), *w, 10000) for c, ws in weeks.items() for i, w in enumerate(ws)]
    panel = spark.createDataFrame(rows, "company_id string, week_start date, mrr double, active_customers long, cancellation_amount_cents long, gross_revenue_cents long")
    labelled = with_labels(panel, horizons=(1,), zero_fall_is_total_loss=total_loss).orderBy("week_start").collect()
    bad = {c: [r.bad_outcome_1w for r in labelled if r.company_id == c] for c in weeks}
    # A fall to zero counts only on request; small companies and last weeks are never bad.
    assert bad == {"revenue": [1, int(total_loss), 0, 0, 0], "customers": [0, 1, 0], "cancelled": [0, 1, 0]}


def mapping(spark, companies):
    rows = [(c, None, (start, end, ["yes"], ["no"], None), None, None) for c, start, end in companies]
    return G.event_mapping(spark.createDataFrame(rows, MAPPING_SCHEMA))


def table(spark, events):
    return spark.createDataFrame([(str(i), c, user, name, MONDAY, seconds) for i, (c, user, name, seconds) in enumerate(events)], EVENT_SCHEMA)


def test_session_ends_count_only_for_companies_that_have_them(spark):
    resolved = mapping(spark, [("has", "go", "stop"), ("never", "go", "bye"), ("none", "go", None)])
    events = [("has", "a", "go", 100.0)] * 3 + [("has", "b", "go", None)] * 2 + [("has", "a", "stop", 20.0), ("has", None, "yes", None), ("has", "c", "no", None)]
    events += [("never", "a", "go", 10.0), ("never", "a", "x", 30.0), ("none", "a", "go", 5.0), ("none", "a", "stop", 15.0)]
    direct = G.user_week_partials(G.classify_with_mapping(table(spark, events), resolved))
    stored = G.user_partials_from_counts(G.event_counts(table(spark, events)), resolved)
    for partials in (direct, stored):
        rows = {r.company_id: r for r in G.weekly_from_user_partials(partials).collect()}
        assert {c: r.avg_session_duration for c, r in rows.items()} == {"has": 20.0, "never": 20.0, "none": 10.0}
        has = rows["has"]
        assert (has.session_count, has.accepted_count, has.rejected_count, has.active_users, has.champion_user_rate) == (5, 1, 1, 3, 0.5)


def test_a_changed_mapping_applies_to_stored_counts_without_repeated_weeks(spark):
    batches = [G.event_counts(table(spark, [("c", "a", "open", 5.0), ("c", "a", "begin", 5.0)])), G.event_counts(table(spark, [("c", "a", "begin", 5.0)]))]
    counts = batches[0].unionByName(batches[1])
    for start, sessions in (("open", 1), ("begin", 2)):
        signals = G.signals_from_user_partials(G.user_partials_from_counts(counts, mapping(spark, [("c", start, None)])))
        assert [(r.week_start, r.session_count, r.active_users) for r in signals.select("week_start", "session_count", "active_users").collect()] == [(SECOND, sessions, 1)]


def test_rank_metrics_of_scores_that_are_all_different_equal_all_pairs(spark):
    rows = [("test", "c", FIRST, (i * 7919 % 1009) / 1009 / 50, int(i * i % 7 == 2)) for i in range(1000)] + [("test", "c", FIRST, 3.5, 1), ("test", "c", FIRST, -2.0, 1)]
    df = spark.createDataFrame(rows, "split string, company_id string, week_start date, s double, y int")
    ranked = sorted(((r[3], r[4]) for r in rows), reverse=True)
    good, bad = [s for s, y in ranked if y], [s for s, y in ranked if not y]
    places = [i for i, (_, y) in enumerate(ranked, 1) if y]
    precision = sum(k / place for k, place in enumerate(places, 1)) / len(places)
    assert roc_auc(df, include_all=False).first().roc_auc == pytest.approx(sum(g > b for g in good for b in bad) / len(good) / len(bad))
    assert average_precision(df, include_all=False).first().average_precision == pytest.approx(precision)
