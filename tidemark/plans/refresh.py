"""Weekly refresh of the stored scoring panel as batches of new lines and events arrive.

State lives in one folder: additive sums of the batches (``invoice_sums``, ``event_sums``), the
panel partitioned by week, the dataset profile, and a commit marker per batch. Applying a batch:

1. writes the batch's sums, replacing an earlier attempt at the same batch;
2. rebuilds the labelled panel from all sums (exact: assignment, windows and labels may
   change anywhere when late rows arrive or revenue shifts);
3. finds the weeks whose rows differ from the stored panel (row hashes joined on the key)
   and overwrites only those week partitions (an upsert: rows replaced, never duplicated), or
   the whole panel if a week has vanished;
4. rewrites the dataset profile, then writes the batch's commit marker.

A restart reads the markers and resumes after the last committed batch; a batch that failed
before its marker is simply applied again. So is a committed batch whose rows, or those of any
batch before it, have changed since: the marker holds a fingerprint of them all.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import labels as L
from tidemark.operators import scorecard as S
from tidemark.operators import signals as G
from tidemark.operators.financials import FinancialStage, clean_transactions, combine_invoice_partials, invoice_partials, line_revenue
from tidemark.operators.panel import scoring_panel
from tidemark.plans.jobs import PANEL_COLUMNS, panel_columns, read_panel
from tidemark.session import cut_lineage
from tidemark.sources import tables as io
from tidemark.streaming.partial_state import StoredSums

KEY = ["company_id", "week_start"]
MARKER = "batch_id int, changed_weeks int, panel_rows bigint, fingerprint string"


def fingerprint(before: str, *tables: DataFrame) -> str:
    """A text that changes with ``before`` and with the rows of the tables, but not with their order."""
    rows = " ".join("{0}-{1}".format(*t.select(F.count("*"), F.coalesce(F.sum(F.xxhash64(*t.columns).cast("decimal(20, 0)")), F.lit(0))).first()) for t in tables)
    return hashlib.sha256(f"{before} {rows}".encode()).hexdigest()


class PanelRefresh:
    def __init__(self, spark: SparkSession, store: str, mappings: DataFrame, feedback: DataFrame, profiles: DataFrame):
        self.spark = spark
        self.store = store.rstrip("/")
        self.resolved = G.event_mapping(mappings)
        self.feedback = feedback
        self.profiles = profiles
        self.invoice_sums = StoredSums(spark, f"{self.store}/invoice_sums", combine_invoice_partials)
        self.event_sums = StoredSums(spark, f"{self.store}/event_sums", G.combine_event_counts)

    # folders ----------------------------------------------------------------------------
    @property
    def panel_path(self) -> str:
        return f"{self.store}/panel"

    @property
    def profile_path(self) -> str:
        return f"{self.store}/dataset_profile"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def committed(self) -> dict[int, str]:
        """The fingerprint of each committed batch."""
        path = f"{self.store}/commits"
        if not self._exists(path):
            return {}
        return {r.batch_id: r.fingerprint for r in self.spark.read.schema(MARKER).json(path).collect()}

    def last_committed(self) -> int:
        """The last batch whose commit marker exists, or -1."""
        return max(self.committed(), default=-1)

    # one batch ------------------------------------------------------------------------------
    def rebuild(self, batch_id: int, lines: DataFrame, events: DataFrame) -> DataFrame:
        """The labelled panel over this batch and all before it."""
        inv = self.invoice_sums.add(batch_id, invoice_partials(line_revenue(clean_transactions(lines))))
        ev = self.event_sums.add(batch_id, G.event_counts(events))
        financial = FinancialStage(combine_invoice_partials(inv)).panel
        signals = G.signals_from_user_partials(G.user_partials_from_counts(ev, self.resolved))
        scored = S.scorecard(scoring_panel(financial, signals, self.feedback, self.profiles))
        return panel_columns(L.with_labels(scored))

    def apply_batch(self, batch_id: int, lines: DataFrame, events: DataFrame, state: str) -> None:
        """Bring the stored panel up to date with a batch; ``state`` is its fingerprint."""
        fresh = cut_lineage(self.rebuild(batch_id, lines, events))  # compared and written
        row_hash = F.xxhash64(*[F.col(c) for c in PANEL_COLUMNS if c not in KEY])
        fresh_h = fresh.select(*KEY, row_hash.alias("_new"))
        if self._exists(self.panel_path):
            stored_h = read_panel(self.spark, self.panel_path).select(*KEY, row_hash.alias("_old"))
            diff = fresh_h.join(stored_h, KEY, "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old")))
        else:
            diff = fresh_h
        # One value per week: bounded by the length of the panel.
        weeks, present = ({r.week_start for r in rows.select("week_start").distinct().collect()} for rows in (diff, fresh))
        if weeks:
            changed, overwritten = fresh, "static"  # the whole panel, if a week has no rows any more
            if weeks <= present:
                changed = fresh.join(self.spark.createDataFrame([(w,) for w in weeks], "week_start date"), "week_start", "left_semi")
                overwritten = "dynamic"
            (
                changed.select(*PANEL_COLUMNS)
                .repartition("week_start")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", overwritten)
                .partitionBy("week_start")
                .parquet(self.panel_path)
            )
        stored = read_panel(self.spark, self.panel_path)
        io.write_json_report(L.dataset_profile(stored), self.profile_path)
        marker = self.spark.createDataFrame(
            [(batch_id, len(weeks), stored.count(), state)], MARKER
        )
        marker.coalesce(1).write.mode("overwrite").json(f"{self.store}/commits/batch={batch_id}")

    def run(self, batches: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
        """Applies all batches from the first new or changed one on; returns the stored panel."""
        done = self.committed()
        state, unchanged = "", len(done) <= len(batches)
        for batch_id, (lines, events) in enumerate(batches):
            state = fingerprint(state, lines, events)
            unchanged = unchanged and done.get(batch_id) == state
            if not unchanged:
                self.apply_batch(batch_id, lines, events, state)
        return read_panel(self.spark, self.panel_path)


# Columns of the stored panel that the weekly refresh reports.
REFRESH_COLUMNS = ["company_id", "week_start", "mrr", "mrr_change_pct", "capital_ready_rule_score", "rule_tier", "bad_outcome_8w", "is_trainable_8w"]
