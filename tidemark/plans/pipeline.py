"""The scoring pipeline over one folder of input tables, built lazily and shared by queries.

``ScoringInputs`` names the input tables; ``ScoringPipeline`` builds each stage once (as a
lazy plan) from them: financial panel, signals, scoring panel, scorecard and labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import labels as L
from tidemark.operators import scorecard as S
from tidemark.operators import signals as G
from tidemark.operators.financials import FinancialStage
from tidemark.operators.panel import scoring_panel
from tidemark.session import cut_lineage
from tidemark.sources import tables as io

TABLES = [
    "invoice_lines",
    "product_events",
    "event_mappings",
    "company_names",
    "company_profiles",
    "feedback_weekly",
    "applications",
]


@dataclass(frozen=True)
class ScoringInputs:
    invoice_lines: str
    product_events: str
    event_mappings: str
    company_names: str
    company_profiles: str
    feedback_weekly: str
    applications: str

    @classmethod
    def from_dir(cls, data_dir: str, extension: str = ".parquet") -> "ScoringInputs":
        base = data_dir.rstrip("/")
        return cls(**{t: f"{base}/{t}{extension}" for t in TABLES})


class ScoringPipeline:
    def __init__(self, spark: SparkSession, inputs: ScoringInputs, company_count: int = 80):
        self.spark = spark
        self.inputs = inputs
        self.company_count = company_count

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "ScoringPipeline":
        return cls(spark, ScoringInputs.from_dir(data_dir))

    # raw inputs -------------------------------------------------------------------------
    @cached_property
    def invoice_lines(self) -> DataFrame:
        return io.read_invoice_lines(self.spark, self.inputs.invoice_lines)

    @cached_property
    def events(self) -> DataFrame:
        return io.read_events(self.spark, self.inputs.product_events)

    @cached_property
    def mappings(self) -> DataFrame:
        return io.read_event_mappings(self.spark, self.inputs.event_mappings)

    @cached_property
    def names(self) -> DataFrame:
        return io.read_company_names(self.spark, self.inputs.company_names)

    @cached_property
    def profiles(self) -> DataFrame:
        return io.read_company_profiles(self.spark, self.inputs.company_profiles)

    @cached_property
    def feedback(self) -> DataFrame:
        return io.read_feedback(self.spark, self.inputs.feedback_weekly)

    @cached_property
    def applications(self) -> DataFrame:
        return io.read_applications(self.spark, self.inputs.applications)

    # stages -----------------------------------------------------------------------------
    @cached_property
    def financial(self) -> FinancialStage:
        return FinancialStage.from_lines(self.invoice_lines, self.company_count)

    @cached_property
    def financial_panel(self) -> DataFrame:
        return self.financial.panel

    @cached_property
    def companies(self) -> DataFrame:
        """The panel's companies: those the customers were dealt into."""
        return self.financial.assignment.select("company_id").distinct()

    @cached_property
    def resolved_mappings(self) -> DataFrame:
        return G.event_mapping(self.mappings)

    @cached_property
    def classified_events(self) -> DataFrame:
        return G.classify_with_mapping(self.events, self.resolved_mappings)

    @cached_property
    def user_partials(self) -> DataFrame:
        """Events summed per company, week and user; written once and read by every count."""
        return cut_lineage(G.user_week_partials(self.classified_events))

    @cached_property
    def weekly_events(self) -> DataFrame:
        return G.weekly_from_user_partials(self.user_partials)

    @cached_property
    def signals(self) -> DataFrame:
        return G.signal_fields(G.with_duration_change(self.weekly_events))

    @cached_property
    def scoring_panel(self) -> DataFrame:
        return scoring_panel(self.financial_panel, self.signals, self.feedback, self.profiles)

    @cached_property
    def scored_panel(self) -> DataFrame:
        """Scoring panel with sub-scores, rule score and credit decision."""
        return S.scorecard(self.scoring_panel)

    @cached_property
    def labelled_panel(self) -> DataFrame:
        """Scored panel with every forward change, ratio, availability flag and label."""
        return L.with_labels(self.scored_panel)

    @cached_property
    def materialized_panel(self) -> DataFrame:
        """The labelled panel written once to the shared checkpoint folder.

        Model fitting scans the panel many times; it has one row per company and week, so
        writing it is cheap and every later scan skips the raw lines and events.
        """
        return cut_lineage(self.labelled_panel)

    @cached_property
    def latest_week(self):
        """The global latest panel week, as a scalar subquery column.

        The grid ends at the last week of any clean line, so the maximum is taken over the
        written invoice partials rather than by recomputing the panel.
        """
        return self.financial.partials.select(F.max("week_start")).scalar()

    @cached_property
    def latest_scores(self) -> DataFrame:
        return self.scored_panel.where(F.col("week_start") == self.latest_week)
