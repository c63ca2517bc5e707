"""Do behavioural signals move before revenue does?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import clip, is_finite
from tidemark.operators.financials import company_window

SIGNALS = (
    "acceptance_rate",
    "session_count",
    "session_duration_change_pct",
    "events_per_session",
    "champion_user_rate",
    "frustration_score",
    "support_ticket_count",
)
MAX_LEAD_WEEKS = 12


def signal_lead_times(panel: DataFrame, signals: tuple[str, ...] = SIGNALS, max_lead_weeks: int = MAX_LEAD_WEEKS) -> DataFrame:
    """Correlation of each signal with the MRR change some weeks later, within companies.

    ``panel`` has a row for each company and week, without gaps. Levels that differ between companies
    don't count: every value is compared with its company's mean. ``correlation`` is null where a
    signal, or the later change, never varies within any company.

    Each company's covariance and variances are aggregated first; their sums over companies, weighted
    by pairs, are those of the differences from the means. So no pair is exchanged between tasks twice.
    """
    later = F.array(*(F.struct(F.lit(k).alias("lead_weeks"), F.lead("mrr_change_pct", k).over(company_window()).alias("y")) for k in range(max_lead_weeks + 1)))
    values = F.array(*(F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("x")) for s in signals))
    rows = panel.select("company_id", values.alias("values"), later.alias("later"))
    rows = rows.select("company_id", "later", F.inline(F.filter("values", lambda v: is_finite(v["x"]))))
    pairs = rows.select("company_id", "signal", "x", F.inline(F.filter("later", lambda v: v["y"].isNotNull())))

    within = pairs.groupBy("company_id", "signal", "lead_weeks").agg(
        F.count("*").alias("n"),
        F.covar_pop("x", "y").alias("xy"),
        *(F.when(F.min(v) < F.max(v), F.var_pop(v)).otherwise(0.0).alias(v + v) for v in "xy"),
    )
    total = {v: F.sum(F.col("n") * F.col(v)) for v in ("xy", "xx", "yy")}
    correlation = clip(F.try_divide(total["xy"], F.sqrt(total["xx"]) * F.sqrt(total["yy"])), -1.0, 1.0)
    found = within.groupBy("signal", "lead_weeks").agg(F.sum("n").alias("pair_count"), correlation.alias("correlation"))

    names = F.explode(F.array(*(F.lit(s) for s in signals))).alias("signal")
    every = panel.sparkSession.range(1).select(names).select("signal", F.explode(F.sequence(F.lit(0), F.lit(max_lead_weeks))).alias("lead_weeks"))
    return every.join(found, ["signal", "lead_weeks"], "left").fillna(0, ["pair_count"])
