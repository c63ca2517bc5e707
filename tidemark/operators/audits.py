"""Where figures come from: customers behind a change of MRR, feedback behind a score, and events that
a mapping leaves uncounted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import strip
from tidemark.operators import scorecard as S
from tidemark.operators.financials import MRR_WEEKS_PER_MONTH

# A customer's MRR is a mean over up to four weeks. Twelfths of cents hold it exactly.
MEAN_WEEKS, PARTS = 4, 12


def mrr_change_drivers(partials: DataFrame, assignment: DataFrame, grid: DataFrame) -> DataFrame:
    """Each company's MRR now and four weeks earlier, and the customers' changes by kind.

    ``partials`` are sums by customer and week. A week's revenue counts in the MRR of four weeks, and
    as earlier MRR in that of the next four; only these weeks get rows, not every customer and week.
    """
    own = "company_id" in partials.columns
    customer = ["company_id", "customer_id"]
    rows = partials if own else partials.join(assignment.select("customer_id", "company_id"), "customer_id")
    weekly = rows.groupBy(*customer, "week_start").agg(F.sum("gross_cents").alias("cents")).where("cents > 0")
    weekly = weekly.withColumn("first_week", F.min("week_start").over(Window.partitionBy(*customer)))

    first, last = (grid.select(f("week_start")).scalar() for f in (F.min, F.max))
    spread = weekly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(2 * MEAN_WEEKS - 1)))).withColumn("week_start", F.date_add("week_start", 7 * F.col("later")))
    counted = F.date_diff("week_start", first) / 7 - MEAN_WEEKS + 1  # weeks up to the earlier one
    inside = spread.where((F.col("week_start") <= last) & (counted >= 1))
    is_now = F.col("later") < MEAN_WEEKS
    sums = inside.groupBy(*customer, "week_start", "first_week").agg(
        F.sum(F.when(is_now, F.col("cents")).otherwise(0) * (PARTS // MEAN_WEEKS)).alias("now"), F.sum(F.when(is_now, 0).otherwise(F.col("cents"))).alias("before")
    )
    sums = sums.withColumn("before", (F.col("before") * (PARTS / F.least(counted, F.lit(MEAN_WEEKS))).cast("long")))
    now, before, change = F.col("now"), F.col("before"), F.col("now") - F.col("before")
    is_new = F.col("first_week") > F.date_sub("week_start", 7 * MEAN_WEEKS)
    kinds = {
        "previous_mrr": before,
        "new_mrr": F.when((before == 0) & is_new, now),
        "returning_mrr": F.when((before == 0) & ~is_new, now),
        "expansion_mrr": F.when((before > 0) & (change > 0), change),
        "contraction_mrr": F.when((now > 0) & (change < 0), -change),
        "lost_mrr": F.when(now == 0, before),
        "mrr": now,
    }
    totals = sums.groupBy("company_id", "week_start").agg(*(F.sum(amount).alias(name) for name, amount in kinds.items()))
    weeks = grid.where(counted >= 1).select("company_id", "week_start")
    amounts = (F.coalesce(F.col(name) / (100.0 * PARTS) * MRR_WEEKS_PER_MONTH, F.lit(0.0)).alias(name) for name in kinds)
    return weeks.join(totals, ["company_id", "week_start"], "left").select("company_id", "week_start", *amounts)


def score_versions(scoring_panel: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every version of each weekly score, by when it was known.

    The first one holds from the end of the week; each later report of feedback starts another.
    """
    key = ["company_id", "week_start"]
    week_end = F.date_add("week_start", 7).cast("timestamp_ntz")
    # A week without feedback by its end starts without a score of sentiment.
    nothing = scoring_panel.select(*key, F.lit(None).cast("timestamp_ntz").alias("reported_at"), F.lit(None).cast("double").alias("frustration_score"))
    reports = nothing.unionByName(feedback.select(nothing.columns)).withColumn("known_from", F.greatest("reported_at", week_end))
    latest = F.max(F.struct("reported_at", "frustration_score"))  # nulls come first
    versions = reports.groupBy(*key, "known_from").agg(latest["frustration_score"].alias("frustration_score"))
    versions = versions.withColumn("known_until", F.lead("known_from").over(Window.partitionBy(*key).orderBy("known_from")))
    rows = S.scorecard(scoring_panel.drop("frustration_score").join(versions, key))
    return rows.select(*key, "known_from", "known_until", "frustration_score", "capital_ready_rule_score", "rule_tier", "credit_action")


def event_mapping_gaps(classified: DataFrame, resolved: DataFrame) -> DataFrame:
    """Event names that a company's mapping misses (``variant`` if only case or outer white space
    differ, else ``unmapped``), and mapped names that no event bears (``unseen``)."""
    key = ["company_id", "event_name"]
    roles = {"session_start": F.array("session_start_event"), "session_end": F.array("session_end_event"), "accepted": F.col("accepted_events"), "rejected": F.col("rejected_events")}

    def with_role(names: Column, role: int) -> Column:
        return F.transform(names, lambda name: F.struct(name.alias("event_name"), F.lit(role).alias("role")))

    names = F.concat(*(with_role(found, i) for i, found in enumerate(roles.values())))
    mapped = resolved.select("company_id", F.explode(names).alias("name")).select("company_id", "name.*").where("event_name is not null").groupBy(*key).agg(F.min("role").alias("role"))

    flagged = F.col("is_session_start") | F.col("is_session_end") | F.col("is_accepted") | F.col("is_rejected")
    per_user = classified.groupBy(*key, "user_id").agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.bool_or(flagged).alias("flagged"))
    seen = per_user.groupBy(*key).agg(F.sum("n").alias("event_count"), F.count("user_id").alias("user_count"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.bool_or("flagged").alias("flagged"))

    plain = F.lower(strip("event_name"))
    similar = mapped.groupBy("company_id", plain.alias("plain")).agg(F.min("role").alias("role"))
    missed = seen.where("not flagged").withColumn("plain", plain).join(similar, ["company_id", "plain"], "left").withColumn("status", F.when(F.col("role").isNull(), "unmapped").otherwise("variant"))
    unseen = mapped.join(seen, key, "left_anti").withColumn("status", F.lit("unseen"))
    role = F.get(F.array(*(F.lit(r) for r in roles)), F.col("role")).alias("role")
    counts = ["event_count", "user_count", "first_seen", "last_seen"]
    return missed.unionByName(unseen, allowMissingColumns=True).fillna(0, counts[:2]).select(*key, "status", role, *counts)
