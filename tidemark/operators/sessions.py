"""User sessions from event times alone, and how customers stay: by cohorts of their first month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import cents_to_amount, week_start

GAP_MINUTES = 30
EVENTS_PER_TASK = 250_000  # on average; a task holds its events in memory to drop copies and to sort


def user_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of each user of each company: events that follow one another by at most the gap.

    One exchange by user serves the removal of repeated deliveries, the order and the sums. The number
    of its tasks follows that of the events, so a task needs no more memory when there are more events.
    """
    user = ["company_id", "user_id"]
    usable = events.where("company_id is not null and user_id is not null and timestamp is not null")
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // EVENTS_PER_TASK + 1)
    once = usable.select(*user, "insert_id", "timestamp").repartition(tasks, *user).dropDuplicates([*user, "insert_id"])
    order = Window.partitionBy(*user).orderBy("timestamp")
    before = F.lag("timestamp").over(order)
    begins = (before.isNull() | (F.col("timestamp") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))).cast("int")
    numbered = once.withColumn("begins", begins).withColumn("session", F.sum("begins").over(order))
    sessions = numbered.groupBy(*user, "session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("event_count")
    )
    length = "(session_end - session_start)"
    seconds = F.expr(f"extract(DAY FROM {length}) * 86400L + extract(HOUR FROM {length}) * 3600 + extract(MINUTE FROM {length}) * 60 + extract(SECOND FROM {length})")
    return sessions.select(*user, "session_start", "session_end", "event_count", seconds.cast("double").alias("duration_seconds"), week_start("session_start").alias("week_start"))


def customer_cohorts(revenue: DataFrame, assignment: DataFrame) -> DataFrame:
    """Customers and revenue that each company keeps, by month of first purchase and months since.

    Lines are summed to customer and month first; only these sums meet the companies.
    """
    keys = ["customer_id", *(["company_id"] if "company_id" in revenue.columns else [])]
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = revenue.groupBy(*keys, month.alias("month")).agg(F.sum("gross_line_revenue_cents").alias("cents")).where("cents > 0")
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy(*keys)))
    if "company_id" not in keys:
        active = active.join(assignment.select("customer_id", "company_id"), "customer_id")
    months = active.groupBy("company_id", "cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))

    last = revenue.select(F.max(month)).scalar()
    first = months.where("months_since = 0").select("company_id", "cohort", F.col("active_customers").alias("cohort_customers"), F.col("cents").alias("first_cents"))
    grid = first.withColumn("months_since", F.explode(F.sequence(F.lit(0), last - F.col("cohort"))))
    filled = grid.join(months, ["company_id", "cohort", "months_since"], "left").fillna(0, ["active_customers", "cents"])
    return filled.select(
        "company_id",
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        cents_to_amount("cents").alias("gross_revenue"),
        (F.col("active_customers") / F.col("cohort_customers")).alias("customer_retention"),
        (F.col("cents") / F.col("first_cents")).alias("revenue_retention"),
    )
