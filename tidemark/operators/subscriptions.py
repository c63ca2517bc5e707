"""Recurring revenue of companies from their subscription records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import cents_to_amount, div0, is_finite, money_cents, relative_change, week_start
from tidemark.operators.financials import company_window, dense_grid
from tidemark.session import cut_lineage


def subscription_financials(subscriptions: DataFrame) -> DataFrame:
    """Weekly MRR, cancellations and customer concentration of each company.

    ``subscriptions`` has company_id, customer_id, monthly_price, started_on and ended_on (null while
    running). One counts from the week of its start to the last week before that of its end, in which
    it counts as cancelled. Rows lacking a company, customer, start or a finite price above 0 are
    dropped, an end that isn't later than the start is none, and repeated rows count each time.

    Starts and ends are summed to customer and week and written once, so the records are read once,
    and a customer with very many subscriptions is no more work than one whose price changes as often.
    """
    usable = subscriptions.where(is_finite("monthly_price") & (F.col("monthly_price") > 0)).dropna(subset=["company_id", "customer_id", "started_on"])
    usable = usable.withColumn("ended_on", F.when(F.col("ended_on") > F.col("started_on"), F.col("ended_on")))
    cents = money_cents(F.lit(1), "monthly_price")

    def change(week, sign: int):
        return F.struct(week_start(week).alias("week_start"), F.lit(sign).cast("long").alias("subscriptions"), (sign * cents).alias("cents"))

    changes = F.filter(F.array(change("started_on", 1), change("ended_on", -1)), lambda c: c["week_start"].isNotNull())
    customer = ["company_id", "customer_id"]
    weekly = usable.select(*customer, F.explode(changes).alias("change")).select(*customer, "change.*")
    weekly = weekly.groupBy(*customer, "week_start").agg(F.sum("subscriptions").alias("subscriptions"), F.sum("cents").alias("cents"), F.count_if(F.col("subscriptions") < 0).alias("cancelled"))
    weekly = cut_lineage(weekly)

    # What a customer pays stays the same until their next change. Sums over customers need only the
    # changes. The largest payment needs every week of such a stretch: it is covered by the one or two
    # spans of 2^k weeks, k as large as possible, that start with it and end with it.
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    sizes = range(((last - first).days // 7 + 1).bit_length() if first else 1)
    order = Window.partitionBy(*customer).orderBy("week_start")
    active, paid = F.sum("subscriptions").over(order), F.sum("cents").over(order)
    until = F.coalesce(F.date_sub(F.lead("week_start").over(order), 7), F.lit(last))
    steps = weekly.select("company_id", "week_start", "subscriptions", "cents", "cancelled", active.alias("active"), paid.alias("paid"), until.alias("until"))
    weeks = F.when(F.col("active") > 0, F.datediff("until", "week_start") / 7 + 1).otherwise(1).cast("long")
    steps = steps.withColumn("k", F.length(F.bin(weeks)) - 1).withColumn("latest", F.date_sub("until", F.expr("(shiftleft(1, k) - 1) * 7")))
    starts = F.when((F.col("active") > 0) & (F.col("latest") > F.col("week_start")), F.array("week_start", "latest")).otherwise(F.array("week_start"))
    customers = (F.col("active") > 0).cast("long") - (F.col("active") > F.col("subscriptions")).cast("long")
    counted = {"subscriptions": F.col("subscriptions"), "cents": F.col("cents"), "cancelled": F.col("cancelled"), "customers": customers}
    spans = steps.select("company_id", "k", "paid", *[c.alias(name) for name, c in counted.items()], F.posexplode(starts).alias("second", "week_start"))
    sums = spans.groupBy("company_id", "week_start").agg(
        *[F.sum(F.when(F.col("second") == 0, F.col(name))).alias(name) for name in counted],
        *[F.max(F.when(F.col("k") == k, F.col("paid"))).alias(f"top_{k}") for k in sizes],
    )

    grid = dense_grid(weekly.select("company_id").distinct(), weekly)
    filled = grid.join(sums, ["company_id", "week_start"], "left").fillna(0, [*counted, "top_0"])
    filled = filled.withColumn("top_cents", F.col(f"top_{sizes[-1]}"))
    for k in reversed(sizes[:-1]):  # a span of 2^(k+1) weeks is two of 2^k
        filled = filled.withColumn("top_cents", F.greatest(f"top_{k}", "top_cents", F.lag("top_cents", 2**k).over(company_window())))

    def so_far(name: str):
        return F.sum(name).over(company_window())

    counts = ["active_subscriptions", "cancelled_subscriptions", "active_customers"]
    filled = filled.select("company_id", "week_start", so_far("subscriptions").alias(counts[0]), F.col("cancelled").alias(counts[1]), so_far("customers").alias(counts[2]), so_far("cents").alias("cents"), "top_cents")
    filled = filled.withColumn("mrr", cents_to_amount("cents"))
    return filled.select(
        "company_id",
        "week_start",
        *counts,
        "mrr",
        (F.col("mrr") * 12).alias("arr"),
        relative_change("mrr", F.lag("mrr", 4).over(company_window())).alias("mrr_change_pct"),
        div0("cancelled_subscriptions", F.col("active_subscriptions") + F.col("cancelled_subscriptions")).alias("cancellation_rate"),
        div0("top_cents", "cents").alias("top_customer_concentration"),
    )
