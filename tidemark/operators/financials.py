"""Invoice lines to the dense company-by-week financial panel.

Plan shape: lines are pre-aggregated to (customer, week, invoice) before the only join with
a customer-sized table, so the join and every later shuffle move partial sums, not lines.
Money is summed exactly as integer cents and turned into double amounts at the end. The panel is one row per
company and week; its windows partition by company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import MONDAY_WEEKS, cents_to_amount, clip, div0, money_cents, relative_change, week_start
from tidemark.functions.ranking import global_position
from tidemark.session import cut_lineage

COMPANY_COUNT = 80
MRR_WEEKS_PER_MONTH = 4.345

MEASURES = [
    "gross_revenue",
    "net_revenue",
    "cancellation_amount",
    "invoice_count",
    "cancellation_count",
    "active_customers",
    "units_sold",
    "top_customer_revenue",
]
MONEY = ["gross_revenue", "net_revenue", "cancellation_amount", "top_customer_revenue"]


def company_window() -> Window:
    return Window.partitionBy("company_id").orderBy("week_start")


def _own_company(df: DataFrame) -> list[str]:
    """The column of company ids, if the invoice data name their companies themselves."""
    return ["company_id"] if "company_id" in df.columns else []


# Comparisons take NaN as greater than any number, so one test excludes NaN, infinite and oversized
# values. Ids must fit a 64-bit integer, prices the cents of one.
ID_LIMIT, PRICE_LIMIT = 9.2e18, 9.2e16


def _reject_reason(lines: DataFrame) -> Column:
    """The first rule that a line fails. A value that is no usable number counts as missing."""
    unusable_id = F.col("CustomerID").isNull() | (F.abs("CustomerID") >= ID_LIMIT)
    reason = (
        F.when(unusable_id, F.lit("missing_customer"))
        .when(F.col("InvoiceDate").isNull(), F.lit("missing_date"))
        .when(F.col("UnitPrice").isNull() | (F.col("UnitPrice") >= PRICE_LIMIT), F.lit("missing_price"))
        .when(F.col("Quantity").isNull(), F.lit("missing_quantity"))
        .when(~(F.col("UnitPrice") > 0), F.lit("non_positive_price"))
    )
    return reason.when(F.col("company_id").isNull(), F.lit("missing_company")) if _own_company(lines) else reason


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Usable invoice lines; repeated rows stay. Customer ids become integer text.

    The keep rule is the exact complement of ``_reject_reason``, written as a conjunction so
    that the null checks and the price test are pushed into the Parquet scan.
    """
    usable = (
        F.col("CustomerID").isNotNull()
        & F.col("InvoiceDate").isNotNull()
        & F.col("UnitPrice").isNotNull()
        & F.col("Quantity").isNotNull()
        & (F.col("UnitPrice") > 0)
        & (F.col("UnitPrice") < PRICE_LIMIT)
        & (F.abs("CustomerID") < ID_LIMIT)
    )
    if _own_company(lines):
        usable &= F.col("company_id").isNotNull()
    return lines.where(usable).select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Quantity").alias("quantity"),
        F.col("InvoiceDate").alias("invoice_date"),
        F.col("UnitPrice").alias("unit_price"),
        F.col("CustomerID").cast("long").cast("string").alias("customer_id"),
        F.col("Country").alias("country"),
        *_own_company(lines),
    )


def invoice_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines cleaning drops, with the first rule each one fails."""
    return lines.withColumn("reject_reason", _reject_reason(lines)).where(F.col("reject_reason").isNotNull())


def line_revenue(clean: DataFrame, week_rule: str = MONDAY_WEEKS) -> DataFrame:
    """Revenue fields and week per clean line. ``*_cents`` columns are exact integer cents."""
    amount = money_cents("quantity", "unit_price")
    is_cancel = (F.col("quantity") < 0) | F.col("invoice_no").startswith("C")
    return (
        clean.select(
            "invoice_no",
            "customer_id",
            "invoice_date",
            "quantity",
            "unit_price",
            amount.alias("line_revenue_cents"),
            is_cancel.alias("is_cancellation"),
            week_start("invoice_date", week_rule).alias("week_start"),
            *_own_company(clean),
        )
        .withColumn(
            "gross_line_revenue_cents",
            F.when(F.col("line_revenue_cents") > 0, F.col("line_revenue_cents")).otherwise(F.lit(0).cast("long")),
        )
        .withColumn(
            "cancellation_line_amount_cents",
            F.when(F.col("is_cancellation"), F.abs("line_revenue_cents")).otherwise(F.lit(0).cast("long")),
        )
        .withColumn("line_revenue", cents_to_amount("line_revenue_cents"))
        .withColumn("gross_line_revenue", cents_to_amount("gross_line_revenue_cents"))
        .withColumn("cancellation_line_amount", cents_to_amount("cancellation_line_amount_cents"))
    )


LINE_REVENUE_COLUMNS = [
    "invoice_no",
    "customer_id",
    "invoice_date",
    "quantity",
    "unit_price",
    "line_revenue",
    "is_cancellation",
    "gross_line_revenue",
    "cancellation_line_amount",
    "week_start",
]


def week_bucket(clean: DataFrame, week_rule: str = MONDAY_WEEKS) -> DataFrame:
    return (
        clean.select("invoice_no", "invoice_date")
        .distinct()
        .select(
            "invoice_no",
            "invoice_date",
            week_start("invoice_date", week_rule).alias("week_start"),
            ((F.dayofweek("invoice_date") + 5) % 7 + 1).alias("day_of_week"),
        )
    )


def customer_revenue(partials: DataFrame, *keys: str) -> DataFrame:
    """Lifetime gross revenue per customer (and ``keys``) and its rank (descending, ties by id as text).

    Summed from invoice partials (already reduced from lines). The rank is computed without
    a single-partition window (see ``global_position``).
    """
    totals = partials.groupBy("customer_id", *keys).agg(
        F.sum("gross_cents").alias("gross_cents"), F.count(F.lit(1)).alias("partial_rows")
    )
    ranked = global_position(totals, [F.col("gross_cents").desc(), F.col("customer_id").asc(), *[F.col(k).asc() for k in keys]], "revenue_rank")
    return ranked.select(
        "customer_id",
        cents_to_amount("gross_cents").alias("gross_revenue"),
        "revenue_rank",
        "partial_rows",
        *keys,
    )


def assign_companies(customers: DataFrame, company_count: int = COMPANY_COUNT) -> DataFrame:
    """Deal ranked customers into ``company_count`` companies in serpentine order."""
    if company_count < 2:
        raise ValueError("company_count must be at least 2")
    r = F.col("revenue_rank") - 1
    rnd = F.floor(r / company_count)
    slot = r % company_count
    bucket = F.when(rnd % 2 == 0, slot).otherwise(F.lit(company_count - 1) - slot)
    return customers.select(
        "customer_id",
        "gross_revenue",
        "revenue_rank",
        F.format_string("co_%03d", bucket.cast("int")).alias("company_id"),
        *(["partial_rows"] if "partial_rows" in customers.columns else []),
    )


def company_balance(assignment: DataFrame) -> DataFrame:
    """Customers, gross revenue and revenue share per company: how even the deal came out."""
    total = assignment.select(F.sum("gross_revenue")).scalar()
    per = assignment.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("gross_revenue").alias("gross_revenue")
    )
    return per.withColumn("revenue_share", F.try_divide(F.col("gross_revenue"), total))


def invoice_partials(revenue: DataFrame) -> DataFrame:
    """Lines summed to (customer, week, invoice): the grain that is joined to companies."""
    return revenue.groupBy("customer_id", "week_start", "invoice_no", *_own_company(revenue)).agg(
        F.sum("gross_line_revenue_cents").alias("gross_cents"),
        F.sum("line_revenue_cents").alias("net_cents"),
        F.sum("cancellation_line_amount_cents").alias("cancel_cents"),
        F.count_if("is_cancellation").alias("cancellation_count"),
        F.sum("quantity").alias("units_sold"),
    )


def weekly_from_partials(partials: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per (company, week) measures from invoice partials and a customer-to-company table.

    Partials that name their company need no such table.
    """
    if _own_company(partials):
        tagged = partials
    else:
        # Spark broadcasts a small table by its size, and splits the partition of a hot customer.
        tagged = partials.join(assignment.select("customer_id", "company_id"), "customer_id")
    per_customer = tagged.groupBy("company_id", "week_start", "customer_id").agg(
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("net_cents").alias("net_cents"),
        F.sum("cancel_cents").alias("cancel_cents"),
        F.sum("cancellation_count").alias("cancellation_count"),
        F.sum("units_sold").alias("units_sold"),
    )
    per_week = per_customer.groupBy("company_id", "week_start").agg(
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("net_cents").alias("net_cents"),
        F.sum("cancel_cents").alias("cancel_cents"),
        F.sum("cancellation_count").alias("cancellation_count"),
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("units_sold").alias("units_sold"),
        F.max("gross_cents").alias("top_cents"),
    )
    invoices = (
        tagged.groupBy("company_id", "week_start", "invoice_no")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("company_id", "week_start")
        .agg(F.count(F.lit(1)).alias("invoice_count"))
    )
    return per_week.join(invoices, ["company_id", "week_start"]).select(
        "company_id",
        "week_start",
        cents_to_amount("gross_cents").alias("gross_revenue"),
        cents_to_amount("net_cents").alias("net_revenue"),
        cents_to_amount("cancel_cents").alias("cancellation_amount"),
        F.col("invoice_count").cast("long"),
        F.col("cancellation_count").cast("long"),
        F.col("active_customers").cast("long"),
        F.col("units_sold").cast("long"),
        cents_to_amount("top_cents").alias("top_customer_revenue"),
        F.col("gross_cents").alias("gross_revenue_cents"),
        F.col("cancel_cents").alias("cancellation_amount_cents"),
    )


def dense_grid(companies: DataFrame, revenue: DataFrame) -> DataFrame:
    """Every company with every Monday between the global first and last week of the lines.

    The two bounds are scalar subqueries, so the grid is generated per company row with no
    join at all.
    """
    first = revenue.select(F.min("week_start")).scalar()
    last = revenue.select(F.max("week_start")).scalar()
    return companies.select(
        "company_id",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )


def dense_panel(weekly: DataFrame, grid: DataFrame) -> DataFrame:
    zero_money = F.lit(0).cast("long")
    filled = grid.join(weekly, ["company_id", "week_start"], "left")
    return filled.select(
        "company_id",
        "week_start",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in ["gross_revenue", "net_revenue", "cancellation_amount"]],
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ["invoice_count", "cancellation_count", "active_customers", "units_sold"]],
        F.coalesce(F.col("top_customer_revenue"), F.lit(0.0)).alias("top_customer_revenue"),
        F.coalesce(F.col("gross_revenue_cents"), zero_money).alias("gross_revenue_cents"),
        F.coalesce(F.col("cancellation_amount_cents"), zero_money).alias("cancellation_amount_cents"),
    )


def with_financial_features(panel: DataFrame) -> DataFrame:
    """Ratios, MRR/ARR, four-week changes and the current stress index in one window pass."""
    w = company_window()
    trailing = w.rowsBetween(-3, 0)
    rolling = cents_to_amount(F.sum("gross_revenue_cents").over(trailing)) / F.count(F.lit(1)).over(trailing)
    step1 = panel.select(
        "*",
        div0("top_customer_revenue", "gross_revenue").alias("top_customer_concentration"),
        div0("cancellation_count", F.col("invoice_count") + F.col("cancellation_count")).alias("cancellation_rate"),
        rolling.alias("rolling_4w_revenue"),
    ).withColumn("mrr", F.col("rolling_4w_revenue") * F.lit(MRR_WEEKS_PER_MONTH))
    step2 = step1.select(
        "*",
        (F.col("mrr") * F.lit(12.0)).alias("arr"),
        relative_change("mrr", F.lag("mrr", 4).over(w)).alias("mrr_change_pct"),
        relative_change(
            F.col("active_customers").cast("double"), F.lag("active_customers", 4).over(w).cast("double")
        ).alias("active_customer_change_pct"),
    )
    return step2.withColumn(
        "current_pressure",
        clip(
            F.lit(0.45) * clip("cancellation_rate", 0.0, 1.0)
            + F.lit(0.35) * clip("top_customer_concentration", 0.0, 1.0)
            - F.lit(0.20) * clip("mrr_change_pct", -1.0, 0.0),
            0.0,
            1.0,
        ),
    )


class FinancialStage:
    """The financial stage from invoice partials (additive sums per customer, week, invoice).

    Built from lines with ``from_lines``; incremental jobs build it from stored partials, so
    company assignment and the panel never need the raw lines again.
    """

    def __init__(self, partials: DataFrame, company_count: int = COMPANY_COUNT, materialize: bool = False):
        self._partials_plan = partials
        self._partials: DataFrame | None = None
        self._materialize = materialize
        self.company_count = company_count
        self._customers: DataFrame | None = None
        self.clean: DataFrame | None = None
        self.revenue: DataFrame | None = None

    @classmethod
    def from_lines(cls, lines: DataFrame, company_count: int = COMPANY_COUNT, week_rule: str = MONDAY_WEEKS) -> "FinancialStage":
        clean = clean_transactions(lines)
        revenue = line_revenue(clean, week_rule)
        stage = cls(invoice_partials(revenue), company_count, materialize=True)
        stage.clean, stage.revenue = clean, revenue
        return stage

    @property
    def partials(self) -> DataFrame:
        """Invoice partials; built from lines they are written once, so lines are scanned once."""
        if self._partials is None:
            self._partials = cut_lineage(self._partials_plan) if self._materialize else self._partials_plan
        return self._partials

    @property
    def customers(self) -> DataFrame:
        if self._customers is None:
            self._customers = customer_revenue(self.partials)
        return self._customers

    @property
    def assignment(self) -> DataFrame:
        """Customers with their companies: those that the data name, or else dealt ones."""
        if _own_company(self._partials_plan):
            return customer_revenue(self.partials, "company_id")
        return assign_companies(self.customers, self.company_count)

    @property
    def weekly(self) -> DataFrame:
        return weekly_from_partials(self.partials, self.assignment)

    @property
    def grid(self) -> DataFrame:
        companies = self.partials if _own_company(self._partials_plan) else self.assignment
        return dense_grid(companies.select("company_id").distinct(), self.partials)

    @property
    def panel(self) -> DataFrame:
        return with_financial_features(dense_panel(self.weekly, self.grid))


def combine_invoice_partials(partials: DataFrame) -> DataFrame:
    """Partials of several batches summed back to one row per (customer, week, invoice)."""
    return partials.groupBy("customer_id", "week_start", "invoice_no", *_own_company(partials)).agg(
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("net_cents").alias("net_cents"),
        F.sum("cancel_cents").alias("cancel_cents"),
        F.sum("cancellation_count").alias("cancellation_count"),
        F.sum("units_sold").alias("units_sold"),
    )
