"""Raw product events to weekly behavioural signals.

Each company's events are classified by its own event mapping (a dimension of one row per
company). All weekly counts, the champion rate and the mean
session duration come from one fused two-level aggregation: events are summed to
(company, week, user) and then to (company, week). No distinct aggregate and no self-join
is needed, and the partial aggregation absorbs a company that holds a large share of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import MONDAY_WEEKS, blank_to_null, div0, relative_change, week_start

DEFAULT_SESSION_START = "session_start"
DEFAULT_DURATION_PROPERTY = "duration_seconds"
DEFAULT_CHAMPION_MIN_SESSIONS = 3
# The eight behavioural fields every signals table carries, in contract order.
SIGNAL_FIELDS = [
    "company_id",
    "week_start",
    "acceptance_rate",
    "session_count",
    "session_duration_change_pct",
    "active_users",
    "events_per_session",
    "champion_user_rate",
]
EXPORT_SOURCE_TAG = "behavioral_connector_v1"
DURATION_COLUMNS = {"duration_seconds"}

MAPPING_COLUMNS = [
    "session_start_event",
    "session_end_event",
    "accepted_events",
    "rejected_events",
    "duration_property",
    "champion_min_sessions",
    "analytics_sources",
    "output_contract",
]


def event_mapping(mappings: DataFrame) -> DataFrame:
    """Resolve each company's mapping row; empty text counts as absent."""
    rule_digits = F.regexp_extract(F.col("amplitude.champion_user_rule"), r"(\d+)", 1)
    return mappings.select(
        "company_id",
        F.coalesce(
            blank_to_null("mixpanel.session_start_event"),
            blank_to_null("amplitude.session_event"),
            F.lit(DEFAULT_SESSION_START),
        ).alias("session_start_event"),
        blank_to_null("mixpanel.session_end_event").alias("session_end_event"),
        F.coalesce(F.col("mixpanel.accepted_output_events"), F.array().cast("array<string>")).alias("accepted_events"),
        F.coalesce(F.col("mixpanel.rejected_output_events"), F.array().cast("array<string>")).alias("rejected_events"),
        F.coalesce(blank_to_null("mixpanel.duration_property"), F.lit(DEFAULT_DURATION_PROPERTY)).alias("duration_property"),
        F.coalesce(F.nullif(rule_digits, F.lit("")).try_cast("int"), F.lit(DEFAULT_CHAMPION_MIN_SESSIONS)).alias(
            "champion_min_sessions"
        ),
        F.coalesce(F.col("analytics_sources"), F.array().cast("array<string>")).alias("analytics_sources"),
        F.coalesce(F.col("output_contract"), F.array(*[F.lit(f) for f in SIGNAL_FIELDS])).alias("output_contract"),
    )


def _with_defaults(df: DataFrame) -> DataFrame:
    """Defaults for events of companies without a mapping row."""
    return df.select(
        *[c for c in df.columns if c not in MAPPING_COLUMNS],
        F.coalesce("session_start_event", F.lit(DEFAULT_SESSION_START)).alias("session_start_event"),
        F.col("session_end_event"),
        F.coalesce("accepted_events", F.array().cast("array<string>")).alias("accepted_events"),
        F.coalesce("rejected_events", F.array().cast("array<string>")).alias("rejected_events"),
        F.coalesce("duration_property", F.lit(DEFAULT_DURATION_PROPERTY)).alias("duration_property"),
        F.coalesce("champion_min_sessions", F.lit(DEFAULT_CHAMPION_MIN_SESSIONS)).alias("champion_min_sessions"),
    )


def placeable_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("timestamp").isNotNull() & F.col("company_id").isNotNull())


def event_rejects(events: DataFrame) -> DataFrame:
    reason = F.when(F.col("company_id").isNull(), F.lit("missing_company")).when(
        F.col("timestamp").isNull(), F.lit("missing_timestamp")
    )
    return events.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def _flag_columns(df: DataFrame) -> list[Column]:
    return [
        F.col("session_end_event").isNotNull().alias("has_end_event"),
        (F.col("event_name") == F.col("session_start_event")).alias("is_session_start"),
        F.coalesce(F.col("event_name") == F.col("session_end_event"), F.lit(False)).alias("is_session_end"),
        F.coalesce(F.array_contains("accepted_events", F.col("event_name")), F.lit(False)).alias("is_accepted"),
        F.coalesce(F.array_contains("rejected_events", F.col("event_name")), F.lit(False)).alias("is_rejected"),
    ]


def classify_with_mapping(events: DataFrame, resolved: DataFrame, week_rule: str = MONDAY_WEEKS) -> DataFrame:
    """Events with each company's mapping columns and the four flags."""
    return _classified(placeable_events(events).withColumn("week_start", week_start("timestamp", week_rule)), resolved)


def _classified(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    joined = _with_defaults(rows.join(resolved.select("company_id", *MAPPING_COLUMNS[:6]), "company_id", "left"))
    return joined.select("*", *_flag_columns(joined))


def classify_with_single_mapping(events: DataFrame, resolved: DataFrame, company_id: str) -> DataFrame:
    """Events of every company classified by one company's mapping (defaults if it has none).

    The chosen mapping is a single configuration row, so it is applied as literals.
    """
    row = resolved.where(F.col("company_id") == F.lit(company_id)).select(*MAPPING_COLUMNS[:6]).first()
    cfg = row.asDict() if row is not None else {}
    string_array = "array<string>"
    joined = placeable_events(events).select(
        "*",
        F.lit(cfg.get("session_start_event") or DEFAULT_SESSION_START).alias("session_start_event"),
        F.lit(cfg.get("session_end_event")).cast("string").alias("session_end_event"),
        F.array(*[F.lit(x) for x in cfg.get("accepted_events") or []]).cast(string_array).alias("accepted_events"),
        F.array(*[F.lit(x) for x in cfg.get("rejected_events") or []]).cast(string_array).alias("rejected_events"),
        F.lit(cfg.get("duration_property") or DEFAULT_DURATION_PROPERTY).alias("duration_property"),
        F.lit(_or_default(cfg.get("champion_min_sessions"), DEFAULT_CHAMPION_MIN_SESSIONS)).cast("int").alias("champion_min_sessions"),
    )
    return joined.select("*", week_start("timestamp").alias("week_start"), *_flag_columns(joined))


def _or_default(value, default):
    return default if value is None else value


CLASSIFIED_COLUMNS = [
    "insert_id",
    "company_id",
    "user_id",
    "event_name",
    "timestamp",
    "week_start",
    "is_session_start",
    "is_session_end",
    "is_accepted",
    "is_rejected",
]


def user_week_partials(classified: DataFrame) -> DataFrame:
    """Events summed to (company, week, user); a NULL user forms its own group."""
    dur = F.col("duration_seconds")
    usable = dur.isNotNull() & ~F.isnan(dur) & F.col("duration_property").isin(*DURATION_COLUMNS)
    end_usable = usable & F.col("is_session_end")
    return classified.groupBy(*USER_PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_session_start").alias("session_starts"),
        F.count_if("is_accepted").alias("accepted"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_session_end").alias("session_ends"),
        F.sum(F.when(end_usable, dur)).alias("end_duration_sum"),
        F.count_if(end_usable).alias("end_duration_n"),
        F.sum(F.when(usable, dur)).alias("all_duration_sum"),
        F.count_if(usable).alias("all_duration_n"),
    )


USER_PARTIAL_KEYS = ["company_id", "week_start", "user_id", "champion_min_sessions", "duration_property", "has_end_event"]


def event_counts(events: DataFrame) -> DataFrame:
    """Events summed to (company, week, user, event name), without any mapping.

    Jobs that keep sums of earlier events store these, so a changed mapping applies to all weeks.
    """
    dur = F.col("duration_seconds")
    usable = dur.isNotNull() & ~F.isnan(dur)
    placed = placeable_events(events).withColumn("week_start", week_start("timestamp"))
    return placed.groupBy("company_id", "week_start", "user_id", "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(usable, dur)).alias("duration_sum"),
        F.count_if(usable).alias("duration_n"),
    )


def combine_event_counts(counts: DataFrame) -> DataFrame:
    """``event_counts`` of several batches summed back to one row per key."""
    sums = [F.sum(c).alias(c) for c in ("events", "duration_sum", "duration_n")]
    return counts.groupBy("company_id", "week_start", "user_id", "event_name").agg(*sums)


def user_partials_from_counts(counts: DataFrame, resolved: DataFrame) -> DataFrame:
    """The sums of ``user_week_partials`` from stored ``event_counts`` of any number of batches."""
    usable = F.col("duration_property").isin(*DURATION_COLUMNS)
    end_usable = usable & F.col("is_session_end")

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return _classified(counts, resolved).groupBy(*USER_PARTIAL_KEYS).agg(
        F.sum("events").alias("events"),
        total("events", F.col("is_session_start")).alias("session_starts"),
        total("events", F.col("is_accepted")).alias("accepted"),
        total("events", F.col("is_rejected")).alias("rejected"),
        total("events", F.col("is_session_end")).alias("session_ends"),
        F.sum(F.when(end_usable, F.col("duration_sum"))).alias("end_duration_sum"),
        total("duration_n", end_usable).alias("end_duration_n"),
        F.sum(F.when(usable, F.col("duration_sum"))).alias("all_duration_sum"),
        total("duration_n", usable).alias("all_duration_n"),
    )


def signals_from_user_partials(partials: DataFrame, end_rule: str = "company") -> DataFrame:
    return signal_fields(with_duration_change(weekly_from_user_partials(partials, end_rule)))


def weekly_from_user_partials(partials: DataFrame, end_rule: str = "company") -> DataFrame:
    """Weekly counts, champion rate and mean duration from (company, week, user) partials.

    The duration rule: only session-end events count when the company names a session-end
    event and some event of the whole input is a session-end event (``end_rule="input"``);
    with ``end_rule="company"``, when the company's own events include one. Otherwise all of
    the company's events count.
    """
    if end_rule not in ("input", "company"):
        raise ValueError(f"unknown end rule {end_rule!r}")
    has_user = F.col("user_id").isNotNull()
    # duration_property is fixed per company: a grouping key, not a string max (which would
    # force a sort-based aggregate).
    weekly = partials.groupBy("company_id", "week_start", "duration_property", "has_end_event").agg(
        F.sum("events").alias("total_events"),
        F.sum("session_starts").alias("session_count"),
        F.sum("accepted").alias("accepted_count"),
        F.sum("rejected").alias("rejected_count"),
        F.count_if(has_user).alias("active_users"),
        F.count_if(has_user & (F.col("session_starts") >= 1)).alias("users_with_sessions"),
        F.count_if(has_user & (F.col("session_starts") >= 1) & (F.col("session_starts") >= F.col("champion_min_sessions"))).alias(
            "champion_users"
        ),
        F.sum("end_duration_sum").alias("end_duration_sum"),
        F.sum("end_duration_n").alias("end_duration_n"),
        F.sum("all_duration_sum").alias("all_duration_sum"),
        F.sum("all_duration_n").alias("all_duration_n"),
    )
    if end_rule == "input":
        anywhere = partials.select(F.coalesce(F.sum("session_ends") > 0, F.lit(False))).scalar()
        weekly = weekly.withColumn("uses_session_end", F.col("has_end_event") & anywhere)
    else:
        flags = partials.groupBy("company_id").agg((F.bool_or("has_end_event") & (F.sum("session_ends") > 0)).alias("uses_session_end"))
        weekly = weekly.join(flags, "company_id")
    avg_duration = (
        F.when(~F.col("duration_property").isin(*DURATION_COLUMNS), F.lit(None).cast("double"))
        .when(F.col("uses_session_end"), F.try_divide("end_duration_sum", "end_duration_n"))
        .otherwise(F.try_divide("all_duration_sum", "all_duration_n"))
    )
    return weekly.select(
        "company_id",
        "week_start",
        F.col("total_events").cast("long"),
        F.col("session_count").cast("long"),
        F.col("accepted_count").cast("long"),
        F.col("rejected_count").cast("long"),
        F.col("active_users").cast("long"),
        F.col("users_with_sessions").cast("long"),
        F.col("champion_users").cast("long"),
        div0("champion_users", "users_with_sessions").alias("champion_user_rate"),
        avg_duration.alias("avg_session_duration"),
    )


def with_duration_change(weekly: DataFrame, forward_fill: bool = True) -> DataFrame:
    """Mean duration compared with four event-weeks earlier, per company.

    By default a week without a duration takes the company's latest earlier one first;
    ``forward_fill=False`` compares the raw values (a missing side then gives 0).
    """
    w = Window.partitionBy("company_id").orderBy("week_start")
    if forward_fill:
        filled = F.last("avg_session_duration", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    else:
        filled = F.col("avg_session_duration")
    step = weekly.withColumn("_filled", filled)
    return step.withColumn("session_duration_change_pct", relative_change("_filled", F.lag("_filled", 4).over(w))).drop("_filled")


def signal_fields(weekly: DataFrame) -> DataFrame:
    """The eight contract fields (plus the counts they come from)."""
    return weekly.select(
        "*",
        div0("accepted_count", F.col("accepted_count") + F.col("rejected_count")).alias("acceptance_rate"),
        div0("total_events", "session_count").alias("events_per_session"),
    )


def weekly_signals_per_company(events: DataFrame, mappings: DataFrame, week_rule: str = MONDAY_WEEKS) -> DataFrame:
    resolved = event_mapping(mappings)
    classified = classify_with_mapping(events, resolved, week_rule)
    weekly = weekly_from_user_partials(user_week_partials(classified))
    return signal_fields(with_duration_change(weekly))


def weekly_signals_one_mapping(events: DataFrame, mappings: DataFrame, company_id: str) -> DataFrame:
    resolved = event_mapping(mappings)
    classified = classify_with_single_mapping(events, resolved, company_id)
    weekly = weekly_from_user_partials(user_week_partials(classified), end_rule="input")
    return signal_fields(with_duration_change(weekly))


def approx_active_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of weekly distinct users, for volumes where exact counts are costly."""
    # Users of any event count, so no classification (and no mapping join) is needed.
    placed = placeable_events(events).withColumn("week_start", week_start("timestamp"))
    return placed.groupBy("company_id", "week_start").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("long").alias("active_users_approx")
    )


def check_output_contract(signals: DataFrame, resolved: DataFrame) -> None:
    """Fails if a field named in any company's output contract is not a signals column."""
    named = resolved.select(F.explode("output_contract").alias("field")).distinct()
    missing = sorted(r.field for r in named.collect() if r.field not in signals.columns)
    if missing:
        raise ValueError(f"signals lack output-contract fields: {missing}")


def connector_export(signals: DataFrame, resolved: DataFrame, identity_note: str) -> DataFrame:
    """The eleven-column export: the eight fields plus note, sources and source tag."""
    sources = resolved.select("company_id", F.array_join("analytics_sources", ",").alias("data_sources"))
    joined = signals.join(sources, "company_id", "left")
    return joined.select(
        "company_id",
        F.lit(identity_note).alias("company_identity_note"),
        "week_start",
        "acceptance_rate",
        "session_count",
        "session_duration_change_pct",
        "active_users",
        "events_per_session",
        "champion_user_rate",
        F.coalesce("data_sources", F.lit("")).alias("data_sources"),
        F.lit(EXPORT_SOURCE_TAG).alias("behavioral_feature_source"),
    )
