"""Raw product events from the JSON exports of two analytics services.

An export line is one event. One service writes ``{event, properties}``, with ids and time among
the properties; the other writes ``{event_type, insert_id, company_id, user_id, event_time,
event_properties}``. The property that holds a session's duration is named by each company's event
mapping. Exports overlap, so events are delivered again; an event is known by its ``insert_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.signals import DEFAULT_DURATION_PROPERTY, event_mapping
from tidemark.sources.tables import EVENT_SCHEMA

EXPORT_FIELDS = "event string, event_type string, insert_id string, company_id string, user_id string, event_time string, properties map<string, string>, event_properties map<string, string>"


def parse_exports(lines: DataFrame, mappings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, unreadable lines) of export lines (a column ``value``); repeated events stay."""
    parsed = lines.select("value", F.from_json("value", f"{EXPORT_FIELDS}, _broken string", {"columnNameOfCorruptRecord": "_broken"}).alias("line"))

    def field(name: str, key: str) -> Column:
        return F.coalesce(F.col(f"line.{name}"), F.element_at("line.properties", F.lit(key)))

    fields = parsed.select(
        "value",
        "line._broken",
        field("insert_id", "insert_id").alias("insert_id"),
        field("company_id", "company_id").alias("company_id"),
        field("user_id", "distinct_id").alias("user_id"),
        F.coalesce("line.event", "line.event_type").alias("event_name"),
        field("event_time", "time").try_cast("timestamp_ntz").alias("timestamp"),
        F.coalesce("line.event_properties", "line.properties").alias("properties"),
    )
    readable = F.col("_broken").isNull() & F.col("insert_id").isNotNull()
    reason = F.when(F.col("_broken").isNotNull() | F.col("event_name").isNull() & F.col("properties").isNull(), "not_readable").otherwise("missing_insert_id")
    named = event_mapping(mappings).select("company_id", "duration_property")
    events = fields.where(readable).join(named, "company_id", "left")
    duration = F.element_at("properties", F.coalesce("duration_property", F.lit(DEFAULT_DURATION_PROPERTY))).try_cast("double")
    events = events.withColumn("duration_seconds", duration).select([f.name for f in EVENT_SCHEMA])
    return events, fields.where(~readable).select("value", reason.alias("reject_reason"))


def import_exports(lines: DataFrame, mappings: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add the events that ``table`` doesn't hold yet; return a reader of the whole table.

    Importing lines again adds nothing. Unreadable lines are kept, each once, in ``quarantine``.
    """
    spark = lines.sparkSession
    events, unreadable = parse_exports(lines, mappings)

    def add(rows: DataFrame, path: str, key: str) -> DataFrame:
        rows.limit(0).write.mode("append").parquet(path)  # so that there is a table to read
        held = spark.read.schema(rows.schema).parquet(path)
        rows.dropDuplicates([key]).join(held.select(key), key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    add(unreadable, quarantine, "value")
    return add(events, table, "insert_id")
