"""Readers and writers for the raw inputs and the stored tables.

Every reader applies an explicit schema. Invoice lines are first checked by column name, so
a missing required column fails with its name instead of silently reading as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_REQUIRED = ["InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("insert_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.DoubleType()),
    ]
)

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("analytics_sources", T.ArrayType(T.StringType())),
        T.StructField(
            "mixpanel",
            T.StructType(
                [
                    T.StructField("session_start_event", T.StringType()),
                    T.StructField("session_end_event", T.StringType()),
                    T.StructField("accepted_output_events", T.ArrayType(T.StringType())),
                    T.StructField("rejected_output_events", T.ArrayType(T.StringType())),
                    T.StructField("duration_property", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "amplitude",
            T.StructType(
                [
                    T.StructField("active_user_event", T.StringType()),
                    T.StructField("session_event", T.StringType()),
                    T.StructField("champion_user_rule", T.StringType()),
                ]
            ),
        ),
        T.StructField("output_contract", T.ArrayType(T.StringType())),
    ]
)

NAMES_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_category", T.StringType()),
        T.StructField("is_synthetic_name", T.BooleanType()),
        T.StructField("note", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_segment", T.StringType()),
        T.StructField("onboarded_on", T.DateType()),
    ]
)

FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("frustration_score", T.DoubleType()),
        T.StructField("support_ticket_count", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

# Tax ids and e-mail addresses are personal data: they are never read.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("company_identity_note", T.StringType()),
        T.StructField("arr", T.StringType()),
        T.StructField("behavioral_consent", T.StringType()),
        T.StructField("submission_date", T.DateType()),
    ]
)


def _reader(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.endswith(".csv"):
        # Spark matches a schema to CSV columns by position, so it is put in the file's order.
        columns, fields = _file_columns(spark, path), {f.name: f for f in schema.fields}
        in_order = T.StructType([fields.get(c, T.StructField(c, T.StringType())) for c in columns])
        # Raw inputs keep their text exactly: a stray space in an event name is data.
        rows = (
            spark.read.schema(in_order)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .csv(path)
        )
        return rows.select([F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    if path.endswith(".json"):
        return spark.read.schema(schema).option("multiLine", True).json(path)
    return spark.read.schema(schema).parquet(path)


def _file_columns(spark: SparkSession, path: str) -> list[str]:
    if path.endswith(".csv"):
        return spark.read.option("header", True).csv(path).columns
    return spark.read.parquet(path).columns


def check_required(columns: list[str], required: list[str], what: str) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def invoice_schema(present: list[str]) -> T.StructType:
    """The invoice columns, and the company id where the file has one."""
    own = [T.StructField("company_id", T.StringType())] if "company_id" in present else []
    return T.StructType([*INVOICE_SCHEMA.fields, *own])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """All invoice columns, typed; fails with the sorted list of missing required ones.

    Lines with a ``company_id`` keep it: their customers are then not dealt into companies.
    """
    present = _file_columns(spark, path)
    check_required(present, INVOICE_REQUIRED, "invoice lines")
    fields = invoice_schema(present).fields
    df = _reader(spark, path, T.StructType([f for f in fields if f.name in present]))
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields if f.name not in present]
    return df.select("*", *absent).select([f.name for f in fields])


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The six required invoice columns, values unchanged."""
    return read_invoice_lines(spark, path).select(*INVOICE_REQUIRED)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, path, EVENT_SCHEMA)


def read_event_mappings(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, path, MAPPING_SCHEMA)


def read_company_names(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, path, NAMES_SCHEMA)


def read_company_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, path, PROFILES_SCHEMA)


def read_feedback(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, path, FEEDBACK_SCHEMA)


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    return _reader(spark, path, APPLICATION_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return a reader of what was written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json_report(df: DataFrame, path: str) -> DataFrame:
    """Writes a report of a handful of rows as JSON lines into one file, replacing the old one."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
