"""Streaming versions of the weekly financials and the weekly behavioural signals.

Sources are file streams in arrival order (``maxFilesPerTrigger`` bounds a micro-batch);
new files in the source folder are picked up by the next trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import financials as FN
from tidemark.operators import signals as G
from tidemark.sources import tables as io
from tidemark.streaming.partial_state import run_partial_stream, stream_folder


def _status(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)


def _identity(spark: SparkSession, path: str) -> str:
    """What a stream's progress belongs to: a folder that gets new files, or one state of a file.

    A stream never reads a file name twice, so a file that was replaced needs a stream of its own.
    """
    status = _status(spark, path)
    return path if status.isDirectory() else f"{path}|{status.getLen()}|{status.getModificationTime()}"


def _file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int) -> DataFrame:
    """A file stream over ``path``: a folder of files, or one file taken by name from its folder."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if not _status(spark, path).isDirectory():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def invoice_stream_financials(
    spark: SparkSession, invoice_path: str, state_root: str, files_per_trigger: int = 1, continuous: bool = False
):
    """Weekly company financials kept current as invoice line files arrive."""
    present = spark.read.parquet(invoice_path).columns
    io.check_required(present, io.INVOICE_REQUIRED, "invoice lines")
    source = _file_stream(spark, invoice_path, io.invoice_schema(present), files_per_trigger)

    def to_partials(batch: DataFrame) -> DataFrame:
        return FN.invoice_partials(FN.line_revenue(FN.clean_transactions(batch)))

    def from_partials(state: DataFrame) -> DataFrame:
        stage = FN.FinancialStage(state)
        return stage.weekly.select("company_id", "week_start", *FN.MEASURES)

    folder = stream_folder(state_root, "invoice_financials", _identity(spark, invoice_path))
    return run_partial_stream(spark, source, to_partials, FN.combine_invoice_partials, from_partials, folder, continuous)


def events_stream_signals(
    spark: SparkSession,
    events_path: str,
    mappings_path: str,
    state_root: str,
    files_per_trigger: int = 1,
    continuous: bool = False,
):
    """Weekly behavioural signals kept current as event files arrive; mappings are a table."""
    resolved = G.event_mapping(io.read_event_mappings(spark, mappings_path))
    source = _file_stream(spark, events_path, io.EVENT_SCHEMA, files_per_trigger)

    def to_partials(batch: DataFrame) -> DataFrame:
        return G.event_counts(batch)

    def from_partials(state: DataFrame) -> DataFrame:
        return G.signals_from_user_partials(G.user_partials_from_counts(state, resolved)).select(*G.SIGNAL_FIELDS)

    folder = stream_folder(state_root, "event_count_signals", _identity(spark, events_path) + "|" + mappings_path)
    return run_partial_stream(spark, source, to_partials, G.combine_event_counts, from_partials, folder, continuous)
