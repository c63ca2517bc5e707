"""Additive sums of numbered batches as the state of streams and of the weekly refresh.

Each batch is reduced to additive partial sums (per customer, week and invoice, or per company,
week and user) and stored under its number, replacing any earlier write of the same batch. A
batch replayed after a restart therefore overwrites itself instead of counting twice, and a
stream's checkpoint guarantees that no batch is skipped.

The sums of ``MERGED`` batches are merged into one table, so are ``MERGED`` merged tables, and so
on. Reading all sums takes a number of tables that grows with the logarithm of the batches, and
sums that many batches add to are read once.

A run that reads the sums only at its end stores each batch as it is and merges all of them once,
so every sum is moved once however many batches there are. Later runs start from that table.

The result is computed from all sums and overwrites the output table, so weeks touched by late rows
are restated. A continuous stream does so after every batch; a run that stops once it has read what
is available does so once, at its end, since computing all weeks anew for each batch would make its
cost grow with the square of the input. Sums are much smaller than the raw rows, and results that
depend on all data (such as the revenue ranking of customers) stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import tables as io


MERGED = 8  # tables that are merged into one


class StoredSums:
    """Sums of the batches 0, 1, ... below ``path``; ``merge`` adds up rows with equal keys."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path
        self.merge = merge

    def _table(self, batches: int, first: int) -> str:
        return f"{self.path}/{batches}/{first}"

    def _files(self, path: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, name: str) -> list[int]:
        """The numbers that name complete tables in the folder ``name``."""
        folder, files = self._files(f"{self.path}/{name}")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return [int(n) for n in names if n.isdigit()]

    def _merged_until(self, end: int) -> int:
        """One table holds all batches before this one, which is ``end`` at most; 0 without such a table."""
        return max((n for n in self._numbers("all") if n <= end), default=0)

    def tables(self, end: int) -> list[str]:
        """The fewest tables that hold the sums of all batches before ``end``."""
        start = self._merged_until(end)
        found = []
        while end > start:
            batches = 1
            while end % (batches * MERGED) == 0 and end - batches * MERGED >= start:
                batches *= MERGED
            end -= batches
            found.append(self._table(batches, end))
        return found + [f"{self.path}/all/{start}"] * (start > 0)

    def add(self, number: int, sums: DataFrame) -> DataFrame:
        """Store the sums of batch ``number`` and return those of all batches up to it.

        Earlier batches are complete by now, so full groups of them that end here are merged.
        """
        reader = self.spark.read.schema(sums.schema)
        batches, start = MERGED, self._merged_until(number)
        while number and number % batches == 0 and number - batches >= start:
            step = batches // MERGED
            parts = [self._table(step, first) for first in range(number - batches, number, step)]
            self.merge(reader.parquet(*parts)).write.mode("overwrite").parquet(self._table(batches, number - batches))
            batches *= MERGED
        self.put(number, sums)
        return reader.parquet(self._table(1, number), *self.tables(number))

    def put(self, number: int, sums: DataFrame) -> None:
        """Store the sums of batch ``number`` without merging; ``merge_all`` has to follow."""
        sums.write.mode("overwrite").parquet(self._table(1, number))

    def merge_all(self, schema: StructType) -> DataFrame:
        """The merged sums of all batches stored so far, also by earlier runs; all must be complete."""
        end = max(self._numbers("1"), default=-1) + 1
        if not end:
            return self.spark.createDataFrame([], schema)
        table, reader = f"{self.path}/all/{end}", self.spark.read.schema(schema)
        start = self._merged_until(end)
        if start < end:
            parts = [f"{self.path}/all/{start}"] * (start > 0) + [self._table(1, number) for number in range(start, end)]
            # Under its own name only once it is complete.
            self.merge(reader.parquet(*parts)).write.mode("overwrite").parquet(f"{table}.new")
            new, files = self._files(f"{table}.new")
            if not files.rename(new, self._files(table)[0]):
                raise OSError(f"cannot rename {table}.new")
        return reader.parquet(table)


def stream_folder(root: str, name: str, source: str) -> str:
    """A folder per stream and source, so two sources never share offsets or state."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{root}/{name}-{digest}"


def run_partial_stream(
    spark: SparkSession,
    source: DataFrame,
    to_partials: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    from_partials: Callable[[DataFrame], DataFrame],
    folder: str,
    continuous: bool = False,
):
    """Runs the stream; with ``continuous`` False it processes what is available and stops.

    ``from_partials`` gets one row a key. Returns the streaming query handle when continuous, else a
    reader of the output table.
    """
    state = StoredSums(spark, f"{folder}/sums", merge)
    output = f"{folder}/output"

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = to_partials(batch)
        if continuous:
            io.write_table(from_partials(merge(state.add(batch_id, sums))), output)
        else:
            state.put(batch_id, sums)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/progress")
    if continuous:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    # Also without new batches: an earlier run may have ended before it wrote its result.
    return io.write_table(from_partials(state.merge_all(to_partials(source).schema)), output)
