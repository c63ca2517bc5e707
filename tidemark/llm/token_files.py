"""Writes token ids as Arrow files of equal-length sequences with masks, and reads them back.

Documents are taken in ascending order of their id and laid end to end. Each task writes the
documents of one range of ids to files of the Arrow IPC format. A file's record batches hold two
fixed-size lists per row: ``ids`` (one sequence) and ``mask`` (false on the filling after the
file's last token). All sequences have the same length, so the place of any token follows from
its number, and a memory-mapped file gives it without copying or decoding.

An index table names each document's file, its offset there and its number of tokens. A task that
runs again writes the same files: a file gets its final name only when it is complete.

Defined results: a null or empty text holds only the end id; rows with equal ids are ordered by
their text; an empty table gives an empty index and no files.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import read_vocabulary
from tidemark.llm.pieces import gather, small_batches, split_pieces
from tidemark.llm.store import new_folder, stored

SEQUENCE = 1024  # tokens per sequence
ROWS = 256  # sequences per record batch
FILE_TOKENS = 1 << 26  # a file ends with the document that reaches this many tokens
KEPT_PIECES = 1_000_000  # encoded pieces that a Python worker remembers


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each distinct piece once."""

    def __init__(self, source: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(source)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids per text, all ids end to end)."""
        pieces = split_pieces(texts, self.special)
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        fresh = [p for p in pieces.distinct if p not in self.known]
        # Ids are kept as bytes, which take a third of the memory of numbers in lists.
        self.known.update(zip(fresh, (array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(fresh, add_special_tokens=False)), strict=True))
        found = [self.known[p] for p in pieces.distinct]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        values = np.frombuffer(b"".join(found), np.uint32)
        ids, sizes = gather(lengths, values, pieces.codes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(ends[np.concatenate([[0], np.cumsum(pieces.counts)])]), ids


@lru_cache(maxsize=1)
def encoder(source: str) -> LibraryEncoder:
    return LibraryEncoder(source)


class SequenceWriter:
    """One file of equal-length sequences."""

    def __init__(self, path: str, dtype: np.dtype) -> None:
        self.path, self.dtype = path, dtype
        self.system, self.target = file_system(path)
        self.temporary = f"{self.target}.{uuid.uuid4().hex}.part"
        value = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(value, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.system.create_dir(os.path.dirname(self.target), recursive=True)
        self.stream = self.system.open_output_stream(self.temporary)
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = self.pending = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.size += len(ids)
        self.pending += len(ids)
        if self.pending >= ROWS * SEQUENCE:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // (ROWS * SEQUENCE) * (ROWS * SEQUENCE)
            for at in range(0, whole, ROWS * SEQUENCE):
                self._write(ids[at : at + ROWS * SEQUENCE])
            self.waiting, self.pending = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        filling = -len(ids) % SEQUENCE
        mask = np.ones(len(ids) + filling, bool)
        mask[len(ids) :] = False
        columns = [pa.array(np.pad(ids, (0, filling))), pa.array(mask)]
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(c, SEQUENCE) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.pending:
            self._write(np.concatenate(self.waiting))
        self.writer.close()
        self.stream.close()
        self.system.move(self.temporary, self.target)


class SequenceFile:
    """Random access to the tokens of one file."""

    def __init__(self, path: str) -> None:
        system, target = file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(target) if local else system.open_input_file(target))

    def sequences(self, batch: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, mask) of a record batch, one row per sequence; ids aren't copied."""
        rows = self.reader.get_batch(batch)
        return tuple(rows.column(i).flatten().to_numpy(zero_copy_only=i == 0).reshape(-1, SEQUENCE) for i in (0, 1))

    def tokens(self, start: int, count: int) -> np.ndarray:
        size, parts = ROWS * SEQUENCE, []
        for batch in range(start // size, (start + count - 1) // size + 1):
            ids = self.reader.get_batch(batch).column(0).flatten().to_numpy()
            parts.append(ids[max(0, start - batch * size) : start + count - batch * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.int64)])


def write_token_files(docs: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and write all documents; return the index (id, file, start in file, n_tokens).

    ``folder`` must be one that all executors share; a new one below ``spark.checkpoint.dir`` is
    taken if none is given. Ids are stored in 16 bits if the vocabulary allows.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")
    source = spark.sparkContext.broadcast(read_vocabulary(spark, tokenizer_dir))
    kind = docs.schema[id_column].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(source.value)
        dtype = np.dtype(np.uint16 if library.library.get_vocab_size() <= 1 << 16 else np.uint32)
        partition, number, file = TaskContext.get().partitionId(), 0, None
        for batch in small_batches(batches, 1):
            counts, ids = library.encode(batch.column(1).to_pylist())
            ends = np.cumsum(counts)
            index = []
            for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
                if file is None:
                    file = SequenceWriter(f"{folder}/tokens-{partition:06d}-{number:04d}.arrow", dtype)
                index.append((file.path, file.size, b - a + 1))
                file.add(np.append(ids[a:b], end_id))
                if file.size >= FILE_TOKENS:
                    file.close()
                    file, number = None, number + 1
            paths, starts, sizes = zip(*index, strict=True) if index else ((), (), ())
            columns = [batch.column(0), pa.array(paths, pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "file", "start_in_file", "n_tokens"])
        if file is not None:
            file.close()

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    index = ordered.mapInArrow(write, f"id {kind}, file string, start_in_file bigint, n_tokens bigint")
    return stored(index, "token-index").withColumnRenamed("id", id_column)


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all documents before this one, over all files.

    Only one row per file is ordered in one task; a file holds up to ``FILE_TOKENS`` tokens.
    """
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(offsets, "file").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def small_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def read_token_files(index: DataFrame) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit numbers) to each row of an index, from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in small_rows(batches):
            places = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("file", "start_in_file", "n_tokens")]
            ids = []
            for name, start, count in zip(*places, strict=True):
                if name != path:
                    path, file = name, SequenceFile(name)
                ids.append(file.tokens(start, count).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids binary")
