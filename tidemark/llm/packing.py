"""Packs the token ids of documents into training sequences of equal length, with hardly any padding.

Each document is encoded and ends with ``end_id``. Its full sequences stand alone; what remains is
shorter than a sequence. Remainders are put together window by window (a window is what a task
encodes at once): the longest one that is left is taken, and the others that fill the sequence
closest to its capacity are found by a subset-sum over all lengths in the window. The sums are
the bits of one number, so a length is added for all sums by a shift. Only counts of lengths take
part, and one answer serves as many sequences as the counts allow, so thousands of documents of
the same length cost no more than a few.

Remainders that can't fill a sequence are laid end to end and cut where a sequence is full. The
last, incomplete sequence waits for the next window. So only the last sequence of each task is
padded, whatever lengths the documents have.

Documents stay in the task that reads them: there is no shuffle, and the memory of a task depends
on the size of a window, not of the table. The result is written before it is used, so that a
task that runs again can't deal the same documents out differently.

Defined results: a null or empty text consists of its end id; repeated rows are packed as often as
they occur; an empty table gives no sequences; other columns than id and text play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import read_vocabulary
from tidemark.llm.pieces import small_batches
from tidemark.llm.store import stored
from tidemark.llm.token_files import encoder

SEQUENCE = 1024  # tokens per sequence
TASK_SEQUENCES = 1 << 33  # sequence ids of a task start at its number times this


def closest_fill(room: int, counts: list[int]) -> tuple[int, list[tuple[int, int]]]:
    """The largest sum up to ``room`` of pieces, and the (length, number) of the pieces taken.

    ``counts[length]`` pieces of each length are at hand. Long pieces are preferred, which leaves
    the short ones for sequences that are harder to fill.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length in range(min(room, len(counts) - 1), 0, -1):
        if not counts[length]:
            continue
        steps.append((length, sums))
        left, times = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, .. and the rest make up every number of pieces
            times = min(times, left)
            sums |= sums << length * times & within
            left -= times
            times *= 2
        if sums >> room:
            break
    best = total = sums.bit_length() - 1
    taken = []
    for length, before in reversed(steps):
        number = 0
        while not before >> total & 1:
            total -= length
            number += 1
        if number:
            taken.append((length, number))
    return best, taken


def fill_sequences(lengths: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pieces in the order of their sequences, pieces per sequence, pieces that fill none).

    ``slack`` is the most padding that a sequence may have.
    """
    by_length = np.argsort(lengths, kind="stable").tolist()
    counts = np.bincount(lengths, minlength=SEQUENCE + 1).tolist()
    following = (np.cumsum(counts) - counts).tolist()  # next piece of each length
    order, sizes, rest = [], [], []
    for longest in range(SEQUENCE, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            best, taken = closest_fill(SEQUENCE - longest, counts)
            counts[longest] += 1
            if longest + best < SEQUENCE - slack:
                rest += by_length[following[longest] : following[longest] + counts[longest]]
                counts[longest] = 0
                break
            numbers = dict(taken)
            numbers[longest] = numbers.get(longest, 0) + 1
            times = min(counts[length] // number for length, number in numbers.items())
            for _ in range(times):
                for length, number in numbers.items():
                    order += by_length[following[length] : following[length] + number]
                    following[length] += number
            sizes += [sum(numbers.values())] * times
            for length, number in numbers.items():
                counts[length] -= number * times
    return np.array(order, np.int64), np.array(sizes, np.int64), np.array(rest, np.int64)


@dataclass
class Pieces:
    """Pieces of documents; their ids lie end to end in ``ids``."""

    docs: pa.Array  # document of each piece
    tokens: np.ndarray  # length of that document
    start: np.ndarray  # ids of the document before the piece
    length: np.ndarray
    ids: np.ndarray

    @staticmethod
    def of_documents(docs: pa.Array, counts: np.ndarray, ids: np.ndarray, end_id: int) -> Pieces:
        """Each document with its end id, cut into full sequences and a remainder."""
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        parts = -(-counts // SEQUENCE)
        rows = np.repeat(np.arange(len(counts)), parts)
        start = (np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEQUENCE
        return Pieces(docs.take(pa.array(rows)), counts[rows], start, np.minimum(counts[rows] - start, SEQUENCE), ids)

    def followed_by(self, other: Pieces) -> Pieces:
        arrays = (np.concatenate([getattr(self, c), getattr(other, c)]) for c in ("tokens", "start", "length", "ids"))
        return Pieces(pa.concat_arrays([self.docs, other.docs]), *arrays)

    def parts(self, piece: np.ndarray, skip: np.ndarray | int, length: np.ndarray) -> Pieces:
        """``length`` ids of each ``piece``, after its first ``skip`` ones."""
        first = (np.cumsum(self.length) - self.length)[piece] + skip
        at = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
        return Pieces(self.docs.take(pa.array(piece)), self.tokens[piece], self.start[piece] + skip, length, self.ids[at])

    def end_to_end(self, piece: np.ndarray) -> tuple[Pieces, np.ndarray]:
        """These pieces one after another, cut at the end of each sequence; the sequence of each part."""
        end = np.cumsum(self.length[piece])
        start = end - self.length[piece]
        border = (start // SEQUENCE + 1) * SEQUENCE
        cut = end > border  # at most once, as a piece is no longer than a sequence
        which = np.repeat(np.arange(len(piece)), 1 + cut)
        second = np.append(False, which[1:] == which[:-1])[: len(which)]
        begin = np.where(second, border[which], start[which])
        until = np.where(second, end[which], np.minimum(end, border)[which])
        return self.parts(piece[which], begin - start[which], until - begin), begin // SEQUENCE

    def sequences(self, sizes: np.ndarray, first_id: int) -> pa.RecordBatch:
        """One row per sequence, each of the next ``sizes`` pieces."""
        edges = np.append(0, np.cumsum(sizes))
        ends = np.append(0, np.cumsum(self.length))
        offset = ends[:-1] - np.repeat(ends[edges[:-1]], sizes)
        fields = {"doc_id": self.docs, "start": self.start, "length": self.length, "offset": offset, "doc_tokens": self.tokens}
        pieces = pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in fields.values()], list(fields))
        bounds = pa.py_buffer((ends[edges] * 4).astype(np.int32))
        ids = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, bounds, pa.py_buffer(self.ids.astype("<u4"))])
        columns = [pa.array(first_id + np.arange(len(sizes))), pa.array(np.diff(ends[edges])), ids, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces)]
        return pa.RecordBatch.from_arrays(columns, ["sequence_id", "n_tokens", "ids", "pieces"])


def pack_window(pieces: Pieces, slack: int, first_id: int) -> tuple[list[pa.RecordBatch], Pieces]:
    """(full sequences, pieces of the incomplete one)."""
    order, sizes, rest = fill_sequences(pieces.length, slack)
    filled = pieces.parts(order, 0, pieces.length[order]).sequences(sizes, first_id)
    laid, sequence = pieces.end_to_end(rest)
    full = sequence < laid.length.sum() // SEQUENCE
    places = np.flatnonzero(full)
    cut = laid.parts(places, 0, laid.length[places]).sequences(np.bincount(sequence[full]), first_id + len(sizes))
    places = np.flatnonzero(~full)
    return [filled, cut], laid.parts(places, 0, laid.length[places])


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0, slack: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit numbers, without padding. ``pieces`` lists the
    documents in it: (doc_id, start in the document, length, offset in the sequence, doc_tokens).
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer_dir))
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(source.value)
        next_id, waiting = TaskContext.get().partitionId() * TASK_SEQUENCES, None
        for batch in small_batches(batches, 1):
            pieces = Pieces.of_documents(batch.column(0), *library.encode(batch.column(1).to_pylist()), end_id)
            full, waiting = pack_window(waiting.followed_by(pieces) if waiting else pieces, slack, next_id)
            next_id += sum(x.num_rows for x in full)
            yield from full
        if waiting and len(waiting.length):
            yield waiting.sequences(np.array([len(waiting.length)]), next_id)

    piece = f"struct<doc_id: {kind}, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>"
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return stored(rows.mapInArrow(pack, f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<{piece}>"), "packed-sequences")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document, with its ``ids`` and its place in a sequence."""
    own = F.transform("pieces", lambda p: p.withField("ids", F.substring("ids", p["offset"].cast("int") * 4 + 1, p["length"].cast("int") * 4)))
    return sequences.select("sequence_id", F.explode(own).alias("piece")).select("piece.*", "sequence_id")
