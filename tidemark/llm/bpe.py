"""Encodes whole texts with a byte-level BPE vocabulary, and decodes ids back to text.

Each Arrow batch of a partition is encoded at once. Its distinct pieces lie end to end in one
array of symbols. An index maps each mergeable pair to all the positions where it occurs. The
ranks that occur are applied in ascending order, each at all its positions together, and the
pairs that a merge creates join the lists of their (always higher) ranks. This gives the same
ids as merging each piece on its own, while the cost of a merge rule is paid once per batch.

Defined results: a null or empty text has no ids and decodes to an empty text; special strings
of the vocabulary inside a text become their own id; repeated rows are encoded alike; columns of
the input other than the two named ones are not returned.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.pieces import gather, small_batches, split_pieces

VOCABULARY = "byte_bpe_50k.json"


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabulary files, as letter -> byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A vocabulary file: merge rules by rank, and the bytes of every id."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.of_byte = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        pairs = (self.left << 32) | self.right
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; -1 where no rule merges them."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], -1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids per piece, all ids end to end)."""
        plain = [b"" if p in self.special else p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(p) for p in plain], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(plain), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        self._merge(symbols, owner)
        kept = symbols >= 0
        ids, counts = symbols[kept], np.bincount(owner[kept], minlength=len(pieces))
        for i, piece in enumerate(pieces) if self.special else ():
            if piece in self.special:
                ids = np.insert(ids, counts[:i].sum(), self.special[piece])
                counts[i] = 1
        return counts, ids

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> None:
        """Apply all merge rules in place; merged-away positions become -1."""
        n = len(symbols)
        if n < 2:
            return
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        last = np.append(owner[1:] != owner[:-1], True)
        after[last] = -1
        before[np.append(True, last[:-1])] = -1
        at = np.flatnonzero(~last)
        ranks = self.ranks(symbols[at], symbols[at + 1])
        positions: dict[int, list[np.ndarray]] = defaultdict(list)

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            edges = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            edges = [0, *edges.tolist(), len(at)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                positions[int(ranks[a])].append(at[a:b])

        index(at, ranks)
        for rank in range(len(self.merged)):
            if rank not in positions:
                continue
            lists = positions.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            following = after[at]
            valid = (symbols[at] == left) & (following >= 0) & (symbols[following] == right)
            at, following = at[valid], following[valid]
            if left == right and len(at) > 1:  # "aaa": merge from the left, without overlap
                at = np.unique(at)
                taken, free = [], -1
                for a, b in zip(at.tolist(), after[at].tolist(), strict=True):
                    if a != free:
                        taken.append(a)
                        free = b
                at = np.array(taken)
                following = after[at]
            if not len(at):
                continue
            beyond = after[following]
            symbols[at] = self.merged[rank]
            symbols[following] = -1
            after[at] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = at[inner]
            previous = before[at]
            changed = np.concatenate([previous[previous >= 0], at[inner]])
            if len(changed) > 1:
                changed = np.unique(changed)
            index(changed, self.ranks(symbols[changed], symbols[after[changed]]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids per text, all ids end to end)."""
        pieces = split_pieces(texts, list(self.special))
        per_piece, of_pieces = self.encode_pieces(pieces.distinct)
        ids, sizes = gather(per_piece, of_pieces, pieces.codes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        edges = ends[np.concatenate([[0], np.cumsum(pieces.counts)])]
        return np.diff(edges), ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_vocabulary(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's content. ``folder`` defaults to the variable TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _loaded(source: str) -> BytePairs:
    return BytePairs(source)


def bpe_encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", folder: str | None = None, decode: bool = False) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    ``decode`` adds ``decoded``, the text of the ids, in the same pass.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, folder))
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(source.value)
        for batch in small_batches(batches, 1):
            counts, ids = vocabulary.encode(batch.column(1).to_pylist())
            ends = np.concatenate([[0], np.cumsum(counts)])
            data = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            columns = {"id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "ids": data}
            if decode:
                columns["decoded"] = pa.array([vocabulary.decode(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    fields = f"id {kind}, n_tokens bigint, ids binary" + (", decoded string" if decode else "")
    return rows.mapInArrow(encode, fields).withColumnRenamed("id", id_column)


def bpe_decode(encoded: DataFrame, id_column: str = "doc_id", ids_column: str = "ids", folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the ids, to each encoded document."""
    source = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(encoded.sparkSession, folder))
    place = encoded.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(source.value)
        for batch in small_batches(batches, place):
            ids = batch.column(place)
            texts = [vocabulary.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
