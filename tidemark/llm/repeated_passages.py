"""Removes long passages that an earlier document already holds, found by recompression.

Every text is a row of symbols, at first its words. Rounds rename equal neighbours (runs) and
certain pairs of neighbours as one symbol. A new name is a fingerprint of what it replaces, and
whether a pair is renamed depends on the names of both alone, so all tasks name alike and equal
passages end up with the same symbols inside. Near its edges a passage may be named differently,
as words outside take part; so each symbol carries the stretch of words that its existence
depends on. If the stretch lies within a window, every copy of the window has the same symbol.

Each window of ``WINDOW`` words is represented by the longest such symbol in it (a window without
one by its own fingerprint). Windows whose representative stands in one document only aren't
repeated. The rest, a small part of the text, is verified: windows with equal fingerprints of all
their words are equal, and all but those in the document with the smallest id are removed.

Defined results: null and empty texts have no words; a window that is repeated only within one
document stays; exact copies of a long text lose all words but in the first; documents with a
null id aren't expected; other columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.words import MULTIPLIER, Words, mix, read_words, texts_without, window_keys

WINDOW = 50
STRETCH = 30  # widest dependence of a symbol that may represent windows
ROUNDS = 6
FAR = 1 << 40


def round_number(k: int) -> np.uint64:
    """A random number that is the same for round ``k`` in every task."""
    return np.uint64(k * int(MULTIPLIER) % (1 << 64))


def high_symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word it depends on, end of these words, length, name) of each symbol after all rounds."""
    n = len(words.keys)
    start, name = np.arange(n), words.keys
    # A border stands before each symbol, and one at the end. Borders and symbols each depend on
    # the words from low to high. Borders of texts always stay, but copies may lack them.
    edge = np.zeros(n + 1, bool)
    edge[np.concatenate([[0], np.cumsum(words.counts)])] = True
    low, high = np.where(edge, -FAR, np.arange(n + 1)), np.where(edge, FAR, np.arange(n + 1))
    symbol_low, symbol_high = np.minimum(low[:-1], start), np.maximum(high[1:], start + 1)
    for k in range(ROUNDS + 1):
        if k == 0:  # runs: the border between equal names goes
            joined = name[:-1] == name[1:]
            by_left = by_right = np.ones(len(joined), bool)
        else:  # pairs: the border between a left and a right name goes; one name can keep it
            right = (mix(name + round_number(k)) >> np.uint64(63)).astype(bool)
            joined = ~right[:-1] & right[1:]
            by_left = right[:-1] | joined
            by_right = ~right[:-1]
        for limit, of_symbol, choose, none in ((low, symbol_low, np.minimum, FAR), (high, symbol_high, np.maximum, -FAR)):
            seen = choose(np.where(by_left, of_symbol[:-1], none), np.where(by_right, of_symbol[1:], none))
            limit[1:-1] = np.where(edge[1:-1], limit[1:-1], choose(limit[1:-1], seen))
        kept = np.append(True, ~joined | edge[1:-1])
        first = np.flatnonzero(kept)
        last = np.append(first[1:], len(name))
        place = np.arange(len(name)) - np.repeat(first, last - first) + 1
        name = mix(np.add.reduceat(name * place.astype(np.uint64), first) + round_number(k + 1))
        # A symbol depends on what its parts do, and on all borders around and between them.
        symbol_low = np.minimum(np.minimum.reduceat(np.minimum(symbol_low, low[:-1]), first), low[last])
        symbol_high = np.maximum(np.maximum.reduceat(np.maximum(symbol_high, high[:-1]), first), high[last])
        borders = np.append(kept, True)
        start, low, high, edge = start[first], low[borders], high[borders], edge[borders]
    return symbol_low, symbol_high, np.diff(np.append(start, n)), name


def representatives(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, representative) of each window."""
    n = len(words.keys)
    rows, ends = words.rows(), np.cumsum(words.counts)
    at = np.arange(max(n - WINDOW + 1, 0))
    at = at[at + WINDOW <= ends[rows[: len(at)]]]
    if not len(at):
        return at, at, np.empty(0, np.uint64)
    low, high, length, name = high_symbols(words)
    usable = (low >= 0) & (high - low <= STRETCH)
    none = np.uint64(2**64 - 1)
    best = np.full(n + WINDOW, none)
    # The smallest value is the longest symbol; equally long ones are ordered by name.
    value = ((63 - np.minimum(length, 63)).astype(np.uint64) << np.uint64(58)) | (name >> np.uint64(6))
    np.minimum.at(best, low[usable], value[usable])
    span, reach = WINDOW - STRETCH + 1, 1
    while reach < span:  # the minimum over the next ``span`` words
        step = min(reach, span - reach)
        best[:-step] = np.minimum(best[:-step], best[step:])
        reach += step
    found = best[at]
    alone = found == none
    if alone.any():
        found[alone] = window_keys(words.keys, WINDOW)[at[alone]]
    return rows[at], at, found


def _lists(rows: np.ndarray, values: np.ndarray, texts: int) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _unique(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (row, key) once, in the order of rows."""
    changed = np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[: len(rows)]
    rows, keys = rows[changed], keys[changed]
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    fresh = np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[: len(rows)]
    return rows[fresh], keys[fresh]


def _read_representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in read_words(batch.column(1)):
            rows, _, keys = representatives(words)
            lists = _lists(*_unique(rows, keys.view(np.int64)), len(words.counts))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(words.counts)), lists], ["doc_id", "keys"])


def _listed(rows: np.ndarray, keys: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each key is in the list of its row."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    tag = mix(np.arange(1, len(lists) + 1, dtype=np.uint64))  # joins row and key in one number
    return np.isin(keys ^ tag[rows], known ^ np.repeat(tag, sizes))


def _read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the windows whose representative is in the list of shared ones."""
    for batch in batches:
        for words in read_words(batch.column(1)):
            texts = len(words.counts)
            rows, at, keys = representatives(words)
            chosen = _listed(rows, keys, batch.column(2).slice(words.first, texts))
            windows = window_keys(words.keys, WINDOW)[at[chosen]].view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, texts), _lists(*_unique(rows[chosen], windows), texts)], ["doc_id", "windows"])


def _uncovered(words: Words, repeated: pa.ListArray) -> tuple[pa.StringArray, np.ndarray]:
    """(texts without the words that the listed windows cover, number of words removed)."""
    texts, rows, ends = len(words.counts), words.rows(), np.cumsum(words.counts)
    keys = window_keys(words.keys, WINDOW)
    whole = np.arange(len(keys)) + WINDOW <= ends[rows[: len(keys)]]
    hit = np.flatnonzero(whole & _listed(rows[: len(keys)], keys, repeated))
    cover = np.zeros(len(words.keys) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + WINDOW, -1)
    removed = np.cumsum(cover[:-1]) > 0
    return texts_without(words, removed), np.bincount(rows[removed], minlength=texts)


def _neighbours(rows: DataFrame, keys: str) -> DataFrame:
    """(doc_id, key, before, after): the next smaller and larger documents that hold each key.

    Neighbours are read off sorted rows, so a key that very many documents hold needs no memory.
    """
    window = Window.partitionBy("key").orderBy("doc_id")
    rows = rows.select("doc_id", F.explode(keys).alias("key"))
    return rows.select("doc_id", "key", F.lag("doc_id").over(window).alias("before"), F.lead("doc_id").over(window).alias("after"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, windows): fingerprints of the windows that a document with a smaller id holds too."""
    texts = docs.select("doc_id", "text")
    held = _neighbours(texts.mapInArrow(_read_representatives, "doc_id bigint, keys array<bigint>"), "keys")
    shared = held.where("before is not null or after is not null").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    candidates = texts.join(shared, "doc_id").select("doc_id", "text", "keys").mapInArrow(_read_windows, "doc_id bigint, windows array<bigint>")
    return _neighbours(candidates, "windows").where("before is not null").groupBy("doc_id").agg(F.collect_list("key").alias("windows"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every word removed that lies in a window of ``WINDOW`` words which also starts
    in a document with a smaller ``doc_id``; adds ``n_removed``, the number of removed words, in
    place of a column of that name."""
    docs = docs.drop("n_removed")
    place, schema = docs.columns.index("text"), docs.schema
    names = [*docs.columns, "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(place)):
                part = batch.slice(words.first, len(words.counts))
                text, removed = _uncovered(words, part.column(len(names) - 1))
                columns = part.columns[:-1]
                columns[place] = pc.if_else(pa.array(removed > 0), text, columns[place].cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], names)

    found = repeated_windows(docs)
    # Columns go by their places meanwhile, so that names of the input can't clash.
    placed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    joined = placed.join(found, placed[f"c{docs.columns.index('doc_id')}"] == found["doc_id"], "left").select(*placed.columns, "windows")
    return joined.mapInArrow(cut, StructType([*schema.fields, StructField("n_removed", LongType())]))
