"""Finds stretches of a text that repeat the same words over and over, and collapses them.

A run is a stretch of words with a period: words that many apart are identical. It holds the
period at least ``REPEATS`` times and has ``LEAST_WORDS`` words or more, and no neighbouring word
continues it. A run's smallest period is the length of its Lyndon root: the rotation of the
repeated words that comes first in one of two opposite orders of words. The longest Lyndon word at
each place ends before the next smaller suffix. So every place gives two candidates, and each
is extended in both directions. Suffix trees of the words and of their reversal tell how far.

Trees are only built where a run can be. Within a run, each sequence of three words occurs again
one period later, so stretches in which sequences don't recur soon enough hold no run.

Defined results: null and empty texts have no words and no runs; runs don't reach from one text
into another; repeated rows are treated alike; an empty table stays empty. Runs may overlap; a word
is dropped if any run holds it after the run's first period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.suffix_tree import CommonExtension, SuffixTree
from tidemark.llm.words import Words, mix, read_words, texts_without, window_keys

REPEATS = 4
LEAST_WORDS = 6
SEEN = 3  # words of the sequences that must recur
NARROWINGS = 12
TREE_WORDS = 100_000  # words that a tree holds at once, or one longer stretch


def next_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value; the length if there is none."""
    out, open_places = [len(values)] * len(values), []
    values = values.tolist()
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out, np.int64)


def runs_of(codes: np.ndarray, borders: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in ``codes``.

    Codes below ``borders`` part the sequence, and each of them occurs once. The first and the
    last code must be such borders.
    """
    n = len(codes)
    order = np.arange(codes.max() + 1)
    opposite = np.where(order < borders, order, len(order) + borders - 1 - order)
    tree = SuffixTree(codes)
    suffixes, shared = tree.leaves(order)
    forward = CommonExtension(suffixes, shared)
    reverse = SuffixTree(codes[::-1])
    backward = CommonExtension(*reverse.leaves(order))
    ranks = np.empty(n, np.int64)
    ranks[tree.leaves(opposite)[0]] = np.arange(n)
    at = np.flatnonzero(codes >= borders)
    first = np.concatenate([at, at])
    second = np.concatenate([next_smaller(forward.ranks)[at], next_smaller(ranks)[at]])
    period = second - first
    before = backward(n - first, n - second)  # the symbols before both places, read backwards
    length = before + period + forward(first, second)
    good = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    found = np.unique(np.stack([(first - before)[good], period[good], length[good]]), axis=1)
    return found[0], found[2], found[1]


def likely_stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of separate stretches of words; each run lies within one of them."""
    rows, ends = words.rows(), np.cumsum(words.counts)
    keys = window_keys(words.keys, SEEN)
    keys = keys ^ mix(np.arange(1, len(words.counts) + 1, dtype=np.uint64))[rows[: len(keys)]]
    keys = keys[: len(keys)]
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    at, distance = order[:-1][again], np.diff(order)[again]
    sort = np.argsort(at)
    at, distance = at[sort], distance[sort]
    whole = at + SEEN <= ends[rows[at]]
    at, distance = at[whole], distance[whole]
    for _ in range(NARROWINGS):
        fresh = np.append(True, (np.diff(at) > 1) | (np.diff(rows[at]) > 0))[: len(at)]
        stretch = np.cumsum(fresh) - 1
        size = np.bincount(stretch) if len(at) else at
        # A run of period q has at least (REPEATS - 1) * q + 1 - SEEN such places in a row.
        longest = (size + SEEN - 1) // (REPEATS - 1)
        kept = (distance <= longest[stretch]) & (size[stretch] > LEAST_WORDS - 1 - SEEN)
        if kept.all():
            break
        at, distance = at[kept], distance[kept]
    if not len(at):
        return at, at
    fresh = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(rows[at]) > 0)))
    start, last = at[fresh], at[np.append(fresh[1:], len(at)) - 1]
    end = np.minimum(last + SEEN + (last - start + SEEN) // (REPEATS - 1), ends[rows[start]])
    end = np.maximum.accumulate(end)
    apart = np.append(True, start[1:] >= end[:-1])
    return start[apart], end[np.append(np.flatnonzero(apart)[1:], len(end)) - 1]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the runs of all texts, in order; starts count words of all texts."""
    starts, ends = likely_stretches(words)
    found = [(np.empty(0, np.int64),) * 3]
    part = 0
    while part < len(starts):
        total = np.cumsum(ends[part:] - starts[part:])
        size = max(1, int(np.searchsorted(total, TREE_WORDS, "right")))
        start, length = starts[part : part + size], (ends - starts)[part : part + size]
        # The stretches one after another, with a border before each and one at the end.
        places = np.repeat(start - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
        at = np.arange(len(places)) + np.repeat(np.arange(1, size + 1), length)
        codes = np.empty(len(places) + size + 1, np.int64)
        codes[at] = np.unique(words.keys[places], return_inverse=True)[1] + size + 1
        inside = np.zeros(len(codes), bool)
        inside[at] = True
        codes[~inside] = np.arange(size + 1)
        of_code = np.zeros(len(codes), np.int64)
        of_code[at] = places
        first, run, period = runs_of(codes, size + 1)
        found.append((of_code[first], run, period))
        part += size
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.StringArray:
    """The texts without the words that repeat a run's first period."""
    cover = np.zeros(len(words.keys) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    return texts_without(words, np.cumsum(cover[:-1]) > 0)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed): the runs of each text by start and period, and the text
    without their repetitions. A run's ``start`` counts the words before it in its text."""
    kind = docs.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(1)):
                start, length, period = find_runs(words)
                row = np.searchsorted(np.cumsum(words.counts), start, "right")
                own = start - (np.cumsum(words.counts) - words.counts)[row]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (own, length, period)], ["start", "length", "period"])
                offsets = np.searchsorted(row, np.arange(len(words.counts) + 1)).astype(np.int32)
                columns = [batch.column(0).slice(words.first, len(words.counts)), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), collapse(words, start, length, period)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(read, f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string").withColumnRenamed("id", id_column)
