"""Periodic runs compared with a search of all periods; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm.periodic_runs import find_runs, periodic_runs
from tidemark.llm.suffix_tree import CommonExtension, SuffixTree
from tidemark.llm.words import read_words


def all_runs(words):
    """(start, length, period) by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


stretches = st.lists(st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 7)), max_size=6)
texts_of_letters = stretches.map(lambda parts: [letter for part, times in parts for letter in part * times])


@settings(max_examples=400, deadline=None)
@given(st.lists(texts_of_letters, min_size=1, max_size=4))
def test_runs_equal_a_search_of_all_periods(texts):
    got = []
    for words in read_words(pa.array([" ".join(t) for t in texts])):
        ends = np.cumsum(words.counts)
        for start, length, period in zip(*find_runs(words), strict=True):
            text = int(np.searchsorted(ends, start, "right"))
            got.append((text, start - (ends - words.counts)[text], length, period))
    assert got == [(i, *run) for i, words in enumerate(texts) for run in all_runs(words)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40))
def test_suffixes_are_sorted_and_share_what_the_tree_says(symbols):
    text = [*symbols, 0]
    suffixes, shared = SuffixTree(np.array(text)).leaves(np.arange(4))
    assert [text[i:] for i in suffixes] == sorted(text[i:] for i in range(len(text)))
    pairs = [(a, b) for a in range(len(text)) for b in range(len(text)) if a != b]
    a, b = np.array(pairs).T
    want = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in pairs]
    assert CommonExtension(suffixes, shared)(a, b).tolist() == want


def test_texts_lose_repetitions_only(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    texts = [None, "", " \n", "ha " * 6, "ha " * 5, f"{long} {long} {long} {long} end", "a b a b a b a b c c c c c c", long, long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [[tuple(x) for x in rows[i].runs] for i in range(len(texts))] == [all_runs((t or "").split()) if i != 5 else [(0, 20000, 5000)] for i, t in enumerate(texts)]
    assert rows[5].collapsed.split() == [*long.split(), "end"]
    assert rows[6].collapsed.split() == ["a", "b", "c"]
    assert rows[7].collapsed == long and rows[0].collapsed == ""
    assert periodic_runs(docs.limit(0)).count() == 0
