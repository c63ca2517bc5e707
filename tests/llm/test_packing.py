"""Packing of token ids into sequences; all rows are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm.bpe import bpe_encode
from tidemark.llm.packing import SEQUENCE, closest_fill, fill_sequences, pack_documents, packed_pieces


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 40), st.lists(st.integers(0, 3), min_size=1, max_size=9))
def test_closest_fill_is_the_best_of_all_choices(room, counts):
    counts = [0, *counts]
    sums = {sum(length * n for length, n in enumerate(choice)) for choice in product(*(range(n + 1) for n in counts))}
    best, taken = closest_fill(room, counts)
    assert best == max(s for s in sums if s <= room) == sum(length * n for length, n in taken)
    assert all(n <= counts[length] for length, n in taken)


def test_equal_lengths_fill_sequences_together():
    order, sizes, rest = fill_sequences(np.array([600] * 1000 + [424] * 999 + [SEQUENCE]))
    assert sorted([*order, *rest]) == list(range(2000))
    assert sorted(sizes) == [1] + [2] * 999 and len(rest) == 1
    order, sizes, rest = fill_sequences(np.array([1000, 20, 3]), slack=1)
    assert len(sizes) == 1 and not len(rest)


def test_each_id_lies_in_one_piece_and_only_the_end_is_padded(spark):
    texts = [None, "", "a", "word " * 5000, *["same length here"] * 700, *[f"{i} " * (i % 90) for i in range(300)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x")).coalesce(1)
    sequences = pack_documents(docs)
    sizes = [r.n_tokens for r in sequences.select("n_tokens").collect()]
    assert sum(n < SEQUENCE for n in sizes) <= 1 and max(sizes) == SEQUENCE
    found, places = {}, {}
    for r in sorted(packed_pieces(sequences).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(found.get(r.doc_id, b"")) and r.length * 4 == len(r.ids)
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.doc_tokens > 0
    assert found == {r.doc_id: bytes(r.ids) + bytes(4) for r in bpe_encode(docs).collect()}
    for pieces in places.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
    assert pack_documents(docs.limit(0)).count() == 0
