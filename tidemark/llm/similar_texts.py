"""Joins texts whose sets of word sequences (shingles) have a high Jaccard similarity.

The index keys of a set are combinations of a few of its shingles, each the first one in a random
order of its own. A single shingle may be frequent; a combination gathers only texts that have much
in common. The number of keys depends on the similarity, not on the length of a text, and is such
that two sets right at the limit share none with a chance below 10^-7.

Texts with equal sets are joined first and go on as one. Texts that share a key, directly or over
others, form a group, and only within a group are the whole sets compared, exactly. A large group
is cut into parts, and each pair of parts is compared in a task of its own.

Defined results: a text without words links with nothing; a text with fewer words than a
shingle has its whole sequence as its only shingle; rows with equal ids count as one text each
way; null texts are empty; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.pieces import gather
from tidemark.llm.store import stored
from tidemark.llm.words import MULTIPLIER, Words, mix, read_words, window_keys

SHARED = 0.4  # least chance that a combination agrees for two sets right at the limit
MISSED = 1e-7  # accepted chance that two such sets agree in no combination
GROUP_SHINGLES = 1_000_000  # a larger group is compared in parts


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) pairs, each once, in the order of texts."""
    rows = words.rows()
    keys = window_keys(words.keys, length)
    ends = np.cumsum(words.counts)
    whole = np.arange(len(keys)) + length <= ends[rows[: len(keys)]]
    rows_found, found = [rows[: len(keys)][whole]], [keys[whole]]
    for short in range(1, length):
        texts = np.flatnonzero(words.counts == short)
        if len(texts):
            rows_found.append(texts)
            found.append(window_keys(words.keys, short)[ends[texts] - short] + np.uint64(short))
    rows, keys = np.concatenate(rows_found), np.concatenate(found)
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    fresh = np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[: len(rows)]
    return rows[fresh], keys[fresh]


@lru_cache(maxsize=4)
def key_plan(percent: int) -> tuple[int, int]:
    """(shingles in a combination, combinations) to index for a similarity of ``percent``.

    Two sets of similarity t agree in one combination of k shingles with a chance of t^k, so the
    number of combinations follows from the accepted chance that all of them differ.
    """
    t = min(percent / 100, 0.99)
    size = max(1, int(math.log(SHARED) / math.log(t)))
    return size, math.ceil(math.log(MISSED) / math.log(1 - t**size))


def index_keys(edges: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """One row of index keys for each set; ``edges`` are where the (non-empty) sets start.

    Each key combines the first shingles of the set in several random orders.
    """
    size, count = key_plan(percent)
    keys = np.empty((len(edges), count), np.uint64)
    orders = mix(np.arange(1, size * count + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)
    for i in range(count if len(edges) else 0):
        key = np.full(len(edges), i, np.uint64)
        for order in orders[i * size : (i + 1) * size]:
            key = mix(key * MULTIPLIER + np.minimum.reduceat(shingles * order, edges))
        keys[:, i] = key
    return keys


def read_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, keys): the size, a fingerprint and the index keys of each set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(1), lower=True):
                rows, keys = shingle_sets(words, length)
                texts = len(words.counts)
                sizes = np.bincount(rows, minlength=texts)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                sums = [np.append(np.uint64(0), np.cumsum(mix(keys + salt), dtype=np.uint64)) for salt in (np.uint64(0), MULTIPLIER)]
                prints = np.stack([x[edges[1:]] - x[edges[:-1]] for x in sums], axis=1)
                filled = sizes > 0
                index = index_keys(edges[:-1][filled], keys, percent)
                offsets = np.concatenate([[0], np.cumsum(filled * index.shape[1])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(index.ravel().view(np.int64)))
                columns = [batch.column(0).slice(words.first, texts), pa.array(sizes, pa.int64()), pa.array([p.tobytes() for p in prints], pa.binary()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "keys"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, n_shingles bigint, set_key binary, keys array<bigint>")


def tie_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (doc_id, keys) into (a, b, key): texts to look up by key, and ties found already.

    Of the texts of a batch that share a key only one is looked up, the others are tied to it, so
    a key that very many texts share has few rows in the index.
    """
    for batch in batches:
        lists = batch.column(1)
        ids = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        keys, first, group = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
        ties = np.unique(np.stack([ids, ids[first][group]]), axis=1)
        ties = ties[:, ties[0] != ties[1]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.nulls(len(keys), pa.int64()), pa.array(keys)], ["a", "b", "key"])
        yield pa.RecordBatch.from_arrays([pa.array(ties[0]), pa.array(ties[1]), pa.nulls(ties.shape[1], pa.int64())], ["a", "b", "key"])


def compare_sets(sizes: np.ndarray, shingles: np.ndarray, parts: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(first linked text in order, links) for each set; links between equal parts count only
    if all sets are of one part."""
    codes = np.unique(shingles, return_inverse=True)[1]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(codes, kind="stable")
    holders, held = rows[order], np.bincount(codes)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    labels, links = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    across = parts.min() != parts.max()
    for i in range(len(sizes)):
        common = np.bincount(gather(held, holders, codes[edges[i] : edges[i + 1]])[0], minlength=len(sizes))
        linked = 100 * common >= percent * (sizes[i] + sizes - common)
        linked[i] = False
        if across:
            linked &= parts != parts[i]
        links[i] = copies[linked].sum()
        joined = np.unique(labels[linked])
        if len(joined) and (len(joined) > 1 or joined[0] != labels[i]):
            joined = np.append(joined, labels[i])
            labels[np.isin(labels, joined)] = joined.min()
    return labels, links


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every document.

    Documents link when their sets of ``length``-word shingles, in small letters, have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest id that links lead to.
    """
    sets = stored(read_sets(docs, length, percent), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes, "shingle-classes")

    # Texts that share a key are tied to the one before them.
    firsts = sets.join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi").select("doc_id", "keys")
    index = stored(firsts.mapInArrow(tie_batch, "a bigint, b bigint, key bigint"), "shingle-index")
    before = F.lag("a").over(Window.partitionBy("key").orderBy("a"))
    ties = index.where("b is null").select("a", before.alias("b")).where("b is not null")
    ties = ties.unionByName(index.where("b is not null").select("a", "b"))
    groups = stored(components(ties), "shingle-groups")

    members = groups.join(classes, F.col("node") == F.col("first")).select("first", "component", "n_shingles", "copies")
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    parts = F.ceil(F.col("total") / GROUP_SHINGLES).cast("int")
    members = members.join(totals, "component").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("first"), "parts").cast("int"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.select("first", "component", "copies", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    texts = docs.select(F.col("doc_id").alias("first"), "text")
    filled = cells.join(texts, "first").groupBy("component", "low", "high").agg(F.collect_list(F.struct("first", "part", "copies", "text")).alias("sets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0):
                first, part, copies, texts = cell.values.flatten()
                found = [(np.bincount(rows, minlength=len(words.counts)), keys) for words in read_words(texts, lower=True) for rows, keys in [shingle_sets(words, length)]]
                sizes, shingles = (np.concatenate(x) for x in zip(*found, strict=True))
                first = first.to_numpy()
                labels, links = compare_sets(sizes, shingles, part.to_numpy(), copies.to_numpy(), percent)
                yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(first[labels]), pa.array(links)], ["a", "b", "links"])

    compared = stored(filled.select("sets").mapInArrow(compare, "a bigint, b bigint, links bigint"), "shingle-links")
    joined = components(compared.select("a", "b"))
    links = compared.groupBy("a").agg(F.sum("links").alias("links"))
    classes = classes.join(joined, F.col("first") == F.col("node"), "left").join(links, F.col("first") == F.col("a"), "left")
    classes = classes.select("set_key", F.coalesce("component", "first").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        sets.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"), F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(F.lit(0)).alias("n_links"))
    )
