"""Finds the stored vectors with the largest inner product to each query vector.

All vectors are assigned to lists around centres, which are fitted on a bounded sample. A query
scans the lists nearest to it until they hold a given share of all vectors. Within a list an
adaptive dimension scan works on rotated vectors in blocks of columns: after each block the
partial distance of a candidate is tested against the best distances found so far, and
candidates that are very unlikely to do better are abandoned. The rotation is random, so any
block of columns is a fair sample of the whole distance. What is left is scored exactly, in
double precision, on the original vectors.

Inner products become distances by one added dimension, in which every stored vector is filled
up to the length of the longest one.

Stored vectors are dealt into cells of about ``CELL_ROWS`` rows (a large list is split), and
queries into blocks, so that a task holds one cell and one block of queries.

Defined results: vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part; equal scores rank by smaller id; a query isn't its own
neighbour; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

SAMPLE_ROWS = 20_000  # vectors on which the centres are fitted
MAX_LISTS = 1024
PROBE_SHARE = 0.7  # of all vectors; in data without clusters, recall needs a large share
LEAST_ROWS = 5000  # a query scans lists with at least so many vectors in all
CELL_ROWS = 8192
QUERY_ROWS = 8192
COLUMNS = 16  # of a block of the scan
CAUTION = 2.1  # standard deviations that a partial distance must exceed to abandon a candidate


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres; the sample must be in random order."""
    centres = sample[:lists].copy()
    for _ in range(rounds):
        nearest = nearest_centre(sample, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(1) / 2
    return np.concatenate([(part @ centres.T - half).argmax(1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the added dimension that gives all of them the length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))[:, None]])


def scan(queries: np.ndarray, stored_vectors: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, squared distance) of the pairs that no partial distance rules out.

    ``bounds`` holds each query's squared distance to beat.
    """
    width = queries.shape[1]
    total = np.zeros((len(queries), len(stored_vectors)))
    alive = np.ones(total.shape, bool)
    for start in range(0, width, COLUMNS):
        q, x = queries[:, start : start + COLUMNS], stored_vectors[:, start : start + COLUMNS]
        done = min(start + COLUMNS, width)
        if alive.mean() > 0.1:
            total += (q**2).sum(1)[:, None] + (x**2).sum(1) - 2 * q @ x.T
        else:
            a, b = np.nonzero(alive)
            total[a, b] += ((q[a] - x[b]) ** 2).sum(1)
        slack = (1 + CAUTION / np.sqrt(done)) ** 2 if done < width else 1 + 1e-9
        alive &= total * (width / done) <= bounds[:, None] * slack + 1e-9
    a, b = np.nonzero(alive)
    return a, b, total[a, b]


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, probes: list[set[int]], ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray, rotation: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score): the ``k`` best of each query in one cell."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, lists = ids[order], vectors[order], lists[order]
    # Of equal vectors only those with the smallest ids can be among the best (one may be the query).
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    place = np.argsort(same, kind="stable")
    sizes = np.bincount(same)
    rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = np.sort(place[rank <= k])
    ids, vectors, lists = ids[chosen], vectors[chosen], lists[chosen]

    rotated = lifted(vectors, longest) @ rotation
    turned = np.hstack([queries, np.zeros((len(queries), 1))]) @ rotation
    best = np.full((len(queries), k + 1), np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for number in np.unique(lists):
        asking = np.flatnonzero([number in p for p in probes])
        rows = np.flatnonzero(lists == number)
        for part in np.array_split(rows, len(rows) // 512 + 1) if len(asking) else ():
            a, b, distance = scan(turned[asking], rotated[part], best[asking, k])
            found.append((asking[a], part[b], distance))
            near = np.full((len(asking), len(part)), np.inf)
            near[a, b] = distance
            merged = np.hstack([best[asking], near])
            best[asking] = np.sort(np.partition(merged, k, axis=1)[:, : k + 1], axis=1)
    if not found:
        return np.empty(0, ids.dtype), np.empty(0, ids.dtype), np.empty(0)
    a, b, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    kept = (distance <= best[a, k] * (1 + 1e-9) + 1e-9) & (ids[b] != query_ids[a])
    a, b = a[kept], b[kept]
    score = np.einsum("ij,ij->i", queries[a], vectors[b])
    order = np.lexsort((ids[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    first = np.searchsorted(a, np.arange(len(queries)))
    top = np.arange(len(a)) - first[a] < k
    return query_ids[a[top]], ids[b[top]], score[top]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", probe_share: float = PROBE_SHARE, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for the rows that ``is_query`` marks."""
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    vectors = vectors.where(usable(F.col("vector")) & F.col("id").isNotNull())
    width = vectors.agg(F.mode(F.size("vector"))).first()[0]
    output = "query_id bigint, vec_id bigint, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = vectors.where(F.size("vector") == width)
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    count, asking, longest = vectors.agg(F.count("*"), F.count_if("asks"), F.sqrt(F.max(squares))).first()

    drawn = vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(SAMPLE_ROWS).select("vector").toArrow()
    centres = fit_centres(lifted(matrix(drawn.column(0)), longest), min(MAX_LISTS, int(np.sqrt(count)) + 1))
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((width + 1, width + 1)))[0]

    def assign(batches):
        for batch in batches:
            numbers = nearest_centre(lifted(matrix(batch.column(1)), longest), centres) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int32())], ["id", "vector", "asks", "list"])

    assigned = stored(vectors.mapInArrow(assign, "id bigint, vector array<double>, asks boolean, list int"), "vector-lists")
    sizes = np.zeros(len(centres), np.int64)
    for number, size in assigned.groupBy("list").count().collect():  # at most MAX_LISTS rows
        sizes[number] = size

    # Cells: whole small lists together, a large list in several parts.
    parts = np.maximum(1, -(-sizes // CELL_ROWS))
    single = np.where(parts == 1, sizes, 0)
    shared = np.cumsum(single) // CELL_ROWS
    large = np.cumsum(np.where(parts > 1, parts, 0)) - np.where(parts > 1, parts, 0)
    first_cell = np.where(parts == 1, shared, shared.max() + 1 + large)
    places = assigned.sparkSession.createDataFrame([(i, int(c), int(p)) for i, (c, p) in enumerate(zip(first_cell, parts, strict=True))], "list int, first int, parts int")
    blocks = -(-asking // QUERY_ROWS)
    cell = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("cell")
    candidates = assigned.join(F.broadcast(places), "list").select(cell, F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"), "id", "vector", "list")

    def probe(batches):
        for batch in batches:
            queries = matrix(batch.column(1))
            order = np.argsort((centres**2).sum(1) - 2 * np.hstack([queries, np.zeros((len(queries), 1))]) @ centres.T, axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            chosen = (before < max(probe_share * count, LEAST_ROWS)) & (sizes[order] > 0)
            rows = []
            for i, (lists, taken) in enumerate(zip(order, chosen, strict=True)):
                cells: dict[int, list[int]] = {}
                for number in lists[taken].tolist():
                    for part in range(parts[number]):
                        cells.setdefault(int(first_cell[number]) + part, []).append(number)
                rows += [(i, c, found) for c, found in cells.items()]
            at, cells, found = zip(*rows, strict=True) if rows else ((), (), ())
            taken = batch.take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(cells, pa.int32()), pa.array(found, pa.list_(pa.int32()))], ["id", "vector", "cell", "lists"])

    queries = assigned.where("asks").select("id", "vector").mapInArrow(probe, "id bigint, vector array<double>, cell int, lists array<int>")
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = ([], [], [])
        if asked.num_rows and held.num_rows:
            probes = [set(x) for x in asked["lists"].to_pylist()]
            rows = best_in_cell(asked["id"].to_numpy(), matrix(asked["vector"]), probes, held["id"].to_numpy(), matrix(held["vector"]), held["list"].to_numpy(), rotation, longest, k)
        return pa.table({"query_id": pa.array(rows[0], pa.int64()), "vec_id": pa.array(rows[1], pa.int64()), "score": pa.array(rows[2], pa.float64())})

    found = queries.groupBy("cell", "block").cogroup(candidates.groupBy("cell", "block")).applyInArrow(search, output)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
