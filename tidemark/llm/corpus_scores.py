"""Scores all texts of a corpus with a Katz back-off model of a part of them.

The model is that of ``language_model``, which keeps it as tables. Here every text is scored, so
nearly all n-grams of the corpus would pass through its joins. Instead, texts are kept as blocks of
word fingerprints. For each order, a block asks once for each of its distinct n-grams how often
training texts hold it; the questions are dealt out by fingerprint and answered where all blocks'
questions about an n-gram meet.

All counts come back to their block at once. They settle nearly every word of the training texts.
What is left are back-off weights and a few totals, which depend on all n-grams after a context: an
n-gram's first training block adds it to the sums of its context, and blocks ask for the sums that
they need. From there on, only the words that wait for an answer are kept.

A context occurs as often as the n-gram of the next lower order that ends before the word, so its
total needs no question. Frequent words and contexts are one question a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import ShortTables, stored
from tidemark.llm.words import MULTIPLIER, Words, mix, read_words

ORDER = 3
DISCOUNTED = 5  # counts up to this one are discounted
START, END = np.uint64(1), np.uint64(2)  # stand for the start and the end of a text
WORDS_AT_ONCE = 250_000  # words of a block, about, or one longer text
KEYS_AT_ONCE = 2_000_000  # questions that one group answers, at most about
SLICES = 4  # blocks and contexts are handled in so many steps, to need less disk at once
BLOCK = {"ids": np.int64, "flags": np.uint8, "lengths": np.int64, "words": np.uint64, "places": np.int32}
TEXTS = {"ids": np.int64, "flags": np.uint8, "lengths": np.int64, "known": np.int64, "base": np.float64, "score": np.float64}
WAITING = {"rows": np.int32, "counts": np.int64, "totals": np.int64, "asked": np.int32}
MESSAGES = pa.list_(pa.struct([("part", pa.int32()), ("data", pa.binary())]))


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts with an end after each text, and their number in each text."""
    counts = words.counts + 1
    ends = np.cumsum(counts)
    tokens = np.full(ends[-1], END)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    tokens[inside] = words.keys
    return tokens, counts


def contexts_before(tokens: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """Fingerprints of the 0, 1, .. ``order`` - 1 words before each word."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = [np.zeros(len(tokens), np.uint64)]
    for k in range(1, order):
        before = np.where(place >= k, np.roll(tokens, k), START)
        found.append(mix(found[-1] * MULTIPLIER + before))
    return found


def discount_factors(seen: dict[int, int]) -> dict[int, float]:
    """What is left of each low count, as a factor: Katz's discount, from the number of n-grams with
    each low count. Where these numbers allow no discount, half a count is taken off."""
    factors, once = {}, seen.get(1, 0)
    common = (DISCOUNTED + 1) * seen.get(DISCOUNTED + 1, 0) / once if once else 1.0
    for r in range(1, DISCOUNTED + 1):
        value = 0.0
        if seen.get(r) and common < 1:
            value = ((r + 1) * seen.get(r + 1, 0) / (r * seen[r]) - common) / (1 - common)
        factors[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return factors


def binaries(fields: dict) -> str:
    return ", ".join(f"{name} binary" for name in fields)


def read_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts (doc_id, trains, text) as arrays; ``training`` and ``size`` count training
    texts and their words, ``total`` all words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for words in read_words(batch.column(2), lower=True):
                tokens, lengths = with_ends(words)
                ids, trains = (batch.column(c).slice(words.first, len(lengths)) for c in (0, 1))
                flags = np.array(trains.fill_null(False), bool) + 2 * np.array(ids.is_valid()) + 4 * np.array(trains.is_valid())
                held.append((np.array(ids.fill_null(0), np.int64), flags.astype(np.uint8), lengths, tokens))
                size += len(tokens)
                if size >= WORDS_AT_ONCE:
                    yield block_row(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield block_row(block, held)

    fields = f"block bigint, slice bigint, training bigint, size bigint, total bigint, {binaries(BLOCK)}"
    return texts.select("doc_id", "trains", "text").mapInArrow(read, fields)


def block_row(block: int, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    ids, flags, lengths, tokens = map(np.concatenate, zip(*held))
    words, places = np.unique(tokens, return_inverse=True)
    used = flags & 1 == 1
    numbers = {"block": block, "slice": block % SLICES, "training": used.sum(), "size": lengths[used].sum(), "total": len(tokens)}
    return pa.RecordBatch.from_pydict({n: pa.array([int(v)], pa.int64()) for n, v in numbers.items()} | packed(BLOCK, (ids, flags, lengths, words, places)))


def packed(fields: dict, values: tuple[np.ndarray, ...]) -> dict[str, pa.Array]:
    """One row of arrays as binary columns."""
    return {name: pa.array([np.asarray(v, kind).tobytes()], pa.binary()) for (name, kind), v in zip(fields.items(), values)}


def unpacked(table: pa.Table | pa.RecordBatch, fields: dict, row: int = 0) -> list[np.ndarray]:
    return [np.frombuffer(table.column(name)[row].as_py(), kind) for name, kind in fields.items()]


def ngrams(context: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(context * MULTIPLIER + tokens)


def factors(model: dict, k: int, counts: np.ndarray) -> np.ndarray:
    """What discounts leave of each count of n-grams of ``k`` words."""
    return np.array([1.0, *model[k].values(), 1.0])[np.minimum(counts, DISCOUNTED + 1)]


def messages(parts: int, keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Sorted keys with their values, dealt out to ``parts`` groups: the groups and what each gets."""
    # Keys in ascending order belong to ascending parts.
    ends = np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(ends))
    # Keys are sent as gaps, first bytes first: sorted numbers lie close, so that these bytes compress well.
    gaps = np.diff(keys, prepend=np.uint64(0))
    gaps[ends[used]] = keys[ends[used]]
    gaps = gaps.view(np.uint8).reshape(-1, 8)
    return used, [b"".join([gaps[ends[p] : ends[p + 1]].T.tobytes(), *(a[ends[p] : ends[p + 1]].tobytes() for a in values)]) for p in used]


def columns(data: list[bytes], *kinds: type) -> tuple[list[int], list[np.ndarray]]:
    """The number of entries of each message, and their keys and values (of these ``kinds``) end to end."""
    width = 8 + sum(np.dtype(k).itemsize for k in kinds)
    sizes, start = [len(d) // width for d in data], 8
    gaps = (np.frombuffer(d, np.uint8, 8 * n).reshape(8, n).T.copy().view(np.uint64)[:, 0] for d, n in zip(data, sizes))
    found = [np.concatenate([np.cumsum(g, dtype=np.uint64) for g in gaps])]
    for kind in kinds:
        found.append(np.concatenate([np.frombuffer(d, kind, n, start * n) for d, n in zip(data, sizes)]))
        start += np.dtype(kind).itemsize
    return sizes, found


def replies(values: np.ndarray, sizes: list[int]) -> pa.Array:
    """The values for each message, given their numbers."""
    ends = np.cumsum(sizes)
    return pa.array([values[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())


def in_order(answers: pa.Table, kind: type) -> np.ndarray:
    """Answers to all sorted questions of a block."""
    found = sorted(zip(answers["part"].to_pylist(), answers["data"].to_pylist()))
    return np.frombuffer(b"".join(data for _, data in found), kind)


def ngram_counts(blocks: DataFrame, k: int, parts: int) -> DataFrame:
    """(block, part, data, seen): for each distinct n-gram of ``k`` words of a block, twice its count in
    training texts, and one more for the first training block that asks. ``seen`` tells how many
    n-grams there are, and have each low count."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, flags, lengths, words, places = unpacked(batch, BLOCK, i)
                tokens = words[places]
                keys, at = np.unique(ngrams(contexts_before(tokens, lengths, k)[-1], tokens), return_inverse=True)
                to, data = messages(parts, keys, np.bincount(at, np.repeat(flags & 1, lengths)).astype(np.int32))
                yield pa.RecordBatch.from_pydict({"part": pa.array(to, pa.int32()), "block": pa.array([batch["block"][i].as_py()] * len(to), pa.int64()), "data": pa.array(data, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        sizes, (keys, n) = columns(table["data"].to_pylist(), np.int32)
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        group = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        counts = np.bincount(group, n).astype(np.int64)
        result = counts[group] * 2
        used = np.flatnonzero(n)
        result[used[np.append(True, np.diff(group[used]) > 0)[: len(used)]]] += 1
        out = np.empty(len(keys), np.int64)
        out[order] = result
        low = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
        seen = [int((counts > 0).sum()), *low[1:].tolist()]
        return pa.table({"block": table["block"], "part": table["part"], "data": replies(out, sizes), "seen": pa.array([seen, *[None] * (len(sizes) - 1)], pa.list_(pa.int64()))})

    sent = blocks.select("block", *BLOCK).mapInArrow(ask, "part int, block bigint, data binary")
    return sent.groupBy("part").applyInArrow(answer, "block bigint, part int, data binary, seen array<bigint>")


def log_p(model: dict, counts: np.ndarray, totals: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Log10 probability of words, from the counts of the n-grams that end with them (a row for each
    order) and, for each context, its total, what discounts took from the counts after it, and what
    they left of the same words' counts after the shorter context."""
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.where(counts[0] > 0, np.log10(counts[0] * factors(model, 1, counts[0]) / model["total"]), model["unknown"])
        below = model["total"]
        for k, (n, total, less, rest) in enumerate(zip(counts[1:], totals, taken, lower), 2):
            free = less == 0  # a context without discounted words reserves one count for others
            size = total + free
            weight = np.where(total > 0, np.log10((less + free) / size / (1 - rest / below)), 0.0)
            found = np.where(n > 0, np.log10(n * factors(model, k, n) / size), weight + found)
            below = size
    return found


def settle(blocks: DataFrame, answers: DataFrame, model: dict, order: int, parts: int) -> DataFrame:
    """Sums for each text of a block over the words whose probability follows from counts; the words that
    wait for sums of their contexts; and, in ``SLICES`` columns, messages that add to these sums or ask for them."""

    def one(table: pa.Table, found: pa.Table) -> pa.Table:
        ids, flags, lengths, words, places = unpacked(table, BLOCK)
        tokens, starts, rows = words[places], np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
        contexts = contexts_before(tokens, lengths, order)
        counts, adds = np.empty((order, len(tokens)), np.int64), np.zeros((order, len(tokens)), bool)
        for k in range(order):
            _, first, at = np.unique(ngrams(contexts[k], tokens), return_index=True, return_inverse=True)
            marked = in_order(found.filter(pa.compute.equal(found["k"], k + 1)), np.int64)
            counts[k], adds[k, first] = (marked >> 1)[at], marked & 1
        totals = np.roll(counts[:-1], 1, axis=1)
        totals[:, starts] = model["texts"]

        # Low counts after a context show that discounts took something; a few more cases need no question.
        others = totals - counts[1:]
        needs = (totals > 0) & ((counts[1:] == 0) | (counts[1:] > DISCOUNTED) & (others > DISCOUNTED))
        needs[:-1] &= counts[2:] == 0
        taken = np.where((counts[1:] > DISCOUNTED) & (others == 0), 0.0, 1.0)
        waits = needs.any(axis=0)
        p = np.where(waits, 0.0, log_p(model, counts, totals, taken, np.zeros_like(taken)))
        base = np.log10((counts[0] + 0.1) / (model["size"] + 0.1 * (model["words"] + 1)))
        texts = (ids, flags, lengths, *(np.add.reduceat(v, starts) for v in ((counts[0] > 0).astype(np.int64), base, p)))

        use = adds[1:] | needs
        keys, at = np.unique(np.concatenate([c[u] for c, u in zip(contexts[1:], use)]), return_inverse=True)
        less = np.concatenate([(n * (1 - factors(model, k, n)) * a)[u] for k, (n, a, u) in enumerate(zip(counts[1:], adds[1:], use), 2)])
        rest = np.concatenate([(n * factors(model, k, n) * a)[u] for k, (n, a, u) in enumerate(zip(counts, adds[1:], use), 1)])
        wanted = np.bincount(at, needs[use], len(keys)) > 0
        asked = np.full(use.shape, -1)
        asked[use] = (np.cumsum(wanted) - 1)[at]
        asked[~needs] = -1
        to, data = messages(parts, keys, np.bincount(at, less, len(keys)), np.bincount(at, rest, len(keys)), wanted)
        out = {"block": table["block"]} | packed(TEXTS, texts) | packed(WAITING, (rows[waits], counts[:, waits], totals[:, waits], asked[:, waits]))
        for i in range(SLICES):
            out[f"sums_{i}"] = pa.array([[{"part": p, "data": d} for p, d in zip(to.tolist(), data) if p % SLICES == i]], MESSAGES)
        return pa.table(out)

    sums = ", ".join(f"sums_{i} array<struct<part: int, data: binary>>" for i in range(SLICES))
    fields = f"block bigint, {binaries(TEXTS)}, {binaries(WAITING)}, {sums}"
    return blocks.select("block", *BLOCK).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(one, fields)


def context_sums(sent: DataFrame) -> DataFrame:
    """(block, part, data): both sums of each context that a block asks for."""

    def answer(table: pa.Table) -> pa.Table:
        sizes, (keys, taken, lower, wanted) = columns(table["data"].to_pylist(), np.float64, np.float64, np.bool_)
        _, group = np.unique(keys, return_inverse=True)
        sums = np.stack([np.bincount(group, v)[group[wanted]] for v in (taken, lower)], axis=1)
        numbers = np.add.reduceat(wanted.astype(np.int64), np.cumsum(sizes) - sizes)
        found = pa.table({"block": table["block"], "part": table["part"], "data": replies(sums, numbers)})
        return found.filter(pa.array(numbers > 0))

    return sent.groupBy("part").applyInArrow(answer, "block bigint, part int, data binary")


def text_scores(settled: DataFrame, answers: DataFrame, model: dict, order: int) -> DataFrame:
    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        ids, flags, lengths, known, base, scores = unpacked(table, TEXTS)
        rows, *values = unpacked(table, WAITING)
        counts, totals, asked = (v.reshape(n, len(rows)) for v, n in zip(values, (order, order - 1, order - 1)))
        taken, lower = np.append(in_order(found, np.float64), [1.0, 0.0]).reshape(-1, 2).T  # the last one is for words that did not ask
        n = counts[1:]
        less = np.where((asked < 0) & (n > DISCOUNTED) & (n == totals), 0.0, taken[asked])
        scores = scores + np.bincount(rows, log_p(model, counts, totals, less, lower[asked]), len(ids))
        arrays = [pa.array(ids, mask=flags & 2 == 0), pa.array(flags & 1 == 1, mask=flags & 4 == 0), *map(pa.array, (lengths, known, base, scores))]
        return pa.table(arrays, ["doc_id", "trains", "n_tokens", "n_known", "base_score", "score"])

    fields = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return settled.select("block", *TEXTS, *WAITING).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, fields)


def score_corpus(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text of (doc_id, trains, text) with a model of those that train."""
    with ShortTables(docs.sparkSession) as tables:
        blocks = tables.store(read_blocks(docs), "blocks", "slice")
        texts, size, total = (int(v or 0) for v in blocks.agg(F.sum("training"), F.sum("size"), F.sum("total")).first())
        parts = max(SLICES, total // KEYS_AT_ONCE + 1)
        model, counts = {"texts": texts, "size": size, "total": size, "unknown": 0.0, "words": 0}, []
        for k in range(1, order + 1):
            counts.append(tables.store(ngram_counts(blocks, k, parts), "counts"))
            distinct, *seen = (int(n or 0) for n in counts[-1].agg(*[F.sum(F.col("seen")[i]) for i in range(DISCOUNTED + 2)]).first())
            model[k] = discount_factors(dict(enumerate(seen, 1)))
            if k == 1 and size:
                taken = sum(r * n * (1 - model[1][r]) for r, n in enumerate(seen[:DISCOUNTED], 1))
                model |= {"words": distinct, "total": size + (taken == 0)}
                model["unknown"] = float(np.log10((taken or 1) / model["total"]))
        answers = reduce(DataFrame.union, [c.select("block", "part", "data", F.lit(k).alias("k")) for k, c in enumerate(counts, 1)])
        settled = []
        for i in range(SLICES):
            chosen = settle(blocks.where(F.col("slice") == i), answers.where(F.col("block") % SLICES == i), model, order, parts)
            settled.append(tables.store(chosen, "settled"))
            tables.remove_part(blocks, f"slice={i}")
        tables.remove(blocks, *counts)
        waiting = reduce(DataFrame.union, settled)
        sums = [tables.store(context_sums(waiting.select("block", F.inline(f"sums_{i}"))), "sums") for i in range(SLICES)]
        scores = stored(text_scores(waiting, reduce(DataFrame.union, sums), model, order), "text-scores")
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return scores.groupBy("doc_id", "trains").agg(*sums[:2], F.lit(size).cast("long").alias("train_tokens"), *sums[2:])
