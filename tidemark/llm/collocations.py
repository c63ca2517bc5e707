"""Finds the phrases of each language whose words occur together far more often than apart.

Counting every word sequence of a large corpus would fill the disks, and nearly all of them are
rare. A sample of the documents therefore proposes phrases that may be frequent (Toivonen's
method). One pass over all documents counts these exactly, and with them the negative border:
every sequence whose two shorter parts were proposed. If a phrase turns out to be frequent that
the sample missed, its extensions weren't all counted, so a further pass counts what this phrase
adds to the border, until none is left. The sample thus decides how many passes it takes, never
what is found.

Tasks know the proposed phrases by a bitmap of their fingerprints, which never exceeds ``MOST_BITS``
bits. Phrases that share a bit are counted without need, and dropped afterwards as rare.

Phrases lie within pieces of text that punctuation and line breaks part; capitals A to Z count as
small letters. Defined results: null and empty texts have no phrases; a null language is ``und``;
repeated rows count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import new_folder, stored
from tidemark.llm.words import Words, mix, read_words, window_keys

LEAST = 30  # occurrences of a frequent phrase
LONGEST = 4  # words of a phrase
SAMPLE = 8  # one document of so many is in the sample
MARKS = ".,;:!?"  # end a piece of text, as line breaks do
LEAST_BITS, MOST_BITS = 22, 31  # the bitmap's size, as powers of two
CHUNK = 20  # bits of the bitmap that one row holds, as a power of two


class Phrases:
    """The word sequences of a slice of texts."""

    def __init__(self, words: Words, langs: pa.Array) -> None:
        self.words, self.langs, self.rows = words, langs, words.rows()
        ends = np.zeros(256, bool)
        ends[[*MARKS.encode(), *range(10, 14)]] = True
        piece = np.cumsum(ends[words.data])[words.starts]
        self.piece = np.cumsum(np.append(True, (np.diff(piece) > 0) | (np.diff(self.rows) > 0))[: len(piece)])
        codes = langs.dictionary_encode()
        prints = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in codes.dictionary.to_pylist()]
        self.tags = np.array(prints, np.uint64)[codes.indices.to_numpy()][self.rows]

    def whole(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on lie in one piece."""
        n = max(len(self.piece) - size + 1, 0)
        return self.piece[:n] == self.piece[size - 1 :][:n]

    def keys(self, size: int) -> np.ndarray:
        """A fingerprint of the language and the ``size`` words from each word on."""
        found = window_keys(self.words.keys, size)
        return mix(found ^ self.tags[: len(found)] ^ np.uint64(size))

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each place on, joined by spaces."""
        data = self.words.data
        parts = np.zeros(256, bool)
        parts[[*MARKS.encode(), 32, *range(9, 14)]] = True
        lengths = np.add.reduceat((~parts[data]).astype(np.int64), self.words.starts)
        small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)

        def word(at: np.ndarray) -> pa.StringArray:
            size, start = lengths[at], self.words.starts[at]
            ends = np.append(0, np.cumsum(size))
            letters = small[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters))

        return pc.binary_join_element_wise(*(word(at + i) for i in range(size)), " ")


def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for words in read_words(batch.column(1), lower=True, marks=MARKS):
            if len(words.keys):
                yield Phrases(words, batch.column(0).slice(words.first, len(words.counts)))


def listed(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def places_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def sampled_phrases(texts: DataFrame, longest: int) -> DataFrame:
    """(key, n): how often each sequence that can be extended occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in read_phrases(batches):
            for size in range(1, longest):
                keys, n = np.unique(phrases.keys(size)[phrases.whole(size)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def bitmap_of(places: DataFrame, bits: int) -> np.ndarray:
    """The bits at all ``place`` values. Tasks build the chunks that the bitmap consists of."""

    def fill(chunk: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(1 << CHUNK, np.uint8)
        held[chunk["place"].to_numpy() & ((1 << CHUNK) - 1)] = 1
        return pd.DataFrame({"chunk": chunk["chunk"].iloc[:1], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    chunks = places.select("place", F.shiftright("place", CHUNK).alias("chunk")).distinct()
    out = np.zeros(1 << bits - 3, np.uint8)
    for row in chunks.groupBy("chunk").applyInPandas(fill, "chunk bigint, bits binary").toLocalIterator():
        size = 1 << CHUNK - 3
        out[row["chunk"] * size : (row["chunk"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def count_border(texts: DataFrame, known: np.ndarray, counted: np.ndarray | None, longest: int) -> DataFrame:
    """(lang, phrase, n) of every phrase whose shorter parts are ``known``.

    What followed from the bitmap ``counted`` before is left out. Single words count in the first
    pass, where the empty phrase stands for all words of a language.
    """
    bits = len(known).bit_length() + 2
    maps = texts.sparkSession.sparkContext.broadcast((known, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted = maps.value
        for phrases in read_phrases(batches):

            def rows(at: np.ndarray, texts: pa.Array, n: np.ndarray) -> pa.RecordBatch:
                # One column for language and phrase makes the rows that are exchanged smaller.
                langs = phrases.langs.take(pa.array(phrases.rows[at]))
                return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(langs, texts, "\t"), pa.array(n)], ["phrase", "n"])

            if counted is None:
                first = np.flatnonzero(np.append(True, np.diff(phrases.rows) > 0))
                yield rows(first, pa.array([""] * len(first)), np.diff(np.append(first, len(phrases.rows))))
            chosen = np.full(len(phrases.rows), counted is None)
            for size in range(1, longest + 1):
                keys, whole = phrases.keys(size), phrases.whole(size)
                at = np.flatnonzero(chosen & whole)
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                if len(first):
                    yield rows(at[first], phrases.texts(at[first], size), n)
                places = places_of(keys, bits)
                held = whole & listed(known, places)
                chosen = held[:-1] & held[1:]
                if counted is not None:
                    held = whole & listed(counted, places)
                    chosen &= ~(held[:-1] & held[1:])

    found = texts.mapInArrow(count, "phrase string, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))
    return found.select(F.regexp_extract("phrase", r"(?s)^(.*)\t", 1).alias("lang"), F.substring_index("phrase", "\t", -1).alias("phrase"), "n")


def missed_places(phrases: DataFrame, known: np.ndarray, longest: int) -> DataFrame:
    """The bits of those phrases that can be extended and aren't ``known``."""
    bits = len(known).bit_length() + 2
    maps = phrases.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in read_phrases(batches):
            counts = found.words.counts
            first = np.cumsum(counts) - counts
            for size in range(1, longest):
                places = places_of(found.keys(size)[first[counts == size]], bits)
                yield pa.RecordBatch.from_arrays([pa.array(places[~listed(maps.value, places)])], ["place"])

    return phrases.select("lang", "phrase").mapInArrow(find, "place bigint")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, sample: int = SAMPLE) -> DataFrame:
    """(lang, phrase, n) of all phrases up to ``longest`` words that occur ``least`` times or more.

    The empty phrase has the number of all words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # Half of what a phrase at the limit is expected to have in the sample.
    enough = max(2, round(least / sample / 2))
    proposed = sampled_phrases(texts.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0), longest).where(F.col("n") >= enough)
    proposed = stored(proposed.select("key"), "proposed-phrases")
    # Some 16 bits for each phrase.
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * proposed.count()).bit_length()))
    known, counted = bitmap_of(proposed.select(F.shiftrightunsigned("key", 64 - bits).alias("place")), bits), None
    folder, passes = new_folder(spark, "frequent-phrases"), 0
    while True:
        path = f"{folder}/pass={passes}"
        count_border(texts, known, counted, longest).where(F.col("n") >= least).write.parquet(path)
        missed = stored(missed_places(spark.read.parquet(path), known, longest), "missed-phrases")
        if missed.isEmpty():
            return spark.read.parquet(folder).select("lang", "phrase", "n")
        known, counted, passes = known | bitmap_of(missed, bits), known, passes + 1


def _parts(phrase: Column, longest: int) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    words = F.split(phrase, " ")
    spans = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    parts = F.array(*(F.when(F.size(words) >= max(start + size - 1, size + 1), F.array_join(F.slice(words, start, size), " ")) for start, size in spans))
    return F.array_distinct(F.array_compact(parts))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = 2000, sample: int = SAMPLE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score.

    A phrase that occurs ``a`` times is cut in two, where its parts (``l`` and ``r`` times) make
    the score 2,000,000 * a / (l + r) lowest. A phrase is left out if a longer one around it has
    80 % of its occurrences or more. ``n`` is the number of all words of the language.
    """
    counts = frequent_phrases(docs, least, longest, sample)
    size = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    around = phrases.where(size > 2).select("lang", F.explode(_parts(F.col("phrase"), longest)).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(F.expr("longer is null or 5 * cast(longer as decimal(20, 0)) < 4 * cast(a as decimal(20, 0))"))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"), size.alias("size"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)").alias("score")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("lang", "phrase", "a", F.struct(score, "cut", "l", "r").alias("at"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min("at").alias("at")).select("lang", "phrase", "a", "at.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
