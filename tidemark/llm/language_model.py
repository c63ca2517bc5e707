"""Scores texts with a Katz back-off model of word sequences.

N-grams of all training texts are counted. Low counts are discounted by Good-Turing estimates, and
the probability taken from them goes to words that were never seen after a context, in proportion
to their probability after the shorter context. The back-off weight of a context is computed from
exactly those sums, so the probabilities after each context add up to one.

The model is a table partitioned by order: context, word, count and log10 probability; a second
one holds the back-off weights. Scoring joins the n-grams of the texts with the highest order;
those it lacks pay the weight of their context and go on to the next lower order. Scores of a whole
corpus need no such tables; ``corpus_scores`` computes them with less disk.

Defined results: a null or empty text consists of its end only; all words that training texts lack
are one unknown word, which gets what the discounts of single words leave; repeated rows count as
often as they occur; without training texts every word is unknown and has the probability one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus_scores import DISCOUNTED, ORDER, contexts_before, discount_factors, score_corpus, with_ends
from tidemark.llm.store import new_folder, stored
from tidemark.llm.words import read_words


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """(doc_id, trains, context_1.., word, n): the distinct n-grams of each text.

    ``context_k`` is a fingerprint of the k words before ``word``.
    """
    contexts = [f"context_{k}" for k in range(1, order)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(2), lower=True):
                tokens, counts = with_ends(words)
                rows = np.repeat(np.arange(len(counts)), counts)
                columns = contexts_before(tokens, counts, order)[1:]
                order_by = np.lexsort((tokens, *columns, rows))
                columns = [c[order_by] for c in (rows, *columns, tokens)]
                fresh = np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(rows)]
                first = np.flatnonzero(fresh)
                n = np.diff(np.append(first, len(rows)))
                texts = batch.select(["doc_id", "trains"]).slice(words.first, len(counts)).take(pa.array(columns[0][first]))
                arrays = [pa.array(c[first].view(np.int64)) for c in columns[1:]]
                yield pa.RecordBatch.from_arrays([texts.column(0), texts.column(1), *arrays, pa.array(n, pa.int64())], ["doc_id", "trains", *contexts, "word", "n"])

    fields = ", ".join(f"{c} bigint" for c in [*contexts, "word", "n"])
    return texts.select("doc_id", "trains", "text").mapInArrow(count, f"doc_id bigint, trains boolean, {fields}")


def discounts(counts: DataFrame) -> Column:
    """The discount factor of each count."""
    seen = {r["count"]: r["n"] for r in counts.where(F.col("count") <= DISCOUNTED + 1).groupBy("count").agg(F.count("*").alias("n")).collect()}
    factor = F.lit(1.0)
    for r, value in discount_factors(seen).items():
        factor = F.when(F.col("count") == r, value).otherwise(factor)
    return factor


def train(ngrams: DataFrame, order: int = ORDER) -> tuple[DataFrame, DataFrame, float]:
    """(probabilities, back-off weights, log10 probability of the unknown word)."""
    spark = ngrams.sparkSession
    folder = new_folder(spark, "language-model")
    unknown, lower = 0.0, None
    for k in range(1, order + 1):
        context = F.lit(0).cast("long") if k == 1 else F.col(f"context_{k - 1}")
        shorter = F.lit(0).cast("long") if k <= 2 else F.col(f"context_{k - 2}")
        counts = stored(ngrams.where("trains").groupBy(context.alias("context"), "word").agg(F.first(shorter).alias("shorter"), F.sum("n").alias("count")), "ngram-counts")
        kept = F.col("count") * discounts(counts)
        # A context without discounted words reserves one count for others.
        totals = counts.groupBy("context").agg((F.sum("count") + F.when(F.min("count") > DISCOUNTED, 1).otherwise(0)).alias("total"))
        table = counts.withColumn("kept", kept).join(totals, "context").withColumn("p", F.col("kept") / F.col("total"))
        table.select("context", "word", "count", F.log10("p").alias("log_p")).write.parquet(f"{folder}/probabilities/order={k}")
        if k == 1:
            left = table.agg(1 - F.sum("p")).first()[0]
            unknown = float(np.log10(left)) if left is not None else 0.0
        else:
            below = lower.select(F.col("context").alias("shorter"), "word", F.pow(F.lit(10.0), "log_p").alias("q"))
            sums = table.join(below, ["shorter", "word"]).groupBy("context").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
            sums.select("context", F.log10((1 - F.col("p")) / (1 - F.col("q"))).alias("log_weight")).write.parquet(f"{folder}/weights/order={k}")
        lower = spark.read.parquet(f"{folder}/probabilities/order={k}")
    weights = spark.read.parquet(f"{folder}/weights") if order > 1 else None
    return spark.read.parquet(f"{folder}/probabilities"), weights, unknown


def score(ngrams: DataFrame, probabilities: DataFrame, weights: DataFrame | None, unknown: float, order: int = ORDER) -> DataFrame:
    """Add ``count`` (of the word in training, null if unknown) and ``log_p`` to each n-gram."""
    words = probabilities.where("order = 1").select("word", "count", F.col("log_p").alias("_log_1"))
    scored = ngrams.join(words, "word", "left").withColumn("_log_1", F.coalesce("_log_1", F.lit(unknown)))
    log_p = F.col("_log_1")
    for k in range(2, order + 1):
        context = F.col("context").alias(f"context_{k - 1}")
        seen = probabilities.where(F.col("order") == k).select(context, "word", F.col("log_p").alias(f"_log_{k}"))
        weight = weights.where(F.col("order") == k).select(context, F.col("log_weight").alias(f"_weight_{k}"))
        scored = scored.join(seen, [f"context_{k - 1}", "word"], "left").join(weight, f"context_{k - 1}", "left")
        log_p = F.coalesce(F.col(f"_log_{k}"), F.coalesce(F.col(f"_weight_{k}"), F.lit(0.0)) + log_p)
    return scored.withColumn("log_p", log_p)


def score_documents(docs: DataFrame, trains: Column, order: int = ORDER) -> DataFrame:
    """Score every document with a model of those that ``trains`` marks.

    ``base_score`` is the score of single words with 0.1 added to each count, for comparison.
    """
    return score_corpus(docs.select("doc_id", trains.alias("trains"), "text"), order)
