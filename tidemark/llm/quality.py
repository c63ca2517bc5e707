"""Rejects poor documents by thresholds that follow each language and source.

Every document gets a few measures of its text. Mergeable quantile sketches of each measure are
built per (language, source), then merged per language and over everything. A threshold lies well
above the median of the group that a document belongs to, so a source whose texts are
all rich in symbols, or a language with long words, is judged by its own habits. How far above
follows from the lower half of the group alone: poor documents have high values, so they can't
loosen the threshold that is to reject them while they are fewer than the others. The quantiles of
a group are blended with those of its language, and these with those of all documents: the more
documents a group has, the more its own count. Documents then join the thresholds of their group.

A fixed base rule rejects texts that are too short or mostly repeat themselves, in any group.

Defined results: a null or empty text has no words and fails the base rule; null languages and
sources form groups of their own; repeated rows are judged alike; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words of a repeated passage
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A threshold lies this many times the distance from lower quartile to median above the median.
SPREADS = 12.0
# With so many documents, a group's own quantiles count half, and those of the wider group half.
HALF_OWN = 200
RATIOS = ("symbol_share", "word_length", "duplicate_line_share")
# The least distance from lower quartile to median, for groups in which nearly all texts are alike:
# a symbol in 400 characters, half a character a word, a repeated line in 25.
LEAST_SPREAD = {"symbol_share": 0.0025, "word_length": 0.5, "duplicate_line_share": 0.04}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words within windows that occur more than once, each word counted once."""

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        def twice(item: Column, i: Column) -> Column:
            same = lambda j: F.coalesce(F.get(ordered, j)["key"] == item["key"], F.lit(False))
            return same(i - 1) | same(i + 1)

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda item: item["at"]))

    ordered = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    return _let(ordered, lambda o: _let(repeated(o), covered))


def with_quality_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition counts of each whole text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    hashes = F.col("_hashes")
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
    return (
        docs.withColumn("_words", words)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .drop("_words")
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("_windows", windows)
        .withColumn("n_repeat_words", F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0)).otherwise(_repeated_words(F.col("_windows"))).cast("long"))
        .withColumn("_n_lines", F.size(lines))
        .withColumn("symbol_share", F.try_divide("n_symbols", "word_chars"))
        .withColumn("word_length", F.try_divide("word_chars", "n_words"))
        .withColumn("duplicate_line_share", F.try_divide("n_dup_lines", "_n_lines"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .drop("_hashes", "_windows", "_n_lines")
    )


def quality_thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Thresholds of every (language, source), from merged sketches of documents passing the base rule."""
    sound = measured.where(~F.col("base_failed"))
    sketches = sound.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS))
    sketches = stored(sketches, "quality-sketches")

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias(f"{prefix}_n"), *(F.kll_merge_agg_double(r).alias(f"{prefix}_{r}") for r in RATIOS))

    groups = sketches.join(merged(["lang"], "lang").withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(merged([], "all")))

    def quantile(r: str, q: float) -> Column:
        value = F.kll_sketch_get_quantile_double(f"all_{r}", F.lit(q))
        for prefix in ("lang_", ""):
            n = F.col(f"{prefix}n").cast("double")
            own = n * n / (n * n + HALF_OWN**2)
            value = own * F.kll_sketch_get_quantile_double(f"{prefix}{r}", F.lit(q)) + (1 - own) * value
        return value

    def fence(r: str) -> Column:
        middle = quantile(r, 0.5)
        return (middle + SPREADS * F.greatest(middle - quantile(r, 0.25), F.lit(LEAST_SPREAD[r]))).alias(f"max_{r}")

    return groups.select("lang", "source", *(fence(r) for r in RATIOS))


def judge_quality(measured: DataFrame, thresholds: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: whether a document passes the base rule and its group's thresholds."""
    limits = thresholds.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"max_{r}" for r in RATIOS))
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    within = [F.coalesce(F.col(r) <= F.col(f"max_{r}"), F.lit(True)) for r in RATIOS]
    return joined.withColumn("kept", ~F.col("base_failed") & within[0] & within[1] & within[2]).drop("_lang", "_source")


def quality_report(docs: DataFrame, keep_columns: list[str]) -> DataFrame:
    """Measure all documents once, derive the thresholds and judge each document.

    ``keep_columns`` are the columns of ``docs`` that the report carries; ``lang`` and ``source``
    must be among them.
    """
    measured = with_quality_measures(docs).select(*keep_columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *RATIOS, "base_failed")
    measured = stored(measured, "quality-measures")
    return judge_quality(measured, quality_thresholds(measured))
