"""Mixes sources by temperature and lays the mixture out as permuted passes over each source.

A source's share of all words is raised to an exponent between 0 (all sources alike) and 1 (as
they are) and normalised. The exponent is found by bisection, so that the weights reach a target
entropy, or so that no source is repeated more often than a limit. Each small Spark job tests
several exponents between the bounds, over one row per source.

The weights and the budget give each source a number of words. A source is read in passes; every
pass has its own random order of blocks, and the last one ends where the source's budget does.
The standard budget is the smallest one that reads every source at least once, so no document is
lost and small sources are repeated.

Defined results: in scripts without spaces each character counts as a word; null texts and those
without words count as one; a null source is a source; documents with equal ids move together;
an empty table gives an empty mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

# Thai and Lao, Burmese, Khmer, Japanese, Chinese
SPACELESS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
WORD = rf"[{SPACELESS}]|[^\x20\x09-\x0D{SPACELESS}]+"
BLOCK_WORDS = 1_000_000
REPEAT_LIMIT = 1.5
STEPS = 16  # exponents tested per job
ROUNDS = 5  # the exponent is exact to 16^-5


def word_count(text: str = "text") -> Column:
    """Words of a text, at least one, so that every document and source has a size."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)))


def find_exponent(sizes: DataFrame, target_entropy: float | None = None, repeat_limit: float = REPEAT_LIMIT) -> float:
    """The exponent for a table of (source, words).

    With ``target_entropy`` (in bits) the weights reach that entropy, as far as any exponent can;
    otherwise it is the smallest exponent that repeats no source more than ``repeat_limit`` times
    while the largest is read once.
    """
    low, high = 0.0, 1.0  # both measures fall as the exponent rises
    for _ in range(ROUNDS):
        grid = F.explode(F.array(*(F.lit(low + (high - low) * k / STEPS) for k in range(STEPS + 1)))).alias("exponent")
        power = F.pow("words", "exponent")
        # Entropy of w = p / sum(p) is log(sum p) - sum(p log p) / sum(p).
        entropy = F.log2(F.sum(power)) - F.sum(power * F.log2(power)) / F.sum(power)
        repeats = F.max(power / F.col("words")) / F.min(power / F.col("words"))
        rows = sizes.select("words", grid).groupBy("exponent").agg(entropy.alias("entropy"), repeats.alias("repeats")).collect()
        if not rows:
            return 1.0
        wanted = lambda r: r.entropy >= target_entropy if target_entropy is not None else r.repeats > repeat_limit
        above = [r.exponent for r in rows if wanted(r)]
        below = [r.exponent for r in rows if not wanted(r)]
        if not above or not below:
            return low if not above else high
        low, high = max(above), min(below)
    return high


def _order(source_pass: Column, id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), source_pass.cast("long"), F.col(id_column))


def _block(order: Column, blocks: Column) -> Column:
    return F.pmod(F.shiftrightunsigned(order, 20), blocks)


def mixing_plan(sizes: DataFrame, target_entropy: float | None = None, repeat_limit: float = REPEAT_LIMIT, budget: int | None = None) -> DataFrame:
    """One row per source: weight, budget in words, whole passes and words of the last pass."""
    exponent = find_exponent(sizes, target_entropy, repeat_limit)
    power = F.pow("words", F.lit(exponent))
    totals = sizes.agg(F.sum(power).alias("norm"), F.max(F.col("words") / power).alias("per_weight"))
    words = F.lit(budget) if budget is not None else F.col("norm") * F.col("per_weight")
    return (
        sizes.join(F.broadcast(totals))
        .withColumn("weight", power / F.col("norm"))
        .withColumn("budget", F.round(F.col("weight") * words).cast("long"))
        .withColumn("passes", F.floor(F.col("budget") / F.col("words")))
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("words"))
        .withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS))
        .drop("norm", "per_weight")
    )


def mix_sources(docs: DataFrame, keep_columns: list[str], id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 0, **target) -> DataFrame:
    """The mixture: ``keep_columns`` of each chosen document for every pass that reads it.

    Adds ``pass`` (from 1), ``block`` and ``place``; ordered by these three, a source is read in
    permuted blocks. ``target`` holds the options of ``mixing_plan``.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("_source")
    items = stored(docs.select(source, F.col(id_column), word_count(text_column).alias("words")), "mixing-sizes")
    plan = stored(mixing_plan(items.groupBy("_source").agg(F.sum("words").alias("words")), **target), "mixing-plan")

    # Where the last pass of each source ends: a block, and a place within it.
    last = items.join(plan.drop("words"), "_source").where("rest > 0").withColumn("place", _order(F.col("passes") + 1, id_column, seed))
    last = last.withColumn("block", _block(F.col("place"), F.col("blocks")))
    blocks = last.groupBy("_source", "block", "rest").agg(F.sum("words").alias("size"))
    blocks = blocks.withColumn("before", F.sum("size").over(Window.partitionBy("_source").orderBy("block")) - F.col("size"))
    ends = blocks.where("before < rest and before + size >= rest").select("_source", F.col("block").alias("end_block"), "before")
    inside = last.join(ends, "_source").where("block = end_block")
    running = F.sum("words").over(Window.partitionBy("_source", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The document that crosses the budget still belongs to the pass.
    cut = inside.withColumn("running", running).where("before + running - words < rest").groupBy("_source", "end_block").agg(F.max("place").alias("end_place"))
    plan = stored(plan.select("_source", "weight", "passes", "blocks").join(cut, "_source", "left"), "mixing-cuts")

    rows = docs.select(source, *keep_columns).join(plan, "_source")
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int") + 1)))
    rows = rows.withColumn("place", _order(F.col("pass"), id_column, seed)).withColumn("block", _block(F.col("place"), F.col("blocks")))
    within = (F.col("block") < F.col("end_block")) | ((F.col("block") == F.col("end_block")) & (F.col("place") <= F.col("end_place")))
    return rows.where((F.col("pass") <= F.col("passes")) | within).select(*keep_columns, "weight", "pass", "block", "place")
