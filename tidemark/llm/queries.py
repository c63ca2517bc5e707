"""One function of (spark, data_dir) per text operator, over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import bpe_encode
from tidemark.llm.collocations import collocations
from tidemark.llm.language_model import score_documents
from tidemark.llm.mixing import mix_sources
from tidemark.llm.neighbours import nearest_vectors
from tidemark.llm.packing import pack_documents, packed_pieces
from tidemark.llm.periodic_runs import periodic_runs
from tidemark.llm.quality import quality_report
from tidemark.llm.repeated_passages import without_repeated_passages
from tidemark.llm.similar_texts import similar_groups
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.llm.token_files import read_token_files, with_global_start, write_token_files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded with the BPE vocabulary and decoded again, as digests of both."""
    decoded = bpe_encode(read_table(spark, data_dir, "documents"), decode=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files, and what the files hold for each of them."""
    index = write_token_files(read_table(spark, data_dir, "documents"))
    return read_token_files(with_global_start(index)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the adaptive quality rules for each document."""
    report = quality_report(read_table(spark, data_dir, "documents"), ["doc_id", "lang", "source"])
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "symbol_share", "word_length", "duplicate_line_share")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents each pass of the temperature mixture reads, and in which order."""
    return mix_sources(read_table(spark, data_dir, "documents"), ["doc_id", "source"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    return similar_groups(read_table(spark, data_dir, "documents"), length=3, percent=90)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    out = without_repeated_passages(docs).select("doc_id", "n_removed", words.alias("words"))
    digest = F.sha2(F.encode(F.array_join("words", " "), "utf-8"), 256)
    return out.select("doc_id", (F.size("words") + F.col("n_removed")).alias("n_words"), "n_removed", digest.alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packed_pieces(pack_documents(read_table(spark, data_dir, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document: their number, the one with most repetitions, and digests of all
    of them and of the text without repetitions."""
    found = periodic_runs(docs)

    def more(a: Column, b: Column) -> Column:
        """The run with the greater exponent (length / period); of equal ones the first."""
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    top = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), more)
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    words = F.array_remove(F.split("collapsed", r"[\x20\x09-\x0D]+"), "")
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"),
        digest(F.array_join(words, " ")).alias("collapsed_sha256"),
    )


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
