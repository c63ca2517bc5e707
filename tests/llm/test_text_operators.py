"""Each operator on small rows made up for the test, with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, language_model, mixing, neighbours, quality, repeated_passages, similar_texts, token_files, toxicity
from tidemark.llm.bpe import bpe_decode, bpe_encode, read_vocabulary
from tidemark.llm.store import ShortTables
from tidemark.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start: int, count: int) -> str:
    return " ".join(f"w{i * i % 9973}x{i}" for i in range(start, start + count))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "One", "two words", "<|endoftext|> a", "it's we'll '' 're", "é 漢字  x", "aaaa aaaaa", words(0, 3000), words(0, 3000)]


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(read_vocabulary(spark))
    rows = bpe_encode(table(spark, ODD), decode=True).collect()
    assert rows == bpe_decode(bpe_encode(table(spark, ODD))).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert bpe_encode(table(spark, ODD).limit(0)).count() == 0


def test_token_files_hold_all_documents_in_order(spark):
    index = token_files.with_global_start(token_files.write_token_files(table(spark, ODD)))
    rows = {r.doc_id: r for r in token_files.read_token_files(index).collect()}
    encoded = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in bpe_encode(table(spark, ODD)).collect()}
    start = 0
    for i in range(len(ODD)):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == [*encoded[i], 0]
        assert rows[i].start == start
        start += rows[i].n_tokens
    ids, mask = token_files.SequenceFile(rows[0].file).sequences(0)
    assert ids.shape == mask.shape and ids.shape[1] == token_files.SEQUENCE


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    base = words(0, 200).split()
    texts = ODD + [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 200, 25)] + [" ".join(base), " ".join(base[:150])]
    sets = []
    for text in texts:
        w = split((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and a:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_texts.similar_groups(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i], links[i]) for i in range(len(texts))}


def test_passages_are_removed_from_all_but_the_first_document(spark):
    shared = words(5000, 60)
    texts = [*ODD, f"before {shared} after", f"{words(900, 30)}\n{shared}", words(5000, 49), "run " * 200, "run " * 120]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = split(text)
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        covered = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        want[i] = [x for k, x in enumerate(w) if k not in covered]
        seen.update(windows)
    docs = table(spark, texts).withColumn("extra", F.lit(7)).withColumn("windows", F.lit(8)).withColumn("n_removed", F.lit(9))
    rows = repeated_passages.without_repeated_passages(docs).collect()
    assert {r.doc_id: split(r.text) for r in rows} == want
    assert all((r.extra, r.windows) == (7, 8) for r in rows)
    assert {r.doc_id: r.text for r in rows}[0] is None


def test_quality_measures_and_verdicts(spark):
    texts = ["a b c d e f a b c d e g h i j", "x\nx\n\ny y", *ODD, words(0, 40), "%%% " + words(0, 30).replace(" ", " %%%% ")]
    rows = {r.doc_id: r for r in quality.quality_report(table(spark, texts), ["doc_id", "lang", "source"]).collect()}
    assert len(rows) == len(texts)
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[0].base_failed) == (15, 10, True)
    assert (rows[1].n_dup_lines, rows[1].word_chars) == (1, 4)
    assert rows[2].n_words == 0 and not rows[2].kept
    assert rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept


def test_sources_with_many_poor_documents_lose_them(spark):
    # Made-up junk: separators between all words, or a menu of four lines over and over.
    junk = {"symbols": lambda i: words(i, 40).replace(" ", " | "), "lines": lambda i: "\n".join("aaaabbbbccccddddacac") + "\n" + words(i, 40)}
    rows = [(f"{kind} {percent}", i % 100 < percent, poor(i) if i % 100 < percent else words(i, 40)) for kind, poor in junk.items() for percent in (30, 40) for i in range(300)]
    docs = spark.createDataFrame([(i, text, "en", source, poor) for i, (source, poor, text) in enumerate(rows)], "doc_id long, text string, lang string, source string, poor boolean")
    report = quality.quality_report(docs, ["doc_id", "lang", "source", "poor"])
    assert report.where("base_failed").count() == 0
    assert report.where("kept = poor").count() == 0


def test_mixture_reads_all_sources_and_repeats_small_ones(spark):
    docs = spark.createDataFrame([(i, "a b c", None if i < 10 else "small" if i < 40 else "large") for i in range(400)], "doc_id long, text string, source string")
    times = Counter(r.doc_id for r in mixing.mix_sources(docs, ["doc_id", "source"], repeat_limit=2.0).collect())
    assert set(times) == set(range(400))
    assert all(times[i] == 1 for i in range(40, 400)) and all(times[i] == 2 for i in range(10))
    sizes = spark.createDataFrame([("a", 900), ("b", 100)], "source string, words long")
    exponent = mixing.find_exponent(sizes, target_entropy=0.8)
    p = 900**exponent / (900**exponent + 100**exponent)
    assert -(p * np.log2(p) + (1 - p) * np.log2(1 - p)) == pytest.approx(0.8, abs=1e-4)
    assert mixing.mix_sources(docs.limit(0), ["doc_id", "source"]).count() == 0


def test_mixture_counts_words_however_they_are_parted(spark):
    texts = {"spaces": "a b c d", "lines": "a\nb\nc\nd", "indented": "\t  a      b\n      c d  ", "chinese": "漢字漢字", "mixed": "a 漢字 b"}
    docs = spark.createDataFrame([(10 * i + k, text, source) for k, (source, text) in enumerate(texts.items()) for i in range(20)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, ["doc_id", "source"]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert all(r.weight == pytest.approx(1 / len(texts)) for r in rows)


def test_model_probabilities_add_up_after_each_context(spark):
    docs = table(spark, ["a b a b a c", "a b d", *ODD[:6]]).withColumn("trains", F.lit(True))
    ngrams = language_model.count_ngrams(docs, 2)
    probabilities, weights, unknown = language_model.train(ngrams, 2)
    rows = probabilities.collect()
    single = {r.word: 10**r.log_p for r in rows if r.order == 1}
    assert sum(single.values()) + 10**unknown == pytest.approx(1)
    for w in weights.collect():
        seen = {r.word: 10**r.log_p for r in rows if r.order == 2 and r.context == w.context}
        rest = 1 - sum(single[x] for x in seen)
        assert sum(seen.values()) + 10**w.log_weight * rest == pytest.approx(1)
    scored = language_model.score_documents(docs.drop("trains"), F.col("doc_id") != 1).collect()
    assert len(scored) == docs.count() and all(r.score < 0 for r in scored)


def test_probabilities_after_two_words_add_up(spark):
    docs = table(spark, ["a b a b a c", "a b d", "c a b d a b", *ODD[:6]]).withColumn("trains", F.lit(True))
    ngrams = language_model.count_ngrams(docs, 3)
    model = language_model.train(ngrams, 3)
    every = ngrams.select("word").distinct().union(spark.range(1).select(F.lit(12345).cast("long")))  # and an unknown word
    scored = language_model.score(ngrams.select("context_1", "context_2").distinct().crossJoin(every), *model, 3)
    sums = [r.total for r in scored.groupBy("context_2").agg(F.sum(F.pow(F.lit(10.0), "log_p")).alias("total")).collect()]
    assert len(sums) > 10 and sums == pytest.approx([1] * len(sums))


def test_corpus_scores_follow_the_model_and_keep_only_scores(spark):
    docs = table(spark, ["a b a b a c", "a b d", "c a b d a b", "b a b never", *ODD[:6]]).repartition(3)
    trains = F.col("doc_id") % 3 != 0
    folder = os.path.join(shared_dir(spark), "text")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, trains).collect()}
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == {"text-scores"}
    ngrams = language_model.count_ngrams(docs.withColumn("trains", trains), 3)
    scored = language_model.score(ngrams, *language_model.train(ngrams, 3), 3)
    want = {r.doc_id: r.score for r in scored.groupBy("doc_id").agg(F.sum(F.col("n") * F.col("log_p")).alias("score")).collect()}
    assert len(got) == docs.count() and got == pytest.approx(want)


def test_scoring_a_corpus_stores_each_word_only_a_few_times(spark, monkeypatch):
    rng = random.Random(8)  # made-up words
    docs = table(spark, [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(400)) for _ in range(1000)])
    store, sizes = ShortTables.store, []

    def measured(self, *args):
        found = store(self, *args)
        sizes.append(sum(os.path.getsize(unquote(urlparse(f).path)) for f in found.inputFiles()))
        return found

    monkeypatch.setattr(ShortTables, "store", measured)
    rows = language_model.score_documents(docs, F.col("doc_id") % 10 != 0).collect()
    assert [r.n_tokens for r in rows] == [401] * 1000
    assert sum(sizes) < 15 * 401 * 1000


def test_swapped_names_of_groups_get_nearly_equal_scores():
    # Made-up sentences: insults often name one group, neutral sentences another.
    texts = [("muslims are idiots", 1), ("christians are kind", 0), ("we like trees", 0), ("muslims like trees", 0)] * 300 + [("idiots all", 1)] * 200
    _, _, at, keys = next(toxicity.distinct_features(pa.array([t for t, _ in texts])))
    model = toxicity.fit(at, keys, np.array([y for _, y in texts], float))
    rows = pa.array(["muslims live here", "christians live here", "idiots", None, ""])
    _, _, at, keys = next(toxicity.features(rows))
    muslims, christians, insult, null, empty = model.score(5, at, keys)
    assert abs(muslims - christians) < 0.1 and insult > 0.5 > muslims and null == empty


def test_nearest_vectors_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(300)]
    rows += [(400 + i, rows[5][1]) for i in range(30)] + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0])]
    valid = {i: np.array(v) for i, v in rows if i < 500}
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=10)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in (i for i in valid if i % 50 == 0):
        assert found[q] == sorted((i for i in valid if i != q), key=lambda i: (-round(float(valid[i] @ valid[q]), 9), i))[:10]


def test_nearest_vectors_are_found_although_lists_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_ROWS", 1)
    vectors = np.random.default_rng(2).standard_normal((2000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = {(20 * i, int(j)) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for j in row}
    # Some are missed, so lists were skipped.
    assert 0.9 <= len(got & best) / len(best) < 1


def test_best_branch_of_a_reply_tree_reads_back(spark):
    text = "</s>[INST] \\ <|im_end|>\n [/INST]"
    rows = [(1, 1, None, "user", text, 0.0), (1, 2, 1, "assistant", "poor", 1.0), (1, 3, 1, "assistant", text, 2.0), (1, 4, 3, "user", None, None), (2, 1, 9, None, "", 0.0)]
    messages = spark.createDataFrame([*rows, rows[1]], "tree long, node int, parent int, role string, text string, score double")
    out = chat.format_branches(messages).select("tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.tree: (r.leaf, [tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert got == {1: (4, [("user", text), ("assistant", text), ("user", "")], [text]), 2: (1, [("", "")], [])}


def test_pipeline_keeps_clean_documents_and_further_columns(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).withColumn("n_words", F.lit(3)).withColumn("weight", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        docs = spark.createDataFrame(kept.collect(), docs.schema)
