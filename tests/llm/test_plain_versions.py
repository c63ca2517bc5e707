"""Text operators compared with short versions in plain Python, and what the queries over whole
tables return. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, language_model, queries
from tidemark.llm.bpe import read_vocabulary

WORD = r"[^\x20\x09-\x0D]+"
ORDER, DISCOUNTED = 3, 5


def plain_katz(texts, trains):
    """(tokens, known tokens, training tokens, base score, score) of each text."""
    tokens = [["<s>"] * (ORDER - 1) + re.findall(WORD, (t or "").lower()) + ["</s>"] for t in texts]
    grams = lambda t, k: [tuple(t[i - k + 1 : i + 1]) for i in range(ORDER - 1, len(t))]
    p, weight, unknown = {}, {}, 0.0
    for k in range(1, ORDER + 1):
        counts = Counter(g for t, learn in zip(tokens, trains) if learn for g in grams(t, k))
        seen = Counter(counts.values())
        common = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / seen[1] if seen[1] else 1.0

        def kept(r):
            if r > DISCOUNTED:
                return r
            good_turing = (r + 1) * seen[r + 1] / seen[r] / r
            factor = (good_turing - common) / (1 - common) if common < 1 else 0.0
            return r * (factor if 0 < factor < 1 else 1 - 0.5 / r)

        after = defaultdict(list)
        for gram in counts:
            after[gram[:-1]].append(gram)
        for context, found in after.items():
            total = sum(counts[g] for g in found) + all(counts[g] > DISCOUNTED for g in found)
            p |= {g: kept(counts[g]) / total for g in found}
            left = 1 - sum(p[g] for g in found)
            if k == 1:
                unknown, single = left, counts
            else:
                weight[context] = left / (1 - sum(p[g[1:]] for g in found))

    def probability(gram):
        if gram in p:
            return p[gram]
        return unknown if len(gram) == 1 else weight.get(gram[:-1], 1.0) * probability(gram[1:])

    size, total = len(single), sum(single.values())
    for t in tokens:
        words = grams(t, 1)
        base = sum(log10((single[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words)
        yield len(words), sum(single[w] > 0 for w in words), total, base, sum(log10(probability(g)) for g in grams(t, ORDER))


def test_model_scores_equal_a_plain_model(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randrange(40))) for _ in range(150)]
    texts += [None, "", " \n", "W1 w2 W3", "never seen w1 w2", texts[0], "w1 " * 4000]
    trains = [i % 4 != 0 for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("x")).withColumn("word", F.lit(1))
    rows = language_model.score_documents(docs, F.col("doc_id") % 4 != 0, order=ORDER).orderBy("doc_id").collect()
    want = list(plain_katz(texts, trains))
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [w[:3] for w in want]
    assert [r.base_score for r in rows] == pytest.approx([w[3] for w in want], rel=1e-9)
    assert [r.score for r in rows] == pytest.approx([w[4] for w in want], rel=1e-9)


def test_best_branches_equal_a_walk_through_each_tree(spark):
    rng = random.Random(6)
    rows = [(tree, node, rng.randrange(max(0, node - 4), node) or None, rng.choice(["user", "assistant", None]), f"{tree} <|im_end|> {node}", rng.choice([None, 0.0, 0.5, 1.0])) for tree in range(30) for node in range(1, 15)]
    want = {}
    for tree in range(30):
        messages = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in set(messages) - {r[2] for r in messages.values()}:
            path = [leaf]
            while messages[path[-1]][2]:
                path.append(messages[path[-1]][2])
            paths.append((-sum(messages[n][5] or 0 for n in path), leaf, [(messages[n][3] or "", messages[n][4]) for n in reversed(path)]))
        want |= {(tree, rank): (leaf, turns) for rank, (_, leaf, turns) in enumerate(sorted(paths)[:2], 1)}
    table = spark.createDataFrame(rows + rows[:40], "tree long, node int, parent int, role string, text string, score double")
    out = chat.format_branches(table, branches=2).withColumn("turns", chat.read_turns(F.col("formatted")))
    assert {(r.tree, r["rank"]): (r.leaf, [tuple(t) for t in r.turns]) for r in out.collect()} == want


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A function that writes tables to a folder of their own."""

    def write(**found):
        folder = str(tmp_path_factory.mktemp("tables"))
        for name, (rows, schema) in found.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def passage(start, count):
    return " ".join(f"w{i * i % 9973}x{i}" for i in range(start, start + count))


TEXTS = [None, "", "One two", "one TWO", passage(0, 4000), f"new {passage(100, 80)} end", passage(7000, 300), passage(7000, 300) + " more", passage(7000, 290) + " " + passage(9000, 30)]


def test_digests_of_whole_tables(spark, tables):
    from tokenizers import Tokenizer

    folder = tables(documents=([(3 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    library = Tokenizer.from_str(read_vocabulary(spark))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    raw = [np.array(x, "<u4").tobytes() for x in ids]
    hexed = lambda data: sha256(data).hexdigest()
    got = [tuple(r) for r in queries.encoded_documents(spark, folder).orderBy("doc_id").collect()]
    assert got == [(3 * i, len(x), hexed(raw[i]), hexed((TEXTS[i] or "").encode())) for i, x in enumerate(ids)]

    got = [tuple(r) for r in queries.stored_tokens(spark, folder).orderBy("doc_id").collect()]
    starts = np.cumsum([0, *(len(x) + 1 for x in ids)]).tolist()
    assert got == [(3 * i, starts[i], len(x) + 1, zlib.crc32(raw[i] + bytes(4))) for i, x in enumerate(ids)]

    seen, want = set(), []
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        covered = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        want.append((3 * i, len(words), len(covered), hexed(" ".join(w for k, w in enumerate(words) if k not in covered).encode())))
    assert [tuple(r) for r in queries.unrepeated_documents(spark, folder).orderBy("doc_id").collect()] == want


def test_similar_documents_share_nine_tenths_of_their_word_triples(spark, tables):
    rng = random.Random(7)
    base = passage(0, 120).split()
    texts = TEXTS + [" ".join("changed" if rng.random() < share else w for w in base) for share in (0.0, 0.01, 0.02, 0.03) for _ in range(12)]
    sets, group = [], list(range(len(texts)))
    for i, text in enumerate(texts):
        words = re.findall(WORD, (text or "").lower())
        sets.append({tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set())
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    folder = tables(documents=(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, folder).collect()}
    assert len(set(group)) > 10
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_labels_of_held_out_documents_change_no_score(spark, tables):
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    texts = [f"{'you idiots' if i % 3 == 0 else 'we like trees'} number{i % 7}" for i in range(600)] + [None, ""]
    documents = list(enumerate(texts)), "doc_id long, text string"
    scores = []
    for flipped in (False, True):
        labels = [(i, int((i % 3 == 0) != (flipped and held_out(i)))) for i in range(600)]
        folder = tables(documents=documents, labels=(labels, "doc_id long, toxic int"))
        scores.append(sorted(tuple(r) for r in queries.toxicity_scores(spark, folder).collect()))
    # Sums may round differently, as Spark returns the sample's rows in any order.
    assert [r[2] for r in scores[0]] == pytest.approx([r[2] for r in scores[1]], rel=1e-9)
    assert [r[1] for r in scores[0]] == [held_out(i) for i in range(602)]
    assert all(r[3] == (r[0] % 3 == 0) for r in scores[0][:600])
