"""Phrase mining compared with counts of all word sequences; all rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm.collocations import collocations


def all_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    small = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(small)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * n[p[i : i + k]]}
        scored = []
        for p, a in phrases.items():
            score, cut = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored += [(-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]])] if p not in inner else []
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("sample", [2, 10**9])  # with an empty sample, further passes find everything
def test_phrases_equal_counts_of_all_sequences(spark, sample):
    rng = random.Random(7)
    phrases = ["New York", "in the  long run", "ça va", "a b c d e", "A. b", "x\ty", "über allem", "the the the the"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice([" ", ", ", "\n"]).join(rng.choices(phrases, k=rng.randrange(12)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("und", "x y " * 3000), ("a long name", "x y " * 9), ("a long n", "x y " * 9)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(1)).withColumn("phrase", F.lit(1))
    got = sorted(tuple(r) for r in collocations(docs, least=5, top=20, sample=sample).collect())
    assert got == all_phrases(rows, 5, 20)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
