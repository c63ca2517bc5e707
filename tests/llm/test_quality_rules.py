"""Quality measures compared with plain Python, and thresholds that follow their groups; all texts
are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(11)
    marks = [" ", "\n", "\t", "  ", "\n\n", "\r\n", "\x0b", "\xa0", "\x1c"]
    texts = ["".join(rng.choice(["a", "b", "c#", "é|", "😀", "<x>"]) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "\n \n", " ".join(f"w{i % 2500}" for i in range(6000)), "x " * 5000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    rows = quality.quality_report(docs, ["doc_id", "lang", "source"]).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: measures(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in rows if r.base_failed)
    assert quality.quality_report(docs.limit(0), ["doc_id", "lang", "source"]).count() == 0


def prose(i, symbols=0):
    words = [f"word{i * 40 + k}" for k in range(40)]
    return " ".join(words + ["|"] * symbols) if symbols < 5 else " | ".join(words[:symbols]) + " " + " ".join(words[symbols:])


def verdicts(spark, rows):
    docs = spark.createDataFrame([(i, text, "en", source) for i, (text, source) in enumerate(rows)], SCHEMA)
    return [r.kept for r in quality.quality_report(docs, ["doc_id", "lang", "source"]).orderBy("doc_id").collect()]


def test_a_source_is_judged_by_its_own_habits(spark):
    # All texts of one source are tables with some 30 bars; elsewhere such a text is junk.
    rows = [(prose(i), "news") for i in range(1000)] + [(prose(2000 + i, 25 + i % 10), "tables") for i in range(600)] + [(prose(5000, 30), "news")]
    kept = verdicts(spark, rows)
    assert all(kept[:-1]) and not kept[-1]


@pytest.mark.parametrize("size", [1, 60, 199, 200, 201])
def test_one_more_document_changes_no_verdict_of_a_group(spark, size):
    rows = [(prose(i), "large") for i in range(1000)] + [(prose(2000 + i), "small") for i in range(size)] + [(prose(5000, 30), "small")]
    assert [i for i, kept in enumerate(verdicts(spark, rows)) if not kept] == [len(rows) - 1]
