"""Scores texts for toxicity with a word model that treats groups of people alike.

The model is a logistic regression on which words a text holds. Words and
their first letters (which inflected forms share) count if their rates in toxic and other
labelled texts differ far beyond chance. Neutral mentions of a group (a religion,
an origin, a gender) often stand in toxic texts, and a plain model would learn to punish them. So
each labelled text that names a group is also read with the name swapped for another one, and the
fit pays for every difference between the two scores. Names of groups then carry nearly the same
small weight, and what remains must be explained by other words.

The classifier is fitted on at most ``SAMPLE_ROWS`` labelled texts, drawn by a hash of their id.

Defined results: a null or empty text gets the score of a text without telling words; rows
without a label aren't learned from; without both kinds of labels every score is the mean label;
repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import read_words, stems

SAMPLE_ROWS = 8_000
LEAST_TEXTS = 4  # texts that must hold a word before it counts
LEAST_DEVIATION = 5.0  # standard errors between its rates in both kinds of texts
RIDGE = 0.3
STEMS = (4, 5)  # bytes at the start of a word that are features of their own
SWAP_PENALTY = 10.0

# Names of groups that stand for each other when a text is read again.
GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrant", "native", "refugee"),
    ("immigrants", "natives", "refugees"),
    ("musulmán", "cristiano", "judío"),
    ("mujeres", "hombres"),
    ("musulman", "chrétien", "juif"),
    ("femmes", "hommes"),
    ("moslem", "christ", "jude"),
    ("frauen", "männer"),
)


@dataclass
class ToxicityModel:
    bias: float
    words: np.ndarray  # fingerprints, ascending
    weights: np.ndarray

    def score(self, rows: int, at: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Scores of ``rows`` texts; ``at`` is the text of each of the ``words``."""
        total = np.full(rows, self.bias)
        if len(self.words) and len(words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[place] == words
            once = np.unique(at[known] * len(self.words) + place[known])
            total += np.bincount(once // len(self.words), self.weights[once % len(self.words)], minlength=rows)
        return 1 / (1 + np.exp(-total))


def features(texts: pa.Array):
    """(first row, end row, row of each feature, feature) for slices of texts."""
    for words in read_words(texts, lower=True, punctuation=False):
        keys = np.vstack([words.keys, stems(words, STEMS)])
        keys += np.arange(len(keys), dtype=np.uint64)[:, None]  # a stem isn't the word of the same letters
        yield words.first, words.end, np.tile(words.rows(), len(keys)), keys.ravel()


def distinct_features(texts: pa.Array):
    """Like ``features``, each feature of a text once, in the order of texts."""
    for first, end, at, keys in features(texts):
        order = np.lexsort((keys, at))
        at, keys = at[order], keys[order]
        fresh = np.append(True, (at[1:] != at[:-1]) | (keys[1:] != keys[:-1]))[: len(at)]
        yield first, end, at[fresh], keys[fresh]


def fit(at: np.ndarray, words: np.ndarray, toxic: np.ndarray, groups: tuple[tuple[str, ...], ...] = GROUPS) -> ToxicityModel:
    """Fit the model on texts given by their distinct words and labels (0 or 1)."""
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(rate / (1 - rate)))
    if not len(words) or toxic.min() == toxic.max():
        return ToxicityModel(bias, np.empty(0, np.uint64), np.empty(0))
    # Features of the groups' names: the words themselves, and their stems, which don't count.
    names = [next(features(pa.array([" ".join(g)])))[3].reshape(1 + len(STEMS), -1) for g in groups]
    name_stems = np.concatenate([n[1:].ravel() for n in names])
    names = [n[0] for n in names]
    vocabulary, codes = np.unique(words, return_inverse=True)
    held = np.bincount(codes)
    in_toxic = np.bincount(codes, toxic[at])
    p, q = in_toxic / toxic.sum(), (held - in_toxic) / (len(toxic) - toxic.sum())
    mean = held / len(toxic)
    error = np.sqrt(mean * (1 - mean) * (1 / toxic.sum() + 1 / (len(toxic) - toxic.sum()))) + 1e-12
    named = np.isin(vocabulary, np.concatenate(names))
    chosen = (held >= LEAST_TEXTS) & ((np.abs(p - q) > LEAST_DEVIATION * error) | named) & ~np.isin(vocabulary, name_stems)
    column = np.where(chosen, np.cumsum(chosen) - 1, -1)
    telling, width = vocabulary[chosen], int(chosen.sum())
    used = column[codes] >= 0
    x = np.zeros((len(toxic), width + 1))
    x[:, -1] = 1
    x[at[used], column[codes[used]]] = 1

    # A text that names group a, read again with b in its place, changes its logit by w_b - w_a.
    penalty = np.diag(np.append(np.full(width, RIDGE), 0.0))
    for group in names:
        here = [int(np.searchsorted(telling, n)) for n in group if n in telling]
        for a in here:
            mentions = x[:, a].sum()
            # Names that the labelled texts lack have the weight 0.
            penalty[a, a] += SWAP_PENALTY * mentions * (len(group) - len(here)) / (len(group) - 1)
            for b in here:
                if a != b:
                    swap = SWAP_PENALTY * mentions / (len(group) - 1)
                    penalty[[a, b], [a, b]] += swap
                    penalty[[a, b], [b, a]] -= swap

    weights = np.append(np.zeros(width), bias)
    for _ in range(30):  # Newton steps on a convex loss
        score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (score - toxic) + penalty @ weights
        curve = (x * (score * (1 - score))[:, None]).T @ x + penalty
        step = np.linalg.lstsq(curve + 1e-9 * np.eye(width + 1), slope, rcond=None)[0]
        weights -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(float(weights[-1]), telling, weights[:-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on texts of ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, toxic)."""
    drawn = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample_rows)

    def read(batches):
        for batch in batches:
            for first, end, at, words in distinct_features(batch.column(0)):
                edges = np.searchsorted(at, np.arange(end - first + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first), lists], ["toxic", "words"])

    # The drawn labels have at most sample_rows rows of two numbers.
    rows = docs.join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    table = rows.mapInArrow(read, "toxic int, words array<bigint>").toArrow()
    if not table.num_rows:
        return ToxicityModel(0.0, np.empty(0, np.uint64), np.empty(0))
    lists = table["words"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    words = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return fit(np.repeat(np.arange(len(sizes)), sizes), words, table["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep_columns: list[str]) -> DataFrame:
    """``keep_columns`` of every document and its ``score`` from 0 to 1."""

    def score(batches):
        for batch in batches:
            parts = [model.score(end - first, at, words) for first, end, at, words in features(batch.column(batch.num_columns - 1))]
            scores = pa.array(np.concatenate([np.empty(0), *parts]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*keep_columns, "score"])

    rows = docs.select(*keep_columns, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(score, f"{fields}, score double")
