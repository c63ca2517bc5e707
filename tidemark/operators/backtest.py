"""Replays the weekly fit of the risk model over history, all weeks at once.

Each week has a model of its own, fitted on the rows whose outcome was known by then. The
models advance together: in each Newton step, every task adds up, for each model, the gradient and
curvature of the rows that this model may see, and Spark sums these over all tasks. So a step is one
pass over the panel, however many weeks there are, and only sums return to the driver: some
(number of features)^2 for each week.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import nan_to_null
from tidemark.operators.labels import TRAIN_HORIZON, trainable_rows
from tidemark.operators.quantiles import medians
from tidemark.operators.risk import CATEGORY, L2_STRENGTH, LOGIT_BOUND, MIN_WEEKS, NUMERIC_FEATURES, UNKNOWN_CATEGORY
from tidemark.session import cut_lineage

STEPS = 50
TOLERANCE = 1e-10


@dataclass
class WeeklyModels:
    """One model for each of ``weeks``; all arrays have a row for each."""

    weeks: list  # the week that a model scores
    fill: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept

    def inputs(self, k: int, x: np.ndarray, category: np.ndarray) -> np.ndarray:
        """Prepared features of rows for model ``k``: numeric ones, segments, and a one."""
        filled = np.where(np.isnan(x), self.fill[k], x)
        segments = np.arange(self.weights.shape[1] - x.shape[1] - 1) == category[:, None]
        return np.hstack([(filled - self.mean[k]) / self.scale[k], segments, np.ones((len(x), 1))])


def _arrays(batch: pa.RecordBatch, features: int) -> tuple[np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, features)
    return x, batch.column("category").to_numpy()


def _sums(train: DataFrame, models: WeeklyModels, term: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """For each model, ``size`` numbers that ``term`` gives for the rows it may see, added up."""
    known_by = np.array([np.datetime64(w - timedelta(weeks=TRAIN_HORIZON)) for w in models.weeks])
    features = models.fill.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(known_by), size))
        for batch in batches:
            x, category = _arrays(batch, features)
            week, y = batch.column("week_start").to_numpy(zero_copy_only=False).astype("datetime64[D]"), batch.column("y").to_numpy()
            for k, last in enumerate(known_by):
                seen = week <= last
                if seen.any():
                    total[k] += term(k, x[seen], category[seen], y[seen])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    out = np.zeros(len(known_by) * size)
    for r in train.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r.place] = r.value
    return out.reshape(len(known_by), size)


def _fit(train: DataFrame, models: WeeklyModels, rows: np.ndarray) -> None:
    """Minimise mean log loss + L2_STRENGTH / 2 * |weights|^2 (without the intercept) for all models."""
    count, size = models.weights.shape
    penalty = np.append(np.full(size - 1, L2_STRENGTH), 0.0)
    step, best = np.zeros((count, size)), np.full(count, np.inf)

    def term(k: int, x: np.ndarray, category: np.ndarray, y: np.ndarray) -> np.ndarray:
        inputs = models.inputs(k, x, category)
        z = inputs @ models.weights[k]
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs
        return np.concatenate([[np.sum(np.logaddexp(0, z) - y * z)], inputs.T @ (p - y), curvature.ravel()])

    for _ in range(STEPS):
        sums = _sums(train, models, term, 1 + size + size * size) / rows[:, None]
        loss = sums[:, 0] + (penalty * models.weights**2).sum(axis=1) / 2
        for k in range(count):
            if loss[k] > best[k] + 1e-12:  # went too far: half the way back
                step[k] /= 2
                models.weights[k] -= step[k]
                continue
            best[k] = loss[k]
            gradient = sums[k, 1 : size + 1] + penalty * models.weights[k]
            curvature = sums[k, size + 1 :].reshape(size, size) + np.diag(penalty)
            step[k] = -np.linalg.lstsq(curvature, gradient, rcond=None)[0]
            models.weights[k] += step[k]
        if np.abs(step).max() < TOLERANCE:
            return


def walk_forward(panel: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """``panel`` rows of all weeks that had a model, with ``training_rows`` and ``probability``.

    A week has a model if the rows known by then span ``MIN_WEEKS`` weeks and hold both outcomes.
    """
    spark = panel.sparkSession
    segments = [r[0] for r in panel.select(F.coalesce(CATEGORY, F.lit(UNKNOWN_CATEGORY))).distinct().collect()]  # one coefficient each
    category = F.array_position(F.lit(sorted(segments)), F.coalesce(CATEGORY, F.lit(UNKNOWN_CATEGORY))) - 1
    x = F.array(*(nan_to_null(F.col(f).cast("double")) for f in features)).alias("x")
    known = trainable_rows(panel, require_rows=False)
    train = cut_lineage(known.select("week_start", F.col(f"bad_outcome_{TRAIN_HORIZON}w").alias("y"), category.alias("category"), x))

    # One row per calendar week.
    per_week = train.groupBy("week_start").agg(F.count("*").alias("n"), F.sum("y").alias("bad")).collect()
    weeks, rows = [], []
    for week in sorted(r.week_start for r in panel.select("week_start").distinct().collect()):
        seen = [r for r in per_week if r.week_start <= week - timedelta(weeks=TRAIN_HORIZON)]
        n, bad = sum(r.n for r in seen), sum(r.bad for r in seen)
        if len(seen) >= MIN_WEEKS and 0 < bad < n:
            weeks.append(week)
            rows.append(n)
    shape = (len(weeks), len(features))
    models = WeeklyModels(weeks, np.zeros(shape), np.zeros(shape), np.ones(shape), np.zeros((len(weeks), len(features) + len(segments) + 1)))
    if weeks:
        n = np.array(rows, float)
        first = F.date_add("week_start", 7 * TRAIN_HORIZON)
        seen_by = F.filter(F.lit(weeks), lambda week: week >= first)
        values = train.select(F.explode(seen_by).alias("week"), "x").select("week", F.posexplode("x").alias("feature", "value"))
        for r in medians(values, "week", "feature").collect():
            models.fill[weeks.index(r.week), r.feature] = r.median

        def filled(k: int, x: np.ndarray) -> np.ndarray:
            return np.where(np.isnan(x), models.fill[k], x)

        models.mean = _sums(train, models, lambda k, x, category, y: filled(k, x).sum(axis=0), shape[1]) / n[:, None]
        squares = _sums(train, models, lambda k, x, category, y: ((filled(k, x) - models.mean[k]) ** 2).sum(axis=0), shape[1])
        deviation = np.sqrt(squares / np.maximum(n - 1, 1)[:, None])
        models.scale = np.where(deviation > 0, deviation, 1.0)
        _fit(train, models, n)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, category = _arrays(batch, len(features))
            model = batch.column("model").to_numpy()
            out = np.zeros(len(model))
            for k in np.unique(model):
                own = model == k
                z = models.inputs(k, x[own], category[own]) @ models.weights[k]
                out[own] = 1 / (1 + np.exp(-np.clip(z, -LOGIT_BOUND, LOGIT_BOUND)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), pa.array(np.array(rows, np.int64)[model]), pa.array(out)], [*keys, "training_rows", "probability"])

    keys = ["company_id", "week_start"]
    table = spark.createDataFrame([(w, k) for k, w in enumerate(weeks)], "week_start date, model int")
    scored = panel.join(table, "week_start").select(*keys, "model", category.alias("category"), x)
    probabilities = scored.mapInArrow(score, "company_id string, week_start date, training_rows bigint, probability double")
    return panel.join(probabilities, keys)
