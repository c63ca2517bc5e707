"""Time split, feature preparation and the 8-week risk models (MLlib).

The training panel has one row per company and week, so fitted parameters (medians, means,
deviations, categories, coefficients) are a few dozen numbers; they return to the driver
and are applied back as column expressions, which keeps scoring inside codegen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import clip, nan_to_null
from tidemark.operators.quantiles import feature_values
from tidemark.operators.quantiles import medians as medians_of

NUMERIC_FEATURES = [
    "mrr",
    "arr",
    "mrr_change_pct",
    "gross_revenue",
    "net_revenue",
    "cancellation_amount",
    "cancellation_rate",
    "top_customer_concentration",
    "active_customers",
    "active_customer_change_pct",
    "invoice_count",
    "acceptance_rate",
    "regeneration_rate",
    "session_count",
    "active_users",
    "events_per_session",
    "session_duration_change_pct",
    "champion_user_rate",
    "frustration_score",
    "support_ticket_count",
    "output_acceptance_score",
    "engagement_score",
    "retention_score",
    "sentiment_score",
    "concentration_score",
    "capital_ready_rule_score",
]
FINANCIAL_FEATURES = NUMERIC_FEATURES[: NUMERIC_FEATURES.index("invoice_count") + 1]
BEHAVIORAL_FEATURES = NUMERIC_FEATURES[len(FINANCIAL_FEATURES) : NUMERIC_FEATURES.index("support_ticket_count") + 1]
CATEGORY = "company_segment"
UNKNOWN_CATEGORY = "unknown"
MIN_WEEKS = 10
TRAIN_SHARE, VALIDATION_SHARE = 0.70, 0.85
L2_STRENGTH = 0.02
LOGIT_BOUND = 35.0
INTERCEPT = "(intercept)"


# time split ------------------------------------------------------------------------------
@dataclass(frozen=True)
class SplitBounds:
    weeks: int
    train_end: object
    val_end: object


def split_bounds(trainable: DataFrame) -> SplitBounds:
    """Cut-off weeks: zero-based positions floor(0.70 n) and floor(0.85 n) of the n weeks."""
    # One value per calendar week: a list bounded by the length of the panel.
    weeks = sorted(r.week_start for r in trainable.select("week_start").distinct().collect())
    n = len(weeks)
    if n < MIN_WEEKS:
        raise ValueError(f"time split needs at least {MIN_WEEKS} distinct weeks, found {n}")
    i, j = int(math.floor(n * TRAIN_SHARE)), int(math.floor(n * VALIDATION_SHARE))
    return SplitBounds(n, weeks[i], weeks[j])


def split_column(bounds: SplitBounds) -> Column:
    w = F.col("week_start")
    return (
        F.when(w <= F.lit(bounds.train_end), F.lit("train"))
        .when(w <= F.lit(bounds.val_end), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def time_split_summary(with_split: DataFrame) -> DataFrame:
    names = with_split.sparkSession.createDataFrame([("train", 0), ("validation", 1), ("test", 2)], "split string, _o int")
    stats = with_split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.avg(F.col("bad_outcome_8w").cast("double")).alias("positive_rate"),
    )
    return (
        names.join(stats, "split", "left")
        .orderBy("_o")
        .select("split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_week", "last_week", "positive_rate")
    )


# features --------------------------------------------------------------------------------
@dataclass
class FeaturePrep:
    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    categories: list[str]
    indicator_names: list[str] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        return self.numeric + self.indicator_names

    def restricted(self, features: list[str]) -> FeaturePrep:
        """The same preparation for some of the numeric features, without the categories."""
        return replace(self, numeric=[f for f in self.numeric if f in features], categories=[], indicator_names=[])

    def value_exprs(self) -> list[tuple[str, Column]]:
        """Filled and standardised numeric values, then 0/1 category indicators."""
        out = []
        for f in self.numeric:
            filled = F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(self.medians[f]))
            out.append((f, (filled - F.lit(self.means[f])) / F.lit(self.scales[f])))
        cat = F.coalesce(F.col(CATEGORY), F.lit(UNKNOWN_CATEGORY))
        for c, name in zip(self.categories, self.indicator_names):
            out.append((name, F.when(cat == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0))))
        return out

    def value_columns(self) -> list[Column]:
        return [e.alias(n) for n, e in self.value_exprs()]

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, *self.value_columns())


def fit_feature_prep(train: DataFrame, candidates: list[str] = NUMERIC_FEATURES) -> FeaturePrep:
    """Fitted on train rows only: median fill, mean and sample deviation, seen categories."""
    present = train.select([F.count(nan_to_null(F.col(f).cast("double"))).alias(f) for f in candidates]).first()
    numeric = [f for f in candidates if present[f] > 0]
    medians = {r.feature: r.median for r in medians_of(feature_values(train, numeric), "feature").collect()}  # one per feature
    filled = [F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(medians[f])) for f in numeric]
    moments = train.select(
        *[F.avg(c).alias(f"m_{f}") for c, f in zip(filled, numeric)],
        *[F.stddev_samp(c).alias(f"s_{f}") for c, f in zip(filled, numeric)],
    ).first()
    means = {f: float(moments[f"m_{f}"]) for f in numeric}
    scales = {}
    for f in numeric:
        s = moments[f"s_{f}"]
        scales[f] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    seen = train.select(F.coalesce(F.col(CATEGORY), F.lit(UNKNOWN_CATEGORY))).distinct().collect()  # one coefficient each
    cats = sorted(r[0] for r in seen)
    return FeaturePrep(numeric, medians, means, scales, cats, [f"{CATEGORY}_{c}" for c in cats])


def long_features(wide: DataFrame, prep: FeaturePrep, keys: list[str]) -> DataFrame:
    """One row per row and feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in prep.feature_names])
    return wide.select(*keys, F.explode(pairs).alias("_fv")).select(*keys, "_fv.feature", "_fv.value")


# models ----------------------------------------------------------------------------------
@dataclass
class LogisticFit:
    features: list[str]
    coefficients: dict[str, float]
    intercept: float
    model: object = None


def fit_logistic(train_wide: DataFrame, prep: FeaturePrep, label: str, max_iter: int = 500) -> LogisticFit:
    """L2-penalised logistic regression: mean log loss + 0.01 * sum(w^2); bias unpenalised."""
    assembler = VectorAssembler(inputCols=prep.feature_names, outputCol="features")
    data = assembler.transform(train_wide).select("features", F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(
        regParam=L2_STRENGTH,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
    )
    model = lr.fit(data)
    coefs = dict(zip(prep.feature_names, [float(c) for c in model.coefficients.toArray()]))
    return LogisticFit(prep.feature_names, coefs, float(model.intercept), model)


def coefficient_table(spark, fit: LogisticFit) -> DataFrame:
    rows = [(f, fit.coefficients[f]) for f in fit.features] + [(INTERCEPT, fit.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def probability_expr(prep: FeaturePrep, fit: LogisticFit) -> Column:
    """1 / (1 + exp(-z)), z = bias + sum(coefficient x prepared value), clipped to +-35."""
    z = F.lit(fit.intercept)
    for name, value in prep.value_exprs():
        z = z + F.lit(fit.coefficients[name]) * value
    z = clip(z, -LOGIT_BOUND, LOGIT_BOUND)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_boosted_trees(data_wide: DataFrame, prep: FeaturePrep, label: str, seed: int = 42):
    """Gradient-boosted trees; validation rows (``split``) only monitor early stopping."""
    assembler = VectorAssembler(inputCols=prep.feature_names, outputCol="features")
    data = assembler.transform(data_wide.where(F.col("split").isin("train", "validation"))).select(
        "features", F.col(label).cast("double").alias("label"), (F.col("split") == "validation").alias("is_validation")
    )
    gbt = GBTClassifier(
        maxIter=300,
        maxDepth=4,
        stepSize=0.05,
        lossType="logistic",
        seed=seed,
        validationIndicatorCol="is_validation",
    )
    return gbt.fit(data), assembler


def gbt_probability(model, assembler, wide: DataFrame, keep: list[str]) -> DataFrame:
    scored = model.transform(assembler.transform(wide))
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))
