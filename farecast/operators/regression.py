"""Ordinary least squares with intercept, fitted from distributed aggregates.

The fit needs only the feature means and the population covariance matrix of
features and label. For one model Spark computes them in two cheap passes: the
means, then sums of products of the centred values (the textbook stable
two-pass method; every aggregate is a plain sum that stays in generated code).
Per group, one pass of ``covar_pop`` (which merges per-partition moments
stably) avoids joining group means back to the rows. Either way the driver or
an executor receives a p x p matrix whatever the number of rows. The
small system is solved on the driver (or, per group, on the executors) for the
minimum-norm solution: a feature that is constant gets coefficient 0 and exactly
collinear features share the weight with the smallest Euclidean norm, which is
the solution that a least-squares solver based on the pseudo-inverse returns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecast.operators.validate import require_columns

INTERCEPT = "intercept"
# Relative eigenvalue of the feature correlation matrix below which a direction
# counts as exactly collinear.
RANK_TOLERANCE = 1e-10
# A feature whose standard deviation is below this fraction of its mean's size
# is constant up to rounding (a mean of repeated 0.1 values can be off by one
# unit in the last place) and gets coefficient 0.
CONSTANT_TOLERANCE = 1e-10

COEFFICIENT_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType(), False), T.StructField("coefficient", T.DoubleType(), True)]
)


def _q(name: str) -> str:
    return f"`{name}`"


def _x(name: str) -> Column:
    return F.col(_q(name)).cast("double")


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: intercept and one coefficient per feature, in order."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def terms(self) -> list[tuple[str, float]]:
        return [(INTERCEPT, float(self.intercept))] + [
            (f, float(c)) for f, c in zip(self.features, self.coefficients)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The model as a (term, coefficient) table, intercept first."""
        return spark.createDataFrame(self.terms(), COEFFICIENT_SCHEMA)

    @staticmethod
    def from_rows(rows) -> LinearModel:
        values = {r["term"]: r["coefficient"] for r in rows}
        if INTERCEPT not in values:
            raise ValueError("coefficient table has no intercept")
        order = [r["term"] for r in rows if r["term"] != INTERCEPT]
        return LinearModel(tuple(order), float(values[INTERCEPT]), tuple(float(values[t]) for t in order))

    @staticmethod
    def from_frame(df: DataFrame) -> LinearModel:
        """Read a (term, coefficient) table; it has one row per term, so it is small."""
        return LinearModel.from_rows(df.collect())

    def prediction(self) -> Column:
        """intercept + sum of coefficient x feature, booleans as 1 and 0."""
        expr = F.lit(float(self.intercept))
        for f, c in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(c)) * _x(f)
        return expr


def moment_aggregates(features: Sequence[str], label: str) -> list[Column]:
    """Aggregates for the normal equations: counts, means and population covariances."""
    p = len(features)
    complete = F.lit(True)
    for c in (*features, label):
        complete = complete & F.col(_q(c)).isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(complete, 1)).alias("n_complete"),
        F.avg(_x(label)).alias("mean_y"),
    ]
    aggs += [F.avg(_x(f)).alias(f"mean_{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(_x(features[i]), _x(label)).alias(f"cy_{i}") for i in range(p)]
    aggs += [
        F.covar_pop(_x(features[i]), _x(features[j])).alias(f"c_{i}_{j}")
        for i in range(p)
        for j in range(i, p)
    ]
    return aggs


def solve_moments(row, p: int) -> tuple[float, np.ndarray]:
    """Minimum-norm intercept and coefficients from one row of moment aggregates."""
    if row["n_complete"] != row["n_rows"]:
        raise ValueError("cannot fit: some rows have a missing feature or label value")
    if row["n_rows"] == 0:
        raise ValueError("cannot fit a model on no rows")
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    cy = np.array([row[f"cy_{i}"] for i in range(p)], dtype=float)
    means = np.array([row[f"mean_{i}"] for i in range(p)], dtype=float)
    beta = min_norm_solve(cov, cy, means=means)
    return float(row["mean_y"] - beta @ means), beta


def min_norm_solve(
    cov: np.ndarray, cy: np.ndarray, tol: float = RANK_TOLERANCE, means: np.ndarray | None = None
) -> np.ndarray:
    """Minimum-norm solution of cov @ beta = cy for a covariance matrix.

    Features with no variance (up to rounding, judged against ``means``) get 0.
    Rank is decided on the correlation matrix, which does not depend on the
    features' units; the minimum norm is then taken in the original units by
    removing the null-space component.
    """
    p = cov.shape[0]
    beta = np.zeros(p)
    var = np.diag(cov)
    floor = (CONSTANT_TOLERANCE * np.abs(means)) ** 2 if means is not None else np.zeros(p)
    active = np.flatnonzero(var > floor)
    if active.size == 0:
        return beta
    ca, ya = cov[np.ix_(active, active)], cy[active]
    s = np.sqrt(np.diag(ca))
    corr = ca / np.outer(s, s)
    w, v = np.linalg.eigh((corr + corr.T) / 2)
    keep = w > tol * max(w.max(), 1.0)
    vk = v[:, keep]
    gamma = vk @ ((vk.T @ (ya / s)) / w[keep])
    b0 = gamma / s
    null = v[:, ~keep] / s[:, None]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        b0 = b0 - q @ (q.T @ b0)
    beta[active] = b0
    return beta


def centred_moments(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Counts, means and population covariances from a means pass and a centred-sums pass."""
    p = len(features)
    cols = [_x(f) for f in features]
    y = _x(label)
    complete = F.lit(True)
    for c in (*features, label):
        complete = complete & F.col(_q(c)).isNotNull()
    first = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(complete, 1)).alias("n_complete"),
        F.avg(y).alias("mean_y"),
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    moments = first.asDict()
    if first["n_rows"] == 0 or first["n_complete"] != first["n_rows"]:
        return moments
    centred = [c - F.lit(float(first[f"mean_{i}"])) for i, c in enumerate(cols)]
    yc = y - F.lit(float(first["mean_y"]))
    second = df.agg(
        *[F.sum(centred[i] * yc).alias(f"cy_{i}") for i in range(p)],
        *[F.sum(centred[i] * centred[j]).alias(f"c_{i}_{j}") for i in range(p) for j in range(i, p)],
    ).collect()[0]
    n = float(first["n_rows"])
    moments.update({k: v / n for k, v in second.asDict().items()})
    return moments


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit ordinary least squares with intercept on every row of ``df``."""
    features = tuple(features)
    require_columns(df, [*features, label], "training data")
    intercept, beta = solve_moments(centred_moments(df, features, label), len(features))
    return LinearModel(features, intercept, tuple(float(b) for b in beta))


def fit_linear_by_group(df: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """One minimum-norm least-squares fit per ``group`` value: (group, term, coefficient).

    Moments are aggregated per group with partial aggregation (a hot group is
    no harder than a small one); each group's small system is then solved on
    the executors from its single row of moments.
    """
    features = tuple(features)
    require_columns(df, [group, *features, label], "training data")
    p = len(features)
    moments = df.groupBy(F.col(_q(group)).alias("_group")).agg(*moment_aggregates(features, label))
    group_type = df.schema[group].dataType
    out_schema = T.StructType(
        [
            T.StructField(group, group_type, True),
            T.StructField("term", T.StringType(), False),
            T.StructField("coefficient", T.DoubleType(), True),
        ]
    )
    terms = [INTERCEPT, *features]

    def solve_batches(batches):
        for pdf in batches:
            groups, names, values = [], [], []
            for rec in pdf.to_dict("records"):
                intercept, beta = solve_moments(rec, p)
                groups += [rec["_group"]] * (p + 1)
                names += terms
                values += [intercept, *beta.tolist()]
            yield pd.DataFrame({group: groups, "term": names, "coefficient": values})

    return moments.mapInPandas(solve_batches, out_schema)


@dataclass(frozen=True)
class Moments:
    """All that a fit needs to know of some rows: their number, means, and sums of products about the means.

    The moments of two parts of a table add up to those of both, so parts that are read once
    serve any number of fits. ``products`` has a row per feature; the label is the last column.
    """

    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not n:
            return self
        step = other.means - self.means
        products = self.products + other.products + np.outer(step[:-1], step) * (self.n * other.n / n)
        return Moments(n, self.means + step * (other.n / n), products)

    def fit(self, features: Sequence[str], keep: Sequence[str] | None = None) -> LinearModel:
        """The least-squares model of these rows; with ``keep``, of those among its features alone."""
        if not self.n:
            raise ValueError("cannot fit a model on no rows")
        kept = tuple(features if keep is None else keep)
        at = [list(features).index(f) for f in kept]
        beta = min_norm_solve(self.products[np.ix_(at, at)] / self.n, self.products[at, -1] / self.n, means=self.means[at])
        return LinearModel(kept, float(self.means[-1] - beta @ self.means[at]), tuple(float(b) for b in beta))


def moments_by_group(df: DataFrame, group: str, features: Sequence[str], label: str) -> dict:
    """The moments of each group's rows, in one pass; meant for few groups, as they come to the driver."""
    features = tuple(features)
    require_columns(df, [group, *features, label], "training data")
    p = len(features)
    found = {}
    for row in df.groupBy(F.col(_q(group)).alias("_group")).agg(*moment_aggregates(features, label)).collect():
        if row["n_complete"] != row["n_rows"]:
            raise ValueError("cannot fit: some rows have a missing feature or label value")
        products = np.zeros((p, p + 1))
        for i in range(p):
            products[i, p] = row[f"cy_{i}"]
            for j in range(i, p):
                products[i, j] = products[j, i] = row[f"c_{i}_{j}"]
        means = np.array([*(row[f"mean_{i}"] for i in range(p)), row["mean_y"]], dtype=float)
        found[row["_group"]] = Moments(row["n_rows"], means, products * row["n_rows"])
    return found


def predict_by_group(df: DataFrame, group: str, models: dict, name: str = "prediction") -> DataFrame:
    """Add the prediction of each row's own model, chosen by ``group``; null for groups without one.

    All models have the same features. The table of models, one row per group, is sent to the rows.
    """
    if not models:
        return df.withColumn(name, F.lit(None).cast("double"))
    features = next(iter(models.values())).features
    require_columns(df, [group, *features], "scoring data")
    schema = T.StructType([T.StructField("_model_group", df.schema[group].dataType), T.StructField("_weights", T.ArrayType(T.DoubleType()))])
    rows = [(key, [model.intercept, *model.coefficients]) for key, model in models.items()]
    table = F.broadcast(df.sparkSession.createDataFrame(rows, schema))
    value = F.col("_weights")[0]
    for i, f in enumerate(features):
        value = value + F.col("_weights")[i + 1] * _x(f)
    joined = df.join(table, F.col(_q(group)).eqNullSafe(F.col("_model_group")), "left")
    return joined.withColumn(name, value).drop("_model_group", "_weights")


def predict(df: DataFrame, model: LinearModel, name: str = "prediction") -> DataFrame:
    """Add the model's prediction as a column; a map-only projection."""
    require_columns(df, model.features, "scoring data")
    return df.withColumn(name, model.prediction())


def metric_aggregates(label: str, prediction: str) -> list[Column]:
    """n, r2_score, mae and max_error of ``prediction`` against ``label`` as aggregate columns.

    R squared is NaN for fewer than two rows; for a constant label it is 1.0 when
    every error is 0 and 0.0 otherwise.
    """
    y, p = _x(label), _x(prediction)
    e = y - p
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    r2 = (
        F.when(n < 2, F.lit(float("nan")))
        .when(sst > 0, F.lit(1.0) - sse / sst)
        .when(sse == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return [
        n.cast("bigint").alias("n"),
        r2.alias("r2_score"),
        F.avg(F.abs(e)).alias("mae"),
        F.max(F.abs(e)).alias("max_error"),
    ]


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, r2_score, mae, max_error, from one aggregation pass."""
    return df.agg(*metric_aggregates(label, prediction))


def regression_metrics_by_group(df: DataFrame, group: str, label: str, prediction: str = "prediction") -> DataFrame:
    """The same metrics per group value."""
    return df.groupBy(F.col(_q(group))).agg(*metric_aggregates(label, prediction))
