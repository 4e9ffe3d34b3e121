"""Modelling: split the model input, store the split, fit the price model, save it, score it.

A stored split is named by its parameters and by a fingerprint of the rows it was made
from. A restart finds it by that name, and a split of other rows or parameters never fits.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast import config
from farecast.operators.clean import select_features
from farecast.operators.regression import LinearModel, fit_linear, predict, regression_metrics
from farecast.operators.split import TEST, TRAIN, exact_split
from farecast.session import scratch_dir
from farecast.sources import fs
from farecast.sources.parquet import read_complete_parquet, write_parquet
from farecast.sources.versions import load_version, save_version

log = logging.getLogger(__name__)

SPLIT_KEYS = ("review_id",)


def split_model_input(
    model_input: DataFrame,
    features=config.FEATURES,
    label: str = config.LABEL,
    test_size: float = config.TEST_SIZE,
    seed: int = config.SEED,
    keys=SPLIT_KEYS,
) -> DataFrame:
    """The features, the label and ``split`` (test or train) for every row, with those of ``keys`` it has."""
    projected = select_features(model_input, features, label, keys=[k for k in keys if k in model_input.columns])
    return exact_split(projected, test_size, seed)


def stored_split(
    model_input: DataFrame,
    splits_root: str,
    features=config.FEATURES,
    label: str = config.LABEL,
    test_size: float = config.TEST_SIZE,
    seed: int = config.SEED,
) -> DataFrame:
    """The split of these rows with these parameters, read back if it is completely stored, else made and stored."""
    spark = model_input.sparkSession
    columns = [*(k for k in SPLIT_KEYS if k in model_input.columns), *features, label]
    row = F.xxhash64(*[F.col(f"`{c}`") for c in select_features(model_input, features, label).columns], *[F.col(c) for c in columns[: -len(features) - 1]])
    seen = model_input.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    name = hashlib.sha256(repr((columns, test_size, seed, *map(str, seen))).encode()).hexdigest()[:24]
    path = f"{splits_root.rstrip('/')}/{name}"
    if not fs.is_complete(spark, path):
        write_parquet(split_model_input(model_input, features, label, test_size, seed), path)
    return read_complete_parquet(spark, path)


@dataclass(frozen=True)
class ModelRun:
    """What the modelling stage produced."""

    version: str
    model: LinearModel
    split: DataFrame
    n_train: int
    n_test: int
    r2_score: float
    mae: float
    max_error: float

    def summary_row(self) -> dict:
        return {
            "n_train": self.n_train,
            "n_test": self.n_test,
            "r2_score": self.r2_score,
            "mae": self.mae,
            "max_error": self.max_error,
        }


def train_and_evaluate(
    model_input: DataFrame,
    models_root: str,
    features=config.FEATURES,
    label: str = config.LABEL,
    test_size: float = config.TEST_SIZE,
    seed: int = config.SEED,
    splits_root: str | None = None,
) -> ModelRun:
    """Split, fit on the training rows, save a new model version, score the test rows.

    ``model_input`` is any table with the features and the label; it needs no key column.
    With ``splits_root`` a stopped run starts again from the split that is stored there.
    """
    split = stored_split(model_input, splits_root or scratch_dir(model_input.sparkSession, "splits"), features, label, test_size, seed)
    train = split.where(F.col("split") == TRAIN)
    test = split.where(F.col("split") == TEST)
    model = fit_linear(train, features, label)
    version = save_version(model.to_frame(model_input.sparkSession), models_root)
    metrics = regression_metrics(predict(test, model), label).collect()[0]
    n_test = metrics["n"]
    n_train = split.count() - n_test
    log_metrics(version, n_train, metrics)
    return ModelRun(version, model, split, n_train, n_test, metrics["r2_score"], metrics["mae"], metrics["max_error"])


def price_all(model_input: DataFrame, models_root: str, features=config.FEATURES, label: str = config.LABEL) -> DataFrame:
    """Fit the model on all rows, save it as a new version, and return the rows with its ``prediction``."""
    model = fit_linear(model_input, features, label)
    version = save_version(model.to_frame(model_input.sparkSession), models_root)
    log.info("model=%s fitted on all rows", version)
    return predict(model_input, model)


def log_metrics(model: str, n_train: int, metrics) -> None:
    """One log line with everything that a run measured."""
    log.info("model=%s train_rows=%d scored_rows=%d r2=%s mae=%s max_error=%s", model, n_train, metrics["n"], metrics["r2_score"], metrics["mae"], metrics["max_error"])


def load_model(spark: SparkSession, models_root: str, version: str | None = None) -> tuple[str, LinearModel]:
    """A saved model version, the latest complete one by default."""
    name, table = load_version(spark, models_root, version)
    return name, LinearModel.from_frame(table)


def score_with_latest(spark: SparkSession, model_input: DataFrame, models_root: str) -> DataFrame:
    """version, review_id, price and prediction of the latest complete model for every row."""
    version, model = load_model(spark, models_root)
    return predict(model_input, model).select(
        F.lit(version).alias("version"), "review_id", F.col(config.LABEL), "prediction"
    )


def evaluate_latest(spark: SparkSession, model_input: DataFrame, models_root: str) -> DataFrame:
    """version, n, r2_score, mae and max_error of the latest model over all rows."""
    version, model = load_model(spark, models_root)
    metrics = regression_metrics(predict(model_input, model), config.LABEL)
    return metrics.select(F.lit(version).alias("version"), "*")


def load_version_table(spark: SparkSession, models_root: str, version: str | None = None) -> DataFrame:
    """A saved model version as its (term, coefficient) table."""
    return load_version(spark, models_root, version)[1].select("term", "coefficient")
