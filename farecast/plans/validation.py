"""How well the price model does on rows that it hasn't seen, and what its features are worth.

Every plan here reads the training table once for its sums of products, one set for each
month or fold, and once more to score it. All models follow from those sums, however many
there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecast import config
from farecast.operators.aggregate import with_positions
from farecast.operators.regression import (
    Moments,
    metric_aggregates,
    moments_by_group,
    predict_by_group,
    regression_metrics_by_group,
)
from farecast.session import scratch_dir
from farecast.sources.parquet import read_complete_parquet, write_parquet
from farecast.sources.versions import save_version

log = logging.getLogger(__name__)

FOLDS = 5


def utc_month(timestamp: str) -> Column:
    """The UTC calendar month of a timestamp column, as text such as ``2026-01``."""
    return F.date_format(F.to_utc_timestamp(F.col(f"`{timestamp}`"), F.current_timezone()), "yyyy-MM")


def retrain_by_period(table: DataFrame, period: Column, models_root: str, features=config.FEATURES, label: str = config.LABEL) -> DataFrame:
    """Fit the model anew after each period on all rows so far, having tried the earlier one on that period's rows.

    Returns one row per period that has rows: period, n_train (rows of all earlier periods),
    n_new, and r2_score, mae and max_error of the earlier model on the new rows; the first
    period has no earlier model and null metrics. Each period's model is saved as a new
    version, in order, so the latest is the fit to all rows. Rows without a period are an error.
    """
    spark = table.sparkSession
    timed = table.select(period.alias("period"), *[F.col(f"`{c}`") for c in (*features, label)])
    new = moments_by_group(timed, "period", features, label)
    if None in new:
        raise ValueError("some rows belong to no period")
    seen, earlier, counts = None, {}, []
    for name in sorted(new):
        if seen:
            earlier[name] = seen.fit(features)
        counts.append((name, seen.n if seen else 0, new[name].n))
        seen = seen + new[name] if seen else new[name]
        version = save_version(seen.fit(features).to_frame(spark), models_root)
        log.info("period=%s model=%s train_rows=%d", name, version, seen.n)
    scored = predict_by_group(timed, "period", earlier).where("prediction is not null")
    metrics = regression_metrics_by_group(scored, "period", label).drop("n")
    schema = T.StructType([timed.schema["period"], T.StructField("n_train", T.LongType()), T.StructField("n_new", T.LongType())])
    return spark.createDataFrame(counts, schema).join(metrics, "period", "left")


def group_folds(df: DataFrame, group: str, folds: int = FOLDS, seed: int = config.SEED) -> DataFrame:
    """Each distinct value of ``group`` with its fold, from 1; folds differ by one group at most.

    Groups are dealt out in the order of a seeded hash, so the same groups and seed give the
    same folds however the rows lie.
    """
    if folds < 2:
        raise ValueError("cross-validation needs two folds at least")
    groups = df.select(F.col(f"`{group}`")).distinct().withColumn("_draw", F.xxhash64(F.col(f"`{group}`"), F.lit(seed)))
    dealt = with_positions(groups, ["_draw", group], "_turn")
    return dealt.select(F.col(f"`{group}`"), ((F.col("_turn") - 1) % folds + 1).cast("int").alias("fold"))


def cross_validate(
    table: DataFrame,
    group: str,
    reports_root: str,
    folds: int = FOLDS,
    seed: int = config.SEED,
    features=config.FEATURES,
    label: str = config.LABEL,
) -> DataFrame:
    """``table`` with each row's ``fold`` and the ``prediction`` of the model that was fitted without that fold.

    All rows of a group share a fold, so a row is never priced by a model that knows its
    group. Rows, R squared, mean absolute and largest error per fold are saved as a new
    version of a report. A fold whose other folds hold no rows is an error.
    """
    spark = table.sparkSession
    dealt = group_folds(table, group, folds, seed).withColumnRenamed(group, "_group")
    joined = table.join(dealt, F.col(f"`{group}`").eqNullSafe(F.col("_group"))).drop("_group")
    folded = read_complete_parquet(spark, write_parquet(joined, scratch_dir(spark, "folds")))
    sums = moments_by_group(folded, "fold", features, label)
    models = {}
    for fold in sums:
        others: Moments | None = None
        for other, part in sorted(sums.items()):
            if other != fold:
                others = others + part if others else part
        if others is None:
            raise ValueError(f"no rows to train on outside fold {fold}")
        models[fold] = others.fit(features)
    scored = predict_by_group(folded, "fold", models)
    report = regression_metrics_by_group(scored, "fold", label)
    version = save_version(report, reports_root)
    for row in spark.read.parquet(f"{reports_root.rstrip('/')}/{version}").orderBy("fold").collect():
        log.info("fold=%d scored_rows=%d r2=%s mae=%s max_error=%s", *row)
    return scored


def feature_ablation(table: DataFrame, features=config.FEATURES, label: str = config.LABEL) -> DataFrame:
    """How well the model fits its own rows with all features (``none``) and without each of them.

    One row per fit: left_out, r2_score, mae and max_error. All fits come from one set of
    sums, and all are scored in one pass.
    """
    features = tuple(features)
    whole = table.select(F.lit(0).alias("part"), *[F.col(f"`{c}`") for c in (*features, label)])
    sums = moments_by_group(whole, "part", features, label)
    if not sums:
        raise ValueError("cannot fit a model on no rows")
    fits = {"none": features, **{f: tuple(k for k in features if k != f) for f in features}}
    scores = []
    for i, kept in enumerate(fits.values()):
        whole = whole.withColumn(f"_prediction_{i}", sums[0].fit(features, kept).prediction())
    for i, name in enumerate(fits):
        n, *metrics = metric_aggregates(label, f"_prediction_{i}")
        scores.append(F.struct(F.lit(name).alias("left_out"), *metrics).alias(f"fit_{i}"))
    fitted = whole.agg(*scores)
    return fitted.select(F.explode(F.array(*fitted.columns)).alias("fit")).select("fit.*")
