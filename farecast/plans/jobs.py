"""Jobs over a folder holding the raw tables as ``<name>.parquet``.

Each function takes a session and the folder, reads the tables it needs, and
returns the resulting DataFrame. Jobs that store outputs take an ``out_dir``;
without one they use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast import config
from farecast.functions.text import null_missing_tokens, parse_flag, parse_money, parse_percentage
from farecast.operators.aggregate import cross_counts, cross_counts_wide, group_means, numeric_columns
from farecast.operators.clean import drop_incomplete, preprocess_companies, preprocess_shuttles, select_features
from farecast.operators.regression import (
    fit_linear,
    fit_linear_by_group,
    predict,
    regression_metrics,
    regression_metrics_by_group,
)
from farecast.operators.split import approx_split, split_sizes
from farecast.operators.validate import column_report
from farecast.plans import model as model_plan
from farecast.plans import prepare as prep
from farecast.plans import report, validation
from farecast.plans.run import RawInputs, model_stage, prepare_stage, report_stage, run_all, summary_frame
from farecast.session import scratch_dir
from farecast.sources.parquet import read_complete_parquet, write_parquet
from farecast.sources.versions import load_all_versions, load_version, save_version

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prep.read_raw_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", name)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, name)


def _cleaned(spark: SparkSession, folder: str):
    return (
        preprocess_shuttles(_raw(spark, folder, "shuttles")),
        preprocess_companies(_raw(spark, folder, "companies")),
        _raw(spark, folder, "reviews"),
    )


# Cleaning


def shuttles_missing_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw shuttles with missing-value tokens in every text column as null."""
    return null_missing_tokens(spark.read.parquet(f"{folder.rstrip('/')}/shuttles.parquet"))


def shuttle_flags(spark: SparkSession, folder: str) -> DataFrame:
    """id and the two check flags as never-null booleans (true only for ``t``)."""
    s = spark.read.parquet(f"{folder.rstrip('/')}/shuttles.parquet")
    return s.select(
        "id",
        parse_flag("d_check_complete").alias("d_check_complete"),
        parse_flag("moon_clearance_complete").alias("moon_clearance_complete"),
    )


def company_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """id and company_rating as a fraction, every company row kept."""
    c = spark.read.parquet(f"{folder.rstrip('/')}/companies.parquet")
    return c.select("id", parse_percentage("company_rating", "companies.company_rating").alias("company_rating"))


def shuttle_prices(spark: SparkSession, folder: str) -> DataFrame:
    """id and price in dollars."""
    s = spark.read.parquet(f"{folder.rstrip('/')}/shuttles.parquet")
    return s.select("id", parse_money("price", "shuttles.price").alias("price"))


def cleaned_companies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned companies (replacing earlier output) and return the stored table."""
    path = _out(spark, out_dir, "companies")
    write_parquet(preprocess_companies(_raw(spark, folder, "companies")), path)
    return read_complete_parquet(spark, path)


def cleaned_shuttles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned shuttles (replacing earlier output) and return the stored table."""
    path = _out(spark, out_dir, "shuttles")
    write_parquet(preprocess_shuttles(_raw(spark, folder, "shuttles")), path)
    return read_complete_parquet(spark, path)


def complete_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with a value in every column."""
    return drop_incomplete(_raw(spark, folder, "reviews"))


def input_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which required columns each raw table has; stops naming the first absent one."""
    tables = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in config.RAW_SCHEMAS}
    prep.check_raw_columns(tables["companies"], tables["shuttles"], tables["reviews"])
    return column_report(spark, tables, config.REQUIRED_COLUMNS)


# Joins and the model input


def reviews_with_shuttles(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned shuttle columns, then review columns, for every matching pair."""
    shuttles, _, reviews = _cleaned(spark, folder)
    return prep.join_reviews(shuttles, reviews)


def rated_shuttles(spark: SparkSession, folder: str) -> DataFrame:
    """The shuttle-review join without the shuttle's own id."""
    shuttles, _, reviews = _cleaned(spark, folder)
    return prep.rated_shuttles(shuttles, reviews)


def rated_shuttles_with_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Rated shuttles joined to every listing of their company, before the null filter."""
    shuttles, companies, reviews = _cleaned(spark, folder)
    return prep.rated_shuttles_with_companies(shuttles, companies, reviews)


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    """The model input table, computed from the raw tables."""
    shuttles, companies, reviews = _cleaned(spark, folder)
    return prep.model_input_table(shuttles, companies, reviews)


def stored_model_input(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the model input as Parquet (replacing earlier output) and read it back."""
    path = _out(spark, out_dir, "model-input")
    write_parquet(model_input(spark, folder), path)
    return read_complete_parquet(spark, path)


def preparation_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(stage, n) through preparation."""
    shuttles, companies, reviews = _cleaned(spark, folder)
    return prep.prepare_row_counts(shuttles, companies, reviews)


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight price features in order, then price."""
    return select_features(model_input(spark, folder), config.FEATURES, config.LABEL)


# Reports


def shuttle_type_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type mean of every numeric and boolean cleaned-shuttle column."""
    return report.shuttle_group_means(preprocess_shuttles(_raw(spark, folder, "shuttles")))


def shuttle_type_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passenger capacity per shuttle type."""
    return report.capacity_by_type(preprocess_shuttles(_raw(spark, folder, "shuttles")))


def ordered_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity per type with its report position (ascending type)."""
    return report.capacity_report(preprocess_shuttles(_raw(spark, folder, "shuttles")))


def label_cross_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(actual, predicted, n) for the labels table: quality as actual, toxic as predicted."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return cross_counts(labels, "quality", "toxic")


def label_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The labels table's confusion matrix, one row per actual label."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return cross_counts_wide(labels, "quality", "toxic")


def model_input_type_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type mean of every numeric and boolean model-input column."""
    mi = model_input(spark, folder)
    return group_means(mi, "shuttle_type", numeric_columns(mi, exclude=["shuttle_type"]))


# Splits, models and metrics


def model_input_columns(spark: SparkSession, folder: str, columns) -> DataFrame:
    """A projection of the model input, stored once in the checkpoint folder.

    Jobs that pass over the model input several times (split, fit then score)
    read this copy instead of repeating the joins, and of it only the columns they
    need. It survives lost executors.
    """
    path = scratch_dir(spark, "model-columns")
    return read_complete_parquet(spark, write_parquet(model_input(spark, folder).select(*columns), path))


_MODEL_COLUMNS = ("review_id", *config.FEATURES, config.LABEL)


def model_input_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, repeatable 80/20 split of the model input."""
    return model_plan.split_model_input(model_input_columns(spark, folder, _MODEL_COLUMNS))


def model_input_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side of the exact split."""
    return split_sizes(model_input_split(spark, folder))


def model_input_approx_split(spark: SparkSession, folder: str) -> DataFrame:
    """review_id and a hash-drawn side, test with probability 0.2."""
    mi = select_features(model_input(spark, folder), config.FEATURES, config.LABEL, keys=["review_id"])
    return approx_split(mi, config.TEST_SIZE, config.SEED).select("review_id", "split")


def _fitted(spark: SparkSession, folder: str, extra=()):
    mi = model_input_columns(spark, folder, (*_MODEL_COLUMNS, *extra))
    return mi, fit_linear(mi, config.FEATURES, config.LABEL)


def price_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """(term, coefficient) of the price model fitted on every model-input row."""
    _, model = _fitted(spark, folder)
    return model.to_frame(spark)


def price_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """review_id, price and the prediction of the model fitted on all rows."""
    mi, model = _fitted(spark, folder)
    return predict(mi, model).select("review_id", config.LABEL, "prediction")


def price_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """n, r2_score, mae and max_error of the all-rows model on all rows; logs the R squared."""
    metrics = regression_metrics(price_predictions(spark, folder), config.LABEL)
    row = metrics.collect()[0]
    model_plan.log_metrics("all rows", row["n"], row)
    return spark.createDataFrame([row], metrics.schema)


def price_model_r2(spark: SparkSession, folder: str) -> DataFrame:
    return price_model_metrics(spark, folder).select("r2_score")


def price_model_mae(spark: SparkSession, folder: str) -> DataFrame:
    return price_model_metrics(spark, folder).select("mae")


def price_model_max_error(spark: SparkSession, folder: str) -> DataFrame:
    return price_model_metrics(spark, folder).select("max_error")


def price_models_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """One fitted price model per shuttle type: (shuttle_type, term, coefficient)."""
    return fit_linear_by_group(model_input(spark, folder), "shuttle_type", config.FEATURES, config.LABEL)


def price_model_metrics_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the single all-rows model per shuttle type."""
    mi, model = _fitted(spark, folder, extra=("shuttle_type",))
    return regression_metrics_by_group(predict(mi, model), "shuttle_type", config.LABEL)


# Storage and versions


def rewrite_cleaned_companies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned companies twice to one folder and read back the single copy."""
    path = _out(spark, out_dir, "companies-sink")
    cleaned = preprocess_companies(_raw(spark, folder, "companies"))
    write_parquet(cleaned, path)
    write_parquet(cleaned, path)
    return read_complete_parquet(spark, path)


def saved_model_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the all-rows price model as two versions; every (version, term) with the latest flagged."""
    root = _out(spark, out_dir, "models")
    _, model = _fitted(spark, folder)
    table = model.to_frame(spark)
    save_version(table, root)
    save_version(table, root)
    return load_all_versions(spark, root).select("version", "term", "coefficient", "latest")


def saved_capacity_report_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the capacity report as two versions; every (version, type) with the latest flagged."""
    root = _out(spark, out_dir, "capacity-reports")
    capacity = shuttle_type_capacity(spark, folder)
    save_version(capacity, root)
    save_version(capacity, root)
    return load_all_versions(spark, root).select("version", "shuttle_type", "passenger_capacity", "latest")


# Stage jobs


def run_preparation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store companies and shuttles, then build and store the model input; return it."""
    base = _out(spark, out_dir, "prepare")
    companies, shuttles, reviews = RawInputs.from_folder(folder).read(spark)
    paths = prep.prepare(companies, shuttles, reviews, base)
    return read_complete_parquet(spark, paths["model_input"])


def run_modelling(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Prepare, then split, fit, save and score; one row n_train, n_test and the test metrics."""
    base = _out(spark, out_dir, "model")
    stored = run_preparation(spark, folder, base)
    run = model_plan.train_and_evaluate(stored, f"{base}/models")
    return _run_row(spark, run)


def _run_row(spark: SparkSession, run: model_plan.ModelRun) -> DataFrame:
    return spark.createDataFrame([tuple(run.summary_row().values())], "n_train bigint, n_test bigint, r2_score double, mae double, max_error double")


def resumed_modelling(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Modelling that stopped once its split was stored, started again from that split alone."""
    base = _out(spark, out_dir, "model-resume")
    stored = run_preparation(spark, folder, base)
    model_plan.stored_split(stored, f"{base}/splits")
    return _run_row(spark, model_plan.train_and_evaluate(stored, f"{base}/models", splits_root=f"{base}/splits"))


def own_table_modelling(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The modelling stage on a table without keys: price from engines, capacity and crew of all priced shuttles."""
    base = _out(spark, out_dir, "own-table")
    table = drop_incomplete(preprocess_shuttles(_raw(spark, folder, "shuttles")).select("engines", "crew", "passenger_capacity", "price"))
    write_parquet(table, f"{base}/table")
    run = model_plan.train_and_evaluate(read_complete_parquet(spark, f"{base}/table"), f"{base}/models", ("engines", "passenger_capacity", "crew"))
    return _run_row(spark, run)


def training_rows_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns cost the price model its training rows."""
    shuttles, companies, reviews = _cleaned(spark, folder)
    return prep.rows_lost_by_column(shuttles, companies, reviews, (*config.FEATURES, config.LABEL))


def undelivered_references(spark: SparkSession, folder: str) -> DataFrame:
    """Companies and shuttles that are named but not listed, with the reviews lost to them."""
    return prep.unlisted_references(*(_raw(spark, folder, name) for name in ("shuttles", "companies", "reviews")))


def unpriced_shuttle_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """A price for every shuttle without one: the model's mean over the shuttle's rows that have all features."""
    shuttles, companies, reviews = _cleaned(spark, folder)
    _, model = _fitted(spark, folder)
    unpriced = shuttles.where("price is null")
    rated = prep.rated_shuttles_with_companies(unpriced, companies, reviews)
    usable = rated.select("shuttle_id", *config.FEATURES).na.drop(subset=list(config.FEATURES))
    means = predict(usable, model).groupBy("shuttle_id").agg(F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("predicted_price"))
    ids = unpriced.select(F.col("id").alias("shuttle_id"))
    return ids.join(means, "shuttle_id", "left").select("shuttle_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"), "predicted_price")


def _modelled(spark: SparkSession, folder: str, out_dir: str | None, name: str):
    base = _out(spark, out_dir, name)
    stored = run_preparation(spark, folder, base)
    return base, stored, model_plan.train_and_evaluate(stored, f"{base}/models")


def holdout_price_predictions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the modelling job's saved model for the rows it held out."""
    base, _, run = _modelled(spark, folder, out_dir, "holdout")
    _, saved = model_plan.load_model(spark, f"{base}/models", run.version)
    test = run.split.where(F.col("split") == "test")
    return predict(test, saved).select("review_id", config.LABEL, "prediction")


def trained_price_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The coefficients the modelling job fitted on its training rows, as saved."""
    base, _, run = _modelled(spark, folder, out_dir, "trained")
    return model_plan.load_version_table(spark, f"{base}/models", run.version)


def run_reporting(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store cleaned shuttles, save the three reports as new versions; return the capacity rows."""
    base = _out(spark, out_dir, "report")
    stored = cleaned_shuttles(spark, folder, f"{base}/shuttles")
    report.write_reports(stored, f"{base}/reports")
    return report.capacity_by_type(stored)


def stages_by_command(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Preparation, modelling and reporting run one by one, each on what is stored; the rows of every stored output."""
    base = _out(spark, out_dir, "stages")
    counts = prepare_stage(spark, RawInputs.from_folder(folder), base)
    rows = [("prepare", "preprocessed_companies", counts["companies"]), ("prepare", "preprocessed_shuttles", counts["shuttles"]), ("prepare", "model_input_table", counts["model_input"])]
    saved = {"regressor": f"{base}/models"}
    model_stage(spark, base)
    report_stage(spark, base)
    saved["shuttle_passenger_capacity_plot_exp"] = f"{base}/reports/shuttle_group_means"
    saved["shuttle_passenger_capacity_plot_go"] = f"{base}/reports/capacity_by_type"
    saved["dummy_confusion_matrix"] = f"{base}/reports/confusion_matrix"
    rows += [("model" if name == "regressor" else "report", name, load_version(spark, root)[1].count()) for name, root in saved.items()]
    return spark.createDataFrame(rows, "stage string, output_name string, n_rows bigint")


def run_pricing_job(spark: SparkSession, folder: str, out_dir: str | None = None, resume: bool = False) -> DataFrame:
    """The whole job from the raw tables; one summary row."""
    base = _out(spark, out_dir, "job")
    return summary_frame(spark, run_all(spark, RawInputs.from_folder(folder), base, resume=resume))


def score_latest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Prepare and model, then price every model-input row with the latest complete model version."""
    base = _out(spark, out_dir, "score")
    run_all(spark, RawInputs.from_folder(folder), base, stop_after="model")
    stored = read_complete_parquet(spark, f"{base}/model_input")
    return model_plan.score_with_latest(spark, stored, f"{base}/models")


def evaluate_latest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Prepare and model, then evaluate the latest complete model version on the whole model input."""
    base = _out(spark, out_dir, "evaluate")
    run_all(spark, RawInputs.from_folder(folder), base, stop_after="model")
    stored = read_complete_parquet(spark, f"{base}/model_input")
    return model_plan.evaluate_latest(spark, stored, f"{base}/models")


def monthly_retraining(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The price model refitted after each month of reviews, each model first tried on the month after it."""
    base = _out(spark, out_dir, "retrain")
    table = model_input_columns(spark, folder, ("submitted_at", *config.FEATURES, config.LABEL))
    return validation.retrain_by_period(table, validation.utc_month("submitted_at"), f"{base}/models").withColumnRenamed("period", "month")


def cross_validated_prices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every model-input row priced by a model that never saw its shuttle."""
    base = _out(spark, out_dir, "cross-validation")
    table = model_input_columns(spark, folder, ("shuttle_id", *_MODEL_COLUMNS))
    scored = validation.cross_validate(table, "shuttle_id", f"{base}/reports/cross_validation")
    return scored.select("review_id", "shuttle_id", config.LABEL, "fold", "prediction")


# Model diagnostics


def feature_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quality of the price model with all features, and without each of them."""
    return validation.feature_ablation(model_input_columns(spark, folder, (*config.FEATURES, config.LABEL)))


def price_residuals_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Per owning company: rows, mean residual (price - prediction), mean absolute and largest error.

    Uses the price model fitted on all model-input rows; a company whose fleet
    the model systematically over- or under-prices shows a mean residual far
    from zero.
    """
    mi, model = _fitted(spark, folder, extra=("company_id",))
    e = F.col(config.LABEL) - F.col("prediction")
    return (
        predict(mi, model)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(e).alias("mean_residual"),
            F.avg(F.abs(e)).alias("mae"),
            F.max(F.abs(e)).alias("max_error"),
        )
    )


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month (UTC) of review submission: rows and the mean price and features.

    Shows whether the training table shifts over the year (booleans as shares).
    """
    mi = model_input(spark, folder)
    submitted = F.to_utc_timestamp("submitted_at", F.current_timezone())
    month = F.trunc(submitted, "month").alias("month")
    return mi.groupBy(month).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col(config.LABEL)).alias(config.LABEL),
        *[F.avg(F.col(f).cast("double")).alias(f) for f in config.FEATURES],
    )
