"""The folder jobs against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from farecast.plans import jobs
from farecast.plans import jobs_sql as sql

CASES = [
    (jobs.shuttles_missing_as_null, sql.SHUTTLES_MISSING_AS_NULL_SQL),
    (jobs.shuttle_flags, sql.SHUTTLE_FLAGS_SQL),
    (jobs.company_ratings, sql.COMPANY_RATINGS_SQL),
    (jobs.shuttle_prices, sql.SHUTTLE_PRICES_SQL),
    (jobs.cleaned_companies, sql.CLEANED_COMPANIES_SQL),
    (jobs.cleaned_shuttles, sql.CLEANED_SHUTTLES_SQL),
    (jobs.complete_reviews, sql.COMPLETE_REVIEWS_SQL),
    (jobs.model_features, sql.MODEL_FEATURES_SQL),
    (jobs.input_column_report, sql.INPUT_COLUMN_REPORT_SQL),
    (jobs.reviews_with_shuttles, sql.REVIEWS_WITH_SHUTTLES_SQL),
    (jobs.rated_shuttles, sql.RATED_SHUTTLES_SQL),
    (jobs.rated_shuttles_with_companies, sql.RATED_SHUTTLES_WITH_COMPANIES_SQL),
    (jobs.model_input, sql.MODEL_INPUT_SQL),
    (jobs.stored_model_input, sql.MODEL_INPUT_SQL),
    (jobs.preparation_row_counts, sql.PREPARATION_ROW_COUNTS_SQL),
    (jobs.shuttle_type_means, sql.SHUTTLE_TYPE_MEANS_SQL),
    (jobs.shuttle_type_capacity, sql.SHUTTLE_TYPE_CAPACITY_SQL),
    (jobs.ordered_capacity_report, sql.ORDERED_CAPACITY_REPORT_SQL),
    (jobs.label_cross_counts, sql.LABEL_CROSS_COUNTS_SQL),
    (jobs.label_confusion_matrix, sql.LABEL_CONFUSION_MATRIX_SQL),
    (jobs.model_input_type_means, sql.MODEL_INPUT_TYPE_MEANS_SQL),
    (jobs.model_input_split_sizes, sql.MODEL_INPUT_SPLIT_SIZES_SQL),
    (jobs.price_model_coefficients, sql.PRICE_MODEL_COEFFICIENTS_SQL),
    (jobs.price_predictions, sql.PRICE_PREDICTIONS_SQL),
    (jobs.price_model_metrics, sql.PRICE_MODEL_METRICS_SQL),
    (jobs.price_model_metrics_by_type, sql.PRICE_MODEL_METRICS_BY_TYPE_SQL),
    (jobs.rewrite_cleaned_companies, sql.CLEANED_COMPANIES_SQL),
    (jobs.run_reporting, sql.SHUTTLE_TYPE_CAPACITY_SQL),
    (jobs.price_residuals_by_company, sql.PRICE_RESIDUALS_BY_COMPANY_SQL),
    (jobs.model_input_drift, sql.MODEL_INPUT_DRIFT_SQL),
    (jobs.undelivered_references, sql.UNLISTED_REFERENCES_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("companies", "shuttles", "reviews", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _norm(row):
    return tuple(("nan" if math.isnan(v) else float(f"{v:.9g}")) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, job, query):
    got = sorted((_norm(tuple(r)) for r in job(spark, sf001).collect()), key=repr)
    want = sorted((_norm(r) for r in duck.sql(query).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_capacity_report_positions_are_in_type_order(spark, sf001):
    rows = sorted(jobs.ordered_capacity_report(spark, sf001).collect(), key=lambda r: r["position"])
    types = [r["shuttle_type"] for r in rows]
    assert types == sorted(types)


ODD_CASES = [
    (jobs.model_input, sql.MODEL_INPUT_SQL),
    (jobs.preparation_row_counts, sql.PREPARATION_ROW_COUNTS_SQL),
    (jobs.shuttle_type_means, sql.SHUTTLE_TYPE_MEANS_SQL),
    (jobs.cleaned_companies, sql.CLEANED_COMPANIES_SQL),
    (jobs.complete_reviews, sql.COMPLETE_REVIEWS_SQL),
    (jobs.label_cross_counts, sql.LABEL_CROSS_COUNTS_SQL),
    (jobs.price_model_coefficients, sql.PRICE_MODEL_COEFFICIENTS_SQL),
    (jobs.model_input_split_sizes, sql.MODEL_INPUT_SPLIT_SIZES_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for t in ("companies", "shuttles", "reviews", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("job,query", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, odd, job, query):
    folder, con = odd
    got = sorted((_norm(tuple(r)) for r in job(spark, folder).collect()), key=repr)
    want = sorted((_norm(r) for r in con.sql(query).fetchall()), key=repr)
    assert got == want


def test_saved_capacity_report_keeps_report_positions(spark, sf001, tmp):
    from farecast.sources.versions import list_versions, load_version

    jobs.run_reporting(spark, sf001, f"{tmp}/rep")
    root = f"{tmp}/rep/reports"
    for name in ("shuttle_group_means", "capacity_by_type", "confusion_matrix"):
        assert len(list_versions(spark, f"{root}/{name}")) == 1
    _, saved = load_version(spark, f"{root}/capacity_by_type")
    rows = sorted(saved.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["shuttle_type"] for r in rows] == sorted(r["shuttle_type"] for r in rows)
    _, matrix = load_version(spark, f"{root}/confusion_matrix")
    assert sorted(tuple(r) for r in matrix.collect()) == [(0, 0, 2), (0, 1, 3), (1, 0, 3), (1, 1, 3)]


def test_review_months_do_not_follow_the_session_time_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    try:
        for other in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            counts.append({(str(r["month"]), r["n"]) for r in jobs.model_input_drift(spark, sf001).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts[0] == counts[1]
