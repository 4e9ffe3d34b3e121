import math

import pytest

from farecast import config
from farecast.operators.clean import drop_incomplete, preprocess_companies, preprocess_shuttles, select_features
from farecast.operators.validate import MissingColumnError, check_input_columns


def _shuttles(spark, rows):
    return spark.createDataFrame(rows, config.SHUTTLES_SCHEMA)


SHUTTLE = (1, "Port", "Model A", "Ion", "Vendor", 2.0, 10, "strict", 3.0, "t", "f", "$1,000.50", 7)


def test_preprocess_shuttles_keeps_rows_and_order(spark):
    rows = [SHUTTLE, (2, "NA", "Model A ", None, "", None, 4, "moderate", None, None, "T", None, None)]
    out = preprocess_shuttles(_shuttles(spark, rows))
    assert out.columns == [f.name for f in config.SHUTTLES_SCHEMA.fields]
    assert dict(out.dtypes)["d_check_complete"] == "boolean"
    assert dict(out.dtypes)["price"] == "double"
    got = {r["id"]: r for r in out.collect()}
    assert got[1]["price"] == 1000.5 and got[1]["d_check_complete"] is True
    assert got[2]["shuttle_location"] is None and got[2]["engine_vendor"] is None
    assert got[2]["shuttle_type"] == "Model A "
    assert got[2]["d_check_complete"] is False and got[2]["moon_clearance_complete"] is False


def test_preprocess_companies_keeps_copies(spark):
    rows = [(1, "90%", "Port", 3.0, "t"), (1, "90%", "Port", 3.0, "t"), (2, None, "null", None, "true")]
    out = preprocess_companies(spark.createDataFrame(rows, config.COMPANIES_SCHEMA))
    assert out.count() == 3
    got = sorted(out.collect())
    assert got[0]["company_rating"] == 0.9 and got[0]["iata_approved"] is True
    assert got[2]["company_rating"] is None and got[2]["company_location"] is None
    assert got[2]["iata_approved"] is False


def test_drop_incomplete_covers_every_column(spark):
    rows = [(1, 1.0, "x"), (2, None, "x"), (3, 2.0, None), (4, float("nan"), "x"), (5, 3.0, ""), (6, math.inf, "y")]
    df = spark.createDataFrame(rows, "k long, v double, s string")
    assert sorted(r["k"] for r in drop_incomplete(df).collect()) == [1, 5, 6]


def test_missing_raw_flag_does_not_drop_a_row(spark):
    row = list(SHUTTLE)
    row[9] = None
    out = drop_incomplete(preprocess_shuttles(_shuttles(spark, [tuple(row)])))
    assert out.count() == 1


def test_select_features_fails_naming_the_missing_label(spark):
    df = spark.createDataFrame([(1, 4, 5)], "engines bigint, crew bigint, passenger_capacity bigint")
    with pytest.raises(KeyError, match="price"):
        select_features(df, ["engines", "passenger_capacity", "crew"], "price")


def test_select_features_order(spark):
    df = spark.createDataFrame([(1, 4, 5, 120)], "engines bigint, crew bigint, passenger_capacity bigint, price bigint")
    out = select_features(df, ["engines", "passenger_capacity", "crew"], "price")
    assert out.columns == ["engines", "passenger_capacity", "crew", "price"]


def test_input_column_check_names_the_column(spark):
    companies = spark.createDataFrame([(1, "1%")], "id long, company_rating string")
    with pytest.raises(MissingColumnError, match="iata_approved"):
        check_input_columns({"companies": companies}, {"companies": config.REQUIRED_COLUMNS["companies"]})
    reviews = spark.createDataFrame([(1, 1, 2.0)], "id long, shuttle_id long, review_scores_rating double")
    with pytest.raises(ValueError, match="id"):
        check_input_columns({"reviews": reviews}, {"reviews": ["shuttle_id"]}, {"reviews": ["id"]})
