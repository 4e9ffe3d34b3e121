"""Column checks on real files, restarts after changed input, and modelling on any table."""

import math

import pytest
from pyspark.sql import functions as F

from farecast import config
from farecast.operators.aggregate import cross_counts, cross_counts_wide
from farecast.operators.validate import MissingColumnError
from farecast.plans import jobs, prepare
from farecast.plans.model import stored_split, train_and_evaluate
from farecast.sources.csv import read_csv

METRICS = ["model_input_rows", "n_train", "n_test", "r2_score", "mae", "max_error"]


def _copy(spark, source, target, **changes):
    for table in ("companies", "shuttles", "reviews"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        changes.get(table, lambda x: x)(df).write.mode("overwrite").parquet(f"{target}/{table}.parquet")


def test_jobs_name_an_absent_column_and_refuse_a_forbidden_one(spark, sf001, tmp):
    _copy(spark, sf001, f"{tmp}/a", shuttles=lambda d: d.drop("price"))
    for job in (jobs.model_features, jobs.run_preparation, jobs.run_modelling):
        with pytest.raises(MissingColumnError, match="price"):
            job(spark, f"{tmp}/a")
    _copy(spark, sf001, f"{tmp}/b", reviews=lambda d: d.withColumn("id", F.lit(1)))
    with pytest.raises(ValueError, match="'id'"):
        jobs.run_preparation(spark, f"{tmp}/b")


def test_modelling_runs_on_three_rows_without_a_key(spark, tmp):
    table = spark.createDataFrame([(1.0, 2.0, 10.0), (2.0, 1.0, 20.0), (3.0, 5.0, 30.0)], "a double, b double, price double")
    run = train_and_evaluate(table, f"{tmp}/models", ("a", "b"))
    assert (run.n_train, run.n_test) == (2, 1) and math.isnan(run.r2_score)
    with pytest.raises(MissingColumnError, match="crew"):
        train_and_evaluate(table, f"{tmp}/models", ("a", "crew"))


def test_stored_split_is_reused_only_for_the_same_rows_and_parameters(spark, tmp):
    table = spark.range(50).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("price"))
    first = stored_split(table, tmp, ("a",)).inputFiles()
    assert stored_split(table, tmp, ("a",)).inputFiles() == first
    assert stored_split(table, tmp, ("a",), seed=4).inputFiles() != first
    assert stored_split(table.where("a > 0"), tmp, ("a",)).inputFiles() != first


def test_model_input_rows_and_column_order_by_hand(spark):
    shuttles = spark.createDataFrame([(1, "x", 7, 5.0), (2, None, 7, 6.0), (3, "y", 8, 7.0), (4, "z", 9, 8.0)], "id long, kind string, company_id long, price double")
    companies = spark.createDataFrame([(7, "p"), (7, "p"), (8, None)], "id long, port string")
    reviews = spark.createDataFrame([(10, 1, "good"), (11, 1, "NA"), (12, 2, "bad"), (13, 3, "ok"), (14, None, "ok"), (15, 4, "ok")], "review_id long, shuttle_id long, review_text string")
    table = prepare.model_input_table(shuttles, companies, reviews)
    assert table.columns == ["kind", "company_id", "price", "review_id", "shuttle_id", "review_text", "id", "port"]
    assert [tuple(r) for r in table.collect()] == [("x", 7, 5.0, 10, 1, "good", 7, "p")] * 2
    counts = {r["stage"]: r["n"] for r in prepare.prepare_row_counts(shuttles, companies, reviews).collect()}
    assert counts == {"companies": 3, "shuttles": 4, "reviews": 6, "rated_shuttles": 5, "joined": 7, "model_input": 2}
    lost = {r["column_name"]: (r["n_missing"], r["n_only_missing"]) for r in prepare.rows_lost_by_column(shuttles, companies, reviews, ["price"]).collect()}
    assert lost["kind"] == (2, 2) and lost["review_text"] == (2, 2) and lost["port"] == (1, 1) and lost["price"] == (0, 0)


def test_missing_columns_are_counted_before_tables_are_joined(spark):
    shuttles = spark.createDataFrame([(1, None, 7), (2, "y", 7)], "id long, kind string, company_id long")
    companies = spark.createDataFrame([(7, "p"), (7, None), (7, None)], "id long, port string")
    reviews = spark.range(100).select("id", F.lit(1).alias("shuttle_id"), F.when(F.col("id") < 90, "good").alias("review_text")).withColumnRenamed("id", "review_id")
    lost = prepare.rows_lost_by_column(shuttles, companies, reviews, ["kind"])
    got = {r["column_name"]: (r["n_missing"], r["n_only_missing"]) for r in lost.collect()}
    assert got == {"kind": (300, 90), "company_id": (0, 0), "review_id": (0, 0), "shuttle_id": (0, 0), "review_text": (30, 0), "id": (0, 0), "port": (200, 0)}
    plan = lost._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.rindex("Join") :]


def test_cross_counts_take_labels_of_any_type(spark):
    df = spark.createDataFrame([("v1.0", "actual"), ("v1.0", "b.c"), ("actual", "b.c")], "t string, p string")
    got = {(r[0], r[1]): r[2] for r in cross_counts(df, "t", "p").collect()}
    assert got == {("v1.0", "actual"): 1, ("v1.0", "b.c"): 1, ("actual", "actual"): 0, ("actual", "b.c"): 1}
    assert cross_counts_wide(df, "t", "p").columns == ["actual", "predicted_actual", "predicted_b.c"]
    halves = spark.createDataFrame([(0.5, 1), (0.25, 1)], "t double, p int")
    assert sorted(r["actual"] for r in cross_counts(halves, "t", "p").collect()) == [0.25, 0.5]


def test_csv_number_columns_accept_missing_tokens_but_no_other_text(spark, tmp):
    # Both files are made up for this test; the second one is deliberately malformed.
    spark.createDataFrame([("id,total\n1,NA\n2,3.5\n3,NaN",)], "value string").coalesce(1).write.text(f"{tmp}/good")
    schema = "id long, total double"
    typed = spark.createDataFrame([], schema).schema
    assert [tuple(r) for r in read_csv(spark, f"{tmp}/good", typed).orderBy("id").collect()] == [(1, None), (2, 3.5), (3, None)]
    spark.createDataFrame([("id,total\n1,many",)], "value string").coalesce(1).write.text(f"{tmp}/bad")
    with pytest.raises(Exception, match="not a number"):
        read_csv(spark, f"{tmp}/bad", typed).collect()
    assert config.LABEL == "price"
