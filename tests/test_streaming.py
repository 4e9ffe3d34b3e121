import os

import pytest
from pyspark.sql import functions as F

from farecast import config
from farecast.operators.clean import preprocess_companies, preprocess_shuttles
from farecast.plans.prepare import model_input_table
from farecast.sources.parquet import append_batch, appended_batches, read_complete_parquet, write_parquet
from farecast.streaming.reviews import extend_model_input
from farecast.streaming.workbooks import ingest_workbooks
from tests.workbook_files import workbook

SHUTTLE_NAMES = [f.name for f in config.SHUTTLES_SCHEMA.fields]


def _shuttle(i, kind, company, price="$1,000.00"):
    """A made-up raw shuttle row for the tests."""
    return [i, "Port", kind, "Ion", "V", 2.0, 4 + i % 5, "strict", 3.0, "t" if i % 2 else "f", "f", price, company]


def test_workbook_stream_takes_each_workbook_once_across_a_restart(spark, tmp):
    landing = f"{tmp}/landing"
    os.makedirs(landing)
    batches = [[_shuttle(i, "Model A", 1) for i in range(k * 10, k * 10 + 10)] for k in range(4)]
    for k in range(2):
        with open(f"{landing}/wb{k}.xlsx", "wb") as f:
            f.write(workbook(SHUTTLE_NAMES, batches[k]))
    ingest_workbooks(spark, landing, f"{tmp}/out", f"{tmp}/ckpt", files_per_batch=1)
    for k in range(2, 4):
        with open(f"{landing}/wb{k}.xlsx", "wb") as f:
            f.write(workbook(SHUTTLE_NAMES, batches[k]))
    ingest_workbooks(spark, landing, f"{tmp}/out", f"{tmp}/ckpt", files_per_batch=1)
    ingest_workbooks(spark, landing, f"{tmp}/out", f"{tmp}/ckpt", files_per_batch=1)
    out = spark.read.parquet(f"{tmp}/out")
    assert sorted(r["id"] for r in out.collect()) == list(range(40))


def _land_parquet(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_{name}")
    for f in os.listdir(f"{folder}/_{name}"):
        if f.endswith(".parquet"):
            os.rename(f"{folder}/_{name}/{f}", f"{folder}/{name}.parquet")


def test_review_stream_equals_the_batch_model_input(spark, tmp):
    shuttles = preprocess_shuttles(
        spark.createDataFrame([tuple(_shuttle(i, "A", 100 + i % 3)) for i in range(6)], config.SHUTTLES_SCHEMA)
    )
    companies = preprocess_companies(
        spark.createDataFrame(
            [(100, "90%", "P", 2.0, "t"), (101, "80%", "Q", None, "f"), (100, "90%", "P", 2.0, "t")],
            config.COMPANIES_SCHEMA,
        )
    )
    ts = F.to_timestamp(F.lit("2026-05-01 10:00:00.123456"))
    base = spark.range(60).select(
        (F.col("id") + 1000).alias("review_id"),
        (F.col("id") % 8).alias("shuttle_id"),
        *[F.lit(7.0).alias(c) for c in config.REVIEWS_SCHEMA.names[2:9]],
        F.lit(3).cast("bigint").alias("number_of_reviews"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.lit(0.5)).alias("reviews_per_month"),
        ts.alias("submitted_at"),
        F.when(F.col("id") % 7 == 0, "NA").otherwise(F.lit(" fine ")).alias("review_text"),
    )
    rows = [tuple(r) for r in base.collect()]
    landing = f"{tmp}/landing"
    os.makedirs(landing)
    _land_parquet(spark, rows[:30], config.REVIEWS_SCHEMA, landing, "a")
    extend_model_input(spark, landing, shuttles, companies, f"{tmp}/out", f"{tmp}/ckpt")
    _land_parquet(spark, rows[30:], config.REVIEWS_SCHEMA, landing, "b")
    extend_model_input(spark, landing, shuttles, companies, f"{tmp}/out", f"{tmp}/ckpt")
    streamed = sorted(tuple(r) for r in read_complete_parquet(spark, f"{tmp}/out").collect())
    batch = model_input_table(shuttles, companies, spark.createDataFrame(rows, config.REVIEWS_SCHEMA))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert len(streamed) > 0


def test_batches_extend_a_table_once_and_go_when_it_is_replaced(spark, tmp):
    write_parquet(spark.range(3), f"{tmp}/t")
    assert append_batch(spark.range(3, 5), f"{tmp}/t", "day-1") and append_batch(spark.range(5, 6), f"{tmp}/t", "day-2")
    assert not append_batch(spark.range(3, 5), f"{tmp}/t", "day-1")
    spark.range(9).write.parquet(f"{tmp}/t/_appended/day-3")
    os.remove(f"{tmp}/t/_appended/day-3/_SUCCESS")  # as a write that broke off leaves it
    assert sorted(r["id"] for r in read_complete_parquet(spark, f"{tmp}/t").collect()) == list(range(6))
    assert append_batch(spark.range(6, 7), f"{tmp}/t", "day-3")
    assert sorted(r["id"] for r in read_complete_parquet(spark, f"{tmp}/t").collect()) == list(range(7))
    write_parquet(spark.range(1), f"{tmp}/t")
    assert appended_batches(spark, f"{tmp}/t") == [] and read_complete_parquet(spark, f"{tmp}/t").count() == 1
    with pytest.raises(ValueError, match="batch name"):
        append_batch(spark.range(1), f"{tmp}/t", "../elsewhere")
