"""Extending the stored model input table as reviews arrive.

Each micro-batch of reviews is joined to the cleaned shuttles and companies and
filtered for complete rows exactly as the batch preparation does, then added to the
same table as one batch. Batches are named by the stream's checkpoint and their number
in it, so one that is replayed after a stop is recognised and counts once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farecast import config
from farecast.plans.prepare import model_input_table
from farecast.sources import fs
from farecast.sources.parquet import append_batch, write_parquet


def review_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Streaming reviews from Parquet files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(config.REVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def extend_model_input(
    spark: SparkSession,
    landing_dir: str,
    shuttles: DataFrame,
    companies: DataFrame,
    model_input: str,
    checkpoint: str,
    files_per_batch: int = 8,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Add the rows of newly arrived reviews to the table stored at ``model_input``.

    ``shuttles`` and ``companies`` are the cleaned tables (read from storage). Where no
    table is stored yet, an empty one is started. Readers use
    :func:`farecast.sources.parquet.read_complete_parquet` and see whole batches only.
    Preparing the table anew removes the added rows: stream into it with a new checkpoint then.
    """
    if not fs.is_complete(spark, model_input):
        no_reviews = spark.createDataFrame([], config.REVIEWS_SCHEMA)
        write_parquet(model_input_table(shuttles, companies, no_reviews).limit(0), model_input)
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def add(reviews: DataFrame, number: int) -> None:
        append_batch(model_input_table(shuttles, companies, reviews), model_input, f"{stream}-{number:012d}")

    writer = review_stream(spark, landing_dir, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
