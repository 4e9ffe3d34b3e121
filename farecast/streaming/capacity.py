"""Mean passenger capacity per shuttle type, kept current while shuttles stream in.

The running sum and count per type live in Spark's state store, checkpointed
with the query, so a restart resumes from the saved state. After every
micro-batch the complete per-type result is written as a numbered snapshot;
readers take the greatest completely written snapshot. A replayed batch
rewrites its own snapshot with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farecast import config
from farecast.functions.text import null_missing_tokens
from farecast.operators.clean import preprocess_shuttles
from farecast.sources import fs

_SNAPSHOT_DIGITS = 12


def shuttle_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Streaming raw shuttles from Parquet files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(config.SHUTTLES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def running_capacity(shuttles: DataFrame) -> DataFrame:
    """Streaming aggregate: mean passenger capacity per non-null cleaned shuttle type."""
    cleaned = preprocess_shuttles(null_missing_tokens(shuttles))
    return (
        cleaned.where(F.col("shuttle_type").isNotNull())
        .groupBy("shuttle_type")
        .agg(F.avg(F.col("passenger_capacity").cast("double")).alias("passenger_capacity"))
    )


def keep_capacity_current(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 8,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Run the per-type capacity aggregate, writing a complete snapshot after each batch."""
    base = out_dir.rstrip("/")

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{batch_id:0{_SNAPSHOT_DIGITS}d}")

    writer = (
        running_capacity(shuttle_stream(spark, landing_dir, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def latest_capacity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest completely written capacity snapshot."""
    base = out_dir.rstrip("/")
    snapshots = [d for d in fs.list_dirs(spark, base) if d.isdigit() and fs.is_complete(spark, f"{base}/{d}")]
    if not snapshots:
        raise FileNotFoundError(f"no complete capacity snapshot under {out_dir}")
    return spark.read.parquet(f"{base}/{max(snapshots)}")
