"""Continuous ingestion of spreadsheet workbooks landing in a folder.

The folder is read with the streaming ``binaryFile`` source; each new workbook
is decoded on an executor and its rows are appended to a Parquet table by the
file sink. The source's log in the checkpoint records which files were taken,
and the sink's log records which output files were committed, so a stop and
restart neither loses nor repeats a workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farecast import config
from farecast.sources.workbooks import decode_binary_files

# The fixed schema of Spark's binaryFile source; a stream must declare it.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def workbook_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType = config.SHUTTLES_SCHEMA,
    files_per_batch: int = 8,
    glob: str = "*.xlsx",
) -> DataFrame:
    """Streaming rows of the first sheet of every workbook that lands in ``landing_dir``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )
    return decode_binary_files(files, schema)


def ingest_workbooks(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    schema: T.StructType = config.SHUTTLES_SCHEMA,
    files_per_batch: int = 8,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Append the rows of new workbooks to the Parquet table at ``out_dir``.

    With ``until_caught_up`` the query takes every workbook present now and
    stops; otherwise it keeps running and the caller owns the handle.
    """
    writer = (
        workbook_stream(spark, landing_dir, schema, files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start(out_dir)
        query.awaitTermination()
        return query
    return writer.start(out_dir)
