"""Number the rows of a table in a given order without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecast.session import scratch_dir
from farecast.sources.parquet import read_complete_parquet, write_parquet


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read back, so later steps don't repeat the work behind them."""
    path = write_parquet(rows, scratch_dir(rows.sparkSession, name))
    return read_complete_parquet(rows.sparkSession, path)


def numbered(rows: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """The rows with `position`, from 0 in `order` among those with an equal `group`, and `size`, their number.

    Rows are sorted by group and order across all tasks, so a group of any size is spread
    over as many tasks as it needs. Only one count per task and group is added up. `group`
    must not be null; rows that tie in `order` are numbered in any order.
    """
    keys = [group, *order]
    ordered = stored(rows, "rows").repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered").withColumn("task", F.shiftright("place", 33))
    counts = placed.groupBy(group, "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(group).orderBy("task"))
    starts = counts.select(group, "task", (so_far - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy(group)).alias("size"))
    return placed.join(starts, [group, "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "task", "shift")
