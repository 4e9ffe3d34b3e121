"""Parquet tables that are replaced as a whole, or extended by batches that readers see whole or not at all.

A table is a folder as Spark writes it. Batches that extend it later lie in folders of their
own inside it, each with its own success marker, so replacing the table removes them too.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from farecast.sources import fs

APPENDED = "_appended"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` to a Parquet folder, by default replacing whatever was there, appended batches included.

    Spark writes through its commit protocol and marks a finished write with a
    success file; :func:`read_complete_parquet` refuses folders without one.
    """
    df.write.mode(mode).parquet(path)
    return path


def append_batch(df: DataFrame, path: str, name: str) -> bool:
    """Extend the table at ``path`` by one batch; False when a batch of that name is already in it.

    A batch counts from the moment its write is finished. A write that broke off is
    repeated under the same name, so a batch that is sent again never counts twice.
    """
    if not re.fullmatch(r"[A-Za-z0-9-]+", name):
        raise ValueError(f"batch name {name!r} may only hold letters, digits and hyphens")
    folder = f"{path.rstrip('/')}/{APPENDED}/{name}"
    if fs.is_complete(df.sparkSession, folder):
        return False
    df.write.mode("overwrite").parquet(folder)
    return True


def appended_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete batches that extend the table at ``path``."""
    found = fs.glob(spark, f"{path.rstrip('/')}/{APPENDED}/*/{fs.SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{fs.SUCCESS_MARKER}") for marker in found]


def read_complete_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table only if its write finished, with the complete batches that extend it."""
    if not fs.is_complete(spark, path):
        raise FileNotFoundError(f"no completely written table at {path}")
    return spark.read.parquet(path, *appended_batches(spark, path))
