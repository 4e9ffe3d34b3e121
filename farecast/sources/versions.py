"""Versioned datasets: each save goes to a new folder named by the UTC save time.

Version names sort as text in save order. A save never touches an existing
version, and "latest" means the greatest version whose write completed, so a
half-written version is never loaded.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.sources import fs

_VERSION_FORMAT = "%Y-%m-%dT%H.%M.%S.%fZ"
_VERSION_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}\.\d{2}\.\d{2}\.\d{6}Z$")


class VersionExistsError(FileExistsError):
    """A save named a version that already exists."""


def version_name(when: dt.datetime | None = None) -> str:
    """Sortable UTC text of a save time, e.g. ``2026-01-05T10.00.00.000000Z``."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return when.astimezone(dt.timezone.utc).strftime(_VERSION_FORMAT)


def _parse(name: str) -> dt.datetime:
    return dt.datetime.strptime(name, _VERSION_FORMAT).replace(tzinfo=dt.timezone.utc)


def list_versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[str]:
    """Version names under ``root`` in ascending order."""
    names = [n for n in fs.list_dirs(spark, root) if _VERSION_PATTERN.match(n)]
    if complete_only:
        names = [n for n in names if fs.is_complete(spark, f"{root.rstrip('/')}/{n}")]
    return sorted(names)


def save_version(df: DataFrame, root: str, version: str | None = None, fmt: str = "parquet") -> str:
    """Save ``df`` as a new version under ``root`` and return its name.

    Without a name, the current UTC time is used, moved forward past any existing
    version so that the new one sorts last. Naming an existing version raises
    :class:`VersionExistsError` and leaves it unchanged.
    """
    spark = df.sparkSession
    existing = list_versions(spark, root, complete_only=False)
    if version is None:
        name = version_name()
        if existing and name <= existing[-1]:
            name = version_name(_parse(existing[-1]) + dt.timedelta(microseconds=1))
    else:
        if not _VERSION_PATTERN.match(version):
            raise ValueError(f"version name {version!r} is not a UTC save-time name")
        name = version
    path = f"{root.rstrip('/')}/{name}"
    if name in existing or fs.exists(spark, path):
        raise VersionExistsError(f"version {name} already exists under {root}")
    df.write.mode("errorifexists").format(fmt).save(path)
    return name


def load_version(spark: SparkSession, root: str, version: str | None = None, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Load one version, the latest complete one by default: (name, table)."""
    if version is None:
        versions = list_versions(spark, root)
        if not versions:
            raise FileNotFoundError(f"no completely saved version under {root}")
        version = versions[-1]
    path = f"{root.rstrip('/')}/{version}"
    if not fs.is_complete(spark, path):
        raise FileNotFoundError(f"version {version} under {root} is not completely saved")
    return version, spark.read.format(fmt).load(path)


def load_all_versions(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every complete version stacked, with ``version`` first and ``latest`` last."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no completely saved version under {root}")
    newest = versions[-1]
    frames = [
        load_version(spark, root, v, fmt)[1].select(F.lit(v).alias("version"), "*", F.lit(v == newest).alias("latest"))
        for v in versions
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
