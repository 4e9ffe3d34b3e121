"""Equi-joins that keep both key columns and make clashing names unique.

Hot keys need nothing here: adaptive execution splits their shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def suffix_clashes(left: DataFrame, right: DataFrame, suffixes: tuple[str, str] = ("_x", "_y")):
    """Rename columns present on both sides with the given suffixes, as pandas' merge does."""
    clash = set(left.columns) & set(right.columns)
    if not clash:
        return left, right, {}
    lmap = {c: (c + suffixes[0] if c in clash else c) for c in left.columns}
    rmap = {c: (c + suffixes[1] if c in clash else c) for c in right.columns}
    if len(set(lmap.values()) | set(rmap.values())) != len(lmap) + len(rmap):
        raise ValueError(f"suffixes {suffixes} do not make the column names of the join unique")
    left = left.select(*[F.col(_q(c)).alias(n) for c, n in lmap.items()])
    right = right.select(*[F.col(_q(c)).alias(n) for c, n in rmap.items()])
    return left, right, {"left": lmap, "right": rmap}


def inner_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    null_safe: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner equi-join: left's columns, then right's, both keys included.

    Columns present on both sides get ``suffixes``. Null keys match nothing unless ``null_safe``.
    """
    for side, df, key in (("left", left, left_on), ("right", right, right_on)):
        if key not in df.columns:
            raise KeyError(f"{side} side has no join column '{key}'")
    left, right, renames = suffix_clashes(left, right, suffixes)
    if renames:
        left_on, right_on = renames["left"][left_on], renames["right"][right_on]
    l, r = left.alias("l"), right.alias("r")
    lkey, rkey = F.col(f"l.{_q(left_on)}"), F.col(f"r.{_q(right_on)}")
    joined = l.join(r, lkey.eqNullSafe(rkey) if null_safe else lkey == rkey)
    return joined.select(*[F.col(f"l.{_q(c)}") for c in left.columns], *[F.col(f"r.{_q(c)}") for c in right.columns])
