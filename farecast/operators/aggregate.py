"""Grouped report aggregates: per-group means, cross counts and report positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecast.session import checkpoint_dir

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# The wide form has a column per predicted label; refuse more than this.
MAX_LABELS = 10_000


def _q(name: str) -> str:
    return f"`{name}`"


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric and boolean columns, in table order."""
    return [
        f.name
        for f in df.schema.fields
        if f.name not in exclude and isinstance(f.dataType, (*_NUMERIC, T.BooleanType))
    ]


def _as_mean_input(df: DataFrame, name: str):
    c = F.col(_q(name)).cast("double")
    # Floating NaN counts as missing, like null.
    return F.nanvl(c, F.lit(None).cast("double"))


def group_means(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Mean of every numeric and boolean column per non-null ``key`` value.

    Booleans count as 1 and 0, nulls and NaN are skipped per column, and a group
    with no value gives null. Output names equal input names. The aggregate is a
    partial (map-side) plus final hash aggregation, so a hot key costs no more
    than any other.
    """
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=[key])
    return (
        df.where(F.col(_q(key)).isNotNull())
        .groupBy(F.col(_q(key)))
        .agg(*[F.avg(_as_mean_input(df, c)).alias(c) for c in cols])
    )


def _label_pairs(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """The two label columns where both have a value, whole numbers as bigint and others in their own type."""
    columns = []
    for name, source in (("actual", actual), ("predicted", predicted)):
        whole = isinstance(df.schema[source].dataType, T.IntegralType)
        columns.append((F.col(_q(source)).cast("bigint") if whole else F.col(_q(source))).alias(name))
    return df.select(*columns).where("actual is not null and predicted is not null")


def cross_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Long confusion table (actual, predicted, n) over pairs with no null.

    Every combination of an observed actual and an observed predicted label is
    present, with n = 0 where the pair never occurs: the result is by definition as
    large as the two label lists multiplied.
    """
    counts = _label_pairs(df, actual, predicted).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    cells = counts.select("actual").distinct().crossJoin(counts.select("predicted").distinct())
    return cells.join(counts, ["actual", "predicted"], "left").select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def cross_counts_wide(df: DataFrame, actual: str, predicted: str, prefix: str = "predicted_") -> DataFrame:
    """Confusion matrix: one row per observed actual label, one count column per predicted label.

    Columns are named ``prefix + label`` in ascending label order; an unseen
    combination is 0, never null.
    """
    pairs = _label_pairs(df, actual, predicted)
    labels = [r["predicted"] for r in pairs.select("predicted").distinct().orderBy("predicted").limit(MAX_LABELS + 1).collect()]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct predicted labels")
    if not labels:
        return pairs.select("actual")
    return pairs.groupBy("actual").agg(*[F.count(F.when(F.col("predicted") == F.lit(v), 1)).alias(f"{prefix}{v}") for v in labels])


def with_positions(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Add 1-based positions in ascending order of ``order_by`` (distinct keys).

    Avoids a single-partition window: rows are range-sorted across partitions and
    checkpointed, each partition's size is counted, and a row's position is the
    rows before its partition plus its offset inside it.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(_q(c)).asc() for c in order_by]).checkpoint(eager=True)
    tagged = ordered.withColumn("_rowid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_rowid"), 33)
    sizes = sorted(
        (r["p"], r["n"]) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = {}, 0
    for p, n in sizes:
        offsets[p] = total
        total += n
    if offsets:
        offset = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])[part]
    else:
        offset = F.lit(0)
    within = F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))
    return tagged.withColumn(name, (offset + within + 1).cast("bigint")).drop("_rowid")
