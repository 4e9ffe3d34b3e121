"""Mix sources of documents to target weights by repeating or thinning their documents.

Everything here is a DataFrame expression: sizes per source are summed, targets follow
from them in closed form, and each document's number of copies is the whole part of its
source's rate plus one copy drawn with the remaining fraction as its probability. The
draw is a hash of the document's id, so reruns agree and lost tasks repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecast.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Number of words; 0 for null, empty and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, from rows of source and size.

    Sources in code-point order (null is a source and comes last) get `weights` in turn.
    Together they get `share` of all words, divided by weight, but none gets more than
    `most` times its own size; what it can't use goes to the others by weight. With the
    sources sorted by size over weight, those that reach their limit come first, so the
    level for the rest is one running sum away. One row per source reaches these windows.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    turn = F.row_number().over(by_fill)
    filled = per_source.withColumn("weight", weight).withColumn("level", level).withColumn("limit", limit).withColumn("turn", turn)
    # The first source that stays below its limit sets the level for itself and all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("turn", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return filled.select("source", "source_size", target.alias("target"))


def copies_of(doc_id: Column, rate: Column, seed: int = 0) -> Column:
    """floor(rate) copies, and one more with probability rate - floor(rate), by a hash of the id."""
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(2**53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def plan_copies(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies and taken.

    The texts are read once: their sizes are stored in the checkpoint folder, and both the
    sums and the join use those. A source of any size is summed before the shuffle, and
    adaptive execution may split its side of the join. Sources without words, and documents
    of a table without words, get no copies. Rows with equal ids share one draw.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    goals = source_targets(sizes, **targets).withColumnRenamed("source", "goal_source")
    joined = sizes.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).drop("goal_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return joined.withColumn("copies", copies_of(F.col("doc_id"), rate, seed)).withColumn("taken", F.col("copies") * F.col("size"))


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: each document's row as often as planned, numbered by `copy` from 1.

    All columns of `docs` stay; a column named copy is replaced. Ids must be unique.
    """
    plan = plan_copies(docs, seed, **targets).where("copies > 0").select(F.col("doc_id").alias("planned_id"), F.sequence(F.lit(1), "copies").alias("numbers"))
    kept = docs.drop("copy").join(plan, docs["doc_id"] == plan["planned_id"])
    return kept.select(*[docs[c] for c in docs.columns if c != "copy"], F.explode(plan["numbers"]).alias("copy"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each document, and how near each source comes to its target."""
    plan = plan_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
