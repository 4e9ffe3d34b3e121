"""Turn dialogues into training text once for every participant.

Each speaker of a dialogue in turn becomes the assistant; everyone else appears as a
named user, and only the assistant's own words are marked for training. One row per
shown message keeps long dialogues in many small rows; a rendered dialogue is its
`rendered` column joined in order of `position`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NARRATOR = "system"


def shown(text: Column) -> Column:
    """Message text with anything that looks like a turn marker broken up; null is empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Every dialogue as seen by each of its speakers.

    `turns` has conv_id, turn, role (who speaks) and text; other columns are ignored.
    Returned per speaker and message: conv_id, perspective, position (from 1), turn, role
    (assistant, user or system), name (of a user), rendered, char_start and char_end of the
    rendered message within the dialogue, train_start and train_end of the part to learn
    (null unless the speaker is the perspective).

    System messages stay system messages and have no perspective of their own. Messages
    without a role are shown as user "unknown" and have none either, so a dialogue with
    only such messages gives no rows. Repeated turns all stay, ordered by turn (null
    first), role and text. A null conv_id belongs to no dialogue and gives no rows.
    """
    turns = turns.select("conv_id", "turn", F.col("role").alias("speaker"), shown(F.col("text")).alias("content"))
    speakers = turns.where(F.col("speaker") != NARRATOR).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("speaker") == NARRATOR, NARRATOR).otherwise("user")
    name = F.when(F.col("role") == "user", shown(F.coalesce("speaker", F.lit("unknown"))))
    head = F.concat(F.lit("<|"), F.col("role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("|>\n"))
    order = Window.partitionBy("conv_id", "perspective").orderBy("turn", "speaker", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    views = turns.join(speakers, "conv_id").withColumn("role", role).withColumn("name", name).withColumn("head", head)
    views = views.withColumn("rendered", F.concat("head", "content", F.lit("<|end|>\n")))
    views = views.withColumn("position", F.row_number().over(order)).withColumn("char_end", F.sum(F.length("rendered")).over(so_far))
    start = F.col("char_end") - F.length("rendered")
    learn = F.when(F.col("role") == "assistant", start + F.length("head"))
    return views.select(
        "conv_id", "perspective", "position", "turn", "role", "name", "rendered", start.alias("char_start"), "char_end",
        learn.alias("train_start"), (learn + F.length("content") + len("<|end|>")).alias("train_end"),
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations, rendered from the side of each of their speakers."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
