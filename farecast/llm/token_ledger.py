"""Running token totals by source, language and tokenizer version.

Totals are never recounted. Each batch of changes brings signed rows (+1 for a text that
came, -1 for one that went; a revision is one of each), is reduced to one small table of
differences, and is added to the ledger under its batch name. A batch that is committed
again, after a retry or by two writers at once, still counts once.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecast.session import scratch_dir

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"
# The published split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONGEST_BLANK = 500_000  # characters of white space that the split pattern takes at once
_BLANK = re.compile(r"\s+")


def pieces(text: str) -> Iterator[str]:
    """The text itself, unless white space in it is longer than the tokenizer can take: that is cut."""
    start = 0
    for blank in _BLANK.finditer(text) if len(text) > LONGEST_BLANK else ():
        for cut in range(blank.start() + LONGEST_BLANK, blank.end(), LONGEST_BLANK):
            yield text[start:cut]
            start = cut
    yield text[start:]


def token_deltas(changes: DataFrame, ranks_file: str) -> DataFrame:
    """Signed document and token totals of a batch, by source, language and tokenizer.

    `changes` has text, source, lang and sign. The tokenizer's version is its file name.
    Null source and lang are groups of their own; null and empty texts have no tokens; a
    null sign counts nothing. White space of over LONGEST_BLANK characters is counted in
    pieces of that length, each of which has tokens of its own. The rank file is read once, on the driver, and sent along.
    """
    with open(ranks_file, "rb") as lines:
        ranks = lines.read()
    version = os.path.basename(ranks_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        encoder = tiktoken.Encoding(version, pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        for batch in batches:
            signs = batch["sign"].cast(pa.int64()).fill_null(0).to_pylist()
            tokens = [s * sum(len(encoder.encode_ordinary(piece)) for piece in pieces(t.as_py())) if s and t.is_valid else 0 for s, t in zip(signs, batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["source"], batch["lang"], pa.array([version] * len(signs)), pa.array(signs, pa.int64()), pa.array(tokens, pa.int64())], ["source", "lang", "tokenizer", "documents", "tokens"])

    counted = changes.select("text", "source", "lang", "sign").mapInArrow(count, DELTAS)
    return counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _entries(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(f"batch string, attempt string, {DELTAS}").parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"batch string, attempt string, {DELTAS}")


def commit_batch(deltas: DataFrame, ledger: str, batch: str) -> bool:
    """Add a batch's differences to the ledger; False, with nothing computed, if it is already there.

    The differences, one row per source, language and tokenizer, become one file, so a
    reader sees all of a batch or none of it.
    """
    spark = deltas.sparkSession
    if _entries(spark, ledger).where(F.col("batch") == batch).head(1):
        return False
    entry = deltas.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "documents", "tokens")
    entry.repartition(1).write.mode("append").parquet(ledger)
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current totals per source, language and tokenizer; of a batch written twice, one writing counts."""
    entries = _entries(spark, ledger)
    first = F.min("attempt").over(Window.partitionBy("batch"))
    once = entries.withColumn("first", first).where("attempt = first")
    return once.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def totals_after(batches: dict[str, DataFrame], ranks_file: str, ledger: str | None = None) -> DataFrame:
    """Commit named batches of changes in turn and return the totals they lead to."""
    spark = next(iter(batches.values())).sparkSession
    ledger = ledger or scratch_dir(spark, "tokens")
    for name, changes in batches.items():
        commit_batch(token_deltas(changes, ranks_file), ledger, name)
    return token_totals(spark, ledger)
