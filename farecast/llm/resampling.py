"""Draw documents whose words are distributed like those of a target set.

Texts are read as UTF-8 bytes: one table of 256 bytes lower-cases A-Z and turns what isn't
part of a word into blanks, and splitting gives the words. Runs of neighbouring words are
hashed into buckets by crc32, where each longer run goes on from the hash of the shorter
one. A bucket's gain says how much more frequent it is in the target than in the corpus. A
document's weight is the mean gain of its runs; with random noise added (the Gumbel trick),
the highest scores are a sample without replacement that follows the weights.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm.numbering import numbered

BUCKETS = 10_000
LONGEST = 1  # words in the longest run that counts
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SCORES = "doc_id long, n_features long, weight long, score long, long_enough boolean"

# Digits, a-z and all bytes of non-ASCII characters stay; capitals become small; the rest is blank.
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def split(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text; none for null."""
    for text in texts.cast(pa.binary()):
        yield (text.as_py() or b"").translate(_TABLE).split()


def bucket_counts(words: list[bytes], longest: int = LONGEST) -> Counter[int]:
    """How many runs of 1 to `longest` words fall into each bucket."""
    hashes = list(map(zlib.crc32, words))
    counts = Counter(hashes)
    for size in range(1, longest):
        hashes = [zlib.crc32(word, zlib.crc32(b" ", start)) for start, word in zip(hashes, words[size:])]
        counts.update(hashes)
    buckets: Counter[int] = Counter()
    for value, n in counts.items():
        buckets[value % BUCKETS] += n
    return buckets


def totals(docs: DataFrame, longest: int = LONGEST) -> Counter[int]:
    """Runs in each bucket over all texts: added up within each task first, then a row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for words in split(batch["text"]):
                found.update(bucket_counts(words, longest))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({row["bucket"]: row["n"] for row in rows.collect()})


def bucket_gains(corpus: Counter[int], target: Counter[int]) -> list[int]:
    """1000 times the logarithm of each bucket's share in the target over its share in the corpus, smoothed by one run a bucket."""
    in_corpus, in_target = float(corpus.total() + BUCKETS), float(target.total() + BUCKETS)
    return [math.floor(1000 * math.log((target[b] + 1) * in_corpus / ((corpus[b] + 1) * in_target))) for b in range(BUCKETS)]


def noise(doc_id: int | None, seed: int) -> int:
    """1000 times a Gumbel-distributed number that depends on the document's id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: list[int], longest: int = LONGEST, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features (runs), weight, score and long_enough of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["doc_id"].to_pylist(), split(batch["text"])):
                buckets = bucket_counts(words, longest)
                count = buckets.total()
                weight = sum(gains[b] * n for b, n in buckets.items()) // count if count else 0
                rows.append((doc_id, count, weight, weight + noise(doc_id, seed), len(words) >= least_words))
            if rows:
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.bool_()])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "score", "long_enough"])

    return docs.select("doc_id", "text").mapInArrow(score, SCORES)


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null for those not drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn. Null
    and empty texts have no runs and weigh 0. Scores that tie go by doc_id. An empty target
    favours rare words, and an empty table gives no rows. Other columns don't count.
    """
    gains = bucket_gains(totals(docs, longest), totals(target, longest))
    ranked = numbered(scored(docs, gains, longest, least_words, seed), "long_enough", [F.col("score").desc(), F.col("doc_id")])
    drawn = F.col("long_enough") & (F.col("position") < F.floor(F.col("size") * percent / 100))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("position") + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that are drawn, with all their columns."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")


def document_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents weighed by how much their words are like the benchmark's, and the tenth that is drawn."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return importance_ranks(docs, target)
