"""Importance resampling against the same sums taken over plain lists."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from farecast.llm import resampling

SCHEMA = "doc_id long, text string, position string, size string, rank string"


def _words(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def _buckets(text, longest):
    words = _words(text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(docs, targets, longest, percent):
    corpus = Counter(b for _, text in docs for b in _buckets(text, longest))
    target = Counter(b for text in targets for b in _buckets(text, longest))
    ratio = (corpus.total() + 10_000) / (target.total() + 10_000)
    gain = [math.floor(1000 * math.log((target[b] + 1) / (corpus[b] + 1) * ratio)) for b in range(10_000)]
    rows = {}
    for doc_id, text in docs:
        found = _buckets(text, longest)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    able = sorted((i for i, text in docs if len(_words(text)) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, doc_id in enumerate(able[: len(able) * percent // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of two topics in several scripts, some too short to be drawn."""
    draw = random.Random(11)
    topics = ["alpha Beta-gamma ÉTÉ été 42".split(), "x_y Zulu! 東京 naïve\x00ok".split()]
    made = [" ".join(draw.choices(topics[i % 2], k=draw.randrange(1, 80))) for i in range(400)]
    return [*made, made[0], None, "", " \t.", "word " * 30_000]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 40)])
def test_ranks_equal_those_over_plain_lists(spark, texts, longest, percent):
    docs = list(enumerate(texts))
    targets = [*texts[:40:2], None]
    table = spark.createDataFrame([(*d, "a", "b", "c") for d in docs], SCHEMA).repartition(7)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = resampling.importance_ranks(table, target, percent=percent, longest=longest).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _expected(docs, targets, longest, percent)


def test_the_sample_leans_to_the_target(spark, texts):
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts[:400])], SCHEMA)
    drawn = resampling.resampled(docs, docs.where("doc_id % 2 = 0"), percent=40)
    assert drawn.columns == docs.columns
    ids = [r["doc_id"] for r in drawn.collect()]
    assert sum(i % 2 == 0 for i in ids) > 0.7 * len(ids) > 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.importance_ranks(none, none).collect() == []
    one = spark.createDataFrame([(1, "a " * 20, "", "", ""), (1, "a " * 20, "", "", "")], SCHEMA)
    assert [r["n_features"] for r in resampling.importance_ranks(one, none).collect()] == [20, 20]
