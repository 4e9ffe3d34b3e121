"""Texts with rare shingles in common are only compared in full if short sketches leave a link possible."""

import random

import numpy as np
import pytest

from farecast.llm import jaccard_join


def _texts():
    """Made-up texts of random words: 40 that share a passage, then 6 of them again with a few words changed."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    passage = draw.choices(words, k=60)
    texts = [[*draw.choices(words, k=100), *passage, *draw.choices(words, k=40)] for _ in range(40)]
    return [" ".join(t) for t in [*texts, *[["new", *t[:-2], "end"] for t in texts[:6]]]]


@pytest.mark.parametrize("few", [2, 64])
def test_a_copied_passage_alone_makes_no_family(spark, few, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    compared = []
    exact = jaccard_join.exact_links
    monkeypatch.setattr(jaccard_join, "exact_links", lambda members, p: compared.append(members.count()) or exact(members, p))
    table = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(table, percent=80, width=5).collect()}
    assert groups == {i: i - 40 if i >= 40 else i for i in range(46)}
    if few == 64:  # otherwise the passage counts as common, and its texts stay together
        assert compared == [12]


def test_sketches_never_rule_out_a_link():
    draw = np.random.default_rng(3)
    ruled_out = 0
    for _ in range(2000):
        size, changed = draw.integers(1, 300), draw.integers(0, 60)
        one = draw.integers(1, 1 << 62, size).astype(np.uint64)
        other = np.unique(np.concatenate([one[changed:], draw.integers(1, 1 << 62, draw.integers(0, 60)).astype(np.uint64)]))
        one = np.unique(one)
        if not len(other):
            continue
        common = len(np.intersect1d(one, other))
        near = jaccard_join.may_link((len(one), len(other)), (jaccard_join.sketch(one), jaccard_join.sketch(other)), 80)
        assert near or 100 * common < 80 * (len(one) + len(other) - common)
        ruled_out += not near
    assert ruled_out > 500
