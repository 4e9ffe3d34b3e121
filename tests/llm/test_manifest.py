"""The document manifest against trees built level by level from whole lists."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from farecast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, node string, size string, root string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _levels(nodes):
    """All levels of a tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash(*last[i : i + 8]) for i in range(0, len(last), 8)])
    return levels


def _siblings(levels, i):
    for nodes in levels[:-1]:
        run = nodes[i // 8 * 8 : i // 8 * 8 + 8]
        yield run[: i % 8], run[i % 8 + 1 :]
        i //= 8


def _expected(rows):
    """doc_id -> leaf, subroot, root, proof and the root after a text lost its capitals."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _levels([_leaf(*r[:5]) for r in groups[lang]]) for lang in names}
    top = _levels([trees[lang][-1][0] for lang in names])
    found = {}
    for n, lang in enumerate(names):
        for i, row in enumerate(groups[lang]):
            steps = [*_siblings(trees[lang], i), *_siblings(top, n)]
            text = row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = _leaf(row[0], text, *row[2:5])
            for left, right in steps:
                folded = _hash(*left, folded, *right)
            proof = _hash(*[d for left, right in steps for d in (*left, *right)])
            found[row[0]] = (trees[lang][0][i], trees[lang][-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return found


def _documents(spark, count):
    """Made-up documents in languages of very different size, with nulls and clashing column names."""
    draw = random.Random(count)
    langs = ["en"] * 40 + ["de"] * 5 + [None, "é", "", *(f"x{i}" for i in range(12))]
    texts = [None, "", "No capitals É", "all small"]
    rows = [(i * 7 - 50, draw.choice(texts), draw.choice(langs), draw.choice([None, "web"]), draw.choice([None, 3])) for i in range(count)]
    return rows, spark.createDataFrame([(*r, "a", "b", "c", "d") for r in draw.sample(rows, count)], SCHEMA)


@pytest.mark.parametrize("count, levels", [(1, 4), (9, 4), (700, 4), (700, 1)])
def test_proofs_equal_those_of_whole_trees(spark, count, levels):
    rows, docs = _documents(spark, count)
    found = manifest.audit(docs, manifest.without_capitals(), levels).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _expected(rows) and len(found) == count


def test_a_witness_leads_to_the_root_only_from_its_own_leaf(spark):
    _, docs = _documents(spark, 200)
    found = manifest.manifest(docs).collect()
    assert len({r["root"] for r in found}) == 1
    assert all(manifest.fold(r["leaf"], r["witness"]) == r["root"] for r in found)
    assert manifest.fold(found[0]["leaf"], found[1]["witness"]) != found[0]["root"]


def test_repeated_and_null_ids_are_leaves_of_their_own(spark):
    _, docs = _documents(spark, 20)
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = manifest.manifest(odd).collect()
    assert len(found) == 60 and all(manifest.fold(r["leaf"], r["witness"]) == r["root"] for r in found)


def test_an_empty_table_has_no_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
