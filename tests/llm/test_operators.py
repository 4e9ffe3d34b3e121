"""Training-data operators against brute force, round trips and planted cases, odd rows included."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farecast.llm import chat, decontaminate, embedding_dups, jaccard_join, licenses, mixing, quality, substring_dedup, suffix_dedup, token_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns whose names the operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, size string, copy string, block string"


def _table(spark, texts, first=0):
    rows = [(first + i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, with runs of one word, nulls, blanks and a very long one."""
    draw = random.Random(4)
    passages = [" ".join(draw.choice(["ab", "Cd", "e", "é", "fgh"]) for _ in range(draw.randrange(5, 60))) for _ in range(12)]
    made = ["  ".join(draw.choice(passages) for _ in range(draw.randrange(1, 5))) for _ in range(80)]
    return [*made, made[0], made[0], None, "", " \n", "one", "One", "two words", "ha " * 40, "ha " * 90, " ".join(made)]


def _covered(items, width, first, own):
    gone = [False] * len(items)
    for i in range(len(items) - width + 1):
        if first[items[i : i + width]] < own:
            gone[i : i + width] = [True] * width
    return gone


def _first_starts(all_items, width):
    first = {}
    for own, items in all_items:
        for i in range(len(items) - width + 1):
            first.setdefault(items[i : i + width], own)
    return first


def test_repeated_words_match_brute_force(spark, texts):
    split = [(i, tuple(WORD.findall(t or ""))) for i, t in enumerate(texts)]
    first = _first_starts(split, 13)
    want = {}
    for own, words in split:
        gone = _covered(words, 13, first, own)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[own] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in substring_dedup.dedup_digest(_table(spark, texts)).collect()}
    assert got == want
    cut = {r[0]: r[1] for r in substring_dedup.without_repeats(_table(spark, texts)).collect()}
    assert all(hashlib.sha256(" ".join(WORD.findall(t or "")).encode()).hexdigest() == want[i][2] for i, t in cut.items())


def test_repeated_bytes_match_brute_force(spark, texts):
    split = [(i, (t or "").encode()) for i, t in enumerate(texts)]
    first = _first_starts(split, 50)
    want = {}
    for own, data in split:
        gone = _covered(data, 50, first, own)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[own] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in suffix_dedup.dedup_digest(_table(spark, texts)).collect()} == want


def test_suffix_arrays_are_sorted():
    draw = random.Random(1)
    for letters in (b"a", b"ab", b"abcd"):
        for _ in range(300):
            text = bytes(draw.choice(letters) for _ in range(draw.randrange(40)))
            assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def _groups(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("percent,largest,comparisons", [(90, None, None), (60, None, 0), (60, 500, None), (80, 500, 0)])
def test_jaccard_groups_match_brute_force(spark, texts, percent, largest, comparisons, monkeypatch):
    if comparisons is not None:  # every family is narrowed by rare shingles
        monkeypatch.setattr(jaccard_join, "COMPARISONS", comparisons)
    if largest:  # families this small are divided around pivots first
        exact = jaccard_join.exact_links
        monkeypatch.setattr(jaccard_join, "exact_links", lambda members, p: exact(members, p, largest))
    sets = {}
    lower = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    for i, t in enumerate(texts):
        words = tuple(WORD.findall((t or "").translate(lower)))
        sets[i] = {words[k : k + 3] for k in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), g) for i, g in _groups(links, sets).items()}
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.similar_groups(_table(spark, texts), percent).collect()} == want


def test_no_task_gets_a_whole_family_of_near_copies(spark):
    draw = np.random.default_rng(12)
    base = draw.integers(1, 1 << 62, 200).astype(np.uint64)
    sets = {}
    for i in range(300):  # most are linked with each other, some only with a few or none
        own = base.copy()
        changed = draw.choice(200, 4 if i % 10 else draw.integers(5, 12), replace=False)
        own[changed] = draw.integers(1, 1 << 62, len(changed)).astype(np.uint64)
        sets[i] = np.unique(own)
    members = spark.createDataFrame([(1, i, len(s), s.tobytes()) for i, s in sets.items()], "family long, doc_id long, n_shingles long, shingles binary")
    common = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a in sets for b in sets if a < b}
    want = _groups([p for p, n in common.items() if 100 * n >= 90 * (len(sets[p[0]]) + len(sets[p[1]]) - n)], sets)
    assert 1 < len(set(want.values())) < 30
    assert _groups(map(tuple, jaccard_join.exact_links(members, 90, 20_000).collect()), sets) == want
    tasks = jaccard_join.divided(members, 90, 20_000)[1].groupBy("family").agg(F.sum("n_shingles")).collect()
    assert tasks and max(r[1] for r in tasks) < 25_000


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dups, "CROWD", 7)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(20, 64))
    rows = [(i, (base[i % 20] + draw.normal(size=64) * draw.choice([0, 0.05, 0.13])).tolist(), i % 20 % 3) for i in range(300)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, [1.0] * 64, None)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:300]}
    links = [(a, b) for a in units for b in units if a < b and a % 20 % 3 == b % 20 % 3 and units[a] @ units[b] >= 0.98]
    groups = _groups(links, [r[0] for r in rows])
    want = {i: (sum(i in link for link in links), groups[i], groups[i] == i) for i in groups}
    got = embedding_dups.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("off_centre", [0, 0.7, 0.99])
def test_few_links_at_the_threshold_are_missed_among_millions(off_centre):
    draw = np.random.default_rng(8)
    around = draw.normal(size=(4000, 64))
    around[:, 0] = 0
    vectors = around / np.linalg.norm(around, axis=1, keepdims=True) * (1 - off_centre**2) ** 0.5
    vectors[:, 0] = off_centre
    codes = embedding_dups.learn_codes(vectors[:2000], 10_000_000, 0.98)
    one, other = embedding_dups.pairs_at(vectors[2000:], 0.98, draw)
    assert np.allclose((one * other).sum(axis=1), 0.98) and codes[2] >= 22
    met = (embedding_dups.table_keys(one, codes) == embedding_dups.table_keys(other, codes)).any(axis=1)
    assert met.mean() > 0.992


def test_leaks_are_found_up_to_the_edit_budget(spark):
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdefghilmnorstu") for _ in range(draw.randrange(2, 9))) for _ in range(400)]
    items = [" ".join(draw.choice(words) for _ in range(20)) for _ in range(10)]
    rows, want = [], {}
    for i in range(60):
        copy = list(items[i % 10])
        for _ in range(draw.randrange(len(copy) // 10 + 1)):
            copy[draw.randrange(len(copy))] = draw.choice(["", "#", "zz"[:1]])
        around = " ".join(draw.choice(words) for _ in range(40))
        rows.append(around + " " + "".join(copy).upper() + " " + around)
        want[i] = i % 10
    clean = [" ".join(draw.choice(words) for _ in range(80)) for _ in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "the"), (None, items[0])], "item_id long, text string")
    table = _table(spark, [*rows, *clean, None, ""])
    found = decontaminate.benchmark_leaks(table, benchmark).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == want and len(found) == 60
    assert decontaminate.without_leaks(table, benchmark).count() == 42


def test_mix_reaches_targets_and_repeats_itself(spark):
    table = _table(spark, ["word " * (1 + i % 30) for i in range(3000)] + [None, ""])
    rows = mixing.plan_copies(table).collect()
    assert rows and sorted(rows) == sorted(mixing.plan_copies(table).collect())
    sources = {r["source"]: [r["source_size"], r["target"], 0] for r in rows}
    for r in rows:
        sources[r["source"]][2] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    total = sum(s[0] for s in sources.values())
    assert sum(s[1] for s in sources.values()) == pytest.approx(1.5 * total)
    assert all(s[1] <= 2 * s[0] + 1e-6 and abs(s[2] - s[1]) < 0.1 * s[1] for s in sources.values())
    mixed = mixing.mix_sources(table)
    assert mixed.count() == sum(r["copies"] for r in rows) and "size" in mixed.columns


def test_quality_is_learned_and_scores_every_text(spark):
    draw = random.Random(6)
    good = [" ".join(draw.choice(["the", "cat", "sat", "down", "here"]) for _ in range(30)) for _ in range(200)]
    table = _table(spark, [g if i % 2 else g.replace(" ", "$$$ ") for i, g in enumerate(good)] + [None, ""])
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(table, quality.quality_model(table, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(200)) >= 196
    assert len(scores) == 202 and scores[200] == scores[201]
    assert quality.quality_model(table, labels.limit(0)) is None


def test_licences_are_named_and_ordinary_text_is_not(spark):
    plain = ["The ship left the port at noon.\nNobody saw it again."] * 30
    notes = ["Some text.\n" + group[0] for group in licenses.TEMPLATES.values()]
    found = licenses.license_notices(_table(spark, [*plain, *notes, None, ""])).collect()
    assert {r["doc_id"]: (r["paragraph"], r["family"]) for r in found} == {30 + i: (1, f) for i, f in enumerate(licenses.TEMPLATES)}


def test_wrapped_licence_notices_are_found_once(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    narrow = "Permission is hereby\ngranted, free of charge,\nto any person obtaining\na copy of this software\nand associated\ndocumentation files."
    plain = ["The ship left the port at noon.\nNobody saw it again."] * 30
    notes = ["A tool.\n\n" + note + "\n\nThe end." for note in (gpl, bsd, narrow, "# " + gpl.replace("\n", "\n# "))]
    found = licenses.license_notices(_table(spark, [*plain, *notes])).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(30, 2, "gpl"), (31, 2, "bsd"), (32, 2, "mit"), (33, 2, "gpl")]


def test_licences_are_never_taken_for_others(spark):
    named = {
        "Licensed under CC BY 4.0.": "cc-by",
        "This article is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation.": "lgpl",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published": "agpl",
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above": "isc",
        "Released under CC0 1.0 Universal.": "cc0",
        # Licences without templates stay unknown.
        "Licensed under CC BY-NC-SA 4.0.": None,
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": None,
        "This program is free software; you can redistribute it and/or modify it under the terms of the Artistic License.": None,
        "Licensed under the Academic Free License, Version 3.0.": None,
    }
    plain = ["The ship left the port at noon.\nNobody saw it again."] * 30
    found = licenses.license_notices(_table(spark, [*plain, *named])).collect()
    assert {r["doc_id"]: r["family"] for r in found} == {30 + i: f for i, f in enumerate(named.values()) if f}


def test_every_speaker_becomes_the_assistant_once(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 3, None, "?"), (2, 0, None, "alone")]
    views = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["perspective"]) for r in views} == {(1, "ann"), (1, "bob")}
    own = sorted((r for r in views if r["perspective"] == "ann"), key=lambda r: r["position"])
    assert [(r["role"], r["name"]) for r in own] == [("system", None), ("assistant", None), ("user", "bob"), ("user", "unknown")]
    whole = "".join(r["rendered"] for r in own)
    assert whole[own[1]["train_start"] : own[1]["train_end"]] == "Hi < |end|><|end|>"
    assert whole.count("<|end|>") == 4 and own[-1]["char_end"] == len(whole)


def test_token_batches_count_once(spark, tmp):
    ranks = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.isfile(ranks):
        pytest.skip("no tokenizer files")
    rows = spark.createDataFrame([("a b c", "s", "en", 1), ("a b", "s", "en", 1), (None, None, None, 1)], "text string, source string, lang string, sign int")
    gone = rows.where("text = 'a b'").withColumn("sign", F.lit(-1))
    assert token_ledger.commit_batch(token_ledger.token_deltas(rows, ranks), f"{tmp}/ledger", "first")
    assert token_ledger.commit_batch(token_ledger.token_deltas(gone, ranks), f"{tmp}/ledger", "second")
    assert not token_ledger.commit_batch(token_ledger.token_deltas(gone, ranks), f"{tmp}/ledger", "second")
    totals = {r["source"]: (r["documents"], r["tokens"]) for r in token_ledger.token_totals(spark, f"{tmp}/ledger").collect()}
    assert totals == {"s": (1, 3), None: (1, 0)}


def test_empty_tables_give_empty_results(spark):
    table = _table(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.dedup_digest(table), suffix_dedup.dedup_digest(table), jaccard_join.similar_groups(table),
        decontaminate.benchmark_leaks(table, benchmark), mixing.plan_copies(table), quality.quality_scores(table, None),
        licenses.license_notices(table),
    ):
        assert result.count() == 0
