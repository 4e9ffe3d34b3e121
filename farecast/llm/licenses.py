"""Find licence notices in texts: a paragraph classifier proposes, templates confirm.

A logistic regression over hashed word pairs and single words, trained on variations of
short licence notices and on ordinary paragraphs, gives each paragraph a probability for
every licence family and for "unknown", which is calibrated on notices of licences that the
classifier never saw. A notice counts only if it is also near enough to a template of the
proposed family and says what sets that family apart: a licence without templates here stays
unknown. Notices are often wrapped, so neighbouring lines are also judged together, up to the
length of the longest template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm.words import Words, column, mix, slices, split_words

# Common notices of licence families; versions stand where a notice has one.
TEMPLATES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "boost": ["Distributed under the Boost Software License, Version 1.0.", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "Released under the BSD 3-Clause License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "isc": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Patterns that only notices of the family have, in lower case with single spaces for all punctuation.
TELLING = {
    "agpl": r"gnu affero general public",
    "apache": r"apache license",
    "boost": r"boost software license|any person or organization obtaining",
    "bsd": r"bsd|redistribution and use in source and binary forms",
    "cc-by": r"(cc by|attribution) (\d|license|international)",
    "cc-by-nc": r"(cc by nc|attribution noncommercial) (\d|license|international)",
    "cc-by-sa": r"(cc by sa|attribution sharealike) (\d|license|international)",
    "cc0": r"cc0|waived all copyright",
    "gpl": r"gnu general public",
    "isc": r"isc license|with or without fee is hereby granted provided that",
    "lgpl": r"gnu lesser general public",
    "mit": r"mit license|any person obtaining a copy",
    "mpl": r"mozilla public license",
}
# Notices of licences without a family here. They set how much speaks for "unknown", and are not trained on.
OTHERS = [
    "Licensed under CC BY-ND 4.0.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "This software is provided 'as-is', without any express or implied warranty.",
    "This is free and unencumbered software released into the public domain.",
    "This library is free software; you can redistribute it and/or modify it under the same terms as Perl itself.",
]
FAMILIES = ["unknown", *TEMPLATES]
BUCKETS = 1 << 14
SAMPLE = 4_000  # lines of up to LINE_LENGTH characters that stand for ordinary text in training; all texts are scanned
LINE_LENGTH = 2_000
LEAST_CHANCE = 0.2  # that a text is a notice of any family; its words then confirm which
LEAST_OVERLAP = 0.6  # of a template's words, in the paragraph
LONGEST = max(len(t.split()) for group in TEMPLATES.values() for t in group)
FOUND = "doc_id long, paragraph long, family string, probability double, overlap double"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed single words and neighbouring pairs of each text: bucket, text, and the texts' number of features."""
    words = split_words(texts, lower=True)
    owner = words.owners
    pair = owner[1:] == owner[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[pair]
    bucket = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    owner = np.concatenate([owner, owner[:-1][pair]])
    return bucket.astype(np.int64), owner, np.bincount(owner, minlength=len(texts))


def says(family: str, text: str) -> bool:
    """Whether a text has what sets the family's notices apart."""
    return re.search(rf"\b({TELLING[family]})\b", re.sub(r"[^a-z0-9]+", " ", text.lower())) is not None


def varied(draw: np.random.Generator, ordinary: list[str], times: int) -> tuple[list[str], list[int]]:
    """Notices with words replaced, and their families' numbers.

    More words are lost than a confirmed notice may lack, so that probabilities fall as a
    notice falls apart. What is too little to name a family is unknown.
    """
    filler = [w for t in ordinary[:200] for w in t.split()[:5]] or ["text"]
    texts, labels = [], []
    for number, family in enumerate(TEMPLATES, 1):
        for template in TEMPLATES[family]:
            words = template.split()
            for _ in range(times):
                lost = draw.random(len(words)) < draw.uniform(0, 0.5)
                texts.append(" ".join(str(draw.choice(filler)) if gone else w for w, gone in zip(words, lost)))
                labels.append(number if lost.mean() <= 1 - LEAST_OVERLAP and says(family, texts[-1]) else 0)
    return texts, labels


def scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Each text's logits for all families."""
    bucket, owner, sizes = features(pa.array(texts, pa.string()))
    sums = [np.bincount(owner, weights[bucket, k], len(texts)) for k in range(len(FAMILIES))]
    return np.stack(sums, axis=1) / np.sqrt(np.maximum(sizes, 1))[:, None] + weights[-1]


def train(ordinary: list[str], rounds: int = 300) -> np.ndarray:
    """Weights per bucket and family, and a last row of biases, with "unknown" calibrated on held-out texts."""
    draw = np.random.default_rng(17)
    held_out, ordinary = ordinary[::5], [t for i, t in enumerate(ordinary) if i % 5]
    texts, labels = varied(draw, ordinary, 60)
    texts, labels = ordinary + texts, [0] * len(ordinary) + labels
    bucket, owner, sizes = features(pa.array(texts))
    value = (1 / np.sqrt(np.maximum(sizes, 1)))[owner]
    target = np.eye(len(FAMILIES))[labels]
    balance = 1 / np.bincount(labels, minlength=len(FAMILIES)).clip(1)[labels]
    used, bucket = np.unique(bucket, return_inverse=True)
    weights, speed = np.zeros((len(used) + 1, len(FAMILIES))), np.full((len(used) + 1, len(FAMILIES)), 1e-8)
    for _ in range(rounds):
        logits = np.stack([np.bincount(owner, weights[bucket, k] * value, len(texts)) for k in range(len(FAMILIES))], axis=1) + weights[-1]
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) * balance[:, None]
        slope = np.zeros_like(weights)
        for k in range(len(FAMILIES)):
            slope[:-1, k] = np.bincount(bucket, error[owner, k] * value, len(used))
        slope[-1] = error.sum(axis=0)
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed)
    weights[:-1][np.abs(weights[:-1]).max(axis=1) < 0.05] = 0
    full = np.zeros((BUCKETS + 1, len(FAMILIES)), np.float32)
    full[used], full[-1] = weights[:-1], weights[-1]
    full[-1, 0] += unknown_shift(full, *varied(draw, held_out, 10), held_out)
    return full


def unknown_shift(weights: np.ndarray, notices: list[str], labels: list[int], ordinary: list[str]) -> float:
    """What to add to the bias of "unknown" so that its probability is right for texts not trained on.

    Notices, other licences' notices and ordinary text weigh the same.
    """
    logits = scores([*notices, *OTHERS, *ordinary], weights)
    unknown = np.array([*(n == 0 for n in labels), *[True] * (len(OTHERS) + len(ordinary))])
    weight = np.concatenate([np.full(len(group), 1 / max(1, len(group))) for group in (notices, OTHERS, ordinary)])
    known = np.logaddexp.reduce(logits[:, 1:], axis=1)
    shifts = np.linspace(-6, 6, 121)
    margins = np.where(unknown, 1, -1) * (logits[:, 0] - known + shifts[:, None])
    return float(shifts[(np.logaddexp(0, -margins) * weight).sum(axis=1).argmin()])


def line_windows(words: Words, doc: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """First lines, number of lines and families' probabilities of all windows of neighbouring lines, short ones first.

    `words` has one text per line and `doc` each line's document. Windows end at blank lines
    and documents' ends. Between its first and last line, a window has fewer words than the
    longest template. A window's features are those of its lines and of the pairs across
    their breaks, so running sums over the lines serve all windows.
    """
    hashes, owner, counts = words.hashes, words.owners, np.diff(words.bounds)
    telling = np.abs(weights[:-1]).max(axis=1) > 0
    pairs = (mix(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(BUCKETS)).astype(np.int64)
    within = owner[1:] == owner[:-1]
    joined = np.zeros(len(doc), bool)  # with the next line
    joined[:-1] = (doc[1:] == doc[:-1]) & (counts[1:] > 0) & (counts[:-1] > 0)
    across = ~within & joined[owner[:-1]]

    def sums(bucket: np.ndarray, line: np.ndarray) -> np.ndarray:
        use = telling[bucket]
        each = [np.bincount(line[use], weights[bucket[use], k], len(doc)) for k in range(len(FAMILIES))]
        return np.concatenate([np.zeros((1, len(FAMILIES))), np.cumsum(np.stack(each, axis=1), axis=0)])

    single = (hashes % np.uint64(BUCKETS)).astype(np.int64)
    own = sums(np.concatenate([single, pairs[within]]), np.concatenate([owner, owner[:-1][within]]))
    breaks = sums(pairs[across], owner[:-1][across])
    start, lines = np.flatnonzero(counts), 1
    while len(start):
        end = start + lines
        size = 2 * (words.bounds[end] - words.bounds[start]) - 1
        logits = (own[end] - own[start] + breaks[end - 1] - breaks[start]) / np.sqrt(size)[:, None] + weights[-1]
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        yield start, lines, chance / chance.sum(axis=1, keepdims=True)
        start = start[joined[end - 1] & (words.bounds[end] - words.bounds[np.minimum(start + 1, end)] < LONGEST)]
        lines += 1


def license_notices(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, paragraph (its first line's number from 0), family, probability and overlap of every licence notice.

    Paragraphs are lines, or neighbouring lines where no line is a notice by itself. Whole
    texts are read; null and empty ones have no notices. The model's ordinary paragraphs
    are at most `sample` lines, drawn by hash from all texts.
    """
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "").where(F.length("line") <= LINE_LENGTH)
    # Only about twice the sample passes the hash, so tasks don't each send a whole sample.
    share = max(1, lines.count() // (2 * sample))
    number = F.xxhash64("line", "doc_id")
    drawn = lines.where(F.pmod(number, F.lit(share)) == 0).orderBy(number).limit(sample).toArrow()["line"].to_pylist()
    known = [set(t.lower().split()) for group in TEMPLATES.values() for t in group]
    ordinary = [line for line in drawn if all(len(k & set(line.lower().split())) < 0.3 * len(k) for k in known)]
    weights = train(ordinary)
    sets = {family: [set(split_words(pa.array([t]), lower=True).hashes.tolist()) for t in TEMPLATES[family]] for family in TEMPLATES}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                texts = [t.split("\n") if t else [] for t in column(rows, "text").to_pylist()]
                every = [line for text in texts for line in text]
                counts = np.array([len(t) for t in texts], np.int64)
                doc, first = np.repeat(np.arange(len(texts)), counts), np.repeat(np.cumsum(counts) - counts, counts)
                words = split_words(pa.array(every, pa.string()), lower=True)
                near = []
                for starts, lines, chance in line_windows(words, doc, weights):
                    for i in np.flatnonzero(chance[:, 0] <= 1 - LEAST_CHANCE):
                        at = int(starts[i])
                        text = " ".join(every[at : at + lines])
                        number = next((n for n in np.argsort(-chance[i]) if n and says(FAMILIES[n], text)), 0)
                        if not number:
                            continue
                        family = FAMILIES[number]
                        own = set(words.hashes[words.bounds[at] : words.bounds[at + lines]].tolist())
                        overlap = max(len(own & template) / len(template) for template in sets[family])
                        if overlap >= LEAST_OVERLAP:
                            near.append((lines > 1, -overlap, lines, at, family, float(chance[i, number])))
                out, taken = [], np.zeros(len(doc), bool)
                for _, overlap, lines, at, family, probability in sorted(near):
                    if not taken[at : at + lines].any():
                        taken[at : at + lines] = True
                        out.append((rows["doc_id"][int(doc[at])].as_py(), int(at - first[at]), family, probability, -overlap))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in out], kind) for n, kind in enumerate(kinds)], ["doc_id", "paragraph", "family", "probability", "overlap"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
