"""Remove passages of words that an earlier document already has, found by recompression.

Recompression shortens all texts by the same local rules: a run of one symbol becomes one
symbol, and then neighbours of a "left" and a "right" symbol become a pair. A new symbol's
name is a hash of its parts, so it is the same wherever the same words stand, and only the
edges of a repeat can differ from copy to copy. Each window of words is filed under one
pair of high-level symbols that its own words determine. Windows whose symbols occur in one
document only can't be repeats; the others are verified by a hash of all their words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farecast.llm import exchange
from farecast.llm.words import Words, column, mix, split_words

WINDOW = 13
ROUNDS = 2
DIGEST = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def filed_under(words: Words, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each window of `width` words, by first word: a symbol that depends on its words alone, and if it lies in one text.

    `first` and `end` follow, for every window, the symbols that any text around the
    window would leave as they are. A symbol at the edge drops out where it could have
    been paired with a neighbour outside.
    """
    _, whole = words.windows(width)
    count = len(words.hashes)
    if not whole.any():
        return np.zeros(count, np.uint64), whole
    owner = words.owners
    changes = np.ones(count, bool)
    changes[1:] = (words.hashes[1:] != words.hashes[:-1]) | (owner[1:] != owner[:-1])
    run = np.cumsum(changes) - 1
    names, owner = words.hashes[changes], owner[changes]
    first, end = run.copy(), run[np.minimum(np.arange(count) + width, count) - 1] + 1
    for level in range(ROUNDS):
        right = np.append(mix(names + np.uint64(level + 1)) >> np.uint64(63) == 1, False)
        first = np.minimum(first + right[first], len(names))
        end = np.maximum(end - ~right[end - 1], 0)
        joined = np.zeros(len(names) + 1, bool)  # with the symbol before
        joined[1:-1] = ~right[:-2] & right[1:-1] & (owner[1:] == owner[:-1])
        into = np.cumsum(~joined) - 1
        tails = np.flatnonzero(joined)
        paired = names.copy()
        paired[tails - 1] = mix(names[tails - 1] * np.uint64(3) + mix(names[tails]))
        # Where nothing certain is left, end comes to lie at or before first, and stays there.
        last = np.maximum(end - 1, 0)
        none = end <= first
        first, end = into[first], np.where(none, 0, into[last] + 1)
        names, owner = paired[~joined[:-1]], owner[~joined[:-1]]
        first = np.minimum(first, len(names) - 1)
        end = np.maximum(end, 1)
    pairs = np.append(mix(names[:-1] + mix(names[1:] + np.uint64(7))), np.uint64(0))
    best = np.full(count, np.iinfo(np.uint64).max)
    for step in range(width - 1):
        at = first + step
        inside = at < end - 1
        if not inside.any():
            break
        np.minimum(best, pairs[np.minimum(at, len(pairs) - 1)], out=best, where=inside)
    bare = np.flatnonzero(best == np.iinfo(np.uint64).max)
    if len(bare):  # long runs: the least word of the window
        at = np.minimum(bare[:, None] + np.arange(width), count - 1)
        best[bare] = words.hashes[at].min(axis=1)
    return best, whole


def repeated_words(docs: DataFrame, width: int = WINDOW) -> tuple[DataFrame, int]:
    """Marks of the windows that start in a document with a smaller id, by block, and the number of blocks."""
    size = exchange.text_size(docs)
    blocks, parts = exchange.block_count(size), max(6, size // exchange.PART_BYTES)

    def symbols(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(column(rows, "text"))
        names, whole = filed_under(words, width)
        return names[whole], words.owners[whole]

    shared = exchange.marks(exchange.packed_keys(docs, symbols, parts), parts, blocks, later=False)

    def candidates(rows: pa.Table, found: np.ndarray) -> pa.Table:
        words = split_words(column(rows, "text"))
        names, whole = filed_under(words, width)
        hashes, _ = words.windows(width)
        ids = rows["doc_id"].to_numpy()[words.owners]
        hit = whole & exchange.among(exchange.mark(names, ids), found)
        return pa.Table.from_batches([exchange.pack(hashes[hit], ids[hit], parts)])

    windows = exchange.with_marks(docs, shared, blocks, candidates, exchange.PACKED)
    return exchange.marks(windows, parts, blocks, later=True), blocks


def _kept(rows: pa.Table, found: np.ndarray, width: int) -> tuple[Words, np.ndarray]:
    """The words, and which of them no repeated window covers."""
    words = split_words(column(rows, "text"))
    hashes, whole = words.windows(width)
    starts = np.flatnonzero(whole & exchange.among(exchange.mark(hashes, rows["doc_id"].to_numpy()[words.owners]), found))
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + width, -1)
    return words, np.cumsum(depth)[:-1] == 0


def _kept_texts(words: Words, kept: np.ndarray) -> list[list[bytes]]:
    data, texts = words.data.tobytes(), []
    for i in range(len(words.bounds) - 1):
        a, b = words.bounds[i], words.bounds[i + 1]
        own = data[words.text_bounds[i] : words.text_bounds[i + 1]].split()
        texts.append(own if kept[a:b].all() else [w for w, k in zip(own, kept[a:b].tolist()) if k])
    return texts


def dedup_digest(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document: its words, how many are removed, and a SHA-256 of the rest.

    A word goes if a window of `width` words that covers it also starts in a document with
    a smaller doc_id. Null, empty and short texts lose nothing. Rows that repeat an id are
    digested each; they don't count as earlier than one another.
    """
    answers, blocks = repeated_words(docs, width)

    def digest(rows: pa.Table, found: np.ndarray) -> pa.Table:
        words, kept = _kept(rows, found, width)
        counts = np.diff(words.bounds)
        stays = np.add.reduceat(np.append(kept, False).astype(np.int64), words.bounds[:-1]) * (counts > 0) if len(counts) else counts
        sums = [hashlib.sha256(b" ".join(t)).hexdigest() for t in _kept_texts(words, kept)]
        return pa.table({"doc_id": rows["doc_id"], "n_words": counts, "n_removed": counts - stays, "kept_sha256": pa.array(sums, pa.string())})

    return exchange.with_marks(docs, answers, blocks, digest, DIGEST)


def without_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """doc_id and text of all documents that keep any words, with repeated passages cut out.

    A text that loses nothing stays as it is, white space included; one that does has its
    remaining words joined by one space. Documents that lose all their words go.
    """
    answers, blocks = repeated_words(docs, width)

    def cut(rows: pa.Table, found: np.ndarray) -> pa.Table:
        words, kept = _kept(rows, found, width)
        lost = np.add.reduceat(np.append(~kept, False).astype(np.int64), words.bounds[:-1]) * (np.diff(words.bounds) > 0) if rows.num_rows else np.zeros(0)
        texts = [old if not n else b" ".join(new).decode() for old, n, new in zip(rows["text"].to_pylist(), lost, _kept_texts(words, kept))]
        stays = pa.array([bool(t) or not n for t, n in zip(texts, lost)], pa.bool_())
        return pa.table({"doc_id": rows["doc_id"], "text": pa.array(texts, pa.string())}).filter(stays)

    return exchange.with_marks(docs, answers, blocks, cut, "doc_id long, text string")


def document_word_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What substring deduplication leaves of each document."""
    return dedup_digest(spark.read.parquet(f"{sf_dir}/documents.parquet"))
