"""Find out which keys of a text also occur in other texts, without a row for each key.

Texts yield many small keys (hashes of passages). Each task packs its keys into one row
per receiving part, so Spark shuffles a few thousand long rows instead of billions of
short ones. The receiving task sorts whole arrays, judges each key over all texts, and
answers the texts' blocks with marks. A mark is a hash of key and document id, so answers
follow content, not positions, and rows that repeat an id can't mislead each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecast.llm.words import SLICE_BYTES, mix, slices

BLOCK_BYTES = 8 << 20  # text in a block, the unit that is matched with its answers
PART_BYTES = 32 << 20  # text whose keys one receiving part gets
PACKED = "part long, keys binary, ids binary"
MARKS = "block long, marks binary"


def next_prime(n: int) -> int:
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def text_size(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_count(size: int) -> int:
    """Blocks for `size` bytes of text: a prime, so that ids with any stride spread evenly."""
    return next_prime(max(13, size // BLOCK_BYTES))


def block_of(doc_id: Column, blocks: int) -> Column:
    return F.pmod(doc_id, F.lit(blocks).cast("long"))


def mark(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The mark of each key in the document with that id."""
    return mix(keys ^ mix(ids.astype(np.uint64) + np.uint64(1)))


def by_part(parts: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' values of each part."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    edges = np.flatnonzero(np.diff(parts, prepend=parts[:1] - 1, append=parts[-1:] + 1))
    columns = [c[order] for c in columns]
    for start, stop in zip(edges[:-1], edges[1:]):
        yield int(parts[start]), [c[start:stop] for c in columns]


def pack(keys: np.ndarray, ids: np.ndarray, parts: int, width: int = 8) -> pa.RecordBatch:
    """One row per receiving part with the distinct pairs of key and id that it gets; keys fill `width` bytes."""
    order = np.lexsort((keys, ids))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[new], ids[new]
    rows = [(p, k.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), i.tobytes()) for p, (k, i) in by_part((keys % np.uint64(parts)).astype(np.int64), keys, ids)] if len(keys) else []
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["part", "keys", "ids"])


def packed_keys(docs: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], parts: int, size: int = SLICE_BYTES, width: int = 8) -> DataFrame:
    """Packed keys of all texts; `keys_of` gives the keys of a few rows and the row of each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=size):
                keys, at = keys_of(rows)
                yield pack(keys, rows["doc_id"].to_numpy()[at], parts, width)

    return docs.select("doc_id", "text").mapInArrow(emit, PACKED)


def marks(packed: DataFrame, parts: int, blocks: int, later: bool, width: int = 8) -> DataFrame:
    """Marks of the keys that several documents have, for each of them, or with `later` for all but the one with the smallest id."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(k, i) for b in batches for k, i in zip(b["keys"].to_pylist(), b["ids"].to_pylist())]
        if not rows:
            return
        packed = np.frombuffer(b"".join(k for k, _ in rows), np.uint8).reshape(-1, width)
        keys = np.pad(packed, ((0, 0), (0, 8 - width))).view(np.uint64).ravel()
        ids = np.frombuffer(b"".join(i for _, i in rows), np.int64)
        del rows, packed
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
        sizes = np.diff(starts, append=len(keys))
        least = np.repeat(np.minimum.reduceat(ids, starts), sizes)
        hit = ids > least if later else np.repeat(np.maximum.reduceat(ids, starts), sizes) > least
        keys, ids = keys[hit], ids[hit]
        if len(keys):
            found = [(b, m.tobytes()) for b, (m,) in by_part(ids % blocks, mark(keys, ids))]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([m for _, m in found], pa.binary())], ["block", "marks"])

    return packed.repartition(parts, "part").mapInArrow(judge, MARKS)


def with_marks(docs: DataFrame, answers: DataFrame, blocks: int, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """Apply `work` to each few rows of text together with the sorted marks of their block."""

    def each(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = np.unique(np.frombuffer(b"".join(answers["marks"].to_pylist()), np.uint64))
        return pa.concat_tables([work(rows, found) for rows in slices(texts, size=size)])

    empty = work(pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())}), np.zeros(0, np.uint64))

    def guarded(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return each(texts, answers) if texts.num_rows else empty

    placed = docs.select("doc_id", "text", block_of(F.col("doc_id"), blocks).alias("block"))
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(guarded, schema)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
