"""Find documents that hold benchmark items, whole but with up to a tenth of the characters edited.

By the q-gram lemma a copy of an item with at most e edits keeps at least
length + 1 - q * (e + 1) of the item's q-grams, all on neighbouring diagonals (position in
the text less position in the item). So shared q-grams are counted in bands of diagonals
that overlap by half; bands that reach the bound are verified by a banded alignment, which
gives the exact number of edits. Items too short for that are found word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm.words import column, slices

GRAM = 8  # characters, as many as bytes in a 64-bit number
SLICE = 1 << 19  # bytes of text searched at a time
EDIT_SHARE = 0.1
LEAST_CHARS = 32  # shorter items would be found by chance if they could be edited
BLOCK_CHARS = 4_000_000  # of items that are searched at a time
FOUND = "doc_id long, item_id long, edits int, char_end long"
_OUTSIDE = np.uint32(0xFFFFFFFF)


def characters(text: str) -> np.ndarray:
    """Code points, with A-Z as a-z and white space as spaces."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    points[(points >= 65) & (points <= 90)] += 32
    points[(points >= 9) & (points <= 13)] = 32
    return points


def grams(points: np.ndarray) -> np.ndarray:
    """Every run of GRAM characters as one number.

    Characters are folded to a byte each; the few that fall together can only add candidates.
    """
    folded = (points ^ (points >> np.uint32(8))).astype(np.uint8)
    return np.ndarray(max(0, len(folded) - GRAM + 1), np.uint64, folded, strides=(1,)) if len(folded) >= GRAM else np.zeros(0, np.uint64)


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str], share: float = EDIT_SHARE):
        self.ids = np.array(ids, np.int64)
        self.points = [characters(t) for t in texts]
        self.lengths = np.array([len(p) for p in self.points], np.int64)
        # The lemma says nothing beyond length // GRAM - 1 edits.
        self.edits = np.maximum(1, np.minimum((self.lengths * share).astype(np.int64), self.lengths // GRAM - 1))
        self.least = self.lengths + 1 - GRAM * (self.edits + 1)
        found = [grams(p) for p in self.points]
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(ids)), [len(g) for g in found])[order]
        self.offset = np.concatenate([np.arange(len(g)) for g in found])[order]
        self.keys, first = np.unique(keys[order], return_index=True)
        self.first = np.append(first, len(keys))
        self.table = np.zeros(1 << 20, bool)
        self.table[_slot(self.keys)] = True

    def candidates(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first diagonal of the band, and document, for bands that reach the bound within one document.

        `points` holds all documents, of which the i-th goes from `bounds[i]` to `bounds[i + 1]`.
        """
        hashes = grams(points)
        at = np.flatnonzero(self.table[_slot(hashes)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        good = self.keys[key] == hashes[at]
        at, key = at[good], key[good]
        times = self.first[key + 1] - self.first[key]
        place = np.repeat(self.first[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, at = self.item[place], np.repeat(at, times)
        step = self.edits[item]
        band = (at - self.offset[place] + 2 * step) // step + 1
        span = len(points) + int(self.lengths.max()) + 4 * int(self.edits.max()) + 8
        doc = np.searchsorted(bounds, at, "right") - 1
        within = (doc * len(self.ids) + item) * span
        keys = np.concatenate([within + band, within + band - 1])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        count = np.diff(starts, append=len(keys))
        (doc, item), band = np.divmod(keys[starts] // span, len(self.ids)), keys[starts] % span
        full = count >= self.least[item]
        return item[full], (band[full] - 3) * self.edits[item[full]], doc[full]

    def align(self, item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each item into a part of its stretch of text, and where that part ends.

        All alignments advance together, one character of every item at a time. Column d of
        `cost` stands for the d-th diagonal of the stretch.
        """
        length, wide = self.lengths[item], 4 * int(self.edits[item].max()) + 1
        own = np.full((len(item), int(length.max())), _OUTSIDE - np.uint32(1))
        for row, i in enumerate(item):
            own[row, : self.lengths[i]] = self.points[i]
        across = np.arange(wide, dtype=np.int32)
        before = np.zeros((len(item), wide), np.int32)
        edits, ends = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
        for i in range(own.shape[1]):
            cost = before + (texts[:, i : i + wide] != own[:, i, None])
            np.minimum(cost[:, :-1], before[:, 1:] + 1, out=cost[:, :-1])  # the text lacks the character
            cost -= across
            np.minimum.accumulate(cost, axis=1, out=cost)  # the text has characters more
            cost += across
            before = cost
            over = np.flatnonzero(length == i + 1)
            if len(over):
                edits[over] = cost[over].min(axis=1)
                ends[over] = cost[over].argmin(axis=1) + i + 1
        return edits, ends

    def stretches(self, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Where items may stand: document id, item, start of the stretch in its text, and the stretch.

        Places before and behind the document hold a character that matches nothing.
        """
        texts = [t or "" for t in column(rows, "text").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        points = characters("".join(texts))
        item, diagonal, doc = self.candidates(points, bounds)
        begin = diagonal - self.edits[item]
        place = begin[:, None] + np.arange(int(self.lengths.max()) + 4 * int(self.edits.max()) + 1)
        inside = (place >= bounds[doc][:, None]) & (place < bounds[doc + 1][:, None])
        found = np.where(inside, np.append(points, _OUTSIDE)[np.clip(place, 0, len(points))], _OUTSIDE)
        return rows["doc_id"].to_numpy()[doc], item, begin - bounds[doc], found

    def search(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Each document and item that it holds, with the fewest edits and where that copy ends."""
        parts = [self.stretches(part) for part in slices(rows, size=SLICE)]
        doc, item, begin, texts = (np.concatenate([p[n] for p in parts]) for n in range(4)) if parts else (np.zeros((0, 1), np.int64)[:, 0],) * 4
        edits, ends = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
        by_length = np.argsort(self.lengths[item], kind="stable")
        for start in range(0, len(item), 1024):
            part = by_length[start : start + 1024]
            edits[part], ends[part] = self.align(item[part], texts[part])
        ends += begin
        order = np.lexsort((ends, edits, item, doc))
        order = order[edits[order] <= self.edits[item[order]]]
        first = np.ones(len(order), bool)
        first[1:] = (doc[order][1:] != doc[order][:-1]) | (item[order][1:] != item[order][:-1])
        kept = order[first]
        return pa.RecordBatch.from_arrays([pa.array(doc[kept], pa.int64()), pa.array(self.ids[item[kept]]), pa.array(edits[kept], pa.int32()), pa.array(np.maximum(ends[kept], 0))], ["doc_id", "item_id", "edits", "char_end"])


_SAME = {c: c + 32 for c in range(65, 91)} | dict.fromkeys(range(9, 14), 32)


class ShortItems:
    """Benchmark items that are found only as they are, between other words."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.items = ahocorasick.Automaton()
        for item, text in sorted(zip(ids, texts)):
            text = text.translate(_SAME).strip()
            if text:
                self.items.add_word(text, (text, [*self.items.get(text, ("", []))[1], item]))
        self.items.make_automaton()

    def search(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Each document and item that it holds, with no edits and the end of the first copy."""
        found: dict[tuple[int, int, int], int] = {}
        for row, (doc, text) in enumerate(zip(rows["doc_id"].to_pylist(), rows["text"])):
            text = (text.as_py() or "").translate(_SAME)
            for last, (word, items) in self.items.iter(text) if len(self.items) else ():
                before, after = text[max(0, last - len(word)) : last - len(word) + 1], text[last + 1 : last + 2]
                if not (before.isalnum() and word[0].isalnum()) and not (after.isalnum() and word[-1].isalnum()):
                    for item in items:
                        found.setdefault((row, doc, item), last + 1)
        columns = [[key[1] for key in found], [key[2] for key in found], [0] * len(found), list(found.values())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))], ["doc_id", "item_id", "edits", "char_end"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """doc_id, item_id, edits and char_end for every document that holds a benchmark item.

    Up to `share` of an item's characters may be replaced, added or missing; case of A-Z
    and kinds of white space don't count. char_end is where the best copy ends in the text.
    Items shorter than LEAST_CHARS may not be edited and must stand between other words.
    Null and blank items are not searched, nor are items without an id; repeated items are
    found each. Null and empty texts hold nothing. The items, not the documents, travel to
    the tasks, a block of bounded size at a time.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        long, short = ([tuple(r) for r in rows if (len(r[1]) >= LEAST_CHARS) == kind] for kind in (True, False))

        def search(batches: Iterator[pa.RecordBatch], long=long, short=short) -> Iterator[pa.RecordBatch]:
            indexes = [Items(*zip(*long), share)] if long else []
            indexes += [ShortItems(*zip(*short))] if short else []
            for batch in batches:
                for index in indexes:
                    yield index.search(batch)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, FOUND))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
