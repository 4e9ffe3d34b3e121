"""Remove byte strings that an earlier document already has, with suffix arrays built by Lyndon grouping.

A suffix array puts equal strings side by side, but one array over a whole corpus fits no
machine. So every window of bytes is filed under the least hash of the shorter strings in
it, which equal windows share wherever they stand. Only keys that several documents have
can hold repeats. Stretches of text that are equal as a whole are known by their hashes.
Where a key has different stretches, the first document with each sends it to one task per
key, and a suffix array over them shows which of their windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farecast.llm import exchange
from farecast.llm.words import _BASE, _BYTE_VALUES, column, mix, powers, slices, text_bytes

WINDOW = 50
GRAM = 32
KEY_BYTES = 6  # of a key; two keys that fall together only add candidates
PRINT_BYTES = 5  # of a stretch's hash, which tells it from others with its key
SLICE = 1 << 19  # bytes of text handled at a time
DIGEST = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
STRETCHES = "part long, keys binary, ids binary, sizes binary, bytes binary"
_UNPACK = pow(_BASE, -1, 2**64)
_PARTLY = np.uint64(0x5851F42D4C957F2D)
_SHORT_PRINT = np.uint64((1 << 8 * PRINT_BYTES) - 1)


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of a text in their order.

    The longest Lyndon prefix of a suffix ends where the next smaller suffix starts. First,
    suffixes are grouped by that prefix. Groups start as single letters and are taken from
    the highest down: each member hands its prefix on to the last suffix before it that is
    in a lower group, and suffixes that got more prefixes move to a group above those that
    got fewer. Then groups fill up from the lowest: a suffix takes its group's next place
    once the smaller suffix behind its prefix has one.
    """
    size = len(text)
    letters: dict[int, list[int]] = {}
    for at, letter in enumerate(text):
        letters.setdefault(letter, []).append(at)
    members = [letters[letter] for letter in sorted(letters)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    ranks = {letter: rank for rank, letter in enumerate(sorted(letters))}
    group = [ranks[letter] for letter in text]
    lower, ends = [-1] * size, list(range(1, size + 1))
    done = [False] * len(members)
    final: list[list[int]] = []
    top = len(members) - 1
    above[top : top + 1] = [-1]
    while top >= 0:
        own = sorted(at for at in members[top] if group[at] == top)
        received: dict[int, int] = {}
        for at in own:
            last = at - 1
            while last >= 0 and done[group[last]]:
                last = lower[last]
            if last >= 0 and group[last] == top:
                last = lower[last]
            lower[at] = last
            if last >= 0:
                received[last] = received.get(last, 0) + 1
                ends[last] = ends[at]
        done[top] = True
        final.append(own)
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in received.items():
            moved.setdefault((group[at], times), []).append(at)
        under, source = -1, -1
        for old, times in sorted(moved):
            under = under if old == source else old
            source, new, over = old, len(members), above[under]
            members.append(moved[old, times])
            done.append(False)
            below.append(under)
            above.append(over)
            above[under] = below[over] = new
            for at in moved[old, times]:
                group[at] = new
            under = new
        top = below[top]
    place, start = [0] * len(members), 0
    for own in reversed(final):
        if own:
            place[group[own[0]]] = start
            start += len(own)
    order = [0] * size
    for rank in range(-1, size):
        smaller = order[rank] if rank >= 0 else size
        at = smaller - 1
        while at >= 0 and ends[at] == smaller:
            order[place[group[at]]] = at
            place[group[at]] += 1
            at = lower[at]
    return order


def first_owners(texts: list[bytes], owners: list[int], width: int = WINDOW) -> list[np.ndarray]:
    """For each window of each text, the smallest owner of a text that has the same window."""
    joined, window_of = b"".join(texts), []
    for number, text in enumerate(texts):
        window_of += [number] * (len(text) - width + 1) + [-1] * (width - 1)
    least = np.zeros(len(joined), np.int64)
    equal: list[int] = []
    current = b""
    for at in [*suffix_array(joined), -1]:
        if at >= 0 and window_of[at] < 0:
            continue
        string = joined[at : at + width] if at >= 0 else b""
        if string != current and equal:
            least[equal] = min(owners[window_of[i]] for i in equal)
            equal = []
        current = string
        equal.append(at)
    starts = np.cumsum([0, *map(len, texts)])
    return [least[start : start + len(text) - width + 1] for start, text in zip(starts, texts)]


@dataclass
class Runs:
    """Neighbouring windows of one text with the same key: first window, end, text, key and a hash of all their bytes."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    keys: np.ndarray
    prints: np.ndarray
    sums: np.ndarray

    @property
    def names(self) -> np.ndarray:
        return _names(self.keys, self.prints & _SHORT_PRINT)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + WINDOW] - self.sums[starts]) * powers(_UNPACK, len(self.sums))[starts])


def _names(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return mix(keys) ^ prints


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)))])


def _prints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(_UNPACK, len(sums))[starts] + (ends - starts).astype(np.uint64))


def runs_of(rows: pa.Table) -> Runs:
    data, bounds = text_bytes(column(rows, "text"))
    sums = _sums(data)
    count = len(data) - WINDOW + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return Runs(data, bounds, none, none, none, none.view(np.uint64), none.view(np.uint64), sums)
    least = mix((sums[GRAM:] - sums[:-GRAM]) * powers(_UNPACK, len(data) - GRAM + 1))
    span, reach = WINDOW - GRAM + 1, 1
    while reach * 2 <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    least = np.minimum(least[:count], least[span - reach : span - reach + count])
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    whole = np.arange(count) + WINDOW <= bounds[owner + 1]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | new[1:]
    starts, stops = np.flatnonzero(new), np.flatnonzero(last) + 1
    return Runs(data, bounds, starts, stops, owner[starts], least[starts] & np.uint64((1 << 8 * KEY_BYTES) - 1), _prints(sums, starts, stops + WINDOW - 1), sums)


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several stretches, one after another."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _with_common_windows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Which of the asked stretches seem to share a window with another one of their key; the rest need no sorting."""
    rows = np.flatnonzero(asked)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in (rows[i : i + 8192] for i in range(0, len(rows), 8192)):
        sums = _sums(_gather(data, starts[part], sizes[part]))
        windows = sizes[part] - WINDOW + 1
        begin = np.cumsum(sizes[part]) - sizes[part]
        at = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        hashes.append(mix((sums[at + WINDOW] - sums[at]) * powers(_UNPACK, len(sums))[at]) ^ np.repeat(keys[part], windows))
        owners.append(np.repeat(part, windows))
    every, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    same = (every[1:] == every[:-1]) & (owner[1:] != owner[:-1])
    found = np.zeros(len(starts), bool)
    found[owner[1:][same]] = found[owner[:-1][same]] = True
    return found


def _packed_runs(docs: DataFrame, parts: int) -> DataFrame:
    """Key, hash and document of each run, packed into one row per receiving part."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=SLICE):
                runs = runs_of(rows)
                ids = rows["doc_id"].to_numpy()[runs.owners]
                names = runs.names
                order = np.lexsort((names, ids))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(ids[order]) != 0) | (np.diff(names[order]) != 0)
                once = order[new]
                short = np.hstack([_bytes_of(runs.keys[once], KEY_BYTES), _bytes_of(runs.prints[once], PRINT_BYTES)])
                packed = [(part, k.tobytes(), i.tobytes()) for part, (k, i) in exchange.by_part((runs.keys[once] % np.uint64(parts)).astype(np.int64), short, ids[once])] if len(once) else []
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in packed], kind) for n, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["part", "keys", "ids"])

    return docs.select("doc_id", "text").mapInArrow(emit, exchange.PACKED).repartition(parts, "part")


def _bytes_of(values: np.ndarray, width: int) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8)[:, :width]


def _shared_runs(packed: DataFrame, blocks: int, whole: bool) -> DataFrame:
    """Marks of runs that an earlier document has as a whole, or else of those whose text must be compared.

    To compare are the different runs with one key, each in the first document that has it.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch["keys"].to_pylist(), batch["ids"].to_pylist())]
        if not rows:
            return
        short = np.frombuffer(b"".join(k for k, _ in rows), np.uint8).reshape(-1, KEY_BYTES + PRINT_BYTES)
        keys, prints = (np.pad(part, ((0, 0), (0, 8 - part.shape[1]))).view(np.uint64).ravel() for part in (short[:, :KEY_BYTES], short[:, KEY_BYTES:]))
        ids = np.frombuffer(b"".join(i for _, i in rows), np.int64)
        del rows, short
        order = np.lexsort((ids, prints, keys))
        keys, prints, ids = keys[order], prints[order], ids[order]
        new_key = np.append(True, keys[1:] != keys[:-1])
        new_text = new_key | np.append(True, prints[1:] != prints[:-1])
        if whole:
            texts = np.flatnonzero(new_text)
            hit = ids > np.repeat(ids[texts], np.diff(texts, append=len(ids)))
        else:
            families = np.flatnonzero(new_key)
            several = (np.add.reduceat(new_text, families, dtype=np.int64) > 1) & (np.maximum.reduceat(ids, families) > np.minimum.reduceat(ids, families))
            hit = new_text & np.repeat(several, np.diff(families, append=len(ids)))
        if hit.any():
            found = [(b, m.tobytes()) for b, (m,) in exchange.by_part(ids[hit] % blocks, exchange.mark(_names(keys[hit], prints[hit]), ids[hit]))]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([m for _, m in found], pa.binary())], ["block", "marks"])

    return packed.mapInArrow(judge, exchange.MARKS)


def repeated_windows(docs: DataFrame) -> tuple[DataFrame, int]:
    """Marks of runs and windows that also start in a document with a smaller id, by block, and the number of blocks."""
    size = exchange.text_size(docs)
    blocks, parts = exchange.block_count(size), max(6, size // exchange.PART_BYTES)
    packed = _packed_runs(docs, parts)

    def stretches(rows: pa.Table, found: np.ndarray) -> pa.Table:
        runs = runs_of(rows)
        ids = rows["doc_id"].to_numpy()[runs.owners]
        hit = exchange.among(exchange.mark(runs.names, ids), found)
        out = []
        for part, (key, id_, start, stop) in exchange.by_part((runs.keys[hit] % np.uint64(parts)).astype(np.int64), runs.keys[hit], ids[hit], runs.starts[hit], runs.stops[hit]) if hit.any() else ():
            sizes = stop - start + WINDOW - 1
            out.append((part, key.tobytes(), id_.tobytes(), sizes.tobytes(), _gather(runs.data, start, sizes).tobytes()))
        kinds = (pa.int64(), *[pa.binary()] * 4)
        return pa.table([pa.array([r[n] for r in out], kind) for n, kind in enumerate(kinds)], names=["part", "keys", "ids", "sizes", "bytes"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        if not packed:
            return
        key, ids, sizes, data = (np.frombuffer(b"".join(row[n] for row in packed), kind) for n, kind in enumerate((np.uint64, np.int64, np.int64, np.uint8)))
        del packed
        starts = np.cumsum(sizes) - sizes
        prints = np.concatenate([_prints(_sums(data[starts[a] : starts[b - 1] + sizes[b - 1]]), starts[a:b] - starts[a], starts[a:b] - starts[a] + sizes[a:b]) for a, b in ((i, min(i + 8192, len(key))) for i in range(0, len(key), 8192))])
        order = np.lexsort((ids, prints, key))
        key, ids, sizes, starts, prints = key[order], ids[order], sizes[order], starts[order], prints[order]
        text = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (prints[1:] != prints[:-1])))  # first row of each text
        family = np.flatnonzero(np.append(True, key[text][1:] != key[text][:-1]))
        family_end = np.append(family[1:], len(text))
        marks, blocks_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        common = _with_common_windows(data, starts[text], sizes[text], key[text], np.repeat(family_end - family > 1, family_end - family))
        for a, b in zip(family, family_end):
            near = np.flatnonzero(common[a:b]) + a if b - a > 1 else ()
            if len(near) < 2:
                continue
            firsts = text[near]
            texts = [data[starts[f] : starts[f] + sizes[f]].tobytes() for f in firsts]
            for string, least, first in zip(texts, first_owners(texts, ids[firsts].tolist()), firsts):
                # Later documents with this text lose all of it already; only its first owner may lose a part.
                lost = np.flatnonzero(least < ids[first])
                if len(lost):
                    own = _sums(np.frombuffer(string, np.uint8))
                    hashes = mix((own[lost + WINDOW] - own[lost]) * powers(_UNPACK, len(own))[lost])
                    found = np.append(hashes, prints[first] ^ _PARTLY)
                    marks.append(exchange.mark(found, np.full(len(found), ids[first])))
                    blocks_of.append(np.full(len(found), ids[first] % blocks))
        every, block = np.concatenate(marks), np.concatenate(blocks_of)
        if len(every):
            rows = [(b, m.tobytes()) for b, (m,) in exchange.by_part(block, every)]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int64()), pa.array([m for _, m in rows], pa.binary())], ["block", "marks"])

    compared = exchange.with_marks(docs, _shared_runs(packed, blocks, whole=False), blocks, stretches, STRETCHES, SLICE).repartition(parts, "part").mapInArrow(judge, exchange.MARKS)
    return _shared_runs(packed, blocks, whole=True).unionByName(compared), blocks


def dedup_digest(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are removed in how many runs, and a SHA-256 of the rest.

    A byte goes if a string of WINDOW bytes that covers it also starts in a document with a
    smaller doc_id. Null, empty and short texts lose nothing. Rows that repeat an id are
    digested each; they don't count as earlier than one another.
    """
    answers, blocks = repeated_windows(docs)

    def digest(rows: pa.Table, found: np.ndarray) -> pa.Table:
        runs = runs_of(rows)
        ids = rows["doc_id"].to_numpy()[runs.owners]
        whole = exchange.among(exchange.mark(runs.names, ids), found)
        partly = ~whole & exchange.among(exchange.mark(runs.prints ^ _PARTLY, ids), found)
        sizes = (runs.stops - runs.starts)[partly]
        single = np.repeat(runs.starts[partly] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        single = single[exchange.among(exchange.mark(runs.windows(single), np.repeat(ids[partly], sizes)), found)]
        depth = np.zeros(len(runs.data) + 1, np.int64)
        np.add.at(depth, np.concatenate([runs.starts[whole], single]), 1)
        np.add.at(depth, np.concatenate([runs.stops[whole] - 1, single]) + WINDOW, -1)
        gone = np.cumsum(depth)[:-1] > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        inner = runs.bounds[:-1][runs.bounds[:-1] < len(gone)]
        first[inner] = gone[inner]
        lost, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[runs.bounds]) for x in (gone, first))
        sums = [hashlib.sha256((runs.data[a:b][~gone[a:b]] if n else runs.data[a:b]).tobytes()).hexdigest() for a, b, n in zip(runs.bounds[:-1], runs.bounds[1:], lost)]
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": np.diff(runs.bounds), "n_removed": lost, "n_spans": spans, "kept_sha256": pa.array(sums, pa.string())})

    return exchange.with_marks(docs, answers, blocks, digest, DIGEST, SLICE)


def document_byte_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What deduplication of repeated byte strings leaves of each document."""
    return dedup_digest(spark.read.parquet(f"{sf_dir}/documents.parquet"))
