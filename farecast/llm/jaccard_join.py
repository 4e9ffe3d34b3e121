"""Exact join of texts by the Jaccard similarity of their word shingles, in a metric space.

The Jaccard distance obeys the triangle inequality: two texts within a radius have nearly
the same distance to any third one, a pivot. Over a whole corpus that alone separates
nothing, since almost all texts are at distance 1 from any pivot. So texts first fall into
families that may hold links at all, and pivots then work where distances differ:

1. Split each shingle set into one part more than two linked sets can differ in. At least
   one part must be the same in both, so sets that share no part are not linked. Small
   sets are split in several ways, as their parts may be empty.
2. Texts connected through equal parts form a family. Most texts have none. Common phrases
   can tie many texts together; such a family is narrowed to texts that share one of their
   rarest shingles. Linked sets always do: with shingles in one order for all sets, the first
   one that they have in common comes early in both. Below PARTS_FROM per cent, parts have so
   few shingles that most texts share some, so rare shingles make the families from the start.
   A passage that was copied into another text brings rare shingles along, so texts that share
   one are first compared by short sketches, and only those that may be linked become a family.
3. A large family is divided around a pivot into rings of distance, one radius wide. Links
   run within a ring or into the next, so each ring also gets the texts of the ring before
   it; what lies within the radius is linked to the pivot and goes on only as that border.
   Rings that are still large are divided again, around other pivots. Rings of nothing but
   border texts have no new links and are dropped.
   Near-copies are all about as far from any pivot, so rings don't divide them. Many pivots at
   once then connect most of such a family. What is left to find are links of the other texts,
   so only those are compared, piece by piece, with each other and with the connected ones.
4. Small families and rings are joined in one task each, again by pivots: the distances to
   those already compared rule out most of the remaining pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm import exchange
from farecast.llm.components import connected_components
from farecast.llm.numbering import stored
from farecast.llm.words import column, mix, slices, split_words
from farecast.session import checkpoint_dir

SHINGLE = 3
PERCENT = 90
FAMILY_SHINGLES = 1_000_000  # of all members together; a larger family is divided first
COMPARISONS = 200_000_000  # of shingles in a family, if each text were a pivot; above that it is narrowed first
PARTS_FROM = 85  # per cent; parts then have five shingles or more on average
PART_KEYS = 1_000_000  # that meet in one task
FEW = 32  # sets with a rare shingle in common that are compared one by one
PIVOTS = 64  # at once, in a family that rings don't divide
COUNTERS = 1 << 21  # of shingle frequencies, whatever the number of texts
COUNTER_PIECES = 32
SETS = "doc_id long, n_shingles long, print long, shingles binary"
SKETCHES = "doc_id long, n_shingles long, print long, sketch binary"

Batches = Iterator[pa.RecordBatch]


def shingle_sets(docs: DataFrame, width: int = SHINGLE, with_sets: bool = True) -> DataFrame:
    """doc_id, n_shingles, print and shingles of every text, as `set_builder` gives them."""
    return docs.select("doc_id", "text").mapInArrow(set_builder(width, with_sets), SETS)


def set_builder(width: int = SHINGLE, with_sets: bool = True) -> Callable[[Batches], Batches]:
    """Each text's set of distinct word shingles, as sorted 64-bit hashes, and a fingerprint of the set.

    A-Z count as a-z. A text of fewer words than `width` is one shingle; without words,
    null included, the set is empty. With `with_sets` off, the sets themselves stay null.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                words = split_words(column(rows, "text"), lower=True)
                hashes, whole = words.windows(width)
                owner = words.owners
                counts = np.diff(words.bounds)
                short = np.flatnonzero((counts > 0) & (counts < width))
                for i in short:
                    value = np.uint64(counts[i])
                    for h in words.hashes[words.bounds[i] : words.bounds[i + 1]]:
                        value = mix(np.array([value]) * np.uint64(5) + h)[0]
                    hashes[words.bounds[i]], whole[words.bounds[i]] = value, True
                hashes, owner = hashes[whole], owner[whole]
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, owner = hashes[new], owner[new]
                bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(11)))])
                prints = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
                if not with_sets:
                    yield pa.RecordBatch.from_arrays([column(rows, "doc_id"), pa.array(np.diff(bounds)), pa.array(prints), pa.nulls(rows.num_rows, pa.binary())], ["doc_id", "n_shingles", "print", "shingles"])
                    continue
                sets = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(bounds * 8), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([column(rows, "doc_id"), pa.array(np.diff(bounds)), pa.array(prints), sets.cast(pa.binary())], ["doc_id", "n_shingles", "print", "shingles"])

    return build


def size_classes(percent: int, most: int) -> np.ndarray:
    """Ends of set-size classes such that linked sets are in the same class or in neighbouring ones."""
    ends = [1]
    while ends[-1] <= most:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array(ends)


def partitions(pieces: int) -> int:
    """In how many ways to split a set into that many parts.

    Empty parts are equal everywhere and can't serve as keys. A link is missed only if the
    differences hit every filled part in every split, which happens to fewer than one link
    in 10 ** 11: rarely at all for many parts, and not in several splits for few.
    """
    return 1 if pieces == 1 or pieces >= 28 else 2 if pieces >= 16 else 5 if pieces >= 8 else 8


def key_count(sizes: DataFrame, percent: int) -> int:
    """About how many keys `equal_parts` gives to sets of `n_shingles`."""
    pieces = F.floor(F.col("n_shingles") * (100 - percent) * 100 / percent**2) + 1
    splits = F.when((pieces == 1) | (pieces >= 28), 1).when(pieces >= 16, 2).when(pieces >= 8, 5).otherwise(8)
    return sizes.agg(F.sum(2 * splits * F.least("n_shingles", pieces))).first()[0] or 0


def shingle_ranks(sets: DataFrame, build: Callable[[Batches], Batches] | None = None) -> np.ndarray:
    """A rough rank by frequency for each shingle: look it up at the hash modulo COUNTERS.

    Counts all sets in a table of fixed size, so what each task gets doesn't grow with the corpus.
    A task sends its counts as compressed bytes, at most 255 each. With `build`, `sets` are still
    texts, whose sets the same tasks make.
    """
    width = COUNTERS // COUNTER_PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in build(batches) if build else batches:
            np.add.at(counts, _all_shingles(batch) % np.uint64(COUNTERS), 1)
        yield from _pieces(range(COUNTER_PIECES), np.minimum(counts, 255).astype(np.uint8).reshape(-1, width))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                sums.setdefault(piece, np.zeros(width))[:] += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint8)
        yield from _pieces(sums, [np.rint(4 * np.log2(1 + s)).astype(np.uint8) for s in sums.values()])

    schema = "piece long, counts binary"
    ranks = np.zeros((COUNTER_PIECES, width), np.uint8)
    columns = ["doc_id", "text"] if build else ["shingles"]
    for piece, found in sets.select(*columns).mapInArrow(count, schema).repartition(COUNTER_PIECES, "piece").mapInArrow(add, schema).collect():
        ranks[piece] = np.frombuffer(zlib.decompress(found), np.uint8)
    return ranks.ravel()


def _pieces(numbers: Iterable[int], arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for piece, values in zip(numbers, arrays):
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.array([zlib.compress(values.tobytes(), 1)], pa.binary())], ["piece", "counts"])


def _all_shingles(batch: pa.RecordBatch) -> np.ndarray:
    """The shingles of all rows, one set after the other."""
    return np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint64)


Keys = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def equal_parts(percent: int) -> Keys:
    """Keys that are equal where linked sets have an equal part."""

    def keys_of(hashes: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ends = size_classes(percent, int(sizes.max()))
        kinds = np.searchsorted(ends, sizes, "right")
        for row in np.flatnonzero(sizes):
            own = hashes[starts[row] : starts[row] + sizes[row]]
            spread = mix(own)
            for kind in (kinds[row], kinds[row] + 1):
                largest = ends[kind] if kind < len(ends) else ends[-1] * 100 // percent + 1
                # Linked sets of up to `largest` shingles differ in at most this many.
                pieces = int(largest - 1) * (100 - percent) // percent + 1
                for turn in range(partitions(pieces)):
                    part = (mix(own + np.uint64(turn)) % np.uint64(pieces)).astype(np.int64)
                    sums = np.zeros(pieces, np.uint64)
                    np.add.at(sums, part, spread)
                    filled = np.flatnonzero(np.bincount(part, minlength=pieces))
                    yield mix(sums[filled] + mix(filled.astype(np.uint64) * np.uint64(4099) + np.uint64(kind * 16 + turn))), np.full(len(filled), row)

    return keys_of


def rare_shingles(percent: int, ranks: np.ndarray) -> Keys:
    """The first shingles of each set, rare ones first: linked sets share at least one of them.

    Any order would do, as long as it is the same for all sets.
    """

    def keys_of(hashes: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in np.flatnonzero(sizes):
            own = hashes[starts[row] : starts[row] + sizes[row]]
            first = np.lexsort((own, ranks[own % np.uint64(len(ranks))]))[: sizes[row] - (percent * sizes[row] + 99) // 100 + 1]
            yield own[first], np.full(len(first), row)

    return keys_of


def candidate_links(sets: DataFrame, keys_of: Keys, parts: int, build: Callable[[Batches], Batches] | None = None) -> DataFrame:
    """Links a, b that connect all sets of a family with an equal key: each to the smallest id that has it.

    With `build`, `sets` are still texts, all in one family, whose sets the same tasks make.

    A task first links its own texts, and sends only one of them on for each key. So a
    key that very many texts share reaches the receiving task a few times per sender. The
    links found early travel along in rows with a negative part.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in build(batches) if build else batches:
            ids, sizes = batch["doc_id"].to_numpy(), batch["n_shingles"].to_numpy()
            families = np.zeros(len(ids), np.int64) if build else batch["family"].to_numpy()
            hashes = _all_shingles(batch)
            if not len(hashes):
                continue
            keys, owners, held = [], [], 0
            for some, rows in chain(keys_of(hashes, sizes, np.cumsum(sizes) - sizes), [(None, None)]):
                if some is not None:
                    keys.append(mix(some + families[rows].view(np.uint64)))
                    owners.append(ids[rows])
                    held += len(some)
                if keys and (held >= 1 << 18 or some is None):
                    all_keys, all_ids = np.concatenate(keys), np.concatenate(owners)
                    links, first = _stars(all_keys, all_ids)
                    yield exchange.pack(all_keys[first], all_ids[first], parts)
                    yield pa.RecordBatch.from_arrays([pa.array([-1 - int(ids[0]) % parts]), pa.array([links[0].tobytes()]), pa.array([links[1].tobytes()])], ["part", "keys", "ids"])
                    keys, owners, held = [], [], 0

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, known = [], [], [np.zeros((2, 0), np.int64)]
        for batch in batches:
            for part, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if part < 0:
                    known.append(np.stack([np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)]))
                else:
                    keys.append(np.frombuffer(a, np.uint64))
                    ids.append(np.frombuffer(b, np.int64))
        if keys:
            known.append(_stars(np.concatenate(keys), np.concatenate(ids))[0])
        del keys, ids
        links = _distinct(*np.concatenate(known, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    columns = ["doc_id", "text"] if build else ["family", "doc_id", "n_shingles", "shingles"]
    packed = sets.select(*columns).mapInArrow(emit, exchange.PACKED)
    return packed.repartition(parts, "part").mapInArrow(meet, "a long, b long").distinct()


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit, with at least one bit for each shingle.

    A shingle that only one of two sets has changes one bit, so sketches differ in no more bits than
    the sets in shingles. Their lengths are powers of two: the halves of one, combined by exclusive
    or, are the sketch of half its length.
    """
    bits = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    falls = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((falls & 1).astype(np.uint8), bitorder="little").tobytes()


def may_link(sizes: tuple[int, int], sketches: tuple[bytes, bytes], percent: int) -> bool:
    """False only if the sketches show that sets of these sizes are not linked."""
    short, long = sorted(sketches, key=len)
    other, length = int.from_bytes(long, "little"), len(long)
    while length > len(short):
        length //= 2
        other = (other >> 8 * length) ^ (other & ((1 << 8 * length) - 1))
    apart = (int.from_bytes(short, "little") ^ other).bit_count()
    return max(apart, abs(sizes[0] - sizes[1])) * (100 + percent) <= (100 - percent) * sum(sizes)


def sketch_builder(build: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Sketches in place of the sets that `build` makes."""

    def sketches(batches: Batches) -> Batches:
        for batch in build(batches):
            found = [sketch(np.frombuffer(s, np.uint64)) for s in batch["shingles"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in ("doc_id", "n_shingles", "print")], pa.array(found, pa.binary())], ["doc_id", "n_shingles", "print", "sketch"])

    return sketches


def near_links(docs: DataFrame, classes: DataFrame, percent: int, ranks: np.ndarray, parts: int, build: Callable[[Batches], Batches]) -> DataFrame:
    """Links a, b between the prints of sets, which connect all linked sets.

    Linked sets share a rare shingle. If at most FEW sets have it, each two of them are compared by the
    sketches in `classes`. Otherwise all of them are connected, whether near or not. A task sends at most
    FEW + 1 sets for each shingle, enough to tell that it is common; the others it connects itself.
    """
    keys_of = rare_shingles(percent, ranks)

    def emit(batches: Batches) -> Batches:
        for batch in build(batches):
            prints, sizes = batch["print"].to_numpy(), batch["n_shingles"].to_numpy()
            if not sizes.any():
                continue
            found = list(keys_of(_all_shingles(batch), sizes, np.cumsum(sizes) - sizes))
            keys, ids, place, links, _ = _meetings(mix(np.concatenate([k for k, _ in found])), prints[np.concatenate([r for _, r in found])], FEW)
            yield exchange.pack(keys[place <= FEW], ids[place <= FEW], parts)
            if links.size:
                yield pa.RecordBatch.from_arrays([pa.array([-1 - int(keys[0] % np.uint64(parts))]), pa.array([links[0].tobytes()]), pa.array([links[1].tobytes()])], ["part", "keys", "ids"])

    def meet(batches: Batches) -> Batches:
        keys, ids, known = [], [], [np.zeros((2, 0), np.int64)]
        for batch in batches:
            for part, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                if part < 0:
                    known.append(np.stack([np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)]))
                else:
                    keys.append(np.frombuffer(a, np.uint64))
                    ids.append(np.frombuffer(b, np.int64))
        pairs = np.zeros((2, 0), np.int64)
        if keys:
            *_, links, pairs = _meetings(np.concatenate(keys), np.concatenate(ids), FEW)
            known.append(links)
        for links, sure in ((_distinct(*np.concatenate(known, axis=1)), True), (pairs, False)):
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1]), pa.array(np.full(links.shape[1], sure))], ["a", "b", "sure"])

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(*(batch[n].to_pylist() for n in ("a_size", "b_size", "a_sketch", "b_sketch")))
            near = pa.array([may_link((m, n), (s, t), percent) for m, n, s, t in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    met = stored(docs.select("doc_id", "text").mapInArrow(emit, exchange.PACKED).repartition(parts, "part").mapInArrow(meet, "a long, b long, sure boolean").distinct(), "met")
    pairs = met.where("not sure").select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("print").alias(side), F.col("n_shingles").alias(f"{side}_size"), F.col("sketch").alias(f"{side}_sketch")), side)
    return met.where("sure").select("a", "b").unionByName(pairs.mapInArrow(compare, "a long, b long"))


def _meetings(keys: np.ndarray, ids: np.ndarray, few: int) -> tuple[np.ndarray, ...]:
    """The different pairs of key and id in order, and each one's place among those with its key.

    Then links from each id to the smallest one with its key, where more than `few` have it, and all pairs of
    ids with a common key, where no more have it.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[new], ids[new]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    counts = np.diff(starts, append=len(keys))
    place, count = np.arange(len(keys)) - np.repeat(starts, counts), np.repeat(counts, counts)
    common = (count > few) & (place > 0)
    links = _distinct(ids[common], np.repeat(ids[starts], counts)[common])
    pairs, left = [np.zeros((2, 0), np.int64)], np.flatnonzero(count <= few)
    for step in range(1, few):
        left = left[place[left] + step < count[left]]
        pairs.append(np.stack([ids[left], ids[left + step]]))
    return keys, ids, place, links, _distinct(*np.concatenate(pairs, axis=1))


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from ids to the smallest id with the same key, and where each key's smallest id is."""
    order = np.lexsort((ids, keys))
    starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] ^ np.uint64(1)))
    least = np.repeat(ids[order[starts]], np.diff(starts, append=len(keys)))
    other = ids[order] != least
    return _distinct(ids[order[other]], least[other]), order[starts]


def _distinct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The different pairs, as two rows."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return np.stack([a[new], b[new]])


def linked(common: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes + size - common)


def join_family(ids: np.ndarray, sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever an exact join of all pairs connects.

    Texts become pivots in turn. A pivot is compared only with texts that are not yet
    connected to it and whose distances to all earlier pivots are within the radius of its own.
    Texts with the same number in `known` are connected from the start.
    """
    count = len(ids)
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(count) if known is None else np.unique(known, return_inverse=True)[1], []
    most = np.bincount(group)[group] * 2 > count
    radius = 1 - percent / 100 + 1e-9
    seen: list[np.ndarray] = []
    done = np.zeros(count, bool)
    # Texts of middling size first: they tend to be near to most of their family. Those that
    # are mostly connected come last, when few others are left to compare them with.
    for pivot in np.lexsort((np.abs(sizes - np.median(sizes)), most)):
        done[pivot] = True
        near = ~done & (group != group[pivot])
        if not near.any():
            continue
        for far in seen:
            near &= ~(np.abs(far - far[pivot]) > radius)
        if not near.any():
            continue
        if near.sum() * 4 > count:
            common = np.bincount(owner[exchange.among(every, sets[pivot])], minlength=count)
        else:
            common = np.zeros(count, np.int64)
            for i in np.flatnonzero(near):
                common[i] = exchange.among(every[bounds[i] : bounds[i + 1]], sets[pivot]).sum()
        hits = np.flatnonzero(near & linked(common, sizes, sizes[pivot], percent))
        for i in hits:
            if group[i] != group[pivot]:
                links.append((int(ids[pivot]), int(ids[i])))
                group[group == group[i]] = group[pivot]
        if near.sum() * 4 > count and len(seen) < 32:
            seen.append(1 - common / (sizes + sizes[pivot] - common))
        if (group == group[0]).all():
            break
    return links


def _ring_links(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Divide families around one pivot each: links to the pivots, and the members of the rings.

    `members` has family, doc_id, n_shingles and shingles. Only the pivots' sets travel.
    """
    radius = 1 - percent / 100
    pivots = members.groupBy("family").agg(F.min_by(F.struct("doc_id", "shingles"), F.xxhash64("doc_id", "family")).alias("pivot"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch["shingles"].to_pylist()]
            pivots = [np.frombuffer(p, np.uint64) for p in batch["pivot_set"].to_pylist()]
            common = np.array([exchange.among(s, p).sum() for s, p in zip(sets, pivots)], np.int64)
            sizes, others = np.array([len(s) for s in sets], np.int64), np.array([len(p) for p in pivots], np.int64)
            far = 1 - common / np.maximum(sizes + others - common, 1)
            near = 100 * common >= percent * (sizes + others - common)
            names = ["family", "doc_id", "n_shingles", "shingles", "pivot_id"]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], pa.array(far, pa.float64()), pa.array(near, pa.bool_())], [*names, "far", "near"])

    beside = members.join(pivots, "family").select("*", F.col("pivot.doc_id").alias("pivot_id"), F.col("pivot.shingles").alias("pivot_set")).drop("pivot")
    measured = beside.mapInArrow(measure, "family long, doc_id long, n_shingles long, shingles binary, pivot_id long, far double, near boolean").checkpoint()
    links = measured.where("near").select(F.col("doc_id").alias("a"), F.col("pivot_id").alias("b"))
    ring = F.when(F.col("near"), 0).otherwise(F.greatest(F.lit(1), F.floor(F.col("far") / radius - 1e-9)))
    placed = measured.where("doc_id != pivot_id").withColumn("own", ring)
    filled = placed.where("own > 0").select("family", F.col("own").alias("ring")).distinct()
    rings = placed.select("family", "doc_id", "n_shingles", "shingles", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("ring")).join(filled, ["family", "ring"], "left_semi")
    return links, rings.select(F.xxhash64("family", "ring", F.lit(1)).alias("family"), "doc_id", "n_shingles", "shingles")


def _pivot_links(members: DataFrame, percent: int) -> DataFrame:
    """Links of all members to many pivots of their family. Only the pivots' sets travel."""
    drawn = members.groupBy("family", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS)).alias("turn")).agg(F.min_by(F.struct("doc_id", "shingles"), F.xxhash64("doc_id", "family")).alias("pivot"))
    pivots: dict[int, list[tuple[int, bytes]]] = {}
    for family, (pivot, shingles) in drawn.select("family", "pivot").collect():
        pivots.setdefault(family, []).append((pivot, bytes(shingles)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            families, ids, sizes = (batch[n].to_numpy() for n in ("family", "doc_id", "n_shingles"))
            every, bounds = _all_shingles(batch), np.concatenate([[0], np.cumsum(sizes)])
            found = [np.zeros((2, 0), np.int64)]
            for family in np.unique(families).tolist():
                rows = np.flatnonzero(families == family)
                hashes = np.concatenate([every[bounds[i] : bounds[i + 1]] for i in rows])
                owner = np.repeat(np.arange(len(rows)), sizes[rows])
                for pivot, packed in pivots[family]:
                    own = np.frombuffer(packed, np.uint64)
                    common = np.bincount(owner[exchange.among(hashes, own)], minlength=len(rows))
                    near = ids[rows[linked(common, sizes[rows], len(own), percent)]]
                    found.append(np.stack([near, np.full(len(near), pivot)]))
            links = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    return members.select("family", "doc_id", "n_shingles", "shingles").mapInArrow(measure, "a long, b long")


def divided(members: DataFrame, percent: int, largest: int) -> tuple[DataFrame, DataFrame]:
    """Divide families that rings don't: links to many pivots, and members of the tasks that find all others.

    Texts outside their family's largest connected group and those in it are cut into pieces of
    half a task. Each piece from outside meets every piece; those of the group don't meet each other.
    """
    links = _pivot_links(members, percent).checkpoint()
    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    known = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    sums = known.groupBy("family", "component").agg(F.sum("n_shingles").alias("total"))
    sums = sums.groupBy("family").agg(F.max_by("component", F.struct("total", "component")).alias("main"), F.max("total").alias("inside"), F.sum("total").alias("total"))
    half = max(1, largest // 2)
    pieces = sums.select("family", "main", F.ceil((F.col("total") - F.col("inside")) / half).alias("outer"), F.ceil(F.col("inside") / half).alias("inner")).where("outer > 0")
    inside, number = F.col("component") == F.col("main"), F.xxhash64("doc_id", F.lit(5))
    piece = F.when(inside, F.col("outer") + F.pmod(number, F.col("inner"))).otherwise(F.pmod(number, F.col("outer")))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    met = known.join(F.broadcast(pieces), "family").withColumn("piece", piece).withColumn("other", F.explode(others)).where("piece != other")
    task = F.xxhash64("family", F.least("piece", "other"), F.greatest("piece", "other"))
    return links, met.select(task.alias("family"), "doc_id", "n_shingles", "shingles", "component")


def _narrower(members: DataFrame, percent: int) -> DataFrame:
    """Divide families that would take too many comparisons: only texts with a rare shingle in common stay together.

    Shingles are counted among these families alone, so that what made them large counts as common.
    Only sizes and new groups are stored. They are small beside the sets and travel to them.
    """
    sizes = members.groupBy("family").agg((F.count("doc_id") * F.sum("n_shingles").cast("double")).alias("work"), F.sum("n_shingles").alias("total"))
    wide = stored(sizes.where(F.col("work") > COMPARISONS), "wide")
    total = wide.agg(F.sum("total")).first()[0]
    if not total:
        return members
    large = members.join(wide, "family", "left_semi")
    parts = max(6, total * 8 // exchange.PART_BYTES)
    groups = stored(connected_components(candidate_links(large, rare_shingles(percent, shingle_ranks(large)), parts)), "groups")
    divided = large.join(groups.withColumnRenamed("id", "doc_id"), "doc_id").withColumn("family", F.xxhash64("family", "component"))
    return members.join(wide, "family", "left_anti").unionByName(divided.drop("component"))


def exact_links(members: DataFrame, percent: int, largest: int = FAMILY_SHINGLES) -> DataFrame:
    """Links within families, enough to connect all that the exact join connects."""
    schema = "a long, b long"

    def join(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        known = table["component"].to_numpy() if "component" in table.column_names else None
        links = join_family(table["doc_id"].to_numpy(), sets, percent, known)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    found = []
    before = None
    while True:
        members = _narrower(members, percent)
        sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count("doc_id").alias("count")).where("count > 1")
        sizes = stored(sizes, "families")
        large = sizes.where(F.col("total") > largest)
        left = tuple(large.agg(F.count("total"), F.sum("total")).first())
        small = members.join(sizes.where(F.col("total") <= largest), "family", "left_semi")
        found.append(small.groupBy("family").applyInArrow(join, schema))
        if not left[0]:
            break
        wide = members.join(large, "family", "left_semi")
        if before is not None and 4 * left[1] > 3 * before:  # rings hardly divide what is left
            links, tasks = divided(wide, percent, largest)
            found += [links, tasks.groupBy("family").applyInArrow(join, schema)]
            break
        before = left[1]
        links, members = _ring_links(wide, percent)
        found.append(links)
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def similar_groups(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to, itself included.

    Texts are linked if 100 * shared shingles >= percent * shingles of either. Equal sets
    are compared once, through the smallest id that has them. Empty sets link with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    build = set_builder(width)
    if percent >= PARTS_FROM:
        sizes = shingle_sets(docs, width, with_sets=False).drop("shingles").checkpoint()
    else:
        sizes = docs.select("doc_id", "text").mapInArrow(sketch_builder(build), SKETCHES).checkpoint()
    parts = max(6, key_count(sizes, percent) // PART_KEYS)
    same = sizes.where("n_shingles > 0").groupBy("n_shingles", "print")
    classes = same.agg(F.min("doc_id").alias("class_id"))
    if percent >= PARTS_FROM:
        families, member = connected_components(candidate_links(docs, equal_parts(percent), parts, build)), "class_id"
    else:
        sketches = same.agg(F.first("sketch").alias("sketch"))
        families, member = connected_components(near_links(docs, sketches, percent, shingle_ranks(docs, build), parts, build)), "print"
    members = classes.join(families, F.col(member) == F.col("id")).select(F.col("class_id").alias("doc_id"), F.col("component").alias("family"))
    # Stored as a table, whose size Spark knows: if it is small, it travels to the texts, not they to it.
    # Sets are made where text and family have met, so that they don't travel for the family again.
    members = stored(members.join(members.groupBy("family").count().where("count > 1"), "family", "left_semi"), "members")

    def family_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in build(iter([batch])):
                columns = [sets[name] for name in ("doc_id", "n_shingles", "shingles")]
                yield pa.RecordBatch.from_arrays([batch["family"].slice(done, sets.num_rows), *columns], ["family", "doc_id", "n_shingles", "shingles"])
                done += sets.num_rows

    texts = docs.select("doc_id", "text").join(members, "doc_id").select("family", "doc_id", "text")
    members = texts.mapInArrow(family_sets, "family long, doc_id long, n_shingles long, shingles binary").checkpoint()
    groups = connected_components(exact_links(members, percent)).withColumnRenamed("id", "class_id")
    placed = sizes.select("doc_id", "n_shingles", "print").join(classes, ["n_shingles", "print"], "left").join(groups, "class_id", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-identical documents: nine tenths of their three-word shingles in common."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
