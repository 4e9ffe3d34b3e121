"""Find near-duplicate embeddings: learned binary codes, Hamming tables, exact reranking.

Iterative quantisation learns a rotation of the principal directions under which signs are
balanced and lose little. The signs of a rotated vector are its code. Near vectors differ
in few bits, so they agree completely on at least one of several blocks of bits, each the
key of one table. No two tables share bits: more tables need more rotations, and their
number follows from how many pairs right at the threshold are found. All vectors that share a key are compared by the cosine of their original
values in double precision; the codes decide only who meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm.components import connected_components
from farecast.session import checkpoint_dir

LEAST_COSINE = 0.98
SAMPLE = 20_000  # vectors that the rotation is learned from; all vectors are indexed
MISS = 0.005  # share of links right at the threshold that all tables together may miss
MOST_BITS = 64  # of one rotation
LEARNED = 8  # rotations that are learned; further ones are random, so that they can't repeat each other
PAIRS = 20_000  # made right at the threshold, to measure misses
CROWD = 4_096  # vectors of one key that are compared as one piece


Codes = tuple[np.ndarray, np.ndarray, int]  # centre, planes of all tables, and bits of a key


def learn_rotation(flat: np.ndarray, draw: np.random.Generator, rounds: int = 40) -> np.ndarray:
    """A rotation of centred vectors after which signs lose little; random without rounds."""
    turn = np.linalg.qr(draw.normal(size=(flat.shape[1], flat.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return turn


def pairs_at(vectors: np.ndarray, cosine: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and partners at this cosine: half of them in any direction, half in directions in which the vectors differ."""
    one = vectors[draw.integers(len(vectors), size=PAIRS)]
    away = draw.normal(size=one.shape)
    half = PAIRS // 2
    some = draw.integers(len(vectors), size=half)
    away[half:] = vectors[some] - vectors[(some + draw.integers(1, len(vectors), size=half)) % len(vectors)]
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    other = cosine * one + math.sqrt(max(0.0, 1 - cosine**2)) * away
    return one, other / np.linalg.norm(other, axis=1, keepdims=True)


def table_keys(vectors: np.ndarray, codes: Codes) -> np.ndarray:
    """Each vector's key in every table."""
    centre, planes, bits = codes
    signs = ((vectors - centre) @ planes >= 0).reshape(len(vectors), -1, bits)
    return (signs.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=2, dtype=np.uint32)


def learn_codes(vectors: np.ndarray, count: int, cosine: float) -> Codes:
    """Enough bits to keep keys rare among `count` vectors like these unit vectors, enough tables to find links.

    Angles are wider as seen from the vectors' mean. Where most vectors are so near to it
    that links would look like any other pair, codes are taken from the origin instead.
    Learning moves its own vectors away from where signs change, so misses are measured on
    vectors that it has not seen.
    """
    unseen = vectors
    if len(vectors) > 3:
        vectors, unseen = vectors[::2], vectors[1::2]
    draw = np.random.default_rng(7)
    bits = min(32, max(10, math.ceil(math.log2(count + 1)) - 2))
    centre = vectors.mean(axis=0)
    if np.median(np.linalg.norm(vectors - centre, axis=1)) < 2 * math.sqrt(max(0.0, 2 - 2 * cosine)):
        centre = np.zeros_like(centre)
    width = vectors.shape[1]
    _, _, axes = np.linalg.svd(np.cov((vectors - vectors.mean(axis=0)).T).reshape(width, width))
    plane = axes[:MOST_BITS].T
    flat = (vectors - centre) @ plane
    one, other = pairs_at(unseen, cosine, draw)
    found, planes, turns, tables = np.zeros(PAIRS, bool), np.zeros((width, 0)), 0, 0
    while True:
        while planes.shape[1] < (tables + 1) * bits:
            planes = np.hstack([planes, plane @ learn_rotation(flat, draw, 40 if turns < LEARNED else 0)])
            turns += 1
        own = centre, planes[:, tables * bits : (tables + 1) * bits], bits
        found |= (table_keys(one, own) == table_keys(other, own))[:, 0]
        tables += 1
        if found.reshape(2, -1).mean(axis=1).min() >= 1 - MISS:
            return centre, planes[:, : tables * bits], bits


def _decoded(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v, np.float64) for v in column.to_pylist()]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the unit vector's bytes, without those that can have no links.

    Those are vectors without a label, null or empty ones, and ones whose length is zero or
    that hold a null, an infinity or a NaN.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, good = [], []
            for value in batch["embedding"].to_pylist():
                vector = np.array([math.nan if x is None else x for x in value or []], np.float64)
                largest = np.abs(vector).max(initial=0.0)
                ok = bool(0 < largest < math.inf)
                if ok:
                    vector = vector / largest
                    vector /= np.linalg.norm(vector)
                good.append(ok)
                units.append((vector + 0.0).tobytes() if ok else b"")
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"].cast(pa.string()), pa.array(units, pa.binary())], ["vec_id", "label", "unit"]).filter(pa.array(good, pa.bool_()))

    return vectors.select("vec_id", "label", "embedding").where("label is not null and embedding is not null").mapInArrow(normalise, "vec_id long, label string, unit binary")


def compare(ids: np.ndarray, units: np.ndarray, copies: np.ndarray, found: np.ndarray, sides: np.ndarray, table: int, cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links among vectors that share a key: for each the copies it links with, and pairs that connect them all.

    `found` has the vectors' keys in all tables. A pair that an earlier table brought together counts there. With two sides, only
    vectors of different sides are compared.
    """
    count, root, pairs = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for start in range(0, len(ids), 512):
        stop = min(start + 512, len(ids))
        near = units[start:stop] @ units.T >= cosine
        near[np.arange(stop - start), np.arange(start, stop)] = False
        if sides.any():
            near &= sides[start:stop, None] != sides[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        fresh = np.ones(len(a), bool)
        for earlier in found.T[:table]:
            fresh &= earlier[start + a] != earlier[b]
        a, b = a[fresh] + start, b[fresh]
        count += np.bincount(a, copies[b], len(ids)).astype(np.int64)
        for one in np.unique(a):
            others = np.unique(root[b[a == one]])
            for other in others[others != root[one]]:
                pairs.append((int(ids[one]), int(ids[np.flatnonzero(root == other)[0]])))
                root[root == other] = root[one]
    return count, pairs


def near_duplicates(vectors: DataFrame, cosine: float = LEAST_COSINE, sample: int = SAMPLE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, embedding and label.

    Vectors link if their labels are equal and their cosine is at least `cosine`. Equal
    vectors are compared once, with their number as weight. A vector without links, or one
    that can have none, is its own component. Vectors of different lengths never link. A
    key that many vectors share is cut into pieces, and each pair of pieces is its own task.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = usable_vectors(vectors).checkpoint()
    classes = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("class_id"), F.count("vec_id").alias("copies")).checkpoint()
    total = classes.count()
    drawn = _decoded(classes.orderBy(F.xxhash64("class_id")).select("unit").limit(sample).toArrow()["unit"])
    widths = {len(v) for v in drawn}
    models = {w: learn_codes(np.stack([v for v in drawn if len(v) == w]), total, cosine) for w in widths if sum(len(v) == w for v in drawn) > 1}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _decoded(batch["unit"])
            lengths = np.array([len(u) for u in units])
            keys: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(units)
            for width in np.unique(lengths).tolist():
                if width not in models:  # too rare for the sample
                    any_way = np.random.default_rng(5).normal(size=(1000, width))
                    models[width] = learn_codes(any_way / np.linalg.norm(any_way, axis=1, keepdims=True), total, cosine)
                rows = np.flatnonzero(lengths == width)
                for row, own in zip(rows, table_keys(np.stack([units[i] for i in rows]), models[width])):
                    keys[row] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary()), pa.array([k.astype(np.int64) for k in keys], pa.list_(pa.int64()))], [*batch.schema.names, "code", "found"])

    coded = classes.mapInArrow(encode, "label string, unit binary, class_id long, copies long, code binary, found array<long>")
    filed = coded.select("*", F.posexplode("found").alias("tab", "found_key")).select(
        "class_id", "copies", "code", "unit", "tab", F.xxhash64("label", F.length("unit"), "tab", "found_key").alias("key")
    )
    crowds = coded.select("label", F.length("unit").alias("size"), F.posexplode("found").alias("tab", "found_key")).groupBy(F.xxhash64("label", "size", "tab", "found_key").alias("key")).count()
    pieces = crowds.where("count > 1").select("key", F.ceil(F.col("count") / CROWD).alias("pieces"))
    side = F.pmod(F.xxhash64("class_id"), F.col("pieces"))
    met = filed.join(pieces, "key").withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    met = met.select(F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other")).alias("key"), "tab", "class_id", "copies", "code", "unit", F.when(F.col("side") > F.col("other"), 1).when(F.col("side") < F.col("other"), 2).otherwise(0).alias("side"))

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def judged(table: pa.Table) -> pa.RecordBatch:
            keys = table["key"].to_numpy()
            columns = [table[n].to_numpy() for n in ("class_id", "copies", "side", "tab")]
            codes, packed = table["code"].to_pylist(), table["unit"].to_pylist()
            edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1, append=keys[-1:] ^ 1))
            out: list[tuple[int, int, int]] = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a > 1:
                    ids, copies, sides, tabs = (c[a:b] for c in columns)
                    units = np.frombuffer(b"".join(packed[a:b]), np.float64).reshape(b - a, -1)
                    found = np.frombuffer(b"".join(codes[a:b]), np.uint32).reshape(b - a, -1)
                    counts, pairs = compare(ids, units, copies, found, sides, int(tabs[0]), cosine)
                    out += [(int(i), int(i), int(n)) for i, n in zip(ids, counts) if n]
                    out += [(x, y, 0) for x, y in pairs]
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in out], pa.int64()) for n in range(3)], ["a", "b", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            keys = batch["key"].to_numpy()
            if keys[-1] == held[0]["key"][0].as_py():
                continue
            whole = pa.Table.from_batches(held)
            cut = whole.num_rows - int(np.argmax((keys != keys[-1])[::-1]))
            yield judged(whole.slice(0, cut))
            held = whole.slice(cut).combine_chunks().to_batches()
        if held:
            yield judged(pa.Table.from_batches(held))

    links = met.repartition("key").sortWithinPartitions("key").mapInArrow(rerank, "a long, b long, n long").checkpoint()
    counts = links.where("a = b").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("linked"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("id", "class_id")
    known = classes.join(counts, "class_id", "left").join(groups, "class_id", "left")
    placed = usable.join(known, ["label", "unit"]).select("vec_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    per_id = placed.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = vectors.select("vec_id").join(per_id, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
