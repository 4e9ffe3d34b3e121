"""A Merkle manifest of a document table: one root that fixes every row, and a proof for each.

Documents are leaves. Every 8 neighbours become one node of the next level until each
language has one root, and these roots form the tree's top in the same way. A document's
witness holds, level by level, the digests that stand left and right of it, so anyone who
has a document, its witness and the root can tell whether the document was changed.

Trees are built by appending. An open run keeps its subtrees together with the witnesses of
the documents below; once a run is complete, those witnesses grow by one step. Each task
appends one aligned block of nodes, and the blocks' roots are appended in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm.numbering import numbered, stored

ARITY = 8
LEVELS = 4  # levels that one task builds, so a block has 4,096 nodes
NODES = "tree string, position long, size long, node string"
WITNESSES = "tree string, block long, steps array<string>, subroot string, root string"
_WITNESSES = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("steps", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Steps = list[str]  # what stands left and right of a node in its run, then of that run in the next, and so on


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(size: int, most: int) -> int:
    """Levels that a block of at most so many adds to a tree of `size` nodes."""
    return next((n for n in range(most) if ARITY**n >= size), most)


def grow(nodes: Iterable[str], levels: int) -> tuple[str, list[Steps]]:
    """Append nodes to an empty tree of so many levels; its root and each node's witness."""
    witnesses: list[Steps] = []
    runs: list[list[tuple[str, list[Steps]]]] = [[] for _ in range(levels + 1)]

    def complete(level: int) -> None:
        run, runs[level] = runs[level], []
        digests = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in below:
                witness += step
        runs[level + 1].append((digest("".join(digests)), [w for _, below in run for w in below]))

    for node in nodes:
        witnesses.append([])
        runs[0].append((node, [witnesses[-1]]))
        for level in range(levels):
            if len(runs[level]) < ARITY:
                break
            complete(level)
    for level in range(levels):
        if runs[level]:
            complete(level)
    return runs[levels][0][0], witnesses


def fold(leaf: str, steps: Steps) -> str:
    """The root that a leaf and its witness lead to."""
    for left, right in zip(steps[::2], steps[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / ARITY**levels))


def block_roots(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The roots of all blocks, as nodes of a smaller tree."""

    def root(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        node, _ = grow(rows.sort_by("position")["node"].to_pylist(), levels_of(size, levels))
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [-(-size // ARITY**levels)], "node": [node]})

    return _blocks(nodes, levels).select("tree", "block", "position", "size", "node").groupBy("tree", "block").applyInArrow(root, NODES)


def raised(nodes: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of these, up to one root for each tree."""
    tiers, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(tiers) == 1 or size > 1:
        tiers.append(stored(block_roots(tiers[-1], levels), "block-roots"))
        size = -(-size // ARITY**levels)
    return tiers


def with_witnesses(nodes: DataFrame, above: DataFrame, work: Callable[[pa.Table, list[Steps], dict], pa.Table], schema: str, levels: int = LEVELS) -> DataFrame:
    """Apply `work` to each block's nodes in order, their witnesses up to the root, and the row of `above` for the block."""

    def each(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, over = rows.sort_by("position"), upper.to_pylist()[0]
        _, witnesses = grow(rows["node"].to_pylist(), levels_of(rows["size"][0].as_py(), levels))
        return work(rows, [steps + over["steps"] for steps in witnesses], over)

    return _blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(each, schema)


def _for_blocks(rows: pa.Table, witnesses: list[Steps], over: dict) -> pa.Table:
    """The witnesses of block roots, for the blocks themselves."""
    count = rows.num_rows
    return pa.table([rows["tree"], rows["position"], witnesses, [over["subroot"]] * count, [over["root"]] * count], schema=_WITNESSES)


def _for_trees(rows: pa.Table, witnesses: list[Steps], over: dict) -> pa.Table:
    """The witnesses of the groups' roots, for the groups' own trees."""
    count = rows.num_rows
    return pa.table([rows["name"], [0] * count, witnesses, rows["node"], [over["root"]] * count], schema=_WITNESSES)


def with_proofs(leaves: DataFrame, order: list[str], work: Callable[[pa.Table, list[Steps], dict], pa.Table], schema: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest over rows of `tree` (a group's name, not null) and `node` (a leaf), then apply `work` as above.

    `work` gets the leaves of a block with all their columns, each one's witness, and a dict
    with the block's `subroot` and `root`. Groups are ordered by the bytes of their names.
    No task holds more than one block, and a few small jobs run for each 4 levels.
    """
    tiers = raised(numbered(leaves, "tree", order), levels)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    top = raised(numbered(subroots, "tree", ["name"]), levels)
    nothing = F.lit(None).cast("string")
    above = top[-1].select("tree", F.col("position").alias("block"), F.array().cast("array<string>").alias("steps"), nothing.alias("subroot"), F.col("node").alias("root"))
    for nodes in top[-2:0:-1]:
        above = with_witnesses(nodes, above, _for_blocks, WITNESSES, levels)
    above = with_witnesses(top[0], above, _for_trees, WITNESSES, levels)
    for nodes in tiers[-2:0:-1]:
        above = with_witnesses(nodes, above, _for_blocks, WITNESSES, levels)
    return with_witnesses(tiers[0], above, work, schema, levels)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read the same; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(text: Column) -> Column:
    """The digest of a document with this text."""
    return F.sha2(F.concat(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)]), 256)


def by_language(docs: DataFrame, **columns: Column) -> DataFrame:
    """doc_id, the leaf as `node` and the language's tree of each document; null is a language and comes first."""
    return docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), leaf(F.col("text")).alias("node"), *[c.alias(name) for name, c in columns.items()])


def manifest(docs: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root and witness (array of strings for `fold`) of every document.

    Null and repeated ids are leaves like others; rows that tie in id are ordered by leaf. An
    empty table gives no rows. Columns beyond those of a document don't count.
    """

    def work(rows: pa.Table, witnesses: list[Steps], over: dict) -> pa.Table:
        count = rows.num_rows
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": [over["subroot"]] * count, "root": [over["root"]] * count, "witness": pa.array(witnesses, pa.list_(pa.string()))})

    return with_proofs(by_language(docs), ["doc_id", "node"], work, "doc_id long, leaf string, subroot string, root string, witness array<string>")


def audit(docs: DataFrame, found: Column, levels: int = LEVELS) -> DataFrame:
    """Check documents against their manifest, given the leaf that was `found` for each when it was read again.

    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the witness), folded_root
    (what the found leaf and the witness lead to) and verified (whether that's the root).
    """

    def work(rows: pa.Table, witnesses: list[Steps], over: dict) -> pa.Table:
        count = rows.num_rows
        folded = [fold(leaf, steps) for leaf, steps in zip(rows["found"].to_pylist(), witnesses)]
        return pa.table({
            "doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": [over["subroot"]] * count, "root": [over["root"]] * count,
            "proof_sha256": [digest("".join(steps)) for steps in witnesses], "folded_root": folded, "verified": [f == over["root"] for f in folded],
        })

    return with_proofs(by_language(docs, found=found), ["doc_id", "node"], work, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean", levels)


def without_capitals() -> Column:
    """The leaves of documents of which a third, chosen by id, lost their capitals A-Z."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return F.when(changed, leaf(F.translate("text", UPPER, UPPER.lower()))).otherwise(leaf(F.col("text")))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, tried on texts of which a third were changed since."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"), without_capitals())
