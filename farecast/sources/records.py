"""CSV records of files of any size, read in parallel although quoted text may span lines.

Spark splits a large text file at line breaks, but a line break within quotes doesn't end a
record. Whether one does depends on the quotes before it: after an odd number, the text is
still open. So one pass counts the quotes of each split, which tells how every split starts,
and a second one joins the lines of each record. Records that cross splits are put together
from their parts.

Quotes may only stand around fields and, doubled, inside them, as CSV writers put them.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = "record string, file string, start long, part string"
# Parts of a record that crosses splits: its first (or that of the header), those in between and its last.
HEADER, FIRST, BETWEEN, LAST = "header", "first", "between", "last"


def lines_of(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` with its file and the start of its split."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def split_starts(lines: DataFrame) -> dict[str, dict[int, bool]]:
    """For each file and split, whether the split starts within quotes. The driver gets one number per split."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    found: dict[str, dict[int, bool]] = {}
    odd = {(r["file"], r["start"]): r["quotes"] % 2 for r in lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).collect()}
    within = {file: False for file, _ in odd}
    for file, start in sorted(odd):
        found.setdefault(file, {})[start] = within[file]
        within[file] ^= bool(odd[file, start])
    return found


def join_lines(lines: DataFrame, starts: dict[str, dict[int, bool]], names: Sequence[str]) -> DataFrame:
    """Records of all splits, without header and empty lines; ``part`` is null for whole records."""
    names = list(names)

    def is_header(record: str, file: str) -> bool:
        found = next(csv.reader([record.removeprefix("\ufeff")], strict=True))
        if found != names:
            raise ValueError(f"malformed {file}: its columns are {found}, not {names}")
        return True

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces, within, begun, first_record = None, [], False, False, False

        def unfinished() -> pa.RecordBatch:
            return _batch(["\n".join(pieces)], *split, BETWEEN if begun else HEADER if first_record else FIRST)

        for batch in batches:
            for (file, start), lines in _by_split(batch):
                if (file, start) != split:
                    if pieces:
                        yield unfinished()
                    split, pieces, first_record = (file, start), [], start == 0
                    if start not in starts.get(file, {}):
                        raise RuntimeError(f"{file} was split anew while it was read: set spark.sql.files.minPartitionNum")
                    begun = within = starts[file][start]
                open_after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + within) % 2
                ends = np.flatnonzero(open_after == 0) + 1
                within = bool(open_after[-1])
                whole = int(ends[-1]) if len(ends) else 0
                if whole:
                    records = _joined(lines[:whole], ends)
                    if pieces:
                        records = pa.concat_arrays([pa.array(["\n".join([*pieces, records[0].as_py()])], records.type), records[1:]])
                        pieces = []
                    records = _without_return(records)
                    if begun:
                        yield _batch(records[:1], file, start, LAST)
                        records, begun = records[1:], False
                    records = records.filter(pc.not_equal(records, ""))
                    if first_record and len(records) and is_header(records[0].as_py(), file):
                        records, first_record = records[1:], False
                    yield _batch(records)
                pieces += lines[whole:].to_pylist()
        if pieces:
            yield unfinished()

    return lines.mapInArrow(join, PARTS)


def _by_split(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of a batch, one array for each run of lines from the same split of a file."""
    lines, files, starts = (batch.column(name) for name in ("value", "file", "start"))
    if not len(lines):
        return
    changes = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1]))
    edges = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist(), len(lines)]
    for begin, end in zip(edges, edges[1:]):
        yield (files[begin].as_py(), starts[begin].as_py()), lines[begin:end]


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """One text per record from its lines; ``ends`` has the number of lines up to the end of each record."""
    if len(ends) == len(lines):
        return lines
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def _without_return(records: pa.Array) -> pa.Array:
    """Records without the carriage return that ends them in files with Windows line ends."""
    returns = pc.ends_with(records, "\r")
    return pc.if_else(returns, pc.utf8_slice_codeunits(records, 0, -1), records) if pc.any(returns).as_py() else records


def _batch(records: pa.Array | list[str], file: str | None = None, start: int | None = None, part: str | None = None) -> pa.RecordBatch:
    """Rows of :data:`PARTS`; whole records need no file, start and part."""
    n = len(records)
    records = records.cast(pa.string()) if isinstance(records, pa.Array) else pa.array(records, pa.string())
    rest = [pa.array([value] * n, kind) if value is not None else pa.nulls(n, kind) for value, kind in ((file, pa.string()), (start, pa.int64()), (part, pa.string()))]
    return pa.RecordBatch.from_arrays([records, *rest], ["record", "file", "start", "part"])


def joined_parts(parts: DataFrame) -> DataFrame:
    """Whole records, but no header, from the parts that splits hold of them: two per split at most."""
    begins = F.col("part").isin(HEADER, FIRST).cast("int")
    in_order = Window.partitionBy("file").orderBy("start", begins)
    numbered = parts.withColumn("number", F.sum(begins).over(in_order))
    pieces = F.array_sort(F.collect_list(F.struct("start", "record")))
    joined = numbered.groupBy("file", "number").agg(F.array_join(pieces["record"], "\n").alias("record"), F.max(F.col("part") == HEADER).alias("header"))
    return joined.where("not header").select("record")


def read_records(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """One text column per name from all CSV files under ``path``, each of which starts with these names.

    A record with more or fewer fields fails the read.
    """
    lines = lines_of(spark, path)
    starts = split_starts(lines)
    found = join_lines(lines, starts, names)
    records = found.where("part is null").select("record")
    if any(within for splits in starts.values() for within in splits.values()):
        records = records.unionByName(joined_parts(found.where("part is not null")))
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    options = {"quote": '"', "escape": '"', "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # Later filters stay above a generator. Above a plain column they would be moved below it, each with its own parsing of the record.
    return records.select(F.inline(F.array(F.from_csv("record", schema, options))))
