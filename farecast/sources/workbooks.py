"""Distributed ingestion of spreadsheet workbooks (zipped XML), first sheet of each.

Spark has no built-in spreadsheet source, so the folder is read with the
``binaryFile`` source and each workbook is decoded on an executor by
``mapInArrow``: one workbook is one unit of work, and scale comes from many
files. The decoder reads cell values only (shared and inline strings, numbers,
booleans; an absent cell is null), streams the sheet XML, and emits Arrow
batches of a declared schema. Text equal to a missing-value token becomes null.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farecast.config import MISSING_TOKENS
from farecast.functions.text import null_missing_tokens

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
BATCH_ROWS = 20_000


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _text_of(elem) -> str:
    """Concatenated ``t`` runs of a string item, skipping phonetic runs."""
    parts = []

    def walk(node):
        for child in node:
            name = _local(child.tag)
            if name == "rPh":
                continue
            if name == "t":
                if child.text:
                    parts.append(child.text)
            else:
                walk(child)

    walk(elem)
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(e for e in book.iter() if _local(e.tag) == "sheet")
    rid = sheet.get(f"{{{_DOC_REL}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_PKG_REL}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no relationship for its first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as f:
        for _, elem in ET.iterparse(f, events=("end",)):
            if _local(elem.tag) == "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = next((c for c in cell if _local(c.tag) == "is"), None)
        return ("s", _text_of(node)) if node is not None else None
    v = next((c for c in cell if _local(c.tag) == "v"), None)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return ("s", shared[int(v.text)])
    if kind in ("str",):
        return ("s", v.text)
    if kind == "b":
        return ("b", v.text.strip() == "1")
    if kind == "e":
        return None
    return ("n", v.text)


def iter_sheet_rows(content: bytes) -> Iterator[dict[int, tuple]]:
    """Rows of a workbook's first sheet as {column index: (kind, value)}."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        last = 0
        with zf.open(_first_sheet_path(zf)) as f:
            for _, elem in ET.iterparse(f, events=("end",)):
                if _local(elem.tag) != "row":
                    continue
                number = int(elem.get("r") or last + 1)
                for _ in range(last + 1, number) if last else ():
                    yield {}  # rows without cells may be left out of the file
                last = number
                row, pos = {}, -1
                for cell in elem:
                    if _local(cell.tag) != "c":
                        continue
                    ref = cell.get("r")
                    pos = _column_index(ref) if ref else pos + 1
                    value = _cell_value(cell, shared)
                    if value is not None:
                        row[pos] = value
                yield row
                elem.clear()


def _convert(value, dtype: T.DataType, column: str):
    if value is None:
        return None
    kind, v = value
    if isinstance(dtype, T.StringType):
        if kind == "b":
            return "TRUE" if v else "FALSE"
        return v
    if isinstance(dtype, T.BooleanType):
        if kind == "b":
            return v
        raise ValueError(f"column {column}: {v!r} is not a boolean cell")
    if kind == "s" and v in MISSING_TOKENS:
        return None
    if kind == "s":
        raise ValueError(f"column {column}: text {v!r} in a numeric column")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        try:
            return int(v)
        except ValueError:
            number = float(v)
            if number != int(number):
                raise ValueError(f"column {column}: {v!r} is not a whole number") from None
            return int(number)
    return float(v)


def decode_workbook(content: bytes, schema: T.StructType, path: str = "") -> Iterator[pa.RecordBatch]:
    """Arrow batches of the first sheet's rows, typed by ``schema`` (header row names the columns)."""
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    rows = iter_sheet_rows(content)
    header = next(rows, None)
    if header is None:
        return
    names = {i: v[1] if v[0] == "s" else str(v[1]) for i, v in header.items()}
    index = {name: i for i, name in names.items()}
    missing = [f.name for f in schema.fields if f.name not in index]
    if missing:
        raise ValueError(f"workbook {path}: first sheet has no column {missing[0]!r}")
    fields = [(f.name, f.dataType, index[f.name]) for f in schema.fields]
    cols = [[] for _ in fields]
    count = 0
    for row in rows:
        for k, (name, dtype, i) in enumerate(fields):
            cols[k].append(_convert(row.get(i), dtype, name))
        count += 1
        if count == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(cols, arrow_schema)], schema=arrow_schema)
            cols, count = [[] for _ in fields], 0
    if count:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(cols, arrow_schema)], schema=arrow_schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
    }
    for cls, atype in mapping.items():
        if isinstance(dtype, cls):
            return atype
    raise TypeError(f"unsupported workbook column type {dtype}")


def decode_binary_files(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode a ``binaryFile`` DataFrame (path, content, ...) into rows of ``schema``.

    Works on batch and streaming DataFrames alike.
    """
    def decode(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                yield from decode_workbook(content, schema, path)

    return null_missing_tokens(df.select("path", "content").mapInArrow(decode, schema))


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Read the first sheet of every workbook in ``folder`` into one typed table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return decode_binary_files(files, schema)
