import csv
import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from farecast.operators.clean import drop_incomplete
from farecast.sources import fs
from farecast.sources.csv import read_csv, read_untyped_csv
from farecast.sources.parquet import read_complete_parquet, write_parquet
from farecast.sources.versions import (
    VersionExistsError,
    list_versions,
    load_all_versions,
    load_version,
    save_version,
    version_name,
)
from farecast.sources.workbooks import read_workbooks
from tests.workbook_files import workbook

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_quotes_line_breaks_and_missing_tokens(spark, tmp):
    _write(
        f"{tmp}/in/a.csv",
        'id,note,score\n1,"a ""b"", c",1.5\n2,NA,\n3,"line one\nline two",2\n',
    )
    _write(f"{tmp}/in/b.csv", 'id,note,score\n4,null,3\n5,"",4\n6,  spaced ,5\n7,Ünï,6\n')
    got = {r["id"]: r for r in read_csv(spark, f"{tmp}/in", SCHEMA).collect()}
    assert got[1]["note"] == 'a "b", c' and got[1]["score"] == 1.5
    assert got[2]["note"] is None and got[2]["score"] is None
    assert got[3]["note"] == "line one\nline two"
    assert got[4]["note"] is None and got[5]["note"] is None
    assert got[6]["note"] == "  spaced " and got[7]["note"] == "Ünï"
    assert len(got) == 7


def test_csv_field_that_does_not_fit_fails(spark, tmp):
    # A deliberately malformed file, made up for the test.
    _write(f"{tmp}/bad/a.csv", "id,note,score\nx,a,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, f"{tmp}/bad", SCHEMA).collect()


def test_workbooks_first_sheet_only_into_one_table(spark, tmp):
    os.makedirs(f"{tmp}/wb")
    header = ["score", "id", "note"]
    with open(f"{tmp}/wb/one.xlsx", "wb") as f:
        f.write(workbook(header, [[1.5, 1, "shared"], [None, 2, "inline: kept  "], [2.0, 3, None]]))
    with open(f"{tmp}/wb/two.xlsx", "wb") as f:
        f.write(workbook(header, [[3.0, 4, "NA"], [4.0, 5, "inline:a\nb"], [5.0, 6, "shared"]]))
    df = read_workbooks(spark, f"{tmp}/wb", SCHEMA)
    assert df.columns == ["id", "note", "score"]
    got = {r["id"]: r for r in df.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1]["note"] == "shared" and got[6]["note"] == "shared"
    assert got[2]["note"] == " kept  " and got[2]["score"] is None
    assert got[3]["note"] is None and got[4]["note"] is None
    assert got[5]["note"] == "a\nb"


def test_workbook_without_a_named_column_fails(spark, tmp):
    # A workbook missing a column on purpose, made up for the test.
    os.makedirs(f"{tmp}/wb2")
    with open(f"{tmp}/wb2/x.xlsx", "wb") as f:
        f.write(workbook(["id", "note"], [[1, "a"]]))
    with pytest.raises(PySparkException, match="score"):
        read_workbooks(spark, f"{tmp}/wb2", SCHEMA).collect()


def test_parquet_overwrite_keeps_one_copy(spark, tmp):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0)], SCHEMA)
    write_parquet(df, f"{tmp}/t")
    write_parquet(df, f"{tmp}/t")
    back = read_complete_parquet(spark, f"{tmp}/t")
    assert back.schema == df.schema and back.count() == 2


def test_incomplete_parquet_is_not_read(spark, tmp):
    # A fake half-written part file, made up for the test.
    fs.write_text(spark, f"{tmp}/half/part-0.parquet", "partial")
    with pytest.raises(FileNotFoundError):
        read_complete_parquet(spark, f"{tmp}/half")


def test_versions_never_overwrite_and_latest_is_default(spark, tmp):
    root = f"{tmp}/models"
    first = save_version(spark.createDataFrame([("intercept", 1.0)], "term string, coefficient double"), root)
    second = save_version(spark.createDataFrame([("intercept", 2.0)], "term string, coefficient double"), root)
    assert first < second and list_versions(spark, root) == [first, second]
    name, latest = load_version(spark, root)
    assert name == second and latest.collect()[0]["coefficient"] == 2.0
    assert load_version(spark, root, first)[1].collect()[0]["coefficient"] == 1.0
    with pytest.raises(VersionExistsError):
        save_version(spark.createDataFrame([("intercept", 3.0)], "term string, coefficient double"), root, first)
    assert load_version(spark, root, first)[1].collect()[0]["coefficient"] == 1.0
    every = load_all_versions(spark, root).collect()
    assert sorted((r["version"], r["latest"]) for r in every) == [(first, False), (second, True)]


def test_half_written_version_is_ignored(spark, tmp):
    root = f"{tmp}/reports"
    done = save_version(spark.createDataFrame([(1,)], "x int"), root)
    fs.write_text(spark, f"{root}/{version_name()}/part-0.parquet", "partial")
    assert list_versions(spark, root) == [done]
    newer = save_version(spark.createDataFrame([(2,)], "x int"), root)
    assert list_versions(spark, root) == [done, newer]


@pytest.mark.parametrize("split_bytes", [7, 60, 1_000_000])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_records_are_whole_wherever_files_are_split(spark, tmp, split_bytes, line_end):
    draw = random.Random(split_bytes)
    # Made-up notes full of quotes, commas and line breaks.
    rows = [[str(i), "".join(draw.choices(['"', ",", "\n", "é", "a ", "\n\n"], k=draw.randrange(25))) + "."] for i in range(60)]
    os.makedirs(f"{tmp}/in")
    for part in range(3):
        with open(f"{tmp}/in/{part}.csv", "w", encoding="utf-8", newline="") as f:
            writer = csv.writer(f, lineterminator=line_end)
            writer.writerows([["id", 'a "note",\nof two lines'], *rows[part::3]])
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        table = read_untyped_csv(spark, f"{tmp}/in")
        assert table.dtypes == [("id", "bigint"), ('a "note",\nof two lines', "string")]
        assert sorted([str(a), b] for a, b in table.collect()) == sorted(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_csv_records_are_parsed_once_whatever_is_filtered_later(spark, tmp, capsys):
    _write(f"{tmp}/in/1.csv", "id,note,score\n1,a,1\n2,,2\n3,c,NA\n")
    complete = drop_incomplete(read_csv(spark, f"{tmp}/in", SCHEMA))
    capsys.readouterr()
    complete.explain()
    assert capsys.readouterr().out.count("from_csv(") == 1
    assert complete.collect() == [(1, "a", 1.0)]


def test_files_with_other_columns_or_fields_fail(spark, tmp):
    # Deliberately inconsistent files, made up for the test.
    _write(f"{tmp}/a/1.csv", "id,note,score\n1,a,1\n")
    _write(f"{tmp}/a/2.csv", "id,score,note\n1,1,a\n")
    _write(f"{tmp}/b/1.csv", "id,note,score\n1,a,1,2\n")
    for folder in ("a", "b"):
        with pytest.raises(Exception, match="(?i)malformed"):
            read_csv(spark, f"{tmp}/{folder}", SCHEMA).collect()


def test_one_value_decides_the_type_of_a_column(spark, tmp):
    columns = {
        "whole": (["1", "-2", "NA"], "bigint"),
        "big": (["1", "9223372036854775808", ""], "double"),
        "point": (["1", "2.0", "null"], "double"),
        "exponent": (["1", "1e3", "NULL"], "double"),
        "word": (["1", "many", "2"], "string"),
        "date": (["2026-01-01", "2026-01-02", "NaN"], "string"),
        "none": (["NA", "", "#N/A"], "double"),
    }
    lines = [",".join(columns), *(",".join(v[i] for v, _ in columns.values()) for i in range(3))]
    _write(f"{tmp}/t.csv", "\n".join(lines) + "\n")
    table = read_untyped_csv(spark, f"{tmp}/t.csv")
    assert table.dtypes == [(name, kind) for name, (_, kind) in columns.items()]
    assert table.where("whole is null and none is null").count() == 1
