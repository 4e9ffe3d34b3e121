"""Headered CSV input, read with declared column types or with types found from all values.

Quoted fields may hold commas, doubled quotes and line breaks. Fields equal to
a missing-value token become null. ``multi_line`` keeps records whose quoted
text spans lines whole; files of any size are still read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecast.functions.text import is_number, null_missing_tokens, strict_double, strict_long
from farecast.operators.validate import MissingColumnError
from farecast.sources.records import read_records

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
    )


def header(spark: SparkSession, path: str, multi_line: bool = True) -> list[str]:
    """Column names of the CSV files under ``path``."""
    return _reader(spark, multi_line).csv(path).columns


def read_text_columns(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every CSV file under ``path`` as one table of text, missing-value tokens null."""
    names = header(spark, path, multi_line)
    if multi_line:
        return null_missing_tokens(read_records(spark, path, names))
    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return null_missing_tokens(_reader(spark, multi_line).schema(text).csv(path))


def found_types(text: DataFrame) -> T.StructType:
    """The type that fits every value of each text column, from one aggregate over all of them.

    Whole 64-bit numbers written without point or exponent are bigint, other decimal
    numbers make a column double, anything else string. A column without values is double.
    """

    def kind(name: str):
        value = F.col(f"`{name}`")
        whole = value.rlike(r"^\s*[+-]?[0-9]+\s*$") & F.trim(value).try_cast("bigint").isNotNull()
        return F.max(F.when(whole, 0).when(is_number(value), 1).when(value.isNotNull(), 2)).alias(name)

    kinds = text.agg(*[kind(name) for name in text.columns]).first()
    types = {0: T.LongType(), 1: T.DoubleType(), 2: T.StringType(), None: T.DoubleType()}
    return T.StructType([T.StructField(name, types[k]) for name, k in zip(text.columns, kinds)])


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose column types nobody declared; a single value anywhere can decide a type.

    Dates stay text. The files are read once to find the types and again for the rows.
    """
    text = read_text_columns(spark, path)
    return typed_columns(text, found_types(text))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read every CSV file under ``path`` into one typed table.

    Missing-value tokens are null in columns of every type. Any other field that does not
    fit its declared type fails the read, and so does a file without a declared column.
    """
    text = read_text_columns(spark, path, multi_line)
    for field in schema.fields:
        if field.name not in text.columns:
            raise MissingColumnError(f"{path} has no column '{field.name}'; it has {sorted(text.columns)}")
    return typed_columns(text, schema, timestamp_format)


def typed_columns(text: DataFrame, schema: T.StructType, timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """The text columns that ``schema`` names, in its types; text that doesn't fit fails the job."""

    def typed(field: T.StructField):
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            return value
        if isinstance(field.dataType, T.TimestampType):
            return F.to_timestamp(value, timestamp_format).alias(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return strict_double(value, f"malformed {field.name}").cast(field.dataType).alias(field.name)
        if isinstance(field.dataType, T.IntegralType):
            return strict_long(value, f"malformed {field.name}").cast(field.dataType).alias(field.name)
        return value.cast(field.dataType).alias(field.name)

    return text.select(*[typed(field) for field in schema.fields])
