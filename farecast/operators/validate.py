"""Up-front checks of input column names, so a job stops before reading rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingColumnError(KeyError):
    """A table lacks a column that a job names."""

    def __str__(self) -> str:
        return str(self.args[0]) if self.args else "missing column"


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> None:
    """Raise :class:`MissingColumnError` naming the first absent column (exact, case-sensitive)."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise MissingColumnError(f"{table} has no column '{name}'; it has {sorted(present)}")


def column_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Iterable[str]],
) -> DataFrame:
    """One row per required column: table_name, column_name, present.

    Built from the schemas only; no rows of the tables are read.
    """
    rows = [
        (table, column, column in set(tables[table].columns))
        for table, columns in required.items()
        for column in columns
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def check_input_columns(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Iterable[str]],
    forbidden: Mapping[str, Iterable[str]] | None = None,
) -> None:
    """Stop with an error naming the column when a required one is absent or a forbidden one present."""
    for table, columns in required.items():
        if table not in tables:
            raise MissingColumnError(f"table '{table}' was not given")
        require_columns(tables[table], columns, table)
    for table, columns in (forbidden or {}).items():
        for column in columns:
            if table in tables and column in tables[table].columns:
                raise ValueError(f"{table} must not have a column '{column}': it would clash in the joins")
