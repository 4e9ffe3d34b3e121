"""Table-level cleaning: the companies and shuttles preprocessors, the
incomplete-row filter and the feature projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.functions.text import null_missing_tokens, parse_flag, parse_money, parse_percentage
from farecast.operators.validate import require_columns


def replace_columns(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace the named columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])


def preprocess_companies(companies: DataFrame) -> DataFrame:
    """Missing text to null, ``company_rating`` to a fraction, ``iata_approved`` to a boolean.

    Keeps every row (copies stay copies) and the column order.
    """
    require_columns(companies, ["company_rating", "iata_approved"], "companies")
    df = null_missing_tokens(companies)
    return replace_columns(
        df,
        {
            "company_rating": parse_percentage("company_rating", "companies.company_rating"),
            "iata_approved": parse_flag("iata_approved"),
        },
    )


def preprocess_shuttles(shuttles: DataFrame) -> DataFrame:
    """Missing text to null, the two check flags to booleans, ``price`` to dollars.

    Keeps every row and the column order; ``shuttle_type`` is neither trimmed nor
    case-folded.
    """
    require_columns(shuttles, ["d_check_complete", "moon_clearance_complete", "price"], "shuttles")
    df = null_missing_tokens(shuttles)
    return replace_columns(
        df,
        {
            "d_check_complete": parse_flag("d_check_complete"),
            "moon_clearance_complete": parse_flag("moon_clearance_complete"),
            "price": parse_money("price", "shuttles.price"),
        },
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column (null and floating NaN count as missing)."""
    return df.na.drop(how="any")


def select_features(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Project to ``keys``, the features in order, then the label; fail naming a missing one."""
    require_columns(df, [*keys, *features, label], "model input")
    return df.select(*[F.col(f"`{c}`") for c in (*keys, *features, label)])
