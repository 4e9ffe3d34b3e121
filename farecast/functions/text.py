"""Column functions that clean raw text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecast.config import MISSING_TOKENS

# A plain decimal number, optionally signed, with optional fraction and exponent, and white space around it.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


# Column metadata naming the tokens that are already null in a text column, so that
# cleaning a table twice with the same tokens does not test them twice.
NULLED_MARK = "farecast.missing_tokens_nulled"


def null_missing_tokens(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in every string column.

    Other values are kept byte for byte; column names, order and types are unchanged.
    Applying it twice gives the same result as applying it once.
    """
    tokens = sorted(tokens)
    strings = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and (f.metadata or {}).get(NULLED_MARK) != tokens
    }
    if not strings:
        return df
    return df.select(
        *[
            null_if_missing(F.col(f"`{name}`"), tokens).alias(name, metadata={NULLED_MARK: tokens})
            if name in strings
            else F.col(f"`{name}`")
            for name in df.columns
        ]
    )


def parse_flag(c: Column | str, true_text: str = "t") -> Column:
    """Boolean that is true only for the exact text ``t``; false otherwise, never null."""
    return _col(c).eqNullSafe(F.lit(true_text))


def is_number(text: Column) -> Column:
    """True when the text, edge white space aside, is a plain decimal number; null for null."""
    return text.rlike(_NUMBER_PATTERN)


def strict_double(text: Column, what: str) -> Column:
    """Read text as a decimal number; null stays null and anything else fails the job.

    The check does not depend on the session's ANSI setting: text that is not a
    plain decimal number raises an error naming ``what`` and the value.
    """
    return F.when(text.isNull(), F.lit(None).cast("double")).when(is_number(text), text.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: not a number: '"), text, F.lit("'"))).cast("double")
    )


def strict_long(text: Column, what: str) -> Column:
    """Read text as a whole number; null stays null and anything else fails the job, naming ``what``."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).cast("bigint")).when(
        text.isNotNull(), F.raise_error(F.concat(F.lit(f"{what}: not a whole number: '"), text, F.lit("'"))).cast("bigint")
    )


def percentage_digits(c: Column | str) -> Column:
    """Percentage text without its signs, null when missing."""
    return F.translate(null_if_missing(c), "%", "")


def money_digits(c: Column | str) -> Column:
    """Money text without its signs and separators, null when missing."""
    return F.translate(null_if_missing(c), "$,", "")


def parse_percentage(c: Column | str, what: str = "percentage") -> Column:
    """Percentage text such as ``87%`` as the fraction 0.87.

    Missing tokens give null; every ``%`` is removed, the rest is read as a number
    and divided by 100. Ranges are not checked.
    """
    return strict_double(percentage_digits(c), what) / F.lit(100.0)


def parse_money(c: Column | str, what: str = "money") -> Column:
    """Money text such as ``$2,630.00`` as a number of dollars.

    Missing tokens give null; every ``$`` and ``,`` is removed and the rest is read
    as a number, with no rounding.
    """
    return strict_double(money_digits(c), what)
