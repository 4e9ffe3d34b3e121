"""Scalar column functions."""

from farecast.functions.text import (
    is_missing,
    null_if_missing,
    null_missing_tokens,
    parse_flag,
    parse_money,
    parse_percentage,
    strict_double,
)

__all__ = [
    "is_missing",
    "null_if_missing",
    "null_missing_tokens",
    "parse_flag",
    "parse_money",
    "parse_percentage",
    "strict_double",
]
