"""Column expressions shared by the operators; all are Spark built-ins."""

from linkrank.functions.columns import (
    WHITESPACE_TOKEN,
    decimal_text,
    rank_key,
    rank_order,
    tokens,
)

__all__ = ["WHITESPACE_TOKEN", "decimal_text", "rank_key", "rank_order", "tokens"]
