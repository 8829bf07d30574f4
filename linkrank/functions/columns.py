"""Column expressions used across the library.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, VT, FF
# and CR.  Java's \S is exactly the complement of those six characters.
WHITESPACE_TOKEN = r"\S+"


def tokens(line: str | Column) -> Column:
    """Split a line into its whitespace-separated tokens, dropping empty ones."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit(WHITESPACE_TOKEN), 0)


def rank_key(rank: str | Column) -> Column:
    """The rank rounded to 10 significant digits, the precision rankings compare at.

    Two ranks that agree to 10 significant digits tie, and the tie is broken
    by the node id, so summation noise in the last bits never reorders nodes.
    """
    col = F.col(rank) if isinstance(rank, str) else rank
    return F.format_string("%.9e", col).cast("double")


def rank_order(rank: str = "rank", node: str = "node") -> list[Column]:
    """Sort order of every ranking: rank descending at 10 digits, then node id."""
    return [rank_key(rank).desc(), F.col(node).asc()]


def decimal_text(value: str | Column) -> Column:
    """A double as the shortest decimal text that reads back as the same double."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")
