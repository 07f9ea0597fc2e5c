"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def left_prefix(col: Column, n: int = 2) -> Column:
    """The first ``n`` characters (NULL stays NULL)."""
    return F.left(col, F.lit(n))


def first_part(col: Column, delimiter: str = ".") -> Column:
    """Text before the first literal ``delimiter``; all of it if absent."""
    return F.split_part(col, F.lit(delimiter), F.lit(1))


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, reading NULL parts as empty text (never NULL itself)."""
    return F.concat_ws("", *cols)


def flag_when(condition: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def mentions(col: Column, pattern: str) -> Column:
    """Unanchored, case-sensitive regular-expression search; NULL on NULL."""
    return col.rlike(pattern)


def strip_spaces(col: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def vaccine_key(col: Column) -> Column:
    """Vaccine name compared without surrounding space or case."""
    return F.lower(strip_spaces(col))


def as_decimal_text(col: Column) -> Column:
    """An integer key written as decimal text, as a text join key."""
    return col.cast("string")
