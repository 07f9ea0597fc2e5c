"""Reading numbers held as text in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with optional surrounding white space and an optional sign.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A number whose decimal mark is '.' or ','.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def int_or_null(col: Column) -> Column:
    """Integer text read as a 64-bit integer; anything else gives NULL."""
    return F.when(col.rlike(INTEGER_TEXT), F.trim(col).try_cast("bigint"))


def int_or_fail(col: Column, what: str) -> Column:
    """Integer text read as a 32-bit integer; other non-NULL text fails the job."""
    value = F.trim(col).try_cast("int")
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(col.rlike(INTEGER_TEXT) & value.isNotNull(), value)
            .otherwise(F.raise_error(
                F.concat(F.lit(f"{what}: not an integer: '"), col, F.lit("'")))
                .cast("int")))


def fails_as_int(col: Column) -> Column:
    """Whether :func:`int_or_fail` would fail the job; never NULL."""
    read = col.rlike(INTEGER_TEXT) & F.trim(col).try_cast("int").isNotNull()
    return ~F.coalesce(read, F.lit(True))


def narrow_to_int(col: Column, what: str) -> Column:
    """A 64-bit total stored as a 32-bit integer; overflow fails the job."""
    return (F.when(col.isNull() | col.between(INT_MIN, INT_MAX), col.cast("int"))
            .otherwise(F.raise_error(
                F.concat(F.lit(f"{what}: total beyond 32 bits: "), col.cast("string")))
                .cast("int")))


def decimal_or_null(col: Column) -> Column:
    """A rate or count read with '.' or ',' as the decimal mark, as a double."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(DECIMAL_TEXT),
                  F.regexp_replace(trimmed, ",", ".").try_cast("double"))


def whole_or_null(col: Column) -> Column:
    """Integer text (trimmed, optional sign) as a 64-bit integer, else NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is <= 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)
