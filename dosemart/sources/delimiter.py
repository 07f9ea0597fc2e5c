"""Choosing a file's field delimiter from its lines.

Comma when every line holds one, else semicolon by the same test, else
none. Quoting is ignored on purpose, so a blank line or a quoted field that
spans lines gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_BREAK = r"\r\n|\n|\r"


def text_lines(text: Column) -> Column:
    """The text split at line breaks; a final break adds no empty line."""
    body = F.regexp_replace(text, r"(?:\r\n|\n|\r)\z", "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")) \
            .otherwise(F.split(body, _LINE_BREAK, -1))


def _every_line_has(lines: Column, ch: str) -> Column:
    return F.forall(lines, lambda line: F.instr(line, ch) > 0)


def delimiter_of(lines: Column) -> Column:
    """',' or ';' when every line holds it (',' first), else NULL."""
    return (F.when(_every_line_has(lines, ","), F.lit(","))
            .when(_every_line_has(lines, ";"), F.lit(";")))


def sniff(text: Column) -> Column:
    """Delimiter tested on every line."""
    return delimiter_of(text_lines(text))


def sniff_head(text: Column, n: int = 5) -> Column:
    """Delimiter tested on the first ``n`` lines; NULL for shorter files."""
    lines = text_lines(text)
    return F.when(F.size(lines) >= n, delimiter_of(F.slice(lines, 1, n)))


def fallback_delimiter(text: Column, sniffed: Column) -> Column:
    """The sniffed delimiter, else one found on the first line, else NULL (one field)."""
    first = F.try_element_at(text_lines(text), F.lit(1))
    return F.coalesce(sniffed,
                      F.when(F.instr(first, ",") > 0, F.lit(","))
                      .when(F.instr(first, ";") > 0, F.lit(";")))
