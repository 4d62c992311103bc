"""Word tokens of text lines.

A line is split on every single space (U+0020) after trailing spaces are
removed, so leading and doubled spaces give empty tokens and an empty line
gives one empty token; a non-empty line made only of spaces gives none. Tabs,
punctuation, case and Unicode forms stay part of the word as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Array of the line's tokens (see module docstring)."""
    line = F.col(line) if isinstance(line, str) else line
    # rtrim removes trailing U+0020 only, which is the rule for tokens.
    trimmed = F.rtrim(line)
    only_spaces = (line != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))


def explode_tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",),
                   pos_col: str = "pos", word_col: str = "word") -> DataFrame:
    """One row per token: the ``keep`` columns, the 0-based position and the word."""
    return lines.select(*keep, F.posexplode(tokens(line_col)).alias(pos_col, word_col))
