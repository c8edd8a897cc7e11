"""Column expressions for parsing and normalizing delimited lists."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from starloom.functions.text import (
    MISSING_TEXT,
    SPACE_PATTERN,
    WHITE_SPACE,
    has_visible_ascii_ends,
    strip,
)

# Stored lists always use the same separator, regardless of the source delimiter.
PIPE = "|"
SEPARATOR = " | "
_SPACED_PIPE = rf"[{SPACE_PATTERN}]\|[{SPACE_PATTERN}]"


def pieces(cell: Column, delimiter: str) -> Column:
    """Split a cell on the delimiter without trimming; n delimiters yield n + 1 elements."""
    return split(cell, re.escape(delimiter))


def items(cell: Column, delimiter: str) -> Column:
    """Split a cell into trimmed, non-empty items, preserving their order."""
    inner_char = f"[^{re.escape(delimiter)}]"
    boundary_char = f"[^{re.escape(delimiter)}{SPACE_PATTERN}]"
    matches = regexp_extract_all(
        cell, lit(f"{boundary_char}(?:{inner_char}*{boundary_char})?"), 0
    )
    return when(
        ~cell.contains(delimiter) & has_visible_ascii_ends(cell), array(cell)
    ).otherwise(matches)


def is_multivalued(cell: Column, delimiter: Column) -> Column:
    """Check whether a cell contains the delimiter or, after trimming, a pipe surrounded by whitespace."""
    has_spaced_pipe = cell.contains(PIPE) & strip(cell).rlike(_SPACED_PIPE)
    return coalesce(cell.contains(delimiter) | has_spaced_pipe, lit(False))


def canonical(cell: Column, delimiter: str) -> Column:
    """Trim each item and join with the standard separator. A cell containing only 'nan' becomes null."""
    rejoined = array_join(transform(pieces(cell, delimiter), strip), SEPARATOR)
    trimmed = btrim(cell, lit(WHITE_SPACE))
    return (
        when(cell.contains(delimiter), rejoined)
        .when(has_visible_ascii_ends(cell) & (cell != MISSING_TEXT), cell)
        .when(trimmed != MISSING_TEXT, trimmed)
    )
