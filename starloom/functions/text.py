"""Whitespace trimming, null placeholder detection and column name sanitization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    substring,
    trim,
    when,
)

# Unicode whitespace, plus the separator control characters U+001C to U+001F that exports use as padding.
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
SPACE_PATTERN = r"\p{IsWhite_Space}\x1c-\x1f"

# The placeholder that spreadsheet tools write for missing values.
MISSING_TEXT = "nan"
_PLACEHOLDER_PATTERN = rf"^[{SPACE_PATTERN}]*+(?i:nan|none)?[{SPACE_PATTERN}]*+\z"

# PostgreSQL truncates identifiers longer than this.
MAX_NAME_LENGTH = 63


def has_visible_ascii_ends(text: Column) -> Column:
    """Check cheaply whether text starts and ends with a visible ASCII character, and so needs no trimming."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace.

    Trimming by a character set scans the whole string, so it is used only for the few cells that need it.
    """
    trimmed = trim(text)
    return when(has_visible_ascii_ends(trimmed), trimmed).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def is_placeholder(text: Column) -> Column:
    """Check whether text is null, blank, 'nan' or 'none', ignoring case and padding. Never returns null."""
    return coalesce(text.rlike(_PLACEHOLDER_PATTERN), lit(True))


def meaningful(text: Column) -> Column:
    """Return the trimmed text, or null if it is a placeholder."""
    return when(~text.rlike(_PLACEHOLDER_PATTERN), strip(text))


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space."""
    return trim(regexp_replace(text, f"[{SPACE_PATTERN}]+", " "))


def safe_name(header: Column) -> Column:
    """Sanitize a header for use as a database column name: '3D View' becomes 'col_3d_view'."""
    sanitized = regexp_replace(lower(strip(header)), r"[^\p{L}\p{M}\p{Nd}\p{Pc}]", "_")
    return substring(
        regexp_replace(sanitized, r"^(?=\p{Nd})", "col_"), 1, MAX_NAME_LENGTH
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
