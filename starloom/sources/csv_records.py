"""Parse CSV text into records and fields with Spark's built-in string functions.

Spark's CSV reader requires one schema for all files, cannot distinguish an empty trailing field from
a missing one, and reads a file with quoted line breaks in a single task. Exports differ in their
headers, must be checked for ragged records and can be huge, so they are read as text instead.

A field that starts with a quote extends to its closing quote, or to the end of the file, and may contain
commas, line breaks and doubled quotes. Lines end in LF or CRLF, and empty lines are not records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_START = rf'(?:"{_QUOTED_TEXT}"?)?+'
_FIELD_IN_FILE = rf"{_QUOTED_START}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"
)
_FIELD_AFTER_COMMA = rf",({_QUOTED_START}[^,]*+)"
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'
_ENDS_INSIDE_QUOTES = rf'^(?:{_QUOTED_START}[^,]*+,)*+"{_QUOTED_TEXT}\z'
_IS_CONTINUATION_EXPR = "if(begins_inside, was_open_if_inside, was_open_if_outside)"


def extract_records(content: Column) -> Column:
    """Split a file's content into an array of raw records, starting with the header."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def extract_header(content: Column) -> Column:
    """Return a file's raw header, or null if the file has no records."""
    return nullif(regexp_extract(content, _RECORD, 1), lit(""))


def extract_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def file_name(uri: Column) -> Column:
    """Return the decoded base name of a percent-encoded path, aliased as ``file``."""
    return url_decode(
        replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    ).alias("file")


def split_records(text_df: DataFrame) -> DataFrame:
    """Return ``file``, ``record_no`` (0 for the header) and ``record`` from a text scan of files too large for one task.

    Each input split is evaluated in one pass for both possible initial states: outside quotes and
    inside quotes. Chaining the splits' end states gives each split's actual initial state and record
    offset. Lines are then grouped by record number to reassemble multiline records.
    """
    line = col("value")
    lines_df = text_df.select(
        file_name(col("_metadata.file_path")),
        expr("_metadata.file_block_start AS split"),
        expr("_metadata.file_size AS file_size"),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        line.isin("", "\r").alias("blank"),
        (line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)).alias("open_if_outside"),
        (~line.contains('"') | concat(lit('"'), line).rlike(_ENDS_INSIDE_QUOTES)).alias(
            "open_if_inside"
        ),
    )
    split_window = Window.partitionBy("file", "split").orderBy("line_no")
    lines_df = _propagate_quote_states(lines_df, split_window).withColumns(
        {
            f"starts_if_{state}": count_if(
                expr(f"NOT blank AND NOT was_open_if_{state}")
            ).over(split_window)
            for state in ("outside", "inside")
        }
    )
    end_state = struct(
        "line_no",
        "open_if_outside",
        "open_if_inside",
        "starts_if_outside",
        "starts_if_inside",
    )
    splits_df = lines_df.groupBy("file", "split", "file_size").agg(
        max_by(end_state, "line_no").alias("last"),
        F.sum(octet_length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    record_count = expr("if(was_open_if_outside, starts_if_inside, starts_if_outside)")
    # The text reader strips the byte order mark and line endings, so infer a trailing newline from the file size.
    size_diff = col("file_size") - F.sum("bytes").over(file_window)
    is_last_split = lead("split").over(file_window).isNull()
    splits_df = _propagate_quote_states(
        splits_df.select("*", "last.*"), file_window
    ).select(
        "file",
        "split",
        col("was_open_if_outside").alias("begins_inside"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        when(is_last_split & ~size_diff.isin(0, 3), col("line_no")).alias(
            "unended_line"
        ),
    )
    record_no = expr(
        "records_before + if(begins_inside, starts_if_inside, starts_if_outside) - 1"
    )
    line_text = (
        when(expr("line_no = unended_line"), col("line"))
        .when(
            expr("if(begins_inside, open_if_inside, open_if_outside)"),
            concat("line", lit("\n")),
        )
        .otherwise(regexp_replace("line", r"\r\z", ""))
    )
    return (
        lines_df.join(splits_df, ["file", "split"])
        .withColumn("line", line_text)
        .filter("line != ''")
        # A lone CR with no following LF is data, so it counts as a separate record.
        .groupBy(
            "file",
            (record_no + expr(f"int(blank AND NOT {_IS_CONTINUATION_EXPR})")).alias(
                "record_no"
            ),
        )
        .agg(
            sort_array(collect_list(struct("split", "line_no", "line"))).alias("lines")
        )
        .select("file", "record_no", array_join("lines.line", "").alias("record"))
    )


def _propagate_quote_states(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Convert per-row ``open_if_*`` flags into cumulative quote states over the window.

    Each row is a transition that forces, preserves or toggles the quote state. The cumulative state is
    therefore the last forced state (or the initial state if none), inverted once per subsequent toggle.
    ``was_open_if_*`` is the state before the row.
    """
    toggle_count = count_if(expr("open_if_outside AND NOT open_if_inside")).over(order)
    forced_state = expr(
        "if(open_if_outside = open_if_inside, int(open_if_outside) + flips, null)"
    )
    df = df.withColumn("flips", toggle_count).withColumn(
        "forced", last(forced_state, ignorenulls=True).over(order)
    )
    for state, state_bit in (("outside", 0), ("inside", 1)):
        is_open = expr(f"bit_get(coalesce(forced, {state_bit}) + flips, 0) = 1")
        df = df.withColumns(
            {
                f"open_if_{state}": is_open,
                f"was_open_if_{state}": lag(is_open, 1, bool(state_bit)).over(order),
            }
        )
    return df.drop("flips", "forced")
