"""Detect credentials in text by matching known patterns and testing long tokens for randomness.

The first pass tests every distinct candidate token in the corpus and sets a cutoff per encoding and length
bin. The second pass finds spans row by row, so texts are not shuffled. No Python runs on the executors.

- Every row gets a result, including duplicates and rows without an id. Null and empty texts have no spans.
- Texts are scanned in full, with no limit on the number of spans.
- An existing ``secrets`` column is replaced and all others are preserved. Empty input produces empty output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm.expressions import let, running_sums
from starloom.llm.randomness import looks_random, compute_p_value_cutoffs

FALSE_DISCOVERY_RATE = 0.01


class SecretPattern(NamedTuple):
    """A regex whose ``group`` captures the value, which must end the match and have at least ``min_length`` characters."""

    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*KNOWN_PATTERNS, RANDOM_KIND)

CANDIDATE_PATTERN = SecretPattern("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
WORD_OR_NUMBER = r"\A(?:[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+|[A-Z][a-z+/_-]+)\z"


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding in ``text``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start, then
    in `SECRET_KINDS` order. Matches of known patterns are always reported in full, so an assignment's span
    starts at its keyword. Any other token of 20 or more characters that is not a plain word or number is
    reported as ``random`` unless the randomness tests reject it.
    ``false_discovery_rate`` bounds the expected fraction of rejected tokens that are truly random.
    """
    text = coalesce("text", lit(""))
    tokens = docs.select(
        explode(regexp_extract_all(text, lit(CANDIDATE_PATTERN.pattern), 0)).alias(
            "token"
        )
    )
    cutoffs = compute_p_value_cutoffs(
        tokens.filter(~col("token").rlike(WORD_OR_NUMBER)), false_discovery_rate
    )
    return docs.withColumn("secrets", _find_secrets(text, cutoffs))


def _find_secrets(text: Column, cutoffs: dict[str, float]) -> Column:
    def is_random(match: Column) -> Column:
        return ~match["value"].rlike(WORD_OR_NUMBER) & looks_random(
            match["value"], cutoffs
        )

    def build_spans(known_matches: Column) -> Column:
        random_spans = _pack_spans(
            F.filter(_find_matches(text, CANDIDATE_PATTERN), is_random), "value"
        )
        new_spans = array_except(
            random_spans, _pack_spans(flatten(known_matches), "value")
        )
        return array_append(
            transform(known_matches, lambda matches: _pack_spans(matches, "whole")),
            new_spans,
        )

    def unpack_spans(spans: Column, kind_idx: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                shiftright(span, 32).alias("start"),
                kind_idx.alias("kind"),
                (span % (1 << 32)).alias("end"),
            ),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans_by_kind = let(
        array(*(_find_matches(text, rule) for rule in KNOWN_PATTERNS.values())),
        build_spans,
    )
    return transform(
        sort_array(flatten(transform(spans_by_kind, unpack_spans))), resolve_kind_name
    )


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return the full match (``whole``), ``value`` and ``end`` offset of each leftmost, non-overlapping match.

    Spark has no function that returns all match offsets, so they are computed as a cumulative sum of
    the lengths of the matches and the gaps between them.
    """
    pattern = lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = running_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = regexp_extract_all(text, pattern, rule.group)
        candidates = arrays_zip(matches, values, ends).cast(
            "array<struct<whole: string, value: string, end: bigint>>"
        )
        valid_matches = F.filter(
            candidates, lambda match: length(match["value"]) >= rule.min_length
        )
        return when(size(matches) > 0, valid_matches).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def _pack_spans(matches: Column, field: str) -> Column:
    """Pack each span into one integer, because Spark's set functions hash numbers but compare structs pairwise."""
    return transform(
        matches,
        lambda match: shiftleft(match["end"] - length(match[field]), 32) + match["end"],
    )
