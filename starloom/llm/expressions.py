"""Column expression helpers that use only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even inside a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def running_sums(array_col: Column) -> Column:
    """Compute the prefix sums of an array. Stride doubling takes O(n log n), whereas appending would take O(n^2)."""

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))
        return aggregate(exponents, values, add_stride)

    return let(array_col.cast("array<bigint>"), scan)
