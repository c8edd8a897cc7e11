"""Dimensions, precision and validation of stored embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    btrim,
    coalesce,
    concat,
    expr,
    greatest,
    lit,
    log,
    rint,
    split,
    when,
)
from pyspark.sql.types import DataType

# Number of components per embedding, and decimal places stored per component.
DIMENSIONS = 384
DECIMALS = 6


def is_usable(vector: Column) -> Column:
    """Check whether a vector has the expected length, is finite and is not all zeros. Never returns null."""
    # Spark sorts NaN above infinity, so checking the min and max catches any non-finite component.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    # array_contains returns null rather than false when the array has a null component.
    has_no_nulls = ~array_contains(vector, lit(float("inf")).cast("float"))
    # The logarithm is null for zero, and finite only for a finite number.
    is_valid = (
        (array_size(vector) == DIMENSIONS)
        & has_no_nulls
        & (log(max_abs) < float("inf"))
    )
    return coalesce(is_valid, lit(False))


def stored_component(component: Column) -> Column:
    """Round a float's exact value half to even at the storage precision. Return null if it is not representable."""
    # A float times 10^6 needs at most 38 bits, so the product is exact and rint rounds only once.
    scaled = (
        rint(component.cast("double") * 10.0**DECIMALS)
        .cast("bigint")
        .cast("decimal(18,0)")
    )
    rounded = (scaled * expr(f"1E-{DECIMALS}BD")).cast(f"decimal(18,{DECIMALS})")
    return when(F.abs(component.cast("double")) < 1e12, rounded)


def to_text(vector: Column) -> Column:
    """Serialize a vector to pgvector's '[0.1,0.2]' format, which can also be stored in a text column."""
    return concat(
        lit("["), array_join(vector.cast("array<string>"), ",", "null"), lit("]")
    )


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a vector serialized by :func:`to_text`."""
    return array_remove(split(btrim(text, lit("[]")), ","), "").try_cast(data_type)
