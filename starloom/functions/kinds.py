"""Type inference and casting from text for the four storage types (kinds).

Spark's built-in casts are too lenient for this: they parse the size '32F' as a number and 'yes' as a
boolean. Every cast is therefore guarded by an anchored regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, greatest, lit, octet_length, when
from pyspark.sql.types import BooleanType, DataType, DecimalType, LongType, StringType

BIGINT = "BIGINT"
DECIMAL = "DECIMAL"
BOOLEAN = "BOOLEAN"
TEXT = "TEXT"

SPARK_TYPES = {
    BIGINT: LongType(),
    DECIMAL: DecimalType(10, 2),
    BOOLEAN: BooleanType(),
    TEXT: StringType(),
}

# VARCHAR length bounds. Columns that exceed the maximum are declared as unbounded TEXT.
MIN_VARCHAR, MAX_VARCHAR = 10, 255

# Per-cell type flags, encoded as bits so that a single bit_or aggregates a whole column.
NULL_CELL = 1
INTEGER_CELL = 2
FRACTION_CELL = 4
TRUTH_CELL = 8
OTHER_CELL = 16
# Additional flag for a number that overflows the decimal type.
OVERFLOW = 32

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"
_SMALL_NUMBER_PATTERN = r"^[0-9]{1,7}+(?:\.[0-9]*+)?\z"

# Every character that can start a number sorts before this one.
_AFTER_DIGITS = ":"


def as_integer(cell: Column) -> Column:
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def as_decimal(cell: Column) -> Column:
    """Cast text directly to a decimal of scale 2, rounding half away from zero. Return null on overflow."""
    # Handle extreme exponents as doubles, since rescaling them as decimals is prohibitively slow.
    # Nearly all cells are small plain numbers, which take a fast path that skips the extra parse.
    magnitude = F.abs(cell.try_cast("double"))
    in_range = when(magnitude < 1e-3, "0").when(magnitude < 1e9, cell)
    return (
        when(cell.rlike(_SMALL_NUMBER_PATTERN), cell)
        .when(cell.rlike(_NUMBER_PATTERN), in_range)
        .try_cast(SPARK_TYPES[DECIMAL])
    )


def as_boolean(cell: Column) -> Column:
    return when(cell.rlike(_BOOLEAN_PATTERN), cell.try_cast("boolean"))


CONVERTERS = {BIGINT: as_integer, DECIMAL: as_decimal, BOOLEAN: as_boolean}


def shape(cell: Column) -> Column:
    """Return the type flags of a cell. Cheap checks run first and resolve most cells."""
    magnitude = F.abs(cell.try_cast("double"))
    overflows = (magnitude >= 1e8) | (
        (magnitude > 99_999_999) & as_decimal(cell).isNull()
    )
    numeric_flag = when(as_integer(cell).isNull(), FRACTION_CELL).otherwise(
        INTEGER_CELL
    )
    boolean_flag = when(
        (octet_length(cell) <= len("false")) & cell.rlike(_BOOLEAN_PATTERN), TRUTH_CELL
    )
    return (
        when(cell.isNull(), NULL_CELL)
        .when(cell >= _AFTER_DIGITS, boolean_flag.otherwise(OTHER_CELL))
        .when(
            cell.rlike(_SMALL_NUMBER_PATTERN),
            when(cell.contains("."), FRACTION_CELL).otherwise(INTEGER_CELL),
        )
        .when(
            cell.rlike(_NUMBER_PATTERN),
            numeric_flag + when(overflows, OVERFLOW).otherwise(0),
        )
        .otherwise(OTHER_CELL)
    )


def infer_kind_from_flags(type_flags: Column) -> Column:
    """Infer a column's storage type from the combined type flags of its cells."""

    def has_only_flags(allowed_flags: int) -> Column:
        return type_flags.bitwiseAND(~(allowed_flags | OVERFLOW)) == 0

    return (
        when(has_only_flags(INTEGER_CELL), BIGINT)
        .when(has_only_flags(INTEGER_CELL | FRACTION_CELL | NULL_CELL), DECIMAL)
        .when(has_only_flags(TRUTH_CELL), BOOLEAN)
        .otherwise(TEXT)
    )


def kind_from_spark_type(data_type: DataType) -> str:
    """Map an existing column's Spark type to its storage type."""
    for kind, spark_type in SPARK_TYPES.items():
        if spark_type == data_type:
            return kind
    raise ValueError(f"a catalog table cannot hold the type {data_type.simpleString()}")


def sql_type(kind: Column, max_length: Column) -> Column:
    """Return the SQL column type for the given storage type and maximum length."""
    return (
        when(kind == DECIMAL, "DECIMAL(10, 2)")
        .when((kind != TEXT) | (max_length > MAX_VARCHAR), kind)
        .otherwise(format_string("VARCHAR(%d)", greatest(max_length, lit(MIN_VARCHAR))))
    )
