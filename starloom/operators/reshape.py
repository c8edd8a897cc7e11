"""Helpers for transforming many columns without a separate expression or shuffle per column."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, transform

from starloom.functions.text import quoted


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``id_columns``, then ``attribute`` and ``cell``."""
    if not columns:
        null_exprs = ["string(null) AS attribute", "string(null) AS cell"]
        return df.selectExpr(*map(quoted, id_columns), *null_exprs).limit(0)
    return df.unpivot(list(id_columns), list(columns), "attribute", "cell")


def columns_to_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into one array column."""
    return F.expr(f"array({', '.join(map(quoted, columns))})")


def map_cells(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to several columns of the same type, preserving column names and order.

    Mapping over an array keeps a single copy of the expression in the plan. With a copy per
    column, the code generated for a wide table exceeds the JVM's compilation size limit.
    """
    if not columns:
        return df
    mapped_exprs = {
        name: f"_mapped[{index}] AS {quoted(name)}"
        for index, name in enumerate(columns)
    }
    mapped = df.withColumn(
        "_mapped", transform(columns_to_array(columns), lambda cell: func(cell))
    )
    return mapped.selectExpr(
        *(mapped_exprs.get(name, quoted(name)) for name in df.columns)
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that predicate pushdown cannot duplicate an expensive expression."""
    return df.withColumn(name, explode(array(expr)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
