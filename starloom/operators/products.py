"""Collapse the size variants of an export into products."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    expr,
    min_by,
    sort_array,
    transform,
    when,
)

from starloom.functions.lists import canonical
from starloom.functions.text import quoted, strip
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.reshape import with_pushdown_barrier, map_cells
from starloom.spec import OTHER_CELLS, ROW_NO, CatalogSpec, cell_columns


def collapse_groups(
    df: DataFrame,
    keys: Sequence[str],
    *,
    gather: Sequence[str] = (),
    order: Column | None = None,
) -> DataFrame:
    """Aggregate each group into one row, using a single shuffle with map-side partial aggregation.

    Each ``gather`` column becomes an array of the group's distinct non-empty cells. All other
    columns are taken from the group's first row, by ``row_no`` or by ``order``. ``variant_rows``
    counts the group's rows. Null keys form one group, whose arrays are empty. Supports streaming input.
    """
    order_columns = [ROW_NO] if order is None else []
    first_row_columns = [
        name for name in df.columns if name not in {*keys, *gather, *order_columns}
    ]
    agg_exprs = [
        expr("count(*) AS variant_rows"),
        *(F.min(name).alias(name) for name in order_columns),
    ]
    keys_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys)
    for name in map(quoted, gather):
        agg_exprs.append(
            expr(
                f"collect_set(if({keys_not_null} AND {name} != '', {name}, null)) AS {name}"
            )
        )
    if first_row_columns:
        row_struct = expr(f"struct({', '.join(map(quoted, first_row_columns))})")
        agg_exprs.append(
            min_by(row_struct, ROW_NO if order is None else order).alias("_first")
        )
    select_exprs = [
        f"_first.{quoted(name)}" if name in first_row_columns else quoted(name)
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*select_exprs, "variant_rows")


def first_row_per_key(
    export: DataFrame, spec: CatalogSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the first row of each exact key: ``row_no``, the key and ``columns`` (by default the attributes)."""
    selected_columns = spec.attributes if columns is None else columns
    return collapse_groups(
        export.select(ROW_NO, spec.key, *selected_columns), [spec.key]
    )


def concat_sizes(
    collapsed: DataFrame, spec: CatalogSpec, columns: Sequence[str]
) -> DataFrame:
    """Concatenate collected sizes into sorted, delimited strings. Rows with a null key are unrelated and get null."""

    def concat_labels(cells: Column) -> Column:
        labels = sort_array(array_distinct(transform(cells, strip)))
        return when(col(spec.key).isNotNull(), array_join(labels, f"{spec.delimiter} "))

    return map_cells(collapsed, columns, concat_labels)


def normalize_lists(
    df: DataFrame, spec: CatalogSpec, columns: Sequence[str]
) -> DataFrame:
    """Strip the text ``columns`` and rewrite their list delimiters to the stored separator."""
    columns_by_delimiter: dict[str, list[str]] = {}
    for name in columns:
        if name not in (*spec.verbatim_columns, OTHER_CELLS):
            columns_by_delimiter.setdefault(spec.delimiter_of(name), []).append(name)
    for delimiter, names in columns_by_delimiter.items():
        df = map_cells(df, names, partial(canonical, delimiter=delimiter))
    return df


def product_columns(columns: Sequence[str], spec: CatalogSpec) -> list[str]:
    """Return an export's cell columns in product table order, with the size columns last."""
    data_columns = cell_columns(columns)
    size_columns = spec.merged_columns(data_columns)
    return [name for name in data_columns if name not in size_columns] + size_columns


def merge_variants(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Merge variants into one row per exact key, with the first row's raw text and the sizes of all variants."""
    size_columns = spec.merged_columns(export.columns)
    merged = concat_sizes(
        collapse_groups(export, [spec.key], gather=size_columns), spec, size_columns
    )
    return merged.select(ROW_NO, *product_columns(export.columns, spec))


def merge_variant_sizes(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Like :func:`merge_variants`, but return only ``row_no`` and the size columns.

    Each variant's sizes are serialized into one string, because one set of those is far smaller than a set per column.
    """
    size_columns = spec.merged_columns(export.columns)
    escaped = (
        f"replace(replace(coalesce({quoted(name)}, ''), '~', '~0'), '#', '~1')"
        for name in size_columns
    )
    serialized = when(col(spec.key).isNotNull(), concat_ws("#", *map(expr, escaped)))
    grouped = export.groupBy(spec.key).agg(
        F.min(ROW_NO).alias(ROW_NO), collect_set(serialized).alias("_variants")
    )
    unpacked = with_pushdown_barrier(
        grouped, "_cells", expr("transform(_variants, text -> split(text, '#'))")
    )

    def extract_sizes(index: int) -> Column:
        distinct_sizes = f"array_remove(array_distinct(transform(_cells, cells -> cells[{index}])), '')"
        return expr(
            f"transform({distinct_sizes}, cell -> replace(replace(cell, '~1', '#'), '~0', '~'))"
        )

    collapsed = unpacked.select(
        ROW_NO,
        spec.key,
        *(extract_sizes(index).alias(name) for index, name in enumerate(size_columns)),
    )
    return concat_sizes(collapsed, spec, size_columns).drop(spec.key)


def build_products(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Build the untyped product table: ``id`` in order of first appearance, then the normalized text columns."""
    merged = merge_variants(export, spec)
    normalized = normalize_lists(merged, spec, cell_columns(merged.columns))
    return assign_dense_ids(normalized, ROW_NO).drop(ROW_NO)
