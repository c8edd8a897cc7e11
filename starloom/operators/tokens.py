"""Explode delimited list cells into one row per item.

An export is tokenized in two ways. *Extraction* populates the dimensions from every row, and splits on
both the default and the column-specific delimiter. *Linking* associates products with values, and splits
on the column's delimiter and on pipes. The results can differ: 'zip; vent, hood' in a comma-delimited
column yields the values 'zip', 'vent' and 'hood', but links to 'zip; vent' and 'hood'.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    lit,
    posexplode,
    when,
)

from starloom.functions.lists import PIPE, is_multivalued, items, pieces
from starloom.functions.text import MISSING_TEXT, is_placeholder, strip
from starloom.operators.reshape import unpivot_cells
from starloom.spec import ROW_NO, CatalogSpec


def attribute_delimiter(spec: CatalogSpec) -> Column:
    """Return the delimiter for each unpivoted cell, based on its ``attribute``."""
    delimiter = lit(spec.delimiter)
    for name, column_delimiter in spec.own_delimiters.items():
        delimiter = when(col("attribute") == name, column_delimiter).otherwise(
            delimiter
        )
    return delimiter


def normalize_cell_delimiter(spec: CatalogSpec) -> Column:
    """Replace the column-specific delimiter in each unpivoted ``cell`` with the default delimiter."""
    text = cell = col("cell")
    for name, column_delimiter in spec.own_delimiters.items():
        normalized = F.replace(cell, lit(column_delimiter), lit(spec.delimiter))
        text = when(col("attribute") == name, normalized).otherwise(text)
    return text


def explode_tokens(cells: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Explode each unpivoted ``cell`` into one row per token, with its ``position`` and ``value``."""
    exploded = _explode(cells, pieces(normalize_cell_delimiter(spec), spec.delimiter))
    value = col("value")
    return exploded.withColumn("value", strip(value)).filter(
        ~value.isin("", MISSING_TEXT)
    )


def explode_distinct_tokens(cells: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Like :func:`explode_tokens`, but deduplicate the tokens within each cell."""
    normalized = cells.withColumn("cell", normalize_cell_delimiter(spec))
    exploded = _explode(normalized, array_distinct(items(col("cell"), spec.delimiter)))
    return exploded.filter(col("value") != MISSING_TEXT)


def explode_numbered_items(cells: DataFrame, text: Column, delimiter: str) -> DataFrame:
    """Replace each ``cell`` with a ``token`` row per non-empty item of ``text``, with a 1-based ``position``."""
    exploded = _explode(cells.withColumn("cell", text), items(col("cell"), delimiter))
    return exploded.withColumn("position", expr("position + 1")).withColumnRenamed(
        "value", "token"
    )


def extract_linked_values(
    df: DataFrame,
    spec: CatalogSpec,
    *,
    whole: Sequence[str] = (),
    split: Sequence[str] = (),
    keep: Sequence[str] = (ROW_NO,),
) -> DataFrame:
    """Extract the values to link to each product: ``product_key``, ``attribute``, ``position``, ``value``.

    Cells of the ``whole`` attributes are treated as single values, and cells of the ``split`` attributes
    as lists. Placeholder values and rows with a placeholder key are filtered out.
    """
    key, cell = col(spec.key), col("cell")
    valid_rows = df.filter(~is_placeholder(key)).select(
        strip(key).alias("product_key"), *keep, *whole, *split
    )
    cells = unpivot_cells(valid_rows, [*whole, *split], ["product_key", *keep])
    split_items = pieces(F.replace(cell, attribute_delimiter(spec), lit(PIPE)), PIPE)
    parts = when(col("attribute").isin(list(split)), split_items).otherwise(array(cell))
    value = col("value")
    return (
        _explode(cells, parts)
        .filter(~is_placeholder(value))
        .withColumn("value", strip(value))
    )


def nullify_list_cells(df: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Set every attribute cell that contains a list to null."""
    is_list = {
        name: is_multivalued(col(name), lit(spec.delimiter_of(name)))
        for name in spec.attributes
    }
    return df.withColumns(
        {name: when(~is_list[name], col(name)) for name in spec.attributes}
    )


def extract_list_values(
    df: DataFrame, spec: CatalogSpec, keep: Sequence[str] = (ROW_NO,)
) -> DataFrame:
    """Like :func:`extract_linked_values` with every attribute split, but deduplicate within each cell."""
    cell = col("cell")
    cells = unpivot_cells(
        df.filter(~is_placeholder(col(spec.key))), spec.attributes, keep
    )
    pipe_delimited = cells.withColumn(
        "cell", F.replace(cell, attribute_delimiter(spec), lit(PIPE))
    )
    return _explode(pipe_delimited, array_distinct(items(cell, PIPE))).filter(
        ~is_placeholder(col("value"))
    )


def extract_stored_values(
    products: DataFrame, spec: CatalogSpec, single_valued: Sequence[str]
) -> DataFrame:
    """Apply :func:`extract_linked_values` to the normalized cells of stored products, keeping ``product_id``."""
    normalized_spec = replace(spec, delimiter=PIPE, own_delimiters={})
    multi_valued = [name for name in spec.attributes if name not in single_valued]
    df = products.withColumn("product_id", col("id"))
    return extract_linked_values(
        df,
        normalized_spec,
        whole=single_valued,
        split=multi_valued,
        keep=["product_id"],
    )


def _explode(cells: DataFrame, parts: Column) -> DataFrame:
    return cells.select("*", posexplode(parts).alias("position", "value")).drop("cell")
