"""Profile an export's columns and tokens before it is loaded."""

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    percentile_approx,
    transform,
    when,
)

from starloom.functions import kinds
from starloom.functions.lists import pieces
from starloom.functions.text import MISSING_TEXT, is_placeholder, meaningful, strip
from starloom.operators.products import (
    first_row_per_key,
    merge_variants,
    normalize_lists,
    product_columns,
)
from starloom.operators.reshape import columns_to_array, unpivot_cells, union_all
from starloom.operators.tokens import (
    explode_distinct_tokens,
    explode_tokens,
    normalize_cell_delimiter,
)
from starloom.operators.typed import measure_columns, possibly_typed
from starloom.session import create_local_table
from starloom.spec import ROW_NO, CatalogSpec, cell_columns

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HLL_BITS = 14


def infer_raw_column_types(export: DataFrame) -> DataFrame:
    """Infer the SQL type and width of each cell column, and count the numbers that overflow that type."""
    sql_type = kinds.sql_type(col("kind"), col("max_length")).alias("sql_type")
    column_stats = measure_columns(export, cell_columns(export.columns))
    return column_stats.select(
        "position",
        "column_name",
        sql_type,
        "null_cells",
        "max_length",
        "overflow_cells",
    )


def infer_product_column_types(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Infer the product table's types, using kinds from the raw rows and text widths from the merged products."""
    columns = product_columns(export.columns, spec)
    size_columns = spec.merged_columns(columns)
    raw_stats = measure_columns(
        export,
        possibly_typed(export, [name for name in columns if name not in size_columns]),
    )
    product_stats = measure_columns(
        normalize_lists(merge_variants(export, spec), spec, columns), columns
    )
    return (
        product_stats.select("position", "column_name", "max_length")
        .join(raw_stats.select("column_name", "kind"), "column_name", "left")
        .fillna(kinds.TEXT, ["kind"])
        .select(
            "position",
            "column_name",
            kinds.sql_type(col("kind"), col("max_length")).alias("sql_type"),
            expr(f"if(kind = '{kinds.TEXT}', max_length, null) AS max_length"),
        )
    )


def detect_kind_drift(file_kinds: DataFrame) -> DataFrame:
    """Report the file count and first file per ``column_name`` and ``kind``, and flag type drift across files."""
    file_counts = file_kinds.groupBy("column_name", "kind").agg(
        count("*").alias("files"), F.min("file").alias("first_file")
    )
    return file_counts.withColumn(
        "drifts", count("*").over(Window.partitionBy("column_name")) > 1
    )


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null cells and estimate distinct counts and length percentiles, shuffling only per-column sketches."""
    cells = (
        unpivot_cells(df, columns)
        .selectExpr("attribute AS column_name", "cell")
        .filter("cell IS NOT NULL")
    )
    all_columns = create_local_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    # Hash the cells first, because the HLL sketch ignores empty strings.
    return (
        union_all(
            cells.selectExpr(
                "column_name", "xxhash64(cell) AS digest", "length(cell) AS length"
            ),
            all_columns,
        )
        .groupBy("column_name")
        .agg(
            count("length").alias("filled"),
            hll_sketch_estimate(hll_sketch_agg("digest", HLL_BITS)).alias(
                "distinct_estimate"
            ),
            percentile_approx("length", [0.5, 0.99], 2000).alias("lengths"),
        )
        .selectExpr(
            "* EXCEPT (lengths)", "lengths[0] AS length_p50", "lengths[1] AS length_p99"
        )
    )


def frequent_values(
    export: DataFrame, spec: CatalogSpec, min_support: float = 0.01
) -> DataFrame:
    """Find tokens whose relative frequency within their attribute is at least ``min_support``.

    The frequent-items sketch has an error well below a quarter of ``min_support``, so a threshold at
    three quarters of it misses no qualifying token and includes none below half of it.
    """
    threshold = 0.75 * min_support
    tokens = explode_tokens(unpivot_cells(export, spec.attributes), spec)
    top_values = expr(
        f"approx_top_k(value, {int(2 / min_support)}, {int(50 / min_support)}) AS leaders"
    )
    return (
        tokens.groupBy("attribute")
        .agg(top_values, count("*").alias("attribute_total"))
        .select(
            "attribute", inline("leaders").alias("value", "estimate"), "attribute_total"
        )
        .filter(col("estimate") >= col("attribute_total") * threshold)
    )


def count_token_outcomes(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Count null cells and the tokenization outcomes of non-null cells for each attribute and size column."""
    columns = [*spec.attributes, *spec.size_columns]
    cell_counts = unpivot_cells(export, columns).groupBy("attribute", "cell").count()
    token = col("piece")
    outcome = (
        when(token.isNull(), "null_cells")
        .when(token == "", "blank")
        .when(token == MISSING_TEXT, "dropped_nan")
        .when(is_placeholder(token), "unlinkable")
        .otherwise("kept")
    )
    classified = (
        cell_counts.withColumn(
            "piece",
            explode_outer(pieces(normalize_cell_delimiter(spec), spec.delimiter)),
        )
        .withColumn("piece", strip(token))
        .select(
            col("attribute").alias("column_name"), outcome.alias("outcome"), "count"
        )
    )
    all_columns = create_local_table(
        export.sparkSession, [(name,) for name in columns], "column_name string"
    )
    outcomes = ("null_cells", "blank", "dropped_nan", "unlinkable", "kept")
    totals = (
        expr(f"sum(if(outcome = '{name}', count, 0)) AS {name}") for name in outcomes
    )
    return union_all(classified, all_columns).groupBy("column_name").agg(*totals)


def deduplicate_variants(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Deduplicate rows by key and attributes, keeping each group's count (``rows``) and minimum ``row_no``."""
    grouped = export.groupBy(col(spec.key).alias("product_key"), *spec.attributes)
    return grouped.agg(count("*").alias("rows"), F.min(ROW_NO).alias(ROW_NO))


def count_value_usage(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Return each attribute's distinct tokens with their first row number, row count and distinct key count."""
    cells = unpivot_cells(
        deduplicate_variants(export, spec),
        spec.attributes,
        ["product_key", "rows", ROW_NO],
    )
    return (
        explode_distinct_tokens(cells, spec)
        .groupBy("attribute", "value")
        .agg(
            F.min(ROW_NO).alias("first_row_no"),
            F.sum("rows").alias("row_count"),
            count_distinct("product_key").alias("key_count"),
        )
    )


def score_functional_dependencies(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Score the functional dependency of each ordered attribute pair as the fraction of products that satisfy it.

    This is one minus the g3 error (Kivinen and Mannila, 1995). Each unordered pair of columns is
    counted once, and expanded to both directions only after aggregation has reduced the data.
    """
    indices = range(len(spec.attributes))
    pairs = ", ".join(
        f"named_struct('i', {i}, 'j', {j})" for i, j in combinations(indices, 2)
    )
    cooccurrences = (
        first_row_per_key(export, spec)
        .select(transform(columns_to_array(spec.attributes), meaningful).alias("cells"))
        .selectExpr(
            "cells", f"inline(CAST(array({pairs}) AS array<struct<i: int, j: int>>))"
        )
        .selectExpr("i", "j", "cells[i] AS a", "cells[j] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("i", "j", "a", "b")
        .count()
    )
    dependency_stats = (
        cooccurrences.selectExpr("stack(2, i, j, a, j, i, b) AS (i, j, cell)", "count")
        .groupBy("i", "j", "cell")
        .agg(
            expr("sum(count) AS products"),
            expr("sum(count) - max(count) AS exceptions"),
        )
        .groupBy("i", "j")
        .agg(
            expr("sum(products) AS products"),
            expr("count(*) AS determinant_values"),
            expr("sum(exceptions) AS exceptions"),
        )
    )
    pair_rows = [
        (i, j, spec.attributes[i], spec.attributes[j])
        for i, j in permutations(indices, 2)
    ]
    all_pairs = create_local_table(
        export.sparkSession,
        pair_rows,
        "i int, j int, determinant string, dependent string",
    )
    return (
        all_pairs.join(dependency_stats, ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0)
        .withColumn("strength", expr("1 - try_divide(exceptions, products)"))
    )
