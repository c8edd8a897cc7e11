"""Build the size dictionary, product-size links and regional conversion chart."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, map_from_arrays

from starloom.functions.text import is_placeholder, meaningful, strip
from starloom.operators.dimensions import extracted_mentions, new_values
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.reshape import columns_to_array, map_cells, unpivot_cells
from starloom.operators.tokens import explode_distinct_tokens
from starloom.spec import CatalogSpec

# Target number of export rows per task when counting sizes.
ROWS_PER_TASK = 100_000


def build_size_dictionary(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Return the ``id`` and ``value`` of every size label, numbered by column and then by first appearance."""
    return new_values(extracted_mentions(export, spec, spec.size_columns)).select(
        "id", "value"
    )


def build_size_links(
    export: DataFrame, spec: CatalogSpec, sizes: DataFrame
) -> DataFrame:
    """Link each stripped key to the ``sizes`` of its variants, per size column, with their ``variant_rows``.

    Sizes rarely repeat within a key, so the aggregation holds state for nearly every one. Rows are therefore
    repartitioned by key before being exploded, with the partition count scaled to the row count. Hot keys
    that would fill a task on their own skip the repartition and are pre-aggregated in their input partitions.
    """
    key = col(spec.key)
    key_columns = ["product_key"]
    valid_rows = export.filter(~is_placeholder(key)).select(
        strip(key).alias("product_key"), *spec.size_columns
    )

    def count_tokens(df: DataFrame) -> DataFrame:
        # Unlike an unpivot, a generator preserves the input partitioning.
        size_map = map_from_arrays(
            lit(list(spec.size_columns)), columns_to_array(spec.size_columns)
        )
        cells = df.select(
            *key_columns,
            explode(size_map.cast("map<string,string>")).alias("attribute", "cell"),
        )
        return (
            explode_distinct_tokens(cells, spec)
            .groupBy(*key_columns, col("attribute").alias("size_column"), "value")
            .agg(count("*").alias("variant_rows"))
        )

    num_partitions = max(
        export.count() // ROWS_PER_TASK + 1,
        export.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys = broadcast_if_small(
        valid_rows.groupBy(*key_columns)
        .count()
        .filter(col("count") > ROWS_PER_TASK)
        .select(*key_columns)
    )
    non_skewed = lookup_join(
        valid_rows, hot_keys, key_columns, "left_anti"
    ).repartition(num_partitions, *key_columns)
    counts = count_tokens(non_skewed).union(
        count_tokens(lookup_join(valid_rows, hot_keys, key_columns, "left_semi"))
    )
    size_lookup = sizes.selectExpr("value", "id AS size_id").filter(
        ~is_placeholder(col("value"))
    )
    links = lookup_join(counts, broadcast_if_small(size_lookup), ["value"])
    return links.select(
        "product_key", "size_column", "value", "size_id", "variant_rows"
    )


def build_conversion_chart(
    export: DataFrame, group_columns: Sequence[str], regions: Mapping[str, str]
) -> DataFrame:
    """Return the most frequent ``size`` in each ``region`` for each combination of ``group_columns`` values.

    ``regions`` maps a region's name to its size column. Ties resolve to the lexicographically smallest size.
    """
    size_columns = [col(column).alias(region) for region, column in regions.items()]
    combination_counts = export.groupBy(*group_columns, *size_columns).count()
    cleaned = map_cells(combination_counts, [*group_columns, *regions], meaningful)
    return (
        unpivot_cells(cleaned, list(regions), [*group_columns, "count"])
        .dropna()
        .groupBy(*group_columns, col("attribute").alias("region"), "cell")
        .agg(F.sum("count").alias("rows"))
        .groupBy(*group_columns, "region")
        .agg(
            expr("min_by(cell, struct(-rows, cell)) AS size"),
            F.max("rows").alias("agreeing_rows"),
            F.sum("rows").alias("total_rows"),
        )
    )
