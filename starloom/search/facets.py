"""Faceted search over the catalog: nested product records, facet counts and filter results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
    struct,
)

from starloom.catalog import VALUE_ID, Catalog
from starloom.functions.text import quoted
from starloom.operators.dimensions import VALUE_KEY
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint, shuffle_partitions


def nested_products(catalog: Catalog, columns: Sequence[str]) -> DataFrame:
    """Return one record per product with its id, key, ``columns`` and a sorted array of values per attribute."""
    spec = catalog.spec
    product_values = lookup_join(
        catalog.references(),
        catalog.value_rows("value").filter("value IS NOT NULL"),
        VALUE_ID,
    )
    attribute_position = array_position(
        lit(list(spec.attributes)), col("attribute")
    ).alias("slot")
    aggregated = product_values.groupBy("product_id").agg(
        sort_array(collect_set(struct(attribute_position, "value"))).alias("_held")
    )
    array_exprs = (
        f"coalesce(filter(_held, held -> held.slot = {position}).value, array()) AS {quoted(name)}"
        for position, name in enumerate(spec.attributes, 1)
    )
    products = catalog.products.select(
        col("id").alias("product_id"), col(spec.key).alias("product_key"), *columns
    )
    return products.join(aggregated, "product_id", "left").selectExpr(
        *map(quoted, products.columns), *array_exprs
    )


def count_facets(catalog: Catalog) -> DataFrame:
    """Return each referenced value's ``products`` count, ``share`` of all products and ``rank`` within its attribute.

    Ranks are computed from a histogram of the counts. With n links there are at most about sqrt(2n)
    distinct counts, so window partitions stay small even for high-cardinality attributes.
    """
    counts = (
        catalog.references()
        .groupBy(*VALUE_ID)
        .agg(count_distinct("product_id").alias("products"))
    )
    counts = checkpoint(counts.join(catalog.value_rows("value"), VALUE_ID))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("attribute").orderBy(desc("products"))
    )
    rank = cumulative_count - col("count") + 1
    ranks = counts.groupBy("attribute", "products").count().withColumn("rank", rank)
    share = col("products") / catalog.products.select(count("*")).scalar()
    ranked = lookup_join(counts, ranks, ["attribute", "products"])
    return ranked.select(*VALUE_ID, "value", "products", share.alias("share"), "rank")


def apply_filters(catalog: Catalog, filters: DataFrame) -> DataFrame:
    """Return the products that match each ``filter_id``, with the number of ``conditions_met``.

    A filter's conditions are combined with OR within an attribute and with AND across attributes.
    """
    conditions = filters.select("filter_id", *VALUE_KEY).dropna().distinct()
    attribute_counts = conditions.groupBy("filter_id").agg(
        count_distinct("attribute").alias("attributes")
    )
    conditions = broadcast_if_small(
        lookup_join(conditions, attribute_counts, ["filter_id"])
    )
    matched_values = broadcast_if_small(
        lookup_join(catalog.value_rows("value"), conditions, VALUE_KEY, "left_semi")
    )
    product_values = (
        lookup_join(catalog.references(), matched_values, VALUE_ID)
        .select("product_id", *VALUE_KEY)
        .distinct()
    )
    # Each product now has at most one row per condition. Repartition by product before the join fans out,
    # so its much larger output can be aggregated without another shuffle.
    return (
        lookup_join(
            product_values.repartition(shuffle_partitions(catalog.spark), "product_id"),
            conditions,
            VALUE_KEY,
        )
        .groupBy("filter_id", "product_id", "attributes")
        .agg(
            count_distinct("attribute").alias("attributes_met"),
            count("*").alias("conditions_met"),
        )
        .filter("attributes_met = attributes")
        .select("filter_id", "product_id", "conditions_met")
    )
