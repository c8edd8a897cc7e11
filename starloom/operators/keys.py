"""Data quality reports on business keys: unlinkable keys, collisions, conflicting variants and re-keyed products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    transform,
    when,
)

from starloom.functions.text import is_placeholder, meaningful, strip
from starloom.operators.components import group_nodes
from starloom.operators.joins import lookup_join
from starloom.operators.products import first_row_per_key
from starloom.operators.profiles import deduplicate_variants
from starloom.operators.reshape import columns_to_array
from starloom.session import checkpoint
from starloom.spec import ROW_NO, CatalogSpec


def find_unlinkable_keys(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Find products that cannot be linked because their key is a placeholder, and count their lost attributes."""
    key = col(spec.key)
    normalized_key = lower(strip(key))
    lost_values = F.filter(
        columns_to_array(spec.attributes), lambda cell: ~is_placeholder(cell)
    )
    return first_row_per_key(export.filter(is_placeholder(key)), spec).select(
        col(ROW_NO).alias("first_row_no"),
        key.alias("product_key"),
        when(key.isNull(), "null")
        .when(normalized_key == "", "blank")
        .otherwise(normalized_key)
        .alias("reason"),
        col("variant_rows").alias("row_count"),
        size(lost_values).alias("lost_attributes"),
    )


def find_colliding_keys(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Find keys that differ from another key only in case or surrounding whitespace."""
    key = col("product_key")
    key_stats = (
        export.groupBy(col(spec.key).alias("product_key"))
        .agg(count("*").alias("row_count"), F.min(ROW_NO).alias("first_row_no"))
        .filter(~is_placeholder(key))
        .withColumn("folded_key", lower(strip(key)))
    )
    collisions = (
        key_stats.groupBy("folded_key")
        .agg(count("*").alias("spellings"), F.min("first_row_no").alias("earliest"))
        .filter("spellings > 1")
    )
    return lookup_join(key_stats, collisions, ["folded_key"]).selectExpr(
        "product_key",
        "folded_key",
        "row_count",
        "first_row_no",
        "spellings",
        "first_row_no = earliest AS is_first",
    )


def find_conflicting_variants(export: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Count, per key and attribute, the conflicting values lost by keeping only the key's first row."""
    variants = deduplicate_variants(
        export.filter(col(spec.key).isNotNull()), spec
    ).select(
        "product_key", "rows", ROW_NO, columns_to_array(spec.attributes).alias("cells")
    )
    variants = checkpoint(variants)
    conflicting_keys = (
        variants.groupBy("product_key")
        .agg(min_by("cells", ROW_NO).alias("kept"), count("*").alias("versions"))
        .filter("versions > 1")
        .select("product_key", transform("kept", meaningful).alias("kept"))
    )
    return (
        lookup_join(variants, conflicting_keys, ["product_key"])
        .select("*", posexplode(transform("cells", meaningful)).alias("slot", "value"))
        .filter("value IS NOT NULL AND value IS DISTINCT FROM kept[slot]")
        .groupBy(
            "product_key",
            get(lit(list(spec.attributes)), "slot").alias("attribute"),
            get("kept", "slot").alias("kept_value"),
        )
        .agg(
            F.sum("rows").alias("conflicting_rows"),
            count_distinct("value").alias("lost_values"),
            F.min(ROW_NO).alias("first_conflict_row_no"),
        )
    )


def group_key_families(
    export: DataFrame, spec: CatalogSpec, code_column: str
) -> DataFrame:
    """Group keys into connected components by shared code: ``product_key``, ``family_key``, ``family_size``.

    Each key is connected only to the smallest key with the same code, so a code shared by n keys yields n edges.
    """
    key_codes = export.select(
        meaningful(col(spec.key)).alias("a"), meaningful(col(code_column)).alias("code")
    )
    key_codes = checkpoint(key_codes.distinct()).filter("a IS NOT NULL")
    keys_with_code = key_codes.filter("code IS NOT NULL")
    shared_codes = (
        keys_with_code.groupBy("code")
        .agg(F.min("a").alias("b"), count("*").alias("keys"))
        .filter("keys > 1")
    )
    edges = lookup_join(keys_with_code, shared_codes, ["code"]).select("a", "b")
    nodes = key_codes.selectExpr("a AS node").distinct()
    return group_nodes(nodes, edges, leader="node", keep=["node"]).toDF(
        "product_key", "family_key", "family_size"
    )
