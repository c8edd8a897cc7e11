"""Standalone jobs for each load step: tokenizing values and building products, dimensions and links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array

from starloom.catalog import PRODUCTS, SIZES, VALUE_ID
from starloom.encoders import Encoder
from starloom.functions import kinds
from starloom.functions.lists import PIPE
from starloom.jobs.common import resolve_output_folder, get_output_target
from starloom.operators import dimensions, links, products, typed
from starloom.operators.embedding import embed_new_values
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.reshape import unpivot_cells
from starloom.operators.sizes import build_size_dictionary, build_size_links
from starloom.operators.tokens import normalize_cell_delimiter, explode_numbered_items
from starloom.plans.linking import load_bridges, load_foreign_keys
from starloom.session import repartition_small_scan
from starloom.sinks.catalogs import publish_tables
from starloom.sinks.folders import write_table
from starloom.sources.tables import (
    updates_to_export,
    read_export,
    read_table,
    read_updates,
)
from starloom.spec import ROW_NO, WORKWEAR, cell_columns

# Column types of the stored product table. Barcodes look numeric but overflow the decimal type.
STORED_KINDS = {
    "barcode": kinds.TEXT,
    "list_price": kinds.DECIMAL,
    "weight_kg": kinds.DECIMAL,
    "pack_count": kinds.DECIMAL,
    "stock_count": kinds.BIGINT,
    "in_stock": kinds.BOOLEAN,
}


def split_multivalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the export's attribute cells into one row per token, with its position in the cell."""
    cells_df = unpivot_cells(
        repartition_small_scan(read_export(spark, data_dir), ROW_NO),
        WORKWEAR.attributes,
        [ROW_NO],
    )
    return explode_numbered_items(
        cells_df, normalize_cell_delimiter(WORKWEAR), WORKWEAR.delimiter
    )


def split_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored products' normalized attribute and size lists into one row per token."""
    stored_df = read_table(spark, data_dir, "stored_products")
    cells_df = unpivot_cells(
        stored_df, [*WORKWEAR.attributes, *WORKWEAR.size_columns], ["id"]
    )
    return explode_numbered_items(cells_df, col("cell"), PIPE).toDF(
        "product_id", "column_name", "position", "token"
    )


def normalize_multivalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every cell in the export and replace list delimiters with the canonical separator."""
    export_df = repartition_small_scan(read_export(spark, data_dir), ROW_NO)
    return products.normalize_lists(
        export_df, WORKWEAR, cell_columns(export_df.columns)
    )


def cast_to_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the updates to the stored column types, listing the columns that failed to cast in each row."""
    updates_df = updates_to_export(
        read_updates(spark, data_dir).select(ROW_NO, *STORED_KINDS)
    )
    failed_columns = array_join(
        sort_array(map_keys(typed.unfit_cells(STORED_KINDS))), ","
    )
    return typed.cast_cells(
        updates_df.withColumn("unfit_columns", failed_columns), STORED_KINDS
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate ids to the export rows, followed by the deduplicated update rows."""
    export_df = read_export(spark, data_dir).selectExpr(
        "0 AS load", "'catalog_rows' AS source", ROW_NO
    )
    updates_df = (
        read_updates(spark, data_dir)
        .select(ROW_NO)
        .distinct()
        .selectExpr("1", "'catalog_updates'", ROW_NO)
    )
    return assign_dense_ids(export_df.union(updates_df), ROW_NO, tiers=["load"]).select(
        "source", ROW_NO, "id"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export by key, returning each key's first row and its variant row count."""
    return products.collapse_groups(read_export(spark, data_dir), [WORKWEAR.key])


def merge_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sizes of each key's variants into one sorted list per size column."""
    export_df = read_export(spark, data_dir).filter(col(WORKWEAR.key).isNotNull())
    sizes_df = export_df.select(
        ROW_NO, WORKWEAR.key, *WORKWEAR.merged_columns(export_df.columns)
    )
    return (
        products.merge_variants(sizes_df, WORKWEAR)
        .drop(ROW_NO)
        .withColumnRenamed(WORKWEAR.key, "product_key")
    )


def build_product_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one product per key, with merged sizes and normalized list delimiters."""
    products_df = products.build_products(read_export(spark, data_dir), WORKWEAR)
    return write_table(
        products_df, f"{resolve_output_folder(spark, output)}/{PRODUCTS}"
    )


def detect_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each attribute needs a foreign key or a bridge table, based on each product's first row."""
    return links.cardinality_report(
        products.first_row_per_key(read_export(spark, data_dir), WORKWEAR), WORKWEAR
    )


def build_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None, *, encoder: Encoder
) -> DataFrame:
    """Write a dimension of distinct tokens per attribute, with embeddings and ids in order of first occurrence."""
    occurrences_df = dimensions.extracted_mentions(
        read_export(spark, data_dir), WORKWEAR, WORKWEAR.attributes
    )
    values_df = embed_new_values(dimensions.new_values(occurrences_df), encoder)
    return publish_tables(
        get_output_target(spark, output), WORKWEAR, encoder, values=values_df
    ).values


def size_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a single lookup table of size labels across all regions."""
    sizes_df = build_size_dictionary(read_export(spark, data_dir), WORKWEAR)
    return write_table(sizes_df, f"{resolve_output_folder(spark, output)}/{SIZES}")


def product_size_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the size lookup table and a bridge table mapping product keys to sizes by region."""
    export_df = read_export(spark, data_dir)
    draft = get_output_target(spark, output).begin()
    sizes_df = draft.replace(SIZES, build_size_dictionary(export_df, WORKWEAR))
    bridge_df = draft.replace(
        "product_sizes",
        build_size_links(repartition_small_scan(export_df, ROW_NO), WORKWEAR, sizes_df),
    )
    draft.publish()
    return bridge_df


def link_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the products with a foreign key per single-valued attribute, and return the referenced values."""
    catalog = load_foreign_keys(
        read_export(spark, data_dir), get_output_target(spark, output), WORKWEAR
    )
    resolved_df = lookup_join(
        catalog.foreign_key_cells(), catalog.value_rows("value"), VALUE_ID, "left"
    )
    return resolved_df.select("product_id", *VALUE_ID, "value")


def build_bridges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a bridge table per multi-valued attribute, and return the product-value pairs."""
    catalog = load_bridges(
        read_export(spark, data_dir), get_output_target(spark, output), WORKWEAR
    )
    resolved_df = lookup_join(catalog.links, catalog.value_rows("value"), VALUE_ID)
    return resolved_df.select("attribute", "cleaned_id", "value_id", "value")


def brand_certification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by brand and certification directly from the export."""
    return links.count_combinations(
        read_export(spark, data_dir), WORKWEAR, "brand", "certification"
    )
