"""Readers for a *data folder*: one Parquet table per name, at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import LINKS_SCHEMA, SIZES_SCHEMA, VALUES_SCHEMA, Catalog
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint
from starloom.spec import ROW_NO, WORKWEAR, CatalogSpec

# Tables with a fixed schema. Wide tables use the schema in their files, so missing columns can be detected.
SCHEMAS = {
    "catalog_files": "file_id bigint, file_name string, content string",
    "stored_values": VALUES_SCHEMA,
    "stored_links": LINKS_SCHEMA,
    "stored_sizes": SIZES_SCHEMA,
    "delete_requests": "request_id bigint, product_id bigint, attribute string, value_id bigint",
    "saved_searches": "search_id bigint, attribute string, phrase string, embedding array<float>",
    "saved_filters": "filter_id bigint, attribute string, value string",
}

STORED_TABLES = ("stored_products", "stored_values", "stored_links", "stored_sizes")

# Columns of the update feed that hold delivery metadata rather than product data.
DELIVERY_COLUMNS = ("batch_no", "exported_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current season's catalog export."""
    return read_table(spark, data_dir, "catalog_rows")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw update feed, including redelivered rows."""
    return read_table(spark, data_dir, "catalog_updates")


def updates_to_export(updates_df: DataFrame) -> DataFrame:
    """Convert updates to an export by dropping delivery metadata and deduplicating on row number."""
    return updates_df.drop(*DELIVERY_COLUMNS).dropDuplicates([ROW_NO])


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read updates as a deduplicated export that is cheap to reuse. Only duplicates are shuffled and checkpointed."""
    df = read_updates(spark, data_dir)
    duplicate_keys_df = broadcast_if_small(
        df.groupBy(ROW_NO).count().filter("count > 1").select(ROW_NO)
    )
    unique_df, duplicates_df = (
        lookup_join(df, duplicate_keys_df, [ROW_NO], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop(*DELIVERY_COLUMNS).unionByName(
        checkpoint(updates_to_export(duplicates_df))
    )


def read_stored_catalog(
    spark: SparkSession, data_dir: str, spec: CatalogSpec = WORKWEAR
) -> Catalog:
    """Read the Parquet snapshot of the catalog produced by previous loads."""
    return Catalog(spec, *(read_table(spark, data_dir, name) for name in STORED_TABLES))
