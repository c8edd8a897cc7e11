"""Jobs that each apply or preview one step of merging updates into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays

from starloom.jobs.common import (
    resolve_output_folder,
    get_output_target,
    publish_and_report,
)
from starloom.operators import links
from starloom.operators.products import first_row_per_key
from starloom.plans import merge
from starloom.plans.history import build_product_versions
from starloom.sinks.catalogs import publish_catalog
from starloom.sinks.folders import write_table
from starloom.sources.tables import read_export, read_stored_catalog, read_updates
from starloom.spec import WORKWEAR, foreign_key_column


def insert_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new values from the updates into the dimensions and sizes, preserving existing ids and embeddings."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(
        merge.insert_unseen_values(stored, read_updates(spark, data_dir)),
        stored,
        output,
    )


def get_or_create_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each incoming value to its dimension id, inserting any missing values."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(
        merge.resolve_values(stored, read_updates(spark, data_dir)), stored, output
    )


def update_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Set the stored products' foreign keys from the updates, matching on product key (last write wins)."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(
        merge.relink_foreign_keys(stored, read_updates(spark, data_dir)), stored, output
    )


def merge_bridge_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming list values for stored products into the bridge tables, and return the inserted pairs."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(
        merge.extend_bridges(stored, read_updates(spark, data_dir)), stored, output
    )


def promote_fk_to_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a bridge table from existing foreign keys for each attribute that the updates make multi-valued."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(
        merge.promote_to_bridges(stored, read_updates(spark, data_dir)), stored, output
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming rows into the product table by key, instead of appending duplicates of stored products."""
    stored = read_stored_catalog(spark, data_dir)
    update_columns = ["product_name", *WORKWEAR.attributes]
    change = merge.upsert_by_key(
        stored, read_updates(spark, data_dir), update_columns, delivery="batch_no"
    )
    key = col(WORKWEAR.key).alias("product_key")
    return publish_and_report(change, stored, output).select(
        "id", key, "action", *update_columns
    )


def add_fk_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add a foreign key column to the product table for each attribute that is single-valued in the export."""
    stored = read_stored_catalog(spark, data_dir)
    single_valued = links.classify(
        first_row_per_key(read_export(spark, data_dir), WORKWEAR), WORKWEAR
    ).single
    updated = stored.changed(
        products=links.add_foreign_key_columns(stored.products, single_valued)
    )
    published = publish_catalog(updated, get_output_target(spark, output), since=stored)
    fk_columns = [foreign_key_column(name) for name in published.foreign_keys]
    non_null_counts = map_from_arrays(
        lit(fk_columns), array(*map(count, fk_columns))
    ).cast("map<string,bigint>")
    return (
        published.products.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        .select("row_count", explode("filled").alias("column_name", "filled"))
        .withColumn("added", ~col("column_name").isin(stored.products.columns))
        .select("column_name", "added", "row_count", "filled")
    )


def cardinality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag update batches whose attribute cardinality differs from the stored model (foreign key or bridge)."""
    return links.drift_report(
        read_updates(spark, data_dir), WORKWEAR, delivery="batch_no"
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which products a refresh from the export would add, remove or change."""
    return merge.diff_products(
        read_stored_catalog(spark, data_dir), read_export(spark, data_dir)
    )


def product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of product attributes, with the batch range in which each version was current."""
    versions_df = build_product_versions(
        read_stored_catalog(spark, data_dir),
        read_updates(spark, data_dir),
        delivery="batch_no",
    )
    return write_table(
        versions_df, f"{resolve_output_folder(spark, output)}/product_history"
    )
