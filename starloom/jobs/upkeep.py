"""Audit, repair and clean up the stored tables. Jobs that modify them publish the whole catalog."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.common import get_output_target, publish_and_report
from starloom.operators.integrity import audit
from starloom.plans import upkeep
from starloom.sinks.catalogs import publish_catalog
from starloom.sources.tables import read_stored_catalog, read_table


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and maximum id of each stored table."""
    return read_stored_catalog(spark, data_dir).table_counts()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key, unique, foreign key and vector length constraint."""
    return audit(read_stored_catalog(spark, data_dir))


def reconcile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each product's links and the source cells they were derived from."""
    return upkeep.find_link_mismatches(read_stored_catalog(spark, data_dir))


def repair_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild product links from their source cells, and count the references kept, added and removed."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(upkeep.rebuild_links(stored), stored, output)


def cascade_delete_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested products along with their bridge rows, and return the bridge rows that remain."""
    stored = read_stored_catalog(spark, data_dir)
    change = upkeep.delete_products(
        stored, read_table(spark, data_dir, "delete_requests")
    )
    return publish_catalog(
        change.catalog, get_output_target(spark, output), since=stored
    ).links


def cascade_delete_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested values that no foreign key references, and return the outcome of each request."""
    stored = read_stored_catalog(spark, data_dir)
    change = upkeep.delete_values(
        stored, read_table(spark, data_dir, "delete_requests")
    )
    return publish_and_report(change, stored, output)


def prune_unused_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete and return the dimension values that no product references."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(upkeep.prune_values(stored), stored, output)


def collapse_reloaded_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate products after repeated loads, keeping one per key and merging the duplicates' links into it."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(upkeep.collapse_copies(stored), stored, output)


def compact_dimension_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Renumber the dimension ids consecutively, update every reference and return the old-to-new id mapping."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(upkeep.compact_ids(stored), stored, output)


def merge_value_spellings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge and return the values that differ only in case, whitespace or Unicode normalization."""
    stored = read_stored_catalog(spark, data_dir)
    return publish_and_report(upkeep.merge_spellings(stored), stored, output)
