"""Shared job helpers for resolving output locations, publishing and reporting."""

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import Catalog, CatalogChange
from starloom.session import new_temp_path
from starloom.sinks.catalogs import publish_catalog
from starloom.sinks.target import Target
from starloom.sources.tables import read_stored_catalog


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return str(output or new_temp_path(spark, "output"))


def get_output_target(spark: SparkSession, output: str | None) -> Target:
    return Target(spark, resolve_output_folder(spark, output))


def get_or_restore_target(
    spark: SparkSession, data_dir: str, output: str | None
) -> Target:
    """Return the output target, seeding it with the stored tables in ``data_dir`` if it has no releases."""
    target = get_output_target(spark, output)
    if not target.release_numbers():
        publish_catalog(read_stored_catalog(spark, data_dir), target)
    return target


def publish_and_report(
    change: CatalogChange, before: Catalog, output: str | None
) -> DataFrame:
    """Atomically publish the full updated catalog and return the change report."""
    publish_catalog(
        change.catalog, get_output_target(before.spark, output), since=before
    )
    return change.report


def compare_row_counts(before: Catalog, after: Catalog) -> DataFrame:
    """Return ``rows_before`` and ``rows_after`` for each table that exists after an append."""
    before_df = before.table_counts().selectExpr(
        "table_name", "row_count AS rows_before"
    )
    after_df = after.table_counts().selectExpr("table_name", "row_count AS rows_after")
    return before_df.join(after_df, "table_name", "right").fillna(0)
