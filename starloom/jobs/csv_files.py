"""Inspect and read the archived CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.jobs.common import resolve_output_folder
from starloom.operators.profiles import detect_kind_drift
from starloom.plans.files import QUARANTINE
from starloom.session import checkpoint, new_temp_path, repartition_small_scan
from starloom.sinks.folders import write_table
from starloom.sources.archive import unpack_files
from starloom.sources.csv_exports import (
    CsvScan,
    file_number,
    scan_contents,
    scan_folder,
)
from starloom.sources.tables import read_table
from starloom.spec import WORKWEAR, WORKWEAR_CELLS


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the CSV files as raw strings, matching columns by name, and quarantine invalid records."""
    inbox = new_temp_path(spark, "inbox")
    unpack_files(read_table(spark, data_dir, "catalog_files"), inbox)
    scan = scan_folder(spark, inbox, WORKWEAR)
    write_table(
        scan.quarantine().hint("rebalance"),
        f"{resolve_output_folder(spark, output)}/{QUARANTINE}",
    )
    file_id = file_number(col("file")).alias("file_id")
    return scan.rows(WORKWEAR_CELLS).select(file_id, "record_no", *WORKWEAR_CELLS)


def csv_ragged_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the records that have too few or too many fields, and write the latter to quarantine."""
    ragged_df = checkpoint(
        _scan_archive(spark, data_dir)
        .ragged_records()
        .withColumnRenamed("file", "file_id")
    )
    quarantined_df = ragged_df.filter("action = 'quarantined'").select(
        "file_id", "record_no", "fields"
    )
    write_table(
        quarantined_df.hint("rebalance"),
        f"{resolve_output_folder(spark, output)}/{QUARANTINE}",
    )
    return ragged_df.drop("fields")


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized column name for each header field of each file."""
    return (
        _scan_archive(spark, data_dir)
        .header_fields()
        .withColumnRenamed("file", "file_id")
    )


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, reserved and missing column names to catch invalid files before loading."""
    return (
        _scan_archive(spark, data_dir)
        .header_problems()
        .withColumnRenamed("file", "file_id")
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files' columns and flag those whose inferred type differs between files."""
    return detect_kind_drift(
        _scan_archive(spark, data_dir).column_kinds()
    ).withColumnRenamed("first_file", "first_file_id")


def _scan_archive(spark: SparkSession, data_dir: str) -> CsvScan:
    archive_df = repartition_small_scan(
        read_table(spark, data_dir, "catalog_files"), "file_id"
    )
    return scan_contents(archive_df.selectExpr("file_id AS file", "content"), WORKWEAR)
