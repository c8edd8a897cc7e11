"""Ingest CSV exports as they land in a folder."""

import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set

from starloom.operators.reshape import union_all
from starloom.plans.files import QUARANTINE
from starloom.session import run_in_parallel, create_local_table
from starloom.sinks.target import Draft, Release, Target
from starloom.sources.csv_exports import (
    MAX_WHOLE_FILE_BYTES,
    parse_contents,
    parse_lines,
    validate_parsed_files,
    select_small_files,
)
from starloom.spec import CatalogSpec
from starloom.storage import Folder
from starloom.streaming.feed import file_stream
from starloom.streaming.sink import Stream, get_batch_files, publishing_stream

CSV_RECORDS, FILE_LOG = "csv_records", "file_log"

_STREAM_NAME = "csv-folder"
_LOG_SCHEMA = (
    "file string, status string, records bigint, loaded bigint, quarantined bigint"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def csv_stream(
    folder: str,
    target: Target,
    spec: CatalogSpec,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Stream:
    """Ingest each file once: append valid records to ``CSV_RECORDS``, quarantine the rest and log it in ``FILE_LOG``.

    The records table's schema evolves as files introduce new columns, unless ``spec.cells`` is set.
    Files must arrive atomically, for example by being renamed into the folder.
    """
    spark = target.spark
    Folder(spark, folder).create()
    files_df = file_stream(spark, _BINARY_FILE_SCHEMA).format("binaryFile").load(folder)
    large_files_df = files_df.filter(col("length") > whole_file_bytes).select("path")

    def ingest_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Batch size is bounded, so there are few large files. Collect their paths and read them in splits.
        observation = Observation()
        parsed_df = parse_contents(
            batch_df.observe(observation, collect_set("path").alias("paths"))
        )
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for path in observation.get["paths"]
        ]
        if escaped_paths:
            parsed_df = parsed_df.union(
                parse_lines(spark.read.text(escaped_paths, lineSep="\n"))
            )
        scan = validate_parsed_files(
            get_batch_files(draft, _STREAM_NAME), parsed_df, spec
        )
        run_in_parallel(
            spark,
            lambda: draft.append(CSV_RECORDS, scan.rows(scan.column_names())),
            lambda: draft.append(QUARANTINE, scan.quarantine().hint("rebalance")),
            lambda: draft.append(FILE_LOG, scan.log()),
        )

    return publishing_stream(
        union_all(select_small_files(files_df, whole_file_bytes), large_files_df),
        target,
        _STREAM_NAME,
        ingest_batch,
    )


def file_log(release: Release) -> DataFrame:
    """Return the ingestion log, with one row per file processed so far."""
    if FILE_LOG in release.tables:
        return release.read(FILE_LOG)
    return create_local_table(release.target.spark, [], _LOG_SCHEMA)
