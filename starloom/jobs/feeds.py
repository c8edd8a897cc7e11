"""Replay the recorded updates and files through the streams, and return the resulting tables.

The input is written in batches to a landing directory under the target. After each batch the stream
starts, processes the available data and stops, as it would on a daily schedule. Rerunning a job with
the same ``output`` resumes where it stopped and gives the same result as an uninterrupted run.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.catalog import DIMENSIONS, RAWDATA, VALUE_ID
from starloom.encoders import Encoder
from starloom.jobs.common import (
    compare_row_counts,
    get_output_target,
    get_or_restore_target,
)
from starloom.operators.joins import lookup_join
from starloom.plans.load import LoadSettings
from starloom.session import (
    LISTING_SETTINGS,
    count_scan_splits,
    session_settings,
    shuffle_partitions,
)
from starloom.sinks.catalogs import ATTRIBUTE_PARTITION_COLUMNS, open_catalog
from starloom.sinks.target import Release, Target
from starloom.sources.archive import unpack_files
from starloom.sources.csv_exports import file_number
from starloom.sources.tables import read_table, read_updates
from starloom.spec import ROW_NO, WORKWEAR
from starloom.storage import Folder
from starloom.streaming import tables
from starloom.streaming.csv_folder import csv_stream, file_log
from starloom.streaming.feed import split_into_batches, read_feed
from starloom.streaming.monitor import FEED_SUMMARY, summary_stream
from starloom.streaming.sink import Stream

REPLAY_BATCHES = 3
STATE_PARTITIONS_PER_SPLIT = 4


def stream_csv_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each CSV file exactly once as it arrives, and return the load log."""
    target = get_output_target(spark, output)
    inbox = f"{target.root}/_replayed/inbox"
    stream = csv_stream(inbox, target, WORKWEAR)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "catalog_files"), "file_id", REPLAY_BATCHES
    ):
        unpack_files(batch_df, inbox)
        with session_settings(spark, LISTING_SETTINGS):
            stream.catch_up()
    file_id = file_number(col("file")).alias("file_id")
    return file_log(target.current()).select(
        file_id, "status", "records", "loaded", "quarantined"
    )


def stream_rawdata_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed to the raw table, deduplicating redelivered rows."""
    return _replay(
        data_dir, get_output_target(spark, output), tables.rawdata_stream
    ).read(RAWDATA)


def stream_product_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one product per key from the feed, merging in sizes as new variants arrive."""
    release = _replay(
        data_dir,
        get_output_target(spark, output),
        partial(tables.product_stream, spec=WORKWEAR),
    )
    columns = [
        WORKWEAR.key,
        "product_name",
        *WORKWEAR.attributes,
        *WORKWEAR.size_columns,
    ]
    return tables.LIVE_PRODUCTS.current(release).select(
        "first_row_no", "variant_rows", *columns
    )


def stream_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, *, encoder: Encoder
) -> DataFrame:
    """Upsert feed values into the stored dimensions, embedding each new value once and preserving existing ids."""
    target = _target_with_dimensions(spark, data_dir, output)
    before = _get_replay_start_release(target)
    release = _replay(
        data_dir,
        target,
        partial(tables.dimension_stream, spec=WORKWEAR, encoder=encoder),
    )
    values_df = release.read(DIMENSIONS).selectExpr(
        "*", "id AS value_id", "array_size(embedding) AS embedding_size"
    )
    joined_df = _add_stored_value_id(values_df, before)
    return joined_df.selectExpr(
        "attribute", "value", "stored_value_id AS stored_id", "id", "embedding_size"
    )


def stream_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each key's latest single-valued attributes by export time, regardless of arrival order."""
    target = _target_with_dimensions(spark, data_dir, output)
    before = _get_replay_start_release(target)
    release = _replay(
        data_dir, target, partial(tables.foreign_key_stream, spec=WORKWEAR)
    )
    latest_df = _add_stored_value_id(tables.KEY_VALUES.current(release), before)
    return latest_df.select(
        "product_key", "attribute", "value", ROW_NO, "stored_value_id"
    )


def stream_bridge_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accumulate distinct product-value pairs for the feed's multi-valued attributes."""
    target = _target_with_dimensions(spark, data_dir, output)
    before = _get_replay_start_release(target)
    release = _replay(data_dir, target, partial(tables.bridge_stream, spec=WORKWEAR))
    pairs_df = _add_stored_value_id(release.read(tables.KEY_PAIRS), before)
    return pairs_df.select("product_key", "attribute", "value", "stored_value_id")


def stream_load_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return feed metrics per export day: rows, redeliveries, invalid keys, products and late rows."""
    return _replay(
        data_dir,
        get_output_target(spark, output),
        partial(summary_stream, spec=WORKWEAR),
    ).read(FEED_SUMMARY)


def stream_catalog_load(
    spark: SparkSession, data_dir: str, output: str | None = None, *, encoder: Encoder
) -> DataFrame:
    """Run the full append load on each micro-batch, and count each table's rows before and after the replay."""
    target = get_or_restore_target(spark, data_dir, output)
    before = open_catalog(_get_replay_start_release(target), WORKWEAR)
    release = _replay(
        data_dir, target, partial(tables.catalog_stream, settings=LoadSettings(encoder))
    )
    return compare_row_counts(before, open_catalog(release, WORKWEAR))


def _get_replay_start_release(target: Target) -> Release:
    """Return the release that was current when the replay first started, recording it on the first call."""
    root = Folder(target.spark, target.root)
    root.create_json("_replay.json", {"start": target.current().number})
    return target.release(root.read_json("_replay.json")["start"])


def _replay(
    data_dir: str, target: Target, make_stream: Callable[[DataFrame, Target], Stream]
) -> Release:
    spark = target.spark
    landing_dir = f"{target.root}/_replayed/feed"
    updates_df = read_updates(spark, data_dir)
    # Each state partition adds a commit per micro-batch, so scale the partition count with the input size.
    num_partitions = min(
        max(count_scan_splits(updates_df), 1) * STATE_PARTITIONS_PER_SPLIT,
        shuffle_partitions(spark),
    )
    stream = replace(
        make_stream(read_feed(spark, landing_dir), target),
        state_partitions=num_partitions,
    )
    for batch_index, batch_df in enumerate(
        split_into_batches(updates_df, "batch_no", REPLAY_BATCHES)
    ):
        Folder(spark, landing_dir).create_once(
            f"instalment-{batch_index}", batch_df.write.parquet
        )
        stream.catch_up()
    return target.current()


def _target_with_dimensions(
    spark: SparkSession, data_dir: str, output: str | None
) -> Target:
    target = get_output_target(spark, output)
    draft = target.begin()
    if DIMENSIONS not in draft.tables:
        draft.replace(
            DIMENSIONS,
            read_table(spark, data_dir, "stored_values"),
            ATTRIBUTE_PARTITION_COLUMNS,
        )
        draft.publish()
    return target


def _add_stored_value_id(df: DataFrame, before: Release) -> DataFrame:
    """Add ``stored_value_id``: the row's ``value_id`` if it existed before the stream started, otherwise null."""
    stored_df = before.read(DIMENSIONS).selectExpr(
        "attribute", "id AS value_id", "id AS stored_value_id"
    )
    return lookup_join(df, stored_df, VALUE_ID, "left")
