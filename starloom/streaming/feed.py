"""Read the update feed as a stream, and split recorded deliveries into batches for replay."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, current_timestamp, expr, lit, struct
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.text import quoted
from starloom.operators.reshape import union_all
from starloom.spec import ROW_NO, WORKWEAR_CELLS
from starloom.storage import Folder

# Limits the micro-batch size so that a large backlog is processed incrementally.
BYTES_PER_BATCH = 16 << 30

# By default, Spark silently skips files that are more than a week older than the newest file.
NO_AGE_LIMIT = "1000000d"


def file_stream(
    spark: SparkSession, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes every file once, regardless of its age."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=NO_AGE_LIMIT
    )


def read_feed(
    spark: SparkSession,
    path: str,
    data_columns: Sequence[str] = WORKWEAR_CELLS,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet deliveries from ``path`` and its subdirectories. Rows with the same ``row_no`` are duplicates."""
    columns = [f"{ROW_NO} bigint", "batch_no int", "exported_at timestamp"]
    columns += [f"{quoted(name)} string" for name in data_columns]
    Folder(spark, path).create()
    return file_stream(spark, ", ".join(columns), bytes_per_batch).parquet(
        path, recursiveFileLookup=True
    )


def deduplicate_keys(
    stream_df: DataFrame, keys: Sequence[str], lowest: Sequence[str]
) -> DataFrame:
    """Emit each combination of ``keys`` once, in its first batch, with the minimum of each column in ``lowest``.

    Requires update output mode. ``dropDuplicates`` would send all duplicates of a hot key to one task,
    whereas an aggregation combines them before the shuffle. A key is new if it has been seen at only
    one batch timestamp, which Spark preserves when it replays a batch.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            expr("min(_batch_time) = max(_batch_time) AS _new"),
            *(F.min(name).alias(name) for name in lowest),
        )
        .filter("_new")
        .drop("_new")
    )


def with_first_seen_markers(feed: DataFrame) -> DataFrame:
    """Union the feed with a marker row for each new ``row_no``. Run in update mode and consume with `get_new_rows`."""
    markers_df = deduplicate_keys(feed, [ROW_NO], lowest=[]).withColumn(
        "unseen", lit(True)
    )
    return union_all(feed.select(ROW_NO, struct("*").alias("row")), markers_df)


def get_new_rows(batch_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows not seen in earlier batches. Duplicates are combined before the shuffle."""
    deduped_df = batch_df.groupBy(ROW_NO).agg(
        any_value("row", True).alias("row"), F.max("unseen").alias("unseen")
    )
    return deduped_df.filter("unseen").select("row.*")


def split_into_batches(
    df: DataFrame, arrival_column: str, max_batches: int
) -> Iterator[DataFrame]:
    """Split a recorded table into at most ``max_batches`` consecutive ranges of ``arrival_column``."""
    first, last = df.agg(F.min(arrival_column), F.max(arrival_column)).first()
    if first is None:
        yield df
        return
    width = (last - first) // max_batches + 1
    for start in range(first, last + 1, width):
        yield df.filter(
            col(arrival_column).between(start, min(start + width - 1, last))
        )
