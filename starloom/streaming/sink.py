"""Publish one release of a target per micro-batch."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.session import session_settings
from starloom.sinks.target import Draft, Release, Target

# Every batch adds a segment, so small segments are compacted periodically.
SMALL_SEGMENT_ROWS = 1_000_000
MAX_SMALL_SEGMENTS = 32

# The streams keep state for every key they have seen, so it must be stored off-heap.
# Values set on the session override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents streams that start concurrently from picking up each other's settings.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A configured streaming query. Each run resumes from the last checkpoint.

    ``state_partitions`` overrides the session's shuffle partition count. It cannot change after the first run.
    """

    spark: SparkSession
    writer: DataStreamWriter
    state_partitions: int | None = None

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query with a processing-time trigger interval such as '5 minutes'."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with _STARTING, session_settings(self.spark, settings):
            return self.writer.trigger(**trigger_options).start()


def publishing_stream(
    changes_df: DataFrame,
    target: Target,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
) -> Stream:
    """Build a stream that writes each batch to a draft with ``apply_batch``, then publishes the draft.

    The batch ID is published with the data, so a batch that Spark replays after a restart is
    detected and not written twice. The checkpoint is stored inside the target under ``name``,
    which keeps the checkpoint and the data in sync.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = target.begin(name, batch_id)
        already_published = draft.base.includes(name, batch_id)
        if already_published or draft.resumed:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        if not already_published:
            apply_batch(draft, batch_df)
            for table in draft.tables:
                draft.merge_small_segments(
                    table, SMALL_SEGMENT_ROWS, MAX_SMALL_SEGMENTS
                )
            draft.publish()

    writer = changes_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    return Stream(
        changes_df.sparkSession,
        writer.option("checkpointLocation", _checkpoint_path(target, name)),
    )


def get_batch_files(draft: Draft, name: str) -> DataFrame:
    """Return the ``path`` of every file in the current batch, read from the file source's metadata log."""
    batch_id = draft.preview().applied[name]
    log_dir = f"{_checkpoint_path(draft.target, name)}/sources/0"
    log_df = draft.target.spark.read.schema("path string, batchId bigint").json(
        f"{log_dir}/{batch_id}{{,.compact}}"
    )
    return log_df.filter(col("batchId") == batch_id).select("path")


def _checkpoint_path(target: Target, name: str) -> str:
    return f"{target.root}/_streams/{name}"


@dataclass(frozen=True)
class Changelog:
    """A keyed merge-on-read table. Upserts are appended, so write cost scales with batch size, not table size.

    Reads return the row with the highest ``version`` per ``key``, except that ``counters`` are stored
    as increments and summed. Compaction drops superseded rows once the table has ``compact_after`` segments.
    """

    name: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    counters: tuple[str, ...] = ()
    compact_after: int = 32

    def record(self, draft: Draft, changes_df: DataFrame) -> None:
        draft.append(self.name, changes_df)
        if len(draft.tables[self.name].segments) >= self.compact_after:
            draft.replace(self.name, self.current(draft.preview()))

    def current(self, release: Release) -> DataFrame:
        df = release.read(self.name)
        latest_row = max_by(struct(*df.columns), struct(*self.version))
        for counter in self.counters:
            latest_row = latest_row.withField(counter, F.sum(counter))
        return (
            df.groupBy(*self.key).agg(latest_row.alias("_newest")).select("_newest.*")
        )
