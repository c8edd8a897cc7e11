"""Spark session configuration, the shared checkpoint directory, and execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.errors import CatalogError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default, Spark lists the files of a streaming micro-batch with one task per file.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

RECOMMENDED_SETTINGS = {
    **LISTING_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count for compute-heavy stages that AQE must not coalesce by data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise CatalogError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first error."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def count_scan_splits(scan: DataFrame) -> int:
    """Return a scan's number of input partitions, a proxy for its size that does not require reading it."""
    return scan.rdd.getNumPartitions()


def repartition_small_scan(scan: DataFrame, *unique_columns: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits. Larger scans are not shuffled."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if count_scan_splits(scan) * 2 > num_cores:
        return scan
    return scan.repartition(num_cores, *unique_columns)


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few configuration rows, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.createDataFrame([], struct_type).limit(0)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
