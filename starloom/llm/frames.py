"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from starloom.operators.joins import lookup_join
from starloom.session import checkpoint, new_temp_path
from starloom.storage import Folder

Store = Callable[[DataFrame, str], DataFrame]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet in shared storage and read it back.

    Like a checkpoint, it survives executor loss, but it is also compressed and supports column pruning.
    """
    return _written(df, new_temp_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like `stored` that writes to a new temporary directory, which is deleted on exit.

    Checkpoint any result that is needed after the block ends.
    """
    parent_dir, _, dir_name = new_temp_path(spark, label).rpartition("/")
    try:
        yield lambda df, table_name: _written(
            df, f"{parent_dir}/{dir_name}/{table_name}"
        )
    finally:
        Folder(spark, parent_dir).delete(dir_name)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``text``) row per non-null ID, keeping the lexicographically greatest text.

    Only the IDs are shuffled unless duplicates exist.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def most_frequent(counts: DataFrame, limit: int, per: Sequence[str] = ()) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, or all rows if they fit. Ties are never split.

    The cutoff comes from a histogram with a few hundred bins, which avoids sorting the rows. With
    ``per``, counts are compared relative to their group's maximum, so small groups are still represented.
    """
    binned = checkpoint(counts).withColumn("bin", floor(8 * log2("count")))
    depth = F.max("bin").over(Window.partitionBy(*per)) - col("bin")
    histogram = (
        binned.groupBy(*per, "bin")
        .agg(count("*").alias("rows"))
        .withColumn("depth", depth)
    )
    top_bins = histogram.withColumn(
        "rows", F.sum("rows").over(Window.orderBy("depth"))
    ).filter(col("rows") <= limit)
    return lookup_join(binned, top_bins, [*per, "bin"], "left_semi").select(
        *counts.columns
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
