"""Skew-tolerant joins and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from starloom.session import checkpoint_with_metric

MAX_BROADCAST_BYTES = 64 << 20


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a ``lookup`` table of unknown size.

    There is no broadcast hint: Spark broadcasts the lookup table if its measured size is small.
    Otherwise adaptive query execution (AQE) splits skewed partitions, but only if both sides were
    shuffled for this specific join and no later step relies on its partitioning. Adding a hash of
    the keys to the join guarantees both, and gives the sort a selective numeric prefix.
    """
    key_hash = xxhash64(*keys)
    left = facts.withColumn("_digest", key_hash)
    right = lookup.withColumn("_digest", key_hash)
    return left.join(right, ["_digest", *keys], how).drop("_digest")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, estimate its size in the same pass, and add a broadcast hint if it is small.

    AQE would also detect a small table, but only after shuffling the large side of the join.
    """
    checkpointed, size_bytes = checkpoint_with_metric(
        df, F.sum(octet_length(to_json(struct(*df.columns))))
    )
    return (
        broadcast(checkpointed)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else checkpointed
    )


def top_k(
    df: DataFrame, per: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank``.

    Spark applies this limit in every task before the shuffle, so even a very large group shuffles
    at most ``k`` rows per map task.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {int(k)}")
