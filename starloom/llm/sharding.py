"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Each key goes to the shard with the highest score, weight / -ln(u), where u is a hash of the key and
the shard index. Scores are independent of other shards, so adding a shard only moves records to that
shard, and setting a shard's weight to 0 only moves that shard's records. No Python runs on the
executors.

- Null keys are treated like any other key. Rows with the same key get the same shard but distinct slots.
- Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.expressions import let, uniform_hash
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint, shuffle_partitions

# Use enough hash ranges to balance rows across tasks.
RANGES_PER_TASK = 16

# Exact duplicate rows share a hash. Larger groups of duplicates are numbered in chunks of this size to limit skew.
MAX_DUPLICATE_ROWS = 1 << 12


def rendezvous_shard(key: Column | str, shards: int | Sequence[float]) -> Column:
    """Return the shard index for a key. ``shards`` is a count of equally weighted shards or one weight per shard.

    Keys are hashed as strings, so widening an integer key's type does not change its shard.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError(
            "give at least one shard a weight above zero, and none a weight below"
        )

    def select_shard(key_hash: Column) -> Column:
        shard_scores = transform(
            lit(weights),
            lambda weight, shard: weight / -log(uniform_hash(key_hash, shard)),
        )
        return let(
            shard_scores, lambda scores: array_position(scores, array_max(scores)) - 1
        )

    key = col(key) if isinstance(key, str) else key
    return let(xxhash64(key.cast("string")), select_shard).cast("int")


def assign_shards(
    records: DataFrame, shards: int | Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots follow a hash of the whole row, giving a deterministic pseudorandom order. Each hash range is
    numbered separately and offset by the size of the preceding ranges, so no single task sorts a whole
    shard or hot key. Large groups of exact duplicates cannot be split by hash and take their shard's last slots.
    ``records`` is read twice, so checkpoint it first if it is nondeterministic.
    """
    num_shards = shards if isinstance(shards, int) else len(shards)
    shard = rendezvous_shard(key, shards)
    range_bits = (
        RANGES_PER_TASK * shuffle_partitions(records.sparkSession) // num_shards + 1
    ).bit_length()
    sharded = (
        records.drop("shard", "slot")
        .select(struct("*").alias("record"), shard.alias("shard"))
        .withColumn("order", xxhash64(col("record").cast("string")))
    )
    grouped, sizes = _group_rows(sharded, range_bits)
    offset_window = Window.partitionBy("shard").orderBy("group")
    offsets = sizes.select(
        "shard",
        "group",
        (F.sum("count").over(offset_window) - col("count")).alias("start"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "group").orderBy("order", col("record")[key])
    )
    numbered = grouped.withColumn("within", row_number).join(
        broadcast_if_small(offsets), ["shard", "group"], "left"
    )
    return numbered.select(
        "record.*", "shard", (col("start") + col("within") - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _group_rows(sharded: DataFrame, range_bits: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a bounded-size ``group`` that sorts in slot order, and the ``count`` of each group."""
    range_group = array(lit(0), shiftright("order", 64 - range_bits)).alias("group")
    hot_hash = when(col("count") > MAX_DUPLICATE_ROWS, col("order")).alias("order")
    hash_counts = sharded.groupBy("shard", "order").count()
    sizes = checkpoint(
        hash_counts.groupBy("shard", range_group, hot_hash).agg(
            F.sum("count").alias("count")
        )
    )
    hot_hashes = sizes.filter("order IS NOT NULL").select("order")
    range_sizes = sizes.filter("order IS NULL").drop("order")
    if hot_hashes.isEmpty():
        return sharded.select("*", range_group), range_sizes

    # Duplicate rows are interchangeable, so a nondeterministic salt is safe as long as it is checkpointed.
    hot_hashes = broadcast_if_small(hot_hashes)
    salted_group = array(
        lit(1), "order", floor(monotonically_increasing_id() / MAX_DUPLICATE_ROWS)
    ).alias("group")
    salted = checkpoint(
        lookup_join(sharded, hot_hashes, ["order"], "left_semi").select(
            "*", salted_group
        )
    )
    unsalted = lookup_join(sharded, hot_hashes, ["order"], "left_anti").select(
        "*", range_group
    )
    return unsalted.unionByName(salted), range_sizes.unionByName(
        salted.groupBy("shard", "group").count()
    )
