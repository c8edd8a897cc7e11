"""Find hash buckets with multiple members, without shuffling one row per (bucket, member) pair.

With many hash tables, most buckets hold a single member, and a shuffled row would be several times
the size of the two numbers it contains. Buckets are therefore partitioned into *slots*, and each batch
of members emits one pair of arrays per slot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.matrices import flatten_lists
from starloom.session import shuffle_partitions

# Target number of (bucket, member) pairs per slot, about 16 MB.
SLOT_ENTRIES = 1_000_000


def find_shared_buckets(
    signatures: DataFrame, num_entries: int, whole_up_to: int
) -> DataFrame:
    """Return ``bucket`` and ``members`` for every bucket with more than one member.

    Args:
        signatures: Each ``member`` with its ``buckets`` array. Row order must be deterministic across retries.
        num_entries: Total length of all the ``buckets`` arrays.
        whole_up_to: Buckets up to this size are returned as one row. A larger bucket may be split into
            several rows, each also above this size, so that a skewed bucket need not fit in one task.
    """
    num_slots = num_entries // SLOT_ENTRIES + 1

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _group_by_slot(batch, num_slots, whole_up_to + 1)
            for batch in batches
            if len(batch)
        )

    return (
        signatures.mapInArrow(
            partition_batches,
            "slot bigint, buckets array<bigint>, members array<bigint>",
        )
        .repartition(
            max(shuffle_partitions(signatures.sparkSession), num_slots // 4), "slot"
        )
        .groupBy("slot")
        .applyInArrow(
            _find_shared_buckets_in_slot, "bucket bigint, members array<bigint>"
        )
    )


def _group_by_slot(
    batch: pa.RecordBatch, num_slots: int, min_chunk_size: int
) -> pa.RecordBatch:
    """Pack a batch into one row per slot, salting skewed buckets.

    A skewed bucket keeps ``min_chunk_size`` members in its own slot; the rest, at least as many, go to a salted slot.
    """
    buckets, counts = flatten_lists(batch["buckets"])
    members = np.repeat(batch["member"].to_numpy(), counts)
    order, starts, sizes = _sort_into_runs(buckets)
    buckets, members = buckets[order], members[order]
    run_start = np.repeat(starts, sizes)
    needs_salt = np.repeat(sizes >= 2 * min_chunk_size, sizes) & (
        np.arange(len(buckets)) - run_start >= min_chunk_size
    )
    slot = (buckets + np.where(needs_salt, members[run_start], 0)) % num_slots
    order, starts, sizes = _sort_into_runs(slot)
    columns = [
        slot[order[starts]],
        _to_list_array(buckets[order], sizes),
        _to_list_array(members[order], sizes),
    ]
    return pa.record_batch(columns, names=["slot", "buckets", "members"])


def _find_shared_buckets_in_slot(slot: pa.Table) -> pa.Table:
    (buckets, _), (members, _) = flatten_lists(slot["buckets"]), flatten_lists(
        slot["members"]
    )
    order, starts, sizes = _sort_into_runs(buckets)
    is_shared = sizes > 1
    member_lists = _to_list_array(
        members[order[np.repeat(is_shared, sizes)]], sizes[is_shared]
    )
    return pa.table(
        {"bucket": buckets[order[starts[is_shared]]], "members": member_lists}
    )


def _sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the start offset and length of each sorted run of equal keys."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    return order, starts, np.diff(starts, append=len(keys))


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, sizes.cumsum()], pa.int32()), pa.array(values)
    )
