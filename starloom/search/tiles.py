"""Pairwise comparison of hash bucket members in tasks of bounded size.

A bucket too large for one task is split into blocks, and each pair of blocks forms a *tile*.
No members or comparisons are dropped, and pairs are materialized only as matrix entries within a task.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import shuffle_partitions


def required_hash_tables(collision_probability: float, recall: float) -> int:
    """Return the number of hash tables needed to reach ``recall``, given the per-table ``collision_probability``."""
    return (
        1
        if collision_probability >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))
    )


def compare_in_tiles(
    members: DataFrame,
    bucket_key: Sequence[str],
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    part_rows: int,
) -> DataFrame:
    """Apply ``compare_fn`` to every pair of blocks in each bucket, including each block with itself.

    ``members`` must have the ``bucket_key`` columns, a ``member`` id, any columns ``compare_fn`` needs, and a
    ``settled`` flag. The result for any two settled members of a bucket must already be known, because
    they go into separate blocks that are compared only with blocks of unsettled members.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["_low"][0] == tile["_high"][0]:
            return compare_fn(tile, tile)
        left, right = (
            tile.filter(pc.equal(tile["_part"], tile[side]))
            for side in ("_low", "_high")
        )
        return (
            compare_fn(left, right)
            if len(left) and len(right)
            else arrow_schema.empty_table()
        )

    block_counts = members.groupBy(*bucket_key).agg(
        expr(f"ceil(count_if(NOT settled) / {part_rows}) AS _open_parts"),
        expr(f"ceil(count_if(settled) / {part_rows}) AS _settled_parts"),
    )
    block_id_expr = "if(settled, _open_parts + pmod(xxhash64(member), _settled_parts), pmod(xxhash64(member), _open_parts))"
    paired_blocks_expr = "sequence(0, _open_parts + if(settled, 0, _settled_parts) - 1)"
    tile_key = [*bucket_key, "_low", "_high"]
    return (
        lookup_join(
            members,
            broadcast_if_small(block_counts.where("_open_parts > 0")),
            bucket_key,
        )
        .selectExpr(
            "*", f"{block_id_expr} AS _part", f"explode({paired_blocks_expr}) AS _other"
        )
        .selectExpr(
            "*", "least(_part, _other) AS _low", "greatest(_part, _other) AS _high"
        )
        .repartition(shuffle_partitions(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, schema)
    )
