"""Score search vectors against dimension vectors without materializing their cross join.

Each task scores its partition of the values by matrix multiplication and emits only its top hits,
which Spark then ranks. Scores are double-precision cosine similarities, rounded to 6 decimals.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.matrices import normalize_rows
from starloom.functions.vectors import DECIMALS

# Takes a (searches x values) score matrix and the values table. Returns the search and value index
# of each hit, plus any extra output columns.
Picker = Callable[
    [np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]
]

# Maximum number of searches to broadcast (about 30 MB). Larger inputs are joined to the values in blocks.
BROADCAST_SEARCHES = 20_000
BLOCK_ROWS = 20_000

_SEARCHES_PER_MATMUL = 128


def find_top_hits(
    searches: DataFrame,
    values: DataFrame,
    pick_hits: Picker,
    schema: str,
    broadcast_searches: int = BROADCAST_SEARCHES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Score the searches against each block of values and return the hits selected by ``pick_hits``.

    Args:
        searches: Rows with ``search_id``, a usable ``embedding``, the ``attribute`` to search (null for all),
            and optionally the index ``cells`` to probe.
        values: Rows with ``attribute``, ``value_id``, a usable ``embedding``, and ``cell`` if searches specify cells.
        schema: DDL output schema, made up of ``search_id``, ``score``, value columns and the picker's extra columns.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    collected_searches = searches.limit(broadcast_searches + 1).toArrow()
    if len(collected_searches) <= broadcast_searches:
        search_table_broadcast = values.sparkSession.sparkContext.broadcast(
            collected_searches
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _score_block(
                    search_table_broadcast.value,
                    pa.table(batch),
                    pick_hits,
                    arrow_schema,
                ).to_batches()

        return values.mapInArrow(score_batches, schema)

    num_search_blocks, num_value_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (searches, values)
    )
    search_blocks = _replicate_to_blocks(
        searches,
        ["search_id"],
        ("page", num_search_blocks),
        ("shard", num_value_blocks),
    )
    value_blocks = _replicate_to_blocks(
        values,
        ["attribute", "value_id"],
        ("shard", num_value_blocks),
        ("page", num_search_blocks),
    )
    cogrouped = search_blocks.groupBy("page", "shard").cogroup(
        value_blocks.groupBy("page", "shard")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _score_block(left, right, pick_hits, arrow_schema), schema
    )


def _replicate_to_blocks(
    df: DataFrame,
    key_columns: Sequence[str],
    this_side: tuple[str, int],
    other_side: tuple[str, int],
) -> DataFrame:
    """Hash each row into a block, then replicate it for every block on the other side of the join.

    Each side is given as a (block column name, number of blocks) pair.
    """
    bucketed = df.withColumn(
        this_side[0], pmod(xxhash64(*key_columns), lit(this_side[1])).cast("int")
    )
    return bucketed.withColumn(
        other_side[0], explode(sequence(lit(0), lit(other_side[1] - 1)))
    )


def _score_block(
    searches: pa.Table, values: pa.Table, pick_hits: Picker, arrow_schema: pa.Schema
) -> pa.Table:
    hits = [arrow_schema.empty_table()]
    if not (len(searches) and len(values)):
        return hits[0]
    search_vectors = normalize_rows(searches["embedding"])
    search_ids = searches["search_id"].to_numpy()
    for candidates in _iter_scopes(values):
        search_indices = _search_indices_for_scope(searches, candidates)
        candidate_vectors = normalize_rows(candidates["embedding"])
        for start in range(0, len(search_indices), _SEARCHES_PER_MATMUL):
            chunk = search_indices[start : start + _SEARCHES_PER_MATMUL]
            # Adding zero turns a rounded -0.0 into 0.0.
            scores = (
                np.round(search_vectors[chunk] @ candidate_vectors.T, DECIMALS) + 0.0
            )
            rows, columns, hit_data = pick_hits(scores, candidates)
            hit_data |= {
                "search_id": search_ids[chunk[rows]],
                "score": scores[rows, columns],
            }
            arrays = [
                hit_data[name] if name in hit_data else candidates[name].take(columns)
                for name in arrow_schema.names
            ]
            hits.append(pa.table(arrays, schema=arrow_schema))
    return pa.concat_tables(hits).combine_chunks()


def _iter_scopes(values: pa.Table) -> Iterator[pa.Table]:
    """Iterate over the values grouped by attribute (and cell, if present), with each group sorted by ``value_id``."""
    group_columns = [
        name for name in ("attribute", "cell") if name in values.column_names
    ]
    sorted_values = values.sort_by(
        [(name, "ascending") for name in (*group_columns, "value_id")]
    )
    key_changes = [
        pc.not_equal(sorted_values[name][1:], sorted_values[name][:-1]).to_numpy()
        for name in group_columns
    ]
    bounds = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1), len(sorted_values)]
    return (sorted_values[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _search_indices_for_scope(searches: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return the indices of the searches whose attribute and cell filters, if any, match this group of candidates."""
    matches_attribute = (
        pc.equal(searches["attribute"], candidates["attribute"][0])
        .fill_null(True)
        .to_numpy()
    )
    if "cells" not in searches.column_names:
        return np.flatnonzero(matches_attribute)
    cells = searches["cells"].combine_chunks()
    search_indices = (
        cells.value_parent_indices()
        .filter(pc.equal(cells.flatten(), candidates["cell"][0]))
        .to_numpy()
    )
    return search_indices[matches_attribute[search_indices]]
