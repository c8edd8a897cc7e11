"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Entry ids are grouped into blocks of `BLOCK_SIZE`, and each posting list stores its maximum impact per
block. A query skips blocks where those maxima sum to less than the threshold. In the remaining blocks,
WAND advances the posting list cursors from pivot to pivot and scores only the pivots. Because the
threshold is fixed, blocks are independent and cursor updates can be vectorized across queries.

The long posting lists of frequent terms are never fully scanned. An entry's most frequent terms, up to a
total impact called the slack, are *non-essential*: their cursors skip to blocks where the *essential*
postings come within the slack of the threshold. No other block can contain a hit, so pruning is lossless.
"""

from collections.abc import Iterator

import numpy as np

from starloom.llm.texts import (
    RaggedArray,
    bounded_slices,
    lengths_to_bounds,
    find,
    group_bounds,
    spans,
)

BLOCK_SIZE = 8

# Queries are processed in batches that open roughly this many cursors.
MAX_CURSORS = 1 << 17

# Allows for rounding error in the cumulative sums that separate essential from non-essential postings.
TOLERANCE = 1e-9

Index = dict[str, np.ndarray]
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_index(
    terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray, slack: float = 0.0
) -> Index:
    """Build an index of (term, entry id, positive impact) postings for thresholds above ``slack``.

    Each of the sorted ``terms`` has one row per block it occurs in, identified by ``key``. A row stores the
    ``impacts`` of the block's slots, their ``maximum``, and the ``next`` occupied slot at or after each slot.
    A term's ``lead_bounds`` delimit the blocks where it has essential postings, along with their maxima.
    """
    vocabulary, terms = np.unique(terms, return_inverse=True)
    num_blocks = entries.max(initial=0) // BLOCK_SIZE + 1
    keys, rows = np.unique(
        terms * num_blocks + entries // BLOCK_SIZE, return_inverse=True
    )
    table = np.zeros((len(keys), BLOCK_SIZE))
    table[rows, entries % BLOCK_SIZE] = impacts
    occupied = np.where(
        np.pad(table, ((0, 0), (0, 1))) > 0, np.arange(BLOCK_SIZE + 1), BLOCK_SIZE
    ).astype(np.int8)
    essential_max = np.zeros(len(keys))
    np.maximum.at(
        essential_max,
        rows,
        impacts * _essential_posting_mask(terms, entries, impacts, slack),
    )
    essential_rows = np.flatnonzero(essential_max)
    return {
        "terms": vocabulary,
        "blocks": num_blocks,
        "slack": np.float64(slack),
        "key": keys,
        "impacts": table,
        "maximum": table.max(axis=1),
        "next": np.minimum.accumulate(occupied[:, ::-1], axis=1)[:, ::-1].copy(),
        "lead_bounds": np.searchsorted(
            keys[essential_rows], np.arange(len(vocabulary) + 1) * num_blocks
        ),
        "lead_block": keys[essential_rows] % num_blocks,
        "lead_maximum": essential_max[essential_rows],
    }


def search(index: Index, queries: RaggedArray, threshold: float) -> Hits:
    """Return the query, entry and score of every pair that scores at least ``threshold``.

    A query is a list of distinct positions in the index's ``terms``. The score is the sum of their impacts.
    """
    if threshold <= index["slack"]:
        raise ValueError(
            "the threshold must be above the slack that the index was built for"
        )
    hits = [(np.zeros(0, np.int64), np.zeros(0))]
    lengths = queries.lengths
    for candidates in _candidate_cells(
        index, queries, threshold - index["slack"] - TOLERANCE
    ):
        query_ids, block_ids = np.divmod(candidates, index["blocks"])
        for batch in bounded_slices(
            lengths_to_bounds(lengths[query_ids]), MAX_CURSORS, MAX_CURSORS
        ):
            sizes = lengths[query_ids[batch]]
            terms = RaggedArray(
                queries.values[spans(queries.bounds[query_ids[batch]], sizes)],
                lengths_to_bounds(sizes),
            )
            rows, found = find(
                index["key"],
                terms.values * index["blocks"] + np.repeat(block_ids[batch], sizes),
            )
            rows, cell_idx = rows[found], terms.rows[found]
            can_match = (np.bincount(cell_idx, index["maximum"][rows]) >= threshold)[
                cell_idx
            ]
            hits += _run_wand(
                index,
                rows[can_match],
                candidates[batch][cell_idx[can_match]],
                threshold,
            )
    hit_keys, scores = map(np.concatenate, zip(*hits))
    return *np.divmod(hit_keys, index["blocks"] * BLOCK_SIZE), scores


def _essential_posting_mask(
    terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray, slack: float
) -> np.ndarray:
    """Flag postings where the entry's cumulative impact, most frequent terms first, exceeds ``slack``."""
    order = np.lexsort((terms, -np.bincount(terms)[terms], entries))
    bounds = group_bounds(entries[order])
    cumulative = np.concatenate([[0], np.cumsum(impacts[order])])
    is_essential = np.zeros(len(order), bool)
    is_essential[order] = (
        cumulative[1:] - np.repeat(cumulative[bounds[:-1]], np.diff(bounds)) > slack
    )
    return is_essential


def _candidate_cells(
    index: Index, queries: RaggedArray, min_score: float
) -> Iterator[np.ndarray]:
    """Yield batches of cells (query * num_blocks + block) whose essential maxima sum to at least ``min_score``."""
    num_blocks = index["blocks"]
    starts = index["lead_bounds"][queries.values]
    lengths = index["lead_bounds"][queries.values + 1] - starts
    query_ids = queries.rows
    cumulative_cost = lengths_to_bounds(lengths)[
        queries.bounds
    ] + num_blocks * np.arange(len(queries.bounds))
    for batch in bounded_slices(cumulative_cost, MAX_CURSORS, MAX_CURSORS):
        lists = slice(queries.bounds[batch.start], queries.bounds[batch.stop])
        rows = spans(starts[lists], lengths[lists])
        cells = (
            np.repeat((query_ids[lists] - batch.start) * num_blocks, lengths[lists])
            + index["lead_block"][rows]
        )
        yield np.flatnonzero(
            np.bincount(cells, index["lead_maximum"][rows]) >= min_score
        ) + batch.start * num_blocks


def _run_wand(
    index: Index, rows: np.ndarray, cells: np.ndarray, threshold: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run WAND on each cell, a (query, block) pair, with one cursor for each of its index ``rows``."""
    cells, cell_idx = np.unique(cells, return_inverse=True)
    slots, hits = index["next"][rows, 0], []
    while len(rows):
        upper_bounds = np.bincount(
            cell_idx * BLOCK_SIZE + slots,
            index["maximum"][rows],
            len(cells) * BLOCK_SIZE,
        )
        # The pivot is the first slot whose cumulative upper bound reaches the threshold, or BLOCK_SIZE if none does.
        pivots = (upper_bounds.reshape(-1, BLOCK_SIZE).cumsum(axis=1) < threshold).sum(
            axis=1
        )
        slots = index["next"][rows, pivots[cell_idx]]
        at_pivot = np.flatnonzero((slots == pivots[cell_idx]) & (slots < BLOCK_SIZE))
        scores = np.bincount(
            cell_idx[at_pivot],
            index["impacts"][rows[at_pivot], slots[at_pivot]],
            len(cells),
        )
        is_hit = scores >= threshold
        hits.append((cells[is_hit] * BLOCK_SIZE + pivots[is_hit], scores[is_hit]))
        slots[at_pivot] = index["next"][rows[at_pivot], slots[at_pivot] + 1]
        rows, cell_idx, slots = (
            array[slots < BLOCK_SIZE] for array in (rows, cell_idx, slots)
        )
    return hits
