"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

Shingles are globally ordered: rare ones first, by hash, followed by common ones, by frequency. This
ordering is partitioned into fragments, which also partitions each document's shingle set. Each fragment
counts partial overlaps independently, and their sum per pair is the intersection size. The join never
shuffles document text.

- A *rare* fragment is a hash range. It counts overlaps from posting lists, which are short by definition.
- The *common* fragment holds boilerplate and shingles from heavily duplicated texts, whose posting lists
  must not be expanded into pairs. It adds its overlap to the candidate pairs from the rare fragments.
  Pairs that meet the threshold on common shingles alone are found in `starloom.llm.crowds`.

Each document is represented by its distinct shingles, compared by 52-bit hashes. Words are split on ASCII
whitespace, with A to Z lowercased. A text shorter than the shingle width yields one shingle of all its words.

- A null text, or one without words, has an empty set and matches nothing, including other empty sets.
- Rows with a null ``doc_id`` are dropped. For duplicate IDs, the lexicographically greatest text is used.
- Other columns are ignored. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
)

from starloom.llm.crowds import (
    MAX_BLOCK_COST,
    link_similar_sets,
    prefix,
    meets_jaccard_threshold,
)
from starloom.llm.frames import most_frequent, deduplicate_by_doc_id, scratch_tables
from starloom.llm.texts import (
    RaggedArray,
    find,
    from_list_array,
    group_bounds,
    map_batches,
    hash_ngrams,
    sorted_distinct,
    hash_whitespace_tokens,
    text_slices,
)
from starloom.operators.components import group_nodes
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import (
    checkpoint,
    run_in_parallel,
    checkpoint_with_metric,
    shuffle_partitions,
)

# A 64-bit posting packs either (hash, row within a slice) or (hash offset within a fragment, low bits of the doc ID).
HASH_BITS = 52
ROW_BITS = 64 - HASH_BITS
MIN_FRAGMENTS = 1 << 8
ID_BITS = 20

SLICE_BYTES = 2 << 20
POSTINGS_PER_TASK = 16_000_000
PARTIALS_SCHEMA = "doc_id long, other long, overlap int, common array<long>"


@dataclass(frozen=True)
class JoinPlan:
    """Tuning parameters for partitioning the join. They do not affect the result.

    Attributes:
        max_rare: Maximum document frequency of a rare shingle.
        fragment_postings: Target number of postings per rare fragment.
        max_hot: Maximum number of hot (most frequent) shingles to broadcast and partition by document.
        block_load: Number of shingles on each side of one matrix product in the common fragment.
    """

    max_rare: int = 6
    fragment_postings: int = 2_000_000
    max_hot: int = 1_000_000
    block_load: int = MAX_BLOCK_COST


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    count_links: bool = True,
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """Link documents whose ``width``-word shingles have a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its
    connected component) and, if ``count_links`` is set, ``n_links``. Counting links requires blockwise all-pairs
    comparison within large clusters of loose near-duplicates, which is rarely needed for the components alone.
    """
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = deduplicate_by_doc_id(docs)
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        counts = map_batches(
            texts,
            partial(_count_shingles, width, plan.max_rare),
            "doc_id long, shingle long, count long",
        )
        counts = materialize(counts, "census")
        sizes, num_postings = checkpoint_with_metric(
            counts.filter("doc_id IS NOT NULL").selectExpr("doc_id", "count AS size"),
            expr("coalesce(sum(size), 0)"),
        )
        partials = materialize(
            _partial_overlaps(texts, counts, num_postings, width, plan),
            "partial-overlaps",
        )
        segments_by_doc = partials.filter("other IS NULL").groupBy("doc_id")
        common = segments_by_doc.agg(
            sort_array(flatten(collect_list("common"))).alias("items")
        )
        common = materialize(common.join(sizes, "doc_id"), "common-fragment")
        candidates = common.withColumn(
            "probes", prefix(col("items"), col("size"), threshold_pct)
        ).filter("size(probes) > 0")
        rare_links, common_links = run_in_parallel(
            docs.sparkSession,
            lambda: checkpoint(
                _aggregate_links(
                    partials.filter("other IS NOT NULL"), sizes, common, threshold_pct
                )
            ),
            lambda: checkpoint(
                link_similar_sets(
                    candidates, threshold_pct, count_links, plan.block_load
                )
            ),
        )
    links = rare_links.unionByName(common_links)
    nodes = sizes.selectExpr("doc_id AS node", "doc_id", "size AS n_shingles")
    components = group_nodes(
        nodes,
        links.selectExpr("doc_id AS a", "other AS b"),
        "doc_id",
        ["doc_id", "n_shingles"],
    )
    result = components.selectExpr("doc_id", "n_shingles", "leader AS component_id")
    if not count_links:
        return result
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    return result.join(link_counts, "doc_id", "left").fillna(0, ["n_links"])


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep one row per `jaccard_join` component, the one with the smallest ID, preserving all columns."""
    components, num_docs = checkpoint_with_metric(
        jaccard_join(docs, width, threshold_pct, count_links=False), count("*")
    )
    duplicate_ids = broadcast_if_small(
        components.filter("doc_id != component_id").select("doc_id")
    )
    keyed_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), struct("*").alias("doc")
    )
    deduped = lookup_join(keyed_docs, duplicate_ids, ["doc_id"], "left_anti")
    if keyed_docs.count() > num_docs:
        deduped = deduped.groupBy("doc_id").agg(
            max_by("doc", struct("doc.text", to_json("doc"))).alias("doc")
        )
    return deduped.select("doc.*")


def _partial_overlaps(
    texts: DataFrame, counts: DataFrame, num_postings: int, width: int, plan: JoinPlan
) -> DataFrame:
    """Compute each pair's ``overlap`` per rare fragment. Rows with a null ``other`` carry ``common`` shingles."""
    spark = texts.sparkSession
    fragments = max(num_postings // plan.fragment_postings + 1, MIN_FRAGMENTS)
    frequencies = (
        counts.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    hot = most_frequent(frequencies, plan.max_hot).toArrow().sort_by("shingle")
    hot = spark.sparkContext.broadcast(
        [hot[name].to_numpy().astype(np.uint64) for name in ("shingle", "count")]
    )

    segments = map_batches(
        texts,
        partial(_partition_shingles, width, fragments, hot),
        "fragment int, hot boolean, base long, postings array<long>",
    )
    num_partitions = max(shuffle_partitions(spark), num_postings // POSTINGS_PER_TASK)
    grouped = segments.repartitionById(num_partitions, "fragment").groupBy("fragment")
    return grouped.applyInArrow(
        lambda table: _count_fragment_overlaps(table, fragments, plan.max_rare),
        PARTIALS_SCHEMA,
    )


def _aggregate_links(
    partials: DataFrame, sizes: DataFrame, common: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return one row per endpoint for links that depend on rare shingles. The common fragment finds all other links."""
    pairs = partials.groupBy("doc_id", "other").agg(F.sum("overlap").alias("rare"))
    lengths = sizes.join(
        common.selectExpr("doc_id", "size(items) AS n_common"), "doc_id", "left"
    ).fillna(0)
    pairs = lookup_join(pairs, lengths, ["doc_id"])
    pairs = lookup_join(
        pairs, lengths.toDF("other", "other_size", "other_n_common"), ["other"]
    )

    def meets_threshold(overlap):
        return meets_jaccard_threshold(
            overlap, col("size"), col("other_size"), threshold_pct
        )

    # Prune pairs that cannot reach the threshold before joining in their common shingles.
    pairs = pairs.filter(
        meets_threshold(col("rare") + least("n_common", "other_n_common"))
    )
    pairs = lookup_join(pairs, common.select("doc_id", "items"), ["doc_id"], "left")
    pairs = lookup_join(
        pairs,
        common.selectExpr("doc_id AS other", "items AS other_items"),
        ["other"],
        "left",
    )
    common_overlap = coalesce(
        array_size(array_intersect("items", "other_items")), lit(0)
    ).cast("long")
    links = pairs.filter(
        meets_threshold(col("rare") + common_overlap) & ~meets_threshold(common_overlap)
    )
    return links.select(
        explode(array("doc_id", "other")).alias("doc_id"),
        "other",
        lit(1).alias("links"),
    )


def _shingle_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (doc IDs, shingle hashes, row indices) per slice. Shingles are distinct per row and sorted by hash."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES, 1 << ROW_BITS):
            shingles = hash_ngrams(
                hash_whitespace_tokens(batch["text"][row_slice]), width
            )
            postings = sorted_distinct(
                shingles.values << ROW_BITS | shingles.rows.astype(np.uint64)
            )
            rows = (postings & (1 << ROW_BITS) - 1).astype(np.int64)
            yield batch["doc_id"][row_slice].to_numpy(), postings >> ROW_BITS, rows


def _count_shingles(
    width: int, max_rare: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, and the document frequency of shingles that are common within a slice."""
    for doc_ids, shingles, rows in _shingle_slices(batches, width):
        sizes = np.bincount(rows, minlength=len(doc_ids))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "shingle": pa.nulls(len(doc_ids), pa.int64()),
                "count": sizes,
            }
        )
        bounds = group_bounds(shingles)
        doc_freq = np.diff(bounds)
        common_shingles = shingles[bounds[:-1][doc_freq > max_rare]].astype(np.int64)
        null_ids = pa.nulls(len(common_shingles), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": null_ids,
                "shingle": common_shingles,
                "count": doc_freq[doc_freq > max_rare],
            }
        )


def _partition_shingles(
    width: int, fragments: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the shingle sets into segments at fragment boundaries.

    Documents whose IDs share a ``base`` are packed into one row, at eight bytes per shingle. Hot shingles
    are partitioned by document ID instead of by hash to avoid skew.
    """
    hot_shingles, hot_counts = hot.value

    def build_segments(
        fragment: np.ndarray, is_hot: bool, base: np.ndarray, postings: np.ndarray
    ) -> pa.RecordBatch:
        bounds = group_bounds(fragment, base)
        starts = bounds[:-1]
        keys = {
            "fragment": fragment[starts].astype(np.int32),
            "hot": np.full(len(starts), is_hot),
            "base": base[starts],
        }
        return pa.record_batch(
            {**keys, "postings": RaggedArray(postings, bounds).to_arrow()}
        )

    for slice_doc_ids, shingles, rows in _shingle_slices(batches, width):
        hot_indices, is_hot = find(hot_shingles, shingles)
        indices = _group_posting_indices(slice_doc_ids, rows, is_hot)
        doc_ids = slice_doc_ids[rows[indices]]
        yield build_segments(
            doc_ids % fragments,
            True,
            doc_ids,
            _rank_by_frequency(shingles[indices], hot_counts[hot_indices[indices]]),
        )

        indices = _group_posting_indices(slice_doc_ids >> ID_BITS, rows, ~is_hot)
        doc_ids = slice_doc_ids[rows[indices]]
        fragment, offset = np.divmod(
            shingles[indices], np.uint64(_fragment_width(fragments))
        )
        id_low_bits = doc_ids & (1 << ID_BITS) - 1
        yield build_segments(
            fragment,
            False,
            doc_ids - id_low_bits,
            offset << ID_BITS | id_low_bits.astype(np.uint64),
        )


def _group_posting_indices(
    keys: np.ndarray, rows: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the indices of the postings selected by ``mask``, grouped by key and in hash order within each group."""
    indices = np.flatnonzero(mask)
    group_ids = np.unique(keys, return_inverse=True)[1].astype(np.uint16)
    return indices[np.argsort(group_ids[rows[indices]], kind="stable")]


def _fragment_width(fragments: int) -> int:
    return -(-(1 << HASH_BITS) // fragments)


def _rank_by_frequency(shingles: np.ndarray, doc_freq: np.ndarray) -> np.ndarray:
    """Encode common shingles as integers that sort by bucketed document frequency, then by hash."""
    return (16 * np.log2(doc_freq)).astype(np.uint64) << HASH_BITS | shingles


def _count_fragment_overlaps(
    segments: pa.Table, fragments: int, max_rare: int
) -> pa.Table:
    is_hot = segments["hot"].to_numpy()
    cold_segments = segments.filter(~is_hot)
    hot_segments = segments.filter(is_hot)
    postings = from_list_array(cold_segments["postings"])
    order = np.argsort(postings.values)
    packed = postings.values[order].view(np.uint64)
    posting_counts = np.diff(group_bounds(packed >> ID_BITS))
    doc_freq = np.repeat(posting_counts, posting_counts)

    is_shared = doc_freq > 1
    packed = packed[is_shared]
    doc_freq = doc_freq[is_shared]
    shingles = (packed >> ID_BITS) + np.uint64(
        segments["fragment"][0].as_py() * _fragment_width(fragments)
    )
    doc_ids = cold_segments["base"].to_numpy()[postings.rows[order[is_shared]]] + (
        packed & (1 << ID_BITS) - 1
    ).astype(np.int64)
    is_rare = doc_freq <= max_rare
    tables = [
        _pair_counts(shingles[is_rare], doc_ids[is_rare], max_rare),
        _group_by_document(
            _rank_by_frequency(shingles[~is_rare], doc_freq[~is_rare]),
            doc_ids[~is_rare],
        ),
        pa.table(
            {
                "doc_id": hot_segments["base"],
                "common": from_list_array(hot_segments["postings"]).to_arrow(),
            }
        ),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _pair_counts(shingles: np.ndarray, doc_ids: np.ndarray, max_rare: int) -> pa.Table:
    """Count the rare shingles shared by each pair of documents. ``shingles`` must be sorted."""
    pairs = []
    for offset in range(1, max_rare + 1):
        match_indices = np.flatnonzero(shingles[offset:] == shingles[:-offset])
        left_ids = doc_ids[match_indices]
        right_ids = doc_ids[match_indices + offset]
        pairs.append(
            pa.table(
                {
                    "doc_id": np.minimum(left_ids, right_ids),
                    "other": np.maximum(left_ids, right_ids),
                }
            )
        )
    counts = (
        pa.concat_tables(pairs)
        .group_by(["doc_id", "other"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    counts = counts.sort_by([("doc_id", "ascending"), ("other", "ascending")])
    return counts.select(["doc_id", "other"]).append_column(
        "overlap", counts["count_all"].cast(pa.int32())
    )


def _group_by_document(shingles: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
    order = np.argsort(doc_ids)
    bounds = group_bounds(doc_ids[order])
    return pa.table(
        {
            "doc_id": doc_ids[order[bounds[:-1]]],
            "common": RaggedArray(shingles[order], bounds).to_arrow(),
        }
    )
