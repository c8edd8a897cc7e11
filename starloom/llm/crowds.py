"""Link sets by exact Jaccard similarity, handling thousands of near-duplicates without materializing every pair.

The caller gives each set blocking keys (``probes``), such that any two matching sets share one. All sets
with a given key join the *candidate group* of the lowest id among them (its ``leader``). Near-duplicates
share most keys, so each is in only a few groups, and a pair is assigned to the first group they share.

The largest subgroup (``team``) of a group is marked ``settled``: comparisons within it are skipped,
because its members share an earlier group, are all near the centroid, or all have too many unique items
to match. The other members are compared with the whole group by matrix multiplication, in tiles (block
pairs) of bounded size. Each tile emits only a spanning forest and a link count per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.frames import Store, scratch_tables
from starloom.llm.texts import RaggedArray, find, from_list_array, sorted_distinct
from starloom.operators.components import label_components
from starloom.operators.joins import lookup_join
from starloom.session import checkpoint, shuffle_partitions

# Approximate number of items per block. Each member adds MEMBER_COST on top of its items, which bounds the row count.
MAX_BLOCK_COST = 1 << 20
MEMBER_COST = 768
PRODUCT_COLUMNS = 2048

CORE, APART = "core", "apart"


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: float):
    """Return whether the Jaccard similarity is at least ``threshold_pct`` percent. Accepts columns or arrays."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


def prefix(items: Column, size: Column, threshold_pct: int) -> Column:
    """Return the leading sorted ``items`` of a set of ``size`` for prefix filtering: matching sets' prefixes overlap."""
    min_overlap = ceil(size * threshold_pct / 100)
    return F.slice(
        items, 1, greatest(F.size(items) - min_overlap + 1, lit(0)).cast("int")
    )


def link_similar_sets(
    sets: DataFrame,
    threshold_pct: int,
    count_links: bool,
    block_load: int = MAX_BLOCK_COST,
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``threshold_pct`` percent.

    Args:
        sets: One row per ``doc_id`` with its distinct ``items``, its ``probes`` and its ``size``, which may
            also count unlisted items unique to it. Rows with equal items and sizes must have equal probes.
        count_links: Whether to count every link. If true, the core holds only members within half the maximum
            distance of the centroid, which are guaranteed to match each other. Otherwise it holds all
            members that match the member nearest the centroid.

    Returns:
        Edges with a ``doc_id``, an ``other`` document in its connected component, and a partial ``links`` count.
        The edges span exactly the components. With ``count_links``, a document's ``links`` sum to its degree.
    """
    hashed = sets.withColumn(
        "digest", md5(concat_ws(":", "size", col("items").cast("string")))
    )
    doc_digests = checkpoint(
        hashed.select(
            "doc_id", "digest", _matches_identical_set(threshold_pct).alias("alike")
        )
    )
    representatives = checkpoint(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("weight")
        )
    )
    distinct_sets = sets.withColumnRenamed("doc_id", "node").join(
        representatives.drop("digest"), "node"
    )
    with scratch_tables(sets.sparkSession, "crowds") as store:
        edges = checkpoint(
            _link_members(
                _build_candidate_groups(
                    distinct_sets, threshold_pct, count_links, store
                ),
                threshold_pct,
                block_load,
            )
        )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    duplicate_links = when(col("alike"), col("weight") - 1).otherwise(0)
    doc_edges = lookup_join(
        doc_digests, representatives.join(link_counts, "node", "left"), ["digest"]
    ).select(
        "doc_id",
        col("node").alias("other"),
        (coalesce("links", lit(0)) + duplicate_links).alias("links"),
    )
    return doc_edges.filter("links > 0").unionByName(
        edges.selectExpr("node AS doc_id", "other", "0L AS links")
    )


def _matches_identical_set(threshold_pct: int) -> Column:
    """Check whether a set would match one with equal ``items`` and ``size``. Two sets that fail never match each other."""
    return meets_jaccard_threshold(
        F.size("items").cast("long"), col("size"), col("size"), threshold_pct
    )


def _link_members(members: DataFrame, threshold_pct: int, block_load: int) -> DataFrame:
    block_plan = checkpoint(_plan_group_blocks(members, block_load))
    planned = lookup_join(members, block_plan, ["leader"]).withColumn(
        "settled", expr("team <=> settled_team")
    )
    core = planned.filter(col("settled") & (col("team") == CORE))
    core_edges = core.selectExpr(
        "node", "anchor AS other", "settled_weight - weight AS links"
    ).filter("links > 0")

    node_hash = xxhash64("node")
    n_loose = col("loose_blocks")
    n_settled = col("settled_blocks")
    block = when(col("settled"), n_loose + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_loose)
    )
    paired_blocks = sequence(
        lit(0), when(col("settled"), n_loose).otherwise(n_loose + n_settled) - 1
    )
    tiles = (
        planned.filter(n_loose > 0)
        .select(
            "leader",
            "node",
            "size",
            "weight",
            "items",
            "earlier",
            block.alias("block"),
            paired_blocks.alias("with"),
        )
        .withColumn("with", explode("with"))
        .withColumns({"low": least("block", "with"), "high": greatest("block", "with")})
        .repartition(shuffle_partitions(members.sparkSession), "leader", "low", "high")
        .groupBy("leader", "low", "high")
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold_pct),
        "node long, other long, links long",
    )
    return core_edges.unionByName(tile_edges)


def _build_candidate_groups(
    sets: DataFrame, threshold_pct: int, count_links: bool, store: Store
) -> DataFrame:
    """Return one row per set and candidate group (``leader``), with the set's ``earlier`` groups and subgroup (``team``)."""
    postings = sets.select("node", explode("probes").alias("probe"))
    leaders = postings.groupBy("probe").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    shared_postings = lookup_join(postings, leaders.filter("holders > 1"), ["probe"])
    node_groups = shared_postings.groupBy("node").agg(
        sort_array(collect_set("leader")).alias("leaders")
    )
    candidates = store(
        sets.drop("probes")
        .join(node_groups, "node")
        .withColumn("home", col("leaders")[0]),
        "circles",
    )
    flagged = store(
        _flag_near_centroid(candidates, threshold_pct, count_links).select(
            *candidates.columns, "close"
        ),
        "teams",
    )
    subgroup = (
        when(~_matches_identical_set(threshold_pct), APART)
        .when(col("leader") != col("home"), col("home").cast("string"))
        .when(col("close"), CORE)
    )
    members = flagged.select("*", posexplode("leaders").alias("place", "leader"))
    return members.select(
        "leader",
        "node",
        "size",
        "weight",
        "items",
        subgroup.alias("team"),
        F.slice("leaders", 1, "place").alias("earlier"),
    )


def _flag_near_centroid(
    sets: DataFrame, threshold_pct: int, count_links: bool
) -> DataFrame:
    """Flag each set as ``close`` if it is near its ``home`` group's centroid: the items in a majority of that group's sets."""
    group_sizes = sets.groupBy("home").agg(count("*").alias("members"))
    item_counts = (
        sets.select("home", explode("items").alias("item"))
        .groupBy("home", "item")
        .count()
    )
    majority_items = lookup_join(item_counts, group_sizes, ["home"]).filter(
        "2 * count > members"
    )
    centroids = majority_items.groupBy("home").agg(collect_list("item").alias("centre"))
    with_centroid = lookup_join(sets, centroids, ["home"], "left").withColumn(
        "centre", coalesce("centre", array())
    )
    overlap = F.size(array_intersect("items", "centre")).cast("long")
    size = col("size")
    if count_links:
        # Jaccard distance is a metric, so sets within half the maximum distance of one centroid all match each other.
        return with_centroid.withColumn(
            "close",
            meets_jaccard_threshold(
                overlap, size, F.size("centre"), (100 + threshold_pct) / 2
            ),
        )
    # Connectivity only requires a match with the set nearest the centroid, so use that set as the centroid.
    similarity_key = struct(overlap / (size + F.size("centre")), "node")
    hubs = with_centroid.groupBy("home").agg(
        F.max(similarity_key)["node"].alias("node")
    )
    hubs = hubs.join(
        sets.selectExpr("node", "items AS centre", "size AS hub_size"), "node"
    ).drop("node")
    return lookup_join(sets, hubs, ["home"]).withColumn(
        "close", meets_jaccard_threshold(overlap, size, col("hub_size"), threshold_pct)
    )


def _plan_group_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Return each group's largest subgroup, its weight and lowest node id, and the block counts for it and the rest."""
    subgroups = members.groupBy("leader", "team").agg(
        F.sum(F.size("items") + MEMBER_COST).alias("load"),
        F.sum("weight").alias("weight"),
        F.min("node").alias("node"),
    )
    largest = F.max(
        when(col("team").isNotNull(), struct("load", "team", "weight", "node"))
    )
    largest_cost = coalesce("largest.load", lit(0))
    return (
        subgroups.groupBy("leader")
        .agg(largest.alias("largest"), F.sum("load").alias("load"))
        .select(
            "leader",
            coalesce("largest.team", lit("")).alias("settled_team"),
            col("largest.weight").alias("settled_weight"),
            col("largest.node").alias("anchor"),
            ceil(largest_cost / block_load).alias("settled_blocks"),
            ceil((col("load") - largest_cost) / block_load).alias("loose_blocks"),
        )
    )


def _compare_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    nodes, sizes, weights, blocks = (
        tile[name].to_numpy() for name in ("node", "size", "weight", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    def count_overlaps(column: str) -> np.ndarray:
        return _pairwise_overlaps(
            from_list_array(tile[column].take(left)),
            from_list_array(tile[column].take(right)),
        )

    matches = meets_jaccard_threshold(
        count_overlaps("items"), sizes[left, None], sizes[right], threshold_pct
    ) & (count_overlaps("earlier") == 0)
    rows, columns = np.nonzero(np.triu(matches, 1) if low == high else matches)
    src, dst = left[rows], right[columns]
    link_counts = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
        dst, weights[src], len(nodes)
    )
    roots = nodes[label_components(len(nodes), src, dst)]
    return pa.table(
        {"node": nodes, "other": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _pairwise_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each list in ``left`` and each list in ``right``."""
    shared = np.intersect1d(
        sorted_distinct(left.values), sorted_distinct(right.values), assume_unique=True
    )
    sides = []
    for lists in (left, right):
        columns, present = find(shared, lists.values)
        sides.append(
            (
                len(lists.lengths),
                lists.rows[present],
                *np.divmod(columns[present], PRODUCT_COLUMNS),
            )
        )
    counts = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for chunk_id, start in enumerate(range(0, len(shared), PRODUCT_COLUMNS)):
        matrices = []
        for n_rows, rows, chunk_ids, columns in sides:
            matrices.append(
                np.zeros(
                    (n_rows, min(len(shared) - start, PRODUCT_COLUMNS)), np.float32
                )
            )
            matrices[-1][
                rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
            ] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts
