"""Top-k similar products, ranked by the Jaccard similarity of their value sets.

Identical sets are deduplicated to one representative product. MinHash LSH (Broder, 1997) hashes similar
sets to the same bucket, where their exact similarity is computed. Oversized buckets are split into
sub-buckets, and an exact prefix filter then finds any candidates that could beat a set's top matches from
its own sub-buckets. A pair can be missed because it shares no bucket, but never because a bucket is large.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    log,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from starloom.catalog import VALUE_ID
from starloom.functions.matrices import to_list_array, flatten_lists, top_k_per_row
from starloom.operators.joins import lookup_join, top_k
from starloom.operators.reshape import union_all
from starloom.search.buckets import find_shared_buckets
from starloom.search.clusters import SEED
from starloom.search.tiles import compare_in_tiles, required_hash_tables
from starloom.session import checkpoint, checkpoint_with_metric

# Buckets up to this size are compared pairwise. Larger ones use tiled matrix multiplication.
MAX_SMALL_BUCKET_SIZE = 32
PART_ROWS = 256

_PAIR_SCHEMA = "member bigint, other bigint, similarity double"
_SYMMETRIC_PAIRS_EXPR = "stack(2, member, other, other, member) AS (member, other)"


def find_similar_sets(
    memberships: DataFrame,
    k: int = 5,
    min_similarity: float = 0.7,
    recall: float = 0.99,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return up to ``k`` matches per product as ``product_id``, ``rank``, ``other_id`` and ``similarity``.

    Args:
        memberships: Distinct ``product_id``, ``attribute`` and ``value_id`` rows. Scanned several times.
        recall: Probability of finding a pair at exactly ``min_similarity``. Rises quickly above that threshold.
    """
    items = _prune_by_set_size(memberships, min_similarity).select(
        "product_id", xxhash64(*VALUE_ID).alias("item")
    )
    product_sets = checkpoint(
        items.groupBy("product_id").agg(sort_array(collect_list("item")).alias("items"))
    )
    sets, num_sets = checkpoint_with_metric(
        product_sets.groupBy("items").agg(F.min("product_id").alias("member")),
        count("*"),
    )
    product_to_set = lookup_join(product_sets, sets, ["items"]).select(
        "product_id", "member"
    )

    neighbours = _find_similar_pairs(
        sets, num_sets, k, min_similarity, recall, part_rows
    )
    neighbours = neighbours.unionByName(
        sets.selectExpr("member", "member AS other", "1D AS similarity")
    )
    # Products with the same set tie, so only the lowest ids can rank. Keep k + 1, as self-matches are dropped later.
    lowest_ids = top_k(product_to_set, ["member"], ["product_id"], k + 1).selectExpr(
        "member AS other", "product_id AS other_id"
    )
    rank_order = [desc("similarity"), "other_id"]
    top_candidates = top_k(
        lookup_join(neighbours, lowest_ids, ["other"]), ["member"], rank_order, k + 1
    )
    pairs = lookup_join(product_to_set, top_candidates, ["member"]).select(
        "product_id", "other_id", "similarity"
    )
    ranked = top_k(
        pairs.filter("product_id != other_id"), ["product_id"], rank_order, k
    )
    return ranked.select("product_id", "rank", "other_id", "similarity")


def _prune_by_set_size(memberships: DataFrame, min_similarity: float) -> DataFrame:
    """Drop products whose set size is too far from all others to reach ``min_similarity``.

    This avoids collecting a single outlier product with a large share of all links into one row.
    """
    size_bin = floor(log("count") / (1e-6 - math.log(min_similarity)))
    histogram = (
        memberships.groupBy("product_id")
        .count()
        .groupBy(size_bin)
        .agg(count("*"), F.min("product_id"))
    )
    bin_stats = {
        bin_index: (num_products, min_id)
        for bin_index, num_products, min_id in histogram.collect()
    }
    outlier_ids = [
        min_id
        for n, (num_products, min_id) in bin_stats.items()
        if num_products == 1 and not {n - 1, n + 1} & bin_stats.keys()
    ]
    return memberships.filter(~col("product_id").isin(outlier_ids))


def _find_similar_pairs(
    sets: DataFrame,
    num_sets: int,
    k: int,
    min_similarity: float,
    recall: float,
    part_rows: int,
) -> DataFrame:
    """Return ``member``, ``other`` and ``similarity`` for distinct, similar sets that share an LSH bucket."""
    # Longer bands limit false positives per set as the catalog grows; more bands maintain recall.
    hashes_per_band = max(math.ceil(math.log(max(num_sets, 2), 8)), 3)
    num_bands = required_hash_tables(min_similarity**hashes_per_band, recall)
    signatures = sets.select(
        col("member").cast("bigint"),
        _band_buckets(num_bands, hashes_per_band).alias("buckets"),
    )
    size_threshold = min(MAX_SMALL_BUCKET_SIZE, part_rows)
    bucket_size = size("members")
    shared_buckets, has_large_buckets = checkpoint_with_metric(
        find_shared_buckets(signatures, num_sets * num_bands, size_threshold),
        bool_or(bucket_size > size_threshold),
    )
    pairs = (
        shared_buckets.filter(bucket_size <= size_threshold)
        .selectExpr("members", "explode(members) AS member")
        .selectExpr("member", "explode(members) AS other")
    )
    matches = _compare_pairs(pairs.filter("member < other"), sets, min_similarity)
    if not has_large_buckets:
        return matches

    large_buckets = shared_buckets.filter(bucket_size > size_threshold)
    bucket_counts, max_bucket_size = checkpoint_with_metric(
        large_buckets.groupBy("bucket").agg(F.sum(bucket_size).alias("count")),
        F.max("count"),
    )
    bucket_members = lookup_join(large_buckets, bucket_counts, ["bucket"]).selectExpr(
        "bucket", "count", "explode(members) AS member"
    )
    sub_bucket_expr = f"xxhash64(bucket, pmod(xxhash64(bucket, member), ceil(count / {part_rows}))) AS bucket"
    sub_buckets = checkpoint(
        bucket_members.selectExpr(
            "member", sub_bucket_expr, "false AS settled", "false AS small"
        )
    )

    by_join = partial(_compare_by_join, sets=sets, min_similarity=min_similarity)
    by_tiles = partial(
        _compare_by_tiles,
        sets=sets,
        k=k,
        min_similarity=min_similarity,
        part_rows=2 * part_rows,
    )
    matches = union_all(matches, by_tiles(sub_buckets)).distinct()
    if max_bucket_size <= part_rows:
        return matches

    matches = checkpoint(matches)
    candidate_sets = sets.join(
        bucket_members.filter(f"count > {part_rows}").select("member").distinct(),
        "member",
        "left_semi",
    )
    prefix_buckets = checkpoint(
        _prefix_filter_buckets(checkpoint(candidate_sets), matches, k, min_similarity)
    )
    return union_all(
        matches, by_join(prefix_buckets), by_tiles(prefix_buckets)
    ).distinct()


def _prefix_filter_buckets(
    candidate_sets: DataFrame, matches: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Bucket each of the ``candidate_sets`` with every other that could beat its current k-th best match.

    Uses the prefix and positional filters of Xiao et al. (2009). With items sorted by ascending frequency,
    the overlap of two sets is bounded by the shorter suffix starting at their first common item. Sets are
    indexed by item, set size and suffix length, and each probes only buckets whose upper bound is high enough.
    """
    set_items = candidate_sets.select("member", explode("items").alias("item"))
    frequency_window = Window.partitionBy("member").orderBy("count", "item")
    prefixes = checkpoint(
        lookup_join(set_items, set_items.groupBy("item").count(), ["item"])
        .withColumn("size", count("*").over(Window.partitionBy("member")))
        .withColumn("rest", col("size") - row_number().over(frequency_window) + 1)
        .filter((col("count") > 1) & (col("rest") / col("size") >= min_similarity))
        .selectExpr(
            "member", "item", "size", "rest", "xxhash64(item, size, rest) AS bucket"
        )
    )
    buckets = prefixes.selectExpr(
        "item", "size AS other_size", "rest AS other_rest", "bucket"
    ).distinct()
    kth_best = (
        top_k(matches, ["member"], [desc("similarity")], k)
        .filter(f"rank = {k}")
        .select("member", "similarity")
    )
    upper_bound = expr(
        "least(rest, other_rest) / (size + other_size - least(rest, other_rest))"
    )
    probes = lookup_join(
        prefixes.drop("bucket").join(kth_best, "member", "left"), buckets, ["item"]
    ).filter(coalesce(upper_bound > col("similarity"), upper_bound >= min_similarity))
    bucket_members = probes.selectExpr("member", "bucket", "1 AS side").union(
        prefixes.selectExpr("member", "bucket", "-1")
    )
    # Only pairs of a probing set and an indexed set are needed, so skip comparisons within the larger side.
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.sum("side").alias("lead"), count("*").alias("count")
    )
    return lookup_join(
        bucket_members, bucket_stats.filter("abs(lead) < count"), ["bucket"]
    ).selectExpr(
        "member",
        "bucket",
        "(side > 0) = (lead > 0) AS settled",
        f"(count - abs(lead)) / 2 <= {MAX_SMALL_BUCKET_SIZE} AS small",
    )


def _compare_by_join(
    placed: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Find similar pairs by self-joining the ``small`` buckets, where the number of candidates per set is bounded."""
    small_buckets = placed.filter("small")
    pairs = lookup_join(
        small_buckets,
        small_buckets.filter("NOT settled").selectExpr("bucket", "member AS other"),
        ["bucket"],
    )
    return _compare_pairs(
        pairs.filter("if(settled, member != other, member < other)"),
        sets,
        min_similarity,
    )


def _compare_pairs(
    pairs: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Score ``(member, other)`` pairs and return those that reach ``min_similarity``, in both directions."""
    candidates = pairs.select("member", "other").distinct()
    other_sets = sets.selectExpr("member AS other", "items AS other_items")
    return (
        lookup_join(lookup_join(candidates, sets, ["member"]), other_sets, ["other"])
        .withColumn("shared", size(array_intersect("items", "other_items")))
        .withColumn(
            "similarity", expr("shared / (size(items) + size(other_items) - shared)")
        )
        .filter(col("similarity") >= min_similarity)
        .selectExpr(_SYMMETRIC_PAIRS_EXPR, "similarity")
    )


def _compare_by_tiles(
    placed: DataFrame, sets: DataFrame, k: int, min_similarity: float, part_rows: int
) -> DataFrame:
    """Find each set's top ``k`` matches per tile in the buckets not flagged ``small``."""
    members = lookup_join(placed.filter("NOT small"), sets, ["member"])
    compare_fn = partial(_top_k_in_tile, k=k, min_similarity=min_similarity)
    return compare_in_tiles(members, ["bucket"], compare_fn, _PAIR_SCHEMA, part_rows)


def _band_buckets(num_bands: int, hashes_per_band: int) -> Column:
    """Compute one LSH bucket id per band by combining ``hashes_per_band`` MinHash values of a set's ``items``."""

    @arrow_udf("array<bigint>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Items are already hashed, so multiplying by an odd number acts as a random permutation.
        multipliers = (
            np.random.default_rng(SEED).integers(
                1 << 64, size=(num_bands, hashes_per_band, 1), dtype=np.uint64
            )
            | 1
        )
        for sets in batches:
            items, sizes = flatten_lists(sets)
            offsets = sizes.cumsum() - sizes
            minhashes = (
                np.minimum.reduceat(band * items.view(np.uint64), offsets, axis=1)
                for band in multipliers
            )
            yield to_list_array(
                np.column_stack([band.sum(axis=0) for band in minhashes]).view(np.int64)
            )

    return compute_buckets("items")


def _top_k_in_tile(
    left: pa.Table, right: pa.Table, k: int, min_similarity: float
) -> pa.Table:
    """Return each set's top ``k`` matches from the opposite side of a tile."""
    is_off_diagonal = left is not right
    left = left.sort_by("member")
    right = right.sort_by("member")
    (left_items, left_sizes), (right_items, right_sizes) = flatten_lists(
        left["items"]
    ), flatten_lists(right["items"])
    unique_items, item_counts = np.unique(
        np.concatenate([left_items, right_items]) if is_off_diagonal else left_items,
        return_counts=True,
    )
    repeated_items = unique_items[item_counts > 1]
    overlap = np.zeros((len(left), len(right)))
    for columns in np.array_split(repeated_items, len(repeated_items) // 4096 + 1):
        overlap += (
            _incidence_matrix(left_items, left_sizes, columns)
            @ _incidence_matrix(right_items, right_sizes, columns).T
        )
    similarity = overlap / (left_sizes[:, None] + right_sizes - overlap)
    left_ids = left["member"].to_numpy()
    right_ids = right["member"].to_numpy()
    similarity[left_ids[:, None] == right_ids] = 0
    directions = [
        (similarity, left_ids, right_ids),
        (similarity.T, right_ids, left_ids),
    ]
    matches = []
    for scores, row_ids, column_ids in (
        directions if is_off_diagonal else directions[:1]
    ):
        rows, columns = top_k_per_row(scores, k)
        top_pairs = pa.table(
            {
                "member": row_ids[rows],
                "other": column_ids[columns],
                "similarity": scores[rows, columns],
            }
        )
        matches.append(top_pairs.filter(scores[rows, columns] >= min_similarity))
    return pa.concat_tables(matches)


def _incidence_matrix(
    items: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Build a binary matrix with one row per set and one column per item of the sorted ``vocabulary``."""
    matrix = np.zeros((len(sizes), len(vocabulary)), dtype=np.float32)
    in_vocabulary = np.isin(items, vocabulary)
    matrix[
        np.repeat(np.arange(len(sizes)), sizes)[in_vocabulary],
        np.searchsorted(vocabulary, items[in_vocabulary]),
    ] = 1
    return matrix
