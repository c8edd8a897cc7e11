"""Group dimension values whose embeddings have high cosine similarity.

Random hyperplane LSH (Charikar, 2002) buckets each attribute's vectors, using enough hash tables to
reach the target recall at any scale. Buckets contain only int8-quantized vectors. Each task emits a
spanning forest of the pairs confirmed by the quantized vectors, rather than every such pair.
Full-precision vectors are joined in only for pairs that quantization error leaves uncertain.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, arrow_udf, col, concat_ws, count, expr, lit

from starloom.functions.matrices import normalize_rows
from starloom.functions.vectors import DIMENSIONS
from starloom.operators.components import group_nodes, label_components
from starloom.operators.embedding import filter_usable_vectors
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.search.clusters import SEED
from starloom.search.tiles import compare_in_tiles, required_hash_tables
from starloom.session import checkpoint, checkpoint_with_metric

PART_ROWS = 4096
MIN_BITS = 2

# Unit vectors are quantized in steps of 1/127 of their largest absolute component.
_QUANTIZATION_SCALE = 127

_BUCKET_KEY = ["attribute", "bucket"]
_EDGE_SCHEMA = "attribute string, a bigint, b bigint, proven boolean"
_BUCKET_REPRESENTATIVE_EXPR = "min_by(member, xxhash64(bucket, member))"


def find_synonym_groups(
    values: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return ``group_id`` and ``group_size`` for every ``attribute`` and ``value_id`` with a usable vector.

    ``group_id`` is the lowest value id in the group. Only pairs that reach ``min_cosine`` are linked. A pair
    exactly at the threshold is found with probability ``recall``, and closer pairs with higher probability.
    """
    digest = expr("struct(xxhash64(embedding), hash(embedding)) AS digest")
    vectors = filter_usable_vectors(values).select(
        "attribute", col("id").alias("value_id"), "embedding", digest
    )
    # Deduplicate identical vectors so that only one representative is compared.
    distinct_vectors = checkpoint(
        vectors.groupBy("attribute", "digest").agg(
            F.min("value_id").alias("member"), any_value("embedding").alias("embedding")
        )
    )
    value_to_member = lookup_join(
        vectors.drop("embedding"),
        distinct_vectors.drop("embedding"),
        ["attribute", "digest"],
    )
    similarity_edges = _build_similarity_edges(
        distinct_vectors.drop("digest"), min_cosine, recall, part_rows
    )

    def build_node_id(id_column: str, alias: str) -> Column:
        return concat_ws(" ", id_column, "attribute").alias(alias)

    nodes = checkpoint(
        value_to_member.select("attribute", "value_id", build_node_id("member", "node"))
    )
    edges = similarity_edges.select(build_node_id("a", "a"), build_node_id("b", "b"))
    grouped = group_nodes(
        nodes, edges, leader="value_id", keep=["attribute", "value_id"]
    )
    return grouped.toDF("attribute", "value_id", "group_id", "group_size")


def _build_similarity_edges(
    vectors: DataFrame, min_cosine: float, recall: float, part_rows: int
) -> DataFrame:
    """Build edges ``(attribute, a, b)`` that connect all similar vectors sharing an LSH bucket."""
    attribute_counts = broadcast_if_small(vectors.groupBy("attribute").count())
    encoded = _quantize_and_hash(
        1 - math.acos(min_cosine) / math.pi, recall, part_rows
    ).alias("coded")
    signatures = checkpoint(
        lookup_join(vectors, attribute_counts, ["attribute"]).select(
            "attribute", "member", encoded
        )
    )
    members = signatures.selectExpr(
        "attribute",
        "explode(coded.buckets) AS bucket",
        "member",
        "coded.code",
        "coded.error",
    )

    def filter_by_exact_cosine(
        pairs: DataFrame, left_column: str, right_column: str
    ) -> DataFrame:
        for name in (left_column, right_column):
            pairs = lookup_join(
                pairs,
                vectors.toDF("attribute", name, f"{name}_vector"),
                ["attribute", name],
            )
        cosine = _cosine(col(f"{left_column}_vector"), col(f"{right_column}_vector"))
        return pairs.filter(cosine >= min_cosine).select(
            "attribute", left_column, right_column
        )

    def build_bucket_edges(flagged_members: DataFrame) -> DataFrame:
        compare_fn = partial(_spanning_forest, min_cosine=min_cosine)
        edges = checkpoint(
            compare_in_tiles(
                flagged_members, _BUCKET_KEY, compare_fn, _EDGE_SCHEMA, part_rows
            ).distinct()
        )
        return (
            edges.filter("proven")
            .drop("proven")
            .union(filter_by_exact_cosine(edges.filter("NOT proven"), "a", "b"))
        )

    bucket_stats = members.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("size"), expr(_BUCKET_REPRESENTATIVE_EXPR).alias("pivot")
    )
    oversized_buckets, num_oversized = checkpoint_with_metric(
        bucket_stats.filter(col("size") > 2 * part_rows).drop("size"), count("*")
    )
    if not num_oversized:
        return build_bucket_edges(members.withColumn("settled", lit(False)))
    # Oversized buckets are usually caused by near-duplicates. Members similar to the bucket's pivot are connected
    # through it and need no pairwise comparison, which keeps the cost linear in the number of near-duplicates.
    pivot_edge_key = ["attribute", "member", "pivot"]
    with_pivots = lookup_join(
        members, broadcast_if_small(oversized_buckets), _BUCKET_KEY, "left"
    )
    pivot_edges = checkpoint(
        filter_by_exact_cosine(
            with_pivots.select(*pivot_edge_key).distinct(), "member", "pivot"
        )
    )
    flagged_members = lookup_join(
        with_pivots,
        pivot_edges.withColumn("settled", lit(True)),
        pivot_edge_key,
        "left",
    )
    return build_bucket_edges(
        flagged_members.drop("pivot").fillna({"settled": False})
    ).union(pivot_edges)


def _cosine(left: Column, right: Column) -> Column:
    @arrow_udf("double")
    def cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", normalize_rows(left_vectors), normalize_rows(right_vectors)
            )
        )

    return cosine(left, right)


def _quantize_and_hash(
    bit_collision_probability: float, recall: float, part_rows: int
) -> Column:
    """Encode ``embedding`` as a struct of its quantized ``code``, quantization ``error`` and LSH ``buckets``.

    Each vector gets one bucket per hash table. The number of tables depends on the attribute's vector ``count``.
    """

    @arrow_udf("struct<code: binary, error: double, buckets: array<bigint>>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, counts in batches:
            matrix = normalize_rows(vectors)
            sizes = counts.to_numpy()
            buckets = np.empty(len(sizes), dtype=object)
            for size in np.unique(sizes):
                num_bits = max(math.ceil(math.log2(2 * size / part_rows)), MIN_BITS)
                num_tables = required_hash_tables(
                    bit_collision_probability**num_bits, recall
                )
                hyperplanes = np.random.default_rng(SEED).standard_normal(
                    (num_tables, DIMENSIONS, num_bits)
                )
                rows = np.flatnonzero(sizes == size)
                hashes = (matrix[rows] @ hyperplanes > 0) @ (1 << np.arange(num_bits))
                for row, row_buckets in zip(
                    rows, hashes.T * num_tables + np.arange(num_tables)
                ):
                    buckets[row] = row_buckets
            quantized = np.rint(
                _QUANTIZATION_SCALE * matrix / np.abs(matrix).max(axis=1, keepdims=True)
            ).astype(np.int8)
            codes = pa.array([row.tobytes() for row in quantized])
            fields = [
                codes,
                pa.array(np.linalg.norm(_dequantize(codes) - matrix, axis=1)),
                pa.array(buckets),
            ]
            yield pa.StructArray.from_arrays(fields, ["code", "error", "buckets"])

    return encode("embedding", "count")


def _dequantize(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    quantized = (
        np.frombuffer(b"".join(codes.to_pylist()), np.int8)
        .reshape(-1, DIMENSIONS)
        .astype(np.float64)
    )
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True)


def _spanning_forest(left: pa.Table, right: pa.Table, min_cosine: float) -> pa.Table:
    """Return a spanning forest of the ``proven`` pairs, plus the uncertain pairs between its components."""
    left_error = left["error"].to_numpy()
    right_error = right["error"].to_numpy()
    max_distance = math.sqrt(2 - 2 * min_cosine)
    cosines = _dequantize(left["code"]) @ _dequantize(right["code"]).T
    rows, columns = np.nonzero(
        cosines >= 1 - (max_distance + left_error.max() + right_error.max()) ** 2 / 2
    )
    # By the triangle inequality, the exact and quantized distances differ by at most the sum of both errors.
    excess_distance = (
        np.sqrt(np.maximum(2 - 2 * cosines[rows, columns], 0)) - max_distance
    )
    error_bound = left_error[rows] + right_error[columns]

    ids, node_indices = np.unique(
        np.concatenate([left["member"], right["member"]]), return_inverse=True
    )
    src, dst = np.sort([node_indices[rows], node_indices[len(left) + columns]], axis=0)
    roots = label_components(
        len(ids),
        src[excess_distance <= -error_bound],
        dst[excess_distance <= -error_bound],
    )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    is_uncertain = (excess_distance <= error_bound) & (roots[src] != roots[dst])
    a = ids[np.concatenate([non_roots, src[is_uncertain]])]
    b = ids[np.concatenate([roots[non_roots], dst[is_uncertain]])]
    is_proven = np.arange(len(a)) < len(non_roots)
    return pa.table(
        {
            "attribute": pa.repeat(left["attribute"][0], len(a)),
            "a": a,
            "b": b,
            "proven": is_proven,
        }
    )
