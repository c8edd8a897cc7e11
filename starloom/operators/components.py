"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the neighbour with the lowest hash, which shrinks any graph, even a
long chain, by a constant factor on average. Neighbours are chosen by aggregation, so a high-degree node's
cost is linear in its edges. Once the edge count is small enough, the rest is processed in a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from starloom.operators.joins import lookup_join
from starloom.session import checkpoint, checkpoint_with_metric

MAX_SINGLE_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a member node.

    Nodes that only have self-loops are not returned.
    """
    mappings = []
    while True:
        canonical_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, edge_count = checkpoint_with_metric(canonical_edges, count("*"))
        if edge_count <= max_single_task_edges:
            break
        mappings.append(checkpoint(_min_hash_neighbours(edges, seed=len(mappings))))
        for endpoint, other in (("a", "b"), ("b", "a")):
            remapped = lookup_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = remapped.select(other, col("component").alias(endpoint))
    labels = checkpoint(
        edges.coalesce(1)
        .mapInArrow(_label_in_single_task, edges.schema)
        .toDF("node", "component")
    )
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = checkpoint(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def group_nodes(
    nodes: DataFrame, edges: DataFrame, leader: str, keep: Sequence[str]
) -> DataFrame:
    """Return each node's ``keep`` columns with its component's minimum ``leader`` value and size (``members``)."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    groups = labelled.groupBy("component").agg(
        F.min(leader).alias("leader"), count("*").alias("members")
    )
    return lookup_join(labelled, groups, ["component"]).select(
        *keep, "leader", "members"
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest node index in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    return candidates.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
    )


def _label_in_single_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        ).dictionary_encode()
        labels = label_components(
            len(endpoints.dictionary), *np.split(endpoints.indices.to_numpy(), 2)
        )
        yield pa.record_batch(
            {"a": endpoints.dictionary, "b": endpoints.dictionary.take(labels)}
        )
