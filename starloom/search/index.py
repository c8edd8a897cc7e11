"""A persisted two-level inverted-file (IVF) index over dimension vectors (Jégou, Douze and Schmid, 2011).

k-means clusters all n vectors into cbrt(n) *regions*, then clusters each region into *cells*.
Only the region centroids are broadcast; the cell centroids are stored in a table.
A search ranks the cells in its nearest regions, then computes exact scores for the vectors in its nearest cells.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, expr

from starloom.functions.matrices import to_list_array, to_matrix, normalize_rows
from starloom.functions.vectors import DIMENSIONS
from starloom.operators.embedding import filter_usable_vectors
from starloom.operators.joins import lookup_join
from starloom.search.clusters import SEED, fit_centres, nearest_centre
from starloom.search.nearest import SEARCH_COLUMNS, rank_values
from starloom.session import checkpoint, run_in_parallel
from starloom.sinks.target import Release, Target

REGIONS = "index_regions"
REGION_SIZES = "index_region_sizes"
CELLS = "index_cells"
POSTINGS = "index_postings"

# Target number of vectors that one task clusters into cells. Larger regions are split across tasks.
PART_ROWS = 20_000

# Probe counts per search, as multiples of the square root of the region count and cell count respectively.
REGION_PROBES, CELL_PROBES = 3.0, 2.0

_INDEX_ENTRY_SCHEMA = "attribute string, value_id bigint, value string, embedding array<float>, region int, cell bigint"


def build_index(values: DataFrame, target: Target) -> Release:
    """Train the index on all usable dimension vectors, assign them to cells, and publish it."""
    spark, draft = values.sparkSession, target.begin()
    vectors = filter_usable_vectors(values).selectExpr(
        "attribute", "id AS value_id", "value", "embedding"
    )
    num_regions = round(math.cbrt(vectors.count()))
    centroids = (
        fit_centres(vectors, num_regions, init_mode="random")
        if num_regions > 1
        else np.ones((1, DIMENSIONS))
    )
    assigned = checkpoint(
        vectors.withColumn("region", nearest_centre(spark, centroids))
    )
    sizes = draft.replace(REGION_SIZES, assigned.groupBy("attribute", "region").count())
    salted_key = expr(
        f"xxhash64(attribute, region, pmod(xxhash64(value_id), ceil(count / {PART_ROWS}))) AS part"
    )
    salted = lookup_join(assigned, sizes, ["attribute", "region"]).select(
        *assigned.columns, salted_key
    )
    entries = checkpoint(
        salted.groupBy("part").applyInArrow(_cluster_partition, _INDEX_ENTRY_SCHEMA)
    )
    region_table = pa.table(
        {
            "region": np.arange(len(centroids), dtype=np.int32),
            "centre": to_list_array(centroids),
        }
    )
    # Sorting lets Parquet skip the regions that no search probes.
    run_in_parallel(
        spark,
        lambda: draft.replace(
            POSTINGS,
            entries.filter("cell IS NOT NULL").sortWithinPartitions("region", "cell"),
        ),
        lambda: draft.replace(
            CELLS,
            entries.filter("cell IS NULL").drop("cell").sortWithinPartitions("region"),
        ),
        lambda: draft.replace(REGIONS, spark.createDataFrame(region_table).coalesce(1)),
    )
    return draft.publish()


def search_index(
    index: Release, searches: DataFrame, k: int = 5, probes: int | None = None
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each search, with the same schema as an exact search.

    Each search scans its ``probes`` nearest cells. By default, ``probes`` scales with the square root of the
    number of cells, which keeps recall stable as the index grows.
    """
    probes = max(
        probes or math.ceil(CELL_PROBES * math.sqrt(index.row_count(CELLS))), k
    )
    queries = checkpoint(
        filter_usable_vectors(searches).select(
            *SEARCH_COLUMNS, _regions_to_probe(index, k).alias("cells")
        )
    )
    is_probed = col("region").isin(
        [region for (region,) in queries.select(explode("cells")).distinct().collect()]
    )
    top_cells = rank_values(
        queries,
        index.read(CELLS).filter(is_probed).withColumnRenamed("region", "cell"),
        probes,
    )
    probe_lists = top_cells.groupBy("search_id").agg(
        collect_list("value_id").alias("cells")
    )
    return rank_values(
        queries.drop("cells").join(probe_lists, "search_id"),
        index.read(POSTINGS).filter(is_probed),
        k,
    )


def _cluster_partition(part: pa.Table) -> pa.Table:
    """Run k-means to convergence on one partition and append a row per centroid, with its cell ID as ``value_id``."""
    part = part.sort_by("value_id")
    points = normalize_rows(part["embedding"])
    centroids = np.random.default_rng(SEED).permutation(points)[: math.isqrt(len(part))]
    prev_score = -np.inf
    while True:
        similarity = points @ centroids.T - np.square(centroids).sum(axis=1) / 2
        labels = np.unique(similarity.argmax(axis=1), return_inverse=True)[1]
        members = labels == np.arange(labels.max() + 1)[:, None]
        centroids = members @ points / members.sum(axis=1, keepdims=True)
        if (score := similarity.max(axis=1).mean()) <= prev_score + 1e-9:
            break
        prev_score = score
    # Vectors that cancel out give a zero centroid with no direction, so fall back to one of the cell's vectors.
    centroids = np.where(
        centroids.any(axis=1, keepdims=True), centroids, points[members.argmax(axis=1)]
    )
    cell_ids = part["part"][0].as_py() ^ np.arange(len(centroids))
    cells = {
        name: pa.repeat(part[name][0], len(cell_ids))
        for name in ("attribute", "region")
    }
    cells |= {
        "value_id": cell_ids,
        "embedding": to_list_array(centroids.astype(np.float32)).cast(
            part["embedding"].type
        ),
    }
    postings = part.drop_columns("part").append_column(
        "cell", pa.array(cell_ids[labels])
    )
    return pa.concat_tables([postings, pa.table(cells)], promote_options="default")


def _regions_to_probe(index: Release, k: int) -> Column:
    """Select each search's nearest regions until the candidate budget is met. Small dimensions are covered in full."""
    centroids = to_matrix(index.read(REGIONS).toArrow().sort_by("region")["centre"])
    sizes = {None: np.zeros(len(centroids), dtype=np.int64)}
    for attribute, region, count in index.read(REGION_SIZES).collect():
        sizes.setdefault(attribute, np.zeros_like(sizes[None]))[region] = count
        sizes[None][region] += count
    budget = max(REGION_PROBES * math.sqrt(len(centroids)) * sizes[None].mean(), k)
    regions_broadcast = index.target.spark.sparkContext.broadcast((centroids, sizes))

    @arrow_udf("array<int>")
    def select_regions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        region_centroids, region_sizes = regions_broadcast.value
        zero_counts = np.zeros(len(region_centroids))
        for attributes, vectors in batches:
            probe_lists = []
            for attribute, query in zip(
                attributes.to_pylist(), normalize_rows(vectors)
            ):
                order = np.argsort(-(region_centroids @ query))
                counts = region_sizes.get(attribute, zero_counts)[order]
                probe_lists.append(
                    order[(counts > 0) & (counts.cumsum() - counts < budget)].astype(
                        np.int32
                    )
                )
            yield pa.array(probe_lists, pa.list_(pa.int32()))

    return select_regions("attribute", "embedding")
