"""k-means clustering of unit vectors, used to group values by theme and to partition the vector index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col, count, desc, lit

from starloom.functions.matrices import to_list_array, normalize_rows
from starloom.functions.vectors import DIMENSIONS
from starloom.operators.embedding import filter_usable_vectors
from starloom.session import checkpoint, run_in_parallel, checkpoint_with_metric

SEED = 7

# k-means is sensitive to initialization, so value clustering uses the best of several runs.
NUM_RUNS = 6

# A run converges when no centre moves farther than this. MLlib also requires an iteration limit.
TOLERANCE = 1e-4
_UNLIMITED = 2**31 - 1

# Unit vectors closer together than this count as the same direction.
_DIRECTION_TOLERANCE = 1e-6


def fit_centres(
    points: DataFrame, k: int, init_mode: str = "k-means||", runs: int = 1
) -> np.ndarray:
    """Fit k-means on normalized embeddings and return up to ``k`` centres from the lowest-cost run.

    ``points`` must be non-empty, and every row must have a usable ``embedding``.
    """
    features = checkpoint(_with_features(points).select("features"))
    # The block solver fails when there are fewer distinct vectors than centres.
    make_kmeans = partial(
        KMeans,
        k=max(k, 2),
        tol=TOLERANCE,
        maxIter=_UNLIMITED,
        initMode=init_mode,
        solver="row",
    )
    models = run_in_parallel(
        points.sparkSession,
        *(partial(make_kmeans(seed=SEED + run).fit, features) for run in range(runs))
    )
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()[:k]
    )


def nearest_centre(spark: SparkSession, centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row's normalized ``embedding``."""
    centres_broadcast = spark.sparkContext.broadcast(centres)

    @arrow_udf("int")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        half_squared_norms = np.square(centres_broadcast.value).sum(axis=1) / 2
        for vectors in batches:
            # Round so that floating-point error does not assign equal vectors to different centres.
            scores = np.round(
                normalize_rows(vectors) @ centres_broadcast.value.T
                - half_squared_norms,
                13,
            )
            yield pa.array(scores.argmax(axis=1), pa.int32())

    return find_nearest("embedding")


def cluster_vectors(values: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Group usable vectors into ``k`` non-empty clusters, or one per distinct direction if there are fewer.

    Returns two DataFrames: the assignments (``value_id``, ``cluster`` and ``distance`` to the
    cluster mean) and a per-cluster summary (``cluster``, ``size`` and ``mean``).
    """
    spark = values.sparkSession
    points, num_points = checkpoint_with_metric(
        filter_usable_vectors(values).selectExpr("id AS value_id", "embedding"),
        count("*"),
    )
    centres = (
        fit_centres(points, k, runs=NUM_RUNS)
        if num_points
        else np.zeros((1, DIMENSIONS))
    )
    assigned, labels, sizes, means = _assign_clusters(points, centres)
    # k-means can leave clusters empty. Reseed each one with the vector farthest from its assigned centre.
    while 0 < len(labels) < k:
        distance = _distance_to_centre(centres).alias("distance")
        farthest = (
            assigned.select("value_id", "embedding", distance)
            .orderBy(desc("distance"), "value_id")
            .first()
        )
        if farthest.distance < _DIRECTION_TOLERANCE:
            break
        centres = np.vstack(
            [centres[labels], farthest.embedding / np.linalg.norm(farthest.embedding)]
        )
        assigned, labels, sizes, means = _assign_clusters(points, centres)
    dense_label = array_position(lit(labels).cast("array<int>"), col("cluster")) - 1
    relabelled = assigned.withColumn("cluster", dense_label.cast("int"))
    summary = pa.table(
        {
            "cluster": np.arange(len(labels), dtype=np.int32),
            "size": sizes,
            "mean": to_list_array(means),
        }
    )
    return relabelled.select(
        "value_id", "cluster", _distance_to_centre(means).alias("distance")
    ), spark.createDataFrame(summary)


def _assign_clusters(
    points: DataFrame, centres: np.ndarray
) -> tuple[DataFrame, list[int], np.ndarray, np.ndarray]:
    """Return the points with a ``cluster`` column, plus the labels, sizes and means of the non-empty clusters."""
    assigned = checkpoint(
        points.withColumn("cluster", nearest_centre(points.sparkSession, centres))
    )
    cluster_stats = (
        _with_features(assigned)
        .groupBy("cluster")
        .agg(count("*"), Summarizer.mean(col("features")))
    )
    stats_rows = sorted(cluster_stats.collect())
    means = np.array([mean.toArray() for _, _, mean in stats_rows]).reshape(
        -1, DIMENSIONS
    )
    return (
        assigned,
        [row[0] for row in stats_rows],
        np.array([row[1] for row in stats_rows], dtype=np.int64),
        means,
    )


def _distance_to_centre(centres: np.ndarray) -> Column:
    @arrow_udf("double")
    def compute_distance(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(normalize_rows(vectors) - centres[labels.to_numpy()], axis=1)
        )

    return compute_distance("embedding", "cluster")


def _with_features(points: DataFrame) -> DataFrame:
    normalizer = Normalizer(inputCol="_vector", outputCol="features")
    return normalizer.transform(
        points.withColumn("_vector", array_to_vector("embedding"))
    )
