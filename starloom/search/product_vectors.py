"""Compute each product's vector as the mean of its values' embeddings.

Joining every link to its vector and grouping by product would shuffle one vector per link. Instead,
products are hash-partitioned into blocks, and each vector is shuffled once per block that references it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starloom.catalog import VALUE_ID, Catalog
from starloom.functions.matrices import to_list_array, to_matrix, flatten_lists
from starloom.operators.embedding import filter_usable_vectors
from starloom.operators.joins import lookup_join
from starloom.operators.reshape import union_all
from starloom.search.baskets import MAX_BASKET_SIZE, split_by_basket_size
from starloom.session import checkpoint_with_metric

LINKS_PER_BLOCK = 100_000


def mean_vectors(catalog: Catalog, max_basket: int = MAX_BASKET_SIZE) -> DataFrame:
    """Return each product's ``product_id``, ``value_count`` and mean ``embedding`` (null if it has no usable vector)."""
    embedded_catalog = catalog.changed(values=filter_usable_vectors(catalog.values))
    vectors = embedded_catalog.value_rows("embedding")
    memberships, num_links = checkpoint_with_metric(
        embedded_catalog.memberships(), count("*")
    )
    narrow, wide = split_by_basket_size(memberships, max_basket)
    num_blocks = max(
        math.ceil(num_links / LINKS_PER_BLOCK),
        catalog.spark.sparkContext.defaultParallelism,
    )
    grouped_links = narrow.groupBy(
        pmod(xxhash64("product_id"), lit(num_blocks)).alias("block"), *VALUE_ID
    )
    means = (
        lookup_join(
            grouped_links.agg(collect_list("product_id").alias("products")),
            vectors,
            VALUE_ID,
        )
        .groupBy("block")
        .applyInArrow(
            _block_means,
            "product_id bigint, value_count bigint, embedding array<double>",
        )
    )
    if wide is not None:
        means = means.unionByName(
            _componentwise_means(lookup_join(wide, vectors, VALUE_ID))
        )
    default_rows = catalog.products.selectExpr("id AS product_id", "0L AS value_count")
    return union_all(
        means,
        default_rows.join(
            memberships.select("product_id").distinct(), "product_id", "left_anti"
        ),
    )


def _block_means(block: pa.Table) -> pa.Table:
    # Sort first so that the floating-point sums are deterministic.
    block = block.sort_by([(name, "ascending") for name in VALUE_ID])
    product_ids, products_per_value = flatten_lists(block["products"])
    unique_ids, product_indices, counts = np.unique(
        product_ids, return_inverse=True, return_counts=True
    )
    vectors = to_matrix(block["embedding"])
    sums = np.zeros((len(unique_ids), vectors.shape[1]))
    for vector, row_indices in zip(
        vectors, np.split(product_indices, products_per_value.cumsum()[:-1])
    ):
        sums[row_indices] += vector
    return pa.table(
        {
            "product_id": unique_ids,
            "value_count": counts,
            "embedding": to_list_array(sums / counts[:, None]),
        }
    )


def _componentwise_means(vectors: DataFrame) -> DataFrame:
    components = vectors.select("product_id", posexplode("embedding"))
    return (
        components.groupBy("product_id", "pos")
        .agg(
            count("*").alias("value_count"),
            avg(col("col").cast("double")).alias("mean"),
        )
        .groupBy("product_id", "value_count")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("embedding"))
    )
