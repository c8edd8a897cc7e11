"""Exact semantic search over dimension values and the products that reference them."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from starloom.catalog import VALUE_ID, Catalog
from starloom.functions.matrices import flatten_lists, top_k_per_row
from starloom.functions.vectors import DECIMALS
from starloom.operators.embedding import filter_usable_vectors
from starloom.operators.joins import top_k
from starloom.search.scoring import find_top_hits

SEARCH_COLUMNS = ["search_id", "attribute", "embedding"]

_HIT_SCHEMA = "search_id bigint, score double, attribute string, value_id bigint"


def find_nearest_values(
    searches: DataFrame, values: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest dimension values for each search, restricted to its ``attribute`` if not null."""
    candidates = filter_usable_vectors(values).selectExpr(
        "attribute", "id AS value_id", "value", "embedding"
    )
    return rank_values(
        filter_usable_vectors(searches).select(*SEARCH_COLUMNS), candidates, k
    )


def rank_values(
    searches: DataFrame, candidates: DataFrame, k: int, **limits: int
) -> DataFrame:
    """Return the top ``k`` candidates for each search by cosine similarity.

    The output columns are ``search_id``, ``rank``, ``attribute``, ``value_id``, ``value`` and ``similarity``.
    """

    def pick_top_k(scores: np.ndarray, _: pa.Table):
        return *top_k_per_row(scores, k), {}

    hits = find_top_hits(
        searches, candidates, pick_top_k, f"{_HIT_SCHEMA}, value string", **limits
    )
    ranked = top_k(hits, ["search_id"], [desc("score"), *VALUE_ID], k)
    return ranked.selectExpr(
        "search_id", "rank", *VALUE_ID, "value", "score AS similarity"
    )


def find_nearest_products(
    searches: DataFrame, catalog: Catalog, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per search, scored by their most similar value, with ties broken by lowest id.

    A value gives all of its products the same score, so only its ``k`` lowest product ids need to be
    considered. This bounds the scoring cost per value, however many products reference it.
    """
    value_products = catalog.references().select(*VALUE_ID, "product_id").distinct()
    top_products_by_value = top_k(value_products, VALUE_ID, ["product_id"], k).groupBy(
        *VALUE_ID
    )
    candidates = filter_usable_vectors(catalog.value_rows("embedding")).join(
        top_products_by_value.agg(collect_list("product_id").alias("products")),
        VALUE_ID,
    )
    queries = filter_usable_vectors(searches).select(*SEARCH_COLUMNS)
    product_scores = (
        find_top_hits(
            queries,
            candidates,
            partial(_pick_products, k=k),
            f"{_HIT_SCHEMA}, product_id bigint",
        )
        .groupBy("search_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.min(struct(-col("score"), *VALUE_ID)).alias("source"),
        )
    )
    ranked = top_k(product_scores, ["search_id"], [desc("score"), "product_id"], k)
    return ranked.select(
        "search_id",
        "rank",
        "product_id",
        "score",
        "source.attribute",
        "source.value_id",
    )


def _pick_products(scores: np.ndarray, values: pa.Table, k: int):
    product_ids, counts = flatten_lists(values["products"])
    sort_order = np.argsort(product_ids)
    value_indices = np.repeat(np.arange(len(values)), counts)[sort_order]
    unique_ids, offsets = np.unique(product_ids[sort_order], return_index=True)
    # Pack the score and reversed value index into one integer, so the maximum breaks ties by lowest index.
    last_index = len(values) - 1
    sort_keys = np.rint(scores * 10**DECIMALS).astype(np.int64) * len(values) + (
        last_index - np.arange(len(values))
    )
    best_scores, reversed_indices = np.divmod(
        np.maximum.reduceat(sort_keys[:, value_indices], offsets, axis=1), len(values)
    )
    search_indices, product_indices = top_k_per_row(best_scores, k)
    return (
        search_indices,
        last_index - reversed_indices[search_indices, product_indices],
        {"product_id": unique_ids[product_indices]},
    )
