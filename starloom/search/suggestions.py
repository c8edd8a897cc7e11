"""Predict missing product links using only the existing links.

Uses neighbourhood-based collaborative filtering: a product's nearest neighbours cast similarity-weighted
votes for their values. Each value's popularity (its share of all products) is added to the score, which
breaks ties and falls back to the most popular values for products with no neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from starloom.catalog import VALUE_ID, Catalog
from starloom.operators.joins import lookup_join, top_k
from starloom.operators.numbering import assign_dense_ids
from starloom.search.similar import find_similar_sets
from starloom.session import checkpoint

# Model hyperparameters: the number of neighbours and their minimum similarity.
NEIGHBOURS = 10
MIN_SIMILARITY = 0.6


def missing_links(catalog: Catalog, attributes: Sequence[str], k: int = 3) -> DataFrame:
    """Suggest up to ``k`` links per product as ``product_id``, ``rank``, ``attribute``, ``value_id`` and ``score``."""
    memberships = checkpoint(catalog.memberships())
    existing_links = memberships.filter(col("attribute").isin(list(attributes)))
    product_share = count("*") / catalog.products.select(count("*")).scalar()
    popularity = checkpoint(
        existing_links.groupBy(*VALUE_ID).agg(product_share.alias("share"))
    )
    neighbours = find_similar_sets(memberships, NEIGHBOURS, MIN_SIMILARITY)
    link_key = ["product_id", *VALUE_ID]
    votes = (
        lookup_join(
            neighbours,
            existing_links.withColumnRenamed("product_id", "other_id"),
            ["other_id"],
        )
        .select(*link_key, "similarity")
        .union(
            _popular_candidates(memberships, attributes, popularity, k).select(
                *link_key, lit(0.0)
            )
        )
        .groupBy(*link_key)
        .agg(F.sum("similarity").alias("votes"))
        .join(existing_links, link_key, "left_anti")
    )
    # Round away floating-point differences caused by summation order so that ties break deterministically.
    scored = lookup_join(votes, popularity, VALUE_ID).withColumn(
        "score", expr("round(votes + share, 9)")
    )
    ranked = top_k(scored, ["product_id"], [desc("score"), *VALUE_ID], k)
    return ranked.select("product_id", "rank", *VALUE_ID, "score")


def _popular_candidates(
    memberships: DataFrame, attributes: Sequence[str], popularity: DataFrame, k: int
) -> DataFrame:
    """Return the ``n + k`` most popular values for each product with ``n`` links, so that at least ``k`` are new."""
    ordered = popularity.orderBy(desc("share"), *VALUE_ID).withColumn(
        "place", monotonically_increasing_id()
    )
    ranked = assign_dense_ids(checkpoint(ordered), "place", name="rank")
    link_counts = memberships.groupBy("product_id").agg(
        count_if(col("attribute").isin(list(attributes))).alias("held")
    )
    return lookup_join(
        link_counts.selectExpr(
            "product_id", f"explode(sequence(1L, held + {int(k)})) AS rank"
        ),
        ranked,
        ["rank"],
    )
