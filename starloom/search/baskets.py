"""Handle skew from the rare products whose *basket* (set of values) is too large to collect into one row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starloom.operators.joins import lookup_join
from starloom.session import checkpoint_with_metric

MAX_BASKET_SIZE = 500


def split_by_basket_size(
    memberships: DataFrame, max_basket_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of products with at most ``max_basket_size`` values, and the remaining rows (None if empty).

    The first DataFrame is safe to collect per product. The second includes ``basket_size`` and must be
    processed with joins and aggregations, which Spark can distribute across tasks.
    """
    sizes = memberships.groupBy("product_id").agg(count("*").alias("basket_size"))
    oversized, oversized_count = checkpoint_with_metric(
        sizes.filter(col("basket_size") > max_basket_size), count("*")
    )
    if not oversized_count:
        return memberships, None
    return lookup_join(
        memberships, oversized, ["product_id"], "left_anti"
    ), lookup_join(memberships, oversized, ["product_id"])
