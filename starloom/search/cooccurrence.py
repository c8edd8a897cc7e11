"""Find pairs of values that frequently co-occur on products, with exact counts and lift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starloom.catalog import VALUE_ID, Catalog
from starloom.operators.joins import lookup_join
from starloom.search.baskets import MAX_BASKET_SIZE, split_by_basket_size
from starloom.session import checkpoint, shuffle_partitions

_MASK_BITS = 63


def frequent_pairs(
    catalog: Catalog, min_support: int = 5, max_basket: int = MAX_BASKET_SIZE
) -> DataFrame:
    """Return the value pairs found on at least ``min_support`` products, with their ``products`` count and ``lift``.

    Infrequent values are pruned first, following the Apriori principle (Agrawal and Srikant, 1994).
    Pairs are generated from baskets of bounded size and aggregated map-side, so only counts are shuffled.
    """
    memberships = checkpoint(catalog.memberships())
    value_counts = (
        memberships.groupBy(*VALUE_ID).count().filter(col("count") >= min_support)
    )
    frequent_values = checkpoint(
        value_counts.withColumn("code", monotonically_increasing_id())
    )
    narrow, wide = split_by_basket_size(
        lookup_join(memberships, frequent_values, VALUE_ID).select(
            "product_id", "code"
        ),
        max_basket,
    )
    baskets = narrow.groupBy("product_id").agg(
        sort_array(collect_list("code")).alias("codes")
    )
    pairs = baskets.selectExpr("codes", "posexplode(codes) AS (slot, a)").selectExpr(
        "a", "explode(slice(codes, slot + 2, size(codes))) AS b"
    )
    if wide is None:
        pair_counts = (
            pairs.groupBy("a", "b").count().filter(col("count") >= min_support)
        )
        frequent_values = frequent_values.withColumn("widest", lit(0))
    else:
        wide_pairs, masks = _pairs_of_wide_baskets(wide, min_support, max_basket)
        pair_counts = pairs.union(wide_pairs).groupBy("a", "b").count()
        frequent_values = frequent_values.join(masks, "code", "left").fillna(
            0, ["widest"]
        )
    value_lookup = frequent_values.select("code", struct(*VALUE_ID, "count", "widest"))
    for side in "ab":
        pair_counts = lookup_join(
            pair_counts, value_lookup.toDF(side, f"value_{side}"), [side]
        )
    total_products = catalog.products.select(count("*").cast("double")).scalar()
    return (
        pair_counts.selectExpr(
            "least(value_a, value_b) AS a",
            "greatest(value_a, value_b) AS b",
            "count + bit_count(value_a.widest & value_b.widest) AS products",
        )
        .filter(col("products") >= min_support)
        .withColumn(
            "lift", col("products") * total_products / col("a.count") / col("b.count")
        )
        .selectExpr(
            *(f"{side}.{name} AS {name}_{side}" for side in "ab" for name in VALUE_ID),
            "products",
            "lift",
        )
    )


def _pairs_of_wide_baskets(
    wide: DataFrame, min_support: int, max_basket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs from wide baskets and, per ``code``, a bitmask of the ``widest`` baskets containing it.

    A pair needs ``min_support`` baskets to be frequent, so up to ``min_support - 1`` of the largest
    skip pair generation. The bitmasks add their counts to the pairs generated from other baskets.
    The remaining wide baskets are split into slices to spread pair generation across tasks.
    """
    basket_sizes = wide.select("product_id", "basket_size").distinct()
    largest = basket_sizes.orderBy(desc("basket_size"), "product_id").limit(
        min(min_support - 1, _MASK_BITS)
    )
    largest_ids = lit([row.product_id for row in largest.collect()]).cast(
        "array<bigint>"
    )
    wide = wide.withColumn("place", array_position(largest_ids, col("product_id")))
    masks = (
        wide.filter("place > 0")
        .groupBy("code")
        .agg(expr("bit_or(shiftleft(1L, int(place) - 1)) AS widest"))
    )
    slices = (
        wide.filter("place = 0")
        .withColumn("slices", ceil(col("basket_size") / max_basket))
        .groupBy("product_id", "slices", expr("pmod(xxhash64(code), slices) AS slice"))
        .agg(collect_list("code").alias("codes"))
    )
    right_slices = slices.selectExpr(
        "product_id", "slice AS partner", "codes AS partner_codes"
    )
    pairs = (
        slices.withColumn("partner", explode(expr("sequence(slice, slices - 1)")))
        .join(right_slices, ["product_id", "partner"])
        .repartition(
            shuffle_partitions(wide.sparkSession), "product_id", "slice", "partner"
        )
        .selectExpr("slice = partner AS same", "partner_codes", "explode(codes) AS x")
        .selectExpr("same", "x", "explode(partner_codes) AS y")
        .filter("x < y OR NOT same")
    )
    return pairs.selectExpr("least(x, y) AS a", "greatest(x, y) AS b"), masks
