"""SCD Type 2 history of product attributes, for point-in-time queries as of any delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    equal_null,
    lag,
    lead,
    row_number,
    struct,
)

from starloom.catalog import Catalog
from starloom.functions.text import is_placeholder, strip
from starloom.operators.products import collapse_groups, normalize_lists
from starloom.operators.reshape import union_all
from starloom.spec import ROW_NO


def build_product_versions(
    stored: Catalog, updates: DataFrame, delivery: str
) -> DataFrame:
    """Return one row per change: ``product_key``, ``version``, ``from_batch``, ``to_batch`` and the attributes.

    A key's history starts with its latest stored product (null ``from_batch``), followed by its first row in each
    ``delivery`` that contains it. Rows are deduplicated first, so each window partition has one row per delivery.
    """
    spec, key = stored.spec, col(stored.spec.key)

    def select_valid_rows(df: DataFrame, *order_columns: str) -> DataFrame:
        return df.filter(~is_placeholder(key)).select(
            strip(key).alias("product_key"), *order_columns, *spec.attributes
        )

    latest_stored = collapse_groups(
        select_valid_rows(stored.products, "id"),
        ["product_key"],
        order=bitwise_not("id"),
    )
    incoming = collapse_groups(
        select_valid_rows(updates, delivery, ROW_NO), ["product_key", delivery]
    )
    snapshots = union_all(
        latest_stored, normalize_lists(incoming, spec, spec.attributes)
    )
    window = Window.partitionBy("product_key").orderBy(delivery)
    attributes = struct(*spec.attributes)
    return (
        snapshots.withColumn(
            "changed", ~equal_null(attributes, lag(attributes).over(window))
        )
        .filter("changed")
        .select(
            "product_key",
            row_number().over(window).alias("version"),
            col(delivery).alias("from_batch"),
            lead(delivery).over(window).alias("to_batch"),
            *spec.attributes,
        )
    )


def as_of(versions: DataFrame, batch: int) -> DataFrame:
    """Return the versions that were current after the given batch was applied."""
    return versions.filter(
        f"coalesce(from_batch <= {int(batch)}, true) AND coalesce(to_batch > {int(batch)}, true)"
    )
