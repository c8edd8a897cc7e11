"""Shared test data builders and comparison helpers."""

from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import LINKS_SCHEMA, SIZES_SCHEMA, VALUES_SCHEMA, Catalog
from starloom.functions.vectors import DIMENSIONS
from starloom.session import create_local_table
from starloom.spec import CatalogSpec

SMALL_SPEC = CatalogSpec(
    key="sku",
    attributes=("brand", "tags"),
    size_columns=("size",),
    own_delimiters={"tags": ","},
    single_valued=("brand",),
)
SMALL_CELLS = ("sku", "brand", "tags", "size", "price")


def small_export(
    spark: SparkSession, records: Sequence[tuple], first_row_no: int = 1
) -> DataFrame:
    schema = ", ".join(["row_no bigint", *(f"{name} string" for name in SMALL_CELLS)])
    return create_local_table(
        spark,
        [(row_no, *row) for row_no, row in enumerate(records, first_row_no)],
        schema,
    )


def small_catalog(
    spark: SparkSession, products=(), values=(), links=(), sizes=()
) -> Catalog:
    product_schema = "id bigint, sku string, brand string, tags string, brand_id bigint"
    tables = zip(
        (products, values, links, sizes),
        (product_schema, VALUES_SCHEMA, LINKS_SCHEMA, SIZES_SCHEMA),
    )
    return Catalog(
        SMALL_SPEC,
        *(
            create_local_table(spark, list(records), schema)
            for records, schema in tables
        ),
    )


def tagged_catalog(
    spark: SparkSession,
    product_tags: Mapping[int, set[int]],
    vectors: np.ndarray | None = None,
) -> Catalog:
    """Build a catalog that links each product to exactly the tag IDs given in ``product_tags``."""
    tags = sorted(set().union(*product_tags.values()))
    return small_catalog(
        spark,
        products=[
            (product_id, f"P{product_id}", None, None, None)
            for product_id in product_tags
        ],
        values=[
            (
                "tags",
                tag,
                f"tag {tag}",
                None if vectors is None else vectors[tag].tolist(),
            )
            for tag in tags
        ],
        links=[
            (product_id, "tags", tag)
            for product_id, tag_ids in product_tags.items()
            for tag in tag_ids
        ],
    )


def random_vectors(count: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .standard_normal((count, DIMENSIONS))
        .astype(np.float32)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def query_folder(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB SQL query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def as_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison, rounding floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(map(normalize, value))
        # Add a small offset so that values with few decimal digits do not land on a rounding boundary.
        return round(value + 1.234e-12, 9) if isinstance(value, float) else value

    return Counter(
        zip(
            *(
                [normalize(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )
