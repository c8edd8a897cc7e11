"""Load a single link type directly from an export: either foreign keys or bridge tables.

Ids match those an initial full load would assign. Cells remain text and no embeddings are computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.catalog import Catalog
from starloom.functions.text import meaningful
from starloom.operators import dimensions, links
from starloom.operators.links import LINK_COLUMNS, LINK_KEY, Relations
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.products import (
    first_row_per_key,
    merge_variants,
    normalize_lists,
)
from starloom.operators.tokens import extract_linked_values
from starloom.session import checkpoint, run_in_parallel
from starloom.sinks.catalogs import publish_tables
from starloom.sinks.target import Target
from starloom.spec import ROW_NO, CatalogSpec, cell_columns


def load_foreign_keys(export: DataFrame, target: Target, spec: CatalogSpec) -> Catalog:
    """Publish the dimensions and the product table, with one foreign key per single-valued attribute."""
    products, relations, tokens = _prepare_products_and_tokens(
        export, spec, merge_variants(export, spec)
    )
    values, resolved = _resolve_dimensions(
        extract_linked_values(products, spec, whole=relations.single), tokens
    )
    normalized = normalize_lists(products, spec, cell_columns(export.columns))
    linked_products = links.set_foreign_keys(
        normalized, resolved, relations.single
    ).drop(ROW_NO, LINK_KEY)
    return publish_tables(target, spec, products=linked_products, values=values)


def load_bridges(export: DataFrame, target: Target, spec: CatalogSpec) -> Catalog:
    """Publish the dimensions and one bridge per multi-valued attribute."""
    products, relations, tokens = _prepare_products_and_tokens(
        export, spec, first_row_per_key(export, spec)
    )
    values, resolved = _resolve_dimensions(
        extract_linked_values(products, spec, split=relations.multi), tokens
    )
    bridge_rows = links.propagate_values_by_key(
        products, resolved.drop("value")
    ).select(*LINK_COLUMNS)
    return publish_tables(
        target, spec, links=bridge_rows, values=values, bridges=relations.multi
    )


def _prepare_products_and_tokens(
    export: DataFrame, spec: CatalogSpec, deduplicated: DataFrame
) -> tuple[DataFrame, Relations, DataFrame]:
    """Return the products with ids, their attribute cardinalities, and the first occurrence of each token."""

    def assign_ids_and_classify() -> tuple[DataFrame, Relations]:
        with_ids = checkpoint(
            assign_dense_ids(deduplicated, ROW_NO).withColumn(
                LINK_KEY, meaningful(col(spec.key))
            )
        )
        return with_ids, links.classify(with_ids, spec)

    def extract_tokens() -> DataFrame:
        return checkpoint(
            dimensions.get_first_mentions(
                dimensions.extracted_mentions(export, spec, spec.attributes)
            )
        )

    (products, relations), tokens = run_in_parallel(
        export.sparkSession, assign_ids_and_classify, extract_tokens
    )
    return products, relations, tokens


def _resolve_dimensions(
    linked_values: DataFrame, tokens: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the dimensions built from the tokens and linked values, and the linked values with their ids."""
    new_values = checkpoint(
        dimensions.new_values(
            tokens.unionByName(dimensions.linked_mentions(linked_values))
        )
    )
    return dimensions.with_null_embeddings(new_values), dimensions.resolve_ids(
        linked_values, new_values
    )
