"""Streams that incrementally update catalog tables from the update feed.

Rows can be redelivered or arrive arbitrarily late, so none of these streams uses a watermark. Their
state grows with the number of distinct keys and is stored in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, lit, struct

from starloom.catalog import DIMENSIONS, RAWDATA
from starloom.encoders import Encoder
from starloom.operators import dimensions
from starloom.operators.embedding import embed_new_values
from starloom.operators.products import (
    collapse_groups,
    concat_sizes,
    normalize_lists,
    product_columns,
)
from starloom.operators.reshape import union_all
from starloom.operators.tokens import extract_linked_values
from starloom.plans.deliveries import load_deliveries
from starloom.plans.load import LoadSettings
from starloom.plans.rawdata import number_rows
from starloom.sinks.catalogs import (
    ATTRIBUTE_PARTITION_COLUMNS,
    open_catalog,
    record_encoder,
)
from starloom.sinks.target import Draft, Target
from starloom.sources.tables import DELIVERY_COLUMNS
from starloom.spec import ROW_NO, CatalogSpec
from starloom.streaming.feed import (
    deduplicate_keys,
    get_new_rows,
    with_first_seen_markers,
)
from starloom.streaming.sink import Changelog, Stream, publishing_stream

# Feed links are stored by business key because the product may not have an ID yet.
KEY_PAIRS = "key_pairs"
KEY_VALUES = Changelog(
    "key_values", key=("product_key", "attribute"), version=("exported_at", ROW_NO)
)

# Keyed by the raw exported key, since distinct keys can collide after normalization.
LIVE_PRODUCTS = Changelog(
    "live_products",
    key=("exact_key",),
    version=("release",),
    counters=("variant_rows",),
)


def rawdata_stream(feed: DataFrame, target: Target) -> Stream:
    """Append each row once, unchanged, with IDs that continue the table's sequence without gaps."""

    def append_rows(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(
            RAWDATA,
            number_rows(draft.stage("rows", get_new_rows(batch_df)), draft.base),
        )

    return publishing_stream(
        with_first_seen_markers(feed), target, "rawdata", append_rows, "update"
    )


def product_stream(feed: DataFrame, target: Target, spec: CatalogSpec) -> Stream:
    """Maintain one product per key in ``LIVE_PRODUCTS``, regardless of the order in which variants arrive.

    A redelivered row changes neither a product's first row nor its sizes, so rows are merged before the
    shuffle without deduplication. Only the variant count needs it, using just the key and row number.
    """
    export_df = feed.drop(*DELIVERY_COLUMNS)
    columns = product_columns(export_df.columns, spec)
    size_columns = spec.merged_columns(export_df.columns)
    key = col(spec.key).alias("exact_key")
    merged_df = collapse_groups(export_df, [spec.key], gather=size_columns).select(
        key, struct(ROW_NO, *columns).alias("product")
    )
    new_variants_df = deduplicate_keys(export_df, [ROW_NO, spec.key], lowest=[]).select(
        key, lit(True).alias("unseen")
    )

    def upsert_products(draft: Draft, batch_df: DataFrame) -> None:
        changes_df = batch_df.groupBy("exact_key").agg(
            any_value("product", True).alias("product"),
            count("unseen").alias("variant_rows"),
        )
        release = lit(draft.base.number + 1).alias("release")
        first_row_no = col(ROW_NO).alias("first_row_no")
        products_df = concat_sizes(
            changes_df.select("exact_key", "variant_rows", "product.*"),
            spec,
            size_columns,
        )
        products_df = products_df.select(
            "exact_key", release, first_row_no, "variant_rows", *columns
        )
        LIVE_PRODUCTS.record(draft, normalize_lists(products_df, spec, columns))

    return publishing_stream(
        union_all(merged_df, new_variants_df),
        target,
        "products",
        upsert_products,
        "update",
    )


def dimension_stream(
    feed: DataFrame, target: Target, spec: CatalogSpec, encoder: Encoder
) -> Stream:
    """Embed and append tokens missing from the target's dimensions. Existing rows are never rewritten."""

    def append_new_values(draft: Draft, batch_df: DataFrame) -> None:
        mentions_df = dimensions.extracted_mentions(batch_df, spec, spec.attributes)
        _append_dimension_values(draft, spec, mentions_df, encoder)

    return publishing_stream(
        feed.select(ROW_NO, *spec.attributes), target, "dimensions", append_new_values
    )


def foreign_key_stream(
    feed: DataFrame, target: Target, spec: CatalogSpec, encoder: Encoder | None = None
) -> Stream:
    """Upsert the latest exported value of each key's single-valued attributes into ``KEY_VALUES``.

    Rows are ordered by export time, not arrival time, so a late row never overwrites a newer one. Without
    an ``encoder``, new dimension values get null embeddings until the backfill runs.
    """
    updates_df = extract_linked_values(
        feed, spec, whole=spec.single_valued, keep=KEY_VALUES.version
    )

    def upsert_foreign_keys(draft: Draft, batch_df: DataFrame) -> None:
        grouped = batch_df.groupBy(*KEY_VALUES.key, "value", "position")
        latest_df = grouped.agg(F.max(struct(*KEY_VALUES.version)).alias("last"))
        latest_df = draft.stage("writes", latest_df.select("*", "last.*").drop("last"))
        values_df = _append_dimension_values(
            draft, spec, dimensions.linked_mentions(latest_df), encoder
        )
        KEY_VALUES.record(
            draft, dimensions.resolve_ids(latest_df.drop("position"), values_df)
        )

    return publishing_stream(updates_df, target, "foreign-keys", upsert_foreign_keys)


def bridge_stream(
    feed: DataFrame, target: Target, spec: CatalogSpec, encoder: Encoder | None = None
) -> Stream:
    """Append the distinct key-value pairs of multi-valued attributes to ``KEY_PAIRS``.

    The state store tracks which pairs have been emitted, so the stored pairs are never scanned.
    """
    linked_df = extract_linked_values(feed, spec, split=spec.multi_valued)
    pairs_df = deduplicate_keys(
        linked_df, ["product_key", "attribute", "value"], lowest=[ROW_NO, "position"]
    )

    def append_pairs(draft: Draft, batch_df: DataFrame) -> None:
        new_pairs_df = draft.stage("pairs", batch_df)
        values_df = _append_dimension_values(
            draft, spec, dimensions.linked_mentions(new_pairs_df), encoder
        )
        draft.append(
            KEY_PAIRS,
            dimensions.resolve_ids(new_pairs_df.drop(ROW_NO, "position"), values_df),
        )

    return publishing_stream(pairs_df, target, "bridges", append_pairs, "update")


def catalog_stream(feed: DataFrame, target: Target, settings: LoadSettings) -> Stream:
    """Load each batch's new rows into all tables together. The result is independent of batch boundaries."""

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        load_deliveries(draft, draft.stage("rows", get_new_rows(batch_df)), settings)

    return publishing_stream(
        with_first_seen_markers(feed), target, "catalog", load_batch, "update"
    )


def _append_dimension_values(
    draft: Draft, spec: CatalogSpec, mentions_df: DataFrame, encoder: Encoder | None
) -> DataFrame:
    """Append the values in ``mentions_df`` that are not yet stored, and return the updated dimensions."""
    if encoder is not None:
        record_encoder(draft, encoder)
    new_df = dimensions.new_values(mentions_df, open_catalog(draft.base, spec).values)
    rows_df = (
        dimensions.with_null_embeddings(new_df)
        if encoder is None
        else embed_new_values(new_df, encoder)
    )
    draft.append(DIMENSIONS, rows_df, ATTRIBUTE_PARTITION_COLUMNS)
    return draft.preview().read(DIMENSIONS)
