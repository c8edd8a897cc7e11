"""Maintenance operations (repairs and deletions) that keep a stored catalog consistent.

Each operation returns a :class:`~starloom.catalog.CatalogChange` and performs no writes.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lower,
    min_by,
    struct,
    when,
)

from starloom.catalog import VALUE_ID, Catalog, CatalogChange
from starloom.functions.text import is_placeholder, collapse_whitespace
from starloom.operators import dimensions, links
from starloom.operators.joins import lookup_join
from starloom.operators.links import LINK_COLUMNS
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.reshape import union_all
from starloom.operators.tokens import extract_stored_values
from starloom.session import checkpoint
from starloom.spec import ROW_NO


def delete_products(stored: Catalog, requests: DataFrame) -> CatalogChange:
    """Delete products by ``product_id``, cascading to their bridge rows; report the deleted ids."""
    requested_ids = requests.selectExpr("product_id AS id").distinct()
    deleted_ids = stored.products.select("id").join(requested_ids, "id", "left_semi")
    remaining = stored.changed(
        products=stored.products.join(requested_ids, "id", "left_anti"),
        links=lookup_join(
            stored.links, deleted_ids.toDF("cleaned_id"), ["cleaned_id"], "left_anti"
        ),
    )
    return CatalogChange(remaining, deleted_ids)


def delete_values(stored: Catalog, requests: DataFrame) -> CatalogChange:
    """Delete the requested values and their bridge rows, unless a foreign key still references them.

    Reports an ``outcome`` per ``request_id``: 'deleted', 'refused' or 'not_found'.
    """
    valid_requests = requests.filter("value_id IS NOT NULL").select(
        "request_id", *VALUE_ID
    )
    outcomes = checkpoint(
        lookup_join(
            valid_requests, count_references(stored), VALUE_ID, "left"
        ).selectExpr(
            *valid_requests.columns,
            "CASE sign(foreign_keys) WHEN 0 THEN 'deleted' WHEN 1 THEN 'refused' ELSE 'not_found' END AS outcome",
            "coalesce(foreign_keys, 0) AS blocking_products",
            "if(foreign_keys = 0, bridge_rows, 0) AS links_removed",
        )
    )
    deleted_ids = outcomes.filter("outcome = 'deleted'").select(*VALUE_ID).distinct()
    return CatalogChange(_remove_values(stored, deleted_ids), outcomes.drop(*VALUE_ID))


def prune_values(stored: Catalog) -> CatalogChange:
    """Remove and report values that no product references. Orphaned links to them are also removed."""
    referenced_ids = stored.references().select(*VALUE_ID).distinct()
    candidates = stored.value_rows("value", "embedding IS NOT NULL AS had_embedding")
    unreferenced = checkpoint(candidates.join(referenced_ids, VALUE_ID, "left_anti"))
    return CatalogChange(
        _remove_values(stored, unreferenced.select(*VALUE_ID)), unreferenced
    )


def collapse_copies(stored: Catalog) -> CatalogChange:
    """Deduplicate products by key, keeping the lowest id and remapping links to it; report the surviving rows.

    Products with a placeholder key are never merged. Links without a product or a value id are dropped.
    """
    key = col(stored.spec.key)
    # Include the id for placeholder keys so that each such product forms its own group.
    group_keys = stored.products.select(
        col("id").alias("cleaned_id"),
        struct(
            key.alias("product_key"),
            when(is_placeholder(key), col("id")).alias("alone"),
        ).alias("copies"),
    )
    survivors = checkpoint(
        group_keys.groupBy("copies").agg(
            expr("min(cleaned_id) AS id"), expr("count(*) - 1 AS removed_copies")
        )
    )
    id_mapping = lookup_join(group_keys, survivors, ["copies"]).select(
        "cleaned_id", "id"
    )
    remapped_links = checkpoint(
        lookup_join(
            stored.links.filter("value_id IS NOT NULL"), id_mapping, ["cleaned_id"]
        )
        .groupBy("id", *VALUE_ID)
        .agg(expr("bool_or(cleaned_id = id) AS own"))
    )
    counts = remapped_links.groupBy("id").agg(
        count_if("own").alias("links_before"), count("*").alias("links_after")
    )
    report = survivors.join(counts, "id", "left").fillna(
        0, ["links_before", "links_after"]
    )
    deduplicated = stored.changed(
        products=stored.products.join(survivors, "id", "left_semi"),
        links=remapped_links.selectExpr("id AS cleaned_id", *VALUE_ID),
    )
    return CatalogChange(
        deduplicated,
        report.select(
            "id", "copies.product_key", "removed_copies", "links_before", "links_after"
        ),
    )


def compact_ids(stored: Catalog) -> CatalogChange:
    """Renumber each dimension from 1, preserving id order, and remap all references; report the mapping.

    Dangling references are removed, since their ids may now belong to existing values.
    """
    mapping = checkpoint(
        assign_dense_ids(
            stored.value_rows(), "value_id", per=["attribute"], name="new_id"
        )
    )
    renumbered = stored.value_rows("value", "embedding").join(mapping, VALUE_ID)
    compacted = _remap_references(stored, mapping, col("new_id"))
    compacted = compacted.changed(
        values=renumbered.selectExpr("attribute", "new_id AS id", "value", "embedding"),
        links=compacted.links.filter("value_id IS NOT NULL"),
    )
    report = mapping.join(count_references(stored), VALUE_ID).withColumnRenamed(
        "value_id", "old_id"
    )
    return CatalogChange(compacted, report)


def merge_spellings(stored: Catalog) -> CatalogChange:
    """Merge values that differ only in case, whitespace or Unicode form into the one with the lowest id.

    Reports each removed value, its canonical replacement, and how many ``products`` referenced it.
    """
    values = stored.value_rows("value").filter("value IS NOT NULL")
    normalized = checkpoint(
        values.withColumn(
            "folded", collapse_whitespace(lower(_normalize_nfc(col("value"))))
        )
    )
    canonical = normalized.groupBy("attribute", "folded").agg(
        F.min("value_id").alias("kept_id"),
        min_by("value", "value_id").alias("kept_value"),
    )
    duplicates = checkpoint(
        lookup_join(normalized, canonical, ["attribute", "folded"])
        .filter("value_id != kept_id")
        .drop("folded")
    )
    mapping = duplicates.selectExpr(*VALUE_ID, "kept_id AS new_id")
    affected_references = lookup_join(
        stored.references(), mapping, VALUE_ID, "left_semi"
    )
    counts = affected_references.groupBy(*VALUE_ID).agg(
        count_distinct("product_id").alias("products")
    )
    return CatalogChange(
        merge_values(stored, mapping),
        duplicates.join(counts, VALUE_ID, "left").fillna(0, ["products"]),
    )


def merge_values(stored: Catalog, mapping: DataFrame) -> Catalog:
    """Merge each ``(attribute, value_id)`` in ``mapping`` into the value identified by its ``new_id``."""
    merged = _remap_references(stored, mapping, coalesce("new_id", "value_id"))
    return merged.changed(
        values=_remaining_values(stored, mapping), links=merged.links.distinct()
    )


def find_link_mismatches(stored: Catalog) -> DataFrame:
    """Find values present in a product's cells but not its links ('missing'), and vice versa ('surplus')."""
    columns = ["product_id", "attribute", "value"]
    expected = extract_stored_values(stored.products, stored.spec, stored.foreign_keys)
    actual = lookup_join(
        stored.references(),
        stored.value_rows("value").filter("value IS NOT NULL"),
        VALUE_ID,
    )
    return (
        expected.selectExpr(*columns, "true AS expected")
        .union(actual.selectExpr(*columns, "false"))
        .groupBy(*columns)
        .agg(
            bool_or("expected").alias("in_cells"),
            expr("bool_or(NOT expected) AS in_links"),
        )
        .filter("in_cells != in_links")
        .selectExpr(*columns, "if(in_cells, 'missing', 'surplus') AS problem")
    )


def rebuild_links(stored: Catalog) -> CatalogChange:
    """Rebuild all links from the products' attribute cells, creating any missing dimension values.

    Reports, per attribute, how many distinct references were ``kept``, ``added`` and ``removed``.
    """
    fk_attributes = stored.foreign_keys
    extracted = extract_stored_values(
        stored.products, stored.spec, fk_attributes
    ).withColumn(ROW_NO, col("product_id"))
    values, resolved = dimensions.get_or_create(extracted, stored.values)
    expected = checkpoint(resolved.select("product_id", *VALUE_ID).distinct())
    is_foreign_key = col("attribute").isin(fk_attributes)
    rebuilt = stored.changed(
        values=values,
        products=links.replace_foreign_keys(
            stored.products, expected.filter(is_foreign_key), fk_attributes
        ),
        links=expected.filter(~is_foreign_key).toDF(*LINK_COLUMNS),
    )
    existing = (
        stored.foreign_key_cells()
        .filter("value_id IS NOT NULL")
        .union(stored.links.select(*LINK_COLUMNS))
    )
    outcomes = {"kept": "was AND stays", "added": "NOT was", "removed": "NOT stays"}
    report = (
        existing.selectExpr("*", "true AS old")
        .union(expected.selectExpr("*", "false"))
        .groupBy("product_id", *VALUE_ID)
        .agg(expr("bool_or(old) AS was"), expr("bool_or(NOT old) AS stays"))
        .groupBy("attribute")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in outcomes.items()
            )
        )
    )
    return CatalogChange(rebuilt, report)


def count_references(stored: Catalog) -> DataFrame:
    """Count the ``foreign_keys`` and ``bridge_rows`` that reference each stored value, including orphaned rows."""
    tagged = union_all(
        stored.value_rows("true AS is_value"),
        stored.foreign_key_cells().selectExpr(*VALUE_ID, "true AS is_key"),
        stored.links.selectExpr(*VALUE_ID, "true AS is_link"),
    )
    counts = tagged.groupBy(*VALUE_ID).agg(
        count("is_key").alias("foreign_keys"),
        count("is_link").alias("bridge_rows"),
        count("is_value").alias("copies"),
    )
    return counts.filter("copies > 0").drop("copies")


def _remap_references(stored: Catalog, mapping: DataFrame, new_id: Column) -> Catalog:
    """Set every foreign key and link to ``new_id``, evaluated after a left join to ``mapping``."""

    def remap(references: DataFrame) -> DataFrame:
        return lookup_join(references, mapping, VALUE_ID, "left").withColumn(
            "value_id", new_id
        )

    fk_cells = remap(stored.foreign_key_cells().filter("value_id IS NOT NULL"))
    return stored.changed(
        products=links.replace_foreign_keys(
            stored.products, fk_cells, stored.foreign_keys
        ),
        links=remap(stored.links).select(*LINK_COLUMNS),
    )


def _remaining_values(stored: Catalog, removed_ids: DataFrame) -> DataFrame:
    return stored.values.join(
        removed_ids.selectExpr("attribute", "value_id AS id"),
        ["attribute", "id"],
        "left_anti",
    )


def _remove_values(stored: Catalog, removed_ids: DataFrame) -> Catalog:
    remaining_links = lookup_join(
        stored.links, removed_ids, VALUE_ID, "left_anti"
    ).select(*LINK_COLUMNS)
    return stored.changed(
        values=_remaining_values(stored, removed_ids), links=remaining_links
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize non-null text to Unicode NFC. Uses a UDF because Spark has no built-in equivalent."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
            texts.type,
        )

    return to_nfc(text)
