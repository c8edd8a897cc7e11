"""Apply targeted updates from a later export to a stored catalog, without running a full append load.

Each operation returns a :class:`~starloom.catalog.CatalogChange` and performs no writes. Operations are
idempotent: reapplying the same export to the result has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    equal_null,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)

from starloom.catalog import SIZES, VALUE_ID, Catalog, CatalogChange
from starloom.functions.kinds import TEXT
from starloom.functions.text import is_placeholder, quoted, strip
from starloom.operators import dimensions, links, typed
from starloom.operators.joins import lookup_join
from starloom.operators.links import LINK_COLUMNS, LINK_KEY
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.products import (
    collapse_groups,
    first_row_per_key,
    concat_sizes,
    normalize_lists,
)
from starloom.operators.reshape import columns_to_array, union_all
from starloom.operators.tokens import extract_linked_values, extract_list_values
from starloom.session import checkpoint
from starloom.spec import ROW_NO


def insert_unseen_values(stored: Catalog, export: DataFrame) -> CatalogChange:
    """Insert the export's new tokens into the dimensions and sizes; report both existing and inserted rows."""
    spec = stored.spec
    existing_values = dimensions.union_sizes(stored.values, stored.sizes)
    mentions = dimensions.extracted_mentions(
        export, spec, (*spec.attributes, *spec.size_columns)
    )
    new_values = checkpoint(dimensions.new_values(mentions, existing_values))
    is_size = col("attribute") == SIZES
    merged = stored.changed(
        values=dimensions.append_values(stored.values, new_values.filter(~is_size)),
        sizes=stored.sizes.unionByName(
            new_values.filter(is_size).select("id", "value")
        ),
    )
    columns = ["attribute AS table_name", "id", "value"]
    report = existing_values.selectExpr(*columns, "false AS inserted").union(
        new_values.selectExpr(*columns, "true")
    )
    return CatalogChange(merged, report)


def resolve_values(stored: Catalog, export: DataFrame) -> CatalogChange:
    """Report the id of every linkable value in every row. New values are created without embeddings."""
    spec = stored.spec
    distinct_rows = checkpoint(
        export.select(ROW_NO, spec.key, *spec.attributes).distinct()
    )
    values, resolved = dimensions.get_or_create(
        extract_list_values(distinct_rows, spec), stored.values
    )
    return CatalogChange(
        stored.changed(values=values),
        resolved.select(ROW_NO, "attribute", "value", "value_id", "created"),
    )


def relink_foreign_keys(stored: Catalog, export: DataFrame) -> CatalogChange:
    """Update stored foreign keys from the export, matching on product key; report the old and new ids.

    Attributes that contain a list in the export are skipped, as a foreign key can no longer represent them.
    """
    spec = stored.spec
    products = checkpoint(first_row_per_key(export, spec))
    attributes = [
        name
        for name in links.classify(products, spec).single
        if name in stored.foreign_keys
    ]
    values, resolved = dimensions.get_or_create(
        extract_linked_values(products, spec, whole=attributes), stored.values
    )
    latest_values = checkpoint(
        resolved.groupBy("product_key", "attribute")
        .agg(expr(f"max_by(struct({ROW_NO}, value, value_id), {ROW_NO}) AS last"))
        .select("product_key", "attribute", "last.*")
    )
    with_join_key = stored.products.withColumn(LINK_KEY, col(spec.key))
    updated = links.set_foreign_keys(with_join_key, latest_values, attributes).drop(
        LINK_KEY
    )
    before = stored.foreign_key_cells(spec.key).withColumnsRenamed(
        {spec.key: "product_key", "value_id": "old_id"}
    )
    report = lookup_join(
        before, latest_values, ["product_key", "attribute"], "left"
    ).selectExpr(
        "product_id",
        "attribute",
        "old_id",
        "coalesce(value_id, old_id) AS new_id",
        "value",
    )
    return CatalogChange(stored.changed(products=updated, values=values), report)


def extend_bridges(stored: Catalog, export: DataFrame) -> CatalogChange:
    """Link stored products to the export's list values, matching on product key; report the added links."""
    spec = stored.spec
    products = checkpoint(first_row_per_key(export, spec))
    attributes = links.classify(products, spec).multi
    values, resolved = dimensions.get_or_create(
        extract_linked_values(products, spec, split=attributes), stored.values
    )
    candidate_links = links.propagate_values_by_key(
        stored.products.withColumn(LINK_KEY, col(spec.key)), resolved
    )
    existing_links = stored.links.distinct().withColumn("paired", lit(True))
    # A dangling link may already reference a new value's id. Report it as added, but don't insert a duplicate.
    added = checkpoint(
        candidate_links.join(existing_links, LINK_COLUMNS, "left").filter(
            "created OR paired IS NULL"
        )
    )
    updated_links = stored.links.unionByName(
        added.filter("paired IS NULL").select(*LINK_COLUMNS)
    )
    merged = stored.changed(values=values, links=updated_links)
    report = added.selectExpr(
        "cleaned_id",
        "attribute",
        "value",
        "if(created, null, value_id) AS stored_value_id",
    )
    return CatalogChange(merged.with_bridges(attributes), report)


def promote_to_bridges(stored: Catalog, export: DataFrame) -> CatalogChange:
    """Backfill bridges from the foreign keys of attributes that become multi-valued in the export.

    The foreign-key columns are retained. The report lists every valid link in those bridges.
    """
    multi_valued = links.classify(
        first_row_per_key(export, stored.spec), stored.spec
    ).multi
    promoted = [name for name in stored.foreign_keys if name in multi_valued]
    pairs = (
        stored.references()
        .filter(col("attribute").isin(promoted))
        .groupBy("attribute", col("product_id").alias("cleaned_id"), "value_id")
        .agg(expr("NOT bool_or(in_bridge) AS added"))
    )
    report = checkpoint(
        lookup_join(pairs, stored.value_rows(), VALUE_ID, "left_semi").select(
            *pairs.columns
        )
    )
    updated_links = stored.links.unionByName(report.filter("added").drop("added"))
    return CatalogChange(
        stored.changed(links=updated_links).with_bridges(promoted), report
    )


def upsert_by_key(
    stored: Catalog, updates: DataFrame, update_columns: Sequence[str], delivery: str
) -> CatalogChange:
    """Upsert deliveries into the product table by key, without duplicating existing products.

    The source row for a key is its first row in its latest ``delivery``. Matched products have only their
    ``update_columns`` overwritten; unmatched keys are inserted with all columns. Links are not modified.
    The report is the merged table with an ``action`` column: 'updated', 'inserted' or 'kept'.
    """
    spec, key = stored.spec, col(stored.spec.key)
    kinds = typed.stored_kinds(stored.products.drop(spec.key).schema, updates.columns)
    sizes = spec.merged_columns(kinds)
    valid_rows = updates.filter(~is_placeholder(key)).select(
        strip(key).alias(spec.key), delivery, ROW_NO, *kinds
    )
    latest = collapse_groups(
        valid_rows,
        [spec.key],
        gather=sizes,
        order=struct(bitwise_not(delivery), ROW_NO),
    )
    text_columns = [name for name, kind in kinds.items() if kind == TEXT]
    normalized = normalize_lists(concat_sizes(latest, spec, sizes), spec, text_columns)
    source_rows = checkpoint(
        typed.cast_cells(normalized, kinds).drop(delivery, "variant_rows")
    )

    revisions = source_rows.select(spec.key, struct(*update_columns).alias("_revision"))
    update_exprs = {
        name: expr(f"nvl2(_revision, _revision.{quoted(name)}, {quoted(name)})")
        for name in update_columns
    }
    existing = lookup_join(stored.products, revisions, [spec.key], "left").withColumns(
        {**update_exprs, "action": expr("nvl2(_revision, 'updated', 'kept')")}
    )
    unmatched = source_rows.join(
        stored.products.select(spec.key).distinct(), spec.key, "left_anti"
    )
    inserted = assign_dense_ids(
        checkpoint(unmatched), ROW_NO, after=stored.products
    ).withColumn("action", lit("inserted"))
    merged = checkpoint(
        union_all(existing, inserted).select(*stored.products.columns, "action")
    )
    return CatalogChange(stored.changed(products=merged.drop("action")), merged)


def diff_products(stored: Catalog, export: DataFrame) -> DataFrame:
    """Report, per trimmed key, whether a refresh from the export would add, remove or change the product."""
    spec, key = stored.spec, col(stored.spec.key)

    def select_valid_rows(df: DataFrame, order_column: str) -> DataFrame:
        return df.filter(~is_placeholder(key)).select(
            strip(key).alias("product_key"), order_column, *spec.attributes
        )

    attributes = sorted(spec.attributes)
    cells = columns_to_array(attributes)
    latest_stored = collapse_groups(
        select_valid_rows(stored.products, "id"),
        ["product_key"],
        order=bitwise_not("id"),
    )
    before = latest_stored.select(
        "product_key", col("id").alias("stored_id"), cells.alias("before")
    )
    incoming = normalize_lists(
        collapse_groups(select_valid_rows(export, ROW_NO), ["product_key"]),
        spec,
        spec.attributes,
    )
    after = incoming.select("product_key", ROW_NO, cells.alias("after"))
    changed_names = F.filter(
        lit(attributes), lambda _, i: ~equal_null(get("before", i), get("after", i))
    )
    changed = when(expr("before IS NULL OR after IS NULL"), "").otherwise(
        array_join(changed_names, ",")
    )
    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("changed_attributes") != "", "changed")
        .otherwise("unchanged")
    )
    return (
        before.join(after, "product_key", "full")
        .withColumn("changed_attributes", changed)
        .select(
            "product_key",
            status.alias("status"),
            "stored_id",
            ROW_NO,
            "changed_attributes",
        )
    )
