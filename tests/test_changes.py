"""Tests for table contents after merges and maintenance. Their reports are validated against SQL elsewhere."""

import pytest
from pyspark.sql.functions import lit

from starloom.plans import merge, upkeep
from starloom.session import create_local_table
from starloom.sinks.catalogs import open_catalog, publish_catalog
from tests.support import SMALL_SPEC, rows, small_catalog, small_export

REQUESTS_SCHEMA = (
    "request_id bigint, product_id bigint, attribute string, value_id bigint"
)


@pytest.fixture
def stored(spark):
    return small_catalog(
        spark,
        products=[
            (1, "A", "Acme", "zip | hood", 5),
            (3, "A", "ACME", "zip", 8),
            (7, None, "Acme", "zip", 1),
        ],
        values=[
            ("brand", 5, "Acme", [0.5]),
            ("brand", 8, "ACME ", None),
            ("tags", 4, "zip", None),
            ("tags", 6, "Zip", None),
            ("tags", 9, "hood", None),
        ],
        links=[
            (1, "tags", 4),
            (1, "tags", 4),
            (3, "tags", 4),
            (3, "tags", 6),
            (7, "tags", 2),
            (50, "tags", 9),
        ],
        sizes=[(2, "M")],
    )


def pairs(catalog):
    return rows(catalog.links, "cleaned_id", "value_id")


def product_brand_ids(catalog):
    return rows(catalog.products, "id", "brand_id")


def value_ids(catalog):
    return [value_id for (value_id,) in rows(catalog.values, "id")]


def test_delete_products_cascades_to_links_but_keeps_existing_orphans(spark, stored):
    requests_df = create_local_table(
        spark, [(1, 1, None, None), (2, 50, None, None)], REQUESTS_SCHEMA
    )
    after = upkeep.delete_products(stored, requests_df).catalog
    assert product_brand_ids(after) == [(3, 8), (7, 1)]
    assert pairs(after) == [(3, 4), (3, 6), (7, 2), (50, 9)]


def test_delete_values_skips_values_referenced_by_foreign_key(spark, stored):
    requests_df = create_local_table(
        spark,
        [(1, None, "brand", 5), (2, None, "tags", 4), (3, None, "tags", 2)],
        REQUESTS_SCHEMA,
    )
    after = upkeep.delete_values(stored, requests_df).catalog
    assert value_ids(after) == [5, 6, 8, 9]
    assert pairs(after) == [(3, 6), (7, 2), (50, 9)]


def test_prune_values_removes_value_referenced_only_by_orphan_link(stored):
    after = upkeep.prune_values(stored).catalog
    assert value_ids(after) == [4, 5, 6, 8]
    assert (50, 9) not in pairs(after)
    assert upkeep.prune_values(after).report.isEmpty()


def test_product_deduplication_moves_links_to_first_duplicate(stored):
    after = upkeep.collapse_copies(stored).catalog
    assert product_brand_ids(after) == [(1, 5), (7, 1)]
    assert pairs(after) == [(1, 4), (1, 6), (7, 2)]


def test_compact_ids_remaps_all_references(stored):
    after = upkeep.compact_ids(stored).catalog
    assert product_brand_ids(after) == [(1, 1), (3, 2), (7, None)]
    assert pairs(after) == [(1, 1), (1, 1), (3, 1), (3, 2), (50, 3)]
    assert rows(after.values.filter("value = 'Acme'"), "id", "embedding") == [
        (1, [0.5])
    ]


def test_merge_spellings_remaps_references_without_duplicates(stored):
    after = upkeep.merge_spellings(stored).catalog
    assert value_ids(after) == [4, 5, 9]
    assert product_brand_ids(after) == [(1, 5), (3, 5), (7, 1)]
    assert pairs(after) == [(1, 4), (3, 4), (7, 2), (50, 9)]
    assert upkeep.merge_spellings(after).report.isEmpty()


def test_rebuilt_links_match_product_attributes(stored):
    after = upkeep.rebuild_links(stored).catalog
    assert product_brand_ids(after) == [(1, 5), (3, 9), (7, None)]
    assert pairs(after) == [(1, 4), (1, 9), (3, 4)]
    assert upkeep.find_link_mismatches(after).isEmpty()


def test_incremental_publish_rewrites_only_changed_tables(stored, target):
    published = publish_catalog(stored, target)
    assert published.bridges == ("tags",)
    before = target.current()
    publish_catalog(upkeep.prune_values(published).catalog, target, since=published)
    after = target.current()
    assert {
        name for name in after.tables if after.tables[name] != before.tables[name]
    } == {"dimensions", "bridges"}
    assert value_ids(open_catalog(after, SMALL_SPEC)) == [4, 5, 6, 8]
    assert value_ids(open_catalog(before, SMALL_SPEC)) == [4, 5, 6, 8, 9]


@pytest.fixture
def export(spark):
    return small_export(
        spark, [("A", "Zeta", "vent, zip", "L", "1"), ("B ", "Acme", "zip", "M", "1")]
    )


def test_insert_unseen_values_preserves_embeddings_and_is_idempotent(stored, export):
    after = merge.insert_unseen_values(stored, export).catalog
    assert rows(after.values.filter("attribute = 'brand'"), "id", "embedding") == [
        (5, [0.5]),
        (8, None),
        (9, None),
    ]
    assert rows(after.sizes) == [(2, "M"), (3, "L")]
    assert merge.insert_unseen_values(after, export).report.filter("inserted").isEmpty()


def test_relink_foreign_keys_updates_all_products_with_same_key(stored, export):
    assert product_brand_ids(merge.relink_foreign_keys(stored, export).catalog) == [
        (1, 9),
        (3, 9),
        (7, 1),
    ]


def test_extend_bridges_adds_each_pair_once(stored, export):
    after = merge.extend_bridges(stored, export).catalog
    assert pairs(after) == sorted([*pairs(stored), (1, 10), (3, 10)])
    assert merge.extend_bridges(after, export).report.isEmpty()


def test_promote_to_bridges_populates_bridge_and_keeps_foreign_key(spark, stored):
    after = merge.promote_to_bridges(
        stored, small_export(spark, [("Q", "a; b", None, None, None)])
    ).catalog
    assert rows(after.tables()["product_data_brand_map"]) == [(1, 5), (3, 8)]
    assert after.products is stored.products


def test_upsert_is_idempotent(stored, export):
    updates_df = export.withColumn("batch_no", lit(1))
    after = merge.upsert_by_key(stored, updates_df, ["tags"], "batch_no").catalog
    assert rows(after.products) == [
        (1, "A", "Acme", "vent | zip", 5),
        (3, "A", "ACME", "vent | zip", 8),
        (7, None, "Acme", "zip", 1),
        (8, "B", "Acme", "zip", None),
    ]
    assert rows(
        merge.upsert_by_key(after, updates_df, ["tags"], "batch_no").catalog.products
    ) == rows(after.products)
