"""End-to-end load tests using exports small enough to verify by hand."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from starloom.plans.upkeep import prune_values
from starloom.sinks.catalogs import open_catalog, publish_catalog
from starloom.spec import CatalogSpec
from tests.support import SMALL_SPEC, rows, small_catalog

EXAMPLE_SPEC = CatalogSpec(
    key="article",
    attributes=("brand", "colour", "certification", "features"),
    size_columns=("eu_size", "uk_size"),
    own_delimiters={"features": ","},
)
EXAMPLE_CSV = """\
Article,Brand,Colour,Certification,Features,EU Size,UK Size,Price (EUR),3D View,Description
A-1,Acme,navy,EN 343; EN 20471,"zip, hood",M,10,19.996,True,warm; dry
A-1,Acme,red,EN 342,"zip, hood",L,8,21.5,True,second variant
A-1,Acme,navy,EN 343,"zip, hood",M,10,21.5,True,third variant
B-2,O'Neil, black ,EN 343;,"zip; vent, hood",S;M,XL,5,False,
B-2,O'Neil,black,,,M,XL,5,False,late text
C-3,none,N/A,,,,,7.25,False,plain
,Ghost,grey,,,XS,,1,False,no key
,Ghost,grey,,,XXS,,2,False,no key again
"""

LATER_EXPORT_ROWS = [
    ("A", "Zeta", "zip, vent", "L", "cheap"),
    ("N", "Acme", "hood", "M", "2"),
]


@pytest.fixture
def stocked(spark, target):
    """Return a target populated with non-contiguous IDs, a duplicate value and an orphan link."""
    stored = small_catalog(
        spark,
        products=[(4, "A", "Acme", "zip", 3), (9, "B", "Acme", None, 3)],
        values=[
            ("brand", 3, "Acme", [0.5]),
            ("tags", 2, "zip", None),
            ("tags", 6, "zip", None),
        ],
        links=[(4, "tags", 2), (77, "tags", 1)],
        sizes=[(5, "M")],
    )
    products_df = stored.products.withColumn("price", lit(1).cast("bigint"))
    publish_catalog(stored.changed(products=products_df), target)
    return target


def assert_later_export_was_appended(catalog):
    assert rows(catalog.products, "id", "sku", "brand_id", "price") == [
        (4, "A", 4, 1),
        (9, "B", 3, 1),
        (10, "A", 4, None),
        (11, "N", 3, 2),
    ]
    assert rows(
        catalog.values.selectExpr("attribute", "id", "value", "array_size(embedding)")
    ) == [
        ("brand", 3, "Acme", 1),
        ("brand", 4, "Zeta", 384),
        ("tags", 2, "zip", None),
        ("tags", 6, "zip", None),
        ("tags", 7, "vent", 384),
        ("tags", 8, "hood", 384),
    ]
    assert rows(catalog.links, "cleaned_id", "value_id") == [
        (4, 2),
        (4, 7),
        (10, 2),
        (10, 7),
        (11, 8),
        (77, 1),
    ]
    assert rows(catalog.sizes) == [(5, "M"), (6, "L")]
    assert rows(catalog.rawdata, "id", "price") == [(1, "cheap"), (2, "2")]


def test_incremental_publish_to_empty_target_writes_full_catalog(spark, target):
    values = [("tags", 1, "zip", None), ("tags", 2, "unused", None)]
    stored = small_catalog(
        spark,
        [(1, "A", None, "zip", None)],
        values,
        links=[(1, "tags", 1)],
        sizes=[(1, "M")],
    )
    publish_catalog(prune_values(stored).catalog, target, since=stored)
    counts = dict(
        rows(
            open_catalog(target.current(), SMALL_SPEC).table_counts(),
            "table_name",
            "row_count",
        )
    )
    assert counts == {
        "brand": 0,
        "tags": 1,
        "sizes": 1,
        "product_data": 1,
        "product_data_tags_map": 1,
    }
