"""Report tests with hand-computed expected rows, independent of any SQL. All input data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.jobs import csv_files, merging, profiling
from starloom.plans.history import as_of
from starloom.spec import WORKWEAR
from tests.odd_tables import write_edge_case_tables
from tests.support import rows


@pytest.fixture
def folder(tmp_path):
    """Return a data folder factory. Named tables contain only the given records, with omitted columns set to null."""

    def write_tables(**tables):
        write_edge_case_tables(tmp_path)
        for name, records in tables.items():
            path = tmp_path / f"{name}.parquet"
            pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)
        return str(tmp_path)

    return write_tables


def record(row_no, key, **columns):
    return {"row_no": row_no, "id": row_no, WORKWEAR.key: key, **columns}


def test_catalog_diff(spark, folder):
    stored = [
        record(1, "A", brand="superseded"),
        record(2, "A ", brand="Acme", certification="x | y"),
        record(3, "B", brand="Acme", colour="red", segments="x | y"),
        record(4, "C"),
        record(5, "none"),
    ]
    export = [
        record(10, " A", brand=" Acme", certification="x ;y", colour="nan"),
        record(11, "A", brand="a later variant"),
        record(12, "B", brand="Acme", segments="y; x"),
        record(13, "D"),
        record(14, None),
    ]
    assert rows(
        merging.catalog_diff(spark, folder(stored_products=stored, catalog_rows=export))
    ) == [
        ("A", "unchanged", 2, 10, ""),
        ("B", "changed", 3, 12, "colour,segments"),
        ("C", "removed", 4, None, ""),
        ("D", "added", None, 13, ""),
    ]


def test_variant_conflicts(spark, folder):
    export = [
        record(1, "A", brand="Acme", colour="None"),
        record(2, "A", brand=" Acme ", colour="red"),
        record(3, "A", brand="acme", colour="red"),
        record(4, "A", brand="nan", colour="blue"),
        record(5, "A ", brand="another key"),
        record(6, None, brand="x"),
        record(7, None, brand="y"),
    ]
    assert rows(profiling.variant_conflicts(spark, folder(catalog_rows=export))) == [
        ("A", "brand", "Acme", 1, 1, 3),
        ("A", "colour", None, 3, 2, 2),
    ]


def test_attribute_dependencies(spark, folder):
    pairs = [
        ("Acme", "Pro"),
        ("Acme", "Pro "),
        ("Acme", "Lite"),
        ("Zeta", "Max"),
        ("Zeta", "none"),
    ]
    export = [
        record(row_no, f"K{row_no}", brand=brand, range=product_range)
        for row_no, (brand, product_range) in enumerate(pairs)
    ]
    export.append(record(9, "K0", brand="a later", range="variant"))
    actual = rows(profiling.attribute_dependencies(spark, folder(catalog_rows=export)))
    assert [row for row in actual if row[2]] == [
        ("brand", "range", 4, 2, 1, 0.75),
        ("range", "brand", 4, 3, 0, 1.0),
    ]
    assert [row[2:] for row in actual if not row[2]] == [(0, 0, 0, None)] * 130


def test_size_conversion_chart(spark, folder):
    sizes = [
        ("42", "8", "9"),
        ("42 ", "8", "10"),
        ("42", "7.5", None),
        ("43", "nan", None),
        (None, "8", "9"),
    ]
    export = [
        record(row_no, "A", product_type="Boot", eu_size=eu, uk_size=uk, us_size=us)
        for row_no, (eu, uk, us) in enumerate(sizes)
    ]
    assert rows(
        profiling.size_conversion_chart(spark, folder(catalog_rows=export))
    ) == [
        ("Boot", "42", "uk", "8", 2, 3),
        ("Boot", "42", "us", "10", 1, 2),
    ]


def test_file_schema_drift(spark, folder):
    header = ",".join(WORKWEAR.required_columns)
    empty_fields = "," * len(WORKWEAR.required_columns)
    contents = [
        f"Price,{header}\n1{empty_fields}\n2\n",
        f"PRICE ,{header}\n1\nN/A\nsurplus{empty_fields},\n",
        f"Price,{header},New\n3{empty_fields},TRUE\n",
        f"Price,{header}\n",
        "Price\nbad header\n",
    ]
    files = [
        {"file_id": file_id, "file_name": "x", "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
    actual = rows(csv_files.file_schema_drift(spark, folder(catalog_files=files)))
    assert [row for row in actual if row[0] in ("brand", "new", "price")] == [
        ("brand", "DECIMAL", 3, 1, False),
        ("new", "BOOLEAN", 1, 3, False),
        ("price", "BIGINT", 2, 1, True),
        ("price", "DECIMAL", 1, 2, True),
    ]


def test_cardinality_drift(spark, folder):
    updates = [
        *[record(1, "A", batch_no=1, brand="x; y", product_type_attributes="zip; hood")]
        * 2,
        record(2, None, batch_no=1, brand="x | y"),
        record(3, "A", batch_no=2, brand="x|y", product_type_attributes="zip, hood"),
        record(4, "A", batch_no=2, brand="a later; variant"),
    ]
    actual = rows(merging.cardinality_drift(spark, folder(catalog_updates=updates)))
    assert len(actual) == 24
    assert [
        row for row in actual if row[1] in ("brand", "product_type_attributes")
    ] == [
        (1, "brand", 2, "needs_bridge"),
        (1, "product_type_attributes", 0, "looks_single"),
        (2, "brand", 0, "unchanged"),
        (2, "product_type_attributes", 1, "unchanged"),
    ]


def test_product_history(spark, folder):
    stored = [
        record(1, "A", brand="superseded"),
        record(2, "A", brand="x | y"),
        record(3, "B"),
    ]
    updates = [
        record(10, "A ", batch_no=1, brand="x;y"),
        record(11, "A", batch_no=3, brand="z"),
        record(12, "A", batch_no=3, brand="a later variant"),
        record(13, "A", batch_no=7, brand="x; y"),
        record(14, "C", batch_no=4, brand="nan"),
        record(15, "nan", batch_no=4),
    ]
    history_df = merging.product_history(
        spark, folder(stored_products=stored, catalog_updates=updates)
    )
    assert rows(
        history_df, "product_key", "version", "from_batch", "to_batch", "brand"
    ) == [
        ("A", 1, None, 3, "x | y"),
        ("A", 2, 3, 7, "z"),
        ("A", 3, 7, None, "x | y"),
        ("B", 1, None, None, None),
        ("C", 1, 4, None, None),
    ]
    assert rows(as_of(history_df, 3), "product_key", "version") == [("A", 2), ("B", 1)]
