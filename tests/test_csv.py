"""Tests for CSV parsing against Python's csv module. All inputs are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import random
from dataclasses import replace
from itertools import product

import pytest

from starloom.session import create_local_table, session_settings
from starloom.sources.archive import unpack_files
from starloom.sources.csv_exports import scan_contents, scan_folder
from tests.support import SMALL_SPEC, SMALL_CELLS, rows

HEADER = "SKU,Brand,Tags,Size"


def parse_with_stdlib_csv(content: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def scanned_records(scan) -> dict:
    records_by_file = {
        file: [header] if header else []
        for file, header in rows(scan.files, "file", "header")
    }
    for file, record_no, fields in rows(scan.records, "file", "record_no", "fields"):
        assert record_no == len(records_by_file[file])
        records_by_file[file].append(fields)
    return records_by_file


def random_csv_content(rng: random.Random, length: int) -> str:
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
    ]
    return rng.choice(["", "\ufeff"]) + "".join(rng.choices(fragments, k=length))


def test_whole_file_parsing_matches_stdlib_csv(spark):
    rng = random.Random(5)
    contents = {
        file_id: random_csv_content(rng, rng.randrange(25)) for file_id in range(600)
    }
    contents[600] = '"' + 'long ""quoted"",\n' * 5000 + '",' + "b," * 5000
    scan = scan_contents(
        create_local_table(spark, list(contents.items()), "file int, content string"),
        SMALL_SPEC,
    )
    assert scanned_records(scan) == {
        file_id: parse_with_stdlib_csv(content) for file_id, content in contents.items()
    }


def test_large_file_parsing_matches_stdlib_csv_across_split_boundaries(spark, tmp_path):
    rng = random.Random(6)
    contents = {f"{n} [a+b]%.csv": random_csv_content(rng, 700) for n in range(8)}
    contents["field over many splits.csv"] = (
        'a,b\r\n1,"' + "x,y\r\n\n" * 100 + '"\r\n2,3'
    )
    contents |= {"blank.csv": "\n" * 90, "small.csv": "a\n1", "empty.csv": ""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "128",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = scanned_records(
            scan_folder(spark, str(tmp_path), SMALL_SPEC, whole_file_bytes=50)
        )
    assert actual == {
        name: parse_with_stdlib_csv(content) for name, content in contents.items()
    }


def test_split_and_whole_file_parsing_match_for_all_file_endings(spark, tmp_path):
    prefixes = ["", "\ufeff", "a,b\n", '\ufeffa,b\r\n1,"M', "a,b\n1,M"]
    for file_id, parts in enumerate(product(prefixes, *[["", "\n", "\r", '"']] * 3)):
        (tmp_path / f"{file_id}.csv").write_bytes("".join(parts).encode())
    whole_file_records = scanned_records(scan_folder(spark, str(tmp_path), SMALL_SPEC))
    assert len(whole_file_records) == 320
    assert (
        scanned_records(
            scan_folder(spark, str(tmp_path), SMALL_SPEC, whole_file_bytes=0)
        )
        == whole_file_records
    )


def test_unexpected_columns_are_stored_in_one_json_column(spark, tmp_path):
    extras = {f"extra_{i}": f"{i};" for i in range(1601)}
    (tmp_path / "1.csv").write_text(
        f"{HEADER},{','.join(extras)}\nA,b,c,M,{','.join(extras.values())}\n"
    )
    (tmp_path / "2.csv").write_text(f"{HEADER},Price\nB,b,c,M,2\n")
    export_df = scan_folder(
        spark, str(tmp_path), replace(SMALL_SPEC, cells=SMALL_CELLS)
    ).export()
    assert export_df.columns == [
        "row_no",
        "sku",
        "brand",
        "tags",
        "size",
        "other_cells",
        "price",
    ]
    (_, wide_row_extras), (_, narrow_row_extras) = rows(export_df, "sku", "other_cells")
    assert (json.loads(wide_row_extras), narrow_row_extras) == (extras, None)


@pytest.fixture(scope="module")
def scan(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    files = {
        "10.csv": 'size,tags, Row No ,brand,sku\nM,"a,b",7,N/A,B\n',
        "9.csv": f'{HEADER}\nA, N/A,"",007\nshort\ntoo,many,fields,in,here\n',
        "11.csv": "sku,SKU ,id,brand,tags\nC,C,1,x,y\n",
        "12.csv": "",
    }
    for name, content in files.items():
        (input_dir / name).write_text(content)
    return scan_folder(spark, str(input_dir), SMALL_SPEC)


def test_export_matches_columns_by_name_and_orders_files_by_number(scan):
    export_df = scan.export()
    assert export_df.columns == [
        "row_no",
        "sku",
        "brand",
        "tags",
        "size",
        "source_row_no",
    ]
    assert [row[1:] for row in rows(export_df)] == [
        ("A", " N/A", None, "007", None),
        ("short", None, None, None, None),
        ("B", None, "a,b", "M", "7"),
    ]


def test_quarantine_contains_rejected_records_with_reasons(scan):
    bad_header = "bad header: duplicate [sku], reserved [id], missing [size]"
    assert rows(scan.quarantine()) == [
        ("11.csv", 0, bad_header, ["sku", "SKU ", "id", "brand", "tags"]),
        ("11.csv", 1, bad_header, ["C", "C", "1", "x", "y"]),
        ("12.csv", 0, "no header", []),
        (
            "9.csv",
            3,
            "more fields than the header",
            ["too", "many", "fields", "in", "here"],
        ),
    ]


def test_unpack_files_preserves_content_and_is_idempotent(spark, tmp_path):
    contents = {-1: "", 2: '\ufeffa,"open\r'}
    archive_df = create_local_table(
        spark, list(contents.items()), "file_id bigint, content string"
    )
    for _ in range(2):
        unpack_files(archive_df, str(tmp_path / "in box"))
    written = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "in box").iterdir()
    }
    assert written == {
        f"{file_id}.csv": content for file_id, content in contents.items()
    }
