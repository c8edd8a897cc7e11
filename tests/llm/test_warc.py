import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from starloom.llm import warc
from starloom.llm.warc import index_pages, read_archives, write_archives
from starloom.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    encode_record,
)
from starloom.session import create_local_table
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_in_ranges(content, split_bytes):
    offsets = range(0, len(content), split_bytes)
    return [
        r.block
        for pos in offsets
        for r in WarcReader(pa.BufferReader(content)).records(pos, pos + split_bytes)
    ]


def uncompressed_member(block):
    """Build a gzip member that stores its content verbatim, as deflate does for incompressible data."""
    return gzip.compress(
        gzip.decompress(encode_record({"WARC-Type": "resource"}, block)), 0
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.binary(max_size=200), max_size=8), st.integers(1, 700))
def test_reads_each_record_once_even_if_payloads_resemble_gzip_members(
    blocks, split_bytes
):
    decoys = [
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        b"".join(encode_record({}, block) for block in blocks),
    ]
    members = [encode_record({}, block) for block in blocks] + [
        uncompressed_member(decoy) for decoy in decoys
    ]
    assert read_in_ranges(b"".join(members * 2), split_bytes) == (blocks + decoys) * 2


@pytest.mark.parametrize("split", [97, 1000, 10**6])
def test_raises_on_corrupt_archive(split):
    # Synthetic archives, deliberately corrupted.
    content = b"".join(
        encode_record({}, random.Random(seed).randbytes(300)) for seed in range(20)
    )
    for corrupted in (
        content[:-5],
        content[:3000] + b"\0\0" + content[3002:],
        b"junk" + content,
        content + b"junk",
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupted, split)


def test_pages_round_trip_with_small_splits_and_task_retries(
    spark, tmp_path, monkeypatch
):
    original_capture = warc._capture

    def fail_on_first_attempt(date, **page):
        if page["page_id"] % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return original_capture(date, **page)

    monkeypatch.setattr(warc, "_capture", fail_on_first_attempt)
    rng = random.Random(10)
    output_dir = tmp_path / "crawl 100%"
    pages = [
        (
            n,
            f"https://example.com/{n}",
            f"<p>{random_text(rng, n * 9, 'de')}\r\n\r\n</p>",
        )
        for n in range(200)
    ]
    assert (
        write_archives(
            create_local_table(spark, pages, PAGES_SCHEMA).coalesce(2), str(output_dir)
        )
        == 200
    )
    records_df = read_archives(spark, str(output_dir), split_bytes=3000)
    assert rows(records_df, "page_id", "url", "payload") == [
        (n, url, html.encode()) for n, url, html in pages
    ]
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in output_dir.glob("*.gz")
        )
        == 200
    )

    with pytest.raises(FileExistsError):
        write_archives(create_local_table(spark, pages, PAGES_SCHEMA), str(output_dir))
    (output_dir / "cut.warc.gz").write_bytes(
        encode_record({}, b"made up and cut short")[:-3]
    )
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(spark, str(output_dir)).count()


def test_handles_edge_case_rows(spark, tmp_path):
    long_html = random_text(random.Random(11), 600_000)
    pages = [
        (1, None, None),
        (2, "a b\r\nc", ""),
        (3, "u", "é!"),
        (4, "u", "é!"),
        (4, "u", "é!"),
        (None, "u", "é!"),
    ]
    pages_df = with_clashing_columns(
        create_local_table(spark, [*pages, (5, "u", long_html)], PAGES_SCHEMA)
    )
    columns = ("page_id", "payload_bytes", "record_type", "refers_to")
    expected = [
        (None, 3, "revisit", 4),
        (1, 0, "revisit", 2),
        (2, 0, "response", None),
        (3, 3, "revisit", 4),
    ]
    expected += [
        (4, 3, "response", None),
        (4, 3, "response", None),
        (5, len(long_html), "response", None),
    ]

    write_archives(pages_df, str(tmp_path / "all"))
    records_df = read_archives(spark, str(tmp_path / "all"), split_bytes=200_000)
    assert rows(index_pages(records_df), *columns) == expected
    assert rows(records_df.filter("page_id < 3"), "url") == [
        ("a%20b%0D%0Ac",),
        ("about:blank",),
    ]

    write_archives(pages_df, str(tmp_path / "large"), min_revisit_bytes=3)
    changed = Counter(
        rows(index_pages(read_archives(spark, str(tmp_path / "large"))), *columns)
    ) - Counter(expected)
    assert list(changed) == [(1, 0, "response", None)]


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(
            create_local_table(spark, [], PAGES_SCHEMA), str(tmp_path / "none")
        )
        == 0
    )
    assert index_pages(read_archives(spark, str(tmp_path / "none"))).collect() == []
