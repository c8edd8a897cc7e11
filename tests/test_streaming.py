"""Streaming tests for late-arriving data, duplicate delivery and failure recovery."""

import os
import time
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from starloom.jobs import feeds
from starloom.session import create_local_table, session_settings
from starloom.sinks.target import Target
from starloom.streaming import tables
from starloom.streaming.csv_folder import CSV_RECORDS, FILE_LOG, csv_stream
from starloom.streaming.feed import split_into_batches, read_feed
from starloom.streaming.monitor import FEED_SUMMARY, summary_stream
from tests.support import SMALL_SPEC, SMALL_CELLS, rows

MONDAY = datetime(2025, 3, 3, 23, tzinfo=UTC)
TUESDAY = datetime(2025, 3, 4, tzinfo=UTC)
FIRST_ROW = (5, 1, TUESDAY, "A", "Newer", "zip", "M", "1")
LATE_ROW = (2, 2, MONDAY, "A", "Older", "zip, hood", "S", "1")
OTHER_PRODUCT_ROW = (9, 3, TUESDAY, "B", "Newer", "vent, zip", "L", "1")


def fail_publish_once(monkeypatch, moment: str, from_release: int = 0) -> None:
    """Inject a single publish failure, either 'before' or 'after' the commit."""
    original_commit = Target.commit

    def failing_commit(target, release):
        if release.number < from_release:
            return original_commit(target, release)
        monkeypatch.setattr(Target, "commit", original_commit)
        if moment == "after":
            original_commit(target, release)
        raise OSError("made-up outage")

    monkeypatch.setattr(Target, "commit", failing_commit)


@pytest.fixture
def run_with_outage(spark, target, tmp_path, monkeypatch):
    """Return a runner that streams three batches with duplicates, failing once while publishing the second."""

    def run(make_stream, moment):
        feed_df = read_feed(spark, str(tmp_path / "feed"), SMALL_CELLS)
        stream = make_stream(feed_df, target)
        for batch_index, batch in enumerate(
            [
                [FIRST_ROW],
                [LATE_ROW, FIRST_ROW],
                [LATE_ROW, OTHER_PRODUCT_ROW, OTHER_PRODUCT_ROW],
            ]
        ):
            create_local_table(spark, batch, feed_df.schema).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / "feed"))
            if batch_index == 1:
                fail_publish_once(monkeypatch, moment)
                with pytest.raises(StreamingQueryException, match="made-up outage"):
                    stream.catch_up()
            stream.catch_up()
        return target.current()

    return run


@pytest.mark.parametrize("moment", ["before", "after"])
def test_raw_rows_are_stored_exactly_once_with_dense_ids(run_with_outage, moment):
    release = run_with_outage(tables.rawdata_stream, moment)
    assert rows(release.read("rawdata"), "id", "row_no") == [(1, 5), (2, 2), (3, 9)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_late_arriving_first_row_updates_product_attributes(run_with_outage, moment):
    release = run_with_outage(partial(tables.product_stream, spec=SMALL_SPEC), moment)
    products_df = tables.LIVE_PRODUCTS.current(release)
    assert rows(products_df, "first_row_no", "variant_rows", "brand", "size") == [
        (2, 2, "Older", "M | S"),
        (9, 1, "Newer", "L"),
    ]


def test_late_row_does_not_overwrite_newer_value(run_with_outage):
    release = run_with_outage(
        partial(tables.foreign_key_stream, spec=SMALL_SPEC), "before"
    )
    assert rows(tables.KEY_VALUES.current(release), "product_key", "value_id") == [
        ("A", 1),
        ("B", 1),
    ]
    assert rows(release.read("dimensions"), "id", "value") == [
        (1, "Newer"),
        (2, "Older"),
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_bridge_pairs_are_stored_exactly_once(run_with_outage, moment):
    release = run_with_outage(partial(tables.bridge_stream, spec=SMALL_SPEC), moment)
    assert rows(release.read(tables.KEY_PAIRS), "product_key", "value_id") == [
        ("A", 1),
        ("A", 2),
        ("B", 1),
        ("B", 3),
    ]


def test_replayed_batch_is_not_counted_twice(run_with_outage):
    release = run_with_outage(partial(summary_stream, spec=SMALL_SPEC), "after")
    assert rows(release.read(FEED_SUMMARY)) == [
        ("2025-03-03", 2, 1, 0, 1, 0),
        ("2025-03-04", 4, 2, 0, 2, 1),
    ]


def test_empty_small_and_large_files_are_processed_exactly_once(
    target, tmp_path, monkeypatch
):
    csv_dir = tmp_path / "inbox"
    header = "sku,brand,tags,size"
    stream = csv_stream(str(csv_dir), target, SMALL_SPEC, whole_file_bytes=60)
    (csv_dir / "empty.csv").write_text("")
    stream.catch_up()
    (csv_dir / "large.csv").write_text(f"{header}\n" + 'A,b,"c\nd",M\n' * 9)
    fail_publish_once(monkeypatch, "before")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        stream.catch_up()
    (csv_dir / "small.csv").write_text(f"{header},Note\nB,b,c,M,hi\n1,2,3,4,5,6\n")
    stream.catch_up()
    release = target.current()
    assert rows(release.read(FILE_LOG)) == [
        ("empty.csv", "rejected", 0, 0, 0),
        ("large.csv", "loaded", 9, 9, 0),
        ("small.csv", "loaded", 2, 1, 1),
    ]
    assert rows(release.read(CSV_RECORDS), "sku", "note") == [("A", None)] * 9 + [
        ("B", "hi")
    ]


def test_changelog_compaction_drops_superseded_rows(spark, target):
    changelog = replace(tables.LIVE_PRODUCTS, compact_after=3)
    for version in (1, 3, 2):
        draft = target.begin()
        change = (None, version, 10 * version)
        changelog.record(
            draft,
            create_local_table(
                spark, [change], "exact_key string, release int, variant_rows bigint"
            ),
        )
        draft.publish()
    assert rows(target.current().read(changelog.name)) == [(None, 3, 60)]


@pytest.mark.parametrize("arrivals", [[], [4], [-(2**63), 0, 1, 2**63 - 1]])
def test_split_into_batches_preserves_all_rows_in_order(spark, arrivals):
    feed_df = create_local_table(
        spark, [(arrival,) for arrival in arrivals], "arrival bigint"
    )
    assert [
        arrival
        for batch_df in split_into_batches(feed_df, "arrival", 3)
        for (arrival,) in rows(batch_df)
    ] == arrivals


def test_csv_and_feed_sources_load_year_old_files(spark, target, tmp_path):
    csv_dir = tmp_path / "inbox"
    feed_dir = tmp_path / "feed"
    one_year_ago = time.time() - 365 * 86_400
    feed_df = read_feed(spark, str(feed_dir), SMALL_CELLS)
    streams = [
        csv_stream(str(csv_dir), target, SMALL_SPEC),
        tables.rawdata_stream(feed_df, target),
    ]
    for name, row in (("recent", FIRST_ROW), ("backdated", LATE_ROW)):
        (csv_dir / f"{name}.csv").write_text("sku,brand,tags,size\nA,b,c,M\n")
        create_local_table(spark, [row], feed_df.schema).write.parquet(
            str(feed_dir / name)
        )
        for path in (
            [csv_dir / "backdated.csv", *(feed_dir / name).iterdir()]
            if name == "backdated"
            else []
        ):
            os.utime(path, (one_year_ago, one_year_ago))
        for stream in streams:
            stream.catch_up()
    assert [target.current().row_count(name) for name in (CSV_RECORDS, "rawdata")] == [
        2,
        2,
    ]


def test_empty_files_are_logged_once_across_file_source_log_compaction(
    spark, target, tmp_path
):
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        stream = csv_stream(str(tmp_path / "in box"), target, SMALL_SPEC)
        for i in range(3):
            (tmp_path / "in box" / f"{i} +%.csv").write_text("")
            stream.catch_up()
    assert rows(target.current().read(FILE_LOG), "file") == [
        (f"{i} +%.csv",) for i in range(3)
    ]


@pytest.mark.parametrize(
    "job",
    [feeds.stream_csv_folder, feeds.stream_load_counts, feeds.stream_foreign_keys],
)
def test_restarted_job_matches_uninterrupted_run(
    spark, small_dir, tmp_path, monkeypatch, job
):
    expected = rows(job(spark, small_dir))
    fail_publish_once(monkeypatch, "before", from_release=3)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job(spark, small_dir, str(tmp_path))
    assert rows(job(spark, small_dir, str(tmp_path))) == expected
