"""Tests for publishing to a target, resuming drafts and reading releases."""

import pytest

from starloom.errors import PublishConflictError
from starloom.session import create_local_table
from starloom.sinks.retention import purge, find_unused_paths
from starloom.sinks.target import Target
from tests.support import rows


def test_draft_is_visible_to_readers_only_after_publish(spark, target):
    draft = target.begin()
    draft.append("numbers", spark.range(2))
    assert target.current().tables == {}
    first_release = draft.publish()

    draft = target.begin()
    draft.append("numbers", spark.range(2, 3).selectExpr("'new' AS note", "id"))
    draft.publish()
    assert rows(first_release.read("numbers")) == [(0,), (1,)]
    assert rows(target.current().read("numbers")) == [(0, None), (1, None), (2, "new")]
    assert target.current().row_count("numbers") == 3


def test_second_concurrent_writer_raises_publish_conflict(spark, target):
    first_draft = target.begin()
    second_draft = target.begin()
    first_draft.replace("numbers", spark.range(1))
    second_draft.replace("numbers", spark.range(5))
    first_draft.publish()
    with pytest.raises(PublishConflictError):
        second_draft.publish()
    assert target.current().read("numbers").count() == 1
    assert len(find_unused_paths(target)) == 1


def test_named_draft_reuses_completed_writes_unless_cleared(spark, target):
    target.begin("nightly").append("numbers", spark.range(3))
    assert target.begin("nightly").append("numbers", pytest.fail).count() == 3
    cleared_draft = target.begin("nightly")
    cleared_draft.clear()
    assert cleared_draft.append("numbers", spark.range(1)).count() == 1
    assert not target.begin("another").resumed


def test_empty_tables_and_special_partition_values_round_trip(spark, target):
    records = [("", 1), ("010", 2), ("a/b=c %20", 3)]
    df = create_local_table(spark, records, "attribute string, n int")
    draft = target.begin()
    draft.replace("full", df, ["attribute"])
    draft.replace("empty", df.filter("n > 9"), ["attribute"])
    draft.publish()
    assert rows(target.current().read("full")) == records
    assert target.current().read("empty").dtypes == df.dtypes


def test_compaction_merges_only_small_segments(spark, target):
    for start, stop in ((0, 10), (10, 11), (11, 13), (13, 14)):
        draft = target.begin()
        draft.append(
            "numbers",
            spark.range(start, stop).selectExpr("id", "string(id > 11) AS late"),
            ["late"],
        )
        draft.merge_small_segments("numbers", below_rows=5, at_least=3)
        draft.publish()
    assert list(target.current().tables["numbers"].segments.values()) == [10, 4]
    assert rows(target.current().read("numbers")) == [
        (n, str(n > 11).lower()) for n in range(14)
    ]


def test_withdraw_removes_only_files_containing_key(spark, target):
    draft = target.begin()
    draft.append("numbers", spark.range(0, 40, numPartitions=4))
    draft.publish()
    for key, ids_in_file in (
        (12, range(10, 20)),
        (15, range(10, 20)),
        (39, range(30, 40)),
    ):
        draft = target.begin()
        removed_df = draft.withdraw("numbers", spark.range(key, key + 1))
        assert rows(removed_df) == [(row_id,) for row_id in ids_in_file]
        draft.append("numbers", removed_df)
        assert draft.publish().row_count("numbers") == 40
        assert rows(Target(spark, target.root).current().read("numbers")) == [
            (row_id,) for row_id in range(40)
        ]


def test_purge_deletes_only_unused_data_from_current_run(spark, target):
    previous_run_draft = Target(spark, target.root).begin()
    previous_run_draft.append("old", spark.range(1))
    previous_run_draft.publish()
    target.begin().append("numbers", spark.range(7))
    draft = target.begin()
    draft.clear()
    draft.append("numbers", spark.range(0, 4, numPartitions=2))
    draft.publish()
    draft = target.begin()
    draft.append("numbers", draft.withdraw("numbers", spark.range(1)).filter("id > 0"))
    draft.publish()
    pending_draft = target.begin()
    pending_draft.append("later", spark.range(2))

    assert len(purge(target)) == 2 and purge(target) == []
    assert rows(spark.read.parquet(f"{target.root}/numbers"), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert pending_draft.publish().read("later").count() == 2
    assert [path.split("/")[0] for path in find_unused_paths(target)] == ["old"]
