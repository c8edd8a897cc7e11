"""Tests for finding hash buckets with multiple members."""

import random
from collections import defaultdict

from starloom.search import buckets
from starloom.search.similar import find_similar_sets
from starloom.session import create_local_table
from tests.support import rows


def test_finds_all_shared_buckets_and_splits_only_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "SLOT_ENTRIES", 100)
    rng = random.Random(5)
    signatures = [
        (n, [-(2**63), 2**63 - 1 - n // 4, rng.randrange(-300, 300), 1000 + n])
        for n in range(400)
    ]
    expected = defaultdict(list)
    for member, member_buckets in signatures:
        for bucket in member_buckets:
            expected[bucket].append(member)
    df = create_local_table(
        spark, signatures, "member bigint, buckets array<bigint>"
    ).repartition(5, "member")

    chunks_by_bucket = defaultdict(list)
    for bucket, members in buckets.find_shared_buckets(
        df, 4 * len(signatures), whole_up_to=4
    ).collect():
        chunks_by_bucket[bucket].append(members)

    actual = {
        bucket: sorted(sum(chunks, [])) for bucket, chunks in chunks_by_bucket.items()
    }
    assert actual == {
        bucket: members for bucket, members in expected.items() if len(members) > 1
    }
    assert all(
        len(chunks) == 1 or min(map(len, chunks)) > 4
        for chunks in chunks_by_bucket.values()
    )
    assert len(chunks_by_bucket[-(2**63)]) > 1


def test_sets_are_not_shuffled_as_one_row_per_band(spark, shuffles):
    links = [
        (n, "tags", value)
        for n in range(20)
        for value in (*range(n // 2 * 9, n // 2 * 9 + 9), 1000 + n)
    ]
    similar_df = find_similar_sets(
        create_local_table(
            spark, links, "product_id bigint, attribute string, value_id bigint"
        )
    )
    assert rows(similar_df, "product_id", "other_id", "similarity") == [
        (n, n ^ 1, 9 / 11) for n in range(20)
    ]
    shuffled_columns = shuffles()
    assert sum("buckets" in columns for columns in shuffled_columns) == 1
    assert not any("bucket" in columns for columns in shuffled_columns)
