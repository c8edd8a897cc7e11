"""Tests for linking products to their sizes."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from starloom.operators import sizes
from tests.support import SMALL_SPEC, rows, small_export


def test_size_links_per_partition_stay_bounded_for_large_exports(spark, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 100, raising=False)
    keys = [f"P{n // 4}" for n in range(4000)] + ["crowded", " crowded"] * 300
    records = [
        (key, None, None, f"S{n % 3}; M ;M;none", None)
        for n, key in enumerate([*keys, None, "nan"])
    ]
    export_df = small_export(spark, records)

    links_df = sizes.build_size_links(
        export_df, SMALL_SPEC, sizes.build_size_dictionary(export_df, SMALL_SPEC)
    )
    actual = rows(links_df.withColumn("task", spark_partition_id()))

    size_ids = {"S0": 1, "M": 2, "S1": 4, "S2": 5}
    expected = Counter(
        (key.strip(), label)
        for n, key in enumerate(keys)
        for label in (f"S{n % 3}", "M")
    )
    assert [row[:-1] for row in actual] == sorted(
        (k, "size", v, size_ids[v], count) for (k, v), count in expected.items()
    )
    assert max(Counter(row[-1] for row in actual).values()) <= 200
