from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit

from starloom.llm.sharding import assign_shards, rendezvous_shard, write_shards
from starloom.session import session_settings
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import rows


def has_contiguous_slots(shard_slots):
    sizes = Counter(shard for shard, _ in shard_slots)
    return sorted(shard_slots) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_follow_weights_and_rebalancing_moves_minimal_keys(spark):
    layouts = {"before": [1, 2, 5], "grown": [1, 2, 5, 2], "drained": [1, 0, 5]}
    results = (
        spark.range(40_000)
        .select(*(rendezvous_shard("id", w).alias(name) for name, w in layouts.items()))
        .collect()
    )
    for name, weights in layouts.items():
        sizes = Counter(row[name] for row in results)
        fractions = [sizes[shard] / len(results) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        row.grown in (row.before, 3) and (row.drained == row.before or row.before == 1)
        for row in results
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    df = spark.range(6000).select(
        least("id", lit(4000)).alias("doc_id"), col("id").alias("value")
    )
    sharded_rows = rows(assign_shards(df, 7))
    assert has_contiguous_slots([row[2:] for row in sharded_rows])
    assert len({shard for doc_id, _, shard, _ in sharded_rows if doc_id == 4000}) == 1

    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        write_shards(assign_shards(df.repartition(3), 7), str(tmp_path / "shards"))
    assert (
        rows(
            spark.read.parquet(str(tmp_path / "shards")),
            "doc_id",
            "value",
            "shard",
            "slot",
        )
        == sharded_rows
    )


def test_heavily_duplicated_rows_get_same_contiguous_slots_regardless_of_partitioning(
    spark,
):
    df = spark.range(21_000).selectExpr("if(id < 3000, id, id % 2) AS doc_id")
    sharded_rows = rows(assign_shards(df, 3))
    assert Counter(row[0] for row in sharded_rows) == Counter(
        doc_id for (doc_id,) in df.collect()
    )
    assert has_contiguous_slots([row[1:] for row in sharded_rows])
    assert rows(assign_shards(df.coalesce(1), 3)) == sharded_rows


def test_handles_edge_case_rows(spark):
    input_rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (1, ""),
        (1, "b"),
        (2, "word " * 400_000),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    sharded_df = assign_shards(
        docs.withColumns({"shard": lit("old"), "slot": lit("old")}), 3
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert Counter(rows(sharded_df, "doc_id", "text")) == Counter(input_rows)
    assert has_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert len(set(rows(sharded_df, "doc_id", "shard"))) == 3


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(documents(spark, []), 40).collect() == []
    for shards in (0, [0, 0], [1, -1]):
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), shards)
