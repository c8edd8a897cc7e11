"""Scalability tests for operators: ID assignment, skewed joins and connected components."""

import random
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.errors import CatalogError
from starloom.jobs import modelling, profiling, shop, upkeep
from starloom.operators import joins, numbering
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join, top_k
from starloom.operators.links import find_new_links
from starloom.search.tiles import compare_in_tiles
from starloom.session import (
    create_local_table,
    session_settings,
    get_shared_folder,
    repartition_small_scan,
)
from tests.support import rows


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("broadcast_buckets", [numbering.MAX_BROADCAST_BUCKETS, 20])
def test_ids_are_dense_and_ordered_for_sparse_ordinals(
    spark, monkeypatch, broadcast_buckets
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_BUCKETS", broadcast_buckets)
    rng = random.Random(1)
    ordinals = {
        rng.randrange(-(2**bits), 2**bits) for bits in (8, 18, 34) for _ in range(60)
    }
    ordinals |= {-(2**63), 2**63 - 1}
    records = [
        (rng.choice("ab"), rng.randrange(2), ordinal, tie)
        for ordinal in ordinals
        for tie in (0, 1)
    ]
    df = create_local_table(
        spark, records, "owner string, tier int, ordinal bigint, tie int"
    ).repartition(5)
    existing_df = create_local_table(
        spark, [("a", 7), ("a", 40), ("unused", 3)], "owner string, id bigint"
    )

    numbered_df = numbering.assign_dense_ids(
        df, "ordinal", per=["owner"], tiers=["tier"], ties=["tie"], after=existing_df
    )

    expected = [
        (row_id, *record)
        for owner, start_id in (("a", 41), ("b", 1))
        for row_id, record in enumerate(
            sorted(r for r in records if r[0] == owner), start_id
        )
    ]
    assert rows(numbered_df) == sorted(expected)


def test_rank_by_ordinal_does_not_shuffle_wide_rows(spark, capsys):
    rng = random.Random(3)
    ordinals = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in (8, 20, 63) for _ in range(200)}
    )
    df = create_local_table(
        spark,
        [(n, "cell") for n in rng.sample(ordinals, len(ordinals))],
        "n bigint, cell string",
    )
    ranked_df = numbering.rank_by_ordinal(df, "n")
    assert rows(ranked_df) == [(rank, n, "cell") for rank, n in enumerate(ordinals, 1)]
    assert "hashpartitioning" not in get_query_plan(ranked_df, capsys)


def test_existing_links_are_filtered_by_owner_before_shuffle(spark, capsys):
    existing_df = spark.range(1000).selectExpr(
        "id AS cleaned_id", "'tags' AS attribute", "1L AS value_id"
    )
    pairs_df = create_local_table(
        spark, [(7, "tags", 1), (7, "tags", 2)], existing_df.schema
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_links_df = find_new_links(pairs_df, existing_df, spark.range(7, 8))
        plan_above_scan = get_query_plan(new_links_df, capsys).partition(
            "Range (0, 1000"
        )[0]
        assert rows(new_links_df) == [(7, "tags", 2)]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_assign_dense_ids_handles_empty_input(spark):
    empty_df = spark.range(0).toDF("ordinal")
    assert (
        numbering.assign_dense_ids(empty_df, "ordinal", after=spark.range(0)).count()
        == 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark, capsys, how):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_conf):
        facts_df = spark.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
        )
        lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
        joined_df = (
            lookup_join(facts_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(count("*").alias("n"), F.max(F.hash("*")))
        )
        assert sum(row.n for row in joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, capsys, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(
            spark.range(500), joins.broadcast_if_small(spark.range(50)), ["id"]
        )
        assert len(joined_df.collect()) == 50
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == broadcast


def test_tiles_cover_all_pairs_except_settled_pairs(spark):
    def generate_pairs(left, right):
        pairs = {
            tuple(sorted(pair))
            for pair in product(left["member"].to_pylist(), right["member"].to_pylist())
        }
        return pa.table(list(map(list, zip(*pairs))), names=["a", "b"])

    members_df = spark.range(40).selectExpr(
        "0 AS bucket", "id AS member", "id >= 10 AS settled"
    )
    pairs_df = compare_in_tiles(
        members_df, ["bucket"], generate_pairs, "a bigint, b bigint", part_rows=4
    )
    assert rows(pairs_df) == [(a, b) for a in range(10) for b in range(a, 40)]


def test_top_k_limits_groups_before_shuffle(spark, capsys):
    ranked_df = top_k(
        spark.range(100).selectExpr("id", "id < 90 AS hot"), ["hot"], ["id"], 2
    )
    assert rows(ranked_df, "id", "rank") == [(0, 1), (1, 2), (90, 1), (91, 2)]
    assert "row_number(), 2, Partial" in get_query_plan(ranked_df, capsys)


@pytest.mark.parametrize("finish_edges", [10_000, 20])
def test_connected_components_handles_long_chains_and_hubs(spark, finish_edges):
    chain = random.Random(2).sample(range(400), 400)
    expected = [set(chain), set(range(1000, 1200)), {2000, 2001}]
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(1000, 1200)),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_table(spark, edges, "a int, b int"), finish_edges
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    partitioned_df = spark.range(100, numPartitions=64)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        > 1
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    cluster_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(CatalogError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=cluster_context
    )
    assert (
        [get_shared_folder(configured_session)] == checkpoint_dirs == ["hdfs:///work"]
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.surrogate_ids,
        modelling.dedup_keep_first,
        profiling.key_collisions,
        profiling.attribute_dependencies,
        upkeep.check_constraints,
        shop.faceted_search,
    ],
)
def test_plans_have_no_bottlenecks_or_python_udfs(spark, sample_dir, capsys, job):
    plan = get_query_plan(job(spark, sample_dir), capsys)
    for operator in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
    ):
        assert operator not in plan


def test_scans_prune_unused_columns(spark, sample_dir, capsys):
    plan = get_query_plan(profiling.size_conversion_chart(spark, sample_dir), capsys)
    assert (
        "struct<product_type:string,eu_size:string,uk_size:string,us_size:string>"
        in plan
    )
