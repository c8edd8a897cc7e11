"""Tests for selecting, numbering and writing an export's products while shuffling their data at most once."""

import random

import pytest
from starloom.operators import joins
from starloom.operators.numbering import rank_subset_by_ordinal
from starloom.operators.products import merge_variants, merge_variant_sizes
from starloom.session import create_local_table
from tests.support import SMALL_SPEC, rows


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_keeps_and_ranks_only_selected_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    ordinals = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in (7, 13, 63) for _ in range(300)}
    )
    selected = sorted({*rng.sample(ordinals, 200), -(2**63), 2**63 - 1})
    df = create_local_table(spark, [(n,) for n in {*ordinals, *selected}], "n bigint")
    assert rows(
        rank_subset_by_ordinal(df, "n", df.filter(df.n.isin(selected)))
    ) == list(enumerate(selected, 1))


def test_merge_variant_sizes_matches_merge_variants_with_special_characters(spark):
    rng = random.Random(6)
    labels = [None, "", " ", "M", " M", "#", "~", "~0", "~1", "a#~b", "S;M", "3½"]
    records = [
        (n, rng.choice([None, "", *"ABCDEFGHIJ"]), *rng.choices(labels, k=2))
        for n in range(60)
    ]
    export_df = create_local_table(
        spark, records, "row_no bigint, sku string, size string, uk_size string"
    )
    assert rows(merge_variant_sizes(export_df, SMALL_SPEC)) == rows(
        merge_variants(export_df, SMALL_SPEC).drop("sku")
    )
    no_sizes_df = export_df.select("row_no", "sku")
    assert rows(merge_variant_sizes(no_sizes_df, SMALL_SPEC)) == rows(
        merge_variants(no_sizes_df, SMALL_SPEC), "row_no"
    )
