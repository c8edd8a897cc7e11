"""Tests for reading update batches as a single export."""

from starloom.session import checkpoint, create_local_table
from starloom.sources import tables
from tests.support import rows


def test_deduplicates_and_checkpoints_only_redelivered_rows(
    spark, tmp_path, monkeypatch
):
    first_batch = [(n, 1, f"P{n}" if n else None) for n in range(50)]
    redelivered = [(0, 2, None), (7, 2, "P7"), (7, 3, "P7")]
    updates_df = create_local_table(
        spark, first_batch + redelivered, "row_no bigint, batch_no int, sku string"
    )
    updates_df.write.parquet(str(tmp_path / "catalog_updates.parquet"))
    checkpointed_rows = []

    def checkpoint_spy(df):
        checkpointed_rows.extend(rows(df))
        return checkpoint(df)

    monkeypatch.setattr(tables, "checkpoint", checkpoint_spy)
    assert rows(tables.read_deliveries(spark, str(tmp_path))) == [
        (n, sku) for n, _, sku in first_batch
    ]
    assert checkpointed_rows == [(0, None), (7, "P7")]
