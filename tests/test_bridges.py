"""Tests for the values loaded into bridge tables."""

from pyspark.sql.functions import col

from starloom.functions.text import meaningful
from starloom.operators.links import LINK_KEY, bridge_values
from starloom.session import checkpoint, create_local_table
from tests.support import SMALL_SPEC, rows


def test_bridge_values_shuffles_only_products_with_duplicate_keys(spark, capsys):
    def make_products_df(*records):
        df = create_local_table(spark, records, "id bigint, sku string, tags string")
        return checkpoint(
            df.withColumns({"row_no": col("id"), LINK_KEY: meaningful(col("sku"))})
        )

    stored_df = make_products_df((1, "C", "old"), (2, "D", "old"))
    new_df = make_products_df(
        (3, "A", "zip, zip |hood, nan"),
        (4, "B", "zip"),
        (5, " B", "vent,zip"),
        (6, "C", "cuff"),
        (7, "none", "zip"),
    )
    bridge_df = bridge_values(new_df, new_df, stored_df, SMALL_SPEC, ["tags"])

    expected = {
        1: ["cuff"],
        3: ["hood", "zip"],
        4: ["vent", "zip"],
        5: ["vent", "zip"],
        6: ["cuff"],
    }
    bridge_df.explain()
    plan_above_anti_join, anti_join, _ = capsys.readouterr().out.partition("LeftAnti")
    assert anti_join and "Exchange" not in plan_above_anti_join
    assert rows(bridge_df) == [
        (product, "tags", value)
        for product, values in expected.items()
        for value in values
    ]
