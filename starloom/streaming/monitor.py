"""Daily health metrics for the update feed.

Whether a row is late depends on the earliest delivery of its day, which may itself arrive last. The
stream therefore stores additive counts per day and delivery, and derives the summary from those.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.functions.text import meaningful
from starloom.operators.reshape import union_all
from starloom.sinks.target import Draft, Target
from starloom.spec import ROW_NO, CatalogSpec
from starloom.streaming.feed import deduplicate_keys
from starloom.streaming.sink import Stream, publishing_stream

FEED_TALLIES = "feed_tallies"
FEED_SUMMARY = "feed_summary"

_COUNTERS = ("delivered_rows", "distinct_rows", "unlinkable_rows", "products")
_MICROS_PER_DAY = 86_400_000_000


def summary_stream(feed: DataFrame, target: Target, spec: CatalogSpec) -> Stream:
    """Maintain ``FEED_SUMMARY``: counts of rows, redeliveries, invalid keys and late rows per UTC export day."""
    # Count days from the epoch so that the result is independent of the session time zone.
    day_sql = f"date_from_unix_date(int(floor(CAST(unix_micros(exported_at) AS decimal(20)) / {_MICROS_PER_DAY})))"
    rows_df = feed.select(
        expr(f"coalesce(string({day_sql}), 'unknown') AS export_day"),
        "batch_no",
        ROW_NO,
        meaningful(col(spec.key)).alias("product_key"),
    )
    # Emit each row twice, by row number and by product key, so that one stateful operator deduplicates both.
    stacked_df = rows_df.selectExpr(
        "export_day",
        "batch_no",
        "product_key IS NULL AS unlinkable",
        f"stack(2, {ROW_NO}, string(null), bigint(null), product_key) AS (seen_row, seen_key)",
    )
    deduped_df = deduplicate_keys(
        stacked_df,
        ["export_day", "seen_row", "seen_key"],
        lowest=["batch_no", "unlinkable"],
    )
    increments_df = deduped_df.selectExpr(
        "export_day",
        "batch_no",
        "bigint(seen_row IS NOT NULL) AS distinct_rows",
        "bigint(seen_row IS NOT NULL AND unlinkable) AS unlinkable_rows",
        "bigint(seen_key IS NOT NULL) AS products",
    )
    events = union_all(
        rows_df.selectExpr("export_day", "batch_no", "1L AS delivered_rows"),
        increments_df,
    )
    return publishing_stream(events, target, "summary", _update_summary, "update")


def _update_summary(draft: Draft, events: DataFrame) -> None:
    if FEED_TALLIES in draft.base.tables:
        events = draft.base.read(FEED_TALLIES).unionByName(events)
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTERS]
    counts_df = draft.replace(
        FEED_TALLIES, events.groupBy("export_day", "batch_no").agg(*sums)
    )
    first_batch = F.min("batch_no").over(Window.partitionBy("export_day"))
    late_rows = expr("sum(if(batch_no > on_time, distinct_rows, 0)) AS late_rows")
    draft.replace(
        FEED_SUMMARY,
        counts_df.withColumn("on_time", first_batch)
        .groupBy("export_day")
        .agg(*sums, late_rows),
    )
