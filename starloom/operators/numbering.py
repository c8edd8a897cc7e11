"""Assign dense, ordered ids without moving a whole table or group into a single partition.

Rows are bucketed by the high bits of their ordinal, which bounds the size of every window partition.
Rows are numbered within each bucket and offset by the total of the preceding buckets. No sampling is
involved, so ids are deterministic across task retries.

These functions count the buckets eagerly and read the input again when the result is evaluated.
Checkpoint any input that is expensive to compute or nondeterministic.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, shiftright

from starloom.functions.text import quoted
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint, create_local_table, checkpoint_with_metric

BUCKET_BITS = 14

# Up to this many bucket totals are accumulated on the driver and broadcast. Above the limit, offsets
# are computed recursively, with 2^14 times fewer buckets at each level.
MAX_BROADCAST_BUCKETS = 100_000


def assign_dense_ids(
    df: DataFrame,
    ordinal: str,
    *,
    per: Sequence[str] = (),
    tiers: Sequence[str] = (),
    ties: Sequence[str] = (),
    after: DataFrame | None = None,
    name: str = "id",
) -> DataFrame:
    """Assign consecutive ids starting at 1, ordered by ``tiers``, ``ordinal`` and ``ties``.

    Args:
        ordinal: A non-null integer column with few duplicate values. Gaps are allowed.
        per: Non-null, low-cardinality grouping columns. Each group is numbered separately.
        tiers: Non-null, low-cardinality integer columns that take sort precedence over the ordinal.
        ties: Tiebreaker columns for rows with the same ordinal.
        after: Rows that are already numbered, with ``id`` and the ``per`` columns. Each group
            continues after its maximum existing id.
    """
    start = (
        None if after is None else after.groupBy(*per).agg(F.max("id").alias("_start"))
    )
    return _running_total(df, lit(1), name, ordinal, per, tiers, ties, start)


def rank_by_ordinal(df: DataFrame, ordinal: str) -> DataFrame:
    """Prepend a 1-based ``id`` to wide rows, ordered by their unique ``ordinal``, without shuffling them.

    The ordinals are packed into a bitmap of 64-bit words. A row's id is the number of set bits up to and
    including its own, looked up with a broadcast join unless the bitmap itself is too large.
    Contiguous ordinals only need a constant offset.
    """
    bitmap, (row_count, min_ordinal, max_ordinal) = _build_bitmap(df, ordinal)
    if not row_count or max_ordinal - min_ordinal + 1 == row_count:
        return df.select(
            (col(quoted(ordinal)) - (min_ordinal or 0) + 1).alias("id"), "*"
        )
    return _rank_with_bitmap(bitmap, df, ordinal).drop("_present")


def rank_subset_by_ordinal(df: DataFrame, ordinal: str, subset: DataFrame) -> DataFrame:
    """Like :func:`rank_by_ordinal`, but keep and rank only the rows whose ``ordinal`` is also in ``subset``."""
    bitmap, _ = _build_bitmap(subset, ordinal)
    return _rank_with_bitmap(bitmap, df, ordinal).filter("_present").drop("_present")


def _build_bitmap(df: DataFrame, ordinal: str) -> tuple[DataFrame, list]:
    """Return the ordinals' bitmap (``_bits`` and ``_count`` per non-empty ``_word``) and their count, min and max."""
    column = quoted(ordinal)
    bitmap = df.groupBy(expr(f"shiftright({column}, 6) AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS _bits"),
        *(
            expr(f"{agg_name}({column}) AS _{agg_name}")
            for agg_name in ("count", "min", "max")
        ),
    )
    return checkpoint_with_metric(
        bitmap, expr("array(sum(_count), min(_min), max(_max))")
    )


def _rank_with_bitmap(bitmap: DataFrame, df: DataFrame, ordinal: str) -> DataFrame:
    """Flag whether each row's ordinal is ``_present`` in the bitmap and, if so, return its rank as ``id``.

    To keep the lookup table small, up to 64 words are packed into one row (a *page*), with a mask
    marking which words it contains.
    """
    pages = (
        running_total(bitmap, "_word", "_count", "_end")
        .groupBy(expr("shiftright(_word, 6) AS _page"))
        .agg(
            expr("bit_or(shiftleft(1L, int(_word & 63))) AS _mask"),
            expr(
                "sort_array(collect_list(struct(_word, _bits, _end)), false) AS _words"
            ),
        )
        .selectExpr("_page", "_mask", "_words._bits AS _bits", "_words._end AS _ends")
    )
    column = quoted(ordinal)
    shifted_mask = f"shiftrightunsigned(_mask, int(shiftright({column}, 6) & 63))"
    word_index = f"bit_count({shifted_mask}) - 1"
    shifted_bits = f"shiftrightunsigned(get(_bits, {word_index}), int({column} & 63))"
    with_page = df.selectExpr("*", f"shiftright({column}, 12) AS _page")
    return lookup_join(
        with_page, broadcast_if_small(pages), ["_page"], "left"
    ).selectExpr(
        f"get(_ends, {word_index}) - bit_count({shifted_bits}) + 1 AS id",
        *map(quoted, df.columns),
        f"({shifted_mask} & {shifted_bits} & 1) = 1 AS _present",
    )


def running_total(df: DataFrame, ordinal: str, weight: str, name: str) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight``, ordered by the unique ``ordinal`` column."""
    return _running_total(df, col(weight), name, ordinal, (), (), (), None)


def _running_total(
    df: DataFrame,
    weight: Column,
    name: str,
    ordinal: str,
    per: Sequence[str],
    tiers: Sequence[str],
    ties: Sequence[str],
    start: DataFrame | None,
) -> DataFrame:
    bucket_keys = [*per, *tiers, "_bucket"]
    bucketed = df.withColumn("_bucket", shiftright(ordinal, BUCKET_BITS))
    offsets = _compute_bucket_offsets(
        bucketed.groupBy(*bucket_keys).agg(F.sum(weight).alias("_total")),
        per,
        tiers,
        start,
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(ordinal, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("_within", F.sum(weight).over(window))
        .join(offsets, bucket_keys, "left")
        .select(expr("_offset + _within").alias(name), *df.columns)
    )


def _compute_bucket_offsets(
    totals: DataFrame, per: Sequence[str], tiers: Sequence[str], start: DataFrame | None
) -> DataFrame:
    """Compute each bucket's ``_offset``: its group's start value plus the totals of the group's preceding buckets."""
    bucket_keys = [*per, *tiers, "_bucket"]
    with_starts = (
        totals if start is None else totals.unionByName(start, allowMissingColumns=True)
    )
    collected_rows = with_starts.limit(MAX_BROADCAST_BUCKETS + 1).collect()
    if len(collected_rows) > MAX_BROADCAST_BUCKETS:
        buckets = checkpoint(totals.toDF(*per, *tiers, "_ordinal", "_weight"))
        end_offsets = _running_total(
            buckets, col("_weight"), "_end", "_ordinal", per, tiers, (), start
        )
        return end_offsets.selectExpr(
            *per, *tiers, "_ordinal AS _bucket", "_end - _weight AS _offset"
        )

    running_totals = Counter(
        {
            row[: len(per)]: row["_start"] or 0
            for row in collected_rows
            if row["_total"] is None
        }
    )
    offsets = []
    for row in sorted(row for row in collected_rows if row["_total"] is not None):
        offsets.append((*row[: len(bucket_keys)], running_totals[row[: len(per)]]))
        running_totals[row[: len(per)]] += row["_total"]
    schema = totals.withColumnRenamed("_total", "_offset").schema
    return broadcast(create_local_table(totals.sparkSession, offsets, schema))
