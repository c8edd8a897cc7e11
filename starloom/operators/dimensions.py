"""Dimension tables with stable surrogate keys: one per attribute, and one shared by all sizes.

All dimensions are processed together as ``(attribute, id, value)`` rows, so the number of shuffles
does not depend on the number of attributes. A *mention* is one occurrence of a value:
``(attribute, value, tier, row_no, position)``. New ids are assigned in order of first mention.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from starloom.catalog import SIZES
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import assign_dense_ids
from starloom.operators.reshape import unpivot_cells, union_all
from starloom.operators.tokens import explode_tokens
from starloom.session import checkpoint
from starloom.spec import ROW_NO, CatalogSpec, require_columns

# Values found only during linking get their ids after those found during extraction.
EXTRACTED_TIER, LINKED_TIER = 0, 1

VALUE_KEY = ["value", "attribute"]


def extracted_mentions(
    export: DataFrame, spec: CatalogSpec, columns: Sequence[str]
) -> DataFrame:
    """Return mentions of the tokens in attribute and size ``columns``. Sizes are ranked by column first.

    Variants repeat their product's cells, so cells are deduplicated before tokenization.
    """
    require_columns(export.columns, [ROW_NO, *columns])
    cells = unpivot_cells(export, columns, [ROW_NO])
    distinct_cells = cells.groupBy("attribute", "cell").agg(F.min(ROW_NO).alias(ROW_NO))
    size_columns = lit(list(spec.size_columns)).cast("array<string>")
    return (
        explode_tokens(distinct_cells, spec)
        .withColumn("tier", array_position(size_columns, col("attribute")).cast("int"))
        .withColumn(
            "attribute", expr(f"if(tier = {EXTRACTED_TIER}, attribute, '{SIZES}')")
        )
    )


def linked_mentions(linked: DataFrame) -> DataFrame:
    """Return mentions of the values found by :func:`starloom.operators.tokens.extract_linked_values`."""
    # Reduce the row count with a hash aggregate first, because min() over a mention struct requires a sort.
    earliest = linked.groupBy(*VALUE_KEY, "position").agg(F.min(ROW_NO).alias(ROW_NO))
    return earliest.withColumn("tier", lit(LINKED_TIER))


def get_first_mentions(mentions: DataFrame) -> DataFrame:
    first_mention = expr(f"min(struct(tier, {ROW_NO}, position)) AS first")
    return mentions.groupBy(*VALUE_KEY).agg(first_mention).select(*VALUE_KEY, "first.*")


def new_values(mentions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Assign ids to the distinct mentioned values missing from ``stored``, continuing its id sequence.

    Returns ``attribute``, ``id``, ``value`` and the ``tier`` and ``row_no`` of the first mention.
    """
    new_mentions = get_first_mentions(mentions)
    if stored is not None:
        new_mentions = new_mentions.join(
            stored.select(*VALUE_KEY).distinct(), VALUE_KEY, "left_anti"
        )
    with_ids = assign_dense_ids(
        checkpoint(new_mentions),
        ROW_NO,
        per=["attribute"],
        tiers=["tier"],
        ties=["position"],
        after=stored,
    )
    return with_ids.select("attribute", "id", "value", "tier", ROW_NO)


def union_sizes(values: DataFrame, sizes: DataFrame) -> DataFrame:
    """Union the attribute dimensions with the size dimension."""
    size_values = sizes.select(lit(SIZES).alias("attribute"), "id", "value")
    return values.select("attribute", "id", "value").unionByName(size_values)


def with_null_embeddings(created: DataFrame) -> DataFrame:
    """Build dimension rows for new values, with null embeddings to be backfilled later."""
    return created.selectExpr(
        "attribute", "id", "value", "CAST(null AS array<float>) AS embedding"
    )


def append_values(stored: DataFrame, created: DataFrame) -> DataFrame:
    """Append new dimension rows with null embeddings, leaving stored rows unchanged."""
    return stored.unionByName(with_null_embeddings(created).select(*stored.columns))


def resolve_ids(facts: DataFrame, values: DataFrame) -> DataFrame:
    """Look up each fact's ``value_id``, using the lowest id for duplicate values and null for unmatched ones."""
    ids = values.groupBy(*VALUE_KEY).agg(F.min("id").alias("value_id"))
    return lookup_join(facts, ids, VALUE_KEY, "left")


def get_or_create(linked: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve linked values to ids, creating dimension rows for those missing from ``stored``.

    Returns the updated dimensions, and ``linked`` with a ``value_id`` column and a ``created`` flag.
    """
    created = checkpoint(new_values(linked_mentions(linked), stored))
    ids = union_all(
        stored.groupBy(*VALUE_KEY).agg(
            F.min("id").alias("value_id"), lit(False).alias("created")
        ),
        created.selectExpr(*VALUE_KEY, "id AS value_id", "true AS created"),
    )
    return append_values(stored, created), lookup_join(linked, ids, VALUE_KEY, "left")
