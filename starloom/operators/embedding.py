"""Batch inference over dimension values. Each distinct text is encoded only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, inline, isnull, when

from starloom.encoders import Encoder
from starloom.functions.matrices import to_list_array
from starloom.functions.vectors import DECIMALS, DIMENSIONS, is_usable
from starloom.operators.joins import lookup_join
from starloom.session import checkpoint, checkpoint_with_metric, shuffle_partitions

TEXTS_PER_TASK = 2_000


def filter_usable_vectors(df: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is valid for similarity comparisons."""
    return df.filter(is_usable(col("embedding")))


def encode(text: Column, encoder: Encoder) -> Column:
    """Encode a non-null text column as unit vectors, rounded to the stored precision."""
    encoder.check()

    @arrow_udf("array<float>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_batch = encoder.open()
        for texts in batches:
            vectors = np.asarray(encode_batch(texts.to_pylist()), dtype=np.float64)
            if vectors.shape != (len(texts), DIMENSIONS):
                raise ValueError(
                    f"the encoder must give {DIMENSIONS} components per text"
                )
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            if not (np.isfinite(norms).all() and norms.all()):
                raise ValueError(
                    "the encoder gave a vector that is all zero or not finite"
                )
            yield to_list_array(np.round(vectors / norms, DECIMALS).astype(np.float32))

    return encode_texts(text)


def embed_texts(values: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``value`` and ``embedding`` for each distinct non-null ``value``."""
    texts = _repartition_for_encoding(
        values.select("value").filter("value IS NOT NULL").distinct()
    )
    return texts.withColumn("embedding", encode(col("value"), encoder))


def embed_new_values(created: DataFrame, encoder: Encoder) -> DataFrame:
    """Build dimension rows with embeddings for values that are unique within their attribute.

    A text appears in at most one row per attribute, so its rows are collected into an array before
    encoding and exploded afterwards. This avoids shuffling any vectors.
    """
    return (
        _repartition_for_encoding(created.select("attribute", "id", "value"))
        .groupBy("value")
        .agg(expr("collect_list(struct(attribute, id)) AS owners"))
        .withColumn("embedding", encode(col("value"), encoder))
        .select(inline("owners"), "value", "embedding")
    )


def _repartition_for_encoding(texts: DataFrame) -> DataFrame:
    """Repartition by row count. Texts are so small that sizing by bytes would put millions in one task."""
    texts, row_count = checkpoint_with_metric(texts, count("*"))
    return texts.repartition(
        min(row_count // TEXTS_PER_TASK + 2, shuffle_partitions(texts.sparkSession)),
        "value",
    )


def repair_action() -> Column:
    """Return a dimension row's repair action: 'kept', 'skipped' (null text), 'filled' or 'replaced'."""
    return (
        when(is_usable(col("embedding")), "kept")
        .when(isnull("value"), "skipped")
        .when(isnull("embedding"), "filled")
        .otherwise("replaced")
    )


def repair_embeddings(values: DataFrame, encoder: Encoder) -> DataFrame:
    """Recompute missing or invalid embeddings and add each row's ``action``. Valid vectors are not shuffled."""
    labeled = values.withColumn("action", repair_action())
    is_valid = is_usable(col("embedding"))
    invalid = labeled.filter(~is_valid).drop("embedding")
    return labeled.filter(is_valid).unionByName(
        checkpoint(
            lookup_join(invalid, embed_texts(invalid, encoder), ["value"], "left")
        )
    )
