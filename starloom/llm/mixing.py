"""Mix corpus sources to target weights by upsampling and downsampling documents.

Word counts are summed per source to derive its sampling rate. Each document is emitted floor(rate)
times, plus once more if a hash of its id is below the fractional part of the rate. Texts are not
shuffled as long as the rate table is small enough to broadcast. No Python runs on the executors.

- A null source is treated as a separate source. Null and empty texts have size 0 and use their source's rate.
- A source with no words or no weight has rate 0.
- Duplicate rows are each counted and share a sampling hash. Rows without a ``doc_id`` are hashed by text.
- All columns are preserved, regardless of name. Empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
    when,
)

from starloom.llm.expressions import uniform_hash, word_count
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint

MAX_RATE = 3.0

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_BITS = 33

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return ``docs`` with each source upsampled or downsampled according to ``weights``."""
    return resample_documents(
        docs, repetition_rates(docs, weights, share, max_rate), seed
    )


def repetition_rates(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = MAX_RATE,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``source_size``, ``weight``, ``target`` size and sampling ``rate`` of each ``source``.

    Args:
        weights: A mapping from source name to weight, or a list of weights assigned round-robin to the
            sources in code point order, nulls last.
        share: The output size as a multiple of the corpus size.
        max_rate: Caps each target at this multiple of its source's size. The excess is redistributed to
            the other sources by weight, so the output is undersized only if all of them are capped.
        size: The document size, such as a stored token count. Defaults to the word count of ``text``.
    """
    size = word_count("text") if size is None else coalesce(size, lit(0))
    sources = _add_source_weights(
        docs.groupBy("source").agg(F.sum(size).alias("source_size")), weights
    )
    capacity = col("source_size") * float(max_rate)
    size_per_weight = _solve_size_per_weight(sources, share, capacity)
    target = when(
        col("weight") > 0, least(capacity, col("weight") * size_per_weight)
    ).otherwise(0.0)
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's ``rate``, using a seeded hash to round the number of copies."""
    rate = col("mix.rate")
    sample_hash = uniform_hash(
        lit(seed), coalesce(col("doc.doc_id").cast("string"), col("doc.text"))
    )
    copies = (floor(rate) + (sample_hash < rate - floor(rate)).cast("int")).cast("int")
    return (
        join_sampling_rates(docs, rates)
        .select("doc", explode(array_repeat(lit(0), copies)))
        .select("doc.*")
    )


def join_sampling_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join ``docs`` to ``rates`` on ``source``, returning the two sides as structs ``doc`` and ``mix``."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    rate_lookup = broadcast_if_small(rates.select(join_key, struct("*").alias("mix")))
    return lookup_join(
        docs.select(join_key, struct("*").alias("doc")), rate_lookup, ["key"]
    ).drop("key")


def _add_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return checkpoint(sizes.withColumn("weight", coalesce(*cases, lit(0.0))))

    # There may be millions of sources, so rank within sorted partitions to avoid a single-partition window.
    sorted_sources = sizes.orderBy(asc_nulls_last("source"))
    sorted_sources = checkpoint(
        sorted_sources.withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", ROW_BITS).cast("int")
    row_counts = dict(sorted_sources.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    rank = lit(list(offsets))[partition_id] + col("place") % (1 << ROW_BITS)
    weight = lit([float(value) for value in values])[(rank % len(values)).cast("int")]
    return sorted_sources.select("source", "source_size", weight.alias("weight"))


def _solve_size_per_weight(sources: DataFrame, share: float, capacity: Column) -> float:
    """Return the target size per unit of weight after redistributing the excess from capped sources."""
    estimate = 0.0
    while True:
        is_capped = capacity <= col("weight") * estimate
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_estimate = (share * corpus_size - capped_size) / uncapped_weight
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate
