"""Identify languages using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts. A byte is encoded in the longest context where it was observed.
Backing off from each longer context adds an escape cost and excludes that context's bytes. The model is
static, so a text's code length is exact and independent of other texts. The language with the shortest
code length is predicted.

Texts are processed in full and lowercased, with each run of non-letters collapsed to a single space.

- Training ignores rows with a null ``lang`` or no letters. Duplicate rows are counted each time.
- Null texts and texts with no letters are labelled ``und`` with score 0, as is every text if the model is empty.
- Ties are broken by language label, in code point order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    make_valid_utf8,
    shiftright,
    struct,
)

from starloom.llm.texts import (
    LETTER,
    SPACE,
    RaggedArray,
    bounded_slices,
    lengths_to_bounds,
    find,
    group_bounds,
    map_batches,
    map_texts,
    text_bytes,
    text_slices,
    word_byte_mask,
)
from starloom.operators.joins import lookup_join
from starloom.session import checkpoint

UNDETERMINED = "und"
ORDER = 4
MAX_ORDER = 5
MAX_NODES = 2_000_000
MIN_SCORE = 0.6
MAX_BITS_PER_BYTE = 7.0

# Each task pre-aggregates its counts and flushes them when the buffer exceeds this many entries.
MAX_BUFFERED_COUNTS = 1 << 19

# Contexts are hashed into a prime number of buckets. Each model shard covers a range of buckets.
BUCKETS = 65_371

PREDICTION_TYPE = "struct<lang: string, score: double, bits_per_byte: double>"

ContextTree = dict[str, np.ndarray]


@dataclass(frozen=True)
class _ShardedTree:
    """One language's context tree, with one entry in ``parts`` per model shard."""

    parts: tuple[ContextTree, ...]
    cuts: tuple[int, ...]

    @property
    def root(self) -> ContextTree:
        return self.at(_ngram_suffix(np.zeros(1, np.int64), 1))

    def at(self, ngrams: np.ndarray) -> ContextTree:
        """Look up each n-gram's ``counts`` and its context's ``totals``, ``kinds`` and ``excluded`` (0 if unseen)."""
        stats = {
            name: np.zeros(len(ngrams), np.int64)
            for name in ("counts", "totals", "kinds", "excluded")
        }
        shard_ids = np.searchsorted(
            np.array(self.cuts, np.int64), (ngrams >> 8) % BUCKETS, "right"
        )
        for shard_id, shard in enumerate(self.parts):
            indices = np.flatnonzero(shard_ids == shard_id)
            ngram_idx, ngram_found = find(shard["grams"], ngrams[indices])
            stats["counts"][indices[ngram_found]] = shard["counts"][
                ngram_idx[ngram_found]
            ]
            context_idx, context_found = find(shard["contexts"], ngrams[indices] >> 8)
            indices = indices[context_found]
            context_idx = context_idx[context_found]
            for name in ("totals", "kinds", "excluded"):
                stats[name][indices] = shard[name][context_idx]
        return stats


@dataclass(frozen=True)
class LanguageModel:
    """Context trees for ``languages``, sharded by context and broadcast to the executors.

    ``trees`` is the first shard. ``overflow`` holds the remaining shards, and ``cuts`` their starting buckets.
    """

    languages: tuple[str, ...]
    order: int
    trees: Broadcast
    overflow: tuple[Broadcast, ...] = ()
    cuts: tuple[int, ...] = ()

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, its posterior probability ``score``, and its ``bits_per_byte``."""
        return map_texts(text, self._guess, PREDICTION_TYPE)

    def _guess(self, texts: pa.Array) -> pa.Array:
        shards = (shard.value for shard in (self.trees, *self.overflow))
        trees = [_ShardedTree(parts, self.cuts) for parts in zip(*shards)]
        valid = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
            zero_copy_only=False
        ) & bool(trees)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if valid.any():
            ngrams = _byte_ngrams(texts.filter(valid), self.order)
            bits = _text_code_lengths(trees, ngrams, self.order)
            # A language's prior is its share of the training bytes, taken from the root context's total.
            cost = bits - np.log2([tree.root["totals"] for tree in trees])
            best_idx[valid] = cost.argmin(axis=0)
            score[valid] = 1 / np.exp2(cost.min(axis=0) - cost).sum(axis=0)
            bits_per_byte[valid] = bits[
                best_idx[valid], np.arange(valid.sum())
            ] / np.maximum(ngrams.lengths, 1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_idx + 1)
        fields = [labels, pa.array(score), pa.array(bits_per_byte, mask=~valid)]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])


def train_languages(
    docs: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in every ``text`` with a non-null ``lang``.

    No nodes are pruned. ``max_nodes`` limits how many are collected and broadcast per shard, with a minimum
    of one bucket of contexts, and does not affect the results. Each worker holds all shards in memory.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", make_valid_utf8("text").alias("text")
    )
    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, order=order),
        "lang string, gram long, count long",
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = [_ngram_suffix(col("gram"), length) for length in range(order + 2)]
    pairs = array(
        *(
            struct(ngram.alias("gram"), suffix.alias("shorter"))
            for suffix, ngram in pairwise(suffixes)
        )
    )
    nodes = ngram_counts.select("lang", "count", inline(pairs)).groupBy(
        "lang", "gram", "shorter"
    )
    nodes = checkpoint(nodes.agg(F.sum("count").alias("count")))
    suffix_counts = nodes.selectExpr(
        "lang", "gram AS shorter", "count AS shorter_count"
    )
    nodes = (
        lookup_join(nodes, suffix_counts, ["lang", "shorter"], "left")
        .fillna(0, ["shorter_count"])
        .drop("shorter")
    )
    return _broadcast_trees(checkpoint(nodes), order, max_nodes)


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Drop rows whose ``text`` has no letters, is ambiguous between languages, or fits none of them.

    An empty model only drops rows with no letters. The schema is unchanged.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _ngram_suffix(ngrams: Column | np.ndarray, length: int) -> Column | np.ndarray:
    """Return the last ``length`` bytes of each n-gram, prefixed with a sentinel 1 bit to distinguish lengths."""
    sentinel = 1 << 8 * length
    return ngrams % sentinel + sentinel


def _byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Pack each byte of the normalized texts with its preceding ``order`` bytes, left-padding texts with spaces."""
    data = text_bytes(pc.utf8_lower(texts))
    is_letter = word_byte_mask(data.values, LETTER)
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.add.reduceat(keep_mask, data.bounds[:-1], dtype=np.int64)
    padded = np.concatenate(
        [
            np.zeros(8, np.uint8),
            np.where(is_letter, data.values, np.uint8(SPACE))[keep_mask],
        ]
    )
    ngram_mask = (1 << 8 * (order + 1)) - 1
    ngrams = (
        np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=(1,)).astype(
            np.int64
        )
        & ngram_mask
    )
    bounds = lengths_to_bounds(lengths)
    spaces = int.from_bytes(b" " * (order + 1))
    for position in range(order):
        text_mask = (1 << 8 * (position + 1)) - 1
        indices = bounds[:-1][lengths > position] + position
        ngrams[indices] = ngrams[indices] & text_mask | spaces & ~text_mask
    return RaggedArray(ngrams, bounds)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    buffer: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, (ngrams, counts) = buffer.popitem()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in text_slices(texts):
                chunk_counts = np.unique(
                    _byte_ngrams(texts[chunk], order).values, return_counts=True
                )
                buffer[lang] = (
                    _merge_counts(buffer[lang], chunk_counts)
                    if lang in buffer
                    else chunk_counts
                )
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > MAX_BUFFERED_COUNTS:
            yield from flush()
    yield from flush()


def _merge_counts(
    *tables: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*tables))
    order = np.argsort(ngrams, kind="stable")
    starts = group_bounds(ngrams[order])[:-1]
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _broadcast_trees(nodes: DataFrame, order: int, max_nodes: int) -> LanguageModel:
    languages = tuple(
        sorted(lang for (lang,) in nodes.select("lang").distinct().collect())
    )
    bucket = shiftright("gram", 8) % BUCKETS
    sizes = np.zeros(BUCKETS, np.int64)
    bucket_counts = nodes.groupBy(bucket.alias("bucket")).count().toArrow()
    sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()

    def broadcast_shard(buckets: slice) -> Broadcast:
        table = (
            nodes.filter(bucket.between(buckets.start, buckets.stop - 1))
            .toArrow()
            .sort_by("gram")
        )
        trees = [
            _build_context_tree(table.filter(pc.field("lang") == lang))
            for lang in languages
        ]
        return nodes.sparkSession.sparkContext.broadcast(trees)

    first, *rest = bounded_slices(lengths_to_bounds(sizes), max_nodes, BUCKETS)
    shard_starts = tuple(buckets.start for buckets in rest)
    return LanguageModel(
        languages,
        order,
        broadcast_shard(first),
        tuple(map(broadcast_shard, rest)),
        shard_starts,
    )


def _build_context_tree(nodes: pa.Table) -> ContextTree:
    """Build a tree of sorted ``grams`` with their ``counts``, and sorted ``contexts`` with their escape statistics.

    For each context, ``totals`` is the sum of its counts and ``kinds`` is the number of distinct next bytes.
    ``excluded`` is the total count of those bytes in the next shorter context.
    """
    ngrams, counts, suffix_counts = (
        nodes[name].to_numpy() for name in ("gram", "count", "shorter_count")
    )
    bounds = group_bounds(ngrams >> 8)
    return {
        "grams": ngrams,
        "counts": counts,
        "contexts": ngrams[bounds[:-1]] >> 8,
        "totals": np.add.reduceat(counts, bounds[:-1]),
        "kinds": np.diff(bounds),
        "excluded": np.add.reduceat(suffix_counts, bounds[:-1]),
    }


def _text_code_lengths(
    trees: list[_ShardedTree], ngrams: RaggedArray, order: int
) -> np.ndarray:
    """Return code lengths in bits by tree (rows) and text (columns), scoring each distinct n-gram once per tree."""
    encoded = pa.array(ngrams.values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    rows = ngrams.rows
    bits = (_code_lengths(tree, distinct, order)[indices] for tree in trees)
    return np.array(
        [np.bincount(rows, tree_bits, len(ngrams.lengths)) for tree_bits in bits]
    )


def _code_lengths(tree: _ShardedTree, ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded = 0
    for length in range(order + 1, 0, -1):
        node = tree.at(_ngram_suffix(ngrams[pending], length))
        escapes = node["kinds"]
        matched = node["counts"] > 0
        seen = escapes > 0
        probability = (
            np.where(matched, node["counts"], escapes)[seen]
            / (node["totals"] - excluded + escapes)[seen]
        )
        bits[pending[seen]] -= np.log2(probability)
        pending = pending[~matched]
        excluded = node["excluded"][~matched]
    bits[pending] += np.log2(256 - tree.root["kinds"])
    return bits
