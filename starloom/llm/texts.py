"""Vectorized tokenization and n-gram hashing for Arrow batches of texts."""

from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

# Process batches in slices so that task memory scales with the longest text rather than the batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 10

# A batch is copied several times on its way to a worker, and Spark's default limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2_000_000

SPACE = 0x20
NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
LETTER = np.array([byte >= 0x80 or chr(byte) in ascii_letters for byte in range(256)])
LETTER_OR_DIGIT = LETTER | np.array([chr(byte) in digits for byte in range(256)])

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One list of values per text, stored contiguously. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def of(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
    return RaggedArray(
        pc.list_flatten(lists).to_numpy(),
        lengths_to_bounds(pc.list_value_length(lists).to_numpy()),
    )


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Return consecutive slices covering all texts. A text longer than ``max_bytes`` gets its own slice."""
    bounds = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    return bounded_slices(bounds, max_bytes, max_rows)


def bounded_slices(
    bounds: np.ndarray, max_total: int, max_rows: int
) -> Iterator[slice]:
    """Yield consecutive row slices spanning at most ``max_total`` in ``bounds``, but always at least one row."""
    start = 0
    while start < len(bounds) - 1:
        max_stop = int(np.searchsorted(bounds, bounds[start] + max_total, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column slice by slice, after replacing invalid UTF-8 with U+FFFD."""

    @arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    _limit_arrow_batch_size(SparkSession.active())
    return per_text(make_valid_utf8(text))


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` on a DataFrame of texts with a limited Arrow batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing space, so that tokens never span two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(texts.fill_null(empty), empty, space).cast(
        pa.large_binary()
    )
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    data = text_bytes(pc.ascii_lower(texts))
    return _hash_tokens(data, NOT_SPACE[data.values])


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each lowercased run of letters and digits, treating punctuation as a delimiter."""
    data = text_bytes(pc.utf8_lower(texts))
    return _hash_tokens(data, word_byte_mask(data.values, LETTER_OR_DIGIT))


def word_byte_mask(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes ``lookup_table`` accepts, excluding Latin-1, general and CJK punctuation."""
    mask = lookup_table[data]
    lead_offsets = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    two_byte = lead_offsets[data[lead_offsets] == 0xC2]
    three_byte = lead_offsets[
        (data[lead_offsets] != 0xC2) & (data[lead_offsets + 1] == 0x80)
    ]
    mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return mask


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = (
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * HASH_MULTIPLIER
    long_ranges = np.flatnonzero(lengths > 8)
    counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, counts)
    offsets = 8 * spans(np.ones_like(counts), counts)
    chunks = (
        windows[starts[range_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, range_ids, mix64(chunks + offsets.astype(np.uint64) * HASH_MULTIPLIER)
    )
    return mix64(hashes)


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each word n-gram. A text shorter than ``n`` gets one hash of all its words, or none if it is empty."""
    padding = n - 1
    padded = np.zeros(len(words.values) + padding * len(words.bounds), np.uint64)
    padded[np.arange(len(words.values)) + padding * words.rows] = words.values
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for step in range(n):
        hashes *= HASH_MULTIPLIER
        hashes += padded[step : step + len(hashes)]
    counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
    starts = words.bounds[:-1] + padding * np.arange(len(counts))
    return RaggedArray(mix64(hashes[spans(starts, counts)]), lengths_to_bounds(counts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads every input bit over all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[group_bounds(sorted_values)[:-1]]


def find(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each value's index and whether it was found."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return indices, sorted_values[indices] == values


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the batch size limit unless already configured. It stays set because Spark reads it at execution time."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _hash_tokens(data: RaggedArray, token_mask: np.ndarray) -> RaggedArray:
    starts, lengths = runs(token_mask)
    return RaggedArray(
        hash_ranges(data.values, starts, lengths), np.searchsorted(starts, data.bounds)
    )
