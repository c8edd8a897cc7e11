"""Score text quality with weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

The terms are hashed words and word shapes. Shapes capture all-caps text, symbol noise, lists and
repeated words in any language. The space is a truncated SVD of the training examples' TF-IDF matrix
(Deerwester et al., 1990). The example vectors are broadcast, and an exact, brute-force search runs on
one block of texts at a time. Scores use no features other than the text.

- Training ignores null labels, and labels or documents without an id. For duplicate ids, the labels
  are averaged and the lexicographically greatest text is used.
- All examples tied with the k-th neighbour are included.
- Null or empty texts, and texts with no similar example, get the mean label, or 0.5 if there are no examples.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from starloom.llm.texts import (
    NOT_SPACE,
    RaggedArray,
    from_list_array,
    hash_ranges,
    map_texts,
    runs,
    text_bytes,
)

MAX_EXAMPLES = 5000
DIMENSIONS = 48
NEIGHBOURS = 10

# Neighbours are weighted by cosine similarity to this power, so a few close ones outweigh many distant ones.
SIMILARITY_EXPONENT = 8

MAX_DOT_PRODUCTS_PER_BLOCK = 1 << 20
TIE_TOLERANCE = 1e-9

# Byte classes: lowercase and non-ASCII, uppercase, digits, prose punctuation, other symbols.
CHAR_CLASS_MEMBERS = (
    ascii_lowercase + "".join(map(chr, range(0x80, 0x100))),
    ascii_uppercase,
    digits,
    ".,;:?'\"()",
)
NUM_CHAR_CLASSES = len(CHAR_CLASS_MEMBERS) + 1
BYTE_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(CHAR_CLASS_MEMBERS) if chr(byte) in chars),
            NUM_CHAR_CLASSES - 1,
        )
        for byte in range(256)
    ]
)
LENGTH_BIN_EDGES = (2, 5, 20)

# Word shape features: first byte class, last byte class, length bin, and whether it repeats the previous word.
SHAPE_FEATURE_DIMS = (NUM_CHAR_CLASSES, NUM_CHAR_CLASSES, len(LENGTH_BIN_EDGES) + 1, 2)
NUM_SHAPE_TERMS = int(np.prod(SHAPE_FEATURE_DIMS))
NUM_TERMS = 1024


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model whose broadcast holds the LSA ``projection`` and the examples' ``vectors`` and ``labels``."""

    space: Broadcast
    neighbours: int

    def score(self, text: Column | str) -> Column:
        """Return the similarity-weighted mean label of the text's nearest neighbours, from 0 to 1."""
        return map_texts(text, self._vote, "double")

    def embed(self, text: Column | str) -> Column:
        """Return the text's unit-length LSA embedding, or a zero vector if its projection is zero."""
        return map_texts(
            text, lambda texts: _to_list_array(self._vectors(texts)), "array<double>"
        )

    def _vectors(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(_term_weights(texts) @ self.space.value["projection"])

    def _vote(self, texts: pa.Array) -> pa.Array:
        examples = self.space.value["vectors"]
        labels = self.space.value["labels"]
        if not len(labels):
            return pa.array(np.full(len(texts), 0.5))
        vectors = self._vectors(texts)
        scores = np.full(len(texts), labels.mean())
        kth = -min(self.neighbours, len(labels))
        block_size = max(MAX_DOT_PRODUCTS_PER_BLOCK // len(labels), 1)
        for start in range(0, len(texts), block_size):
            cosines = vectors[start : start + block_size] @ examples.T
            threshold = np.maximum(
                np.partition(cosines, kth, axis=1)[:, [kth]] - TIE_TOLERANCE,
                TIE_TOLERANCE,
            )
            rows, neighbour_idx = np.nonzero(cosines >= threshold)
            weights = cosines[rows, neighbour_idx] ** SIMILARITY_EXPONENT
            weighted_sum, total_weight = (
                np.bincount(rows, x, len(cosines))
                for x in (weights * labels[neighbour_idx], weights)
            )
            np.divide(
                weighted_sum,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        # Round off floating-point noise that depends on a text's position in its block.
        return pa.array(scores.round(9))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``label`` from 0 to 1).

    At most ``max_examples`` documents are sampled by a hash of their id. This bounds the fitting cost and
    the broadcast size, since each text is reduced to `NUM_TERMS` values before it is collected.
    """
    mean_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    terms = map_texts(
        "text", lambda batch: _to_list_array(_term_weights(batch)), "array<float>"
    )
    table = (
        examples.select("doc_id", col("label").cast("double"), terms.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )

    weights = from_list_array(table["terms"]).values.reshape(-1, NUM_TERMS)
    projection = _fit_lsa_projection(weights, dimensions)
    space = {
        "projection": projection,
        "vectors": _normalize_rows(weights @ projection),
        "labels": table["label"].to_numpy(),
    }
    return QualityModel(docs.sparkSession.sparkContext.broadcast(space), neighbours)


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's count, with one row per text."""
    data = text_bytes(texts)
    starts, lengths = runs(NOT_SPACE[data.values])
    words = RaggedArray(
        hash_ranges(data.values, starts, lengths), np.searchsorted(starts, data.bounds)
    )
    rows = words.rows
    is_repeat = np.zeros(len(rows), np.int64)
    is_repeat[1:] = (words.values[1:] == words.values[:-1]) & (rows[1:] == rows[:-1])
    first_class = BYTE_CLASS[data.values[starts]]
    last_class = BYTE_CLASS[data.values[starts + lengths - 1]]
    shape_ids = np.ravel_multi_index(
        (first_class, last_class, np.digitize(lengths, LENGTH_BIN_EDGES), is_repeat),
        SHAPE_FEATURE_DIMS,
    )
    word_ids = NUM_SHAPE_TERMS + (words.values % (NUM_TERMS - NUM_SHAPE_TERMS)).astype(
        np.int64
    )
    counts = np.bincount(
        np.concatenate([rows * NUM_TERMS + shape_ids, rows * NUM_TERMS + word_ids]),
        minlength=len(texts) * NUM_TERMS,
    )
    return np.sqrt(counts.astype(np.float32)).reshape(-1, NUM_TERMS)


def _fit_lsa_projection(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a matrix that applies IDF weighting and projects onto the top right singular vectors."""
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _normalize_rows(weights * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    return (
        idf[:, None]
        * eigenvectors[:, -dimensions:]
        * (eigenvalues[-dimensions:] > 1e-9)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
