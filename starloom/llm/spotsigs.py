"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs are frequent in prose and rare in menus and adverts. Each occurrence anchors
a signature: the anchor word plus the chain of content words after it. A fingerprint is the set of a text's
signatures, so it captures the main content and ignores boilerplate. Fingerprints are partitioned by
length, and only those in the same or adjacent partitions can meet the similarity threshold.

Texts are not truncated. Tokens are lowercased runs of letters and digits.

- Long spans without an anchor, such as lists, fall back to word n-grams. So does an entire text with very
  few chains, whose fingerprint could otherwise depend only on something like its licence line.
- Null texts and texts without tokens have an empty fingerprint. Equal texts have equal fingerprints.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.crowds import link_similar_sets, prefix, meets_jaccard_threshold
from starloom.llm.expressions import let
from starloom.llm.frames import deduplicate_by_doc_id, scratch_tables
from starloom.llm.texts import (
    HASH_MULTIPLIER,
    RaggedArray,
    lengths_to_bounds,
    find,
    map_texts,
    hash_ngrams,
    hash_alphanumeric_tokens,
    mix64,
    sorted_distinct,
    spans,
)
from starloom.operators.components import group_nodes
from starloom.operators.joins import lookup_join
from starloom.session import checkpoint

SIGNATURE_BITS = 48

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem des ein eine einen ist sind war hat
    le la les un une du est sont était ont
    el los las una del es son era ha
"""

# Conjunctions, prepositions and pronouns in the same languages, skipped when building a chain.
STOP_WORDS = """
    and or but not of to in on at by for from with as it this that
    und oder aber nicht von zu im mit auf für sich als auch
    et ou mais pas de à au en dans sur par pour avec que qui il
    y o pero no con por para se su al lo
"""


@dataclass(frozen=True)
class SpotSigsConfig:
    """Settings for signature extraction.

    A chain takes every ``distance``-th content word after an anchor, up to ``length`` words or the end of the text.
    An unanchored span is long if it has at least ``long_stretch`` words, or more than half of the text's words.
    A text with fewer than ``min_chains`` distinct chains is treated as a single unanchored span.
    """

    anchors: str = ANCHORS
    stop_words: str = STOP_WORDS
    distance: int = 1
    length: int = 2
    long_stretch: int = 50
    min_chains: int = 3


def spot_signatures(
    text: Column | str, rule: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Compute a text's fingerprint: the sorted, distinct 48-bit hashes of its signatures."""
    return map_texts(text, partial(_compute_signatures, rule), "array<bigint>")


def fingerprint_to_hex(signatures: Column | str) -> Column:
    """Encode a fingerprint as a string with twelve hexadecimal digits per signature."""
    return array_join(
        transform(signatures, lambda sig: lpad(F.hex(sig), SIGNATURE_BITS // 4, "0")),
        "",
    )


def length_partition(signatures: Column, percent: int) -> Column:
    """Return a fingerprint's length partition. Fingerprints two partitions apart are below ``percent`` similarity."""
    log_ratio = math.log(100 / percent) + 1e-6
    return floor(log(greatest(size(signatures), lit(1))) / log_ratio)


def pruned_jaccard(left: Column, right: Column, percent: int) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``percent``.

    The intersection is computed only for pairs that pass the partition and length filters.
    Two empty fingerprints have a similarity of 1.
    """
    left_size = size(left).cast("long")
    right_size = size(right).cast("long")
    is_adjacent = (
        F.abs(length_partition(left, percent) - length_partition(right, percent)) <= 1
    )
    is_candidate = is_adjacent & meets_jaccard_threshold(
        least(left_size, right_size), left_size, right_size, percent
    )

    def compute_similarity(overlap: Column) -> Column:
        jaccard = coalesce(
            try_divide(overlap, left_size + right_size - overlap), lit(1.0)
        )
        return when(
            meets_jaccard_threshold(overlap, left_size, right_size, percent), jaccard
        )

    return coalesce(
        when(
            is_candidate,
            let(size(array_intersect(left, right)).cast("long"), compute_similarity),
        ),
        lit(0.0),
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    percent: int,
    rule: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Compare ``text_col`` with each of ``other_cols`` in the same row, such as later versions of a page.

    Adds or replaces two structs keyed by column name: ``fingerprints`` (see `fingerprint_to_hex`) and
    ``likeness`` (see `pruned_jaccard`). Every row gets a result, and empty input gives empty output.
    """
    signatures = struct(
        *(spot_signatures(name, rule).alias(name) for name in (text_col, *other_cols))
    )
    hashes = col("fingerprints")
    scores = struct(
        *(
            pruned_jaccard(hashes[text_col], hashes[name], percent).alias(name)
            for name in other_cols
        )
    )
    hex_fingerprints = struct(
        *(
            fingerprint_to_hex(hashes[name]).alias(name)
            for name in (text_col, *other_cols)
        )
    )
    compared = df.withColumn("fingerprints", signatures).withColumn("likeness", scores)
    return compared.withColumn("fingerprints", hex_fingerprints)


def cluster_near_duplicates(
    docs: DataFrame, percent: int = 75, rule: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Cluster documents connected by fingerprints with a Jaccard similarity of at least ``percent``.

    Each length partition has an inverted index of its own and the previous partition's fingerprints.
    Prefix filtering limits the index to each fingerprint's rarest signatures without losing matches.

    Returns one row per document: ``doc_id``, ``n_signatures`` and ``class_id``, the smallest id in its cluster.
    Empty fingerprints match nothing. Null ids are dropped, and rows are deduplicated by id, keeping the
    maximum text value. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = deduplicate_by_doc_id(docs).select(
        "doc_id", spot_signatures("text", rule).alias("signatures")
    )
    with scratch_tables(docs.sparkSession, "spotsigs") as store:
        fingerprints = store(
            fingerprints.withColumn("size", size("signatures").cast("long")),
            "signatures",
        )
        links = link_similar_sets(
            store(_build_index_entries(fingerprints, percent), "entries"),
            percent,
            count_links=False,
        )
        nodes = fingerprints.withColumn("node", col("doc_id"))
        edges = links.selectExpr("doc_id AS a", "other AS b")
        clusters = group_nodes(nodes, edges, "doc_id", ["doc_id", "size"])
        return checkpoint(
            clusters.selectExpr("doc_id", "size AS n_signatures", "leader AS class_id")
        )


def _build_index_entries(fingerprints: DataFrame, percent: int) -> DataFrame:
    """Return each fingerprint's shared signatures as ``items`` and its inverted index keys as ``probes``."""
    partition = length_partition(col("signatures"), percent).alias("partition")
    postings = fingerprints.select(
        "doc_id", "size", partition, explode("signatures").alias("signature")
    )
    shared = postings.groupBy("signature").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "signature")))[
        "signature"
    ].alias("items")
    sets = (
        lookup_join(postings, shared, ["signature"])
        .groupBy("doc_id", "size", "partition")
        .agg(rarest_first)
    )

    def build_probe_keys(signature: Column) -> Column:
        return array(
            xxhash64(signature, "partition"), xxhash64(signature, col("partition") + 1)
        )

    probes = flatten(
        transform(prefix(col("items"), col("size"), percent), build_probe_keys)
    )
    return sets.select("doc_id", "size", "items", probes.alias("probes")).filter(
        "size(probes) > 0"
    )


def _compute_signatures(rule: SpotSigsConfig, texts: pa.Array) -> pa.Array:
    rule_tokens = hash_alphanumeric_tokens(pa.array([rule.anchors, rule.stop_words]))
    common_words = sorted_distinct(rule_tokens.values)
    words = hash_alphanumeric_tokens(texts)
    indices, is_common = find(common_words, words.values)
    anchors = np.flatnonzero(is_common)[
        np.isin(common_words, rule_tokens.of(0))[indices[is_common]]
    ]

    content = np.append(words.values[~is_common], np.uint64(0))
    content_offsets = lengths_to_bounds(~is_common)
    rows = np.searchsorted(words.bounds, anchors, "right") - 1
    first = content_offsets[anchors] + rule.distance - 1
    end = content_offsets[words.bounds[rows + 1]]
    chains = words.values[anchors]
    for step in range(rule.length):
        positions = first + step * rule.distance
        chains = (
            chains * HASH_MULTIPLIER + content[np.where(positions < end, positions, -1)]
        )
    chain_keys = sorted_distinct(
        _pack_signature_keys(rows[first < end], mix64(chains[first < end]))
    )

    has_min_chains = (
        np.bincount(chain_keys >> SIGNATURE_BITS, minlength=len(texts))
        >= rule.min_chains
    )[rows]
    unanchored, span_rows = _find_long_unanchored_spans(
        words, anchors[has_min_chains], rows[has_min_chains], rule
    )
    ngrams = hash_ngrams(unanchored, rule.length + 1)
    keys = sorted_distinct(
        np.concatenate(
            [chain_keys, _pack_signature_keys(span_rows[ngrams.rows], ngrams.values)]
        )
    )
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << SIGNATURE_BITS)
    return RaggedArray(keys & (1 << SIGNATURE_BITS) - 1, bounds).to_arrow()


def _pack_signature_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index (high bits) and signature hash (low bits) into one 64-bit key."""
    return rows << SIGNATURE_BITS | (hashes >> 64 - SIGNATURE_BITS).astype(np.int64)


def _find_long_unanchored_spans(
    words: RaggedArray,
    anchors: np.ndarray,
    anchor_rows: np.ndarray,
    rule: SpotSigsConfig,
) -> tuple[RaggedArray, np.ndarray]:
    """Split texts at ``anchors`` and return the long spans along with their row indices."""
    starts = np.sort(np.concatenate([words.bounds[:-1], anchors + 1]))
    lengths = np.sort(np.concatenate([words.bounds[1:], anchors])) - starts
    rows = np.sort(np.concatenate([np.arange(len(words.lengths)), anchor_rows]))
    is_long = (lengths >= rule.long_stretch) | (2 * lengths > words.lengths[rows])
    return (
        RaggedArray(
            words.values[spans(starts[is_long], lengths[is_long])],
            lengths_to_bounds(lengths[is_long]),
        ),
        rows[is_long],
    )
