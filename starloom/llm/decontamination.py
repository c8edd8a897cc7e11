"""Detect benchmark contamination in training documents: retrieve candidates with BM25, then verify the overlap.

Each item's question, and overlapping chunks of the full item, are indexed by their word n-grams. Every
document queries that index with all its n-grams and retrieves the entries for which it reaches the minimum
possible score of a leak. Each candidate's question and answer are then verified against the document, so
the result is identical to comparing every document with every item. Document text is never shuffled.

Words are lowercased alphanumeric tokens, so matching ignores case, whitespace and punctuation.

- Null and empty texts, questions and answers have no words and match nothing.
- Items are deduplicated. Every document row is searched and reported, even if its ``doc_id`` is null.
- Other columns are ignored. If either input is empty, the result is empty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    make_valid_utf8,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    size,
    struct,
    substr,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm import wand
from starloom.llm.texts import (
    RaggedArray,
    lengths_to_bounds,
    find,
    from_list_array,
    group_bounds,
    map_batches,
    map_texts,
    hash_ngrams,
    hash_alphanumeric_tokens,
    runs,
    sorted_distinct,
    spans,
    text_slices,
)
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint

CHUNK_WORDS = 32
K1, B = 1.2, 0.75

# Fraction of the score threshold reserved for each entry's most frequent terms. Affects run time, not results.
SLACK_SHARE = 0.6

# Larger indexes are sharded by item, and the documents are scanned once per shard.
MAX_INDEX_WORDS = 1_000_000

ENTRIES_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "chunk": pa.int64(),
        "width": pa.int64(),
        "needed": pa.int64(),
        "terms": pa.list_(pa.int64()),
    }
)

LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "leak": pa.string(),
        "score": pa.float64(),
        "first_word": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    Attributes:
        gram: N-gram size. An item's word is matched if it is part of an n-gram that also occurs in the document.
        min_overlap: Minimum fraction of matched words for a question or answer to count as present.
        min_words: Minimum matched words, across question and answer, for a present question to count as a leak.
        excerpt_words: Minimum consecutive matched words that count as a leak regardless of the other thresholds.
    """

    gram: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    excerpt_words: int = 13


class _IndexShard(NamedTuple):
    """One index shard. ``item_of_entry`` indexes into ``items``; ``word_bounds`` slices ``word_impacts`` by item."""

    index: wand.Index
    widths: list[int]
    item_of_entry: np.ndarray
    items: pa.Table
    word_impacts: pa.Table
    word_bounds: np.ndarray


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer``, using the last sentence as the answer.

    A single-sentence item becomes a question with an empty answer.
    """
    question = regexp_extract("text", r"(?sU)\A(.*[.?!])\s+\W*+\w", 1)
    question = coalesce(nullif(question, lit("")), "text")
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Find leaks of ``items`` (``item_id``, ``question``, ``answer``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per matching document and item. ``leak`` is ``question_and_answer``, ``question`` or
    ``excerpt``. ``score`` is the best BM25 score of any passage against a chunk of the item, normalized by that
    chunk's self-score, and ``first_word`` is the word offset of that passage. ``question_overlap`` and
    ``answer_overlap`` are the fractions of matched words, or null if that part has no words.
    """
    if not 0 < rule.min_overlap <= 1 or min(rule.gram, rule.excerpt_words) < 1:
        raise ValueError(
            "min_overlap must be above 0 and at most 1, and gram and excerpt_words at least 1"
        )
    tokenized = _tokenize_items(items)
    postings, (word_impacts, total_words) = _build_postings(
        tokenized, rule
    ), _compute_word_impacts(tokenized)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    num_shards = total_words // max_index_words + 1
    results = []
    for shard_id in range(num_shards):
        in_shard = pmod("item", lit(num_shards)) == shard_id
        index = _load_index(
            tokenized.where(in_shard),
            postings.where(in_shard),
            word_impacts.where(in_shard),
        )
        index = docs.sparkSession.sparkContext.broadcast(index)
        results.append(
            map_batches(
                texts,
                partial(_scan_for_leaks, index, rule),
                from_arrow_schema(LEAKS_SCHEMA),
            )
        )
    return reduce(DataFrame.union, results)


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of ``docs`` whose text leaks an item, preserving all columns. IDs may be null or duplicated."""
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), "text", struct("*").alias("doc")
    )
    leaked_keys = broadcast_if_small(
        find_leaks(keyed_docs, items, rule).select("doc_id").distinct()
    )
    return lookup_join(
        keyed_docs.drop("text"), leaked_keys, ["doc_id"], "left_anti"
    ).select("doc.*")


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Deduplicate the items, tokenize them into word hashes and add the surrogate key ``item``."""

    def hash_tokens(col_name: str) -> Column:
        return map_texts(
            col_name,
            lambda texts: hash_alphanumeric_tokens(texts).to_arrow(),
            "array<bigint>",
        ).alias(col_name)

    distinct_items = items.select(
        col("item_id").cast("long"), "question", "answer"
    ).distinct()
    item_key = xxhash64(to_json(struct("*"))).alias("item")
    return checkpoint(
        distinct_items.select(
            item_key, "item_id", hash_tokens("question"), hash_tokens("answer")
        )
    )


def _entries(
    question: np.ndarray, answer: np.ndarray, rule: LeakRule
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield an item's index entries as (words, n-gram width, required number of matching n-grams).

    Every document that `_verify_leak` accepts has the required number of matches for at least one entry.
    """
    item_words = np.concatenate([question, answer])
    if len(question) and len(item_words) >= rule.min_words:
        entry_words = question
        min_matches = max(
            rule.min_overlap * len(question), rule.min_words - len(answer)
        )
        # A very short question matches many documents, so search for the required answer words instead.
        if len(question) < min(rule.gram, rule.min_words):
            entry_words = answer
            min_matches = rule.min_words - len(question)
        width = min(rule.gram, len(entry_words))
        yield entry_words, width, max(
            math.ceil(min_matches / width - wand.TOLERANCE), 1
        )
    width = min(rule.gram, len(item_words))
    for start in range(0, len(item_words) - rule.excerpt_words + 1, CHUNK_WORDS):
        chunk = item_words[
            start : start + CHUNK_WORDS + max(rule.excerpt_words, width) - 1
        ]
        yield chunk, width, max(rule.excerpt_words - width + 1, 1)


def _generate_entries(
    rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        questions, answers = from_list_array(batch["question"]), from_list_array(
            batch["answer"]
        )
        entries = [
            dict(
                zip(
                    ENTRIES_SCHEMA.names,
                    (
                        item,
                        chunk,
                        width,
                        min_ngrams,
                        _hash_ngrams(words, width).view(np.int64),
                    ),
                )
            )
            for row, item in enumerate(batch["item"].to_pylist())
            for chunk, (words, width, min_ngrams) in enumerate(
                _entries(questions.of(row), answers.of(row), rule)
            )
        ]
        yield pa.RecordBatch.from_pylist(entries, ENTRIES_SCHEMA)


def _build_postings(tokenized: DataFrame, rule: LeakRule) -> DataFrame:
    """Build n-gram postings, scaling each entry's impacts so that its lowest-scoring possible leak scores 1."""
    entries = map_batches(
        tokenized, partial(_generate_entries, rule), from_arrow_schema(ENTRIES_SCHEMA)
    )
    postings, _ = _compute_bm25_impacts(
        entries.withColumn("term", explode("terms")).drop("terms")
    )
    chunk_window = Window.partitionBy("item", "chunk")
    unit_impact = col("impact") / col("tf")
    preceding_tf = F.sum("tf").over(chunk_window.orderBy(unit_impact, "term")) - col(
        "tf"
    )
    postings = postings.withColumn(
        "taken", least("tf", greatest(col("needed") - preceding_tf, lit(0)))
    )
    impact = col("impact") / F.sum(col("taken") * unit_impact).over(chunk_window)
    return postings.select("item", "chunk", "width", "term", impact.alias("impact"))


def _compute_word_impacts(tokenized: DataFrame) -> tuple[DataFrame, int]:
    """Return the unigram impacts used to score leaks, per evenly sized item chunk, and the total word count."""
    item_words = tokenized.select("item", concat("question", "answer").alias("words"))
    terms = item_words.select(
        "item", size("words").alias("size"), posexplode("words").alias("place", "term")
    )
    chunk = floor(col("place") * ceil(col("size") / CHUNK_WORDS) / col("size"))
    return _compute_bm25_impacts(terms.select("item", chunk.alias("chunk"), "term"))


def _compute_bm25_impacts(terms: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct rows with ``tf`` and ``impact`` (fraction of the chunk's BM25 score), and the total tf."""
    term_counts = checkpoint(
        terms.groupBy(*terms.columns).agg(F.count("*").alias("tf"))
    )
    num_chunks, total_tf = term_counts.agg(
        count_distinct("item", "chunk"), coalesce(F.sum("tf"), lit(0))
    ).first()

    chunk_window = Window.partitionBy("item", "chunk")
    relative_length = F.sum("tf").over(chunk_window) * num_chunks / max(total_tf, 1)
    idf = log1p((num_chunks - col("df") + 0.5) / (col("df") + 0.5))
    weight = (
        idf * col("tf") * (K1 + 1) / (col("tf") + K1 * (1 - B + B * relative_length))
    )
    doc_frequencies = term_counts.groupBy("term").agg(F.count("*").alias("df"))
    weighted = lookup_join(term_counts, doc_frequencies, ["term"]).withColumn(
        "weight", weight
    )
    impact = col("weight") / F.sum("weight").over(chunk_window)
    return weighted.select(*term_counts.columns, impact.alias("impact")), total_tf


def _load_index(
    tokenized: DataFrame, postings: DataFrame, word_impacts: DataFrame
) -> _IndexShard:
    items = tokenized.toArrow().sort_by("item")
    sort_keys = [("item", "ascending"), ("chunk", "ascending")]
    postings_table = postings.toArrow().sort_by(sort_keys)
    posting_keys = postings_table["item"].to_numpy()
    item_keys = items["item"].to_numpy()
    entries = RaggedArray(
        posting_keys, group_bounds(posting_keys, postings_table["chunk"].to_numpy())
    )
    terms = postings_table["term"].to_numpy().view(np.uint64)
    index = wand.build_index(
        terms, entries.rows, postings_table["impact"].to_numpy(), SLACK_SHARE
    )
    item_of_entry = np.searchsorted(item_keys, posting_keys[entries.bounds[:-1]])
    impacts = (
        word_impacts.select("item", "chunk", "term", "impact")
        .toArrow()
        .sort_by(sort_keys)
    )
    word_bounds = np.append(
        np.searchsorted(impacts["item"].to_numpy(), item_keys), len(impacts)
    )
    return _IndexShard(
        index,
        postings_table["width"].unique().to_pylist(),
        item_of_entry,
        items,
        impacts,
        word_bounds,
    )


def _scan_for_leaks(
    shared: Broadcast, rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index, widths, item_of_entry, items, word_impacts, word_bounds = shared.value
    questions = from_list_array(items["question"])
    answers = from_list_array(items["answer"])
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = hash_alphanumeric_tokens(batch["text"][row_slice])
            rows, entries, _ = wand.search(
                index, _build_queries(words, widths, index["terms"]), 1 - wand.TOLERANCE
            )
            get_ngrams = cache(partial(_distinct_ngrams, words))
            get_passages = cache(partial(_index_passages, words))
            leaks = []
            for row, item in zip(
                *np.divmod(
                    sorted_distinct(rows << 32 | item_of_entry[entries]), 1 << 32
                )
            ):
                leak = _verify_leak(
                    partial(get_ngrams, row), questions.of(item), answers.of(item), rule
                )
                if leak:
                    ids = {
                        "doc_id": batch["doc_id"][row_slice][row].as_py(),
                        "item_id": items["item_id"][item].as_py(),
                    }
                    best_passage = _find_best_passage(
                        *get_passages(row),
                        word_impacts[word_bounds[item] : word_bounds[item + 1]],
                    )
                    leaks.append({**ids, **leak, **best_passage})
            yield pa.RecordBatch.from_pylist(leaks, LEAKS_SCHEMA)


def _build_queries(
    words: RaggedArray, widths: list[int], vocabulary: np.ndarray
) -> RaggedArray:
    """Return each text's distinct indexed n-grams as vocabulary indices."""
    keys = [np.zeros(0, np.int64)]
    for width in widths:
        ngrams = hash_ngrams(words, width)
        term_ids, is_indexed = find(vocabulary, ngrams.values)
        keys.append(ngrams.rows[is_indexed] << 32 | term_ids[is_indexed])
    keys = sorted_distinct(np.concatenate(keys))
    return RaggedArray(
        keys & (1 << 32) - 1, np.searchsorted(keys, np.arange(len(words.bounds)) << 32)
    )


def _index_passages(words: RaggedArray, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct (word, passage) pairs, sorted by word. Passages span two chunks and overlap by half."""
    vocabulary, term_ids = np.unique(words.of(row).view(np.int64), return_inverse=True)
    keys = term_ids << 32 | np.arange(len(term_ids)) // CHUNK_WORDS
    keys = sorted_distinct(np.concatenate([keys, keys[CHUNK_WORDS:] - 1]))
    return vocabulary[keys >> 32], keys & (1 << 32) - 1


def _find_best_passage(
    words: np.ndarray, passages: np.ndarray, word_impacts: pa.Table
) -> dict:
    """Return the top passage score across an item's chunks and the word offset of the first passage to reach it."""
    chunks, terms, impacts = (
        word_impacts[name].to_numpy() for name in ("chunk", "term", "impact")
    )
    starts = np.searchsorted(words, terms)
    counts = np.searchsorted(words, terms, "right") - starts
    best_scores = np.zeros(passages.max() + 1)
    for start, stop in pairwise(group_bounds(chunks)):
        passage_ids = passages[spans(starts[start:stop], counts[start:stop])]
        scores = np.bincount(
            passage_ids,
            np.repeat(impacts[start:stop], counts[start:stop]),
            len(best_scores),
        )
        best_scores = np.maximum(best_scores, scores.round(9))
    return {
        "score": best_scores.max(),
        "first_word": best_scores.argmax() * CHUNK_WORDS,
    }


def _distinct_ngrams(words: RaggedArray, row: int, width: int) -> np.ndarray:
    return sorted_distinct(_hash_ngrams(words.of(row), width))


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    return hash_ngrams(
        RaggedArray(words.view(np.uint64), np.array([0, len(words)])), width
    ).values


def _verify_leak(
    get_doc_ngrams, question: np.ndarray, answer: np.ndarray, rule: LeakRule
) -> dict | None:
    """Return the leak type and the question and answer overlaps, or None if the candidate is a false positive."""

    def count_matches(words: np.ndarray) -> tuple[int, int]:
        """Return the number of matched words and the length of the longest consecutive match."""
        if not len(words):
            return 0, 0
        width = min(rule.gram, len(words))
        is_match = find(get_doc_ngrams(width), _hash_ngrams(words, width))[1]
        return np.count_nonzero(np.convolve(is_match, np.ones(width))), (
            runs(is_match)[1] + width - 1
        ).max(initial=0)

    question_matches, answer_matches = (
        count_matches(part)[0] for part in (question, answer)
    )
    overlaps = [
        count / len(part) if len(part) else None
        for count, part in ((question_matches, question), (answer_matches, answer))
    ]
    has_question, has_answer = (
        (overlap or 0) >= rule.min_overlap for overlap in overlaps
    )
    if has_question and question_matches + answer_matches >= rule.min_words:
        leak_type = "question_and_answer" if has_answer else "question"
    elif count_matches(np.concatenate([question, answer]))[1] >= rule.excerpt_words:
        leak_type = "excerpt"
    else:
        return None
    return {
        "leak": leak_type,
        "question_overlap": overlaps[0],
        "answer_overlap": overlaps[1],
    }
