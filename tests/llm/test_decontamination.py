"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import wand
from starloom.llm.decontamination import LeakRule, drop_leaks, find_leaks, split_items
from starloom.llm.texts import RaggedArray, lengths_to_bounds
from starloom.session import create_local_table
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.3, 2.0, 4.5])
@pytest.mark.parametrize("slack_share", [0, 0.5, 0.99])
def test_block_max_wand_matches_exhaustive_scoring(threshold, slack_share, monkeypatch):
    monkeypatch.setattr(wand, "MAX_CURSORS", 2000)
    rng = np.random.default_rng(12)
    impacts = rng.random((80, 150)) * (
        rng.random((80, 150)) < np.linspace(0.6, 0.02, 80)[:, None]
    )
    impacts[:, 0] += 0.01
    query_terms = rng.random((300, 80)) < rng.random((300, 1)) * 0.3
    index = wand.build_index(
        *np.nonzero(impacts), impacts[impacts > 0], slack_share * threshold
    )
    queries, entries, scores = wand.search(
        index,
        RaggedArray(np.nonzero(query_terms)[1], lengths_to_bounds(query_terms.sum(1))),
        threshold,
    )
    exact_scores = query_terms @ impacts
    assert sorted(zip(queries, entries)) == sorted(
        zip(*np.nonzero(exact_scores >= threshold))
    )
    assert len(scores) and scores == pytest.approx(exact_scores[queries, entries])


@pytest.mark.parametrize("max_index_words", [1_000_000, 1000])
def test_detects_exact_and_perturbed_leaks_without_false_positives(
    spark, max_index_words
):
    rng = random.Random(13)
    items = [
        (item_id, random_text(rng, rng.randint(20, 50)), random_text(rng, 6))
        for item_id in range(40)
    ] + [(40, random_text(rng, 500), "x")]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited_words = [
        "changed" if i % 12 == 5 else word for i, word in enumerate(items[3][1].split())
    ]
    injected_leaks = {
        **{
            (100 + item_id, item_id, "question_and_answer"): text
            for item_id, text in enumerate(item_texts)
        },
        (1, 1, "question_and_answer"): " ,\n".join(item_texts[1].upper().split()),
        (2, 2, "question"): items[2][1],
        (3, 3, "question_and_answer"): " ".join([*edited_words, items[3][2]]),
        (
            4,
            4,
            "question_and_answer",
        ): f"{items[4][2]} {random_text(rng, 400)} {items[4][1]}",
        (5, 40, "excerpt"): " ".join(item_texts[40].split()[205:255]),
    }
    docs = [
        (
            doc_id,
            f"{random_text(rng, rng.randint(0, 300))} {text} {random_text(rng, doc_id % 3 * 40)}",
        )
        for (doc_id, _, _), text in injected_leaks.items()
    ]
    docs += [
        (200 + i, " ".join(rng.sample(text.split(), len(text.split()))))
        for i, text in enumerate(item_texts)
    ]
    docs += [(300 + i, random_text(rng, 500)) for i in range(100)]
    leaks_df = find_leaks(
        documents(spark, docs),
        create_local_table(spark, items, ITEMS_SCHEMA),
        max_index_words=max_index_words,
    )
    assert rows(leaks_df, "doc_id", "item_id", "leak") == sorted(injected_leaks)


def reference_leak_check(text, question, answer, rule):
    """Apply the leak rule to one document and one item by brute force, without an index."""

    def compute_overlap(words):
        width = min(rule.gram, len(words))
        covered, run_length, longest_match = set(), 0, 0
        for start in range(len(words) - width + 1 if words else 0):
            run_length = (
                run_length + 1
                if f" {' '.join(words[start : start + width])} " in f" {text} "
                else 0
            )
            if run_length:
                covered.update(range(start, start + width))
                longest_match = max(longest_match, run_length + width - 1)
        return (
            len(covered),
            bool(words) and len(covered) / len(words) >= rule.min_overlap,
            longest_match,
        )

    (question_hits, has_question, _), (answer_hits, has_answer, _) = compute_overlap(
        question
    ), compute_overlap(answer)
    if has_question and question_hits + answer_hits >= rule.min_words:
        return "question_and_answer" if has_answer else "question"
    return (
        "excerpt"
        if compute_overlap(question + answer)[2] >= rule.excerpt_words
        else None
    )


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(gram=6, min_overlap=0.3, min_words=3, excerpt_words=5)],
)
def test_excerpt_and_scattered_quote_detection_matches_brute_force(spark, rule):
    rng = random.Random(19)

    def make_words(count):
        return random_text(rng, count).replace(".", "").split()

    lengths = [
        (8, 24),
        (9, 50),
        (2, 9),
        (3, 0),
        (5, 3),
        (0, 20),
        (13, 0),
        (27, 6),
        (50, 9),
        (90, 20),
    ]
    items = [
        (make_words(question_len), make_words(answer_len))
        for question_len, answer_len in lengths
    ] + [(["one", "two"] * 20, make_words(9))]
    item_words = [question + answer for question, answer in items]
    excerpts = [
        words[start : start + 13]
        for words in item_words
        for start in range(len(words) - 12)
    ]
    quotes = (
        excerpts
        + [excerpt[:12] for excerpt in excerpts]
        + [question for question, _ in items]
    )
    for words in item_words:
        for stop, step in ((5, 1), (10, 1), (len(words) * 2 // 3, 4), (len(words), 4)):
            quotes.append(
                [
                    word
                    for start in range(0, stop, step)
                    for word in words[start : start + 4] + make_words(70)
                ]
            )
    texts = [
        " ".join(make_words(rng.randint(0, 70)) + quote + make_words(rng.randint(0, 9)))
        for quote in quotes + item_words
    ]
    expected = [
        (doc_id, item_id, leak)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (leak := reference_leak_check(text, *item, rule))
    ]
    contaminated_ids = {doc_id for doc_id, _, _ in expected}
    assert contaminated_ids >= set(range(len(excerpts)))

    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = create_local_table(
        spark,
        [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    assert (
        rows(find_leaks(docs_df, benchmark_df, rule), "doc_id", "item_id", "leak")
        == expected
    )
    clean = [
        (doc_id,) for doc_id in range(len(texts)) if doc_id not in contaminated_ids
    ]
    assert rows(drop_leaks(docs_df, benchmark_df, rule), "doc_id") == clean


def test_score_is_normalized_by_item_bm25_self_score(spark):
    questions = [
        "the sum of the angles of a flat triangle is what",
        "the capital of peru",
        "a b c d e",
    ]
    items_df = create_local_table(
        spark,
        [(item_id, question, None) for item_id, question in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    words = [question.split() for question in questions]
    weights = {}
    for term, term_freq in Counter(words[0]).items():
        doc_freq = sum(term in other for other in words)
        saturation = (
            term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words[0]) / (20 / 3)))
        )
        weights[term] = (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
        )
    leak = find_leaks(
        documents(spark, [(7, "The sum of the angles of a flat triangle")]), items_df
    ).first()
    assert leak.score == pytest.approx(
        1 - (weights["is"] + weights["what"]) / sum(weights.values())
    )
    assert (leak.question_overlap, leak.answer_overlap) == (pytest.approx(9 / 11), None)


def test_handles_edge_case_rows(spark):
    rng = random.Random(14)
    question = random_text(rng, 20)
    items = [
        (1, question, None),
        (1, question, None),
        (2, None, None),
        (3, "", ""),
        (None, "yes", "no"),
    ]
    items = with_clashing_columns(create_local_table(spark, items, ITEMS_SCHEMA))
    clean = [
        (1, None),
        (2, ""),
        (3, "yes no"),
        (None, "clean"),
        (4, "shares only its id"),
    ]
    contaminated = [
        (None, question),
        (4, question),
        (4, question),
        (5, f"{random_text(rng, 300_000)} {question}"),
    ]
    docs_df = with_clashing_columns(documents(spark, clean + contaminated))
    assert rows(find_leaks(docs_df, items), "doc_id", "item_id") == [
        (None, 1),
        (4, 1),
        (4, 1),
        (5, 1),
    ]
    clean_df = drop_leaks(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert Counter(rows(clean_df, "doc_id", "text")) == Counter(clean)


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    assert (
        find_leaks(
            documents(spark, [(1, "some text")]),
            create_local_table(spark, [], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_leaks(
            documents(spark, []),
            create_local_table(spark, [(1, "why", "so")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = [
        (1, "It is 3.5 m. How far?\nÜber one mile. "),
        (2, "One sentence."),
        (3, None),
    ]
    assert rows(
        split_items(create_local_table(spark, texts, "item_id bigint, text string"))
    ) == [
        (1, "It is 3.5 m. How far?", "\nÜber one mile. "),
        (2, "One sentence.", ""),
        (3, None, None),
    ]
