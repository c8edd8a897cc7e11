import random

import numpy as np
import pytest

from starloom.llm import quality
from starloom.llm.quality import train_quality_model
from starloom.session import create_local_table
from tests.llm.corpus import documents, random_text, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, label int"


def corrupt_text(rng, text):
    """Corrupt the text to create a synthetic low-quality example."""
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            f"{words[0]} " * len(words),
        ]
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(5)
    texts = [
        random_text(rng, rng.randint(20, 300), rng.choice(["en", "de"]))
        for _ in range(600)
    ]
    return [
        (i, text, 1) if i % 4 else (i, corrupt_text(rng, text), 0)
        for i, text in enumerate(texts)
    ]


def test_held_out_scores_are_accurate_and_match_brute_force_knn(spark, labelled):
    docs = documents(spark, [row[:2] for row in labelled])
    labels_df = create_local_table(
        spark, [(doc_id, label) for doc_id, _, label in labelled[:400]], LABELS_SCHEMA
    )
    model = train_quality_model(docs, labels_df, max_examples=300)
    scored = sorted(
        docs.select("doc_id", model.score("text"), model.embed("text")).collect()
    )
    assert (
        np.mean([(row[1] >= 0.5) == labelled[row.doc_id][2] for row in scored[400:]])
        >= 0.98
    )

    train_vectors = model.space.value["vectors"]
    train_labels = model.space.value["labels"]
    assert train_vectors.shape == (300, quality.DIMENSIONS)
    for _, score, vector in scored[400:]:
        cosines = np.array(
            [np.dot(train_vector, vector) for train_vector in train_vectors]
        )
        knn_mask = cosines >= sorted(cosines)[-quality.NEIGHBOURS] - 1e-9
        assert score == pytest.approx(
            np.average(
                train_labels[knn_mask],
                weights=cosines[knn_mask] ** quality.SIMILARITY_EXPONENT,
            ),
            abs=1e-8,
        )


def test_handles_edge_case_rows(spark):
    duplicates = [(doc_id, "the same text") for doc_id in range(30)]
    edge_cases = [
        (30, None),
        (31, ""),
        (None, "the same text"),
        (0, "the same text"),
        (32, "the same text " * 200_000),
    ]
    docs = with_clashing_columns(documents(spark, duplicates + edge_cases))
    labels = [
        *((doc_id, int(doc_id < 6)) for doc_id in range(30)),
        (0, 1),
        (31, None),
        (None, 1),
        (99, 1),
    ]
    model = train_quality_model(docs, create_local_table(spark, labels, LABELS_SCHEMA))
    # All 30 examples tie, so they all count as neighbours. Texts without words get the same mean label.
    assert [
        score for (score,) in docs.select(model.score("text")).collect()
    ] == pytest.approx([0.2] * 35)


def test_score_defaults_to_half_without_training_examples(spark):
    model = train_quality_model(
        documents(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert documents(spark, []).select(model.score("text")).collect() == []
    assert (
        documents(spark, [(1, "some text")]).select(model.score("text")).first()[0]
        == 0.5
    )
