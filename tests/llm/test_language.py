import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm.language import keep_identified, train_languages
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import rows


def contexts_and_bytes(text, order):
    data = (
        b" " * order
        + "".join(
            word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
        ).encode()
    )
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def reference_bits_per_byte(training_texts, text, order):
    """Compute the mean code length byte by byte, using PPM with escape method C and exclusion."""
    tree = defaultdict(Counter)
    for context, byte in (
        pair
        for example in training_texts
        for pair in contexts_and_bytes(example, order)
    ):
        for start in range(order + 1):
            tree[context[start:]][byte] += 1

    def code_length(context, byte):
        probability, excluded = 1.0, set()
        for counts in filter(
            None, (tree[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return -math.log2(probability * counts[byte] / total)
            probability, excluded = probability * len(counts) / total, excluded | set(
                counts
            )
        return -math.log2(probability / (256 - len(excluded)))

    pairs = contexts_and_bytes(text, order)
    return sum(code_length(*pair) for pair in pairs) / len(pairs)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(15)
    return [
        (doc_id, random_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["en", "en", "de", "fi"] * 8)
    ]


@pytest.mark.parametrize("order", [0, 2, 5])
def test_bits_per_byte_matches_reference_ppm(spark, training, order):
    rng = random.Random(16)
    texts = [
        random_text(rng, rng.randint(1, 30), lang) for lang in ["en", "de", "fi"] * 4
    ] + ["Q", "ТЕКСТ, 12 “the” 語"]
    model = train_languages(documents(spark, training), order)
    for text, prediction in (
        documents(spark, list(enumerate(texts)))
        .select("text", model.identify("text"))
        .collect()
    ):
        examples = [example for _, example, lang in training if lang == prediction.lang]
        assert prediction.bits_per_byte == pytest.approx(
            reference_bits_per_byte(examples, text, order)
        )


@pytest.mark.parametrize("max_nodes", [2_000_000, 400])
def test_identifies_held_out_texts_with_whole_or_chunked_trees(
    spark, training, max_nodes
):
    rng = random.Random(17)
    held_out = [
        (i, random_text(rng, 12, lang).upper(), lang)
        for i, lang in enumerate(["en", "de", "fi"] * 60)
    ]
    model = train_languages(documents(spark, training), max_nodes=max_nodes)
    assert sum(len(tree["grams"]) for tree in model.trees.value) <= max_nodes
    predictions = (
        documents(spark, held_out).select("lang", model.identify("text")).collect()
    )
    assert all(
        prediction.lang == lang and 0.9 < prediction.score <= 1
        for lang, prediction in predictions
    )


def test_trees_over_broadcast_limit_keep_all_nodes(spark, training):
    rng = random.Random(20)
    texts = [random_text(rng, 20, lang) for lang in ["en", "de", "fi"] * 2] + [
        "Q",
        "ТЕКСТ, 12 “the” 語",
    ]
    model = train_languages(documents(spark, training), max_nodes=1500)
    for text, prediction in (
        documents(spark, list(enumerate(texts)))
        .select("text", model.identify("text"))
        .collect()
    ):
        examples = [example for _, example, lang in training if lang == prediction.lang]
        assert prediction.bits_per_byte == pytest.approx(
            reference_bits_per_byte(examples, text, model.order)
        )
    node_counts = [
        sum(len(tree["grams"]) for tree in chunk.value)
        for chunk in (model.trees, *model.overflow)
    ]
    assert max(node_counts) <= 1500 < sum(node_counts)


def test_handles_edge_case_rows(spark, training):
    rng = random.Random(18)
    mixed_text = random_text(rng, 100_000, "en") + " " + random_text(rng, 300_000, "fi")
    rejected = [
        (50, None, "xx"),
        (51, "", "xx"),
        (52, "12 — €3 😀", None),
        (53, "Совсем другой язык", None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*training, training[0], *rejected, (None, mixed_text, None)])
    )
    model = train_languages(docs)
    assert model.languages == ("de", "en", "fi")
    predictions = dict(docs.select("doc_id", model.identify("text")).collect())
    assert [tuple(predictions[doc_id]) for doc_id in (50, 51, 52)] == [
        ("und", 0.0, None)
    ] * 3
    assert predictions[None].lang == "fi"

    identified_df = keep_identified(docs, model)
    assert identified_df.columns == docs.columns
    assert rows(identified_df, "doc_id") == [
        (None,),
        (0,),
        *((doc_id,) for doc_id, _, _ in training),
    ]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "same words", "nb"), (2, "same words", "da")])
    model = train_languages(docs)
    assert [
        prediction[:2]
        for (prediction,) in docs.select(model.identify("text")).collect()
    ] == [("da", 0.5)] * 2
    assert keep_identified(docs, model).collect() == []


def test_untrained_model_identifies_nothing_and_drops_only_texts_without_letters(spark):
    model = train_languages(documents(spark, []))
    docs = documents(spark, [(1, "text"), (2, "123"), (3, None)])
    assert {
        prediction.lang
        for (prediction,) in docs.select(model.identify("text")).collect()
    } == {"und"}
    assert rows(keep_identified(docs, model), "doc_id") == [(1,)]
