import random
import re
from itertools import groupby

import pytest

from starloom.llm.spotsigs import SpotSigsConfig, compare_texts, cluster_near_duplicates
from starloom.session import create_local_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_jaccard import brute_force_components, make_near_duplicate_corpus
from tests.support import rows


def signatures(text, config=SpotSigsConfig()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(config.anchors.split())
    stop_words = {*config.anchors.split(), *config.stop_words.split()}
    sigs = set()
    for pos, word in enumerate(words):
        content_words = (
            [token for token in words[pos : pos + 60] if token not in stop_words]
            if word in anchors
            else []
        )
        if chain := content_words[config.distance - 1 :: config.distance][
            : config.length
        ]:
            sigs.add((word, *chain))
    anchorless_runs = [
        list(group)
        for is_anchor, group in groupby(words, anchors.__contains__)
        if not is_anchor
    ]
    for run in anchorless_runs if len(sigs) >= config.min_chains else [words]:
        if len(run) >= config.long_stretch or 2 * len(run) > len(words):
            starts = range(max(len(run) - config.length, 1))
            sigs |= {tuple(run[start : start + config.length + 1]) for start in starts}
    return sigs


@pytest.mark.parametrize(
    ("rule", "percent"),
    [(SpotSigsConfig(), 1), (SpotSigsConfig(distance=2, length=3), 60)],
)
def test_similarity_is_signature_jaccard_or_zero_below_threshold(spark, rule, percent):
    rng = random.Random(2)
    texts = [
        random_text(rng, rng.randint(30, 200), rng.choice(["en", "de", "fi"]))
        for _ in range(60)
    ]
    long_text = random_text(rng, 200_000)
    pairs = [
        (text, replace_random_words(rng, text, rng.randint(0, 20))) for text in texts
    ]
    pairs += [(text, text[: len(text) * 2 // 3]) for text in texts] + list(
        zip(texts, texts[1:])
    )
    pairs += [
        (None, None),
        (None, ""),
        ("", "word"),
        ("the", "the"),
        ("?!", "the of"),
        (long_text, long_text[9000:]),
    ]
    pairs_df = with_clashing_columns(
        create_local_table(spark, pairs * 2, "text string, later string")
    )

    results = compare_texts(pairs_df, "text", ["later"], percent, rule).collect()
    assert len(results) == 2 * len(pairs)
    for row in results[: len(pairs)]:
        left_sigs = signatures(row.text, rule)
        right_sigs = signatures(row.later, rule)
        jaccard = (
            len(left_sigs & right_sigs) / len(left_sigs | right_sigs)
            if left_sigs | right_sigs
            else 1.0
        )
        assert row.likeness.later == pytest.approx(
            jaccard if 100 * jaccard >= percent else 0
        )
        assert len(row.fingerprints.text) == 12 * len(left_sigs)
        assert (row.fingerprints.text == row.fingerprints.later) == (
            left_sigs == right_sigs
        )


def test_fingerprint_ignores_navigation_menus_case_and_punctuation(spark):
    article = "The council has approved a new bridge over the river Ouse."
    with_boilerplate = (
        f"Home | News | Sport\n“{article.upper()}” Share — Print — Subscribe"
    )
    pair_df = create_local_table(
        spark, [(article, with_boilerplate)], "text string, framed string"
    )
    assert compare_texts(pair_df, "text", ["framed"], 75).first().likeness.framed == 1


def test_shared_footer_does_not_dominate_fingerprint_of_texts_without_anchors(spark):
    # Both footers are synthetic.
    short = "Under the Open Licence."
    long = "This is free text, and the owner has given a licence to copy."
    rng = random.Random(4)
    cases = [
        (5, short),
        (255, short),
        (30, long),
        (559, long),
        (60, random_text(rng, 150)),
    ]
    pairs = [
        tuple(f"{random_text(rng, word_count, 'fi')}\n{footer}" for _ in range(2))
        for word_count, footer in cases
    ]
    pairs_df = create_local_table(spark, pairs, "text string, other string")
    for row in compare_texts(pairs_df, "text", ["other"], 1).collect():
        assert row.likeness.other < 0.3
        assert len(row.fingerprints.text) == 12 * len(signatures(row.text))


def test_clusters_match_brute_force(spark):
    corpus = {**make_near_duplicate_corpus(seed=3), 1000: None, 1001: "", 1002: ""}
    docs = documents(spark, [*corpus.items(), (0, corpus[0]), (None, corpus[1])])
    expected = brute_force_components(
        {doc_id: signatures(text) for doc_id, text in corpus.items()}, 75
    )
    assert rows(cluster_near_duplicates(with_clashing_columns(docs))) == [
        row[:3] for row in expected
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert compare_texts(documents(spark, []), "text", ["source"], 75).collect() == []
