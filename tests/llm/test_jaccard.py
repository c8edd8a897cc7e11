import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm import crowds
from starloom.llm.jaccard import JoinPlan, drop_near_duplicates, jaccard_join
from starloom.session import create_local_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(sets, percent):
    """Return the set size, connected component and link count for each ID by comparing all pairs."""
    components, link_counts = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(
        sets, 0
    )
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= percent * len(
            sets[left] | sets[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in sets
    )


def make_near_duplicate_corpus(seed):
    """Generate duplicates, near-duplicate clusters, a chain, templates and boilerplate, many near the threshold."""
    rng = random.Random(seed)
    boilerplate = [random_text(rng, 25) for _ in range(4)]
    texts = [
        f"{random_text(rng, rng.randint(1, 90))} {rng.choice(boilerplate)}"
        for _ in range(50)
    ]
    for cluster_size in (2, 3, 5, 8, 30, 60):
        base = f"{random_text(rng, 90)} {rng.choice(boilerplate)}"
        texts += [
            replace_random_words(rng, base, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    chain = random_text(rng, 300).split()
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 220, 8)]
    template = random_text(rng, 80)
    texts += [f"{template} {random_text(rng, rng.randint(1, 28))}" for _ in range(40)]
    texts += [" ".join(rng.sample(boilerplate, 3)) for _ in range(20)] + [
        random_text(rng, 3)
    ] * 25
    ids = [
        *range(len(texts) - 40),
        *(rng.randrange(-(1 << 62), 1 << 62) for _ in range(40)),
    ]
    return dict(zip(rng.sample(ids, len(ids)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "count_links", "plan"),
    [
        (5, 75, True, JoinPlan()),
        (5, 75, False, JoinPlan(block_load=9000)),
        (
            3,
            60,
            True,
            JoinPlan(max_rare=2, fragment_postings=70, max_hot=40, block_load=9000),
        ),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, count_links, plan
):
    corpus = make_near_duplicate_corpus(seed=percent + count_links)
    expected = brute_force_components(
        {doc_id: shingle_set(text, width) for doc_id, text in corpus.items()}, percent
    )
    actual = rows(
        jaccard_join(
            documents(spark, list(corpus.items())), width, percent, count_links, plan
        )
    )
    assert actual == [row[: 3 + count_links] for row in expected]


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(0), 700_000)
    texts = [
        *(None, "", " \t\n"),
        *("One two", "ONE\v two\r\n", "É", "é", "one two"),
        *("a b c d e f g", "a b c d e f g h", "a b c d e f g h i j"),
        *(long_text, long_text + " more"),
    ]
    duplicates = [(None, "one two"), (3, "One two"), (5, "A"), (5, None)]
    docs_df = with_clashing_columns(documents(spark, [*enumerate(texts), *duplicates]))
    expected = brute_force_components(
        {doc_id: shingle_set(text, 5) for doc_id, text in enumerate(texts)}, 75
    )
    assert [row[2] for row in expected] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 8, 10, 11, 11]
    assert rows(jaccard_join(docs_df)) == expected

    deduped_df = drop_near_duplicates(docs_df.filter("doc_id IS NULL OR doc_id < 11"))
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in (0, 1, 2, 3, 5, 6, 7, 8, 10)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.fixture
def link_without_tiles(spark, monkeypatch):
    """Return a function that gets each set's minimum linked ID and link count, failing on any pairwise comparison."""

    def fail_on_compare(tile, percent):
        raise AssertionError("a tile was compared")

    def link_sets(members, count_links):
        sets = create_local_table(
            spark, members, "doc_id long, size long, items array<long>"
        )
        sets = sets.withColumn("probes", crowds.prefix(col("items"), col("size"), 75))
        return rows(
            crowds.link_similar_sets(sets, 75, count_links)
            .groupBy("doc_id")
            .agg(F.min("other"), F.sum("links"))
        )

    monkeypatch.setattr(crowds, "_compare_tile", fail_on_compare)
    return link_sets


@pytest.mark.parametrize("count_links", [True, False])
def test_links_dense_cluster_without_pairwise_comparison(
    link_without_tiles, count_links
):
    members = [(doc_id, 112, [*range(100), 1000 + doc_id]) for doc_id in range(3000)]
    assert link_without_tiles(members, count_links) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]


def test_connects_dissimilar_variants_through_shared_original(link_without_tiles):
    variants = [
        (doc_id, 125, [*range(100), *range(1000 + 25 * doc_id, 1025 + 25 * doc_id)])
        for doc_id in range(2000)
    ]
    linked = link_without_tiles(
        [*variants, (2000, 100, list(range(100)))], count_links=False
    )
    assert [row[:2] for row in linked] == [(doc_id, 0) for doc_id in range(2001)]
