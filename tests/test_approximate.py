"""Tests for approximate algorithms and ML models against brute-force results or held-out data."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starloom.catalog import VALUES_SCHEMA
from starloom.jobs import (
    common_sql,
    profiling,
    shop,
    shop_sql,
    upkeep_sql,
    vectors,
    vectors_sql,
)
from starloom.search.classifier import CellClassifier
from starloom.search.clusters import cluster_vectors
from starloom.search.cooccurrence import frequent_pairs
from starloom.search.nearest import rank_values
from starloom.search.product_vectors import mean_vectors
from starloom.search.similar import find_similar_sets
from starloom.search.suggestions import missing_links
from starloom.search.synonyms import find_synonym_groups
from starloom.session import checkpoint, create_local_table
from starloom.spec import WORKWEAR
from tests.support import query_folder, random_vectors, rows, tagged_catalog


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def records(data_dir, query):
    return [tuple(row.values()) for row in query_folder(data_dir, query).to_pylist()]


def normalize_rows(matrix):
    matrix = np.asarray(matrix, dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_values_df(spark, matrix):
    return create_local_table(
        spark,
        [("tags", n, None, row.tolist()) for n, row in enumerate(matrix)],
        VALUES_SCHEMA,
    )


def test_approx_column_profile_is_within_error_bounds(spark, data_dir):
    unpivot_sql = common_sql.cells("catalog_rows", common_sql.SOURCE_COLUMNS)
    columns = dict(
        records(data_dir, f"SELECT attribute, list(cell) FROM {unpivot_sql} GROUP BY 1")
    )
    profiles = profiling.approx_column_profile(spark, data_dir).collect()
    assert len(profiles) == len(columns)
    for name, non_null_count, distinct_count, *quantiles in profiles:
        cells = [cell for cell in columns[name] if cell is not None]
        lengths = np.array([len(cell) for cell in cells])
        assert non_null_count == len(cells)
        assert distinct_count == pytest.approx(len(set(cells)), rel=0.03)
        for probability, length in zip((0.5, 0.99), quantiles):
            if cells:
                assert (
                    (lengths < length).mean() - 0.005
                    <= probability
                    <= (lengths <= length).mean() + 0.005
                )
            else:
                assert length is None


def test_approx_frequent_values_finds_all_heavy_hitters(spark, data_dir):
    counts = Counter(
        records(
            data_dir,
            f"SELECT attribute, value FROM {common_sql.tokens('catalog_rows')}",
        )
    )
    totals = Counter(attribute for attribute, _ in counts.elements())
    actual = profiling.approx_frequent_values(spark, data_dir).collect()
    assert {
        token for token, count in counts.items() if count >= totals[token[0]] / 100
    } <= {row[:2] for row in actual}
    for attribute, value, estimate, total in actual:
        assert total == totals[attribute]
        assert (
            counts[attribute, value]
            >= total / 200
            >= abs(estimate - counts[attribute, value])
        )


def test_indexed_nearest_neighbour_search_has_high_recall(spark, data_dir):
    scores = defaultdict(dict)
    for search, attribute, value_id, _, score in records(
        data_dir, f"FROM {vectors_sql.SEARCH_SCORES}"
    ):
        scores[search][attribute, value_id] = score
    actual = vectors.nearest_values_indexed(spark, data_dir).collect()
    assert Counter(row.search_id for row in actual) == {
        search: min(5, len(exact)) for search, exact in scores.items()
    }
    assert all(
        row.similarity == pytest.approx(scores[row.search_id][row[2:4]], abs=2e-6)
        for row in actual
    )
    fifth_best = {
        search: sorted(exact.values())[-5:][0] for search, exact in scores.items()
    }
    assert (
        np.mean([row.similarity >= fifth_best[row.search_id] - 1e-6 for row in actual])
        >= 0.95
    )


def test_rank_values_is_exact_above_broadcast_threshold(spark):
    embeddings = random_vectors(60, seed=1)
    queries = random_vectors(12, seed=2)
    searches_df = make_values_df(spark, queries).selectExpr(
        "id AS search_id", "attribute", "embedding"
    )
    candidates_df = make_values_df(spark, embeddings).withColumnRenamed(
        "id", "value_id"
    )
    ranked_df = rank_values(
        searches_df, candidates_df, 3, broadcast_searches=5, block_rows=7
    )
    top_k = np.argsort(-normalize_rows(queries) @ normalize_rows(embeddings).T, axis=1)[
        :, :3
    ]
    assert rows(ranked_df, "search_id", "rank", "value_id") == [
        (s, r + 1, v) for (s, r), v in np.ndenumerate(top_k)
    ]


def assert_groups_match_close_pairs(groups: dict, ids: list, matrix) -> None:
    """Assert that no group spans connected components and at least 95% of similar pairs share a group."""
    is_similar = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    reachable = is_similar.astype(np.float32)
    for _ in range(10):
        reachable = np.sign(reachable @ reachable)
    labels = np.array([groups[value_id][0] for value_id in ids])
    same_group = labels[:, None] == labels
    assert reachable[same_group].all()
    assert [groups[value_id] for value_id in ids] == [
        (np.array(ids)[row].min(), row.sum()) for row in same_group
    ]
    similar_pairs = np.triu(is_similar, 1)
    assert same_group[similar_pairs].sum() >= 0.95 * similar_pairs.sum()


def test_synonym_groups_approximate_connected_components(spark, data_dir):
    groups = defaultdict(dict)
    for attribute, value_id, *group in vectors.value_synonym_groups(
        spark, data_dir
    ).collect():
        groups[attribute][value_id] = tuple(group)
    query = f"SELECT attribute, list(id), list(embedding) FROM stored_values WHERE {common_sql.IS_VALID_EMBEDDING} GROUP BY 1"
    for attribute, ids, matrix in records(data_dir, query):
        assert sorted(groups[attribute]) == sorted(ids)
        assert_groups_match_close_pairs(groups[attribute], ids, matrix)


@pytest.mark.parametrize("near_copies", [0, 200])
def test_lsh_synonym_search_finds_pairs_near_threshold(spark, near_copies):
    base = random_vectors(200, seed=3)
    near_duplicates = base[0] + 0.1 * random_vectors(near_copies, seed=5)
    matrix = np.vstack(
        [base, base + 0.43 * random_vectors(200, seed=4), near_duplicates, base[:3]]
    )
    groups_df = find_synonym_groups(make_values_df(spark, matrix), part_rows=64)
    groups = {row.value_id: row[2:] for row in groups_df.collect()}
    assert_groups_match_close_pairs(groups, list(range(len(matrix))), matrix)
    assert np.mean([groups[n] == groups[n + 200] for n in range(200)]) > 0.9


def reference_kmeans_cost(points, k):
    centroids = points[np.random.default_rng(0).choice(len(points), k, replace=False)]
    for _ in range(50):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_clustering_cost_is_comparable_to_reference_kmeans(spark, sample_dir, tmp_path):
    query = f"FROM stored_values SELECT id, embedding WHERE attribute LIKE '%attributes' AND {common_sql.IS_VALID_EMBEDDING}"
    ids, matrix = zip(*sorted(records(sample_dir, query)))
    actual_ids, labels, distances = map(
        np.array, zip(*rows(vectors.cluster_values(spark, sample_dir, str(tmp_path))))
    )
    points = normalize_rows(matrix)
    assert tuple(actual_ids) == ids and set(labels) == set(range(16))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(16)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(ids)), labels])
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert np.square(distances).sum() <= 1.05 * reference_kmeans_cost(points, 16)
    assert np.allclose(
        [
            mean
            for _, _, mean in rows(spark.read.parquet(str(tmp_path / "cluster_means")))
        ],
        centroids,
    )


@pytest.mark.parametrize("directions", [0, 1, 5, 8])
def test_assigns_one_cluster_per_distinct_direction_up_to_k(spark, directions):
    distinct = random_vectors(directions, seed=6)
    members_df, _ = cluster_vectors(
        make_values_df(
            spark, np.vstack([distinct, 2 * distinct, *[distinct[:1]] * 30])
        ),
        k=8,
    )
    assert rows(members_df.select("cluster").distinct()) == [
        (n,) for n in range(directions)
    ]
    assert members_df.filter("distance > 1e-6").isEmpty()


def assert_nearly_exact(actual, exact):
    actual_scores = {(product, rank): score for product, rank, _, score in actual}
    assert (
        exact
        and np.mean([actual_scores.get(row[:2]) == row[3] for row in exact]) >= 0.95
    )
    exact_scores = {row[:2]: row[3] for row in exact}
    assert all(score <= exact_scores[key] for key, score in actual_scores.items())


def test_similar_products_has_high_recall(spark, sample_dir):
    exact = records(sample_dir, shop_sql.EXACT_SIMILAR_PRODUCTS)
    assert_nearly_exact(rows(shop.similar_products(spark, sample_dir)), exact)


@pytest.fixture(scope="module")
def baskets():
    """Return value sets by product ID, covering duplicates, near-duplicates, unrelated sets and very large sets."""
    rng, template = random.Random(7), set(range(12))
    sets = [template] * 60
    sets += [
        template - {rng.randrange(12)} | {rng.randrange(12, 90)} for _ in range(120)
    ]
    sets += [set(rng.sample(range(90), 9)) for _ in range(40)]
    sets += [set(rng.sample(range(60), size)) for size in (55, 54, 52, 50, 50, 45)]
    sets += [set(range(size)) for size in (18, 21)]
    rng.shuffle(sets)
    return dict(enumerate(sets))


def test_similarity_search_handles_duplicates_skew_and_large_baskets(spark, baskets):
    def jaccard(a, b):
        return len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b])

    exact = []
    for product in baskets:
        ranked = sorted(
            (-jaccard(product, other), other) for other in baskets if other != product
        )
        exact += [
            (product, rank, other, -neg_sim)
            for rank, (neg_sim, other) in enumerate(ranked[:5], 1)
            if -neg_sim >= 0.7
        ]
    actual = rows(
        find_similar_sets(
            checkpoint(tagged_catalog(spark, baskets).memberships()), part_rows=25
        )
    )
    assert all(
        product != other and score == jaccard(product, other)
        for product, _, other, score in actual
    )
    assert len({(product, other) for product, _, other, _ in actual}) == len(actual)
    assert_nearly_exact(actual, exact)
    large_basket_ids = {
        product for product, basket in baskets.items() if len(basket) > 20
    }
    assert [row for row in actual if row[0] in large_basket_ids] == [
        row for row in exact if row[0] in large_basket_ids
    ]


def test_similarity_search_finds_top_matches_across_split_buckets(spark):
    """All products are similar, but each is most similar to the two that share a rare value with it."""
    num_products = 600
    ring = {
        n: {*range(30), 100 + n, 100 + (n + 1) % num_products}
        for n in range(num_products)
    }
    similar_df = find_similar_sets(
        checkpoint(tagged_catalog(spark, ring).memberships()), k=3, part_rows=8
    )
    assert rows(similar_df, "product_id", "similarity") == [
        (n, s) for n in ring for s in (30 / 34, 31 / 33, 31 / 33)
    ]


def test_pair_counts_are_exact_for_large_baskets(spark, baskets):
    counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    pairs_df = frequent_pairs(tagged_catalog(spark, baskets), max_basket=15)
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 5)
    assert rows(pairs_df, "value_id_a", "value_id_b", "products") == expected


def test_mean_vectors_are_exact_for_large_baskets(spark, baskets):
    matrix = random_vectors(90, seed=8)
    actual = rows(mean_vectors(tagged_catalog(spark, baskets, matrix), max_basket=15))
    assert [row[:2] for row in actual] == [
        (product, len(basket)) for product, basket in baskets.items()
    ]
    assert np.allclose(
        [row[2] for row in actual],
        [matrix[list(b)].mean(axis=0, dtype=float) for b in baskets.values()],
    )


def test_missing_link_suggestions_outperform_popularity_baseline(spark, sample_dir):
    linked = defaultdict(set)
    for product, attribute, value_id, _ in records(
        sample_dir, f"FROM {common_sql.PRODUCT_VALUES}"
    ):
        linked[product].add((attribute, value_id))
    missing_links_sql = f"""SELECT product_id, attribute, id FROM ({upkeep_sql.RECONCILE_LINKS})
        JOIN stored_values USING (attribute, value) WHERE problem = 'missing'"""
    ground_truth = set(records(sample_dir, missing_links_sql))
    popularity = Counter(
        value
        for values in linked.values()
        for value in values
        if value[0] in WORKWEAR.multi_valued
    )
    ranking = sorted(popularity, key=lambda value: (-popularity[value], value))
    baseline = {
        (p, *value)
        for p in linked
        for value in [value for value in ranking if value not in linked[p]][:3]
    }

    actual = rows(shop.suggest_missing_links(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (product, rank) for product in sorted(linked) for rank in (1, 2, 3)
    ]
    assert all(
        row[2:4] in popularity and row[2:4] not in linked[row[0]] for row in actual
    )
    assert (
        len({(row[0], *row[2:4]) for row in actual} & ground_truth)
        >= 2.5 * len(baseline & ground_truth)
        > 0
    )


def test_type_predictions_outperform_majority_baseline_on_unseen_keys(
    spark, sample_dir, tmp_path
):
    stored = records(
        sample_dir, f"SELECT {WORKWEAR.key}, product_type FROM stored_products"
    )
    majority_label = Counter(label for _, label in stored if label).most_common(1)[0][0]
    predictions = shop.predict_product_type(spark, sample_dir, str(tmp_path)).collect()
    unseen = [
        row
        for row in predictions
        if row.given_type and row.product_key not in dict(stored)
    ]
    accuracy = np.mean([row.predicted_type == row.given_type for row in unseen])
    baseline = np.mean([row.given_type == majority_label for row in unseen])
    assert accuracy > baseline + 0.3
    assert all(row.predicted_type and 0 <= row.confidence <= 1 for row in predictions)
    metrics = json.loads(
        (tmp_path / "product_type_model" / "evaluation.json").read_text()
    )
    assert metrics == pytest.approx(
        {"products": len(unseen), "accuracy": accuracy, "baseline": baseline}
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["Boot", "Boot", "Cap"], ["Boot", "Cap"]),
        ([" Cap", None, ""], ["Cap", "Cap"]),
        (["nan"] * 3, [None, None]),
    ],
)
def test_reloaded_classifier_handles_null_features(spark, tmp_path, labels, expected):
    train_df = create_local_table(
        spark, list(zip(labels, ["sole", "sole", "peak"])), "kind string, name string"
    )
    CellClassifier.train(train_df, "kind", ["name"]).save(spark, str(tmp_path))
    unlabelled_df = create_local_table(spark, [(None,), ("peak",)], "name string")
    predictions_df = CellClassifier.load(spark, str(tmp_path)).predict(unlabelled_df)
    assert [label for _, label in rows(predictions_df, "name", "predicted")] == expected


def test_classifier_learns_hundreds_of_rare_classes(spark):
    train_df = spark.range(6001).selectExpr(
        "'type ' || id % 600 AS kind", "'plain work model' || id % 600 AS name"
    )
    classifier = CellClassifier.train(train_df, "kind", ["name"])
    assert classifier.evaluate(classifier.predict(train_df), "kind")["accuracy"] == 1


def test_suggests_links_for_product_with_all_popular_values(spark):
    baskets = {0: set(range(100))} | {
        1 + n: {*range(10 * n, 10 * n + 10), *range(100 + n, 130, 10)}
        for n in range(10)
    }
    suggestions_df = missing_links(tagged_catalog(spark, baskets), ["tags"]).filter(
        "product_id = 0"
    )
    assert rows(suggestions_df, "rank", "value_id") == [(1, 100), (2, 101), (3, 102)]
