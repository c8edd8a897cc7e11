import math
import random
from collections import Counter

import pytest

from starloom.llm.mixing import mix_sources, repetition_rates
from starloom.operators import joins
from starloom.session import session_settings
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import rows


def reference_capped_targets(sizes, weights):
    """Allocate the total size by weight, redistributing any excess until no target exceeds 3x its source's size."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_targets_apply_weights_in_source_order_and_redistribute_excess(spark):
    rng = random.Random(4)
    sources = [*sorted([f"s{i}" for i in range(200)] + ["Z", "é", "～", "😀"]), None]
    sizes = {source: int(rng.paretovariate(0.7)) % 3000 for source in sources} | {
        "s7": 0
    }
    docs = documents(
        spark,
        [
            (doc_id, "w " * sizes[source], None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(rows(repetition_rates(docs, (5, 2, 1)), "source", "target"))
    assert actual == pytest.approx(
        reference_capped_targets(
            sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
        )
    )


def test_repeats_documents_by_rate_regardless_of_join_strategy(spark, monkeypatch):
    counts = {"web": 9000, "books": 2000, "code": 300, "spam": 700}
    doc_sources = list(Counter(counts).elements())
    docs = documents(
        spark,
        [
            (doc_id, "two words", None, source)
            for doc_id, source in enumerate(doc_sources)
        ],
    )
    weights = {"web": 3, "books": 2, "code": 5}
    rates = {"web": 0.74, "books": 2.22, "code": 3.0, "spam": 0.0}
    assert dict(
        rows(repetition_rates(docs, weights), "source", "rate")
    ) == pytest.approx(rates)

    mixed_rows = rows(mix_sources(docs, weights), "doc_id")
    copies = Counter(doc_id for (doc_id,) in mixed_rows)
    assert all(
        math.floor(rates[s]) <= copies[doc_id] <= math.ceil(rates[s])
        for doc_id, s in enumerate(doc_sources)
    )
    for source, sampled_count in Counter(
        doc_sources[doc_id] for (doc_id,) in mixed_rows
    ).items():
        assert sampled_count == pytest.approx(rates[source] * counts[source], rel=0.02)

    assert rows(mix_sources(docs, weights, seed=1), "doc_id") != mixed_rows
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(mix_sources(docs.repartition(5), weights), "doc_id") == mixed_rows


def test_handles_edge_case_rows(spark):
    long_text = "word " * 299_995
    input_rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (None, "x"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*input_rows, (5, " \n", None, "wordless")])
    )
    assert rows(
        repetition_rates(docs, [1], share=2), "source", "source_size", "rate"
    ) == [
        (None, 300_000, 2.0),
        ("wordless", 0, 0.0),
    ]
    mixed_df = mix_sources(docs, [1], share=5)
    assert mixed_df.columns == docs.columns
    assert Counter(rows(mixed_df, "doc_id", "text")) == Counter(input_rows * 3)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mix_sources(documents(spark, []), (5, 2, 1)).collect() == []
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"web": -1})
