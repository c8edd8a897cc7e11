"""Validate the text jobs on the sample tables against reference SQL, plain Python or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import __main__ as command_line
from starloom.llm import jobs, jobs_sql
from tests.llm.test_chat import render_chatml
from tests.llm.test_mixing import reference_capped_targets
from tests.llm.test_secret_scan import reference_secret_spans
from tests.llm.test_sharding import has_contiguous_slots
from tests.support import as_multiset, query_folder, rows


def records(data_dir, statement):
    return [
        tuple(row.values()) for row in query_folder(data_dir, statement).to_pylist()
    ]


def normalize_text(text):
    return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(records(sample_dir, "SELECT doc_id, text FROM documents"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["near duplicates", "archived pages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    actual = job(spark, sample_dir).toArrow()
    expected = query_folder(sample_dir, statement)
    assert actual.column_names == expected.column_names
    assert as_multiset(actual) == as_multiset(expected)


def test_every_conversation_is_rendered(spark, sample_dir):
    chats = records(
        sample_dir,
        "SELECT conv_id, list([role, text] ORDER BY turn) FROM conversations GROUP BY 1",
    )
    assert rows(jobs.formatted_chats(spark, sample_dir), "conv_id", "text") == sorted(
        (k, render_chatml(v)) for k, v in chats
    )


def test_source_mix_meets_targets_within_sampling_error(spark, sample_dir, texts):
    sources = dict(records(sample_dir, "SELECT doc_id, source FROM documents"))
    mix_rows = jobs.source_mix(spark, sample_dir).collect()
    assert sorted(row[:2] for row in mix_rows) == [
        (doc_id, len(texts[doc_id].encode().split())) for doc_id in sorted(texts)
    ]
    sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for row in mix_rows:
        fraction = row.target / row.source_size % 1
        sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
        variance[sources[row.doc_id]] += row.size**2 * fraction * (1 - fraction)
    targets = reference_capped_targets(
        sizes,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))},
    )
    assert all(
        row.target == pytest.approx(targets[sources[row.doc_id]]) for row in mix_rows
    )
    assert all(
        row.taken <= 3 * row.size and row.source_size == sizes[sources[row.doc_id]]
        for row in mix_rows
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 3.5 * variance[source] ** 0.5
        for source in sizes
    )


def test_assigns_all_documents_and_resharding_moves_only_to_new_shard(
    spark, sample_dir, texts
):
    assignments = jobs.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert has_contiguous_slots([(row.shard, row.slot) for row in assignments]) and {
        row.shard for row in assignments
    } == set(range(40))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        40
    }


def test_predicts_held_out_quality_labels(spark, sample_dir, texts):
    labels = dict(records(sample_dir, "SELECT doc_id, quality FROM labels"))
    predictions = jobs.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    }
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_predicts_held_out_languages(spark, sample_dir, texts):
    languages = dict(records(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in texts
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_secret_spans_match_reference_scanner(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        kind_counts = Counter(kind for kind, _, _ in reference_secret_spans(text))
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_secret_spans(text)
        )
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
                spans,
            )
        )
    assert rows(jobs.secret_spans(spark, sample_dir)) == sorted(expected)


def test_benchmark_leaks_match_normalized_substring_search(spark, sample_dir, texts):
    items = {
        item_id: normalize_text(text)
        for item_id, text in records(sample_dir, "FROM benchmark")
    }
    corpus = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    expected = sorted(
        (doc_id, item_id)
        for doc_id in corpus
        for item_id in items
        if items[item_id] in corpus[doc_id]
    )
    assert (
        expected
        and rows(jobs.benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [jobs.formatted_chats, jobs.source_mix, jobs.document_shards, jobs.secret_spans],
)
def test_builtin_only_jobs_run_without_python_workers(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert job(spark, small_dir).collect()


def test_job_runs_from_cli(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["document_shards", small_dir, str(tmp_path / "result")])
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(
        jobs.document_shards(spark, small_dir)
    )
