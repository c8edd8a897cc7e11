import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starloom.llm.frames import stored
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_sharding import has_contiguous_slots
from tests.support import rows


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    item_text = random_text(rng, 40)
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [item_text, None]}),
        tmp_path / "benchmark.parquet",
    )
    lang_sources = [("en", "a"), ("de", "b"), ("fi", None)] * 20
    clean = [
        (doc_id, random_text(rng, 150, lang), lang, source)
        for doc_id, (lang, source) in enumerate(lang_sources)
    ]
    clean.append((60, random_text(rng, 150_000), None, "a"))
    unknown_language = [
        (70, None, "en"),
        (71, "", None),
        (72, "12 34", "de"),
        (73, "Совсем другой язык", None),
    ]
    duplicates = [
        clean[5],
        (None, random_text(rng, 50)),
        (80, clean[0][1].upper()),
        (81, replace_random_words(rng, clean[3][1], 2)),
    ]
    contaminated = [(90, f"{random_text(rng, 100)} {item_text}", "en", "a")]
    docs_df = with_clashing_columns(
        documents(spark, clean + unknown_language + duplicates + contaminated)
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        ids_by_stage[name] = Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))

    assert ids_by_stage["language_id"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert ids_by_stage["near_duplicates"] == Counter(
        row[0] for row in clean + contaminated
    )
    assert ids_by_stage["decontamination"] == Counter(row[0] for row in clean)
    assert all(
        ids_by_stage["mixing"][doc_id] in ((0, 1) if source == "a" else (3,))
        for doc_id, _, _, source in clean
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs_df.columns == [*columns, "shard", "slot"] and has_contiguous_slots(
        rows(docs_df, "shard", "slot")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": ["A made-up item."]}),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
