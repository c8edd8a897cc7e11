"""Tests for text encoders and embedding jobs."""

import os
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from starloom.catalog import VALUES_SCHEMA
from starloom.encoders import (
    HashingEncoder,
    OnnxEncoder,
    SentenceEncoder,
    create_encoder,
)
from starloom.errors import EncoderUnavailableError
from starloom.functions.vectors import DIMENSIONS
from starloom.jobs import vectors
from starloom.operators.embedding import (
    embed_new_values,
    embed_texts,
    encode,
    repair_embeddings,
)
from starloom.session import create_local_table
from tests.support import random_vectors, rows


def make_stub_encoder(encode_batch):
    return SimpleNamespace(
        name="made up", check=lambda: None, open=lambda: encode_batch
    )


def test_hashing_encoder_is_batch_independent_and_case_insensitive():
    encode_batch = HashingEncoder().open()
    texts = ["", "x", "Knee Pocket", "😀"]
    embeddings = encode_batch(texts)
    assert embeddings.any(axis=1).all()
    for text, vector in zip(texts, embeddings):
        assert (encode_batch([text.upper()]) == vector).all()


def test_duplicate_texts_are_encoded_once(spark):
    encoded_count = spark.sparkContext.accumulator(0)

    def encode_batch(texts):
        encoded_count.add(len(texts))
        return np.ones((len(texts), DIMENSIONS))

    new_rows = [("a", 1, "x"), ("b", 7, "x"), ("b", 8, "y")]
    new_df = create_local_table(
        spark, new_rows, "attribute string, id bigint, value string"
    )
    assert [
        row[:3]
        for row in rows(embed_new_values(new_df, make_stub_encoder(encode_batch)))
    ] == rows(new_df)
    assert encoded_count.value == 2

    valid_embedding = [1.0] * DIMENSIONS
    values = [
        ("a", 1, "kept", valid_embedding),
        ("a", 2, "z", None),
        ("b", 2, "z", [1.0]),
        ("b", 3, None, []),
    ]
    repair_embeddings(
        create_local_table(spark, values, VALUES_SCHEMA),
        make_stub_encoder(encode_batch),
    ).collect()
    assert encoded_count.value == 3


@pytest.mark.parametrize("vector", [np.ones(3), np.zeros(DIMENSIONS)])
def test_invalid_encoder_output_fails_job(spark, vector):
    texts_df = create_local_table(spark, [("x",)], "value string")
    with pytest.raises(PythonException, match="the encoder"):
        embed_texts(
            texts_df, make_stub_encoder(lambda batch: [vector] * len(batch))
        ).collect()


def test_missing_model_raises_without_fallback(spark, sample_dir, monkeypatch):
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(EncoderUnavailableError):
        vectors.embed_with_pretrained_model(spark, sample_dir)
    with pytest.raises(EncoderUnavailableError):
        create_encoder("best available")
    assert create_encoder("sentence:/models/mine") == SentenceEncoder("/models/mine")


def test_sentence_encoder_does_not_truncate_long_text(monkeypatch):
    # The stub model tokenizes by character and counts "a" and "b" within a four-token window.
    def count_letters(texts, **_):
        return np.array([[text[:4].count(letter) for letter in "ab"] for text in texts])

    model = SimpleNamespace(
        tokenizer=SimpleNamespace(tokenize=list), max_seq_length=6, encode=count_letters
    )
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=lambda name: model),
    )
    assert SentenceEncoder().open()(["a", "a" * 15 + "b"]).tolist() == [[1, 0], [60, 4]]


def write_lookup_model(path, weights: np.ndarray) -> None:
    """Write a stub ONNX model, encoded as raw protobuf fields, that maps each token to its row of ``weights``."""

    def varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + varint(number >> 7)
        )

    def field(tag: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return varint(tag << 3) + varint(value)
        return varint(tag << 3 | 2) + varint(len(value)) + value

    def message(*fields: tuple[int, int | bytes]) -> bytes:
        return b"".join(field(tag, value) for tag, value in fields)

    def value_info(name: bytes, element_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, element_type))))))

    gather = message((1, b"weights"), (1, b"input_ids"), (2, b"states"), (4, b"Gather"))
    tensor = message(
        (1, len(weights)),
        (1, DIMENSIONS),
        (2, 1),
        (8, b"weights"),
        (9, weights.tobytes()),
    )
    graph = message(
        (1, gather),
        (2, b"lookup"),
        (5, tensor),
        (11, value_info(b"input_ids", 7)),
        (12, value_info(b"states", 1)),
    )
    path.write_bytes(message((1, 8), (7, graph), (8, message((2, 13)))))


def test_onnx_encoder_mean_pools_over_all_tokens(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "zip": 1, "hood": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    weights = random_vectors(3, seed=1)
    write_lookup_model(tmp_path / "model.onnx", weights)

    expected = {"hood": weights[2], "zip " * 9 + "hood": 9 * weights[1] + weights[2]}
    texts_df = create_local_table(spark, [(text,) for text in expected], "value string")
    embeddings = dict(
        embed_texts(
            texts_df, OnnxEncoder(str(tmp_path), window_tokens=4, batch_size=3)
        ).collect()
    )
    for text, vector_sum in expected.items():
        assert np.allclose(
            embeddings[text], vector_sum / np.linalg.norm(vector_sum), atol=2e-6
        )


def test_model_is_loaded_once_per_worker_and_never_on_driver(spark, tmp_path):
    log_path = tmp_path / "loads"

    class CountingEncoder(OnnxEncoder):
        def check(self):
            pass

        def _load(self):
            with log_path.open("a") as log:
                log.write(f"{os.getpid()}\n")
            return None, SimpleNamespace(encode_batch=list)

        def _sum_token_vectors(self, model, encodings):
            return np.ones((len(encodings), DIMENSIONS))

    texts_df = spark.range(0, 64, numPartitions=64).selectExpr("string(id) AS value")
    assert (
        len(
            texts_df.select(
                encode(texts_df.value, CountingEncoder(str(tmp_path)))
            ).collect()
        )
        == 64
    )
    pids = log_path.read_text().split()
    assert len(pids) == len(set(pids)) < 64 and str(os.getpid()) not in pids
