"""Text encoders. The caller must choose one explicitly; there is no fallback.

An encoder is a lightweight config object that is serialized to the executors. ``open`` loads the model
once per worker and returns a function that encodes a batch of texts as a matrix with one row per text.
"""

import importlib
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from types import ModuleType
from typing import Any, Protocol

import numpy as np

from starloom.errors import EncoderUnavailableError
from starloom.functions.vectors import DIMENSIONS

EncodeBatch = Callable[[Sequence[str]], np.ndarray]

# The public sentence model used for embeddings in production catalogs.
PRETRAINED_MODEL = "sentence-transformers/all-MiniLM-L6-v2"


class Encoder(Protocol):
    @property
    def name(self) -> str:
        """The embedding space identifier. Targets record it to avoid mixing incompatible embeddings."""

    def check(self) -> None:
        """Check prerequisites without loading the model; raise :class:`EncoderUnavailableError` if any is missing."""

    def open(self) -> EncodeBatch:
        """Load the model, or raise :class:`EncoderUnavailableError`."""


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained sentence-transformers model, specified by name or directory.

    The package would truncate text that exceeds the model's maximum sequence length. Such text is
    recursively split in half until each chunk fits, and the chunk embeddings are weighted by length.
    """

    model: str = PRETRAINED_MODEL
    batch_size: int = 128

    @property
    def name(self) -> str:
        return f"sentence:{self.model}"

    def check(self) -> None:
        _import_required("sentence_transformers")

    def open(self) -> EncodeBatch:
        package = _import_required("sentence_transformers")
        try:
            model = _get_or_load_model(
                repr(self), lambda: package.SentenceTransformer(self.model)
            )
        except (OSError, ValueError) as error:
            raise EncoderUnavailableError(
                f"cannot load the sentence model {self.model}"
            ) from error

        def chunk_text(text: str) -> list[str]:
            # The model adds a start and an end token.
            if len(model.tokenizer.tokenize(text)) + 2 <= model.max_seq_length:
                return [text]
            return chunk_text(text[: len(text) // 2]) + chunk_text(
                text[len(text) // 2 :]
            )

        def encode_batch(texts: Sequence[str]) -> np.ndarray:
            row_indices, chunks = zip(
                *(
                    (i, chunk)
                    for i, text in enumerate(texts)
                    for chunk in chunk_text(text)
                )
            )
            vectors = model.encode(
                list(chunks), batch_size=self.batch_size, show_progress_bar=False
            )
            sums = np.zeros((len(texts), vectors.shape[1]))
            np.add.at(
                sums,
                list(row_indices),
                vectors * [[max(len(chunk), 1)] for chunk in chunks],
            )
            return sums

        return encode_batch


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained sentence model exported to ONNX, which needs no deep-learning framework.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json`` and be readable on every executor.
    Text longer than the model's context window is encoded in multiple windows and mean-pooled over
    all its tokens, so nothing is truncated.
    """

    folder: str
    window_tokens: int = 256
    batch_size: int = 128

    @property
    def name(self) -> str:
        return f"onnx:{os.path.basename(os.path.normpath(self.folder))}"

    def check(self) -> None:
        for package in ("onnxruntime", "tokenizers"):
            _import_required(package)
        if not all(map(os.path.isfile, self._files())):
            raise EncoderUnavailableError(
                f"{self.folder} must hold model.onnx and tokenizer.json"
            )

    def open(self) -> EncodeBatch:
        model, tokenizer = _get_or_load_model(repr(self), self._load)
        return lambda texts: self._sum_token_vectors(
            model, tokenizer.encode_batch(list(texts))
        )

    def _files(self) -> list[str]:
        return [
            os.path.join(self.folder, name) for name in ("model.onnx", "tokenizer.json")
        ]

    def _load(self) -> tuple:
        self.check()
        runtime, (model_file, tokenizer_file) = (
            _import_required("onnxruntime"),
            self._files(),
        )
        options = runtime.SessionOptions()
        options.intra_op_num_threads = 1
        tokenizer = _import_required("tokenizers").Tokenizer.from_file(tokenizer_file)
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window_tokens)
        return (
            runtime.InferenceSession(
                model_file, options, providers=["CPUExecutionProvider"]
            ),
            tokenizer,
        )

    def _sum_token_vectors(self, model, encodings) -> np.ndarray:
        windows = [
            (i, chunk.ids)
            for i, encoding in enumerate(encodings)
            for chunk in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(encodings), DIMENSIONS))
        for start in range(0, len(windows), self.batch_size):
            row_indices, token_ids = zip(*windows[start : start + self.batch_size])
            lengths = np.array([len(ids) for ids in token_ids])
            mask = (np.arange(lengths.max()) < lengths[:, None]).astype(np.int64)
            padded_ids = np.zeros_like(mask)
            padded_ids[mask == 1] = np.concatenate(token_ids)
            inputs = {
                "input_ids": padded_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(mask),
            }
            hidden_states = model.run(
                None, {node.name: inputs[node.name] for node in model.get_inputs()}
            )[0]
            np.add.at(
                sums, list(row_indices), np.einsum("wtd,wt->wd", hidden_states, mask)
            )
        return sums


@dataclass(frozen=True)
class HashingEncoder:
    """An offline encoder that uses signed feature hashing of byte trigrams (Weinberger et al., 2009).

    It captures lexical similarity only, not semantic similarity. Its vectors are not comparable
    with those of other encoders.
    """

    name = "hashing"

    def check(self) -> None:
        """Do nothing, as this encoder has no prerequisites."""

    def open(self) -> EncodeBatch:
        return _hash_trigrams


def _hash_trigrams(texts: Sequence[str]) -> np.ndarray:
    padded_texts = [f" {' '.join(text.lower().split())} ".encode() for text in texts]
    row_indices = np.repeat(
        np.arange(len(padded_texts)), [len(text) for text in padded_texts]
    )
    byte_values = np.frombuffer(b"".join(padded_texts), dtype=np.uint8).astype(
        np.uint64
    )
    same_row_mask = row_indices[:-2] == row_indices[2:]
    hashes = (
        byte_values[:-2] << np.uint64(16)
        | byte_values[1:-1] << np.uint64(8)
        | byte_values[2:]
    )[same_row_mask]
    # The multipliers of the SplitMix64 finalizer.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes *= np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
    flat_indices = row_indices[:-2][same_row_mask] * DIMENSIONS + (
        hashes % np.uint64(DIMENSIONS)
    ).astype(np.int64)
    signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    vectors = np.bincount(flat_indices, signs, len(padded_texts) * DIMENSIONS).reshape(
        -1, DIMENSIONS
    )
    # Avoid zero vectors, which cannot be normalized: empty text has no trigrams, and signed counts can cancel out.
    vectors[~vectors.any(axis=1), 0] = 1
    return vectors


def create_encoder(encoder_spec: str) -> Encoder:
    """Create an encoder from 'hashing', 'sentence', 'sentence:<model>' or 'onnx:<folder>'."""
    name, _, argument = encoder_spec.partition(":")
    if name == "hashing":
        return HashingEncoder()
    if name == "sentence":
        return SentenceEncoder(argument or PRETRAINED_MODEL)
    if name == "onnx" and argument:
        return OnnxEncoder(argument)
    raise EncoderUnavailableError(f"unknown encoder {encoder_spec!r}")


def _get_or_load_model(key: str, loader: Callable[[], Any]) -> Any:
    """Cache a model across tasks. This module is pickled with every task, so its own globals would not persist."""
    model_cache = vars(
        sys.modules.setdefault("starloom_models", ModuleType("starloom_models"))
    )
    if key not in model_cache:
        model_cache[key] = loader()
    return model_cache[key]


def _import_required(package: str) -> ModuleType:
    try:
        return importlib.import_module(package)
    except ImportError as error:
        raise EncoderUnavailableError(
            f"the chosen encoder needs the package {package}"
        ) from error
