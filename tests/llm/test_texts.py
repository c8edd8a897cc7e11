import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.texts import (
    hash_ngrams,
    hash_alphanumeric_tokens,
    hash_whitespace_tokens,
    text_slices,
)

PIECES = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "7",
    " ",
    "\n",
    "\0",
    " ",
    "—",
    ".",
    "abcdefgh",
    "語",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


def assert_same_equivalence_classes(hashed, expected):
    """Assert that row lengths match and that items share a hash if and only if they are equal."""
    assert list(hashed.lengths) == [len(row) for row in expected]
    pairs = set(zip(hashed.values, (item for row in expected for item in row)))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@given(TEXTS, st.integers(1, 5))
def test_whitespace_tokens_and_ngrams_match_builtin_split(texts, n):
    tokens = [(text or "").encode().lower().split() for text in texts]
    hashed = hash_whitespace_tokens(pa.array(["skipped", *texts], pa.string())[1:])
    assert_same_equivalence_classes(hashed, tokens)
    ngrams = [
        [tuple(row[i : i + n]) for i in range(max(len(row) - n + 1, bool(row)))]
        for row in tokens
    ]
    assert_same_equivalence_classes(hash_ngrams(hashed, n), ngrams)


@given(TEXTS)
def test_alphanumeric_tokens_are_runs_of_letters_and_digits(texts):
    tokens = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert_same_equivalence_classes(
        hash_alphanumeric_tokens(pa.array(texts, pa.large_string())), tokens
    )


@given(TEXTS, st.integers(1, 60), st.integers(1, 4))
def test_slices_cover_all_texts_within_row_and_byte_limits(texts, max_bytes, max_rows):
    batches = [
        texts[batch_slice]
        for batch_slice in text_slices(
            pa.array(texts, pa.string()), max_bytes, max_rows
        )
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len(batch) <= max_rows for batch in batches)
    assert all(
        len(batch) == 1 or len("".join(filter(None, batch)).encode()) <= max_bytes
        for batch in batches
    )
