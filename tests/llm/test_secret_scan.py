"""Tests for secret scanning. All credentials in this file are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    detect_encoding,
    combined_p_value,
    token_stratum,
    compute_p_value_cutoffs,
)
from starloom.llm.secret_scan import scan_secrets
from starloom.session import create_local_table
from tests.llm.corpus import documents, random_text, with_clashing_columns

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
NAME_PARTS = "get set user account settings manager factory request handler default service internal stream".split()


def reference_secret_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def random_identifier(rng):
    return "".join(part.title() for part in rng.sample(NAME_PARTS, 6))


def test_reports_known_patterns_with_code_point_offsets(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        " = ",
        ":",
        "=",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "abc",
        "x.y",
    ]
    fragments += [
        key(rng, "hex", 23),
        key(rng, "upper_base36", 15),
        "7",
        "secret=abcde",
        "secret=abcdef",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [
        None,
        "",
        "".join(f"ü token={key(rng, 'hex', 24)} " for _ in range(3000)),
        "a" * 500_000,
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, texts[1]), (1, texts[1])])
    )
    scanned_df = scan_secrets(docs.withColumn("secrets", lit("old")))
    assert scanned_df.columns == [*docs.columns, "secrets"]
    results = scanned_df.select("text", "secrets").collect()
    assert len(results) == len(texts) + 2
    for text, spans in results:
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == reference_secret_spans(text)
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_assignment_span_starts_at_keyword_and_value_is_not_reported_twice(spark):
    text = f"é token = '{key(random.Random(5), 'base62', 40)}'"
    (spans,) = scan_secrets(documents(spark, [(1, text)])).select("secrets").first()
    assert [tuple(span) for span in spans] == [("assign", 2, len(text) - 1)]


def test_flags_random_keys_but_not_identifiers_patterns_or_prose(spark):
    rng = random.Random(7)
    encodings = ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [key(rng, rng.choice(encodings), rng.randint(32, 80)) for _ in range(300)]
    non_secrets = [random_identifier(rng) for _ in range(300)] + [
        random_text(rng, 200) for _ in range(50)
    ]
    non_secrets += [
        "X1" * 20,
        ALPHABETS["base62"],
        "A" * 30 + "1",
        "internationalizations",
        "1234567890123456789012",
    ]
    docs = documents(
        spark,
        [(doc_id, f"é {token}.") for doc_id, token in enumerate(keys + non_secrets)],
    )
    spans_by_doc = {
        row.doc_id: [tuple(span) for span in row.secrets]
        for row in scan_secrets(docs).collect()
    }
    assert (
        np.mean(
            [
                spans_by_doc[i] == [("random", 2, 2 + len(token))]
                for i, token in enumerate(keys)
            ]
        )
        >= 0.97
    )
    assert np.mean([bool(spans_by_doc[doc_id]) for doc_id in range(300, 600)]) <= 0.02
    assert not any(spans_by_doc[doc_id] for doc_id in range(600, len(spans_by_doc)))


def test_randomness_tests_are_calibrated_and_detect_their_target_biases(spark):
    rng = random.Random(8)
    tokens = create_local_table(
        spark, [(key(rng, "base62", 120),) for _ in range(1500)], "token string"
    )
    p_values = np.array(
        tokens.select(run_randomness_tests(col("token")).alias("tests"))
        .select("tests.*")
        .collect()
    )
    assert (p_values < 0.05).mean(axis=0) == pytest.approx([0.05] * 4, abs=0.025)

    sorted_key = "".join(sorted(key(rng, "hex", 64)))
    biased_key = "".join(rng.choices("09af", k=64))
    results = (
        spark.range(1)
        .select(
            *(run_randomness_tests(lit(token)) for token in (sorted_key, biased_key))
        )
        .first()
    )
    assert max(results[0].runs, results[0].serial) < 1e-6 < results[0].symbols
    assert results[1].symbols < 1e-6 < results[1].runs
    encodings = (
        spark.range(1)
        .select(*(detect_encoding(lit(alphabet)) for alphabet in ALPHABETS.values()))
        .first()
    )
    assert list(encodings) == list(ALPHABETS)


def test_cutoffs_match_benjamini_hochberg_on_distinct_tokens(spark):
    rng = random.Random(9)
    tokens = [key(rng, "base62", rng.randint(20, 60)) for _ in range(300)] + [
        random_identifier(rng) for _ in range(200)
    ]
    df = create_local_table(
        spark, [(token,) for token in tokens + tokens[:1] * 300], "token string"
    )
    token_col = col("token")
    p_value_rows = sorted(
        df.distinct()
        .select(token_stratum(token_col), combined_p_value(token_col))
        .collect()
    )
    totals = Counter(stratum for stratum, _ in p_value_rows)
    ranks = Counter()
    expected = {}
    for stratum, p_value in p_value_rows:
        ranks[stratum] += 1
        if p_value <= 0.05 * ranks[stratum] / totals[stratum]:
            expected[stratum] = p_value
    assert len(expected) > 1
    assert compute_p_value_cutoffs(df, 0.05) == expected


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
