"""Tests for column expressions against pure-Python reference implementations."""

import re
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import ArrayType, FloatType

from starloom.functions import kinds, lists, text, vectors
from starloom.functions.matrices import top_k_per_row
from starloom.operators.profiles import infer_raw_column_types
from starloom.session import create_local_table

FRAGMENTS = [*text.WHITE_SPACE, *";;;||,a~é😀\u200b", "nan", "None"]
CELLS = st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join)


def evaluate(spark, cells, build_expr, cell_type="string"):
    df = create_local_table(spark, list(enumerate(cells)), f"n int, cell {cell_type}")
    return [
        result
        for _, result in sorted(df.select("n", build_expr(col("cell"))).collect())
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(CELLS, min_size=150, max_size=150))
def test_text_functions_match_python_reference(spark, cells):
    def spark_impl(cell):
        return struct(
            text.strip(cell),
            text.is_placeholder(cell),
            lists.items(cell, ";"),
            lists.canonical(cell, ";"),
            lists.is_multivalued(cell, lit(";")),
        )

    def python_impl(cell):
        parts = [part.strip() for part in cell.split(";")]
        return (
            cell.strip(),
            cell.strip().lower() in ("", "nan", "none"),
            [part for part in parts if part],
            None if parts == ["nan"] else " | ".join(parts),
            len(parts) > 1 or bool(re.search(r"\s\|\s", parts[0])),
        )

    assert list(map(tuple, evaluate(spark, cells, spark_impl))) == list(
        map(python_impl, cells)
    )


def test_safe_name_sanitizes_headers(spark):
    names = {
        " Größe-EU ": "größe_eu",
        "Price (EUR)": "price__eur_",
        "3D View": "col_3d_view",
        "7" * 70: "col_" + "7" * 59,
        "m²": "m_",
        " ": "",
    }
    assert evaluate(spark, list(names), text.safe_name) == list(names.values())


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            kinds.as_integer,
            {
                " 007 ": 7,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                "12.0": None,
            },
        ),
        (
            kinds.as_boolean,
            {
                "TRUE": True,
                "false": False,
                " true": None,
                "yes": None,
                "1": None,
                "true\n": None,
            },
        ),
        (
            kinds.as_decimal,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "5.": 5,
                "1e2": 100,
                "32F": None,
            },
        ),
        (
            kinds.as_decimal,
            {
                "99999999.994": Decimal("99999999.99"),
                "99999999.995": None,
                "NaN": None,
                "\t1": None,
            },
        ),
        (
            kinds.as_decimal,
            {
                "0e999": 0,
                "1e-999999999": 0,
                "1e99999999999": None,
                "0.005": Decimal("0.01"),
            },
        ),
    ],
)
def test_casts_return_null_for_invalid_or_out_of_range_values(spark, convert, cases):
    assert evaluate(spark, list(cases), convert) == list(cases.values())


def test_only_complete_finite_nonzero_vectors_are_valid(spark):
    zeros = [0.0] * (vectors.DIMENSIONS - 1)
    validity_by_head = {
        1e-40: True,
        -3e38: True,
        0.0: False,
        None: False,
        float("nan"): False,
        float("-inf"): False,
    }
    cases = [[head, *zeros] for head in validity_by_head] + [
        None,
        [],
        [1.0],
        [1.0, None, *zeros[1:]],
    ]
    assert evaluate(spark, cases, vectors.is_usable, "array<float>") == [
        *validity_by_head.values(),
        *[False] * 4,
    ]


def test_components_are_rounded_from_their_exact_value(spark):
    rng = np.random.default_rng(3)
    floats = np.float32(
        [
            0.0078125,
            0.0234375,
            *(rng.standard_normal(500) * 10.0 ** rng.integers(-7, 11, 500)),
        ]
    )
    expected = [Decimal(f"{number:.6f}") for number in floats.tolist()]
    assert (
        evaluate(spark, floats.tolist(), vectors.stored_component, "float") == expected
    )


def test_vector_text_serialization_round_trips(spark):
    cases = [
        np.float32([1e-6, -0.123456, 3e30]).tolist(),
        [],
        None,
        [None, float("inf")],
    ]

    def round_trip(cell):
        return vectors.from_text(vectors.to_text(cell), ArrayType(FloatType()))

    assert evaluate(spark, cases, round_trip, "array<float>") == cases


@settings(database=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 5))
def test_top_k_per_row_breaks_ties_by_lowest_index(scores, k):
    expected = sorted(
        sorted(range(len(scores)), key=lambda column: -scores[column])[:k]
    )
    assert top_k_per_row(np.array([scores]), k)[1].tolist() == expected
