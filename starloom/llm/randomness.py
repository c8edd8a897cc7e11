"""A battery of tests for whether a token was drawn at random from its encoding's alphabet.

Keys are random, while identifiers, paths and filler only look so. All tests are built-in expressions
and take time in proportion to the token.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    cbrt,
    ceil,
    coalesce,
    col,
    concat_ws,
    create_map,
    exp,
    floor,
    greatest,
    length,
    lit,
    log2,
    pi,
    position,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from starloom.llm.expressions import let

# The alphabets of common encodings, smallest first. A token is taken to be in the first that holds it.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
    "mixed": "-_+/" + digits + ascii_uppercase + ascii_lowercase,
}

CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")

# P-values are rounded up to a grid, which keeps them valid and lets a small histogram stand in for a sort.
P_VALUE_BINS_PER_OCTAVE = 16
MIN_P_VALUE = 2.0**-100


def detect_encoding(token: Column) -> Column:
    """The name of the smallest alphabet that holds every character of a token, or null."""
    return coalesce(
        *(
            when(token.rlike(rf"\A[{symbols}]+\z"), name)
            for name, symbols in ALPHABETS.items()
        )
    )


def token_stratum(token: Column) -> Column:
    """A token's encoding and length class. The tests have about the same power within one stratum."""
    return concat_ws("/", detect_encoding(token), floor(2 * log2(length(token))))


def run_randomness_tests(token: Column) -> Column:
    """The p-values of a token of two or more characters. A small one says that it is not random.

    ``symbols`` and ``classes`` are chi-squared tests of uniformity over the alphabet, symbol by symbol
    and pooled into small letters, capitals and the rest. ``runs`` counts the changes between the two
    halves of the alphabet, and ``serial`` is the correlation of neighbouring symbols.
    """
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def tests(alphabet: Column) -> Column:
        middle = (length(alphabet) + 1) / 2
        centred = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - middle
        )
        return let(
            let(centred, _adjacent_products),
            lambda products: struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(products).alias("runs"),
                _serial_correlation_test(products, length(alphabet)).alias("serial"),
            ),
        )

    return let(alphabets[detect_encoding(token)], tests)


def combined_p_value(token: Column) -> Column:
    """The battery's p-values as one, by Simes's rule, which allows for tests that tend to agree."""

    def simes(tests: Column) -> Column:
        ordered = sort_array(
            array(tests["symbols"], tests["classes"], tests["runs"], tests["serial"])
        )
        return array_min(
            transform(ordered, lambda p, place: p * size(ordered) / (place + 1))
        )

    steps = ceil(
        log2(greatest(let(run_randomness_tests(token), simes), lit(MIN_P_VALUE)))
        * P_VALUE_BINS_PER_OCTAVE
    )
    return F.pow(lit(2.0), steps / P_VALUE_BINS_PER_OCTAVE)


def compute_p_value_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Per stratum, the p-value up to which a ``token`` is shown not to be random.

    This is the procedure of Benjamini and Hochberg (1995) over all distinct tokens of the stratum:
    of those that it dismisses, at most the given share is expected to be random after all. The
    result has at most one entry per alphabet and length class.
    """
    token = col("token")
    tested = (
        tokens.select(token)
        .distinct()
        .select(
            token_stratum(token).alias("stratum"), combined_p_value(token).alias("p")
        )
    )
    stratum = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(stratum.orderBy("p")) / F.sum("count").over(
        stratum
    )
    histogram = (
        tested.groupBy("stratum", "p")
        .count()
        .withColumn("allowed", rank_share * false_discovery_rate)
    )
    return dict(
        histogram.filter("p <= allowed").groupBy("stratum").agg(F.max("p")).collect()
    )


def looks_random(token: Column, cutoffs: dict[str, float]) -> Column:
    """Whether a token survives the battery at the cutoffs of `structure_cutoffs`."""
    table = create_map(
        *(lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, double>")
    return combined_p_value(token) > coalesce(
        try_element_at(table, token_stratum(token)), lit(0.0)
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    expected = length(token) / length(alphabet)
    counts = transform(
        split(alphabet, ""),
        lambda symbol: length(token) - length(replace(token, symbol)),
    )
    statistic = _total(
        transform(counts, lambda count: F.pow(count - expected, 2) / expected)
    )
    return _chi_squared_tail(statistic, length(alphabet) - 1)


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def deviation(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern)) / length(alphabet) * length(token)
        )
        return try_divide(
            F.pow(regexp_count(token, lit(pattern)) - expected, 2), expected
        )

    present = array_compact(array(*map(deviation, CHARACTER_CLASSES)))
    return let(present, lambda cells: _chi_squared_tail(_total(cells), size(cells) - 1))


def _adjacent_products(values: Column) -> Column:
    pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, pairs),
        F.slice(values, 2, pairs),
        lambda left, right: left * right,
    )


def _runs_test(products: Column) -> Column:
    changes = size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_tail(
        F.abs(2.0 * changes - size(products)) / sqrt(size(products))
    )


def _serial_correlation_test(products: Column, symbols: Column) -> Column:
    variance = (symbols * symbols - 1) / 12
    return 2 * _normal_tail(F.abs(_total(products)) / variance / sqrt(size(products)))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The approximation of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * freedom)
    return _normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def _normal_tail(score: Column) -> Column:
    """The approximation of Börjesson and Sundberg (1979), which stays within 0.3% far into the tail."""

    def tail(z: Column) -> Column:
        density = exp(-z * z / 2) / sqrt(2 * pi())
        beyond = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, beyond).otherwise(1 - beyond)

    return let(score, tail)
