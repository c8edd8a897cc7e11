"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.session import create_local_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or ing ly".split(),
    "de": "ein sch ung ver ge be ich keit ü ö ä st pf tz zu".split(),
    "fi": "kaa ll ssa tu yy ää ko pi ne va ki mu ja tt uu".split(),
}
COMMON_WORDS = {
    "en": ["the", "a", "is", "of", "and"],
    "de": ["der", "die", "ist", "und"],
    "fi": ["ja", "on", "ei"],
}

# Names that the operators use for their intermediate columns.
CLASHING_NAMES = """
    size count doc mix key row record order range start within place part position segment digest payload sha1
    original token label weight rate target item node other items a.b
""".split()


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) + rng.choice(
            ["."] + [""] * 11
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    return create_local_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(num_partitions, "doc_id")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))
