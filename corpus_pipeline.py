"""From raw documents to training shards: language, near duplicates, benchmark leaks, mixing and sharding.

Each stage takes all that the one before kept, as a Parquet table in the session's shared folder. All
but the last return the columns they were given; the last adds ``shard`` and ``slot``. Texts that are
null or have no letter go in the first stage, and rows without an id or with a repeated one in the
second. An empty table passes through every stage.

As a script, it takes a data folder and a new folder for the shards.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontamination, jaccard, jobs, language, mixing, sharding
from starloom.llm.frames import stored
from starloom.session import build_session
from starloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus labels and drop documents that clearly match no known language."""
    return language.keep_identified(docs, language.train_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_leaks(docs, jobs.benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard based on its id, and a slot within that shard."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("shards")
    arguments = parser.parse_args()
    sharding.write_shards(run(build_session(), arguments.data_dir), arguments.shards)
