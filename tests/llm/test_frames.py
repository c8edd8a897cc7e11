from pathlib import Path

from starloom.llm.frames import most_frequent, scratch_tables
from starloom.session import create_local_table
from tests.support import rows


def test_most_frequent_respects_limit_and_retains_small_groups(spark):
    counts = [
        ("large", 4000),
        ("large", 2000),
        ("large", 2000),
        ("large", 100),
        ("small", 8),
        ("small", 1),
    ]
    df = create_local_table(spark, counts, "lang string, count bigint")
    assert rows(most_frequent(df, 6)) == sorted(counts)
    assert rows(most_frequent(df, 2)) == [("large", 4000)]
    assert rows(most_frequent(df, 2, per=["lang"])) == [("large", 4000), ("small", 8)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "test") as materialize:
        numbers_df = materialize(spark.range(3), "numbers")
        path = Path(numbers_df.inputFiles()[0].removeprefix("file:"))
        assert numbers_df.count() == 3 and path.exists()
    assert not path.parents[1].exists() and path.parents[2].exists()
