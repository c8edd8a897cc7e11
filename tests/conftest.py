import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starloom.session import build_session, session_settings
from starloom.sinks.target import Target
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks once, since a cluster would also retry them.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def shuffles(spark, monkeypatch, capsys):
    """Yield a function that lists the input columns of each shuffle in the checkpoints and writes so far.

    Automatic broadcast joins are disabled so that queries are planned as they would be for large tables.
    """

    def patch_with_explain(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    def get_shuffle_columns() -> list[set[str]]:
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
        )
        return [
            {column.partition("#")[0] for column in columns.split(", ")}
            for columns in inputs
        ]

    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
    patch_with_explain(DataFrameWriter, "parquet", lambda writer: writer._df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_shuffle_columns
