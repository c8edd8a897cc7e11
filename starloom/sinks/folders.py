"""Write standalone tables that do not need to be committed together with other tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write a DataFrame to ``path``, which must not already exist, and read it back."""
    df.write.partitionBy(*partition_by).format(file_format).save(path)
    reader = df.sparkSession.read.schema(df.schema).format(file_format)
    return reader.load(path).select(*df.columns)
