"""Profile an export's column types, tokens, keys and functional dependencies before loading it."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import keys, profiles
from starloom.operators.sizes import build_conversion_chart
from starloom.session import repartition_small_scan
from starloom.sources.tables import read_export
from starloom.spec import ROW_NO, WORKWEAR, cell_columns


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a database type and width for each raw column, and count the numeric values that do not fit it."""
    return profiles.infer_raw_column_types(
        repartition_small_scan(read_export(spark, data_dir), ROW_NO)
    )


def profile_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the product table's column types, measuring text widths after merging and normalizing."""
    return profiles.infer_product_column_types(read_export(spark, data_dir), WORKWEAR)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and typical widths per column, to help choose dimensions for a large export."""
    export_df = repartition_small_scan(read_export(spark, data_dir), ROW_NO)
    return profiles.sketch_columns(export_df, cell_columns(export_df.columns))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens with a frequency of at least 1% within their attribute, without shuffling the tokens."""
    return profiles.frequent_values(
        repartition_small_scan(read_export(spark, data_dir), ROW_NO), WORKWEAR
    )


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens per column that a load keeps, drops as blank or missing, or stores without linking."""
    return profiles.count_token_outcomes(read_export(spark, data_dir), WORKWEAR)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each attribute's distinct values with their first occurrence, row count and key count."""
    return profiles.count_value_usage(read_export(spark, data_dir), WORKWEAR)


def attribute_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score functional dependencies between attributes to find candidates for further normalization."""
    return profiles.score_functional_dependencies(
        read_export(spark, data_dir), WORKWEAR
    )


def size_conversion_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common UK and US size for each product type and EU size."""
    regions = {"uk": "uk_size", "us": "us_size"}
    return build_conversion_chart(
        read_export(spark, data_dir), ["product_type", "eu_size"], regions
    )


def filter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that cannot be linked because they lack a valid key, and how much data is affected."""
    return keys.find_unlinkable_keys(read_export(spark, data_dir), WORKWEAR)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that load as separate products but differ only in surrounding whitespace or case."""
    return keys.find_colliding_keys(read_export(spark, data_dir), WORKWEAR)


def variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose variants have conflicting attribute values, where keeping the first row loses data."""
    return keys.find_conflicting_variants(read_export(spark, data_dir), WORKWEAR)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys that are transitively connected by shared barcodes to identify re-keyed products."""
    return keys.group_key_families(read_export(spark, data_dir), WORKWEAR, "barcode")
