"""Storefront and editorial jobs on the stored tables: product feeds, facets, similar products and suggestions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.text import is_placeholder, meaningful, strip
from starloom.jobs.common import resolve_output_folder
from starloom.operators.products import collapse_groups, concat_sizes
from starloom.search import facets
from starloom.search.classifier import CellClassifier
from starloom.search.cooccurrence import frequent_pairs
from starloom.search.similar import find_similar_sets
from starloom.search.suggestions import missing_links
from starloom.session import checkpoint, run_in_parallel, repartition_small_scan
from starloom.sinks.folders import write_table
from starloom.sources.tables import read_export, read_stored_catalog, read_table
from starloom.spec import ROW_NO, WORKWEAR
from starloom.storage import Folder

log = logging.getLogger(__name__)


def denormalize_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write one nested record per product, for a search index or a shop feed."""
    records = facets.nested_products(
        read_stored_catalog(spark, data_dir), ["product_name"]
    )
    return write_table(
        records,
        f"{resolve_output_folder(spark, output)}/nested_products",
        file_format=file_format,
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, share and rank of each facet value, for display in a shop's filters."""
    return facets.count_facets(read_stored_catalog(spark, data_dir))


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that match each saved combination of filters."""
    return facets.apply_filters(
        read_stored_catalog(spark, data_dir),
        read_table(spark, data_dir, "saved_filters"),
    )


def value_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value pairs that co-occur in at least five products, for related filters and consistency rules."""
    return frequent_pairs(read_stored_catalog(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five alternatives per product whose value sets have a Jaccard similarity of at least 0.7."""
    return find_similar_sets(
        checkpoint(read_stored_catalog(spark, data_dir).memberships())
    )


def suggest_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three likely missing certification, feature or category links for each product."""
    return missing_links(read_stored_catalog(spark, data_dir), WORKWEAR.multi_valued)


def predict_product_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the type of every exported product, to fill in missing types and flag mislabeled ones.

    The model is trained on the stored products and saved with ``evaluation.json``, its accuracy on unseen keys.
    """
    model_dir = f"{resolve_output_folder(spark, output)}/product_type_model"
    key = col(WORKWEAR.key)
    feature_cols = [
        "product_name",
        "description",
        *(name for name in WORKWEAR.attributes if name != "product_type"),
    ]
    size_cols = ["eu_size"]
    stored = read_table(spark, data_dir, "stored_products")
    valid_rows = (
        read_export(spark, data_dir)
        .filter(~is_placeholder(key))
        .withColumn(WORKWEAR.key, strip(key))
    )
    variants = valid_rows.select(
        ROW_NO, WORKWEAR.key, "product_type", *feature_cols, *size_cols
    )
    products = collapse_groups(variants, [WORKWEAR.key], gather=size_cols)
    classifier, exported = run_in_parallel(
        spark,
        lambda: CellClassifier.train(
            repartition_small_scan(stored, "id"),
            "product_type",
            feature_cols + size_cols,
        ),
        lambda: checkpoint(concat_sizes(products, WORKWEAR, size_cols)),
    )
    predictions = classifier.predict(exported).select(
        key.alias("product_key"),
        meaningful(col("product_type")).alias("given_type"),
        col("predicted").alias("predicted_type"),
        "confidence",
    )
    predictions, _ = run_in_parallel(
        spark,
        lambda: checkpoint(predictions),
        lambda: classifier.save(spark, model_dir),
    )
    unseen = predictions.join(
        stored.select(strip(key).alias("product_key")).distinct(),
        "product_key",
        "left_anti",
    )
    evaluation = classifier.evaluate(
        unseen.withColumnRenamed("predicted_type", "predicted"), "given_type"
    )
    Folder(spark, model_dir).create_json("evaluation.json", evaluation)
    log.info("product types of unseen keys: %s", evaluation)
    return predictions
