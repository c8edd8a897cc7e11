"""Generate, backfill and query the embeddings of dimension values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from starloom.encoders import Encoder, SentenceEncoder
from starloom.functions.vectors import stored_component
from starloom.jobs.common import resolve_output_folder, get_output_target
from starloom.operators.dimensions import extracted_mentions
from starloom.operators.embedding import embed_texts, repair_embeddings
from starloom.search.clusters import cluster_vectors
from starloom.search.index import build_index, search_index
from starloom.search.nearest import find_nearest_products, find_nearest_values
from starloom.search.product_vectors import mean_vectors
from starloom.search.synonyms import find_synonym_groups
from starloom.sinks.catalogs import publish_catalog
from starloom.sinks.folders import write_table
from starloom.sources.tables import read_export, read_stored_catalog, read_table
from starloom.spec import WORKWEAR

NUM_CLUSTERS = 16


def embed_text(spark: SparkSession, data_dir: str, *, encoder: Encoder) -> DataFrame:
    """Embed every distinct attribute text in the export as a unit vector, using the given encoder."""
    return embed_texts(
        extracted_mentions(read_export(spark, data_dir), WORKWEAR, WORKWEAR.attributes),
        encoder,
    )


def embed_with_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`embed_text` with the pretrained sentence model used in production. Fails if it is not installed."""
    return embed_text(spark, data_dir, encoder=SentenceEncoder())


def backfill_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None, *, encoder: Encoder
) -> DataFrame:
    """Encode the stored values whose embedding is missing or invalid, and return the action taken for each value.

    New embeddings are comparable with existing ones only if both come from ``encoder``. A target
    that has recorded a different encoder is rejected; the tables in the data folder record no encoder.
    """
    repaired = repair_embeddings(read_table(spark, data_dir, "stored_values"), encoder)
    catalog = read_stored_catalog(spark, data_dir)
    publish_catalog(
        catalog.changed(values=repaired.drop("action")),
        get_output_target(spark, output),
        catalog,
        encoder,
    )
    return repaired.select("attribute", "id", "value", "action", "embedding")


def round_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every component of the raw encoder output to the six decimal places used in storage."""
    components = read_table(spark, data_dir, "embeddings").select(
        "vec_id", posexplode("embedding")
    )
    return components.select(
        "vec_id",
        expr("pos + 1 AS position"),
        stored_component(col("col")).alias("component"),
    )


def nearest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest dimension values for each saved search phrase."""
    return find_nearest_values(
        read_table(spark, data_dir, "saved_searches"),
        read_table(spark, data_dir, "stored_values"),
    )


def nearest_values_indexed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a vector index of the dimension values, and return each saved search's approximate nearest neighbors."""
    index = build_index(
        read_table(spark, data_dir, "stored_values"), get_output_target(spark, output)
    )
    return search_index(index, read_table(spark, data_dir, "saved_searches")).drop(
        "value"
    )


def semantic_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each saved search phrase, each with its best-matching value."""
    return find_nearest_products(
        read_table(spark, data_dir, "saved_searches"),
        read_stored_catalog(spark, data_dir),
    )


def product_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one vector per product, the mean of its values' embeddings."""
    return write_table(
        mean_vectors(read_stored_catalog(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/product_vectors",
    )


def value_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group synonymous values by embedding similarity, as merge candidates for editors to review."""
    return find_synonym_groups(read_table(spark, data_dir, "stored_values"))


def cluster_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the free-text product features, write the centroids and return the cluster assignments."""
    features = read_table(spark, data_dir, "stored_values").filter(
        "attribute = 'product_type_attributes'"
    )
    assignments, centroids = cluster_vectors(features, NUM_CLUSTERS)
    write_table(
        centroids.coalesce(1), f"{resolve_output_folder(spark, output)}/cluster_means"
    )
    return assignments
