"""Jobs that run the text operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    transform,
    when,
)

from starloom.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    mixing,
    quality,
    secret_scan,
    sharding,
    spotsigs,
    warc,
)
from starloom.llm.expressions import word_count
from starloom.session import checkpoint, new_temp_path
from starloom.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping any that is a prefix of a longer one."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 75% Jaccard similarity on five-word shingles, and count their links."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their spot signatures, ignoring surrounding boilerplate."""
    return spotsigs.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources with 5:2:1 weights and report the number of words sampled from each document."""
    docs = read_table(spark, data_dir, "documents")
    # Keep the text only where it is needed as a fallback key for a null doc_id.
    fallback_text = when(col("doc_id").isNull(), col("text")).alias("text")
    doc_sizes = docs.select(
        "doc_id", "source", fallback_text, word_count("text").alias("size")
    )
    doc_sizes = checkpoint(doc_sizes.withColumn("row", monotonically_increasing_id()))
    rates = mixing.repetition_rates(doc_sizes, SOURCE_WEIGHTS, size=col("size"))
    sampled_sizes = (
        mixing.resample_documents(doc_sizes, rates)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    mix_stats = (
        mixing.join_sampling_rates(doc_sizes, rates)
        .select("doc.*", "mix")
        .join(sampled_sizes, "row", "left")
    )
    return mix_stats.select(
        "doc_id", "size", "mix.source_size", "mix.target", "taken"
    ).fillna(0, ["taken"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards by ID, and report each document's assignment if a 41st shard were added."""
    content = coalesce("text", lit("")).cast("binary")
    size = length(content).cast("long") + RECORD_OVERHEAD_BYTES
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.rendezvous_shard("doc_id", SHARDS + 1)
    return sharding.assign_shards(checkpoint(records), SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels, holding out the rest, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", col("quality").alias("label"))
    )
    model = quality.train_quality_model(docs, labels)
    scored = docs.select(
        "doc_id", is_holdout.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets detected in each document, with counts and a digest of those that match a known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_PATTERNS
        ),
        sha2(serialize_spans(filter_by_kind(*secret_scan.KNOWN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("secrets").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and return an index of the archived records."""
    output_dir = output or new_temp_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.index_pages(warc.read_archives(spark, output_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the matched item and its overlap."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, holding out the rest, and classify every document."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    prediction = language.train_languages(docs.filter(~is_holdout)).identify("text")
    classified = docs.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    )
    return classified.selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.bits_per_byte",
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table and split each item into a question and an answer."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
