"""Predict a product attribute from the words in its other columns.

The model is a linear classifier similar to naive Bayes. A word's weight for a label is their
pointwise mutual information, shrunk according to its statistical significance and scaled by the
fraction of the word's entropy that the labels explain. Weights are stored in a DataFrame and
applied with a join, so the model scales to any number of labels and words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    try_divide,
    when,
)

from starloom.functions.text import meaningful
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.reshape import unpivot_cells
from starloom.session import checkpoint, checkpoint_with_metric
from starloom.storage import Folder

# Scale of the word weights relative to a label's log prior.
EVIDENCE_SCALE = 3.0

_WORD_KEY = ["attribute", "word"]
_MODEL_FILE = "classifier.json"
_WEIGHTS = "weights"


@dataclass(frozen=True)
class CellClassifier:
    """A trained classifier for one product attribute.

    Attributes:
        weights: The ``weight`` per ``attribute``, ``word`` and ``label``, with that label's ``prior``.
        inputs: The names of the feature columns.
        commonest: The most frequent training label, or None if there were no labelled products.
        share: The fraction of labelled training products with the most frequent label.
    """

    weights: DataFrame
    inputs: Sequence[str]
    commonest: str | None
    share: float

    @classmethod
    def train(
        cls, products: DataFrame, label_column: str, input_columns: Sequence[str]
    ) -> "CellClassifier":
        """Train on the products whose ``label_column`` is neither null nor a placeholder."""
        labelled = products.select(
            meaningful(col(label_column)).alias("_label"), *input_columns
        ).dropna(subset="_label")
        label_counts, (total, top_label) = checkpoint_with_metric(
            labelled.groupBy("_label").agg(count("*").alias("examples")),
            expr("struct(coalesce(sum(examples), 1), min(struct(-examples, _label)))"),
        )
        word_label_counts = checkpoint(
            _words(labelled, input_columns, "_label")
            .groupBy(*_WORD_KEY, "_label")
            .count()
        )
        weights = checkpoint(
            _compute_word_weights(
                lookup_join(word_label_counts, label_counts, ["_label"]), total
            )
        )
        return cls(
            weights,
            list(input_columns),
            top_label and top_label[1],
            -top_label[0] / total if top_label else 0.0,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CellClassifier":
        return cls(
            spark.read.parquet(f"{path}/{_WEIGHTS}"),
            **Folder(spark, path).read_json(_MODEL_FILE),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.weights.write.parquet(f"{path}/{_WEIGHTS}")
        metadata = {
            "inputs": self.inputs,
            "commonest": self.commonest,
            "share": self.share,
        }
        Folder(spark, path).create_json(_MODEL_FILE, metadata)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence`` columns. Predictions are null only if there were no training labels."""
        if self.commonest is None:
            return products.selectExpr(
                "*", "string(null) AS predicted", "0D AS confidence"
            )
        indexed = checkpoint(products.withColumn("_row", monotonically_increasing_id()))
        word_weights = lookup_join(
            _words(indexed, self.inputs, "_row"),
            broadcast_if_small(self.weights),
            _WORD_KEY,
        )
        # Labels with no matching words are scored by their prior alone, so only the most frequent is a candidate.
        fallback = indexed.select(
            "_row", lit(self.commonest), lit(self.share), lit(0.0)
        )
        odds = col("prior") * exp(least("evidence", lit(700.0)))
        predictions = (
            word_weights.select("_row", "label", "prior", "weight")
            .union(fallback)
            .groupBy("_row", "label", "prior")
            .agg(F.round(F.sum("weight"), 9).alias("evidence"))
            .groupBy("_row")
            .agg(
                expr(
                    "min_by(label, struct(-evidence - ln(prior), label)) AS predicted"
                ),
                least(F.max(odds) / (1 + F.sum(odds - col("prior"))), lit(1.0)).alias(
                    "confidence"
                ),
            )
        )
        return indexed.join(predictions, "_row").drop("_row")

    def evaluate(
        self, predictions: DataFrame, label_column: str
    ) -> dict[str, float | None]:
        """Return the row count, ``accuracy`` and majority-class ``baseline`` for rows with a non-null label."""
        metrics = predictions.filter(col(label_column).isNotNull()).agg(
            count("*").alias("products"),
            avg((col("predicted") == col(label_column)).cast("int")).alias("accuracy"),
            avg((lit(self.commonest) == col(label_column)).cast("int")).alias(
                "baseline"
            ),
        )
        return metrics.first().asDict()


def _words(df: DataFrame, input_columns: Sequence[str], id_column: str) -> DataFrame:
    """Tokenize each cell into distinct words, ignoring delimiters so that raw and stored cells match."""
    words = array_distinct(regexp_extract_all("cell", lit(r"[\p{L}\p{N}]+"), 0))
    return unpivot_cells(df, input_columns, [id_column]).select(
        id_column, "attribute", explode(words).alias("word")
    )


def _compute_word_weights(counts: DataFrame, total: int) -> DataFrame:
    def relative_entropy(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    n_joint = col("count")
    n_word = col("holders")
    n_label = col("examples")
    information = F.sum(relative_entropy(n_joint, n_label)) - relative_entropy(
        F.sum(n_joint), lit(total)
    )
    word_stats = counts.groupBy(*_WORD_KEY).agg(
        F.sum(n_joint).alias("holders"), information.alias("information")
    )
    entropy = -relative_entropy(n_word, lit(total)) - relative_entropy(
        total - n_word, lit(total)
    )

    n_expected = n_word / total * n_label
    remainder = total - n_word - n_label
    contingency = [
        (n_joint, n_expected),
        (n_word - n_joint, n_word - n_expected),
        (n_label - n_joint, n_label - n_expected),
    ]
    g_statistic = 2 * sum(
        relative_entropy(*cell)
        for cell in [*contingency, (remainder + n_joint, remainder + n_expected)]
    )
    # Shrink by the Bayesian information criterion (BIC) penalty; drop weights whose G-statistic does not exceed it.
    shrinkage = 1 - try_divide(lit(math.log(total)), col("g"))
    weight = (
        EVIDENCE_SCALE
        * log(n_joint / n_expected)
        * shrinkage
        * try_divide("information", entropy)
    )
    significant = (
        lookup_join(counts, word_stats, _WORD_KEY)
        .withColumn("g", g_statistic)
        .filter((n_joint > n_expected) & (shrinkage > 0))
    )
    return significant.select(*_WORD_KEY, "_label", n_label / total, weight).toDF(
        *_WORD_KEY, "label", "prior", "weight"
    )
