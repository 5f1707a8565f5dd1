"""Document quality classifier: a calibrated two-layer MLP over pooled random-indexing vectors.

Word vectors are computed from all texts, labelled or not. The network is trained on a bounded
sample of the labelled documents. A score depends only on the full text, so exact duplicates get the
same score. Null texts and texts with no words map to the zero vector and get its score. With no
labels, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from cardsift.llm.arrays import from_list_array, to_list_array
from cardsift.llm.network import MLPClassifier, fit_mlp
from cardsift.llm.random_indexing import (
    WordVectorConfig,
    pool_word_vectors,
    pooled_dimension,
    compute_word_vectors,
)
from cardsift.llm.words import make_text_udf

# Maximum number of training examples; their feature vectors take about 10 MB.
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A broadcast word vector table and the classifier trained on its pooled vectors."""

    vectors: Broadcast
    network: MLPClassifier

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that a text has label 1."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(
                    pool_word_vectors(texts, self.vectors.value)
                ).round(6)
            )

        return make_text_udf(score_batch, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: WordVectorConfig = WordVectorConfig(),
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on ``docs`` using ``labels`` (``doc_id`` and ``quality``).

    At most ``max_examples`` documents are sampled, by a seeded hash of their ids. Labels other than
    0 and 1, labels for unknown documents and ids with conflicting labels are ignored. Duplicate ids
    yield a single example.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        compute_word_vectors(docs, config)
    )
    n_features = pooled_dimension(vectors.value)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.full(len(texts), n_features),
            pool_word_vectors(texts, vectors.value).ravel(),
        )

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", make_text_udf(extract_features, "array<float>")("text"))
        .groupBy("draw", "doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = from_list_array(examples["features"])[1].reshape(-1, n_features)
    return QualityModel(vectors, fit_mlp(features, examples["label"].to_numpy(), seed))
