"""Toxicity scoring with a sparse linear model trained on labelled documents.

The model is fitted in one task on a bounded sample of the labelled documents (see `ftrl`). Its few
non-zero weights are broadcast, so documents are scored map-side without a shuffle.
A document's score depends only on its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    chunks,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
)
from tallymart.llm.ftrl import Ftrl, hashed_features, log_odds, sigmoid
from tallymart.operators.joins import union_by_name

THRESHOLD = 0.7

_FEATURE_FILTER_SIZE = 1 << 18


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Logistic regression model: log-odds are the intercept plus the weights of a text's features."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def _probability(self, docs: DataFrame, text_column: str) -> Column:
        sc = docs.sparkSession.sparkContext
        broadcast_model = sc.broadcast((self.intercept, self.features, self.weights))

        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            intercept, features, weights = broadcast_model.value
            feature_filter = np.zeros(_FEATURE_FILTER_SIZE, bool)
            feature_filter[features % _FEATURE_FILTER_SIZE] = True
            for texts in chunks(batches):
                candidates, offsets = hashed_features(texts, feature_filter)
                indices = np.minimum(
                    np.searchsorted(features, candidates), len(features) - 1
                )
                contributions = weights[indices] * (features[indices] == candidates)
                margins = intercept + np.bincount(
                    offsets_to_parent_indices(offsets), contributions, len(texts)
                )
                yield pa.array(sigmoid(margins), pa.float64())

        return predict_toxicity(F.col(text_column))

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a `score` column with the probability (0 to 1) that the text as a whole is toxic.

        Null and empty texts are scored by the intercept alone. Identical texts get the same score,
        and duplicate rows are preserved. An existing `score` column is replaced; all others pass
        through.
        """
        return docs.withColumn("score", self._probability(docs, text_column))

    def drop_toxic(
        self,
        docs: DataFrame,
        *,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        return docs.where(self._probability(docs, text_column) < threshold)


def _fit(
    batches: Iterator[pa.RecordBatch], learner: Ftrl, room: int
) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        for features, label in zip(batch["features"], batch["label"].to_pylist()):
            if len(features) <= room:
                room -= len(features)
                examples.append(features.values.to_numpy().copy())
                labels.append(label)
    intercept, features, weights = learner.fit(examples, labels)
    yield pa.record_batch(
        {
            "bias": [intercept - log_odds(sum(labels), len(labels) - sum(labels))],
            "features": to_list_array(features, counts_to_offsets([len(features)])),
            "weights": to_list_array(weights, counts_to_offsets([len(weights)])),
        }
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    learner: Ftrl = Ftrl(),
    max_rows_per_class: int = 10_000,
    max_total_features: int = 32_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents whose id has a label (1 for toxic, 0 for non-toxic).

    The training sample has two limits: `max_rows_per_class`, selected by a hash of the id, and
    `max_total_features` across all sampled documents, at about four features per word. These also
    bound the model size. The intercept is recalibrated to the toxic rate among all labelled ids.

    Null ids and null labels are ignored. Each id is one example, uses its lexicographically smallest
    text, and is toxic if any of its labels is. With no labels, every text scores 0.5.
    """
    labels_by_id = (
        labels.select(id_column, (F.col(label_column).cast("int") != 0).cast("int"))
        .toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sort_keys = F.xxhash64("id"), F.col("id")
    sample = union_by_name(
        labels_by_id.where(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(max_rows_per_class)
        for label in (0, 1)
    )

    @F.arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (to_list_array(*hashed_features(texts)) for texts in chunks(batches))

    model_rows = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(F.broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("id", "label", extract_features("text").alias("features"))
        .repartition(1)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_fit, learner=learner, room=max_total_features),
            "bias double, features array<int>, weights array<float>",
        )
        .collect()
    )
    bias, feature_ids, weights = model_rows[0] if model_rows else (0.0, [], [])
    class_counts = labels_by_id.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    return ToxicityModel(
        bias + log_odds(*class_counts),
        np.array(feature_ids, np.int32),
        np.array(weights, np.float64),
    )
