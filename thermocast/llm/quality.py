"""Document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling.

Word vectors are learned from the full corpus. The network is trained on a bounded sample of labelled documents,
with pooling done on the executors. Scoring is a single pass with no shuffle and uses only the text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.batches import apply_text_udf
from thermocast.llm.columns import column, text_or_empty
from thermocast.llm.parameters import load_parameters, save_parameters
from thermocast.llm.sampling import bounded_sample
from thermocast.llm.word_vectors import (
    POOLED_PART_WIDTHS,
    POOLED_WIDTH,
    learn_word_vectors,
    pool_documents,
)
from thermocast.settings import SEED

MIN_SCORE = 0.3
MAX_LABELLED_ROWS = 20_000

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.05
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-3

# 1/FOLDS of the labelled documents are held out for evaluation, and 1/FOLDS of the rest are used for calibration.
FOLDS = 5
TEMPERATURES = np.geomspace(0.1, 10, 101)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set: the CRC-32 of its id as a string is divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


@dataclass(frozen=True)
class QualityClassifier:
    """Feed-forward network with standardised inputs, one ReLU hidden layer and a single output logit."""

    means: np.ndarray
    scales: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute logits, summing row by row so that a document's result does not depend on its batch."""
        hidden = (
            np.einsum(
                "ij,jk->ik", (features - self.means) / self.scales, self.hidden_weights
            )
            + self.hidden_biases
        )
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and classifier used for scoring. Just over 8 MB of arrays, regardless of corpus size."""

    word_vectors: np.ndarray
    network: QualityClassifier

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be scored consistently."""
        save_parameters(
            spark, {"word_vectors": self.word_vectors, **vars(self.network)}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the model saved at ``path``. It reproduces the original scores exactly."""
        parameters = load_parameters(spark, path)
        return cls(parameters.pop("word_vectors"), QualityClassifier(**parameters))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability, from 0 to 1, that the full text is labelled high quality.

        Null, empty and blank texts score 0. Identical texts, including duplicate rows, get the same score. Empty
        input returns no rows. Other columns are preserved, including nulls; an existing ``score`` is overwritten.
        """
        return docs.withColumn("score", self._scores(docs, text_col))

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self._scores(docs, text_col) >= min_score)

    def _scores(self, docs: DataFrame, text_col: str) -> Column:
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            features = pool_documents(texts, broadcast_vectors.value)
            return pa.array(network.probabilities(features) * features.any(axis=1))

        return apply_text_udf(score_batch, "double", text_or_empty(text_col))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the network on up to ``max_labelled_rows`` labelled documents.

    Training excludes holdout labels, labels other than 0 and 1, null or unmatched ids, and texts with no words.
    Documents are deduplicated by id, taking the minimum label and maximum text. If either class is missing, the
    network predicts the smoothed positive rate for every text, which is 0.5 when there are no examples.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    all_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    train_labels = all_labels.filter(
        F.col("label").isin(0, 1) & ~is_held_out(F.col("id"))
    )
    matched_labels = (
        train_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "semi")
    )
    sample = bounded_sample(
        matched_labels, "id", max_labelled_rows, matched_labels.count()
    )

    word_vectors = learn_word_vectors(docs, text_col, seed)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in pool_documents(batch, broadcast_vectors.value).astype(
                    np.float32
                )
            ],
            pa.binary(),
        )

    sampled_docs = (
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    examples = sampled_docs.select(
        "id",
        "label",
        apply_text_udf(pool_batch, "binary", F.col("text")).alias("pooled"),
    ).toArrow()
    examples = examples.sort_by("id")
    features = np.frombuffer(
        b"".join(examples["pooled"].to_pylist()), np.float32
    ).reshape(-1, POOLED_WIDTH)
    has_words = features.any(axis=1)
    network = fit_network(
        features[has_words].astype(float), examples["label"].to_numpy()[has_words], seed
    )
    return QualityModel(word_vectors, network)


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = SEED
) -> QualityClassifier:
    """Train on a stratified 80% of the examples and calibrate the temperature on the rest."""
    rng = np.random.default_rng(seed)
    class_indices = [
        rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)
    ]
    if not all(map(len, class_indices)):
        n_features = features.shape[1]
        prior_logit = np.log(
            [(len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)]
        )
        return QualityClassifier(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            prior_logit,
        )
    is_calibration = np.isin(
        np.arange(len(labels)),
        np.concatenate([indices[FOLDS - 1 :: FOLDS] for indices in class_indices]),
    )
    network = _train(features[~is_calibration], labels[~is_calibration], rng)
    return replace(
        network,
        temperature=calibrate_temperature(
            network.logits(features[is_calibration]), labels[is_calibration]
        ),
    )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Labels are smoothed as in Platt (1999); otherwise a small, perfectly classified set would drive it to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> QualityClassifier:
    """Minimise log loss using SGD with momentum and linear learning rate decay."""
    # Scale each pooled vector to the total variance of one scalar feature so that it does not dominate the scalars.
    means = features.mean(axis=0)
    scales = (features.std(axis=0) + 0.01) * np.sqrt(
        np.repeat(POOLED_PART_WIDTHS, POOLED_PART_WIDTHS)
    )
    hidden_weights = rng.normal(0, POOLED_WIDTH**-0.5, (POOLED_WIDTH, HIDDEN_UNITS))
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    hidden_biases = np.zeros(HIDDEN_UNITS)
    output_bias = np.zeros(1)
    parameters = [hidden_weights, hidden_biases, output_weights, output_bias]
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    for learning_rate in np.linspace(LEARNING_RATE, 0, TRAINING_STEPS):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        inputs = (features[batch_indices] - means) / scales
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(),
        ]
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity[:] = MOMENTUM * velocity + gradient + WEIGHT_DECAY * parameter
            parameter -= learning_rate * velocity
    return QualityClassifier(means, scales, *parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
