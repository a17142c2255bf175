"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but low quality often comes from just a few passages. Each document is treated as a bag of
passages, which are encoded and pooled with gated attention before the result is scored. The encoder, attention layer
and scorer are trained jointly from document labels alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, floor, octet_length, xxhash64

from ridelens.llm.arrays import lengths_to_bounds, sequence_indices, concat_ranges
from ridelens.llm.blocks import map_text_blocks, sanitize_text
from ridelens.llm.learning import Weights, minimize, sigmoid
from ridelens.llm.passages import WORD_BUCKETS, extract_passage_features
from ridelens.llm.samples import draw, bottom_k_sample
from ridelens.workspace import materialize


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Settings for :func:`fit_quality_model`. ``max_documents`` and ``max_passages`` cap the training sample."""

    max_documents: int = 8_000
    max_passages: int = 80_000
    passage_bytes: int = 512
    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 1_500
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted network and its feature scaling parameters. ``weights`` is None if there was no labelled data."""

    passage_bytes: int
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: Weights | None = None

    def score(self, texts: pa.Array) -> dict:
        """Return each text's score and the attention weights of its passages."""
        features, bag_bounds = extract_passage_features(texts, self.passage_bytes)
        if self.weights is None:
            scores = np.full(len(texts), 0.5)
            attention = 1 / np.diff(bag_bounds)[sequence_indices(bag_bounds)]
        else:
            *_, attention, _, scores = forward(
                self.weights, (features - self.centre) / self.scale, bag_bounds
            )
        return {
            "score": scores.round(12),
            "attention": pa.ListArray.from_arrays(bag_bounds, attention.round(12)),
        }


class Activations(NamedTuple):
    """Layer outputs of a forward pass: the first four per passage, the last two per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, sampling whole documents to stay within the size limits.

    Sampling uses a hash of the id, so the model doesn't depend on partitioning. Null ids and labels other than 0 and 1
    are ignored, and conflicting labels are averaged. If there are no labelled documents, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> dict:
        features, bag_bounds = extract_passage_features(texts, training.passage_bytes)
        flat_features = pa.ListArray.from_arrays(
            bag_bounds * features.shape[1], features.astype(np.float32).ravel()
        )
        return {"passages": np.diff(bag_bounds), "features": flat_features}

    sample = _sample_labelled_docs(
        docs, labels, label_column, id_column, text, training
    )
    examples = (
        map_text_blocks(
            sample, "text", "passages long, features array<float>", extract_features
        )
        .drop("text")
        .toArrow()
    )
    if not examples.num_rows:
        return QualityModel(training.passage_bytes)
    examples = examples.sort_by("draw")
    bag_bounds = lengths_to_bounds(examples["passages"].to_numpy())
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(bag_bounds[-1], -1)
    )
    # Hashed word features are mostly noise. Leave them unscaled so they only matter when consistent across many documents.
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    scale[-WORD_BUCKETS:] = 1
    weights = _train(
        (features - mean) / scale, bag_bounds, examples["target"].to_numpy(), training
    )
    return QualityModel(training.passage_bytes, mean, scale, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the weight of each passage in text order.

    Texts are never truncated. A null or empty text is scored as one empty passage.
    """
    return map_text_blocks(
        docs, text, "score double, attention array<double>", model.score
    )


def forward(
    weights: Weights, features: np.ndarray, bag_bounds: np.ndarray
) -> Activations:
    """Run a forward pass over the passages of a batch of documents."""
    doc_indices = sequence_indices(bag_bounds)
    bag_starts = bag_bounds[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[doc_indices])
    attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[doc_indices]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ weights["scorer"] + weights["scorer_bias"])
    return Activations(encoded, content, gate, attention, pooled, scores)


def loss_gradients(
    weights: Weights, features: np.ndarray, bag_bounds: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy between document scores and labels."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, bag_bounds
    )
    doc_indices = sequence_indices(bag_bounds)
    d_score = (scores - targets) / len(targets)
    d_logit = (
        attention
        * d_score[doc_indices]
        * ((encoded - pooled[doc_indices]) @ weights["scorer"])
    )
    d_gated = np.outer(d_logit, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded = (
        np.outer(attention * d_score[doc_indices], weights["scorer"]) + d_via_attention
    ) * (1 - encoded**2)
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_logit,
        "scorer": pooled.T @ d_score,
        "scorer_bias": d_score.sum(keepdims=True),
    }


def init_weights(n_features: int, training: QualityTrainingConfig) -> Weights:
    """Initialize a network of the given size with small random weights and zero biases."""
    rng = np.random.default_rng(training.seed)
    n_hidden = training.hidden_units
    n_attention = training.attention_units
    shapes = {
        "encoder": (n_features, n_hidden),
        "content": (n_hidden, n_attention),
        "gate": (n_hidden, n_attention),
        "attention": (n_attention,),
        "scorer": (n_hidden,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    return {**weights, "encoder_bias": np.zeros(n_hidden), "scorer_bias": np.zeros(1)}


def _train(
    features: np.ndarray,
    bag_bounds: np.ndarray,
    targets: np.ndarray,
    training: QualityTrainingConfig,
) -> Weights:
    rng = np.random.default_rng(training.seed)
    bag_sizes = np.diff(bag_bounds)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(targets), size=training.batch_documents)
        batch_features = features[
            concat_ranges(bag_bounds[batch_indices], bag_sizes[batch_indices])
        ].astype(np.float64)
        return loss_gradients(
            weights,
            batch_features,
            lengths_to_bounds(bag_sizes[batch_indices]),
            targets[batch_indices],
        )

    initial_weights = init_weights(features.shape[1], training)
    return minimize(
        initial_weights,
        compute_batch_gradients,
        training.steps,
        training.learning_rate,
        training.weight_decay,
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text: str,
    training: QualityTrainingConfig,
) -> DataFrame:
    """Return the training sample with columns ``draw``, ``text`` and ``target``.

    Ids are sampled before any text is read, so only the sampled texts are shuffled.
    """
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("target")
    )
    texts = docs.select(col(id_column).alias("id"), sanitize_text(text).alias("text"))
    targets = (
        doc_labels.filter(col("target").isin(0, 1))
        .groupBy("id")
        .agg(avg("target").alias("target"))
    )
    matched_ids = targets.join(texts.select("id").distinct(), "id").withColumn(
        "draw", draw("id", training.seed)
    )
    sampled_ids = bottom_k_sample(
        matched_ids, training.max_documents, matched_ids.count()
    ).drop("draw")
    sample = materialize(
        texts.join(broadcast(sampled_ids), "id")
        .distinct()
        .withColumn("draw", xxhash64("id", "text"))
    )
    n_passages = floor(octet_length("text") / training.passage_bytes) + 1
    running_total = F.sum(n_passages).over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    eligible = sample.filter(n_passages <= training.max_passages).select(
        "draw", running_total.alias("so_far")
    )
    selected = eligible.filter(col("so_far") <= training.max_passages).select("draw")
    return sample.join(broadcast(selected), "draw").select("draw", "text", "target")
