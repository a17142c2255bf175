"""Licence scanning: a paragraph classifier predicts a licence family, and template matching confirms it.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. It is trained on
randomly augmented notices mixed with prose from the corpus, so it needs no labelled data. In addition to the families,
its classes are ``none`` for ordinary text and ``unknown`` for notices of other licences. Held-out examples calibrate
the softmax temperature and the probability threshold below which a predicted family is also reported as ``unknown``.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from ridelens.llm.arrays import distinct, sequence_indices, is_run_start
from ridelens.llm.blocks import map_text_blocks, sanitize_text
from ridelens.llm.learning import Weights, minimize, softmax
from ridelens.llm.license_texts import (
    LICENSES,
    MENTION_TEMPLATES,
    NON_LICENSE_NAMES,
    NOTICE_TEMPLATES,
    OTHER_LICENSE_NAMES,
    License,
)
from ridelens.llm.samples import draw, bottom_k_sample
from ridelens.llm.words import Words, flatten_code_points, tokenize_alphanumeric

NONE, UNKNOWN = "none", "unknown"

_FINDING_SCHEMA = (
    "struct<family: string, license_id: string, confirmed: boolean, probability: double, similarity: double, "
    "span_start: int, span_end: int>"
)
_SENTENCE_ENDS = [ord(char) for char in ".!?\n"]
_PROSE_CHARS = 400
_BATCH_SIZE = 256


@dataclass(frozen=True)
class LicenseTrainingConfig:
    """Settings for :func:`fit_license_model`.

    ``prose_passages`` limits the number of corpus passages sampled as ordinary text. ``false_accepts`` is the maximum
    fraction of held-out unknown notices and ordinary passages that may be assigned a family. ``min_similarity`` is
    the fraction of a template's bigrams that a paragraph must contain to be confirmed.
    """

    prose_passages: int = 2_000
    examples_per_class: int = 300
    false_accepts: float = 0.01
    min_similarity: float = 0.8
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class NgramVocabulary:
    """A word vocabulary and an index of unigrams and bigrams, encoded as integers from their word ids."""

    vocabulary: pa.Array
    codes: pd.Index

    @classmethod
    def of(cls, texts: Sequence[str]) -> NgramVocabulary:
        """Build a vocabulary of all unigrams and bigrams in ``texts``."""
        words = _tokenize(texts)
        vocabulary = pc.unique(words.spellings)
        return cls(
            vocabulary,
            pd.Index(distinct(_encode_ngrams(words, words.bounds, vocabulary)[1])),
        )

    def present(
        self, words: Words, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse binary paragraph-by-n-gram matrix as row and column indices in row-major order."""
        rows, codes = _encode_ngrams(words, bounds, self.vocabulary)
        columns = self.codes.get_indexer(codes)
        return np.divmod(
            distinct((rows * len(self.codes) + columns)[columns >= 0]), len(self.codes)
        )

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        """Return the dense binary n-gram feature matrix, treating each text as one paragraph."""
        words = _tokenize(texts)
        features = np.zeros((len(texts), len(self.codes)), bool)
        features[self.present(words, words.bounds)] = True
        return features


@dataclass(frozen=True)
class LicenseTemplates:
    """Templates for confirming a prediction. Each has a licence and a row marking its bigrams in the n-gram vocabulary."""

    licenses: tuple[License, ...]
    pairs: np.ndarray

    @classmethod
    def of(
        cls, licenses: Sequence[License], ngrams: NgramVocabulary
    ) -> LicenseTemplates:
        """Build templates from passages and names. Single-word names are ambiguous, so they match only in a notice."""
        templates = [
            (lic, text)
            for lic in licenses
            for text in (*lic.names, *_generate_notices(lic))
        ]
        bigrams = ngrams.matrix([text for _, text in templates]) & (
            ngrams.codes > len(ngrams.vocabulary)
        )
        nonempty_rows = np.flatnonzero(bigrams.any(axis=1))
        return cls(
            tuple(templates[i][0] for i in nonempty_rows), bigrams[nonempty_rows]
        )

    def closest(self, columns: np.ndarray, family: str) -> tuple[float, str]:
        """Return the bigram containment and licence id of the family's best template. Longer templates win ties."""
        family_rows = [i for i, lic in enumerate(self.licenses) if lic.family == family]
        overlap = self.pairs[np.ix_(family_rows, columns)].sum(axis=1)
        sizes = self.pairs[family_rows].sum(axis=1)
        best = np.lexsort((sizes, overlap / sizes))[-1]
        return (
            float(overlap[best] / sizes[best]),
            self.licenses[family_rows[best]].identifier,
        )


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier with its templates. ``classes`` begins with ``none`` and ``unknown``."""

    classes: tuple[str, ...]
    grams: NgramVocabulary
    weights: Weights
    templates: LicenseTemplates
    min_similarity: float
    min_probability: float = 0.5

    def probabilities(
        self, rows: np.ndarray, columns: np.ndarray, num_paragraphs: int
    ) -> np.ndarray:
        """Return class probabilities for each row of a sparse matrix from :meth:`NgramVocabulary.present`."""
        logits = np.tile(self.weights["bias"], (num_paragraphs, 1))
        row_starts = np.flatnonzero(is_run_start(rows))
        logits[rows[row_starts]] += np.add.reduceat(
            self.weights["grams"].take(columns, axis=0), row_starts
        )
        return softmax(logits.astype(np.float64))

    def scan(self, texts: pa.Array) -> dict:
        """Return each text's findings and overall licence family."""
        code_points, bounds = flatten_code_points(texts)
        words = tokenize_alphanumeric(code_points, bounds)
        para_bounds = _paragraph_bounds(code_points, bounds)
        rows, columns = self.grams.present(
            words, np.searchsorted(words.starts, para_bounds)
        )
        probs = self.probabilities(rows, columns, len(para_bounds) - 1)
        findings = [[] for _ in range(len(texts))]
        for para_idx in np.flatnonzero(probs[:, 0] < 0.5):
            text_idx = np.searchsorted(bounds, para_bounds[para_idx], "right") - 1
            para_columns = columns[
                slice(*np.searchsorted(rows, [para_idx, para_idx + 1]))
            ]
            span = {
                "span_start": para_bounds[para_idx] - bounds[text_idx],
                "span_end": para_bounds[para_idx + 1] - 1 - bounds[text_idx],
            }
            findings[text_idx].append(
                {**self._judge(probs[para_idx], para_columns), **span}
            )
        return {
            "findings": findings,
            "license_family": [
                _resolve_license_family(text_findings) for text_findings in findings
            ],
        }

    def _judge(self, probs: np.ndarray, columns: np.ndarray) -> dict:
        best = 2 + probs[2:].argmax()
        similarity, license_id = self.templates.closest(columns, self.classes[best])
        is_confident = probs[best] > self.min_probability
        confirmed = bool(is_confident and similarity >= self.min_similarity)
        return {
            "family": self.classes[best] if is_confident else UNKNOWN,
            "license_id": license_id if confirmed else None,
            "confirmed": confirmed,
            "probability": round(probs[best if is_confident else 1], 6),
            "similarity": similarity,
        }


def fit_license_model(
    docs: DataFrame,
    text: str = "text",
    licenses: Sequence[License] = LICENSES,
    training: LicenseTrainingConfig = LicenseTrainingConfig(),
) -> LicenseModel:
    """Train and calibrate a classifier for the families of ``licenses``, using ``docs`` passages as negative examples.

    Passages are sampled by text hash, and those that resemble a template are excluded. An empty corpus is supported
    because some negative examples are built in.
    """
    class_texts = {
        NONE: [],
        UNKNOWN: [
            template.format(name)
            for name in OTHER_LICENSE_NAMES
            for template in NOTICE_TEMPLATES
        ],
    }
    hard_negatives = [
        template.format(name)
        for name in NON_LICENSE_NAMES
        for template in NOTICE_TEMPLATES
        if "license" not in template.lower()
    ]
    for lic in licenses:
        class_texts[NONE].extend(hard_negatives)
        class_texts.setdefault(lic.family, []).extend(_generate_notices(lic))
        class_texts[NONE].extend(
            template.format(name)
            for name in lic.names or ["licence"]
            for template in MENTION_TEMPLATES
        )
    ngrams = NgramVocabulary.of(
        [example for examples in class_texts.values() for example in examples]
    )
    templates = LicenseTemplates.of(licenses, ngrams)
    prose = _sample_prose(docs, text, training)
    similarities = (
        ngrams.matrix(prose).astype(np.float32)
        @ templates.pairs.T
        / templates.pairs.sum(axis=1)
    )
    prose = [
        passage
        for passage, row in zip(prose, similarities)
        if row.max() < training.min_similarity
    ] or [""]

    # Hold out the last quarter of the other licences so that calibration uses names not seen in training.
    rng = random.Random(training.seed)
    split = len(class_texts[UNKNOWN]) * 3 // 4
    train_set, holdout_set = (
        {**class_texts, UNKNOWN: subset}
        for subset in (class_texts[UNKNOWN][:split], class_texts[UNKNOWN][split:])
    )
    texts, labels = _generate_examples(
        train_set, prose, training.examples_per_class, rng
    )
    weights = _train(ngrams.matrix(texts), labels, len(class_texts), training)
    model = LicenseModel(
        tuple(class_texts), ngrams, weights, templates, training.min_similarity
    )
    return _calibrate(
        model,
        *_generate_examples(holdout_set, prose, training.examples_per_class // 3, rng),
        training,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text"
) -> DataFrame:
    """Add ``findings``, with one entry per paragraph classified as a licence notice, and ``license_family``.

    A paragraph ends at a blank line or at a line that ends a sentence, so line-wrapped notices are not split. A finding
    has ``family`` and its ``probability``, the ``similarity`` to the closest template, ``confirmed``, ``license_id`` if
    confirmed, and the paragraph's zero-based character span. ``license_family`` is the family of the first confirmed
    finding, with any other family taking precedence over ``proprietary``. It is ``unknown`` if no finding is confirmed,
    and ``none`` if there are no findings, as for a null or empty text.
    """
    return map_text_blocks(
        docs,
        text,
        f"license_family string, findings array<{_FINDING_SCHEMA}>",
        model.scan,
    )


def _resolve_license_family(findings: list[dict]) -> str:
    confirmed_families = [
        finding["family"] for finding in findings if finding["confirmed"]
    ]
    return min(
        confirmed_families,
        key="proprietary".__eq__,
        default=UNKNOWN if findings else NONE,
    )


def _paragraph_bounds(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    newlines = np.flatnonzero(code_points == ord("\n"))
    last_chars = code_points[newlines - 1 - (code_points[newlines - 1] == ord("\r"))]
    return distinct(
        np.concatenate([bounds, newlines[np.isin(last_chars, _SENTENCE_ENDS)] + 1])
    )


def _tokenize(texts: Sequence[str]) -> Words:
    return tokenize_alphanumeric(*flatten_code_points(pa.array(texts, pa.string())))


def _encode_ngrams(
    words: Words, bounds: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and integer code of every unigram and bigram of in-vocabulary words."""
    word_ids = words.numbers(vocabulary)
    positions = np.flatnonzero(word_ids)
    word_ids = word_ids[positions]
    rows = sequence_indices(np.searchsorted(positions, bounds))
    bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
    bigram_codes = (
        word_ids[bigram_starts] * (len(vocabulary) + 1) + word_ids[bigram_starts + 1]
    )
    return np.concatenate([rows, rows[bigram_starts]]), np.concatenate(
        [word_ids, bigram_codes]
    )


def _generate_notices(lic: License) -> list[str]:
    return [
        *lic.passages,
        *(template.format(name) for name in lic.names for template in NOTICE_TEMPLATES),
    ]


def _sample_prose(
    docs: DataFrame, text: str, training: LicenseTrainingConfig
) -> list[str]:
    texts_df = docs.select(sanitize_text(text).alias("text")).withColumn(
        "draw", draw("text", training.seed)
    )
    start = 1 + col("draw") % greatest(length("text") - _PROSE_CHARS, lit(1))
    passages_df = texts_df.withColumn(
        "text", substring("text", start.cast("int"), _PROSE_CHARS)
    )
    sampled_rows = bottom_k_sample(
        passages_df, training.prose_passages, docs.count()
    ).collect()
    return list(dict.fromkeys(row.text for row in sampled_rows))


def _generate_examples(
    class_texts: dict[str, list[str]],
    prose: list[str],
    per_class: int,
    rng: random.Random,
) -> tuple[list[str], np.ndarray]:
    """Generate labelled examples with word dropout and surrounding prose, plus plain prose labelled as class 0."""

    def augment(text: str) -> str:
        dropout_rate = rng.choice((0, 0, 0.1))
        noisy_text = (
            " ".join(word for word in text.split() if rng.random() >= dropout_rate)
            or text
        )
        prefix, suffix = (
            rng.choice(prose)[: rng.choice((0, 0, 60, _PROSE_CHARS))] for _ in range(2)
        )
        return f"{prefix} {noisy_text} {suffix}"

    # Oversample long passages because they have more possible variations than short notices.
    samples = [
        rng.choices(texts, [len(text) ** 2 for text in texts], k=per_class // 4)
        for texts in class_texts.values()
    ]
    samples = [
        weighted + rng.choices(texts, k=per_class - len(weighted))
        for weighted, texts in zip(samples, class_texts.values())
    ]
    lengths = (0, 20, 100, _PROSE_CHARS, 4 * _PROSE_CHARS)
    negatives = [
        " ".join(rng.choices(prose, k=4))[: rng.choice(lengths)]
        for _ in range(4 * per_class)
    ]
    labels = np.concatenate(
        [
            np.repeat(np.arange(len(class_texts)), per_class),
            np.zeros(len(negatives), int),
        ]
    )
    return [*(augment(text) for texts in samples for text in texts), *negatives], labels


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    training: LicenseTrainingConfig,
) -> Weights:
    rng = np.random.default_rng(training.seed)
    targets = np.eye(num_classes, dtype=np.float32)[labels]

    def compute_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = features[batch_indices].astype(np.float32)
        errors = (
            softmax(batch @ weights["grams"] + weights["bias"]) - targets[batch_indices]
        ) / _BATCH_SIZE
        return {
            "grams": batch.T @ errors + 1e-4 * weights["grams"],
            "bias": errors.sum(axis=0),
        }

    initial_weights = {
        "grams": np.zeros((features.shape[1], num_classes), np.float32),
        "bias": np.zeros(num_classes, np.float32),
    }
    return minimize(
        initial_weights, compute_gradients, training.steps, rate=0.1, decay=0.0
    )


def _calibrate(
    model: LicenseModel,
    texts: list[str],
    labels: np.ndarray,
    training: LicenseTrainingConfig,
) -> LicenseModel:
    """Apply temperature scaling (Guo et al., 2017), then pick the lowest threshold within the false accept limit."""
    logits = model.grams.matrix(texts) @ model.weights["grams"] + model.weights["bias"]

    def loss(temperature: float) -> float:
        return -np.log(
            softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    temperature = min(np.geomspace(0.25, 4, 41).tolist(), key=loss)
    negative_scores = softmax(logits[labels < 2] / temperature)[:, 2:].max(axis=1)
    threshold = max(
        0.5, float(np.quantile(negative_scores, 1 - training.false_accepts))
    )
    scaled_weights = {
        name: values / temperature for name, values in model.weights.items()
    }
    return replace(model, weights=scaled_weights, min_probability=threshold)
