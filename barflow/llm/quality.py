"""Text quality classifier trained with positive-unlabelled (PU) learning.

Unlabelled web text is a mixture of good and bad documents. Its loss when treated as negative, minus
the contribution of its positive fraction, is an unbiased estimate of the negative risk. Training
minimises that estimate, constrained to be non-negative, plus the loss on trusted texts (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The positive fraction,
or class prior, is estimated from the texts most similar to the trusted ones (Garg et al., "Mixture
Proportion Estimation and PU Learning", 2021).

The model is linear in document-level features: surface statistics that apply to any
whitespace-delimited language, and hashed word frequencies. Null text is scored as empty text. If
either the trusted or the unlabelled set is empty, every text scores 0.5. Rows are scored
independently, and empty input produces empty output.
"""

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barflow.llm.learning import Adam
from barflow.llm.sampling import balanced_sample
from barflow.llm.tasks import MEGABYTE, Block, map_texts

_PROSE_MARKS = ".,;:'\"()-"
# Byte classes whose relative frequencies are used as features.
_BYTE_KINDS = [
    string.ascii_uppercase,
    string.digits,
    _PROSE_MARKS,
    "!?",
    "".join(char for char in string.punctuation if char not in _PROSE_MARKS + "!?"),
    "\n",
]
_BYTE_KIND_MATRIX = np.array(
    [[chr(byte) in kind for byte in range(256)] for kind in _BYTE_KINDS], float
)
_NUM_SURFACE_STATISTICS = len(_BYTE_KINDS) + 6
_WORD_BUCKETS = 256
_NON_LETTERS = (string.punctuation + string.digits).encode()
# Ratios are smoothed as if each text had this many extra plain words, to stabilise short texts.
_SMOOTHING_WORDS = 10
_SMOOTHING_BYTES = 6 * _SMOOTHING_WORDS
# A statistic is penalised as an outlier only beyond this many trusted-set standard deviations.
_NORMAL_RANGE_SPREADS = 2
_MIN_SPREAD = 0.01
_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model over text statistics, normalised with ``typical`` and ``spread``."""

    typical: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    prior: float

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        scored = docs.withColumn("score", self._scores(text_col))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving all columns unchanged."""
        return docs.filter(self._scores(text_col) >= threshold)

    def probabilities(self, texts: Block) -> np.ndarray:
        """Return the probability that each text is high quality."""
        features = _build_features(
            compute_text_statistics(texts), self.typical, self.spread
        )
        return _sigmoid(features @ self.coefficients)

    def _scores(self, text_col: str) -> Column:
        return map_texts(
            text_col, lambda texts: pa.array(self.probabilities(texts)), "double"
        )


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 8_000,
    max_bytes: int = 32 * MEGABYTE,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with ``trusted_ids`` as the positives and all documents as the unlabelled set.

    The combined sample is capped at ``max_rows`` texts and ``max_bytes`` in total. ``prior`` is the
    fraction of good documents, if known.
    """
    labels = trusted_ids.select(id_col, lit(True)).union(
        docs.select(id_col, lit(False))
    )
    sample = balanced_sample(
        docs.select(id_col, text_col), labels, max_rows, max_bytes, seed
    )
    statistics = compute_text_statistics(sample.texts)
    is_trusted = np.array(sample.labels, bool)
    return train_quality_model(statistics[is_trusted], statistics[~is_trusted], prior)


def train_quality_model(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Train on the :func:`compute_text_statistics` output for trusted and unlabelled texts."""
    if not len(trusted) or not len(unlabelled):
        placeholder = np.ones(trusted.shape[1])
        coefficients = np.zeros(
            _build_features(trusted, placeholder, placeholder).shape[1]
        )
        return QualityModel(placeholder, placeholder, coefficients, 1.0)
    median = np.median(trusted, axis=0)
    std = trusted.std(axis=0) + _MIN_SPREAD
    positives, mixture = (
        _build_features(stats, median, std) for stats in (trusted, unlabelled)
    )
    prior = estimate_prior(positives, mixture) if prior is None else prior
    return QualityModel(median, std, minimise_risk(positives, mixture, prior), prior)


def minimise_risk(
    positives: np.ndarray,
    mixture: np.ndarray,
    prior: float,
    steps: int = 300,
    decay: float = 2e-4,
) -> np.ndarray:
    """Return the coefficients that minimise the non-negative PU risk under the sigmoid loss."""
    weights = {"linear": np.zeros(positives.shape[1])}
    coef, optimiser = weights["linear"], Adam(weights)
    for step in range(steps):
        pos_probs = _sigmoid(positives @ coef)
        mix_probs = _sigmoid(mixture @ coef)
        pos_grad = prior * (pos_probs * (1 - pos_probs)) @ positives / len(positives)
        neg_risk_grad = (mix_probs * (1 - mix_probs)) @ mixture / len(
            mixture
        ) - pos_grad
        neg_risk = mix_probs.mean() - prior * pos_probs.mean()
        # A risk estimate below zero indicates overfitting, so apply gradient ascent to it instead.
        gradient = neg_risk_grad - pos_grad if neg_risk >= 0 else -neg_risk_grad
        gradient[:-1] += decay * coef[:-1]
        optimiser.step({"linear": gradient}, 0.1 * (1 - step / steps))
        # Surface statistics far outside the trusted range must never be rewarded.
        coef[: 2 * _NUM_SURFACE_STATISTICS] = coef[: 2 * _NUM_SURFACE_STATISTICS].clip(
            max=0
        )
    return coef


def estimate_prior(positives: np.ndarray, mixture: np.ndarray) -> float:
    """Estimate the class prior as the ratio of mixture to positive mass above a score threshold.

    Scores are computed out of fold. The threshold is chosen to minimise the ratio's upper
    confidence bound.
    """
    scores = [np.zeros(len(positives)), np.zeros(len(mixture))]
    folds = [
        np.random.default_rng(0).permutation(len(group)) % _FOLDS for group in scores
    ]
    for fold in range(_FOLDS if min(map(len, scores)) >= _FOLDS else 0):
        held_out = [fold_ids == fold for fold_ids in folds]
        # A prior of 0.5 reduces the risk to that of classifying positive versus unlabelled.
        coef = minimise_risk(
            positives[~held_out[0]],
            mixture[~held_out[1]],
            prior=0.5,
            steps=100,
            decay=1e-3,
        )
        for group, features, mask in zip(scores, (positives, mixture), held_out):
            group[mask] = features[mask, :-1] @ coef[:-1]
    cutoffs = np.unique(scores[0])
    pos_tail, mix_tail = (
        1 - np.sort(group).searchsorted(cutoffs) / len(group) for group in scores
    )
    # Dvoretzky-Kiefer-Wolfowitz bound on the error of both samples, at 90% confidence.
    error_bound = sum(np.sqrt(np.log(40) / (2 * len(group))) for group in scores)
    best_idx = np.argmin((mix_tail + error_bound) / pos_tail)
    return min(float(mix_tail[best_idx] / pos_tail[best_idx]), 1.0)


def compute_text_statistics(texts: Block) -> np.ndarray:
    """Return one row per text: surface statistics, then square roots of hashed word frequencies.

    The surface statistics are the byte class frequencies; the fractions of words that have no
    letters, repeat the previous word or are the most frequent word; lexical diversity; mean word
    length; and the fraction of bytes in duplicate lines.
    """
    rows = np.zeros((len(texts), _NUM_SURFACE_STATISTICS + _WORD_BUCKETS))
    for row, text in zip(rows, texts):
        words = text.lower().split()
        lines = list(filter(bytes.strip, text.splitlines()))
        counts = Counter(words)
        smoothed_length = len(words) + _SMOOTHING_WORDS
        histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        buckets = (
            np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % _WORD_BUCKETS
        )
        frequencies = np.bincount(
            buckets, np.fromiter(counts.values(), float), _WORD_BUCKETS
        )
        row[_NUM_SURFACE_STATISTICS:] = np.sqrt(frequencies / smoothed_length)
        row[:_NUM_SURFACE_STATISTICS] = (
            *_BYTE_KIND_MATRIX @ histogram / (len(text) + _SMOOTHING_BYTES),
            (len(words) - len(text.translate(None, _NON_LETTERS).split()))
            / smoothed_length,
            sum(map(eq, words, words[1:])) / smoothed_length,
            max(counts.values(), default=0) / smoothed_length,
            np.log(len(counts) + _SMOOTHING_WORDS) / np.log(smoothed_length),
            np.log((len(text) + _SMOOTHING_BYTES) / smoothed_length),
            (sum(map(len, lines)) - sum(map(len, set(lines))))
            / (len(text) + _SMOOTHING_BYTES),
        )
    return rows


def _build_features(
    statistics: np.ndarray, median: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Stack high and low outlier features, bounded signed deviations, word features and a bias."""
    surface, word_freqs = np.hsplit(statistics - median, [_NUM_SURFACE_STATISTICS])
    deviation = surface / (_NORMAL_RANGE_SPREADS * std[:_NUM_SURFACE_STATISTICS])
    excess = np.log(np.maximum(np.hstack([deviation, -deviation]), 1))
    # Centring preserves relative word usage while removing the effect of vocabulary size.
    word_features = word_freqs - word_freqs.mean(axis=1, keepdims=True)
    return np.column_stack(
        [excess, np.tanh(deviation) / 2, word_features, np.ones(len(surface))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
