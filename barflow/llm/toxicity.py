"""Bag-of-subwords toxicity classifier, based on Joulin et al. and Bojanowski et al. (2017).

A text is represented by the character n-grams of its lowercased words, including word boundaries.
The n-gram embeddings are averaged and fed to a linear softmax layer, and both are trained jointly.
An unseen misspelling still shares most of its n-grams, and therefore embeddings, with the original
word.

A few words can make a long text toxic, and their signal would be lost among a million trainable
embeddings. Only n-grams significantly associated with the label get one; the rest count as zero.

Null or empty text is scored as an empty bag. If the training set has a single class, that class is
always predicted; if it is empty, nothing is predicted toxic. Rows are scored independently, and
empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.llm.learning import Adam, Weights, softmax_gradients, softmax_layer
from barflow.llm.sampling import Sample, balanced_sample
from barflow.llm.tasks import MEGABYTE, Block, map_texts, lengths_to_offsets

SHORTEST, LONGEST = 3, 7

_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_CHARACTERS_AT_ONCE = 1 << 16
# Pad each bag with this many zero vectors so one spurious n-gram can't dominate a short text.
_PADDING = 1500
# Minimum G statistic for an n-gram to count as evidence for and against toxicity, respectively.
# These correspond to p-values of about 0.01 and 0.00001.
_SIGNIFICANT_FOR, _SIGNIFICANT_AGAINST = 6, 20
_VECTOR_SCALE = 10


@dataclass(frozen=True)
class ToxicityModel:
    """Selected hash ``buckets``, their embedding ``vectors`` and the ``output`` layer weights."""

    buckets: np.ndarray
    weights: Weights

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        scores = map_texts(
            text_col, lambda texts: pa.array(self.probabilities(texts)), "double"
        )
        scored = docs.withColumn("score", scores)
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def probabilities(self, texts: Block) -> np.ndarray:
        """Return the probability that each text is toxic."""
        mean_embeddings = (
            _bucket_frequencies(texts, self.buckets) @ self.weights["vectors"]
        )
        return softmax_layer(
            self.weights["output"], mean_embeddings.astype(np.float64)
        )[1]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 5_000,
    max_bytes: int = 20 * MEGABYTE,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on documents labelled 0 or 1, capped at ``max_rows`` and ``max_bytes`` total."""
    label = col(label_col).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(id_col, label)
    sample = balanced_sample(
        docs.select(id_col, text_col), valid_labels, max_rows, max_bytes, seed
    )
    return train_toxicity_model(sample, seed=seed)


def train_toxicity_model(
    sample: Sample,
    *,
    max_subwords: int = 2048,
    width: int = 8,
    steps: int = 600,
    batch_size: int = 128,
    rate: float = 0.05,
    decay: float = 1e-5,
    seed: int = 0,
) -> ToxicityModel:
    """Train the softmax and ``width``-dimensional embeddings for up to ``max_subwords`` n-grams.

    Both classes are sampled with equal probability, regardless of class imbalance.
    """
    labels = np.array(sample.labels, np.intp)
    buckets, log_odds = _select_informative_buckets(sample.texts, labels, max_subwords)
    # Scale embeddings by their log odds so that more predictive n-grams get larger updates.
    scales = (_VECTOR_SCALE * log_odds[:, None]).astype(np.float32)
    rng = np.random.default_rng(seed)
    weights = {
        "vectors": np.zeros((len(buckets), width), np.float32),
        "output": np.column_stack([rng.normal(0, 0.5, (2, width)), [1, -1]]).astype(
            np.float32
        ),
    }
    frequencies = _bucket_frequencies(sample.texts, buckets)
    optimiser = Adam(weights)
    sample_weights = 1 / np.bincount(labels)[labels]
    for step in range(steps if len(labels) else 0):
        batch_idx = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        batch = frequencies[batch_idx]
        output_grad, hidden_grad = softmax_gradients(
            weights["output"], batch @ (weights["vectors"] * scales), labels[batch_idx]
        )
        grad_sums = {"vectors": batch.T @ hidden_grad * scales, "output": output_grad}
        optimiser.step(
            {
                name: total / batch_size + decay * weights[name]
                for name, total in grad_sums.items()
            },
            rate * (1 - step / steps),
        )
    return ToxicityModel(buckets, weights | {"vectors": weights["vectors"] * scales})


def _select_informative_buckets(
    texts: Block, labels: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant buckets by G-test, and their absolute log odds ratios."""
    doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        doc_buckets = [
            buckets[valid]
            for _, buckets, valid in _iter_ngram_buckets(_to_code_points([text])[0])
        ]
        doc_freqs[label][np.concatenate(doc_buckets)] += 1
    candidates = np.flatnonzero(doc_freqs.max(axis=0) > 1)
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    smoothing = (class_sizes + 1) / (class_sizes + 1).sum()
    observed = (
        np.stack([doc_freqs[:, candidates], class_sizes - doc_freqs[:, candidates]])
        + smoothing
    )
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / observed.sum(axis=(0, 1))
    )
    log_odds = np.diff(np.log(observed[0] / observed[1]), axis=0)[0]
    significance = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    significance -= np.where(log_odds > 0, _SIGNIFICANT_FOR, _SIGNIFICANT_AGAINST)
    selected = np.argsort(-significance, kind="stable")[:limit]
    selected = selected[significance[selected] >= 0]
    return candidates[selected], np.abs(log_odds[selected])


def _bucket_frequencies(texts: Block, buckets: np.ndarray) -> np.ndarray:
    """Return a text-by-bucket matrix of n-gram counts divided by the padded bag size."""
    bucket_to_column = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(len(buckets)))
    bucket_to_column[buckets] = 1 + np.arange(len(buckets))
    code_points, offsets = _to_code_points(texts)
    counts = np.zeros((len(texts), len(buckets)), np.float32)
    ngrams_per_position = np.zeros(len(code_points), np.uint8)
    for start, ngram_buckets, valid in _iter_ngram_buckets(code_points):
        ngrams_per_position[start : start + len(valid)] += valid
        columns = bucket_to_column.take(ngram_buckets)
        hits = np.flatnonzero((columns > 0) & valid)
        text_idx = offsets.searchsorted(start + hits, "right") - 1
        np.add.at(
            counts.reshape(-1),
            text_idx * len(buckets) + columns[hits] - 1,
            np.float32(1),
        )
    bag_sizes = np.array(
        [ngrams_per_position[start:end].sum() for start, end in pairwise(offsets)]
    )
    counts /= bag_sizes[:, None] + _PADDING
    return counts


def _to_code_points(texts: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and text offsets, with a space before each text and padding at the end."""
    prefixed = [" " + text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        ("".join(prefixed) + " " * LONGEST).encode("utf-32-le"), np.uint32
    )
    return np.maximum(code_points, _SPACE), lengths_to_offsets(map(len, prefixed))


def _iter_ngram_buckets(
    code_points: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, buckets and within-word mask for each chunk and n-gram length."""
    for start in range(0, len(code_points) - LONGEST, _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + LONGEST]
        num_positions = len(chunk) - LONGEST
        non_space = chunk != _SPACE
        hashes = np.zeros(num_positions, np.uint32)
        valid = np.ones(num_positions, bool)
        for length in range(1, LONGEST + 1):
            hashes = (hashes + chunk[length - 1 :][:num_positions]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if length > 2:
                valid = valid & non_space[length - 2 :][:num_positions]
            if length >= SHORTEST:
                yield start, hashes >> (32 - _BUCKET_BITS), valid
