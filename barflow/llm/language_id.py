"""Language identification with a byte-level bidirectional GRU.

A forward and a backward GRU process each text's UTF-8 bytes. Their hidden states give a language
distribution at every position, and the document's distribution is the mean over all positions.

Texts are processed in sliding windows with overlapping context on both sides, so each byte is
labelled exactly once, memory is bounded, and one long text fills a batch as well as many short ones.

Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the
model had no training data. Ties resolve to the first language in code point order. Rows are
labelled independently, and empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from barflow.llm.columns import unique_column_name
from barflow.llm.learning import (
    Adam,
    UnrolledGru,
    Weights,
    gru_step,
    init_gru_weights,
    softmax_gradients,
    softmax_layer,
)
from barflow.llm.sampling import Sample, balanced_sample
from barflow.llm.tasks import (
    MEGABYTE,
    Block,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Padding symbol used before and after a text, in addition to the 256 byte values.
_PAD_SYMBOL = 256
_VOCAB_SIZE = 257
_WINDOW, _CONTEXT, _LANES = 256, 16, 384
_TRAINING_WINDOW = 48
_TRAINING_LANES = 80
_NARROWED_LANES = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    weights: Weights

    def label(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, replacing columns with those names."""

        def predict_block(texts: Block) -> pa.Array:
            probs = self.probabilities(texts)
            labels = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, probs.max(axis=1)], ["lang", "score"]
            )

        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        pred_col = unique_column_name(docs, "guess")
        has_letter = col(text_col).rlike(_LETTER)
        predictions = map_texts(
            text_col, predict_block, "lang string, score double", 2 * MEGABYTE
        )
        output_cols = {
            "lang_pred": when(has_letter, col(pred_col)["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, col(pred_col)["score"]).otherwise(0.0),
        }
        return (
            docs.withColumn(pred_col, predictions)
            .withColumns(output_cols)
            .drop(pred_col)
        )

    def probabilities(self, texts: Block) -> np.ndarray:
        """Return probabilities averaged over all positions, with shape (texts, languages)."""
        corpus = _Corpus(texts)
        window_offsets = lengths_to_offsets(-(-len(text) // _WINDOW) for text in texts)
        text_indices = offsets_to_segment_ids(window_offsets)
        starts = (
            np.arange(len(text_indices)) - window_offsets[text_indices]
        ) * _WINDOW - _CONTEXT
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _LANES):
            batch = slice(batch_start, batch_start + _LANES)
            windows = corpus.windows(
                text_indices[batch], starts[batch], _WINDOW + 2 * _CONTEXT
            )
            np.add.at(sums, text_indices[batch], self._summed_positions(windows).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def _summed_positions(self, windows: np.ndarray) -> np.ndarray:
        """Sum probabilities over each window's non-context bytes, with shape (languages, batch)."""
        symbols = _bidirectional_symbols(windows)
        states = np.empty(
            (*symbols.shape, self.weights["recurrent"].shape[-1]), np.float32
        )
        state = np.zeros_like(states[0])
        for timestep, inputs in enumerate(symbols):
            states[timestep] = state = gru_step(self.weights, inputs, state)[0]
        sums = 0
        for start in range(_CONTEXT, _CONTEXT + _WINDOW, _CONTEXT):
            timesteps = slice(start, start + _CONTEXT)
            probs = softmax_layer(
                self.weights["output"], _concat_states(states, timesteps)
            )
            probs *= (windows[timesteps] != _PAD_SYMBOL).ravel()
            sums += probs.reshape(-1, *windows[timesteps].shape).sum(axis=1)
        return sums


def fit_language_identifier(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 4_000,
    max_bytes: int = 16 * MEGABYTE,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` in total."""
    labels = docs.select(id_col, col(lang_col).cast("string"))
    sample = balanced_sample(
        docs.select(id_col, text_col), labels, max_rows, max_bytes, seed
    )
    return train_language_identifier(sample, seed=seed)


def train_language_identifier(
    sample: Sample,
    *,
    hidden_size: int = 12,
    steps: int = 250,
    lr: float = 0.06,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train the GRU on random windows, labelling each position with its text's language."""
    examples = [
        (text, label)
        for text, label in zip(sample.texts, sample.labels)
        if text.strip()
    ]
    if not examples:
        return LanguageIdentifier([], {})
    texts, labels = zip(*examples)
    languages, targets, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    corpus = _Corpus(texts)
    sampling_probs = 1 / (len(languages) * counts[targets])

    rng = np.random.default_rng(seed)
    weights = init_gru_weights(rng, 2 * _VOCAB_SIZE, hidden_size, stack=(2,))
    weights["output"] = rng.normal(
        0, 0.3, (len(languages), 2 * hidden_size + 1)
    ).astype(np.float32)
    optimiser = Adam(weights)
    middle = _TRAINING_WINDOW // 2
    for step in range(steps):
        text_indices = rng.choice(len(texts), _TRAINING_LANES, p=sampling_probs)
        starts = rng.integers(corpus.lengths[text_indices]) - middle
        windows = corpus.windows(text_indices, starts, _TRAINING_WINDOW)
        # Crop some windows to a few bytes, since very short texts are rare in the sample.
        for i, radius in enumerate(rng.integers(2, _CONTEXT, _NARROWED_LANES)):
            windows[: middle - radius, i] = windows[middle + radius :, i] = _PAD_SYMBOL
        gradients = window_gradients(weights, windows, targets[text_indices])
        optimiser.step(gradients, lr * min(1, 2 * (1 - step / steps)))
    return LanguageIdentifier(languages.tolist(), weights)


def window_gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute cross-entropy gradients summed over all bytes, given one target per window."""
    (seq_len, batch_size), hidden_size = windows.shape, weights["recurrent"].shape[-1]
    initial_state = np.zeros((2, batch_size, hidden_size), weights["recurrent"].dtype)
    network = UnrolledGru(weights, _bidirectional_symbols(windows), initial_state)
    hidden = _concat_states(network.states, slice(None))
    mask = (windows != _PAD_SYMBOL).ravel()
    grad_hidden = np.zeros_like(hidden)
    grad_output, grad_hidden[mask] = softmax_gradients(
        weights["output"], hidden[mask], np.tile(targets, seq_len)[mask]
    )
    grad_fwd, grad_bwd = np.split(
        grad_hidden.reshape(seq_len, batch_size, -1), 2, axis=2
    )
    return network.gradients(np.stack([grad_fwd, grad_bwd[::-1]], axis=1)) | {
        "output": grad_output
    }


class _Corpus:
    """Texts concatenated into a single byte buffer for window extraction."""

    def __init__(self, texts: Block):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = lengths_to_offsets(map(len, texts))
        self.lengths = np.diff(self.offsets)

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, seq_len: int
    ) -> np.ndarray:
        """Return symbol windows with shape (time, batch), padding positions outside the text."""
        positions = starts + np.arange(seq_len)[:, None]
        symbols = self.data.take(
            positions + self.offsets[text_indices], mode="clip"
        ).astype(np.intp)
        symbols[(positions < 0) | (positions >= self.lengths[text_indices])] = (
            _PAD_SYMBOL
        )
        return symbols


def _bidirectional_symbols(windows: np.ndarray) -> np.ndarray:
    """Stack forward and reversed inputs. The reversed ones are offset to use separate weights."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1)


def _concat_states(states: np.ndarray, timesteps: slice) -> np.ndarray:
    """Concatenate the forward and backward hidden states, with one row per timestep and window."""
    hidden = np.concatenate([states[timesteps, 0], states[::-1][timesteps, 1]], axis=2)
    return hidden.reshape(-1, hidden.shape[2])
