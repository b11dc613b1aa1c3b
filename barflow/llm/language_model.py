"""A word-level GRU language model that trains on a full corpus and scores complete documents.

Each text is tokenized into ASCII-lowercased words followed by one end token. The output softmax is
factored by class: P(word) = P(class | state) P(word | class, state). The most frequent words have
their own output weights and are grouped into classes by frequency. All other words are assigned to
classes by prefix and split their class's probability by corpus count, so the vocabulary is
unbounded. Each of these classes reserves a pseudocount of 0.5 for unseen words.

Each task trains on its partition with truncated backpropagation through time, and weights are
averaged across tasks between phases. Together the phases cover every training document. The hidden
state carries across windows and is reset only between documents, so a score covers the full text.

A null or empty text yields only the end token. Duplicate rows are trained on and scored
individually, and ids do not affect scores. Without training data, scores are finite but
meaningless. An empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from barflow.llm.columns import to_utf8
from barflow.llm.learning import (
    Adam,
    UnrolledGru,
    Weights,
    gru_step,
    init_gru_weights,
    softmax_gradients,
    softmax_layer,
)
from barflow.llm.lexicon import (
    END_SYMBOL,
    SMOOTHING,
    Lexicon,
    build_lexicon,
    count_tokens,
)
from barflow.llm.tasks import (
    MEGABYTE,
    Block,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_over_partitions,
)
from barflow.operators.joins import lookup_join
from barflow.scratch import materialize

# Phase boundaries, in sixteenths of the corpus. Early phases are short because tasks that start
# from untrained weights diverge, which makes their average worse than any individual model.
_PHASE_ENDS = (1, 4, 16)
_MAX_LANES, _MIN_UPDATES = 512, 32
_BLOCK_BYTES = 8 * MEGABYTE
_SCORED_AT_ONCE = 8192


@dataclass(frozen=True)
class Network:
    """The lexicon and weights: the bounded-size part of the model that is sent to each task."""

    lexicon: Lexicon
    weights: Weights

    @classmethod
    def untrained(cls, lexicon: Lexicon, width: int, seed: int) -> "Network":
        """Initialize a network that predicts each token from its unigram frequency."""
        weights = init_gru_weights(
            np.random.default_rng(seed), len(lexicon.masses), width
        )
        class_masses = np.add.reduceat(lexicon.masses, lexicon.class_offsets[:-1])
        for name, masses in (("classes", class_masses), ("words", lexicon.masses)):
            weights[name] = np.zeros((len(masses), width + 1), np.float32)
            weights[name][:, -1] = np.log(masses / masses.sum())
        return cls(lexicon, weights)

    def blank_state(self, batch_size: int) -> np.ndarray:
        recurrent = self.weights["recurrent"]
        return np.zeros((batch_size, recurrent.shape[-1]), recurrent.dtype)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document's symbol sequence.

        Documents are batched longest first, and the batch shrinks as they finish.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        totals = np.zeros(len(order))
        batch_sizes = len(order) - np.sort(lengths).searchsorted(
            np.arange(lengths.max()), "right"
        )
        state, t = self.blank_state(len(order)), 0
        while t < len(batch_sizes):
            step_offsets = lengths_to_offsets(
                batch_sizes[t : t + 1 + _SCORED_AT_ONCE // batch_sizes[t]]
            )
            step_ids = offsets_to_segment_ids(step_offsets)
            seq_ids = np.arange(step_offsets[-1]) - step_offsets[step_ids]
            positions = starts[seq_ids] + t + step_ids
            # Every document is preceded by an end token; for the first, the index wraps around.
            inputs = symbols[positions - 1].astype(np.intp)
            hidden = self.blank_state(step_offsets[-1])
            for start, end in pairwise(step_offsets.tolist()):
                state = gru_step(self.weights, inputs[start:end], state[: end - start])[
                    0
                ]
                hidden[start:end] = state
            totals += np.bincount(
                order[seq_ids], self._logs(hidden, symbols[positions]), len(order)
            )
            t += len(step_offsets) - 1
        return totals

    def window_gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's summed cross-entropy and its final hidden state."""
        unrolled = UnrolledGru(self.weights, inputs, state, fresh=inputs == END_SYMBOL)
        hidden = unrolled.states.reshape(targets.size, -1)
        targets = targets.ravel()
        classes = self.lexicon.class_of[targets]
        grad_classes, grad_hidden = softmax_gradients(
            self.weights["classes"], hidden, classes
        )
        grad_words = np.zeros_like(self.weights["words"])
        for class_slice, rows in self._rows_by_class(classes):
            grad_words[class_slice], grad_rows = softmax_gradients(
                self.weights["words"][class_slice],
                hidden.take(rows, 0),
                targets[rows] - class_slice.start,
            )
            grad_hidden[rows] = grad_hidden.take(rows, 0) + grad_rows
        gradients = unrolled.gradients(grad_hidden.reshape(unrolled.states.shape))
        return (
            gradients | {"classes": grad_classes, "words": grad_words},
            unrolled.states[-1],
        )

    def learn(
        self, symbols: np.ndarray, optimizer: Adam, window: int, rate: float
    ) -> None:
        """Train for one pass over concatenated documents, batched as equal-length sequences."""
        batch_size = min(max(len(symbols) // (window * _MIN_UPDATES), 1), _MAX_LANES)
        stream = np.resize(symbols, -(-len(symbols) // batch_size) * batch_size)
        inputs, targets = (
            np.ascontiguousarray(seq.reshape(batch_size, -1).T)
            for seq in (np.roll(stream, 1), stream)
        )
        state = self.blank_state(batch_size)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradients, state = self.window_gradients(
                inputs[steps], targets[steps], state
            )
            # Lower the learning rate for batches with fewer tokens, whose gradients are noisier.
            optimizer.step(
                gradients, rate * (inputs[steps].size / window / _MAX_LANES) ** 0.25
            )

    def _logs(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        classes = self.lexicon.class_of[targets]
        probs = softmax_layer(self.weights["classes"], hidden)[
            classes, np.arange(len(classes))
        ]
        for class_slice, rows in self._rows_by_class(classes):
            word_probs = softmax_layer(
                self.weights["words"][class_slice], hidden.take(rows, 0)
            )
            probs[rows] *= word_probs[
                targets[rows] - class_slice.start, np.arange(len(rows))
            ]
        return np.log10(probs + np.finfo(np.float32).tiny)

    def _rows_by_class(self, classes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the symbol slice and row indices of each multi-symbol class in ``classes``."""
        offsets = self.lexicon.class_offsets.tolist()
        order = classes.argsort(kind="stable")
        row_offsets = classes[order].searchsorted(np.arange(len(offsets))).tolist()
        for (symbol_start, symbol_end), (start, end) in zip(
            pairwise(offsets), pairwise(row_offsets)
        ):
            if symbol_end - symbol_start > 1 and end > start:
                yield slice(symbol_start, symbol_end), order[start:end]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``count`` of every ``word`` in the training documents."""

    network: Network
    counts: DataFrame

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, token counts, and the log10 probability of its text as ``score``.

        ``n_known`` is how many of the row's ``n_tokens`` appear in the training corpus, whose size
        is ``train_tokens``. ``base_score`` is the log10 probability under a smoothed unigram model.
        Other input columns are ignored.
        """
        network = self.network
        lexicon = self.network.lexicon

        def score_block(texts: Block) -> pa.Array:
            tokens = lexicon.read(texts)
            columns = {
                "tokens": np.diff(tokens.offsets),
                "known": tokens.known,
                "log_counts": tokens.log_counts,
                "log_chance": network.log_likelihoods(tokens.symbols, tokens.offsets)
                + tokens.log_shares,
                "rare": tokens.rare_words,
            }
            return pa.StructArray.from_arrays(columns.values(), list(columns))

        schema = "tokens long, known long, log_counts double, log_chance double, rare array<binary>"
        scored = docs.select(
            id_col, map_texts(text_col, score_block, schema, _BLOCK_BYTES)
        )
        row_id = monotonically_increasing_id().alias("row")
        partial_scores = materialize(
            scored.toDF("id", "reading").select(row_id, "id", "reading.*")
        )

        # Correct both scores with the counts of words that are too rare to be in the lexicon.
        rare_words = partial_scores.select("row", explode("rare").alias("word"))
        rare_stats = (
            lookup_join(rare_words, self.counts.hint("shuffle_hash"), ["word"], "inner")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
            )
        )
        correction = zeroifnull("gain")
        log_norm = col("tokens") * math.log10(
            lexicon.total + SMOOTHING * (lexicon.distinct + 1)
        )
        return partial_scores.join(rare_stats, "row", "left").select(
            col("id").alias(id_col),
            col("tokens").alias("n_tokens"),
            (col("known") + zeroifnull("rare_known")).alias("n_known"),
            lit(lexicon.total).cast("long").alias("train_tokens"),
            (col("log_counts") + correction - log_norm).alias("base_score"),
            (col("log_chance") + correction).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    width: int = 12,
    window: int = 12,
    epochs: int = 1,
    rate: float = 0.03,
    seed: int = 0,
    **lexicon_sizes: int,
) -> LanguageModel:
    """Count all tokens, then train on all documents for ``epochs`` epochs.

    ``width`` is the hidden size, and backpropagation is truncated to ``window`` tokens.
    ``lexicon_sizes`` is forwarded to :func:`barflow.llm.lexicon.build_lexicon`.
    """
    texts = docs.select(to_utf8(text_col).alias("text"))
    counts = materialize(count_tokens(texts))
    network = Network.untrained(build_lexicon(counts, **lexicon_sizes), width, seed)
    for epoch in range(epochs):
        bucket = pmod(xxhash64(lit(seed), lit(epoch), "text"), lit(_PHASE_ENDS[-1]))
        for phase, (start, end) in enumerate(pairwise((0, *_PHASE_ENDS)), 1):
            phase_texts = texts.filter(bucket.between(start, end - 1))
            network = _train_phase(network, phase_texts, window, rate / phase)
    return LanguageModel(network, counts)


def _train_phase(
    network: Network, texts: DataFrame, window: int, rate: float
) -> Network:
    """Train a replica on each partition and average the replicas, weighted by token count."""
    lexicon = network.lexicon
    shapes = {name: w.shape for name, w in network.weights.items()}
    initial_params = np.concatenate(
        [weights.ravel() for weights in network.weights.values()]
    )

    def unflatten_network(params: np.ndarray) -> Network:
        parts = np.split(
            params, lengths_to_offsets(map(math.prod, shapes.values()))[1:-1]
        )
        return Network(
            lexicon, {name: p.reshape(shapes[name]) for name, p in zip(shapes, parts)}
        )

    def train_partition(blocks: Iterator[Block]) -> np.ndarray:
        params, n_tokens = initial_params.copy(), 0
        replica = unflatten_network(params)
        optimizer = Adam(replica.weights, damping=0.1)
        for block in blocks:
            symbols = lexicon.symbols_of(block)
            replica.learn(symbols, optimizer, window, rate)
            n_tokens += len(symbols)
        return np.append((params - initial_params) * n_tokens, n_tokens)

    sums = sum_over_partitions(
        texts, train_partition, len(initial_params) + 1, _BLOCK_BYTES
    )
    return unflatten_network(
        initial_params + (sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    )
