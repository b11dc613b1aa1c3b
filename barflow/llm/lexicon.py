"""Corpus-wide token counts and the bounded-size lexicon sent to language model tasks."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc, length, substring

from barflow.llm.tasks import (
    MEGABYTE,
    Block,
    iter_blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# The end token is the first lexicon entry and the first symbol. It is stored as the empty string.
END_SYMBOL = 0
# Pseudocount added to every count so that unseen words have nonzero probability.
SMOOTHING = 0.5

_MAX_WORD_BYTES = 64
_PREFIX_BYTES = 2
# Words below this relative frequency are excluded from the lexicon, which bounds the top-k search.
_MIN_SHARE = 2**-22
# Minimum number of occurrences for a word to get its own weights.
_MIN_COUNT_TO_LEARN = 4


@dataclass(frozen=True)
class TokenizedBlock:
    """A block of documents encoded as ``symbols``, with per-document totals.

    ``log_counts`` sums the log10 of each token's smoothed count, and ``log_shares`` sums the log10
    of its probability given its symbol. Both treat ``rare_words`` as unseen, and ``known`` excludes
    them.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    known: np.ndarray
    log_counts: np.ndarray
    log_shares: np.ndarray
    rare_words: pa.ListArray


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` in a corpus and their ``counts``.

    The corpus has ``total`` tokens, of which ``distinct`` are unique. The first ``heads`` words
    each have their own symbol. All other words, in the lexicon or not, are hashed by prefix into a
    few shared symbols. ``masses`` holds each symbol's smoothed count. ``class_offsets`` splits the
    symbols into output layer classes, and ``class_of`` maps each symbol to its class.
    """

    words: pa.BinaryArray
    counts: np.ndarray
    total: int
    distinct: int
    heads: int
    masses: np.ndarray
    class_offsets: np.ndarray
    class_of: np.ndarray

    def symbols_of(self, texts: Block) -> np.ndarray:
        """Encode a block of documents as one flat array of symbols."""
        tokens = _tokenize(texts)
        return self._symbols(
            tokens, _lookup_word_indices(tokens, self.words[: self.heads])
        )

    def read(self, texts: Block) -> TokenizedBlock:
        tokens = _tokenize(texts)
        word_indices = _lookup_word_indices(tokens, self.words)
        symbols = self._symbols(tokens, word_indices)
        is_rare = word_indices == len(self.words)
        offsets = np.append(0, np.flatnonzero(symbols == END_SYMBOL) + 1)
        counts = np.append(self.counts, 0)
        rare_words = tokens.filter(is_rare)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets[:-1])

        log_counts = sum_per_doc(np.log10(counts + SMOOTHING).take(word_indices))
        return TokenizedBlock(
            symbols,
            offsets,
            known=sum_per_doc((counts > 0).take(word_indices)),
            log_counts=log_counts,
            log_shares=log_counts - sum_per_doc(np.log10(self.masses).take(symbols)),
            rare_words=pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_doc(is_rare)), rare_words
            ),
        )

    def _symbols(self, tokens: pa.BinaryArray, word_indices: np.ndarray) -> np.ndarray:
        symbols = word_indices.copy()
        tail_positions = np.flatnonzero(word_indices >= self.heads)
        buckets = _prefix_buckets(
            tokens.take(tail_positions), len(self.masses) - self.heads
        )
        symbols[tail_positions] = self.heads + buckets
        return symbols


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the binary ``text`` column, including end tokens."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks((batch["text"] for batch in batches), 16 * MEGABYTE):
            yield pa.record_batch(
                _tokenize(block).value_counts().flatten(), ["word", "count"]
            )

    partial_counts = texts.mapInArrow(count_per_block, "word binary, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    counts: DataFrame,
    *,
    listed_words: int = 1 << 17,
    head_words: int = 1024,
    head_classes: int = 16,
    tail_classes: int = 20,
) -> Lexicon:
    """Build a lexicon from counts. Sizes are upper bounds; ``listed_words`` affects only speed."""
    prefix_bucket = crc32(substring("word", 1, _PREFIX_BYTES)) % tail_classes
    bucket_stats = (
        counts.groupBy(prefix_bucket).agg(F.sum("count"), count("*")).collect()
    )
    total, distinct = (sum(row[column] for row in bucket_stats) for column in (1, 2))

    is_eligible = (col("count") >= total * _MIN_SHARE) & (
        length("word") <= _MAX_WORD_BYTES
    )
    is_word = length("word") > 0
    ranked = counts.filter(is_eligible | ~is_word).orderBy(
        is_word, desc("count"), "word"
    )
    top_words = ranked.limit(max(listed_words, head_words)).toArrow()
    if not total:
        top_words = pa.table({"word": [b""], "count": [0]})
    words = top_words["word"].combine_chunks()
    frequencies = top_words["count"].to_numpy()
    head_size = 1 + int((frequencies[1:head_words] >= _MIN_COUNT_TO_LEARN).sum())

    head_masses = frequencies[:head_size] + SMOOTHING
    tail_masses = np.zeros(tail_classes)
    for bucket, n_tokens, n_words in bucket_stats:
        tail_masses[bucket] = n_tokens + SMOOTHING * n_words
    np.subtract.at(
        tail_masses, _prefix_buckets(words[:head_size], tail_classes), head_masses
    )
    masses = np.append(head_masses, tail_masses.clip(0) + SMOOTHING)

    # Square-root frequency binning puts frequent words in small classes, so their softmax is cheap.
    cum_sqrt = np.sqrt(head_masses).cumsum()
    starts = np.unique(
        cum_sqrt.searchsorted(cum_sqrt[-1] * np.arange(head_classes) / head_classes)
    )
    offsets = np.append(starts, head_size + np.arange(tail_classes + 1))
    class_of = offsets_to_segment_ids(offsets).astype(np.min_scalar_type(len(offsets)))
    return Lexicon(
        words, frequencies, total, distinct, head_size, masses, offsets, class_of
    )


def _tokenize(texts: Block) -> pa.BinaryArray:
    """Split documents into a flat array of words, ending each document with an empty token."""
    # Arrow emits one empty token after a trailing space, and one for an empty text.
    padded = [(text.rstrip().lower() + b" ").lstrip() for text in texts]
    token_lists = pc.ascii_split_whitespace(
        pa.array(padded, pa.binary()).view(pa.string())
    )
    return token_lists.flatten().view(pa.binary())


def _lookup_word_indices(tokens: pa.BinaryArray, words: pa.BinaryArray) -> np.ndarray:
    """Return each token's index in ``words``, or ``len(words)`` if it is not found."""
    return pc.index_in(tokens, words).fill_null(len(words)).to_numpy()


def _prefix_buckets(words: pa.BinaryArray, n_buckets: int) -> np.ndarray:
    prefixes = pc.binary_slice(words, 0, _PREFIX_BYTES).dictionary_encode()
    checksums = np.fromiter(map(zlib.crc32, prefixes.dictionary.to_pylist()), np.int64)
    return (checksums % n_buckets).take(prefixes.indices.to_numpy())
