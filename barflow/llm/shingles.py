"""Word shingle sets, in exact form and as 64-bit hashes.

A text's shingles are its distinct sequences of ``width`` consecutive words, with ASCII letters
lowercased. A shorter text has a single shingle of all its words, and a text with no words has none.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# An odd number near 2^64 divided by the golden ratio, which mixes bits well as a multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a text's distinct shingle hashes in ascending order."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    num_shingles = max(1, len(words) - width + 1)
    shingles = combine_hashes(
        [hashes[i : i + num_shingles] for i in range(min(width, len(words)))]
    )
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    combined = np.zeros(len(hash_arrays[0]), np.uint64)
    for hashes in hash_arrays:
        combined += hashes
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> 32
    return combined


def are_similar(
    left: Column | str, right: Column | str, width: int, percent: int
) -> Column:
    """Return whether two UTF-8 texts' exact shingle Jaccard similarity is at least ``percent``."""

    def compare_pairs(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Cache shingle sets because consecutive pairs often share a text.
        get_shingles = lru_cache(maxsize=4)(lambda text: shingle_set(text, width))
        for left_batch, right_batch in batches:
            is_similar = []
            for pair in zip(left_batch, right_batch):
                left_set, right_set = (get_shingles(text.as_py()) for text in pair)
                intersection = len(left_set & right_set)
                union = len(left_set) + len(right_set) - intersection
                is_similar.append(
                    intersection > 0 and 100 * intersection >= percent * union
                )
            yield pa.array(is_similar, pa.bool_())

    return arrow_udf(compare_pairs, "boolean").asNondeterministic()(left, right)
