"""Byte-level BPE with merges vectorised over blocks of texts.

Each task splits its texts into words and stores the distinct words in one linked list of byte
tokens. An inverted index maps each mergeable pair to its positions. Merges are applied in rank
order, each to all its positions at once, and only pairs adjacent to a merged position are
reindexed. Words are encoded independently, so the ids don't depend on how the corpus is
partitioned, and no text is shuffled.

Rows are processed independently. Null texts and null id lists are treated as empty. Invalid UTF-8
bytes are preserved in a round trip. There are no special tokens.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from barflow.llm.tasks import MEGABYTE, Block, map_texts, lengths_to_offsets

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text encoded per block. Larger blocks deduplicate more work but use more memory.
REPLAY_BYTES = 3 * MEGABYTE

_DECODE_BATCH_ROWS = 256


class BytePairCodec:
    """Encodes texts to token ids and back. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must have no capturing groups")
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.merges = _MergeTable(self.ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        self.vocabulary = pa.array(
            [tokens.get(rank, b"") for rank in range(self.merges.void + 1)]
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` file, which has a Base64 token and its rank on each line.

        The vocabulary is serialised with the tasks, so executors don't need the file.
        """
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids, without truncation."""
        return map_texts(text, self.encode_block, "array<int>", REPLAY_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and out-of-vocabulary ids."""
        vocabulary = self.vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield _decode_tokens(
                        batch.slice(start, _DECODE_BATCH_ROWS), vocabulary
                    )

        id_lists = coalesce(ids, F.array()).cast("array<int>")
        return arrow_udf(decode_batches, "binary")(id_lists)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python worker, returning ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: Block) -> pa.Array:
            ids = self.encode_block(texts)
            decoded = _decode_tokens(ids, self.vocabulary)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_texts(
            text, encode_and_decode, "ids array<int>, decoded binary", REPLAY_BYTES
        )

    def encode_block(self, texts: Block) -> pa.ListArray:
        split = regex.compile(self.pattern).findall
        word_to_id = defaultdict(count().__next__)
        word_ids, text_offsets = array("i"), [0]
        for text in texts:
            word_ids.extend(
                map(
                    word_to_id.__getitem__, split(text.decode(errors="surrogateescape"))
                )
            )
            text_offsets.append(len(word_ids))
        words = [word.encode(errors="surrogateescape") for word in word_to_id]
        word_to_id.clear()
        encoded = self._encode_words(words).take(np.frombuffer(word_ids, np.int32))
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        # A word that is already in the vocabulary skips merging and takes a single position.
        word_ranks = np.fromiter(
            map(self.ranks.get, words, repeat(-1)), np.int32, len(words)
        )
        segments = [
            word if rank < 0 else b"?" for word, rank in zip(words, word_ranks.tolist())
        ]
        boundaries = lengths_to_offsets(len(word) + 1 for word in segments)
        tokens = self.merges.byte_ids[
            np.frombuffer(b" ".join([b"", *segments, b""]), np.uint8)
        ]
        tokens[boundaries] = self.merges.void
        tokens[boundaries[:-1][word_ranks >= 0] + 1] = word_ranks[word_ranks >= 0]

        _MergeApplier(self.merges, tokens, boundaries).run()
        positions = np.flatnonzero(tokens != self.merges.void)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, boundaries), tokens[positions]
        )


class _MergeTable:
    """Merge rules recovered from token ranks: the unique pair that forms each token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # Sentinel id that marks word boundaries and positions removed by a merge.
        self.void = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.parts = np.full((self.void, 2), self.void, np.int32)
        for token, rank in ranks.items():
            if pair := _find_last_merge(token, ranks, self.void):
                self.parts[rank] = pair

        merged_ids = np.flatnonzero(self.parts[:, 0] != self.void)
        keys = self.key(*self.parts[merged_ids].T)
        order = np.argsort(keys)
        self.sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.rank_by_key = merged_ids[order]
        # Tokens used in a merge of lower rank than their own. Only edited vocabularies have these.
        self.out_of_order = set(
            self.parts[merged_ids][
                self.parts[merged_ids] > merged_ids[:, None]
            ].tolist()
        )

    def key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.void + 1) + right


class _MergeApplier:
    """Applies all merges in place to a token array whose words are delimited by ``boundaries``."""

    def __init__(self, merges: _MergeTable, tokens: np.ndarray, boundaries: np.ndarray):
        self.merges = merges
        self.tokens = tokens
        self.fences = boundaries
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Inverted index of pair positions, keyed by the rank of the merged token.
        self.positions_of: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(tokens) - 1, MEGABYTE):
            self._index_pairs(positions[:-1][start : start + MEGABYTE])

    def run(self) -> None:
        while self.due:
            rank = heapq.heappop(self.due)
            pos = self._take_positions(rank)
            if len(pos):
                right_pos = self.after[pos]
                next_pos = self.after[right_pos]
                self.tokens[pos], self.tokens[right_pos] = rank, self.merges.void
                self.after[pos], self.before[next_pos] = next_pos, pos
                self._index_pairs(np.concatenate([self.before[pos], pos]))

    def _take_positions(self, rank: int) -> np.ndarray:
        """Pop the positions where a merge applies now, dropping stale index entries."""
        left, right = self.merges.parts[rank].tolist()
        pos = np.concatenate(self.positions_of.pop(rank))
        pos = pos[(self.tokens[pos] == left) & (self.tokens[self.after[pos]] == right)]
        if len(pos) > 1 and rank in self.merges.out_of_order:
            # This merge can enable a lower-rank one, so defer all but the first match in each word.
            pos = np.unique(pos)
            is_first = np.diff(np.searchsorted(self.fences, pos), prepend=-1) > 0
            self._enter(rank, pos[~is_first])
            return pos[is_first]
        if len(pos) > 1 and left == right:
            # Pairs overlap in a run of identical tokens, so merge every other pair from the left.
            pos = np.unique(pos)
            indices = np.arange(len(pos))
            starts_run = np.append(True, self.after[pos[:-1]] != pos[1:])
            return pos[(indices - np.maximum.accumulate(indices * starts_run)) % 2 == 0]
        return pos

    def _index_pairs(self, pos: np.ndarray) -> None:
        """Add the mergeable pairs that start at these positions to the inverted index."""
        keys = self.merges.key(self.tokens[pos], self.tokens[self.after[pos]])
        order = keys.argsort()
        keys, pos = keys[order], pos[order]
        offsets = np.concatenate(
            [[0], (keys[1:] != keys[:-1]).nonzero()[0] + 1, [len(pos)]]
        )
        unique_keys = keys[offsets[:-1]]
        merge_indices = self.merges.sorted_keys.searchsorted(unique_keys)
        hits = (self.merges.sorted_keys[merge_indices] == unique_keys).nonzero()[0]
        ranks = self.merges.rank_by_key[merge_indices[hits]].tolist()
        for rank, start, end in zip(
            ranks, offsets[hits].tolist(), offsets[hits + 1].tolist()
        ):
            self._enter(rank, pos[start:end])

    def _enter(self, rank: int, pos: np.ndarray) -> None:
        if rank not in self.positions_of:
            heapq.heappush(self.due, rank)
        self.positions_of.setdefault(rank, []).append(pos)


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int], sentinel: int
) -> list[int] | None:
    """Return the ids of the final pair merged to form a token, or None if no merge produces it.

    Wherever the token forms in a text, no merge has crossed its boundaries, so the pair is the same.
    """
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, sentinel) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == sentinel:
            return None
        pos = pair_ranks.index(min_rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts] if len(parts) == 2 else None


def _decode_tokens(
    id_lists: pa.ListArray, vocabulary: pa.BinaryArray
) -> pa.BinaryArray:
    """Concatenate the token bytes for each id list. The last vocabulary entry must be empty."""
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    tokens = vocabulary.take(np.minimum(ids, len(vocabulary) - 1))
    _, token_offsets, data = tokens.buffers()
    list_offsets = id_lists.offsets.to_numpy()
    offsets = np.frombuffer(token_offsets, np.int32)[list_offsets - list_offsets[0]]
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), data]
    )
