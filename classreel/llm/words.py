"""Word tokenization and n-gram hashing for the texts within a single task."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# Tables for ``bytes.translate``. Texts are split on ASCII whitespace, so any byte mapped to a space is a delimiter.
IDENTITY_TABLE = bytes(range(256))
LOWER_CASE_TABLE = IDENTITY_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWER_CASE_TABLE
)

BATCH_BYTES = 2 << 20
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words indexed from 0 across the whole batch.

    ``joined`` holds every word followed by a space, ``offsets`` the byte offset of each word in it, and ``firsts`` the
    index of each text's first word. Both arrays have an extra entry marking the end.
    """

    joined: bytes
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Self:
        """Tokenize UTF-8 ``texts`` after applying ``translation_table``. The texts must be binary and non-null."""
        normalized_texts, text_offsets = [], [0]
        for text in texts.to_pylist():
            words = text.translate(translation_table).split()
            text_offsets.append(text_offsets[-1] + len(words))
            normalized_texts.append(b" ".join([*words, b""]))
        joined = b"".join(normalized_texts)
        word_ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
        return cls(joined, np.insert(word_ends, 0, 0), np.array(text_offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + width <= np.repeat(self.firsts[1:], self.counts())
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range ``[start, end)``, joined by spaces. Ranges must be non-empty."""
        joined = self.joined
        bounds = zip(self.offsets[starts].data, (self.offsets[ends] - 1).data)
        return (joined[start:end] for start, end in bounds)

    def gram_hashes(self, max_n: int) -> list[np.ndarray]:
        """Return 64-bit hashes of the n-grams starting at each word, for n from 1 to ``max_n``.

        The value is undefined where fewer than n words remain in the text.
        """
        ngram_hashes = [self._word_hashes()]
        for offset in range(1, max_n):
            ngram_hashes.append(
                rehash(ngram_hashes[-1]) + np.roll(ngram_hashes[0], -offset)
            )
        return ngram_hashes

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash per window in ``window_starts``, built from progressively longer overlapping spans."""
        hashes, length = self._word_hashes(), 1
        while step := min(length, width - length):
            hashes = rehash(hashes) + np.roll(hashes, -step)
            length = length + step
        return hashes[self.window_starts(width)]

    def _word_hashes(self) -> np.ndarray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.joined)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]


def rehash(hashes: np.ndarray) -> np.ndarray:
    """Derive new hashes with a bijective mixing function, which introduces no collisions."""
    mixed = hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``BATCH_BYTES`` of ``text`` each, to bound task memory."""
    for batch in batches:
        text_sizes = np.fromiter(
            (text.as_buffer().size for text in batch["text"]), np.int64, batch.num_rows
        )
        split_points = np.flatnonzero(
            np.diff(np.cumsum(text_sizes) // BATCH_BYTES, prepend=-1)
        )
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def group_into_lists(
    items: pa.Array, list_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``items`` into ``n_lists`` lists by ``list_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(n_lists + 1)).astype(np.int32), items
    )
