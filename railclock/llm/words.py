"""Vectorized whitespace tokenization and word n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from railclock.llm.arrays import (
    sliding_uint64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized on ASCII whitespace (space, tab, LF, VT, FF and CR).

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        data, self.offsets = flatten_text_bytes(texts)
        self.data = (
            data | ((data - ord("A") < 26).view(np.uint8) << 5) if fold_case else data
        )
        is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        salt = mix64(np.array([seed]))
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_tail_chunks = (lengths[long_words] - 1) >> 3
            chunk_offsets = concat_ranges(1, n_tail_chunks) << 3
            chunk_lengths = np.minimum(
                np.repeat(lengths[long_words], n_tail_chunks) - chunk_offsets, 8
            )
            tail_chunks = (
                chunks[
                    np.repeat(self.starts[long_words], n_tail_chunks) + chunk_offsets
                ]
                & _LOW_BYTE_MASKS[chunk_lengths]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(tail_chunks ^ (chunk_offsets.view(np.uint64) * salt)),
                counts_to_offsets(n_tail_chunks)[:-1],
            )
        return hashes

    def windows(
        self, width: int, seed: int = 1, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words, in order, and the n-gram count per text.

        With ``keep_short``, a text with at least one but fewer than ``width`` words is hashed as a single n-gram.
        """
        word_hashes = np.concatenate((self.hashes(seed), np.zeros(width, np.uint64)))
        multipliers = mix64(np.arange(width) + (seed << 32)) | 1
        sums = np.zeros(len(self.starts), np.uint64)
        for position, multiplier in enumerate(multipliers):
            sums += word_hashes[position : position + len(sums)] * multiplier
        counts = np.maximum(self.counts - width + 1, 0)
        for length in range(1, width if keep_short else 0):
            short_texts = np.flatnonzero(self.counts == length)
            sums[self.first[short_texts]] = (
                word_hashes[self.first[short_texts, None] + np.arange(length)]
                @ multipliers[:length]
            )
            counts[short_texts] = 1
        return mix64(sums[concat_ranges(self.first[:-1], counts)]), counts
