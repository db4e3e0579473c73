"""Classify text windows by which of two Zstandard dictionaries compresses them better.

Each word is encoded as its 8-byte hash before compression. In raw text, a short insult would take fewer bytes as a
literal than as a dictionary match, and substrings of harmless words would match by chance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

from hfc_analytics.llm.arrays import counts_to_offsets, concat_ranges
from hfc_analytics.llm.words import Words

WORD_BYTES = 8

# Zstandard stores a block uncompressed unless it shrinks by some margin. Zero-padding each window provides that margin.
_PADDING_WORDS = 4
_TRAINING_PARAMS = {
    "k": 4 * WORD_BYTES,
    "d": WORD_BYTES,
    "f": 20,
    "steps": 1,
    "split_point": 1.0,
}
_COMPRESSION_PARAMS = {
    "min_match": 6,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 4,
    "window_log": 21,
}


def train_dictionary(samples: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    samples = sorted(samples)
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, **_TRAINING_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(WORD_BYTES) + b"".join(samples)


def split_into_windows(
    words: Words, words_per_window: int
) -> tuple[list[bytes], np.ndarray]:
    """Split each text's word hashes into padded, non-overlapping windows. Return the windows and per-text offsets."""
    offsets = counts_to_offsets(-(-words.counts // words_per_window))
    padded_hashes = np.zeros(offsets[-1] * words_per_window, "<u8")
    padded_hashes[concat_ranges(offsets[:-1] * words_per_window, words.counts)] = (
        words.hashes
    )
    windows = np.pad(
        padded_hashes.reshape(-1, words_per_window), ((0, 0), (0, _PADDING_WORDS))
    )
    return windows.view(f"V{windows.shape[1] * WORD_BYTES}").ravel().tolist(), offsets


@dataclass(frozen=True)
class DictionaryPair:
    """A pair of Zstandard dictionaries, one trained on ordinary text and one on toxic text."""

    ordinary: bytes
    toxic: bytes

    def savings(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the ordinary one."""
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int64, len(windows)
            )
            for compressor in self._compressors
        )
        return ordinary_sizes - toxic_sizes

    def __reduce__(self) -> tuple:
        """Pickle only the dictionaries. Compressors cannot be pickled, so each process rebuilds them."""
        return type(self), (self.ordinary, self.toxic)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            write_dict_id=False,
            write_content_size=False,
            **_COMPRESSION_PARAMS,
        )
        dictionaries = map(zstandard.ZstdCompressionDict, (self.ordinary, self.toxic))
        return [
            zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)
            for dict_data in dictionaries
        ]
