"""Vectorized tokenization of text batches into hashed words."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hfc_analytics.llm.arrays import (
    read_uint64_windows,
    mix64,
    counts_to_offsets,
    concat_ranges,
)


def build_translation_table(
    separators: str = string.whitespace, lower_case: bool = True
) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases ASCII letters."""
    letters = string.ascii_lowercase if lower_case else string.ascii_uppercase
    return bytes.maketrans(
        (separators + string.ascii_uppercase).encode(),
        (" " * len(separators) + letters).encode(),
    )


LOWER_CASE = build_translation_table()
KEEP_CASE = build_translation_table(lower_case=False)
LETTERS_AND_DIGITS = build_translation_table(
    "".join(character for character in map(chr, range(128)) if not character.isalnum())
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimit each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], translation_table: bytes = LOWER_CASE
    ) -> "Words":
        """Split UTF-8 texts on the bytes that ``translation_table`` maps to spaces (see ``build_translation_table``)."""
        joined = b" ".join([b"", *texts, b""]).translate(translation_table)
        data = np.frombuffer(joined, np.uint8)
        is_word_byte = data != ord(" ")
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        offsets = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data, starts, ends, _hash_slices(joined, starts, ends - starts), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice by summing the hashes of its 8-byte blocks."""
    windows = read_uint64_windows(data)

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return windows[positions] >> (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )

    hashes = mix64(mix64(read_blocks(starts, lengths)) + lengths.view(np.uint64))
    multi_block_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[multi_block_indices] - 1) // 8
    slice_indices = np.repeat(multi_block_indices, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    salts = mix64(hashes[slice_indices] + block_offsets.view(np.uint64))
    np.add.at(
        hashes,
        slice_indices,
        mix64(
            read_blocks(
                starts[slice_indices] + block_offsets,
                lengths[slice_indices] - block_offsets,
            )
            ^ salts
        ),
    )
    return hashes
