"""Approximate passage matching using a q-gram filter (Rasmussen et al., 2006) followed by banded alignment.

By the q-gram lemma, a passage of m characters and a match with k edits share at least m + 1 - (k + 1) * q q-grams,
which lie on k + 1 adjacent diagonals. Bands that overlap by k diagonals therefore give no false negatives.

An item's passages overlap heavily, so its q-grams are indexed once and hits are counted per band of the item's
diagonals. Only the few bands with enough hits are then checked passage by passage.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np

from hfc_analytics.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 2**20
_REGIONS_AT_ONCE = 2**12
_FILLER = 0
# All passages in one section of an item start within this many characters.
_SECTION_STARTS = 256

SECTION = "struct<content: string, passages: array<struct<number: int, start: int, length: int>>>"


@dataclass(frozen=True)
class MatchConfig:
    """Passage matching parameters. Lengths are in characters of normalised text.

    An item is split into sliding windows (passages) of ``passage_chars`` every ``stride`` characters, plus one aligned
    to its end. A shorter item is a single passage, and one shorter than ``gram`` is too short to match meaningfully. A
    match allows ``error_rate`` edits per character, capped so that the lemma guarantees at least one shared q-gram.

    Each (length, stride) in ``excerpts`` adds a set of shorter passages, numbered after the others. These detect
    shorter quotations, while the full-length passages still detect quotations with clustered edits.
    """

    passage_chars: int = 80
    stride: int = 20
    error_rate: float = 0.1
    gram: int = 8
    excerpts: tuple[tuple[int, int], ...] = ()

    def __post_init__(self) -> None:
        if not all(
            self.gram <= length < self.passage_chars for length, _ in self.excerpts
        ):
            raise ValueError(
                "An excerpt must hold a gram and be shorter than a passage"
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64),
            lengths // self.gram - 1,
        )

    def sections(self, item: bytes) -> list[dict]:
        """Normalise an item and split it into bounded ``SECTION`` records, each with the passages that start in it."""
        text = self.normalise([item], 1)[0].tobytes().decode("utf-32-le").strip("\0 ")
        windows = (
            [(min(self.passage_chars, len(text)), self.stride)]
            if len(text) >= self.gram
            else []
        )
        windows += [
            (length, stride) for length, stride in self.excerpts if length < len(text)
        ]
        spans = [
            (start, size)
            for size, stride in windows
            for start in [*range(0, len(text) - size, stride), len(text) - size]
        ]
        sorted_spans = sorted(
            (start, size, number) for number, (start, size) in enumerate(spans)
        )
        sections = []
        for section_start, group in groupby(
            sorted_spans, lambda span: span[0] - span[0] % _SECTION_STARTS
        ):
            passages = [
                {"number": number, "start": start - section_start, "length": size}
                for start, size, number in group
            ]
            section_end = section_start + max(
                passage["start"] + passage["length"] for passage in passages
            )
            sections.append(
                {"content": text[section_start:section_end], "passages": passages}
            )
        return sections

    def normalise(
        self, texts: Sequence[bytes], padding: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lowercase the texts and collapse each run of non-alphanumeric characters into a single space.

        Returns the concatenated code points with ``padding`` pad characters around each text, the position of each
        code point before collapsing, and the start offset of each text before collapsing.
        """
        decoded = [text.decode(errors="replace").replace("\0", " ") for text in texts]
        joined = ("\0" * padding).join(["", *decoded, ""])
        codes = self._folding.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        is_non_space = codes != ord(" ")
        source_positions = np.flatnonzero(is_non_space | np.roll(is_non_space, 1))
        return (
            codes[source_positions],
            source_positions,
            counts_to_offsets([len(text) + padding for text in decoded])[:-1] + padding,
        )

    @cached_property
    def _folding(self) -> np.ndarray:
        table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
        characters = np.arange(len(table), dtype="<u4").view("<U1")
        alnum_codes = np.flatnonzero(np.strings.isalnum(characters))
        table[alnum_codes] = np.strings.lower(characters[alnum_codes]).view("<u4")
        table[0] = _FILLER
        return table


class PassageIndex:
    """Hash index of the q-grams in a list of sections. Collisions add false hits but never cause a missed match.

    Passages are indexed consecutively across sections. ``sections`` and ``numbers`` map that index to the passage's
    section and its number within the item.
    """

    def __init__(self, sections: Sequence[dict], config: MatchConfig) -> None:
        passages = [passage for section in sections for passage in section["passages"]]
        self.numbers, self._starts, self._lengths = (
            np.array([passage[field] for passage in passages], np.int64)
            for field in ("number", "start", "length")
        )
        self._passage_offsets = counts_to_offsets(
            [len(section["passages"]) for section in sections]
        )
        self.sections = counts_to_row_indices(np.diff(self._passage_offsets))
        self._gram = config.gram
        self._passage_chars = config.passage_chars
        self._budgets = config.budgets(self._lengths)
        self._needed = self._lengths + 1 - (self._budgets + 1) * self._gram
        self._overlap = int(self._budgets.max(initial=0))
        self._band_bits = self._overlap.bit_length()
        self._band_width = (1 << self._band_bits) + self._overlap
        # Maximum region length, and therefore the padding required between texts.
        self.reach = config.passage_chars + self._band_width

        self._least_needed = np.minimum.reduceat(
            self._needed, self._passage_offsets[:-1]
        )

        # A posting is encoded as ``section << offset_bits | offset``, which is also its index into ``_codes``.
        self._offset_bits = (_SECTION_STARTS + 2 * config.passage_chars).bit_length()
        contents = np.array(
            [section["content"] for section in sections], f"<U{1 << self._offset_bits}"
        )
        self._codes = contents.view("<u4")
        postings = concat_ranges(
            np.arange(len(sections)) << self._offset_bits,
            np.strings.str_len(contents) - self._gram + 1,
        )
        self._slot_bits = min(len(postings).bit_length() + 4, 23)
        slots = self._slots(self._codes)[postings]
        self._places = postings[np.argsort(slots)].astype(np.int32)
        self._slot_offsets = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_offsets) > 0

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage, edits, start, end) for the best match in each band that has one.

        Each text in ``codes`` must be surrounded by ``reach`` pad characters.
        """
        slots = self._slots(codes)
        positions = np.flatnonzero(
            self._is_used.take(slots) & (codes[: len(slots)] != _FILLER)
        )
        posting_starts = self._slot_offsets[slots[positions]]
        counts = self._slot_offsets[slots[positions] + 1] - posting_starts

        # Repetitive texts hit many q-grams per position, so count the hits in overlapping batches.
        hit_offsets, start = counts_to_offsets(counts), 0
        while start < len(positions):
            next_start = max(
                np.searchsorted(hit_offsets, hit_offsets[start] + _HITS_AT_ONCE) - 1,
                start + 1,
            )
            batch = slice(
                start,
                np.searchsorted(positions, positions[next_start - 1] + self.reach),
            )
            regions = self._dense_regions(
                positions[batch], posting_starts[batch], counts[batch]
            )
            for offset in range(0, len(regions), _REGIONS_AT_ONCE):
                yield from self._align(
                    codes, *regions[offset : offset + _REGIONS_AT_ONCE].T
                )
            start = next_start

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        gram_count = max(len(codes) - self._gram + 1, 0)
        hashes = np.zeros(gram_count, np.uint32)
        for shift in range(self._gram):
            hashes ^= codes[shift : shift + gram_count]
            hashes *= _GRAM_MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _dense_regions(
        self, positions: np.ndarray, posting_starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the (passage, band start) pairs whose hit count meets the q-gram lemma threshold."""
        postings = self._places[concat_ranges(posting_starts, counts)]
        diagonals = np.repeat(positions, counts) - (
            postings & ((1 << self._offset_bits) - 1)
        )
        hits = diagonals >> self._band_bits << 32 | postings
        in_previous_band = (diagonals & ((1 << self._band_bits) - 1)) < self._overlap
        hits = np.sort(np.concatenate((hits, hits[in_previous_band] - (1 << 32))))

        window_ends = (
            np.arange(len(hits))
            + self._least_needed.take(hits.astype(np.uint32) >> self._offset_bits)
            - 1
        )
        is_dense = (
            hits.take(window_ends, mode="clip") - hits < self._passage_chars
        ) & (window_ends < len(hits))
        bands = np.unique(hits[is_dense] >> self._offset_bits) << self._offset_bits

        sections = bands.astype(np.uint32) >> self._offset_bits
        passage_counts = (
            self._passage_offsets[sections + 1] - self._passage_offsets[sections]
        )
        passages = concat_ranges(self._passage_offsets[sections], passage_counts)
        start_keys = np.repeat(bands, passage_counts) + self._starts[passages]
        hit_counts = hits.searchsorted(
            start_keys + self._lengths[passages] - self._gram, "right"
        ) - hits.searchsorted(start_keys)
        regions = np.column_stack(
            (passages, (start_keys >> 32 << self._band_bits) + self._starts[passages])
        )
        return regions[hit_counts >= self._needed[passages]]

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, band_starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Run banded semi-global alignment of each full passage against the text, vectorized across regions."""
        pattern_starts = (self.sections[passages] << self._offset_bits) + self._starts[
            passages
        ]
        width = self._band_width
        patterns = self._codes[pattern_starts + np.arange(self._passage_chars)[:, None]]
        lengths = self._lengths[passages]
        text_windows = codes.take(
            band_starts + np.arange(self.reach)[:, None], mode="clip"
        )

        # Each cell stores edits * width + starting diagonal, so taking the minimum also propagates the match start.
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(diagonals, len(passages), axis=1)
        insertion_costs = diagonals * width
        for row, characters in enumerate(patterns):
            next_costs = costs + np.int32(width) * (
                text_windows[row : row + width] != characters
            )
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs,
                costs,
            )

        edits, start_diagonals = np.divmod(costs.min(axis=0), width)
        alignments = np.column_stack(
            (
                passages,
                edits,
                band_starts + start_diagonals,
                band_starts + costs.argmin(axis=0) + lengths,
            )
        )
        return map(tuple, alignments[edits <= self._budgets[passages]].tolist())
