"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams."""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import counts_to_row_indices, window_hashes
from hfc_analytics.llm.frames import Columns, add_text_columns, share
from hfc_analytics.llm.license_templates import TEMPLATES
from hfc_analytics.llm.words import Words, build_translation_table

AMBIGUOUS = "LicenseRef-Ambiguous"

_REQUIRED_PHRASE_PATTERN = re.compile(r"\[(.*?)]", re.DOTALL)
_TRANSLATION_TABLE = build_translation_table(string.whitespace + string.punctuation)
_TYPOGRAPHIC_MARKS = tuple(mark.encode() for mark in "\N{NO-BREAK SPACE}‐‑–—‘’“”•")


class _Match(NamedTuple):
    """A span from bigram ``first`` to ``last`` (inclusive) with ``shared`` bigrams in common with a template."""

    template: int
    dice: float
    shared: int
    first: int
    last: int

    def by_similarity(self) -> tuple:
        """Return a sort key that orders matches by descending Dice similarity."""
        return -self.dice, -self.shared, self.first

    def by_evidence(self) -> tuple:
        """Return a sort key that orders by matched minus unmatched bigrams across span and template, descending."""
        return (
            round(2 * self.shared / self.dice) - 4 * self.shared,
            self.first,
            self.last,
        )


class TemplateIndex:
    """A bigram index for finding spans whose Dice similarity to a template is at least ``percent``.

    A span of p bigrams and a template of t bigrams with a multiset intersection of size s have similarity
    2 s / (p + t). Since s <= min(p, t), reaching similarity d requires s, p >= t d / (2 - d) and p <= t (2 - d) / d.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], percent: int) -> None:
        self._names = [name for name, _ in templates]
        self._percent = percent
        _, template_ids, bigrams = _extract_bigrams(
            _normalise([text.encode() for _, text in templates])
        )
        bigram_ids, vocabulary = pd.factorize(bigrams)
        self._known = pd.Index(vocabulary)
        self._counts = np.zeros((len(vocabulary), len(templates)), np.int16)
        np.add.at(self._counts, (bigram_ids, template_ids), 1)
        required_phrases = [
            _REQUIRED_PHRASE_PATTERN.findall(text) for _, text in templates
        ]
        _, phrase_indices, bigrams = _extract_bigrams(
            _normalise(
                [phrase.encode() for phrases in required_phrases for phrase in phrases]
            )
        )
        self._is_required = np.zeros(self._counts.shape, bool)
        self._is_required[
            self._known.get_indexer(bigrams),
            counts_to_row_indices(list(map(len, required_phrases)))[phrase_indices],
        ] = True
        self._n_required = self._is_required.sum(axis=0)
        self._sizes = self._counts.sum(axis=0)
        self._shortest = np.maximum(-(-self._sizes * percent // (200 - percent)), 1)
        self._longest = self._sizes * (200 - percent) // percent

    def scan(self, texts: list[bytes]) -> Columns:
        """Return a column with the licence matches for each text."""
        words = _normalise(texts)
        positions, text_indices, bigrams = _extract_bigrams(words)
        bigram_ids = self._known.get_indexer(bigrams)
        positions = positions[bigram_ids >= 0]
        text_indices = text_indices[bigram_ids >= 0]
        bigram_ids = bigram_ids[bigram_ids >= 0]

        matches_by_text: list[list[dict]] = [[] for _ in texts]
        text_start = 1
        for text, matches, (low, high) in zip(
            texts,
            matches_by_text,
            pairwise(np.searchsorted(text_indices, np.arange(len(texts) + 1))),
            strict=True,
        ):
            for name, match in (
                self._best_apart(positions[low:high], bigram_ids[low:high])
                if high > low
                else ()
            ):
                byte_offsets = (
                    words.starts[match.first] - text_start,
                    words.ends[match.last + 1] - text_start,
                )
                start, end = (
                    len(text[:offset].decode(errors="replace"))
                    for offset in byte_offsets
                )
                matches.append(
                    {"license": name, "dice": match.dice, "start": start, "end": end}
                )
            text_start += len(text) + 1
        return [matches_by_text]

    def candidates(self, bigram_ids: np.ndarray) -> np.ndarray:
        """Return the templates for which ``bigram_ids`` includes all required bigrams and meets the minimum overlap."""
        unique_ids, counts = np.unique(bigram_ids, return_counts=True)
        has_required = self._is_required[unique_ids].sum(axis=0) == self._n_required
        template_ids = np.flatnonzero(
            has_required & (self._shortest <= len(bigram_ids))
        )
        shared_counts = np.minimum(
            self._counts[np.ix_(unique_ids, template_ids)], counts[:, None]
        ).sum(axis=0)
        return template_ids[shared_counts >= self._shortest[template_ids]]

    def _best_apart(
        self, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> list[tuple[str, _Match]]:
        """Resolve overlapping matches, then return the most similar remaining match for each licence."""
        matches_by_template = (
            self._match(template_id, positions, bigram_ids)
            for template_id in self.candidates(bigram_ids)
        )
        candidates = [
            match
            for matches in matches_by_template
            for match, *_ in _select_non_overlapping(matches, _Match.by_similarity)
        ]
        best_by_license = {}
        for ties in sorted(
            _select_non_overlapping(candidates, _Match.by_evidence),
            key=lambda ties: ties[0].by_similarity(),
        ):
            name, *other_names = {self._names[match.template] for match in ties}
            best_by_license.setdefault(AMBIGUOUS if other_names else name, ties[0])
        return sorted(best_by_license.items(), key=lambda entry: entry[1].first)

    def _match(
        self, template_id: int, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best span from each shared bigram, if it meets the threshold. Spans also end on a shared bigram."""
        max_counts = self._counts[bigram_ids, template_id]
        positions, bigram_ids, max_counts = (
            positions[max_counts > 0],
            bigram_ids[max_counts > 0],
            max_counts[max_counts > 0],
        )
        template_size = self._sizes[template_id]
        min_length = self._shortest[template_id]
        max_length = self._longest[template_id]
        ends = np.searchsorted(positions, positions + max_length)

        # Clip each bigram's count to its count in the template: further occurrences in the span are not matches.
        sort_order = np.argsort(bigram_ids, kind="stable")
        nth_previous, previous = (
            _find_previous_occurrences(bigram_ids, sort_order, lag)
            for lag in (max_counts[sort_order], 1)
        )
        is_required = self._is_required[bigram_ids, template_id]

        for start in np.flatnonzero(ends - np.arange(len(ends)) >= min_length):
            shared_counts = np.cumsum(nth_previous[start : ends[start]] < start)
            total_sizes = (
                positions[start : ends[start]] - positions[start] + 1 + template_size
            )
            required_counts = np.cumsum(
                is_required[start : ends[start]]
                & (previous[start : ends[start]] < start)
            )
            shared_counts *= required_counts == self._n_required[template_id]
            best = np.argmax(shared_counts / total_sizes)
            if 200 * shared_counts[best] >= self._percent * total_sizes[best]:
                dice = 2 * shared_counts[best] / total_sizes[best]
                yield _Match(
                    template_id,
                    dice,
                    shared_counts[best],
                    positions[start],
                    positions[start + best],
                )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    percent: int = 80,
) -> DataFrame:
    """Add a ``licenses`` column with the sorted names of the ``templates`` that match a span of the text.

    Texts are tokenised into words, lowercasing A-Z and dropping punctuation, line breaks and comment markers. A span
    is any run of words. It matches if its Dice similarity is at least ``percent`` and it contains every bigram in the
    template's square brackets. Overlaps are resolved by the highest count of matched minus unmatched bigrams, then by
    earliest position. A span that matches different licences equally well is reported as ``AMBIGUOUS``.

    Also adds ``license_matches``: the best match per licence, with its ``dice`` score and its ``start`` and ``end``
    character offsets. Null and empty texts have no matches. Requires no shuffle.
    """
    broadcast_index = share(docs.sparkSession, TemplateIndex(templates, percent))
    schema = "license_matches array<struct<license: string, dice: double, start: long, end: long>>"
    scanned = add_text_columns(
        docs, lambda texts: broadcast_index.value.scan(texts), schema
    )
    return scanned.withColumn("licenses", F.sort_array("license_matches.license"))


def _select_non_overlapping(
    matches: Iterable[_Match], sort_key: Callable[[_Match], tuple]
) -> Iterator[list[_Match]]:
    """Greedily select non-overlapping matches in ``sort_key`` order, yielding each together with its ties."""
    covered_positions = set()
    for _, (match, *ties) in groupby(sorted(matches, key=sort_key), sort_key):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            covered_positions.update(span)
            yield [match, *ties]


def _find_previous_occurrences(
    bigram_ids: np.ndarray, sort_order: np.ndarray, lag: np.ndarray | int
) -> np.ndarray:
    """Return the index of each bigram's ``lag``-th previous occurrence, or -1. ``sort_order`` is a stable argsort."""
    lagged_ranks = np.arange(len(sort_order)) - lag
    lagged_indices = sort_order[np.maximum(lagged_ranks, 0)]
    previous_indices = np.empty_like(sort_order)
    previous_indices[sort_order] = np.where(
        (lagged_ranks >= 0) & (bigram_ids[lagged_indices] == bigram_ids[sort_order]),
        lagged_indices,
        -1,
    )
    return previous_indices


def _normalise(texts: Sequence[bytes]) -> Words:
    for mark in _TYPOGRAPHIC_MARKS:
        texts = [
            text if text.isascii() else text.replace(mark, b" " * len(mark))
            for text in texts
        ]
    return Words.of(texts, _TRANSLATION_TABLE)


def _extract_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word's position, the text index and the hash of each word bigram."""
    text_indices = counts_to_row_indices(words.counts)
    positions = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    return positions, text_indices[positions], window_hashes(words.hashes, 2)[positions]
