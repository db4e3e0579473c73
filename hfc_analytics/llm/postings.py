"""Inverted index segments, each holding the posting lists and term frequencies for a subset of the documents."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from hfc_analytics.llm.arrays import list_column, is_run_start, counts_to_row_indices
from hfc_analytics.llm.frames import Columns
from hfc_analytics.llm.words import LETTERS_AND_DIGITS, Words

SEGMENT_SCHEMA = (
    "terms binary, sizes binary, documents binary, frequencies binary, lengths binary, doc_ids array<long>, "
    "n_documents long, n_terms long"
)
TERM, COUNT = np.dtype("<i8"), np.dtype("<u4")


class Postings(NamedTuple):
    """The posting lists of one index segment.

    Term ``i``'s postings are the next ``sizes[i]`` entries of ``documents`` (in ascending order) and ``frequencies``.
    Each document is an index into ``doc_ids`` and ``lengths``, which holds its term count including repeats.
    """

    terms: np.ndarray
    sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray
    doc_ids: pa.Array


def build_segments(segment_terms: int, chunks: Iterable[tuple]) -> Iterator[Columns]:
    """Index chunks of texts and their ids, yielding one ``SEGMENT_SCHEMA`` row per roughly ``segment_terms`` terms."""
    buffer, n_terms = [], 0
    for texts, doc_ids in chunks:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        if len(words.hashes):
            has_terms = words.counts > 0
            buffer.append(
                (
                    words.hashes.view(np.int64),
                    words.counts[has_terms],
                    doc_ids.filter(has_terms),
                )
            )
        if (n_terms := n_terms + len(words.hashes)) >= segment_terms:
            yield _build_inverted_index(*zip(*buffer, strict=True))
            buffer, n_terms = [], 0
    if buffer:
        yield _build_inverted_index(*zip(*buffer, strict=True))


def read_segments(chunks: Iterable[tuple]) -> Iterator[Postings]:
    """Decode segments from chunks whose columns match the fields of ``Postings``."""
    for terms, *count_columns, doc_ids in chunks:
        for row, packed_terms in enumerate(terms):
            count_arrays = (
                np.frombuffer(column[row].as_buffer(), COUNT)
                for column in count_columns
            )
            yield Postings(
                np.frombuffer(packed_terms, TERM), *count_arrays, doc_ids[row].values
            )


def _build_inverted_index(
    hashes: Sequence[np.ndarray],
    counts: Sequence[np.ndarray],
    doc_ids: Sequence[pa.Array],
) -> Columns:
    doc_lengths = np.concatenate(counts)
    keys, terms = pd.factorize(np.concatenate(hashes), size_hint=1)
    keys <<= 32
    keys |= counts_to_row_indices(doc_lengths)
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    frequencies, keys = np.diff(run_starts, append=len(keys)), keys[run_starts]
    packed_columns = (
        [values.astype(COUNT).tobytes()]
        for values in (np.bincount(keys >> 32), keys, frequencies, doc_lengths)
    )
    doc_ids_column = list_column(
        pa.concat_arrays(doc_ids), np.array([0, len(doc_lengths)])
    )
    return (
        [terms.astype(TERM).tobytes()],
        *packed_columns,
        doc_ids_column,
        [len(doc_lengths)],
        [doc_lengths.sum()],
    )
