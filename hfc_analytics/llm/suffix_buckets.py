"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from hfc_analytics.llm.arrays import read_uint64_windows, is_run_start

_GRAM_BYTES = 8


def sort_suffixes(
    data: bytes, depth: int, width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket is a range of the array whose suffixes share the prefix sorted so far, and its pointer is its start index.
    Two suffixes get the same final pointer if and only if their first ``depth`` bytes match. The data is treated as
    zero-padded past its end.

    The initial buckets come from q-grams. Each bucket with multiple suffixes is then sorted by the pointers of the
    suffixes at a later offset, which rank the whole prefix sorted so far. Each pass reads the pointers updated by the
    previous one, so the sorted depth doubles (prefix doubling). The last offset is capped to stop exactly at ``depth``.

    ``width`` is the symbol size in bytes, at most 8. Positions and ``depth`` are measured in symbols.
    """
    sorted_depth = min(_GRAM_BYTES // width, depth)
    qgrams = read_uint64_windows(data)[::width] >> np.uint64(
        8 * (_GRAM_BYTES - sorted_depth * width)
    )
    suffix_array = np.argsort(qgrams)
    pointers = np.zeros(len(qgrams) + depth, np.int32)

    positions = np.arange(len(qgrams), dtype=np.int32)
    suffixes = suffix_array
    keys = qgrams[suffix_array]
    # The zero padding belongs to the first bucket as long as that bucket's prefix is also all zeros.
    pointers[len(qgrams) :] = -1 if len(qgrams) and keys[0] else 0
    while True:
        is_bucket_start = is_run_start(keys)
        bucket_starts = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = bucket_starts
        is_tied = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        if sorted_depth == depth or not is_tied.any():
            return suffix_array, pointers[: len(qgrams)]

        offset = min(sorted_depth, depth - sorted_depth)
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (bucket_starts[is_tied].astype(np.int64) << 32) + pointers[
            suffixes + offset
        ]
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset
        suffix_array[positions] = suffixes
        if pointers[suffix_array[0] + offset]:
            pointers[len(qgrams) :] = -1
