"""Track a task's running top-k rows for many searches at once."""

import numpy as np

from hfc_analytics.llm.arrays import is_run_start

NO_SCORE = np.iinfo(np.int64).min


class TopK:
    """Tracks the ``count`` highest scores and their row ids for each search. Ties are broken by the smaller id."""

    def __init__(self, n_searches: int, count: int) -> None:
        self._scores = np.full((n_searches, count), NO_SCORE)
        self._ids = np.zeros((n_searches, count), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score a row needs to enter each search's top k."""
        return self._scores[:, -1]

    def offer(
        self, search_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge each candidate row into the top k of the corresponding search in ``search_ids``."""
        kth_scores = self._scores[search_ids, -1]
        kth_ids = self._ids[search_ids, -1]
        qualifies = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        updated_searches = np.unique(search_ids[qualifies])
        k = self._scores.shape[1]
        search_ids = np.concatenate(
            (np.repeat(updated_searches, k), search_ids[qualifies])
        )
        ids = np.concatenate((self._ids[updated_searches].ravel(), ids[qualifies]))
        scores = np.concatenate(
            (self._scores[updated_searches].ravel(), scores[qualifies])
        )
        order = np.lexsort((ids, ~scores, search_ids))
        top_idx = order[
            np.flatnonzero(is_run_start(search_ids[order]))[:, None] + np.arange(k)
        ]
        self._ids[updated_searches], self._scores[updated_searches] = (
            ids[top_idx],
            scores[top_idx],
        )

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search ids, row ids and scores of all current top-k entries."""
        has_score = self._scores != NO_SCORE
        return has_score.nonzero()[0], self._ids[has_score], self._scores[has_score]
