"""The best documents of one index segment, found without scoring them all. For use inside tasks.

This is the Best Position Algorithm in its form with direct accesses (BPA2; Akbarinia, Pacitti and
Valduriez, 2007). Scoring a document shows its position in every list. A list's best position is
the end of its unbroken run of seen positions. That is never before the last position read, so it
bounds the unseen documents more tightly, and no position has to be read twice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_LOOKUPS_PER_BATCH = 1 << 20


class TopKResult(NamedTuple):
    """The best `docs` with their `scores`, highest first, and how many were `scored` to be sure."""

    docs: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Lists of documents by falling impact, laid end to end.

    Args:
        sizes: the length of each list.
        docs: the lists' documents, as numbers that ascend within each list.
        impacts: what each entry adds to its document's score, before the list is weighted.
    """

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        owners = np.repeat(np.arange(len(sizes)) << 32, sizes)
        order = np.argsort(owners - impacts, kind="stable")
        self._bounds = np.append(0, np.cumsum(sizes))
        self._doc_at = docs[order]
        self._impact_at = impacts[order].astype(np.int32)
        self._entries = owners | docs
        self._position_of = np.empty(len(docs), np.int32)
        self._position_of[order] = np.arange(len(docs))
        self._seen = np.zeros(len(docs), bool)

    def best(
        self,
        lists: np.ndarray,
        weights: np.ndarray,
        k: int,
        floor: int = 1,
        growth: float = 0.5,
    ) -> TopKResult:
        """The `k` highest weighted sums of at least `floor`; of equal ones, the lowest documents.

        The search stops only once the threshold is strictly below the kth score, since a document
        that equals it could still win the tie. To need few passes, each reads ahead from the best
        positions by `growth` times the depth read so far. With 0, it reads one position a list.
        """
        ahead, ends = self._bounds[lists], self._bounds[lists + 1]
        docs = np.zeros(0, np.int32)
        scores = np.zeros(0, np.int64)
        scored = 0
        depth = 0
        marked = []
        threshold = weights @ self._impact_at[ahead]
        while len(lists) and threshold >= (scores[-1] if len(scores) == k else floor):
            step = 1 + int(depth * growth)
            new = self._read_directly(ahead, np.minimum(ahead + step, ends))
            for some in np.array_split(
                new, len(new) * len(lists) // _MAX_LOOKUPS_PER_BATCH + 1
            ):
                impacts, positions = self._look_up(lists, some)
                self._seen[positions] = True
                marked.append(positions)
                docs = np.append(docs, some)
                scores = np.append(scores, weights @ impacts)
            top = np.lexsort((docs, -scores))[
                : min(k, np.count_nonzero(scores >= floor))
            ]
            docs = docs[top]
            scores = scores[top]
            scored = scored + len(new)
            depth = depth + step

            ahead = np.array(
                list(map(self._first_unseen, ahead.tolist(), ends.tolist()))
            )
            # A list that was seen to its end holds no unseen document.
            lists, weights, ahead, ends = (
                a[ahead < ends] for a in (lists, weights, ahead, ends)
            )
            threshold = weights @ self._impact_at[ahead - 1]
        for positions in marked:
            self._seen[positions] = False
        return TopKResult(docs, scores, scored)

    def _read_directly(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The documents at the positions in these ranges that have not been seen."""
        sizes = ends - starts
        positions = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        return np.unique(self._doc_at[positions[~self._seen[positions]]])

    def _look_up(
        self, lists: np.ndarray, docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """A table of the documents' impacts in each list, and the positions that they have."""
        wanted = lists[:, None] << 32 | docs
        found = np.searchsorted(self._entries[:-1], wanted)
        is_listed = self._entries[found] == wanted
        positions = self._position_of[found]
        return np.where(is_listed, self._impact_at[positions], 0), positions[is_listed]

    def _first_unseen(self, start: int, end: int) -> int:
        """The position after a list's best one."""
        position = start + int(self._seen[start:end].argmin())
        return end if self._seen[position] else position
