"""Encode each distinct part of texts once and copy its token ids to every place it stands."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

KEPT = 1 << 19


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, `size` of them, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


class DistinctCoder:
    """Token ids of text parts, told apart by hash; `encode` gets the parts that are new.

    `encode` takes the positions of new parts and returns their ids in one array, and how many
    each has. The store starts anew when it holds KEPT parts, which changes no result.
    """

    def __init__(self):
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def codes(
        self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in order, and how many each part has."""
        if len(self.known) > KEPT:
            self._clear()
        parts, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, parts)
        new = np.ones(len(parts), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != parts[inside]
        if new.any():
            ids, size = encode(first[new])
            start = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            for name, values in (("start", start), ("size", size), ("known", parts[new])):
                setattr(self, name, np.insert(getattr(self, name), at[new], values))
            at = np.searchsorted(self.known, parts)
        size = self.size[at][where]
        return self.ids[ranges(self.start[at][where], size)], size
