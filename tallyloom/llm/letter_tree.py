"""A k-d tree (Bentley, 1975) over the letter counts of equal-length words, with batched search.

Words are rows of code points. Each splitting plane tests whether a letter's count reaches a threshold. The 64 most
balanced planes are packed into a bitmask, so a count vector or a bounding box corner is a single integer and the L1
distance between them is a popcount. Omitting the remaining planes only adds false-positive candidates.
"""

import numpy as np

_NUM_PLANES = 64
_BIT_MASKS = np.uint64(1) << np.arange(_NUM_PLANES, dtype=np.uint64)


def _letter_counts(words: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return np.stack(
        [(words == letter).sum(axis=1, dtype=np.int32) for letter in letters], axis=1
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return bits @ _BIT_MASKS[: bits.shape[1]]


class LetterTree:
    """A k-d tree that splits nodes on their most balanced plane until at most ``leaf_size`` words or one point remain.

    With ``tight``, each node has the minimal bounding box of its words. Otherwise the boxes partition the whole space,
    so any unseen word falls in exactly one leaf. ``leaf_of`` holds the leaf id of each input word.
    """

    def __init__(self, words: np.ndarray, leaf_size: int = 1, *, tight: bool = True):
        self._choose_planes(words)
        sides = self._sides(words)
        self.leaf_of = np.zeros(len(words), np.int64)
        word_ids = np.arange(len(words))
        starts = np.zeros(1, np.int64)
        lower = np.zeros(1, np.uint64)
        upper = ~np.zeros(1, np.uint64)
        levels, num_nodes = [], 0
        while len(word_ids):
            sizes = np.diff(starts, append=len(word_ids))
            num_above = np.add.reduceat(sides[word_ids], starts, dtype=np.int32)
            if tight:
                lower = _pack_bits(num_above == sizes[:, None])
                upper = _pack_bits(num_above > 0)
            smaller_side = np.minimum(num_above, sizes[:, None] - num_above)
            plane = smaller_side.argmax(axis=1)
            should_split = smaller_side.any(axis=1) & (sizes > leaf_size)
            node = np.repeat(np.arange(len(starts)), sizes)
            self.leaf_of[word_ids] = num_nodes + node
            num_nodes += len(starts)
            levels.append(
                (
                    lower,
                    upper,
                    np.where(
                        should_split, num_nodes + 2 * (np.cumsum(should_split) - 1), 0
                    ),
                )
            )

            word_ids = word_ids[should_split[node]]
            node = node[should_split[node]]
            child = 2 * node + sides[word_ids, plane[node]]
            order = np.argsort(child, kind="stable")
            word_ids = word_ids[order]
            starts = np.flatnonzero(np.diff(child[order], prepend=-1))
            lower = lower[should_split]
            upper = upper[should_split]
            split_bit = _BIT_MASKS[plane[should_split]]
            lower = np.column_stack([lower, lower | split_bit]).ravel()
            upper = np.column_stack([upper & ~split_bit, upper]).ravel()
        self._floor, upper_bounds, self._first_child = map(np.concatenate, zip(*levels))
        self._outside = ~upper_bounds

    def search(
        self, words: np.ndarray, max_deletions: int, max_insertions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired word indices and leaf ids for leaves reachable within the letter deletion and insertion limits."""
        points = _pack_bits(self._sides(words))
        query_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        matches = []
        while len(query_ids) or not matches:
            point = points[query_ids]
            in_range = np.bitwise_count(point & self._outside[nodes]) <= max_deletions
            in_range = np.flatnonzero(
                in_range
                & (np.bitwise_count(~point & self._floor[nodes]) <= max_insertions)
            )
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            child = self._first_child[nodes]
            leaf_idx = np.flatnonzero(child == 0)
            internal_idx = np.flatnonzero(child)
            matches.append((query_ids[leaf_idx], nodes[leaf_idx]))
            query_ids = query_ids[internal_idx]
            child = child[internal_idx]
            query_ids = np.concatenate([query_ids, query_ids])
            nodes = np.concatenate([child, child + 1])
        return tuple(map(np.concatenate, zip(*matches)))

    def _choose_planes(self, words: np.ndarray) -> None:
        letters, frequencies = np.unique(words, return_counts=True)
        self._letters, planes = (
            letters[np.argsort(-frequencies, kind="stable")[:_NUM_PLANES]],
            [],
        )
        for axis, counts in enumerate(_letter_counts(words, self._letters).T):
            thresholds, word_counts = np.unique(counts, return_counts=True)
            num_below = np.cumsum(word_counts) - word_counts
            planes += [
                (abs(2 * n - len(words)), axis, threshold)
                for n, threshold in zip(num_below, thresholds)
            ]
        _, self._axes, self._thresholds = np.array(sorted(planes)[:_NUM_PLANES]).T

    def _sides(self, words: np.ndarray) -> np.ndarray:
        return _letter_counts(words, self._letters)[:, self._axes] >= self._thresholds
