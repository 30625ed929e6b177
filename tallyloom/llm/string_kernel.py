"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nyström map (Williams and Seeger, 2001)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.words import concat_ranges, text_bytes

_PASSAGES_PER_BATCH = 4_096

# Weights are summed as integer multiples of this step, so a passage's sum does not depend on preceding passages.
_QUANTISATION_STEP = 2.0**-30


class Passages(NamedTuple):
    """Spans over a shared array of code points. Spans may overlap, but ``starts`` and ``ends`` are both ascending."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Create one passage per text. Texts must be valid UTF-8; nulls are treated as empty."""
        codes = np.frombuffer(
            text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        offsets = np.append(
            0, np.cumsum(pc.utf8_length(texts).fill_null(0), dtype=np.int64)
        )
        return cls(codes, offsets[:-1], offsets[1:])

    def texts(self, indices: np.ndarray | slice = slice(None)) -> list[str]:
        decoded = self.codes.astype("<i4").tobytes().decode("utf-32-le")
        return [
            decoded[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def lots(self) -> Iterator[tuple[slice, "Passages"]]:
        for batch_start in range(0, len(self.starts), _PASSAGES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _PASSAGES_PER_BATCH)
            starts = self.starts[batch_slice]
            ends = self.ends[batch_slice]
            yield batch_slice, Passages(
                self.codes[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]
            )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Text similarity based on shared subsequences, each weighted by ``decay`` per skipped character.

    Subsequences have a length in ``lengths`` and skip at most ``max_gap`` characters. Spaces are ordinary characters.
    """

    lengths: Sequence[int] = (4, 5)
    max_gap: int = 2
    decay: float = 0.6

    def features(self, text: str) -> dict[str, float]:
        weights = defaultdict(float)
        for length, gap in product(self.lengths, range(self.max_gap + 1)):
            for start in range(len(text) - length - gap + 1):
                first, *middle, last = text[start : start + length + gap]
                for inner in combinations(middle, length - 2):
                    weights[first + "".join(inner) + last] += self.decay**gap
        return weights


class Landmarks:
    """Short texts whose subsequences are indexed in a trie, so one traversal of a passage finds all matches."""

    def __init__(self, kernel: SubsequenceKernel, texts: Sequence[str]):
        self.kernel, self.texts = kernel, list(texts)
        features = [kernel.features(text) for text in texts]
        alphabet = sorted(map(ord, set("".join(texts))))
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = range(1, len(alphabet) + 1)
        states = self._build_trie(
            {
                key[:end]
                for keys in features
                for key in keys
                for end in range(1, len(key) + 1)
            }
        )
        postings = sorted(
            (states[key], landmark_id, weights[key])
            for landmark_id, weights in enumerate(features)
            for key in weights
        )
        state_ids, landmark_ids, self._weights = np.reshape(postings, (-1, 3)).T
        self._states = state_ids.astype(np.int64)
        self._holders = landmark_ids.astype(np.int64)
        self._first_holder = np.searchsorted(
            self._states, np.arange(len(self._targets) + 1)
        )

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between texts (rows) and landmarks (columns)."""
        result = np.zeros((len(texts), len(self.texts)))
        for batch_slice, (codes, starts, ends) in Passages.of(texts).lots():
            passage_ids = np.repeat(np.arange(len(starts)), ends - starts)
            for span, weight, positions, states in self._walk(codes):
                in_bounds = positions + span <= ends[passage_ids[positions]]
                rows = passage_ids[positions[in_bounds]]
                states = states[in_bounds]
                counts = self._first_holder[states + 1] - self._first_holder[states]
                posting_indices = concat_ranges(self._first_holder[states], counts)
                flat_indices = (
                    np.repeat(rows * len(self.texts), counts)
                    + self._holders[posting_indices]
                )
                np.add.at(
                    result[batch_slice].reshape(-1),
                    flat_indices,
                    weight * self._weights[posting_indices],
                )
        return result

    def products(self, passages: Passages, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``matrix(passages) @ coefficients`` at a cost independent of landmark count and passage overlap."""
        state_weights = (
            np.bincount(
                self._states,
                self._weights * coefficients[self._holders],
                len(self._first_holder),
            )
            / _QUANTISATION_STEP
        )
        result = np.zeros(len(passages.starts))
        for batch_slice, (codes, starts, ends) in passages.lots():
            weights_by_span = defaultdict(lambda: np.zeros(len(codes) + 1, np.int64))
            for span, weight, positions, states in self._walk(codes):
                weights_by_span[span][positions + 1] += (
                    weight * state_weights[states]
                ).astype(np.int64)
            for span, position_weights in weights_by_span.items():
                prefix_sums = np.cumsum(position_weights)
                result[batch_slice] += (
                    prefix_sums[np.maximum(ends - span + 1, starts)]
                    - prefix_sums[starts]
                ) * _QUANTISATION_STEP
        return result

    def projection(self) -> np.ndarray:
        """Return the projection from landmark kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(pa.array(self.texts, pa.string()))
        )
        is_positive = eigenvalues > 1e-8
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])

    def _build_trie(self, prefixes: set[str]) -> dict[str, int]:
        """Assign state ids so that ``state + symbol`` is a unique table slot for every edge (Tarjan and Yao, 1979).

        The table size is then close to the edge count, regardless of alphabet size. The root is state 0. Symbol 0
        represents all characters absent from the landmarks and never labels an edge.
        """
        edges, states, transitions, state = defaultdict(dict), {}, {}, 0
        for prefix in prefixes:
            edges[prefix[:-1]][int(self._symbols[ord(prefix[-1])])] = prefix
        for prefix in sorted({"", *prefixes}, key=lambda key: (len(key), key)):
            while any(state + symbol in transitions for symbol in edges[prefix]):
                state += 1
            transitions |= {
                state + symbol: (symbol, target)
                for symbol, target in edges[prefix].items()
            }
            states[prefix], state = state, state + 1
        self._labels, self._targets = np.full((2, state + self._symbols.max()), -1)
        for slot, (symbol, target) in transitions.items():
            self._labels[slot], self._targets[slot] = symbol, states[target]
        return states

    def _walk(
        self, codes: np.ndarray
    ) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
        """Yield each gap pattern's span and weight, with the start positions and trie states of its matches."""
        lengths = self.kernel.lengths
        max_gap = self.kernel.max_gap
        symbols = np.pad(
            self._symbols.take(codes, mode="clip"), (0, max(lengths) + max_gap)
        )

        def advance_states(
            positions: np.ndarray, states: np.ndarray | int, offset: int
        ) -> tuple[np.ndarray, np.ndarray]:
            next_symbols = symbols[offset:].take(positions)
            slots = states + next_symbols
            matched_indices = np.flatnonzero(self._labels.take(slots) == next_symbols)
            return positions.take(matched_indices), self._targets.take(
                slots.take(matched_indices)
            )

        pending = [(1, 0, *advance_states(np.arange(len(codes)), 0, 0))]
        while pending:
            length, gap, positions, states = pending.pop()
            if length in lengths:
                yield length + gap, self.kernel.decay**gap, positions, states
            if length < max(lengths):
                gaps = range(gap, max_gap + 1)
                pending += [
                    (
                        length + 1,
                        next_gap,
                        *advance_states(positions, states, length + next_gap),
                    )
                    for next_gap in gaps
                ]
