"""Shingle sets and their MinHash signatures (Broder, 1997), computed inside Spark tasks."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tallyloom.llm.corpus import WHITESPACE_TOKEN_PATTERN
from tallyloom.llm.words import concat_ranges, split_words, slice_texts_by_bytes

# A signature keeps 16 bits of each minimum (Li and König, 2010); distinct minima collide with probability 1/65,536.
MINHASH_DTYPE = np.dtype(np.uint16)

_STRETCH_BYTES = 1_500_000
_SHINGLES_PER_BATCH = 512
_BITS_PER_SHINGLE = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` words.

    A shorter text produces a single shingle, or none if it has no words.
    """
    for batch_slice in slice_texts_by_bytes(texts, _STRETCH_BYTES):
        terms, term_ids, offsets = split_words(
            texts[batch_slice], WHITESPACE_TOKEN_PATTERN
        )
        term_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        # Zero-pad each text so shingles never cross into the next one and short texts still form a full shingle.
        word_counts = np.diff(offsets)
        starts = offsets + shingle_words * np.arange(len(offsets))
        word_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
        word_hashes[concat_ranges(starts[:-1], word_counts)] = term_hashes[term_ids]
        shingles = np.zeros(starts[-1], np.uint64)
        for position in range(shingle_words):
            shingles = (
                shingles + word_hashes[position : position + len(shingles)]
            ) * _ODD_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        for start, count in zip(
            starts.tolist(),
            np.maximum(word_counts - shingle_words + 1, word_counts > 0).tolist(),
        ):
            sorted_shingles = np.sort(shingles[start : start + count])
            is_first = np.ones(count, bool)
            is_first[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
            yield sorted_shingles[is_first]


def build_parity_bitmaps(sets: Sequence[np.ndarray], typical_size: float) -> np.ndarray:
    """Build one bitmap per set, where each shingle flips the bit it hashes to (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference, and is far
    cheaper to compute.
    """
    shingles = np.concatenate(sets)
    n_bits = 64 * math.ceil(_BITS_PER_SHINGLE * typical_size / 64)
    indices = np.repeat(np.arange(len(sets)) * n_bits, list(map(len, sets))) + (
        shingles % np.uint64(n_bits)
    ).astype(np.int64)
    return (
        np.packbits(np.bincount(indices, minlength=len(sets) * n_bits) & 1)
        .view(np.uint64)
        .reshape(len(sets), -1)
    )


def count_differing_shingles(
    shingles: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the size of each candidate's symmetric difference with ``shingles``. Sets are sorted and may be empty."""
    sizes = np.array([len(candidate) for candidate in candidates])
    candidate_shingles = np.concatenate(candidates)
    if not len(shingles):
        return sizes
    matches = np.flatnonzero(
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return (
        len(shingles)
        + sizes
        - 2 * np.diff(np.searchsorted(matches, np.cumsum(sizes)), prepend=0)
    )


class MinHash:
    """Hash functions, LSH bands and filters for finding sets with a Jaccard similarity of at least ``threshold``.

    The rows per band and the minimum signature agreement are as high as possible while each has a false negative rate
    of at most ``miss_rate`` for pairs exactly at the threshold. More similar pairs are missed far less often.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        hashes: int = 256,
        miss_rate: float = 1e-5,
        seed: int = 0,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and not above 1"
            )
        self.shingle_words = shingle_words
        self.hashes = hashes
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        valid_band_rows = [
            rows
            for rows in range(1, hashes + 1)
            if (1 - threshold**rows) ** (hashes // rows) <= miss_rate
        ]
        if not valid_band_rows:
            raise ValueError(
                f"{hashes} hashes cannot keep a miss rate of {miss_rate} at a threshold of {threshold}"
            )
        self.band_rows = valid_band_rows[-1]
        self.bands = hashes // valid_band_rows[-1]
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        binomial_pmf = (
            math.comb(hashes, k) * p_match**k * p_mismatch ** (hashes - k)
            for k in range(hashes)
        )
        self.min_agreement = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
        factors, self._offsets = np.random.default_rng(seed).integers(
            1 << 32, size=(2, hashes), dtype=np.uint32
        )
        self._factors = factors | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the set's minimum under each function ``a * x + b mod 2**32``, whose high bits are a universal hash."""
        minima = np.full(self.hashes, np.iinfo(np.uint32).max, np.uint32)
        keys = shingles.astype(np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashed = keys[start : start + _SHINGLES_PER_BATCH, None] * self._factors
            hashed += self._offsets
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return minima.astype(MINHASH_DTYPE)

    def promising(
        self, signature: np.ndarray, candidates: np.ndarray, band: int
    ) -> np.ndarray:
        """Return a mask of the candidate signatures that match ``signature`` in at least ``min_agreement`` positions.

        Candidates that share a band before ``band`` are excluded, because they were already compared there.
        """
        matches = candidates == signature
        earlier_bands = matches[:, : band * self.band_rows].reshape(
            len(candidates), band, self.band_rows
        )
        mask = matches.sum(axis=1) >= self.min_agreement
        mask[mask] = ~earlier_bands[mask].all(axis=2).any(axis=1)
        return mask

    def similar(self, total_size: np.ndarray, n_differing: np.ndarray) -> np.ndarray:
        """Check whether two sets meet the threshold, given their summed sizes and their symmetric difference size."""
        return self.reaches_threshold(
            total_size - n_differing, total_size + n_differing
        )

    def reaches_threshold(self, intersection, union):
        """Check whether ``intersection / union`` meets the threshold. Accepts numbers, arrays or Spark columns."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
