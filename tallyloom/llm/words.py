"""Vectorised byte access and word tokenisation for Arrow text batches within a Spark task."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts. Text ``i`` is ``terms.take(codes[bounds[i]:bounds[i + 1]])``."""

    terms: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of the texts, including the end offset. Nulls are empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts to limit a task's working memory regardless of Spark's batch size."""
    return slice_by_size(np.diff(text_bytes(texts)[1]) + 1, max_bytes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Reduce each segment between consecutive offsets, using ``fill_value`` for empty segments."""
    result = np.full(len(offsets) - 1, fill_value, values.dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def fold(data: np.ndarray, word_pattern: str) -> np.ndarray:
    """Lower-case ASCII letters and replace ASCII non-word characters with spaces."""
    table = bytes(
        byte if re.fullmatch(word_pattern, chr(byte)) else SPACE for byte in _LOWER_CASE
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    in_word = data != SPACE
    after_delimiter = np.append(True, ~in_word)
    after_delimiter[offsets] = True
    starts = in_word & after_delimiter[:-1]
    word_bytes = data[in_word]
    words = from_bytes(
        word_bytes, np.append(np.flatnonzero(starts[in_word]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(starts), offsets),
    )


def split_words(texts: pa.Array, word_pattern: str) -> TokenizedTexts:
    """Split each text into words, lower-casing ASCII letters.

    ``word_pattern`` must be a character class that includes all non-ASCII characters.
    """
    data, offsets = text_bytes(texts)
    return split_on_spaces(fold(data, word_pattern), offsets)
