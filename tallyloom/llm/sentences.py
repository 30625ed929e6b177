"""Split sentences into overlapping windows and propagate text-level labels to those windows."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, substring, xxhash64

from tallyloom.llm.string_kernel import Passages
from tallyloom.llm.words import SPACE, concat_ranges, slice_texts_by_bytes

# Sized so that the working arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 128 << 10

# A cue is a window prefix of at least this length that is this many times more likely in toxic texts.
_MIN_CUE_LENGTH = 4
_CUE_ENRICHMENT = 10
_BYTES_PER_WORD = 6
_CUE_SEARCH_BYTES_PER_TASK = 512 << 10


def build_sentence_windows(texts: pa.Array, width: int) -> tuple[Passages, np.ndarray]:
    """Return windows covering every sentence, plus the offset of each text's first window and a final end offset.

    Texts are lowercased and stripped of digits and ASCII punctuation, and spaced-out letters are joined. A window
    starts at the space before each word and slides one character at a time over words too long to fit, as in scripts
    without spaces. It spans ``width`` characters, or up to and including the space that ends its sentence.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())).fill_null(""), "\n", ""
    )
    codes, text_starts, _ = Passages.of(padded)
    is_space = (codes == SPACE) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    follows_terminator = np.roll(
        (codes == ord(".")) | (codes == ord("!")) | (codes == ord("?")), 1
    )
    sentence_ends = np.flatnonzero(
        (codes == ord("\n")) | (is_space & follows_terminator)
    )

    positions = np.flatnonzero(
        is_space | (codes >= 0x80) | ((codes >= ord("a")) & (codes <= ord("z")))
    )
    is_separator = is_space[positions]
    is_repeated_space = is_separator & np.roll(is_separator, 1)
    is_repeated_space[np.searchsorted(positions, text_starts)] = False
    positions = positions[~is_repeated_space]
    is_separator = is_separator[~is_repeated_space]
    is_single_letter = (
        ~is_separator & np.roll(is_separator, 1) & np.roll(is_separator, -1)
    )
    keep_mask = ~(np.roll(is_single_letter, 1) & np.roll(is_single_letter, -1))
    positions = positions[keep_mask]
    is_separator = is_separator[keep_mask]

    spaces = np.flatnonzero(is_separator)
    strides = np.diff(spaces)
    starts = concat_ranges(spaces[:-1], np.maximum(strides + 2 - width, strides > 1))
    sentence_ends = np.searchsorted(positions, sentence_ends, "right") - 1
    sentence_ends = sentence_ends[is_separator[sentence_ends]]
    ends = np.minimum(
        starts + width,
        sentence_ends[np.searchsorted(sentence_ends, starts, "right")] + 1,
    )
    offsets = np.append(
        np.searchsorted(starts, np.searchsorted(positions, text_starts)), len(starts)
    )
    return (
        Passages(np.where(is_separator, SPACE, codes[positions]), starts, ends),
        offsets,
    )


def build_labelled_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the distinct labelled windows of a materialized sample with ``text_no``, ``text`` and ``toxic`` columns.

    All windows of a clean text are labelled clean. A toxic text may be mostly harmless, so a sentence is considered
    toxic only if it has a window that starts with a ``cue``. Those windows are labelled toxic, and the rest of the
    text is left unlabelled.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in slice_texts_by_bytes(batch["text"], CHUNK_BYTES)
        ):
            passages, offsets = build_sentence_windows(chunk["text"], width)
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
            windows = pa.array(passages.texts(), pa.string())
            prev_indices = (
                np.arange(len(windows)) - offsets[row_indices] - 1
            ) % np.diff(offsets)[row_indices] + offsets[row_indices]
            columns = [
                chunk["text_no"].take(row_indices),
                chunk["toxic"].take(row_indices),
                windows,
                windows.take(prev_indices),
            ]
            yield pa.record_batch(columns, ["text_no", "toxic", "window", "context"])

    bytes_by_label = dict(
        texts.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    toxic_bytes, clean_bytes = (
        bytes_by_label.get(label) or 0 for label in (True, False)
    )
    windows = texts.filter(lit(bool(toxic_bytes and clean_bytes)))
    windows = windows.mapInArrow(
        extract_windows, "text_no bigint, toxic boolean, window string, context string"
    )
    num_partitions = 1 + (toxic_bytes + clean_bytes) // _CUE_SEARCH_BYTES_PER_TASK
    prefix_bucket = pmod(
        xxhash64(substring("window", 1, _MIN_CUE_LENGTH)), lit(num_partitions)
    )
    partitioned = windows.withColumns(
        {"context": F.hash("context"), "opening": prefix_bucket}
    ).repartition(num_partitions, "opening")
    schema = "window string, toxic boolean, cue string"
    return partitioned.groupBy("opening").applyInArrow(
        lambda table: _label_windows(table, toxic_bytes, clean_bytes), schema
    )


def _label_windows(table: pa.Table, toxic_bytes: int, clean_bytes: int) -> pa.Table:
    """Find each window's most discriminative prefix. Sorting makes windows with a common prefix adjacent.

    A prefix counts once per text and word, and a passage shared by several texts counts for only one. A cue must occur
    in two texts, with a log-likelihood ratio above chance level for as many prefixes as the toxic texts have words.
    """
    table = table.group_by(["window", "toxic", "context"], use_threads=False).aggregate(
        [("text_no", "min")]
    )
    table = table.sort_by("window")
    windows = table["window"].to_pylist()
    is_toxic = table["toxic"].to_numpy()
    codes = np.array(windows).view(np.int32).reshape(len(table), -1)
    common_prefix_lengths = np.append(
        0, np.logical_and.accumulate(codes[1:] == codes[:-1], axis=1).sum(axis=1)
    )
    word_ids = np.cumsum(
        common_prefix_lengths < 2 + (codes[:, 1:] == SPACE).argmax(axis=1)
    )
    text_ids = np.unique(table["text_no_min"], return_inverse=True)[1]
    class_priors = np.array([[toxic_bytes], [clean_bytes]]) / (
        toxic_bytes + clean_bytes
    )
    best_scores = np.full(len(table), math.log1p(toxic_bytes / _BYTES_PER_WORD))
    cue_lengths = np.zeros(len(table), np.int64)

    def count_by_label(prefix_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        distinct_indices = np.unique(
            group_ids * len(table) + text_ids, return_index=True
        )[1]
        return np.array(
            [
                np.bincount(prefix_ids[distinct_indices], mask[distinct_indices])
                for mask in (is_toxic, ~is_toxic)
            ]
        )

    for length in range(_MIN_CUE_LENGTH, codes.shape[1] + 1):
        prefix_ids = np.cumsum(common_prefix_lengths < length) - 1
        counts = count_by_label(prefix_ids, prefix_ids + word_ids)
        text_counts = count_by_label(prefix_ids, prefix_ids)
        scores = (
            counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * class_priors))
        ).sum(axis=0)
        scores *= (text_counts[0] >= 2) & (
            counts[0] * clean_bytes > _CUE_ENRICHMENT * counts[1] * toxic_bytes
        )
        is_better = (
            is_toxic & (codes[:, length - 1] > 0) & (scores[prefix_ids] >= best_scores)
        )
        best_scores[is_better], cue_lengths[is_better] = (
            scores[prefix_ids[is_better]],
            length,
        )
    cues = pa.array(
        [
            window[:length] or None
            for window, length in zip(windows, cue_lengths.tolist())
        ],
        pa.string(),
    )
    labelled = pa.table(
        {"window": table["window"], "toxic": is_toxic, "cue": cues}
    ).filter(~is_toxic | (cue_lengths > 0))
    return labelled.group_by(labelled.column_names, use_threads=False).aggregate([])
