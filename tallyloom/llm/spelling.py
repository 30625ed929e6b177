"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

An edit removes at most one letter and adds at most one, so the two words' letter counts have an L1 distance of at most 2.
For each word length, a k-d tree over those counts is probed with words of the same length or one longer, and the letter
order of each candidate is then verified. The upper levels of a large tree partition its words into cells, each indexed
and searched by one task. A word is routed only to cells whose bounding box is in range. Word pairs are never shuffled.
"""

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import explode_range, zero_if_null, uniform_hash
from tallyloom.llm.letter_tree import LetterTree
from tallyloom.llm.words import concat_ranges, slice_by_size
from tallyloom.operators.joins import lookup_join, stack
from tallyloom.workspace import Scratch, materialize, spread

# The ASCII letters and the upper quarter of Latin-1.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Each task indexes about this many letters in total and probes the index with a few times as many.
LETTERS_PER_CELL = 300_000
_PROBES_PER_MEMBER = 4

# Approximate sample size, in letters, for the partition trees. Affects only load balancing, not results.
SAMPLE_LETTERS = 1_000_000

_SEARCHES_PER_BATCH = 1_024
_LETTERS_PER_BATCH = 2_000_000


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 5, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts are scanned in full. Null and empty texts yield no words, and duplicate rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    token = col("run")
    ascii_lowered = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        ascii_lowered
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", lowered.alias("word")
    )


def find_spelling_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    cell_letters: int = LETTERS_PER_CELL,
) -> DataFrame:
    """Return one row per ``word`` that has at least ``min_length`` code points and occurs ``n >= min_count`` times.

    ``n_near`` counts its neighbours: words that differ by one inserted, deleted or substituted code point. The most
    frequent neighbour, with ties broken by code-point order, is its ``form`` if it occurs ``form_n >= dominance * n``
    times; otherwise both are null. ``root`` is the last word in the chain of forms. Null words are ignored, there is
    no maximum word length, other columns are not read, and empty input returns no rows.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError(
            "A form must be commoner than its variant, and a word must have a letter"
        )
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    with Scratch() as scratch:
        # Materialize before filtering by length, or Spark would evaluate the word expression twice per occurrence.
        words = scratch.table(
            word_counts.filter(col("n") >= min_count).withColumn(
                "length", F.length("word")
            )
        )
        words = words.filter(col("length") >= min_length)
        tiles = _tiles(
            scratch.table(
                _route_to_cells(words, _build_partition_trees(words, cell_letters))
            ),
            cell_letters,
        )
        tile_keys = ["cell_length", "cell", "member_lot", "visitor_lot"]
        schema = "word string, n bigint, n_near bigint, form string, form_n bigint"
        tile_summaries = (
            spread(tiles, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(_summarise_tile, schema)
        )

        candidate = when(
            col("form_n") >= dominance * col("n"),
            struct(-col("form_n"), "form", "form_n"),
        )
        grouped = stack([tile_summaries, words.select("word", "n")]).groupBy(
            "word", "n"
        )
        forms = grouped.agg(
            zero_if_null(F.sum("n_near")).alias("n_near"),
            F.min(candidate).alias("best"),
        )
        root = coalesce("best.form", "word").alias("root")
        forms = scratch.table(
            forms.select("word", "best.form", root, "n", "n_near", "best.form_n")
        )
        return materialize(_with_roots(forms, scratch))


def _with_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve roots by pointer jumping until convergence, iterating only over forms that have a form themselves."""

    def advance_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            edges.select(col("word").alias("root"), col("root").alias("further")),
            "root",
            "left",
        )
        return joined.withColumns(
            {"root": coalesce("further", "root"), "moved": isnotnull("further")}
        )

    referenced_forms = forms.select(col("form").alias("word")).distinct()
    edges = scratch.table(
        lookup_join(
            forms.filter(isnotnull("form")), referenced_forms, "word", "semi"
        ).select("word", "root")
    )
    while True:
        edges = scratch.table(advance_roots(edges, edges).drop("further"))
        if edges.filter("moved").isEmpty():
            return advance_roots(forms, edges).select(forms.columns)


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each word length with its row indices and a code-point matrix with one row per word."""
    lengths = rows["length"].to_numpy()
    for length in np.unique(lengths).tolist():
        row_indices = np.flatnonzero(lengths == length)
        text = "".join(rows["word"].take(row_indices).to_pylist())
        yield length, row_indices, np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        ).reshape(-1, length)


def _build_partition_trees(
    words: DataFrame, cell_letters: int
) -> dict[int, LetterTree]:
    """Build a tree with one leaf per cell for each length whose words do not fit in a single cell."""
    oversized = (
        words.groupBy("length")
        .agg(F.sum("length").alias("letters"))
        .filter(col("letters") > cell_letters)
    )
    total_letters = oversized.agg(F.sum("letters")).first()[0]
    if not total_letters:
        return {}
    sample_fraction = min(1.0, SAMPLE_LETTERS / total_letters)
    sample = lookup_join(
        words.filter(uniform_hash(0, "word") < sample_fraction),
        oversized,
        "length",
        "semi",
    ).toArrow()
    return {
        length: LetterTree(
            codes, math.ceil(sample_fraction * cell_letters / length), tight=False
        )
        for length, _, codes in _group_by_length(sample)
    }


def _route_to_cells(
    words: DataFrame, partition_trees: Mapping[int, LetterTree]
) -> DataFrame:
    """Replicate each word to cells that may hold a neighbour of its length or one less; ``is_member`` marks its own."""

    def find_cells(
        length: int, codes: np.ndarray, max_surplus: int, max_deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if length in partition_trees:
            return partition_trees[length].search(codes, max_surplus, max_deficit)
        return np.arange(len(codes)), np.zeros(len(codes), np.int64)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, row_indices, codes in _group_by_length(batch):
                member_indices, member_cells = find_cells(length, codes, 0, 0)
                primary_cells = member_cells[np.argsort(member_indices)]
                for cell_length, max_deficit in ((length, 1), (length - 1, 0)):
                    query_indices, cells = find_cells(
                        cell_length, codes, 1, max_deficit
                    )
                    is_member = (cells == primary_cells[query_indices]) & (
                        cell_length == length
                    )
                    cell_columns = {
                        "cell_length": np.full(len(cells), cell_length),
                        "cell": cells,
                        "is_member": is_member,
                    }
                    rows = batch.take(row_indices[query_indices])
                    yield pa.record_batch(
                        dict(zip(rows.column_names, rows.columns)) | cell_columns
                    )

    schema = "word string, n bigint, length int, cell_length bigint, cell bigint, is_member boolean"
    return words.mapInArrow(route, schema)


def _tiles(routed: DataFrame, cell_letters: int) -> DataFrame:
    """Salt cells that are still too large (e.g. many anagrams) into member (build) and visitor (probe) buckets."""
    member_letters = F.sum(when(col("is_member"), col("length")))
    bucket_counts = routed.groupBy("cell_length", "cell").agg(
        least(ceil(member_letters / (2 * cell_letters)), count_if("is_member")).alias(
            "member_lots"
        ),
        least(
            ceil(F.sum("length") / (_PROBES_PER_MEMBER * cell_letters)), count("*")
        ).alias("visitor_lots"),
    )
    joined = lookup_join(
        routed, bucket_counts.filter("member_lots > 0"), ["cell_length", "cell"]
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salted = joined.withColumn(
            f"{side}_lot", pmod(xxhash64("word"), f"{side}_lots")
        )
        return salted.withColumn(
            f"{other_side}_lot", explode_range(col(f"{other_side}_lots"))
        )

    probes = salt_and_replicate("visitor", "member").withColumn("is_member", lit(False))
    return stack(
        [salt_and_replicate("member", "visitor").filter("is_member"), probes]
    ).drop("member_lots", "visitor_lots")


def _summarise_tile(tile: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word matched within a tile."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    is_member = tile["is_member"].to_numpy()
    members = np.flatnonzero(is_member)
    probes = np.flatnonzero(~is_member)
    neighbour_counts = np.zeros(len(tile), np.int64)
    best_indices = np.full(len(tile), len(tile))
    for cell_length, _, words in _group_by_length(tile.take(members)):
        tree = LetterTree(words)
        for length, row_indices, probe_words in _group_by_length(tile.take(probes)):
            for probe_indices, word_indices in find_one_edit_pairs(
                tree, words, probe_words
            ):
                probe_rows = probes[row_indices[probe_indices]]
                member_rows = members[word_indices]
                # Equal-length words probe each other. Otherwise only the longer word probes, so update both sides.
                for sources, targets in [
                    (probe_rows, member_rows),
                    (member_rows, probe_rows),
                ][: 1 + length - cell_length]:
                    np.add.at(neighbour_counts, sources, 1)
                    np.minimum.at(best_indices, sources, targets)
    matched_indices = np.flatnonzero(neighbour_counts)
    matched = tile.take(matched_indices)
    neighbours = tile.take(best_indices[matched_indices])
    columns = [
        matched["word"],
        matched["n"],
        neighbour_counts[matched_indices],
        neighbours["word"],
        neighbours["n"],
    ]
    return pa.table(columns, ["word", "n", "n_near", "form", "form_n"])


def find_one_edit_pairs(
    tree: LetterTree, words: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of ``probes`` and the tree's ``words`` at edit distance 1. Probes are equal in length or one longer.

    A single edit leaves either half of the shorter word unchanged. Within candidate leaves, only words that share
    such a half are compared letter by letter, which avoids an all-pairs comparison in leaves with many anagrams.
    """
    prefix_end = words.shape[1] // 2
    suffix_start = -((words.shape[1] + 1) // 2)
    prefix_index = _HalfWordIndex(tree, words[:, :prefix_end], probes[:, :prefix_end])
    suffix_index = _HalfWordIndex(
        tree, words[:, suffix_start:], probes[:, suffix_start:]
    )
    for start in range(0, len(probes), _SEARCHES_PER_BATCH):
        query_indices, leaves = tree.search(
            probes[start : start + _SEARCHES_PER_BATCH],
            1,
            probes.shape[1] == words.shape[1],
        )
        for half_index in (prefix_index, suffix_index):
            for probe_indices, word_indices in half_index.sharing(
                start + query_indices, leaves, _LETTERS_PER_BATCH // words.shape[1]
            ):
                is_new = (half_index is prefix_index) | (
                    prefix_index.of_others[probe_indices]
                    != prefix_index.of_words[word_indices]
                )
                is_match = is_new & _is_one_edit_apart(
                    words[word_indices], probes[probe_indices]
                )
                yield probe_indices[is_match], word_indices[is_match]


class _HalfWordIndex:
    """An index of words keyed by tree leaf and dictionary-encoded half-word (prefix or suffix)."""

    def __init__(
        self, tree: LetterTree, word_halves: np.ndarray, probe_halves: np.ndarray
    ):
        halves = np.ascontiguousarray(
            np.pad(np.concatenate([word_halves, probe_halves]), ((0, 0), (0, 1)))
        )
        as_bytes = pa.Array.from_buffers(
            pa.binary(halves[0].nbytes), len(halves), [None, pa.py_buffer(halves)]
        )
        self.of_words, self.of_others = np.split(
            as_bytes.dictionary_encode().indices.to_numpy(), [len(word_halves)]
        )
        self._stride = len(halves)
        keys = tree.leaf_of * self._stride + self.of_words
        self._filed = np.argsort(keys)
        unique_keys, self._starts, self._sizes = np.unique(
            keys[self._filed], return_index=True, return_counts=True
        )
        self._files = pd.Index(unique_keys)

    def sharing(
        self, probe_indices: np.ndarray, leaves: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = self._files.get_indexer(
            leaves * self._stride + self.of_others[probe_indices]
        )
        probe_indices = probe_indices[buckets >= 0]
        buckets = buckets[buckets >= 0]
        for batch_slice in slice_by_size(self._sizes[buckets], batch_size):
            starts = self._starts[buckets[batch_slice]]
            sizes = self._sizes[buckets[batch_slice]]
            yield np.repeat(probe_indices[batch_slice], sizes), self._filed[
                concat_ranges(starts, sizes)
            ]


def _is_one_edit_apart(words: np.ndarray, probes: np.ndarray) -> np.ndarray:
    if words.shape == probes.shape:
        return (words != probes).sum(axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(words == probes[:, :-1], axis=1)
    return (in_common_prefix | (words == probes[:, 1:])).all(axis=1)
