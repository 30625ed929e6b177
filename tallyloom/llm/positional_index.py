"""A positional inverted index of a corpus, stored as a table, with exact phrase and proximity search.

The corpus is split into segments of a few megabytes of whole documents, and each row holds one term's positions in one
segment. Posting lists stay bounded regardless of corpus size or term frequency, and building the index needs no shuffle.
A segment's rows are stored contiguously, so the task that reads them can intersect the query terms' posting lists,
rarest term first. Only segments that span a partition boundary need their posting lists shuffled before the search.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.corpus import WORD_PATTERN, text_key
from tallyloom.llm.words import (
    TokenizedTexts,
    concat_ranges,
    split_words,
    slice_by_size,
    slice_texts_by_bytes,
)
from tallyloom.operators.joins import stack
from tallyloom.workspace import Scratch, literal_table, materialize

# ``gaps`` holds delta-encoded positions. The empty term is a sentinel that marks where each of the ``documents`` ends.
_POSTING_LIST_FIELDS = (
    "gaps array<int>, documents array<struct<doc_id:bigint,text_key:bigint>>"
)
POSTINGS_SCHEMA = f"segment bigint, term binary, {_POSTING_LIST_FIELDS}"
_DOCUMENT_END_TERM = b""
_SPAN_SCHEMA = (
    "segment bigint, doc_no int, doc_id bigint, query_no int, start bigint, end bigint"
)

# Within a task, a term code or query number is packed above this many position bits, so a single sort orders by both.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATES_PER_BATCH = 1 << 20


def _build_segment_postings(segment: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, codes, bounds = split_words(docs["text"], WORD_PATTERN)
    positions = (
        np.sort(codes.astype(np.int64) << _POSITION_BITS | np.arange(len(codes)))
        & _POSITION_MASK
    )
    offsets = np.append(0, np.cumsum(np.bincount(codes)))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    gaps = np.append(gaps, np.diff(bounds))
    offsets = np.append(offsets, len(codes) + len(docs))
    doc_list_offsets = np.append(np.zeros(len(terms) + 1), len(docs)).astype(np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, segment),
            "term": pa.concat_arrays(
                [terms.cast(pa.binary()), pa.array([_DOCUMENT_END_TERM])]
            ),
            "gaps": pa.ListArray.from_arrays(
                offsets.astype(np.int32), gaps.astype(np.int32)
            ),
            "documents": pa.ListArray.from_arrays(
                doc_list_offsets, docs.select(["doc_id", "text_key"]).to_struct_array()
            ),
        }
    )


def postings(docs: DataFrame, segment_bytes: int = 8 << 20) -> DataFrame:
    """Build postings for every word of every row. Materialize them before use: segment ids depend on the partitioning."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(batch["text"], segment_bytes)
        )
        for segment, rows in enumerate(segments, TaskContext.get().partitionId() << 32):
            yield _build_segment_postings(segment, rows)

    return docs.select(col("doc_id").cast("bigint"), text_key(), "text").mapInArrow(
        index_partition, POSTINGS_SCHEMA
    )


class _Segment:
    """One segment's posting lists for a query block's terms, keyed by ``code``. Code -1 is the document-end sentinel."""

    def __init__(self, rows: pa.Table, term_count: int):
        rows = rows.sort_by("code")
        gap_lists = rows["gaps"].combine_chunks()
        codes = rows["code"].to_numpy()[1:]
        self.doc_ids = rows["documents"][0].values.field("doc_id")
        self.doc_bounds = np.append(0, np.cumsum(gap_lists[0].values.to_numpy()))
        self.sizes = np.zeros(term_count, np.int64)
        self.sizes[codes] = gap_lists[1:].value_lengths().to_numpy()
        self.firsts = np.cumsum(self.sizes) - self.sizes
        prefix_sums = np.append(0, np.cumsum(gap_lists[1:].flatten().to_numpy()))
        keys = prefix_sums[1:] + np.repeat(
            (codes << _POSITION_BITS) - prefix_sums[self.firsts[codes]],
            self.sizes[codes],
        )
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if it has none."""
        term_prefixes = terms << _POSITION_BITS
        return (
            self.keys[np.searchsorted(self.keys, term_prefixes + min_positions)]
            - term_prefixes
        )

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, start and end of every match, in bounded batches. Each phrase is a row of term codes."""
        candidates = np.flatnonzero(self.sizes[phrases].all(axis=1))
        phrases = phrases[candidates]
        for batch_slice in slice_by_size(
            self.sizes[phrases].min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase_idx, start = self._intersect(phrases[batch_slice], slop)
            phrase_idx, start, end = self._in_order(
                phrases[batch_slice], phrase_idx, start, slop
            )
            in_same_doc = self.document_at(start) == self.document_at(end - 1)
            yield candidates[batch_slice][phrase_idx[in_same_doc]], start[
                in_same_doc
            ], end[in_same_doc]

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive candidate starts from the rarest term; keep those where each other term is within ``slop`` of its offset."""
        by_rarity = np.argsort(self.sizes[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self.sizes[rarest])
        start = (
            self.keys[concat_ranges(self.firsts[rarest], self.sizes[rarest])]
            & _POSITION_MASK
        ) - by_rarity[phrase_idx, 0]
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for rank in range(1, phrases.shape[1]):
            offset = by_rarity[phrase_idx, rank]
            has_term = (
                self.next_position(phrases[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[has_term]
            start = start[has_term]
        return phrase_idx, start

    def _in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ):
        """Keep the candidate matches whose terms occur in order, and compute their end positions."""
        if not slop:
            return phrase_idx, start, start + phrases.shape[1]
        end = start
        for offset in range(phrases.shape[1]):
            position = self.next_position(phrases[phrase_idx, offset], end)
            within_slop = position <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = position[within_slop] + 1
        return phrase_idx, start, end


def _group_batches_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["segment"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return (
        pa.Table.from_batches(group)
        for _, group in groupby(
            split_batches(), lambda batch: batch["segment"][0].as_py()
        )
    )


def _is_complete_segment(rows: pa.Table) -> bool:
    """Check that the rows cover their whole segment, i.e. the position count equals its documents' total word count."""
    doc_lengths = rows.filter(pc.field("code") == -1)["gaps"].to_pylist()
    return bool(doc_lengths) and pc.sum(rows["size"]).as_py() == len(
        doc_lengths[0]
    ) + sum(doc_lengths[0])


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge (start, end) spans that share at least one position."""
    starts, ends = spans[np.argsort(spans[:, 0])].T
    group_offsets = np.flatnonzero(
        starts >= np.append(-1, np.maximum.accumulate(ends))[:-1]
    )
    return np.column_stack(
        [starts[group_offsets], np.maximum.reduceat(ends, group_offsets)]
    )


class _QueryBlock(NamedTuple):
    """A batch of queries small enough to send to every task."""

    words: TokenizedTexts
    window: int | None
    slop: int

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length phrases as query numbers and a matrix of term codes."""
        query_lengths = np.diff(self.words.bounds)
        phrase_lengths = (
            np.minimum(query_lengths, self.window) if self.window else query_lengths
        )
        for length in np.unique(phrase_lengths[phrase_lengths > 0]):
            queries = np.flatnonzero(phrase_lengths == length)
            phrase_counts = query_lengths[queries] - length + 1
            query_nos = np.repeat(queries, phrase_counts)
            starts = concat_ranges(self.words.bounds[queries], phrase_counts)
            for batch_slice in slice_by_size(
                np.full(len(starts), length), _CANDIDATES_PER_BATCH
            ):
                yield query_nos[batch_slice], self.words.codes[
                    starts[batch_slice, None] + np.arange(length)
                ].astype(np.int64)

    def spans_in(self, rows: pa.Table) -> pa.Table:
        segment = _Segment(rows, len(self.words.terms))
        span_batches = [np.zeros((0, 2), np.int64)]
        for query_nos, phrases in self.phrases():
            for phrase_idx, start, end in segment.matches(phrases, self.slop):
                span_batches.append(
                    _merge_overlapping_spans(
                        np.column_stack([start, end])
                        + (query_nos[phrase_idx, None] << _POSITION_BITS)
                    )
                )
        spans = _merge_overlapping_spans(np.concatenate(span_batches))
        start, end = (spans & _POSITION_MASK).T
        doc_no = segment.document_at(start)
        return pa.table(
            {
                "segment": pa.repeat(rows["segment"][0], len(spans)),
                "doc_no": doc_no.astype(np.int32),
                "doc_id": segment.doc_ids.take(doc_no),
                "query_no": (spans[:, 0] >> _POSITION_BITS).astype(np.int32),
                "start": start - segment.doc_bounds[doc_no],
                "end": end - segment.doc_bounds[doc_no],
            }
        )


def _find_spans(
    posting_lists: DataFrame, block: _QueryBlock, scratch: Scratch
) -> DataFrame:
    """Search complete segments map-side, then shuffle and search the segments that span partitions."""
    schema = StructType.fromDDL(f"{_SPAN_SCHEMA}, code bigint, {_POSTING_LIST_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def search_segment(rows: pa.Table) -> pa.Table:
        return block.spans_in(rows)

    def search_or_defer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _group_batches_by_segment(batches):
            query_postings = rows.filter(pc.field("code").is_valid())
            output = (
                search_segment(query_postings)
                if _is_complete_segment(rows)
                else query_postings
            )
            columns = [
                output[name] if name in output.column_names else pa.nulls(len(output))
                for name in arrow_schema.names
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    map_output = scratch.table(posting_lists.mapInArrow(search_or_defer, schema))
    deferred_postings = map_output.filter(isnotnull("code")).select(
        "segment", "code", "gaps", "documents"
    )
    deferred_spans = deferred_postings.groupBy("segment").applyInArrow(
        search_segment, _SPAN_SCHEMA
    )
    return (
        map_output.filter(isnull("code"))
        .select(deferred_spans.columns)
        .union(deferred_spans)
    )


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[tuple[list, list[bytes]]]:
    """Yield query ids and texts in one or more blocks of up to ``block_bytes``. An oversized query gets its own block."""
    ids, texts, total_bytes = [], [], 0
    non_empty = queries.select("query_id", col("text").cast("binary")).filter(
        F.length("text") > 0
    )
    for query_id, text in non_empty.toLocalIterator():
        if texts and total_bytes + len(text) > block_bytes:
            yield ids, texts
            ids, texts, total_bytes = [], [], 0
        ids.append(query_id)
        texts.append(bytes(text))
        total_bytes += len(text)
    yield ids, texts


class PositionalIndex:
    """Searches a stored ``postings`` table. Each corpus row is identified by ``segment`` and ``doc_no``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; a null text has no words.
    Every row is indexed independently, regardless of its id.
    """

    def __init__(self, stored_postings: DataFrame):
        self.postings = stored_postings

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Index the corpus and write the index to a new folder for reuse across searches."""
        postings(docs).write.parquet(folder, compression="zstd")
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, ``doc_no``, ``doc_id``, ``text_key`` and ``n_words``."""
        doc_ends = self.postings.filter(col("term") == lit(_DOCUMENT_END_TERM))
        exploded = doc_ends.select(
            "segment",
            posexplode(arrays_zip("documents", "gaps")).alias("doc_no", "row"),
        )
        return exploded.select(
            "segment",
            "doc_no",
            "row.documents.*",
            col("row.gaps").cast("bigint").alias("n_words"),
        )

    def search(
        self,
        queries: DataFrame,
        *,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Find the ``text`` of each ``query_id``, returning the row, its ``doc_id`` and word offsets ``start`` and ``end``.

        A query's words must appear in order, with up to ``slop`` other words between them in total. With ``window``,
        each n-gram of that length is searched as a separate phrase, and a shorter query is searched whole. Offsets are
        zero-based and ``end`` is exclusive; overlapping matches of one query are merged into one span. A query without
        words matches nothing. Queries are sent to the tasks in blocks of ``block_bytes``, with one index scan per block.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError(
                "The slop cannot be negative, and a window needs at least one word"
            )
        spark, results = self.postings.sparkSession, []
        id_schema = f"query_no int, query_id {queries.schema['query_id'].dataType.simpleString()}"
        for ids, texts in _blocks(queries, block_bytes):
            block = _QueryBlock(
                split_words(pa.array(texts, pa.binary()), WORD_PATTERN), window, slop
            )
            id_lookup = broadcast(literal_table(spark, enumerate(ids), id_schema))
            with Scratch() as scratch:
                spans = _find_spans(self._lists_for(block), block, scratch).join(
                    id_lookup, "query_no"
                )
                results.append(
                    materialize(
                        spans.select(
                            "segment", "doc_no", "doc_id", "query_id", "start", "end"
                        )
                    )
                )
        return stack(results)

    def _lists_for(self, block: _QueryBlock) -> DataFrame:
        """Return the posting lists of the block's terms by ``code``, in stored order. Other lists keep only their ``size``."""
        terms = pa.concat_arrays(
            [pa.array([_DOCUMENT_END_TERM]), block.words.terms.cast(pa.binary())]
        )
        term_codes = self.postings.sparkSession.createDataFrame(
            pa.table({"term": terms, "code": np.arange(len(terms)) - 1})
        )
        gaps = when(isnotnull("code"), col("gaps")).alias("gaps")
        posting_lists = self.postings.join(broadcast(term_codes), "term", "left")
        return posting_lists.select(
            "segment", "code", gaps, "documents", size("gaps").alias("size")
        )
