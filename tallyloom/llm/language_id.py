"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, after an
escape from each longer one. Statistics are frozen after training, and the language with the shortest code is predicted.
"""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    octet_length,
    struct,
    when,
)

from tallyloom.llm.corpus import sample_training_rows, unique_column_name
from tallyloom.llm.words import reduce_segments, text_bytes, slice_texts_by_bytes
from tallyloom.workspace import literal_table

UNDETERMINED = "und"

_TREE_SCHEMA = "lang string, levels array<array<struct<keys:binary, bits:binary>>>"

# A context and its next byte are packed into one signed 64-bit integer, with the next byte least significant.
MAX_ORDER = 6
_STRETCH_BYTES = 750_000

# Added to the text length in the bits-per-byte check, so a short text is not rejected for a single rare letter.
_GRACE_BYTES = 8


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (row slice, n-grams, row offsets). An n-gram packs a byte with the ``order`` before it.

    Texts are left-padded with 0xFF, which UTF-8 never uses. A long text spans several batches without losing context.
    """
    for rows in slice_texts_by_bytes(texts, _STRETCH_BYTES):
        data, offsets = text_bytes(texts[rows])
        padded = np.concatenate([np.zeros(8, np.uint8), data])
        byte_windows = np.ndarray(len(data) + 1, ">i8", padded, strides=(1,))[1:]
        for start in range(0, len(data), _STRETCH_BYTES):
            ngrams = byte_windows[start : start + _STRETCH_BYTES] & _low_bytes_mask(
                order + 1
            )
            for depth in range(0 if start else order):
                ngrams[
                    offsets[:-1][np.diff(offsets) > depth] + depth
                ] |= _low_bytes_mask(order + 1) - _low_bytes_mask(depth + 1)
            yield rows, ngrams, np.clip(offsets - start, 0, len(ngrams))


class _BitTable(NamedTuple):
    """Code lengths keyed by sorted packed bytes. Every task holds the model, and a hash table would triple its size."""

    keys: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, bits: pd.Series) -> "_BitTable":
        sorted_bits = bits.sort_index()
        return cls(sorted_bits.index.to_numpy(), sorted_bits.to_numpy())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``keys`` present in the table, and the code lengths of those keys."""
        indices = np.searchsorted(self.keys, keys)
        found = self.keys.take(indices, mode="clip") == keys
        return found, self.bits[indices[found]]


class _ContextLevel(NamedTuple):
    """Code lengths at one tree depth, for the bytes observed in each context and for escaping from each context."""

    symbols: _BitTable
    escapes: _BitTable


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, longest contexts first, using escape method C with symbol exclusion."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(cls, counts: pd.Series, order: int) -> "ContextTree":
        """Build a tree from counts of full-length packed n-grams; shorter contexts are derived from their suffixes.

        In a context with n observations of d distinct bytes, P(byte) = count / (n + d) and P(escape) = d / (n + d).
        The excluded bytes depend only on the context, so the bits saved are subtracted from the escape cost.
        """
        levels = []
        for depth in range(order, -1, -1):
            ngrams = counts.index.to_numpy()
            num_distinct, weight = cls._variety_and_weight(counts)
            symbol_bits = np.log2(weight.loc[ngrams >> 8].to_numpy() / counts)
            if depth:
                counts = counts.groupby(ngrams & _low_bytes_mask(depth)).sum()
                excluded_counts = (
                    counts.loc[ngrams & _low_bytes_mask(depth)]
                    .groupby(ngrams >> 8)
                    .sum()
                )
                parents = weight.index.to_numpy() & _low_bytes_mask(depth - 1)
                exclusion_factor = (
                    1
                    - excluded_counts
                    / cls._variety_and_weight(counts)[1].loc[parents].to_numpy()
                )
            else:
                exclusion_factor = np.maximum(256 - num_distinct, 1)
            levels.append(
                _ContextLevel(
                    _BitTable.of(symbol_bits),
                    _BitTable.of(np.log2(weight / num_distinct * exclusion_factor)),
                )
            )
        return cls(tuple(levels))

    @staticmethod
    def _variety_and_weight(counts: pd.Series) -> tuple[pd.Series, pd.Series]:
        contexts = counts.groupby(counts.index.to_numpy() >> 8)
        return contexts.size(), contexts.size() + contexts.sum()

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each packed n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, (symbols, escapes) in zip(
            range(len(self.levels), 0, -1), self.levels
        ):
            suffixes = ngrams[pending] & _low_bytes_mask(length)
            seen, symbol_bits = symbols.find(suffixes)
            bits[pending[seen]] += symbol_bits
            pending = pending[~seen]
            has_context, escape_bits = escapes.find(suffixes[~seen] >> 8)
            bits[pending[has_context]] += escape_bits
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        order: int = 4,
        training_bytes: int = 16 << 20,
        max_languages: int = 500,
    ) -> "LanguageIdentifier":
        """Train one tree per ``lang`` on ``text``. Rows with a null in either column or an empty text are ignored.

        ``training_bytes`` caps the sample of whole texts, split equally across languages, and hence the model size.
        Every language keeps at least one text, so a high-cardinality ``lang`` would exceed that cap. Only the
        ``max_languages`` most frequent labels are used, with ties broken alphabetically and a warning if there are more.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(
                f"The order must lie between 0 and {MAX_ORDER}, got {order}"
            )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique():
                    for _, ngram_batch, _ in _iter_ngram_batches(
                        batch["text"].filter(pc.equal(batch["lang"], lang)), order
                    ):
                        ngrams, counts = np.unique(ngram_batch, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

        lang_counts = (
            docs.groupBy("lang").count().dropna().orderBy(desc("count"), "lang")
        )
        labels = [lang for lang, _ in lang_counts.take(max_languages + 1)]
        if len(labels) > max_languages:
            logging.getLogger(__name__).warning(
                "Only the %d commonest values of lang are learned", max_languages
            )
        labelled = (
            docs.select("lang", "text")
            .filter(col("lang").isin(labels[:max_languages]))
            .filter("text != ''")
        )
        sample = sample_training_rows(labelled, training_bytes, col("lang"))
        partial_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram bigint, n bigint"
        )
        counts = (
            partial_counts.groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .to_pandas()
        )
        by_language = counts.set_index("gram").groupby("lang")["n"]
        return cls(
            order,
            {
                lang: ContextTree.from_counts(ngram_counts, order)
                for lang, ngram_counts in by_language
            },
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees to a new folder as a Parquet table with one row per language."""
        rows = [
            (
                lang,
                [
                    [(table.keys.tobytes(), table.bits.tobytes()) for table in level]
                    for level in tree.levels
                ],
            )
            for lang, tree in self.trees.items()
        ]
        literal_table(spark, rows, _TREE_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        def decode_level(tables: list) -> _ContextLevel:
            return _ContextLevel(
                *(
                    _BitTable(np.frombuffer(keys, np.int64), np.frombuffer(bits))
                    for keys, bits in tables
                )
            )

        rows = sorted(spark.read.schema(_TREE_SCHEMA).parquet(folder).collect())
        order = len(rows[0]["levels"]) - 1 if rows else 0
        return cls(
            order,
            {
                lang: ContextTree(tuple(map(decode_level, levels)))
                for lang, levels in rows
            },
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact bit lengths by text (rows) and language (columns), scoring each distinct n-gram once per tree."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, ngrams, offsets in _iter_ngram_batches(texts, self.order):
            codes, unique_ngrams = pd.factorize(
                ngrams, sort=True, size_hint=1 + len(ngrams) // 16
            )
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[rows, lang_idx] += reduce_segments(
                    np.add, tree.bits(unique_ngrams)[codes], offsets, 0
                )
        return bits

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its posterior probability ``score`` under equal priors, and ``code_bits``.

        The result is ``und`` with score 0 and null bits if the text is null or has no letters, or if the model is
        empty. Ties between languages are broken alphabetically.
        """
        schema = "struct<lang_pred:string,score:double,code_bits:double>"
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(schema)
        if not self.trees:
            return undetermined

        @arrow_udf(schema)
        def predict_language(texts: pa.Array) -> pa.Array:
            bits = self.code_lengths(texts)
            min_bits = bits.min(axis=1)
            posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            best_lang = pa.array(list(self.trees)).take(bits.argmin(axis=1))
            return pa.StructArray.from_arrays(
                [best_lang, posterior, min_bits], ["lang_pred", "score", "code_bits"]
            )

        return when(_has_letter(text), predict_language(text)).otherwise(undetermined)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``prediction`` fields, based only on its full text. Requires no shuffle.

        Duplicate rows each get a prediction, and empty input returns no rows.
        """
        return docs.select(
            "doc_id", self.prediction(col("text")).alias("found")
        ).select("doc_id", "found.*")

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        max_bits_per_byte: float = 12.0,
        *,
        languages: Collection[str] | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Filter to rows that contain letters and match a trained language with a score of at least ``min_score``.

        The score is relative to the trained languages, so even a text in an unseen script is assigned one of them.
        Such a text is rejected because its code exceeds ``max_bits_per_byte``; prose in a trained language takes about 2.
        An empty model rejects only texts without letters. Empty input returns no rows.

        ``languages`` restricts the result to a subset of the trained languages. Rows are unchanged unless ``label``
        names a new or existing column for the predicted language. Either way, each text is scored once.
        """
        if unknown := set(languages or ()) - set(self.trees):
            raise ValueError(
                f"The model has not learned {sorted(unknown)}; it knows {list(self.trees)}"
            )
        text = col("text")
        pred_col = unique_column_name(docs, "found")
        pred = col(pred_col)
        max_bits = (octet_length(text) + _GRACE_BYTES) * float(max_bits_per_byte)
        is_accepted = (
            (pred["score"] >= min_score) & (pred["code_bits"] <= max_bits)
            if self.trees
            else _has_letter(text)
        )
        if languages is not None:
            is_accepted &= pred["lang_pred"].isin(*languages)
        if label is None:
            return (
                docs.withColumn(pred_col, self.prediction(text))
                .filter(is_accepted)
                .drop(pred_col)
            )
        # The explode blocks predicate pushdown, so the filter does not evaluate the prediction UDF a second time.
        accepted_docs = docs.withColumn(
            pred_col, explode(array(self.prediction(text)))
        ).filter(is_accepted)
        return accepted_docs.withColumn(label, pred["lang_pred"]).drop(
            *({pred_col} - {label.lower()})
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
