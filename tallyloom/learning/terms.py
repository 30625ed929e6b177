"""Document-term matrices in long format: one row per document and term.

A *corpus* has one row per document, with a ``tokens`` array; other columns are passed through. Vocabularies are
ordinary DataFrames, so they have no size limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    ln,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tallyloom.functions.numeric import zero_if_null
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import with_row_index


def term_counts(corpus: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``term`` and ``term_count``, run-length encoding the sorted array to avoid a shuffle."""
    other_cols = [name for name in corpus.columns if name != "tokens"]
    sorted_tokens = col("_ordered")
    run_ends = col("_ends")

    def mark_run_end(term: Column, position: Column) -> Column:
        return when(~term.eqNullSafe(get(sorted_tokens, position + 1)), position)

    def encode_run(end: Column, run_index: Column) -> Column:
        previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            get(sorted_tokens, end).alias("term"),
            (end - previous_end).cast("bigint").alias("term_count"),
        )

    documents = corpus.withColumn("_ordered", sort_array("tokens"))
    documents = documents.withColumn(
        "_ends", array_compact(transform(sorted_tokens, mark_run_end))
    )
    return documents.select(*other_cols, inline(transform(run_ends, encode_run)))


def document_frequencies(corpus: DataFrame) -> DataFrame:
    """Return each ``term`` with the number of ``documents`` that contain it."""
    terms = corpus.select(explode(array_distinct("tokens")).alias("term"))
    return terms.groupBy("term").agg(count("*").alias("documents"))


def build_indexed_vocabulary(corpus: DataFrame) -> DataFrame:
    """Assign each ``term`` a zero-based ``term_index`` in code point order."""
    return with_row_index(
        document_frequencies(corpus).select("term"), ["term"], "term_index"
    )


def build_idf_vocabulary(corpus: DataFrame, document_count: int) -> DataFrame:
    """Return each ``term`` with its ``idf``, smoothed as if one extra document contained every term."""
    idf = ln((1 + document_count) / (1 + col("documents"))) + 1
    return document_frequencies(corpus).select("term", idf.alias("idf"))


def count_vocabulary_terms(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join ``term_counts`` to the vocabulary, dropping out-of-vocabulary terms."""
    return lookup_join(term_counts(corpus), vocabulary, "term")


def normalised_tfidf(doc_id_col: str) -> Column:
    """Return the TF-IDF weight (``term_count`` times ``idf``), L2-normalised per document."""
    weight = col("term_count") * col("idf")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(doc_id_col)))


def summarise_term_matrix(corpus: DataFrame) -> DataFrame:
    """Return one row with the document, term and non-zero entry counts, and the matrix density as a percentage."""
    # Append a null sentinel term to each document so that documents are counted in the same pass.
    frequencies = document_frequencies(
        corpus.withColumn("tokens", array_append("tokens", lit(None)))
    )
    doc_frequency = col("documents")
    is_term = isnotnull("term")
    summary = frequencies.agg(
        zero_if_null(F.sum(when(~is_term, doc_frequency))).alias("document_count"),
        count("term").alias("term_count"),
        zero_if_null(F.sum(when(is_term, doc_frequency))).alias("nonzero_count"),
    )
    matrix_size = col("document_count").cast("double") * col("term_count")
    return summary.withColumn(
        "density_percent", try_divide(100.0 * col("nonzero_count"), matrix_size)
    )
