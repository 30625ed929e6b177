"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage reads the previous stage's full output and is materialized to the shared directory, so losing an executor
recomputes at most one stage. All stages but the last only filter rows and preserve any extra columns. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.corpus import read_corpus_table, configure_arrow_batch_size
from tallyloom.llm.decontamination import decontaminate
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.language_id import LanguageIdentifier
from tallyloom.llm.minhash import MinHash
from tallyloom.llm.mixing import mix_sources, compute_source_rates
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.reports import TRAINING_MIX
from tallyloom.session import build_session
from tallyloom.workspace import Scratch, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or don't confidently match a language learned from ``docs``."""
    configure_arrow_batch_size(spark)
    return LanguageIdentifier.fit(docs).accepted(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity) and all rows without words."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table; keep rows without words."""
    configure_arrow_batch_size(spark)
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its share of the training mix and add ``copy_no``."""
    return mix_sources(docs, compute_source_rates(docs, **TRAINING_MIX))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each intermediate table once the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for stage_index, (_, stage) in enumerate(filter_stages):
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
