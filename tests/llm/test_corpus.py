from pyspark.sql.functions import col

from tallyloom import workspace
from tallyloom.llm.corpus import (
    TEXT_BATCH_BYTES,
    sample_labelled_rows,
    sample_training_rows,
)
from tallyloom.llm.reports import secret_report
from tallyloom.llm.secret_scan import scan_secrets
from tallyloom.workspace import Scratch, literal_table, materialize
from tests.llm.support import make_corpus, random_text, with_clashing_columns
from tests.support import final_plan, tuples

LABEL_SCHEMA = "doc_id bigint, toxic boolean"


def test_sampling_large_label_table_matches_join_without_shuffling_text(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(workspace, "MAX_BROADCAST_KEYS", 200)
    docs = materialize(
        make_corpus(spark, [(n, random_text(n, 20)) for n in range(900)])
    )
    labels = literal_table(
        spark, [(n, n % 4 == 0) for n in range(100, 1000)], LABEL_SCHEMA
    )
    with Scratch() as scratch:
        sample = sample_labelled_rows(docs, labels, "toxic", 10_000, scratch)
        joined = docs.join(labels, "doc_id").select("text", "toxic")
        assert (
            tuples(sample)
            == tuples(sample_training_rows(joined, 10_000, col("toxic")))
            != []
        )
        assert "hashpartitioning" not in final_plan(sample)


def test_sampling_skips_nulls_and_deduplicates_labels(spark):
    docs = with_clashing_columns(
        make_corpus(
            spark, [(0, ""), (1, None), (None, "a"), (2, "b"), (2, "c"), (3, "d")]
        )
    )
    labels = literal_table(
        spark,
        [(0, False), (1, True), (None, True), (2, True), (2, True), (3, None)],
        LABEL_SCHEMA,
    )
    with Scratch() as scratch:
        assert tuples(sample_labelled_rows(docs, labels, "toxic", 100, scratch)) == [
            ("", False),
            ("b", True),
            ("c", True),
        ]
        assert (
            sample_labelled_rows(docs, labels.limit(0), "toxic", 100, scratch).count()
            == 0
        )


def test_arrow_batch_size_is_set_only_by_jobs_and_only_when_unset(spark, small_dir):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original = spark.conf.get(config_key)
    try:
        spark.conf.unset(config_key)
        scan_secrets(make_corpus(spark, [(0, "text")]))
        assert spark.conf.get(config_key, None) is None
        secret_report(spark, small_dir)
        assert spark.conf.get(config_key) == str(TEXT_BATCH_BYTES)
        spark.conf.set(config_key, "1m")
        secret_report(spark, small_dir)
        assert spark.conf.get(config_key) == "1m"
    finally:
        spark.conf.set(config_key, original)
