"""Tests for tokenization, term weighting and saved text models, using synthetic review texts."""

import math

from pyspark.sql.functions import col

from tallyloom.functions.text import content_words, lowercase_terms
from tallyloom.learning import terms
from tallyloom.learning.naive_bayes import TextClassifier
from tallyloom.plans import reviews
from tallyloom.sources.tables import read_table
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, tuples, write_tables


def write_reviews(directory, *texts, **columns):
    rows = [
        {"review_id": review_id, "review_text": text, **columns}
        for review_id, text in enumerate(texts)
    ]
    return write_tables(directory, reviews=rows)


def test_clean_tokens_preserves_case_and_accepts_custom_stop_words(spark, tmp_path):
    data_dir = write_reviews(tmp_path, "It's THE best,　really。 🙂 !!", "...", None)
    assert tuples(reviews.clean_tokens(spark, data_dir)) == [
        (0, ["Its", "best", "really。", "🙂"]),
        (1, []),
    ]
    assert tuples(reviews.clean_tokens(spark, data_dir, stop_words=["ITS", "best"]))[
        0
    ] == (0, ["THE", "really。", "🙂"])


def test_idf_is_smoothed(spark, tmp_path):
    rare_idf = math.log(3 / 2) + 1
    l2_norm = math.hypot(1, rare_idf)
    assert_same_rows(
        reviews.tfidf_weights(spark, write_reviews(tmp_path, "both", "both one")),
        [
            (0, "both", 1, 1, 1),
            (1, "both", 1, 1, 1 / l2_norm),
            (1, "one", 1, rare_idf, rare_idf / l2_norm),
        ],
    )


def test_bag_of_words_does_not_truncate_long_text(spark, tmp_path):
    data_dir = write_reviews(
        tmp_path, " ".join(f"w{n % 50_000:05d}" for n in range(150_000))
    )
    counts_df = reviews.bag_of_words(spark, data_dir)
    assert tuples(counts_df) == [(0, f"w{n:05d}", n, 3) for n in range(50_000)]


def test_saved_vocabulary_counts_terms_in_new_text(spark, tmp_path):
    reviews.bag_of_words(
        spark, write_reviews(tmp_path, "Bb aa É1"), output_dir=f"{tmp_path}/out"
    )
    new_texts_df = literal_table(spark, [(7, "BB bb unseen é1")], "id int, text string")
    corpus_df = new_texts_df.select("id", lowercase_terms("text").alias("tokens"))
    counts_df = terms.count_vocabulary_terms(
        corpus_df, spark.read.parquet(f"{tmp_path}/out/vocabulary")
    )
    assert tuples(counts_df.select("term", "term_index", "term_count")) == [
        ("bb", 1, 2),
        ("é1", 2, 1),
    ]


def test_saved_spam_model_scores_raw_text(spark, small_dir, tmp_path):
    expected_df = reviews.spam_filter(
        spark, small_dir, output_dir=str(tmp_path)
    ).select("review_id", "log_odds")
    texts_df = read_table(spark, small_dir, "reviews").select(
        "review_id", col("review_text").alias("text")
    )
    model = TextClassifier.load(spark, str(tmp_path), content_words)
    assert_same_rows(
        model.score(texts_df.join(expected_df, "review_id", "semi")),
        expected_df.toArrow(),
    )


def test_single_class_training_gives_null_prediction(spark, tmp_path):
    data_dir = write_reviews(tmp_path, "hello", "hello there", spam_label="ham")
    assert tuples(reviews.spam_filter(spark, data_dir)) == [(0, "ham", None, None)]
