"""Text analysis of video reviews: tokenisation, term weighting, and spam and star rating classification."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, length, struct, transform, when

from tallyloom.functions.text import STOP_WORDS, content_words, lowercase_terms, words
from tallyloom.learning import terms
from tallyloom.learning.naive_bayes import TextClassifier
from tallyloom.operators import association, distributions, profiling, quantiles
from tallyloom.operators.reshape import union_with_labels
from tallyloom.operators.rules import GeneratorRule, Rule, expand_rows
from tallyloom.operators.sampling import split_by_last_digit, split_where
from tallyloom.plans import job
from tallyloom.plans.scoring import publish_classification
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table
from tallyloom.workspace import run_concurrently

VOTE_KINDS = ("cool", "useful", "funny")


def _read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").filter(isnotnull("review_text"))


def _read_moderated_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_review_texts(spark, data_dir)
        .filter(isnotnull("spam_label"))
        .withColumn("length", length("review_text"))
    )


def _predict_label(pos_label, neg_label) -> Column:
    return (
        when(col("log_odds") > 0, pos_label)
        .when(col("log_odds") <= 0, neg_label)
        .alias("prediction")
    )


def _to_labelled_examples(reviews: DataFrame, is_positive: Column) -> DataFrame:
    return reviews.select("review_id", "review_text", is_positive).toDF(
        "id", "text", "positive"
    )


@job
def clean_tokens(
    spark: SparkSession, data_dir: str, *, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Tokenise each review, removing punctuation and stop words."""
    return _read_review_texts(spark, data_dir).select(
        "review_id", content_words("review_text", stop_words).alias("tokens")
    )


def numbered_words(review: Column) -> Column:
    """Split a review into words with 1-based positions, for use as an ``expand_rows`` rule."""
    return transform(
        words(review["review_text"]),
        lambda word, i: struct(
            review["review_id"].alias("review_id"),
            (i + 1).alias("word_no"),
            word.alias("word"),
        ),
    )


@job
def flat_map_words(
    spark: SparkSession, data_dir: str, *, rule: Rule | GeneratorRule = numbered_words
) -> DataFrame:
    """Flat-map ``rule`` over reviews with non-null text. The default rule emits one row per word."""
    return expand_rows(_read_review_texts(spark, data_dir), rule)


@job
def bag_of_words(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute term counts per review, and publish the ``vocabulary`` for vectorising other documents."""
    corpus = _read_review_texts(spark, data_dir).select(
        "review_id", lowercase_terms("review_text").alias("tokens")
    )
    vocabulary = Report(spark, output_dir).publish(
        "vocabulary", terms.build_indexed_vocabulary(corpus)
    )
    return terms.count_vocabulary_terms(corpus, vocabulary).select(
        "review_id", "term", "term_index", "term_count"
    )


@job
def tfidf_weights(
    spark: SparkSession, data_dir: str, *, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each review's cleaned tokens."""
    corpus = clean_tokens(spark, data_dir, stop_words=stop_words)
    counts = terms.count_vocabulary_terms(
        corpus, terms.build_idf_vocabulary(corpus, corpus.count())
    )
    return counts.select(
        "review_id",
        "term",
        "term_count",
        "idf",
        terms.normalised_tfidf("review_id").alias("weight"),
    )


@job
def term_matrix_density(
    spark: SparkSession, data_dir: str, *, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute the shape and density of the document-term matrix built from the cleaned tokens."""
    return terms.summarise_term_matrix(
        clean_tokens(spark, data_dir, stop_words=stop_words)
    )


@job
def spam_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a spam classifier on moderated reviews and evaluate it on a 20% holdout set.

    To score new text, load the fitted model from the output directory with ``TextClassifier.load``.
    """
    moderated = _read_review_texts(spark, data_dir).filter(
        col("spam_label").isin("ham", "spam")
    )
    train, test = split_where(moderated, col("review_id") % 5 == 0)
    tokenise = partial(content_words, stop_words=stop_words)
    model = TextClassifier.fit(
        _to_labelled_examples(train, col("spam_label") == "spam"), tokenise
    )
    scored = model.score(
        test.select("review_id", "spam_label", col("review_text").alias("text"))
    )
    report = Report(spark, output_dir)
    report.publish_all(model.tables())
    return publish_classification(
        report, scored.select("*", _predict_label("spam", "ham")), "spam_label"
    )


@job
def review_star_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify holdout reviews as one-star or five-star, with one model on raw term counts and one on TF-IDF."""
    reviews = _read_review_texts(spark, data_dir).filter(col("rating").isin(1, 5))
    train, test = split_by_last_digit(reviews, "review_id")
    train = _to_labelled_examples(train, col("rating") == 5)
    test = test.select(
        "review_id",
        col("rating").cast("int").alias("stars"),
        col("review_text").alias("text"),
    )
    report = Report(spark, output_dir)

    def fit_and_evaluate(weighting: str) -> DataFrame:
        scored = TextClassifier.fit(
            train, lowercase_terms, tfidf=weighting == "tfidf"
        ).score(test)
        return publish_classification(
            report, scored.select("*", _predict_label(5, 1)), "stars", f"{weighting}_"
        )

    weightings = ("counts", "tfidf")
    results = run_concurrently(
        spark, *(partial(fit_and_evaluate, weighting) for weighting in weightings)
    )
    predictions = union_with_labels(dict(zip(weightings, results)), "weighting")
    return predictions.select(
        "review_id", "weighting", "stars", "log_odds", "prediction"
    )


@job
def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile review text per spam label: total and distinct counts, most frequent text and length statistics."""
    reviews = _read_moderated_lengths(spark, data_dir)
    value_stats = profiling.describe_values(reviews, "review_text", ["spam_label"])
    return value_stats.join(
        quantiles.describe(reviews, "length", ["spam_label"]), "spam_label"
    ).select(
        "spam_label",
        col("present_count").alias("text_count"),
        col("distinct_count").alias("distinct_texts"),
        col("top_value").alias("top_text"),
        "top_count",
        col("mean_value").alias("mean_length"),
        col("std_sample").alias("std_length"),
        col("min_value").alias("min_length"),
        col("median_value").alias("median_length"),
        col("max_value").alias("max_length"),
    )


@job
def text_length_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Build a histogram of review text length for each spam label."""
    return distributions.histogram(
        _read_moderated_lengths(spark, data_dir), "length", bins, ["spam_label"]
    )


@job
def review_vote_correlation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish average votes and text length per star rating, and return the correlation matrix of those averages."""
    measures = [*VOTE_KINDS, "text_length"]
    reviews = _read_review_texts(spark, data_dir).filter(
        col("rating").isin(1, 2, 3, 4, 5)
    )
    reviews = reviews.withColumn("text_length", length("review_text"))
    averages = reviews.groupBy("rating").agg(
        *(avg(name).alias(name) for name in measures)
    )
    matrix = association.correlations(
        Report(spark, output_dir).publish("averages_per_rating", averages), measures
    )
    return matrix.select(
        col("column_a").alias("measure_a"),
        col("column_b").alias("measure_b"),
        "correlation",
    )
