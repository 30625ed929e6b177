"""Multinomial naive Bayes for binary classification of raw text.

The model is a DataFrame with one row per term, so the vocabulary stays distributed during training and scoring.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, ln, sqrt, when

from tallyloom.functions.numeric import zero_if_null
from tallyloom.learning import terms
from tallyloom.operators.joins import stack
from tallyloom.workspace import literal_table, materialize

_TERMS_SCHEMA = "term string, idf double, evidence double"
_PRIOR_SCHEMA = "log_odds double"


@dataclass(frozen=True)
class TextClassifier:
    """A naive Bayes text classifier, consisting of a tokeniser and a fitted term table.

    A term's ``evidence`` is its log-likelihood ratio between the positive and negative classes. Its ``idf`` is null if
    the model uses raw term counts. ``prior`` is the log odds of the positive class in the training data.
    """

    tokenise: Callable[[str], Column]
    table: DataFrame
    prior: float | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        tokenise: Callable[[str], Column],
        tfidf: bool = True,
        smoothing: float = 1.0,
    ) -> "TextClassifier":
        """Fit the model on rows with a unique ``id``, a ``text`` and a boolean ``positive`` label."""
        is_positive = col("positive")
        num_positive, num_negative = documents.agg(
            count_if(is_positive), count_if(~is_positive)
        ).first()
        corpus = documents.select("id", "positive", tokenise("text").alias("tokens"))
        if tfidf:
            weights = terms.count_vocabulary_terms(
                corpus, terms.build_idf_vocabulary(corpus, num_positive + num_negative)
            )
            weights = weights.withColumn("weight", terms.normalised_tfidf("id"))
        else:
            weights = terms.term_counts(corpus).withColumns(
                {"idf": lit(None), "weight": col("term_count")}
            )
        term_totals = weights.groupBy("term").agg(
            F.max("idf").cast("double").alias("idf"),
            F.sum(when(is_positive, col("weight")).otherwise(0.0)).alias("for"),
            F.sum(when(is_positive, 0.0).otherwise(col("weight"))).alias("against"),
        )
        term_totals = materialize(
            term_totals.withColumns(
                {name: col(name) + smoothing for name in ("for", "against")}
            )
        )
        positive_total, negative_total = term_totals.agg(
            F.sum("for"), F.sum("against")
        ).first()
        log_likelihood_ratio = ln(col("for") / positive_total) - ln(
            col("against") / negative_total
        )
        prior = (
            math.log(num_positive / num_negative)
            if num_positive and num_negative
            else None
        )
        return cls(
            tokenise,
            term_totals.select("term", "idf", log_likelihood_ratio.alias("evidence")),
            prior,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, tokenise: Callable[[str], Column]
    ) -> "TextClassifier":
        """Load a model whose ``tables`` were published under ``path``. Pass the tokeniser it was fitted with."""
        prior = (
            spark.read.schema(_PRIOR_SCHEMA).parquet(f"{path}/prior").first().log_odds
        )
        return cls(
            tokenise, spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms"), prior
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's tables. Publish them under these names in one directory to use with ``load``."""
        return {
            "terms": self.table,
            "prior": literal_table(
                self.table.sparkSession, [(self.prior,)], _PRIOR_SCHEMA
            ),
        }

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``log_odds`` of the positive class.

        Input rows must be distinct. The score is null if either class was missing from the training data.
        """
        other_cols = [name for name in documents.columns if name != "text"]
        matched_terms = terms.count_vocabulary_terms(
            documents.select(*other_cols, self.tokenise("text").alias("tokens")),
            self.table,
        )
        count = col("term_count")
        weight = col("term_count") * col("idf")
        count_score = F.sum(count * col("evidence"))
        tfidf_score = F.sum(weight * col("evidence")) / sqrt(F.sum(weight * weight))
        log_odds = lit(self.prior).cast("double") + zero_if_null(
            coalesce(tfidf_score, count_score)
        )
        return (
            stack([matched_terms, documents.select(other_cols)])
            .groupBy(other_cols)
            .agg(log_odds.alias("log_odds"))
        )
