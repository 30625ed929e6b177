"""Ad click prediction: model evaluation, persistence with preprocessing state, and batch scoring."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tallyloom.functions.numeric import all_finite, all_not_null, finite_or_null
from tallyloom.learning.classifiers import Classifier, logistic
from tallyloom.learning.features import CategoryEncoder
from tallyloom.operators.cleaning import fill_by_group
from tallyloom.operators.joins import stack
from tallyloom.operators.sampling import split_by_last_digit, split_where
from tallyloom.plans import job
from tallyloom.plans.members import CATEGORIES, DEFAULT_AGE, TIER_AGES
from tallyloom.plans.scoring import publish_classification
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table
from tallyloom.workspace import literal_table, new_folder, path_exists

NUMERIC_FEATURES = ("tier", "age", "session_length", "site_time")
_AGES_SCHEMA = "tier int, age double"


def _is_complete() -> Column:
    return all_not_null("tier", *CATEGORIES) & all_finite("session_length", "site_time")


def _is_labelled() -> Column:
    return col("clicked_ad").isin(0, 1).eqNullSafe(True)


def _read_labelled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers").filter(
        _is_complete() & _is_labelled()
    )


@dataclass(frozen=True)
class ClickModel:
    """A classifier and its preprocessing state. ``ages`` maps tiers to imputed ages; the None key is the default."""

    ages: Mapping[int | None, float]
    encoder: CategoryEncoder
    classifier: Classifier = Classifier(None)

    @classmethod
    def prepared_for(cls, members: DataFrame) -> "ClickModel":
        return cls(
            {**TIER_AGES, None: DEFAULT_AGE}, CategoryEncoder.fit(members, CATEGORIES)
        )

    def trained_on(self, members: DataFrame, c: float) -> "ClickModel":
        examples = self._with_features(members).withColumnsRenamed(
            {"shopper_id": "id", "clicked_ad": "label"}
        )
        return replace(self, classifier=Classifier.fit(logistic(c), examples))

    def score(self, members: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null for incomplete rows or if the model is untrained."""
        incomplete, complete = split_where(members, _is_complete())
        scored = self.classifier.predict(self._with_features(complete))
        combined = stack(
            [
                scored.select(
                    *members.columns, get("probabilities", 1).alias("probability")
                ),
                incomplete,
            ]
        )
        return combined.withColumn("prediction", (col("probability") > 0.5).cast("int"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if self.classifier.model is not None:
            self.classifier.model.save(f"{model_dir}/classifier")
        ages = literal_table(spark, self.ages.items(), _AGES_SCHEMA)
        Report(spark, model_dir).publish_all(
            {"ages": ages, "categories": self.encoder.slots}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClickModel":
        artifacts = Report(spark, model_dir)
        path = f"{model_dir}/classifier"
        return cls(
            dict(artifacts.read("ages", _AGES_SCHEMA).collect()),
            CategoryEncoder(
                CATEGORIES,
                artifacts.read("categories", "name string, value string, slot bigint"),
            ),
            Classifier(
                LogisticRegressionModel.load(path) if path_exists(spark, path) else None
            ),
        )

    def _with_features(self, members: DataFrame) -> DataFrame:
        age_by_tier = {tier: age for tier, age in self.ages.items() if tier is not None}
        age = fill_by_group(finite_or_null("age"), "tier", age_by_tier, self.ages[None])
        return self.encoder.with_vector(
            members.withColumn("age", age), NUMERIC_FEATURES
        )


@job
def ad_click_logistic(
    spark: SparkSession, data_dir: str, *, c: float = 1.0, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out member's ad click probability with logistic regression."""
    labelled = _read_labelled_members(spark, data_dir)
    train, test = split_by_last_digit(labelled, "shopper_id")
    scored = ClickModel.prepared_for(labelled).trained_on(train, c).score(test)
    predictions = scored.select("shopper_id", "clicked_ad", "probability", "prediction")
    return publish_classification(Report(spark, output_dir), predictions, "clicked_ad")


@job
def score_members(spark: SparkSession, members_path: str, model_dir: str) -> DataFrame:
    """Score a Parquet table of members with the saved click model, without refitting. Labels are not required."""
    scored = ClickModel.load(spark, model_dir).score(spark.read.parquet(members_path))
    return scored.select("shopper_id", "probability", "prediction")


@job
def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    c: float = 1.0,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the click model on all labelled members, save it in ``model_dir``, then reload it and score every member.

    ``is_new`` flags unlabelled members. If only one class is present, no classifier is fitted and all scores are null.
    """
    labelled = _read_labelled_members(spark, data_dir)
    model_dir = model_dir or new_folder(spark, "click-model")
    model = ClickModel.prepared_for(labelled)
    if labelled.select("clicked_ad").distinct().count() == 2:
        model = model.trained_on(labelled, c)
    model.save(spark, model_dir)

    members = (
        read_table(spark, data_dir, "shoppers")
        .withColumn("is_new", ~_is_labelled())
        .drop("clicked_ad")
    )
    scored = ClickModel.load(spark, model_dir).score(members)
    scores = scored.select("shopper_id", "is_new", "probability", "prediction")
    return Report(spark, output_dir).publish("scores", scores)
