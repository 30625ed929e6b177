"""A fitted classifier bundled with its feature preprocessing, which can be saved and loaded in a later session."""

from collections.abc import Sequence
from dataclasses import dataclass
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tallyloom.functions.numeric import all_finite
from tallyloom.learning.features import Scaler
from tallyloom.learning.training import Fitted
from tallyloom.operators.joins import stack
from tallyloom.operators.sampling import split_where
from tallyloom.sources.reports import Report
from tallyloom.workspace import literal_table

_METADATA_SCHEMA = (
    "model_class string, features array<string>, moments array<array<double>>"
)


@dataclass(frozen=True)
class Scorer:
    """A scoring pipeline: the column names in ``features``, an optional ``scaler`` and an optional ``model``."""

    features: Sequence[str]
    scaler: Scaler | None = None
    model: Fitted | None = None

    def examples(
        self, df: DataFrame, key_col: str, label_col: str | None = None
    ) -> DataFrame:
        """Convert rows with no missing features into examples for training or inference."""
        scaled = self.scaler.transform(df) if self.scaler else df
        label = col(label_col) if label_col else lit(0)
        features = array(*self.features).cast("array<double>")
        return scaled.select(
            col(key_col).alias("id"), label.alias("label"), features.alias("features")
        )

    def score(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each row's unique key and ``prediction``, which is null if the model or any feature is missing."""
        if self.model is None:
            return df.select(key_col, lit(None).cast("int").alias("prediction"))
        incomplete, complete = split_where(df, all_finite(*self.features))
        scored = self.model.predict(self.examples(complete, key_col).drop("label"))
        return stack(
            [
                scored.select(col("id").alias(key_col), "prediction"),
                incomplete.select(key_col),
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. Metadata is written last, so a partially saved model cannot be loaded."""
        model_class = (
            self.model
            and f"{type(self.model).__module__}:{type(self.model).__qualname__}"
        )
        if self.model:
            self.model.save(spark, f"{path}/model")
        moments = self.scaler and [
            list(self.scaler.moments[name]) for name in self.features
        ]
        metadata = literal_table(
            spark, [(model_class, list(self.features), moments)], _METADATA_SCHEMA
        )
        Report(spark, path).publish("card", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load a saved scorer. This imports the class named in its metadata, so only load from a trusted path."""
        model_class, features, moments = (
            Report(spark, path).read("card", _METADATA_SCHEMA).first()
        )
        model = model_class and resolve_name(model_class).load(spark, f"{path}/model")
        return cls(
            features,
            moments and Scaler(dict(zip(features, map(tuple, moments)))),
            model,
        )
