"""MLlib classifier wrappers for examples labelled from 0 to the number of classes minus 1."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.learning.training import MIN_ROWS_PER_LIGHT_TASK, fit_model, training_set


class Learner(NamedTuple):
    """Classifier training configuration. ``build`` creates the estimator from the training row count."""

    build: Callable[[int], Estimator]
    min_rows_per_task: int
    classes: int = 2

    def fit(self, examples: DataFrame) -> "Classifier":
        return Classifier.fit(self, examples, self.classes)


def logistic(c: float = 1.0) -> Learner:
    """Create an L2-regularised binary logistic regression learner.

    It minimises ``c`` times the summed log loss plus half the squared coefficients of the unscaled features.
    """
    estimator = LogisticRegression(
        family="binomial", standardization=False, tol=1e-12, maxIter=200
    )
    return Learner(
        lambda count: estimator.copy().setRegParam(1 / (c * count)),
        MIN_ROWS_PER_LIGHT_TASK,
    )


def make_softmax_learner(
    num_classes: int, c: float = 1.0, max_iterations: int = 100
) -> Learner:
    """Create a multinomial logistic regression learner.

    Light regularisation keeps the coefficients finite when the classes are separable.
    """
    estimator = LogisticRegression(
        family="multinomial", tol=1e-3, maxIter=max_iterations
    )
    return Learner(
        lambda count: estimator.copy().setRegParam(1 / (c * count)),
        MIN_ROWS_PER_LIGHT_TASK,
        num_classes,
    )


@dataclass(frozen=True)
class Classifier:
    """Wrapper for a fitted MLlib ``model``, which is None if the training set was empty."""

    model: Model | None

    @classmethod
    def fit(
        cls, learner: Learner, examples: DataFrame, num_classes: int = 2
    ) -> "Classifier":
        # Setting the class count in the metadata saves a pass and preserves classes absent from the training data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        label = col("label").cast("double").alias("label", metadata=label_metadata)
        prepared_df = examples.select("id", label, _feature_vector(examples))
        with training_set(prepared_df, learner.min_rows_per_task) as (train_df, count):
            return cls(
                fit_model(
                    learner.build(count).copy().setFeaturesCol("vector"), train_df
                )
                if count
                else None
            )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``prediction`` columns.

        Both are null if there is no model. ``probabilities`` is also null if the model does not output them.
        """
        if self.model is None:
            null_columns = {
                "probabilities": lit(None).cast("array<double>"),
                "prediction": lit(None).cast("int"),
            }
            return examples.withColumns(null_columns)
        scored_df = self.model.transform(
            examples.select("*", _feature_vector(examples))
        )
        probability_array = (
            vector_to_array("probability")
            if "probability" in scored_df.columns
            else lit(None)
        )
        probabilities = probability_array.cast("array<double>").alias("probabilities")
        return scored_df.select(
            *examples.columns, probabilities, col("prediction").cast("int")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        PipelineModel([self.model] if self.model else []).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        return cls(next(iter(PipelineModel.load(folder).stages), None))


def _feature_vector(examples: DataFrame) -> Column:
    is_vector = dict(examples.dtypes)["features"] == "vector"
    return (col("features") if is_vector else array_to_vector("features")).alias(
        "vector"
    )
