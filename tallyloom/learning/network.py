"""A feed-forward ReLU classifier, trained on the full dataset by distributed mini-batch gradient descent.

In every round, each task starts from the same weights and runs Adam (Kingma and Ba, 2015) over its partition. The
results are averaged, weighted by row count (federated averaging; McMahan et al., 2017). A round is one Spark job that
transfers only the weights. Shuffling of mini-batches is seeded, so task retries are deterministic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyloom.learning.arrays import (
    load_arrays,
    save_arrays,
    sum_over_partitions,
    to_lists,
    to_matrix,
)
from tallyloom.learning.training import (
    MIN_ROWS_PER_HEAVY_TASK,
    training_set,
    with_prediction,
)

# Adam's exponential decay rates for the first and second moment estimates of the gradient.
_ADAM_BETAS = np.array([[0.9], [0.999]])


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with layer ``sizes`` from input to output, and all weights and biases in one vector."""

    sizes: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Create a network with He initialisation, which preserves variance across layers (He et al., 2015)."""
        rng = np.random.default_rng(seed)
        layers = (
            (rng.normal(0, math.sqrt(2 / n_in), n_in * n_out), np.full(n_out, 0.01))
            for n_in, n_out in pairwise(sizes)
        )
        return cls(
            sizes, np.concatenate([params for layer in layers for params in layer])
        )

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        parts = np.split(
            self.parameters,
            np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(self.sizes)]),
        )
        return [
            (part[:-units].reshape(-1, units), part[-units:])
            for part, units in zip(parts, self.sizes[1:])
        ]

    def activations(self, points: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return each layer's input, followed by the class probabilities."""
        *hidden, (weights, biases) = self.layers()
        layer_inputs = [points]
        for hidden_weights, hidden_biases in hidden:
            layer_inputs.append(
                np.maximum(layer_inputs[-1] @ hidden_weights + hidden_biases, 0)
            )
        logits = layer_inputs[-1] @ weights + biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return [*layer_inputs, exp_logits / exp_logits.sum(axis=1, keepdims=True)]

    def gradient(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss by backpropagation."""
        *layer_inputs, probabilities = self.activations(points)
        delta = (probabilities - np.eye(self.sizes[-1])[labels]) / len(labels)
        gradients = []
        for layer_input, (weights, _) in zip(layer_inputs[::-1], self.layers()[::-1]):
            gradients = [(layer_input.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            delta = (delta @ weights.T) * (layer_input > 0)
        return np.concatenate(gradients)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``prediction`` columns."""

        @arrow_udf("array<double>")
        def predict_probabilities(features: pa.Array) -> pa.Array:
            return to_lists(self.activations(to_matrix(features))[-1])

        return with_prediction(examples, predict_probabilities("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, sizes=self.sizes, parameters=self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        arrays = load_arrays(spark, path)
        return cls(arrays["sizes"].astype(int).tolist(), arrays["parameters"])


@dataclass(frozen=True)
class NetworkLearner:
    """Trains a ``Network`` on standardised features. The learning ``rate`` decays linearly over the ``rounds``.

    Every row is used in every round; small partitions run additional epochs to reach ``min_steps``.
    """

    hidden_layers: Sequence[int] = (10, 20, 10)
    classes: int = 2
    rounds: int = 6
    min_steps: int = 300
    batch_size: int = 128
    rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 101

    def fit(self, examples: DataFrame) -> Network:
        with training_set(
            examples.select("id", "label", "features"), MIN_ROWS_PER_HEAVY_TASK
        ) as (train, row_count):
            if not row_count:
                raise ValueError("A network needs at least one example")
            sizes = [len(train.first()["features"]), *self.hidden_layers, self.classes]
            network = Network.untrained(sizes, self.seed)
            for round_index in range(self.rounds):
                weighted_sum = sum_over_partitions(
                    train, lambda batches: self._descend(network, round_index, batches)
                )
                network = Network(sizes, weighted_sum / row_count)
            return network

    def _descend(
        self, initial: Network, round_index: int, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        """Run Adam on one partition and return the updated parameters multiplied by its row count."""
        table = pa.Table.from_batches(batches)
        points = to_matrix(table["features"])
        labels = table["label"].to_numpy()
        rng = np.random.default_rng(
            [self.seed, round_index, abs(table["id"][0].as_py())]
        )
        epochs = math.ceil(self.min_steps * self.batch_size / len(table))
        shuffled_indices = rng.permuted(
            np.tile(np.arange(len(table)), (epochs, 1)), axis=1
        ).ravel()
        network = Network(initial.sizes, initial.parameters.copy())
        moments = np.zeros((2, len(initial.parameters)))
        for step, offset in enumerate(
            range(0, len(shuffled_indices), self.batch_size), 1
        ):
            batch = shuffled_indices[offset : offset + self.batch_size]
            gradient = (
                network.gradient(points[batch], labels[batch])
                + self.weight_decay * network.parameters
            )
            moments += (1 - _ADAM_BETAS) * ([gradient, gradient**2] - moments)
            m_hat, v_hat = moments / (1 - _ADAM_BETAS**step)
            network.parameters[:] -= (
                self.rate
                * (1 - round_index / self.rounds)
                * m_hat
                / (np.sqrt(v_hat) + 1e-8)
            )
        return len(table) * network.parameters
