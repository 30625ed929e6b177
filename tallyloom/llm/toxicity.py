"""Toxicity classification using an SVM with a Nystroem-approximated subsequence kernel.

The SVM is trained on overlapping windows of labelled sentences, including spaces, and each sentence is scored by its
most toxic window. The kernel compares subsequences, so it tolerates obfuscations such as ``stu pid`` or ``idxiot`` and
can match across words. Executors aggregate the Gram matrix for each Newton step; the driver only solves a linear system
sized by the number of landmarks.
"""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    exp,
    explode,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    overlay,
    pmod,
    regexp_extract,
    substr,
    substring,
    when,
    xxhash64,
)

from tallyloom.learning.arrays import sum_over_batches
from tallyloom.llm.corpus import sample_labelled_rows, sample_training_rows
from tallyloom.llm.sentences import (
    CHUNK_BYTES,
    build_labelled_windows,
    build_sentence_windows,
)
from tallyloom.llm.string_kernel import Landmarks, Passages, SubsequenceKernel
from tallyloom.llm.words import reduce_segments, slice_texts_by_bytes
from tallyloom.workspace import Scratch, cached, literal_table

log = logging.getLogger(__name__)

_TRAINING_BYTES_PER_TASK = 256 << 10

# Relative weight of the augmented copy of each toxic window, which has a noise character inserted in its cue.
_OBFUSCATION_WEIGHT = 0.3

# Maps a margin of 1, the SVM's target for toxic examples, to a score of 0.95.
_LOG_ODDS_PER_MARGIN = 3.0

_MODEL_SCHEMA = """
    kernel struct<lengths:array<int>, max_gap:int, decay:double>, landmarks array<string>, factors array<double>,
    width int, window_bias double, slope double, bias double"""


def hinge_gram_matrix(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the cost-weighted Gram matrix of ``[features, 1, sign]`` for the given margin-violating examples."""
    rows = (
        np.column_stack([features, np.ones(len(signs)), signs])
        * np.sqrt(costs)[:, None]
    )
    return rows.T @ rows


def solve_svm(
    gram_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    tolerance: float = 0.01,
    damping: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimise the L2-regularised, weighted squared hinge loss and return the weights, with the bias last.

    ``gram_fn`` returns the ``hinge_gram_matrix`` at the given weights. Newton's method stops when the predicted
    relative improvement falls below ``tolerance``. A step that overshoots is rejected, and the Gram matrix of its
    margin violations is used to damp the next step.
    """

    def objective(coefs: np.ndarray, gram: np.ndarray) -> float:
        return coefs @ coefs + np.append(coefs, -1) @ gram @ np.append(coefs, -1)

    gram = gram_fn(weights)
    while True:
        gradient = weights + gram[:-1] @ np.append(weights, -1)
        candidate = weights - np.linalg.solve(
            np.eye(len(weights)) + (gram + damping)[:-1, :-1], gradient
        )
        if objective(candidate, gram) >= (1 - tolerance) * objective(weights, gram):
            return weights
        if objective(candidate, candidate_gram := gram_fn(candidate)) < objective(
            weights, gram
        ):
            weights, gram, damping = candidate, candidate_gram, damping / 3
        else:
            damping = 2 * damping + candidate_gram / 10


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM over windows of ``width`` characters, with a linear calibration from text severity to text margin.

    A window's margin is ``window_bias`` plus the sum of its kernel values against ``landmarks`` weighted by ``factors``.
    """

    landmarks: Landmarks
    factors: np.ndarray
    width: int
    window_bias: float = -1.0
    slope: float = 0.0
    bias: float = -1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        *,
        kernel: SubsequenceKernel = SubsequenceKernel(),
        landmarks: int = 512,
        width: int = 16,
        cost: float = 1.0,
        training_bytes: int = 8 << 20,
    ) -> "ToxicityModel":
        """Fit a model on ``text`` and ``toxic`` (0 or 1) columns. A text may contain one sentence or many.

        ``toxic`` may instead come from a separate ``labels`` DataFrame keyed by ``doc_id``.
        ``training_bytes`` caps the sample of whole texts and is split evenly between the classes. Training uses every
        window that ``build_labelled_windows`` produces from the sample. Rows with a null text or a null or invalid
        label are ignored, and duplicates count once. If a class is missing (e.g. empty input) or nothing distinguishes
        the toxic texts, a warning is logged and the model scores every text 0.05.
        """
        n_tasks = min(
            docs.sparkSession.sparkContext.defaultParallelism,
            1 + training_bytes // _TRAINING_BYTES_PER_TASK,
        )
        with Scratch() as scratch:
            sample = _sample_training_texts(docs, labels, training_bytes, scratch)
            keyed = sample.withColumns(
                {"text": make_valid_utf8("text"), "text_no": xxhash64("text", "toxic")}
            )
            texts = scratch.table(
                keyed.repartition(n_tasks, "text_no").dropDuplicates(["text_no"])
            )
            windows = scratch.table(build_labelled_windows(texts, width))
            initial_model = _initialize_model(windows, kernel, landmarks, width)
            if not initial_model.factors.any():
                log.warning(
                    "Nothing sets the toxic training texts apart, so every text will be scored as clean"
                )
                return initial_model
            with cached(
                _augment_with_obfuscations(windows, cost).repartition(n_tasks)
            ) as examples:
                return initial_model._trained_on(examples)._calibrated_on(texts, cost)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1, toxic at 0.5 or above) and ``worst_passage`` for each row.

        Each row is scored independently on its full text, without a shuffle. Text that is null, empty or has no letters
        gets a null ``worst_passage`` and scores at most 0.05. Ties resolve to the first passage. Duplicate rows are
        preserved, and empty input returns no rows.
        """
        findings = docs.select("doc_id", self._findings(col("text")).alias("found"))
        margin = col("found.severity") * self.slope + self.bias
        margin = when(
            isnull("found.worst_passage"), least(margin, lit(-1.0))
        ).otherwise(margin)
        score = 1 / (1 + exp(-_LOG_ODDS_PER_MARGIN * margin))
        return findings.select("doc_id", score.alias("score"), "found.worst_passage")

    def margins(self, windows: Passages) -> np.ndarray:
        return self.landmarks.products(windows, self.factors) + self.window_bias

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        svm_params = (
            astuple(self.landmarks.kernel),
            self.landmarks.texts,
            self.factors,
            self.width,
            self.window_bias,
        )
        literal_table(
            spark, [(*svm_params, self.slope, self.bias)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        kernel_params, texts, factors, *scalar_params = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(
            Landmarks(SubsequenceKernel(*kernel_params), texts),
            np.array(factors),
            *scalar_params,
        )

    def _trained_on(self, examples: DataFrame) -> "ToxicityModel":
        projection = self.landmarks.projection()
        padded_projection = np.pad(projection, (0, 2))
        padded_projection[-2:, -2:] = np.eye(2)

        def build_model(weights: np.ndarray) -> "ToxicityModel":
            return replace(
                self, factors=projection @ weights[:-1], window_bias=float(weights[-1])
            )

        def compute_gram(weights: np.ndarray, stride: int = 1) -> np.ndarray:
            model = build_model(weights)
            gram = sum_over_batches(
                examples, lambda batch: model._hinge_terms(batch[::stride])
            )
            return (
                padded_projection.T
                @ gram.reshape(len(padded_projection), -1)
                @ padded_projection
            )

        init_weights = np.append(
            np.linalg.lstsq(projection, self.factors)[0], self.window_bias
        )
        # Without damping, the first step would push nearly every example inside the margin, making that pass expensive.
        return build_model(
            solve_svm(
                compute_gram,
                init_weights,
                damping=compute_gram(np.zeros(len(init_weights)), stride=50),
            )
        )

    def _hinge_terms(self, batch: pa.RecordBatch) -> np.ndarray:
        violations = batch.filter(
            batch["sign"].to_numpy() * self.margins(Passages.of(batch["window"])) < 1
        )
        kernel_matrix = self.landmarks.matrix(violations["window"])
        return hinge_gram_matrix(
            kernel_matrix, violations["sign"].to_numpy(), violations["cost"].to_numpy()
        )

    def _calibrated_on(self, texts: DataFrame, cost: float) -> "ToxicityModel":
        table = texts.select("toxic", self._findings(col("text"))["severity"]).toArrow()
        signs = np.where(table[0], 1.0, -1.0)
        severities = table[1].to_numpy()

        def compute_gram(coefs: np.ndarray) -> np.ndarray:
            in_margin = signs * np.polyval(coefs, severities) < 1
            return hinge_gram_matrix(
                severities[in_margin], signs[in_margin], np.full(in_margin.sum(), cost)
            )

        slope, bias = solve_svm(compute_gram, np.zeros(2), 1e-9).tolist()
        return replace(self, slope=slope, bias=bias)

    def _findings(self, text: Column) -> Column:
        @arrow_udf("struct<worst_passage:string,severity:double>")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._inspect(texts[chunk])
                    for chunk in slice_texts_by_bytes(texts, CHUNK_BYTES)
                ]
            )

        return score_batch(make_valid_utf8(text))

    def _inspect(self, texts: pa.Array) -> pa.StructArray:
        """Return the most toxic passage and the severity of each text.

        Severity is the maximum window margin plus a term that grows with the sum of the clipped positive margins,
        normalised by the square root of the text's length in windows.
        """
        windows, offsets = build_sentence_windows(texts, self.width)
        margins = self.margins(windows)
        counts = np.diff(offsets)
        max_margins = reduce_segments(np.maximum, margins, offsets, self.window_bias)
        positive_sums = reduce_segments(np.add, np.clip(margins, 0, 1), offsets, 0)
        max_indices = np.flatnonzero(margins == np.repeat(max_margins, counts))
        top_windows = iter(
            windows.texts(
                max_indices[np.searchsorted(max_indices, offsets[:-1][counts > 0])]
            )
        )
        passages = pa.array(
            [next(top_windows).strip(" ") if count else None for count in counts],
            pa.string(),
        )
        severity = max_margins + 2 * np.log1p(10 * positive_sums / np.sqrt(counts + 1))
        return pa.StructArray.from_arrays(
            [passages, severity], ["worst_passage", "severity"]
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame | None, max_bytes: int, scratch: Scratch
) -> DataFrame:
    toxic = when(
        col("toxic").cast("int").isin(0, 1), col("toxic").cast("boolean")
    ).alias("toxic")
    if labels is None:
        return sample_training_rows(
            docs.select("text", toxic).dropna(), max_bytes, col("toxic")
        )
    return sample_labelled_rows(
        docs, labels.select("doc_id", toxic), "toxic", max_bytes, scratch
    )


def _initialize_model(
    windows: DataFrame, kernel: SubsequenceKernel, n_landmarks: int, width: int
) -> ToxicityModel:
    """Select landmarks from window prefixes and initialise their weights to warm-start training.

    Half are the most frequent cues, both as is and extended to whole words. The rest are the most similar clean words.
    """
    cue = coalesce("cue", substring("window", 1, 2))
    word_suffix = regexp_extract(substr("window", length(cue)), "^[^ ]* ?", 0)
    prefixes = array_distinct(
        array_compact(array("cue", concat(cue, substr(word_suffix, lit(2)))))
    )
    prefix_counts = (
        windows.select("toxic", explode(prefixes).alias("opening"))
        .groupBy("toxic", "opening")
        .count()
    )

    def get_top_prefixes(toxic: bool, score: Column, limit: int) -> list[str]:
        scored = prefix_counts.filter(col("toxic") == toxic).select(
            "opening", score.alias("merit")
        )
        return [
            row["opening"]
            for row in scored.orderBy(desc("merit"), "opening").limit(limit).collect()
        ]

    toxic_landmarks = Landmarks(
        kernel, get_top_prefixes(True, col("count"), (n_landmarks + 1) // 2)
    )
    projection = toxic_landmarks.projection()
    factors = projection @ projection.sum(axis=0)

    @arrow_udf("double")
    def similarity(texts: pa.Array) -> pa.Array:
        return pa.array(toxic_landmarks.products(Passages.of(texts), factors))

    hard_negatives = get_top_prefixes(
        False,
        similarity("opening") * col("count") ** 0.25,
        n_landmarks - len(toxic_landmarks.texts),
    )
    landmarks = Landmarks(kernel, toxic_landmarks.texts + hard_negatives)
    return ToxicityModel(
        landmarks,
        3 * np.pad(factors, (0, len(hard_negatives))),
        width,
        window_bias=-2.0,
    )


def _augment_with_obfuscations(windows: DataFrame, cost: float) -> DataFrame:
    """Return ``window``, ``sign`` and ``cost`` for every window, plus an obfuscated copy of each toxic one.

    ``#`` never occurs in the input windows, so it represents an arbitrary noise character.
    """
    obfuscated_window = overlay(
        "window", lit("#"), pmod(F.hash("window"), length("cue") - 2) + 3, 0
    )
    obfuscated = windows.filter("toxic").select(
        obfuscated_window, lit(1.0), lit(cost * _OBFUSCATION_WEIGHT)
    )
    originals = windows.select(
        "window", when(col("toxic"), 1.0).otherwise(-1.0), lit(float(cost))
    )
    return originals.union(obfuscated).toDF("window", "sign", "cost")
