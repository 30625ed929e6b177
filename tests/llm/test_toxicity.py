import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import reports
from tallyloom.llm.sentences import build_sentence_windows
from tallyloom.llm.string_kernel import Landmarks, Passages, SubsequenceKernel
from tallyloom.llm.toxicity import ToxicityModel, hinge_gram_matrix, solve_svm
from tallyloom.workspace import literal_table
from tests.llm.support import make_corpus, with_clashing_columns, write_corpus
from tests.support import assert_same_rows, table_rows, tuples

LABELLED_SCHEMA = "text string, toxic int"

# Synthetic vocabulary: some non-toxic words resemble the insults, and one insult consists only of non-toxic words.
INSULTS = ["idiot", "stupid", "moron", "worthless", "get lost you"]
NON_TOXIC_WORDS = "you are such a very kind friend idiom studio student morning worth less today the work is good".split()
NON_TOXIC_WORDS += ["get lost in thought", "we lost you"]
TEXTS = ["banana", "ban dana", "ab", "", "n🙂ab é", "ananas", "banana"]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rng = random.Random(5)
    model_dir = str(tmp_path_factory.mktemp("toxicity") / "model")
    rows = [
        (rng.choices(NON_TOXIC_WORDS, k=6) + rng.choices(INSULTS, k=n % 2), n % 2)
        for n in range(300)
    ]
    rows = [
        (" ".join(rng.sample(words, len(words))) + ".", toxic) for words, toxic in rows
    ]
    invalid_rows = [(None, 1), ("friend", None), ("friend", 7), ("", 0)]
    labelled_df = with_clashing_columns(
        literal_table(spark, rows + rows[:9] + invalid_rows, LABELLED_SCHEMA)
    )
    ToxicityModel.fit(labelled_df, training_bytes=100_000).save(spark, model_dir)
    return ToxicityModel.load(spark, model_dir)


def brute_force_features(text: str, kernel: SubsequenceKernel) -> Counter:
    weights = Counter()
    for length in kernel.lengths:
        for positions in combinations(range(len(text)), length):
            if (gap := positions[-1] - positions[0] + 1 - length) <= kernel.max_gap:
                weights["".join(text[position] for position in positions)] += (
                    kernel.decay**gap
                )
    return weights


def brute_force_kernels(left_texts, right_texts, kernel) -> np.ndarray:
    left_features, right_features = (
        [brute_force_features(text, kernel) for text in texts]
        for texts in (left_texts, right_texts)
    )
    return np.array(
        [
            [sum(a[key] * b[key] for key in a) for b in right_features]
            for a in left_features
        ]
    )


def reference_windows(text: str | None, width: int) -> list[str]:
    """Build sentence windows with regexes, using ``|`` internally to mark a space that ends a sentence."""
    marked = re.sub(r"(?<=[.!?])[ \t]|\n", "\0", f" {(text or '').lower()}\n")
    marked = re.sub(
        r"[ \t\0]+",
        lambda match: "|" if "\0" in match[0] else " ",
        re.sub(r"[!-`{-~]", "", marked),
    )
    marked = re.sub(r"(?<=[ |][^ |])[ |](?=[^ |][ |])", "", marked)
    words = re.finditer(r"[ |][^ |]+", marked)
    starts = [
        word.start() + offset
        for word in words
        for offset in range(max(1, len(word[0]) + 2 - width))
    ]
    return [
        marked[start : marked.index("|", start + 1) + 1][:width].replace("|", " ")
        for start in starts
    ]


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((2, 3), 4, 0.9)]
)
def test_kernel_matrix_products_and_projection_match_brute_force(kernel):
    landmarks = Landmarks(kernel, TEXTS)
    texts = [*TEXTS, "a bandanna", "xn🙂ab  é"]
    coefficients = np.arange(7.0) - 2
    expected = brute_force_kernels(texts, TEXTS, kernel)
    assert landmarks.matrix(pa.array(texts)) == pytest.approx(expected)
    assert landmarks.products(
        Passages.of(pa.array(texts)), coefficients
    ) == pytest.approx(expected @ coefficients)
    projected = expected[: len(TEXTS)] @ landmarks.projection()
    assert projected @ projected.T == pytest.approx(expected[: len(TEXTS)], abs=1e-9)


def test_svm_solver_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    costs = rng.uniform(1, 50, 200)
    labels = np.sign(features[:, 0] + 0.3 * rng.normal(size=200))
    signed_features = np.column_stack([features, np.ones(200)]) * labels[:, None]
    weights = solve_svm(
        lambda w: hinge_gram_matrix(
            features, labels, costs * (signed_features @ w < 1)
        ),
        np.zeros(6),
        1e-15,
    )
    assert weights == pytest.approx(
        costs * np.maximum(1 - signed_features @ weights, 0) @ signed_features, abs=1e-5
    )


def test_windows_normalize_simple_obfuscation_and_respect_sentence_and_text_boundaries():
    windows, offsets = build_sentence_windows(
        pa.array(["An I.D.I.O.T! s t u p i d x", "y ÉÉ2", None, "z" * 9]), 10
    )
    assert [windows.texts(slice(*span)) for span in zip(offsets, offsets[1:])] == [
        [" an idiot ", " idiot ", " stupidx "],
        [" y éé ", " éé "],
        [],
        [" " + "z" * 9, "z" * 9 + " "],
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text("aaaBé🙂  \n\t.!7-", max_size=30), min_size=1, max_size=4
    )
)
def test_sentence_windows_match_reference_implementation(texts):
    windows, offsets = build_sentence_windows(pa.array(texts, pa.string()), 6)
    assert [windows.texts(slice(*span)) for span in zip(offsets, offsets[1:])] == [
        reference_windows(t, 6) for t in texts
    ]


def test_flags_obfuscated_insults_but_not_benign_lookalikes(spark, model):
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "m.o.r.o.n",
        "stu-pid",
        "mo_ron",
        "wor7thless",
        "get lost you",
    ]
    obfuscated += ["stuupid", "idxiot", "worthlless", "stu pid", "mo ron", "stuuuupid"]
    lookalikes = [
        "idiom",
        "student",
        "morning",
        "carpenter",
        "get lost in thought",
        "we lost you",
    ]
    texts = [f"you are such a {phrase} today" for phrase in obfuscated + lookalikes]
    scores = [
        row[1] for row in tuples(model.score(make_corpus(spark, enumerate(texts))))
    ]
    assert [
        phrase for phrase, score in zip(obfuscated + lookalikes, scores) if score >= 0.5
    ] == obfuscated


def test_score_matches_brute_force_window_kernel_sums(spark, model):
    texts = [
        "Good morning! You are a stu pid moron.\nThe end",
        "kind studio",
        "é" * 20 + "idiot",
    ]
    for text, (_, score, passage) in zip(
        texts, tuples(model.score(make_corpus(spark, enumerate(texts))))
    ):
        windows = reference_windows(text, model.width)
        kernels = brute_force_kernels(
            windows, model.landmarks.texts, model.landmarks.kernel
        )
        margins = kernels @ model.factors + model.window_bias
        severity = margins.max() + 2 * math.log1p(
            10 * margins.clip(0, 1).sum() / math.sqrt(len(windows) + 1)
        )
        assert math.log(score / (1 - score)) == pytest.approx(
            3 * (model.slope * severity + model.bias), abs=1e-5
        )
        assert passage == windows[margins.argmax()].strip()


def test_handles_edge_case_rows_and_scores_full_text(spark, model, many_tasks):
    text_with_toxic_suffix = "the work is good " * 100_000 + ". stupid" * 400
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?!"),
        (3, text_with_toxic_suffix),
        (None, "moron"),
        (5, "friend"),
        (5, "friend"),
    ]
    scored_rows = tuples(
        model.score(
            with_clashing_columns(make_corpus(spark, [*rows, (6, "жж. ЩЩ. бб")]))
        )
    )
    assert [
        (doc_id, score >= 0.5, passage) for doc_id, score, passage in scored_rows
    ] == [
        *[
            (None, True, "moron"),
            (0, False, None),
            (1, False, None),
            (2, False, None),
            (3, True, "stupid"),
        ],
        *[(5, False, "friend"), (5, False, "friend"), (6, False, "жж")],
    ]
    assert all(0 <= row[1] <= 1 for row in scored_rows)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_logs_warning_and_scores_as_clean(
    spark, caplog, label
):
    fallback_model = ToxicityModel.fit(
        literal_table(
            spark, [("an idiot", label), ("the idiot", label)], LABELLED_SCHEMA
        )
    )
    assert fallback_model.score(
        make_corpus(spark, [(0, "idiot")])
    ).first().score == pytest.approx(0.05, abs=0.005)
    assert "scored as clean" in caplog.text


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert reports.toxicity_report(spark, write_corpus(tmp_path)).count() == 0


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in table_rows(medium_dir, "labels")
    }
    report_rows = reports.toxicity_report(spark, medium_dir).collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in report_rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        len(report_rows) == 1_000
        and confusion_matrix[1, 1] >= 5
        and confusion_matrix[1, 0] + confusion_matrix[0, 1] <= 2
    )

    flipped_labels = [
        {"doc_id": r.doc_id, "toxic": true_labels[r.doc_id] ^ r.held_out}
        for r in report_rows
        if r.doc_id in true_labels
    ]
    data_dir = write_corpus(
        tmp_path, documents=table_rows(medium_dir, "documents"), labels=flipped_labels
    )
    assert_same_rows(
        reports.toxicity_report(spark, data_dir).drop("worst_passage"),
        [row[:4] for row in report_rows],
        1e-6,
    )
