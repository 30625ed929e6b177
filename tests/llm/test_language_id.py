import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyloom.llm import language_id, reports
from tallyloom.llm.corpus import sample_training_rows
from tallyloom.llm.language_id import LanguageIdentifier
from tallyloom.workspace import literal_table
from tests.llm.support import (
    make_corpus,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import table_rows, tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcé", "xx": "xyza"}
TRAINING_ROWS = [
    (n, random_text(n, 40, alphabet), lang)
    for n in range(3)
    for lang, alphabet in ALPHABETS.items()
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (7, "", "zz"), (8, "qqq", None)]
    return LanguageIdentifier.fit(
        with_clashing_columns(
            literal_table(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
        ),
        order=3,
    )


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits using PPM method C with exclusions, one byte and context at a time."""

    def extract_ngrams(content):
        padded = b"\xff" * order + content.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    training_ngrams = [
        ngram for content in training_texts for ngram in extract_ngrams(content)
    ]
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = Counter(
                symbol
                for prefix, symbol in training_ngrams
                if prefix[backoff:] == context[backoff:]
            )
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                bits += math.log2(total / counts[byte])
                break
            bits += math.log2(total / len(counts)) if counts else 0
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("lot_bytes", [7, 1_000])
def test_code_lengths_match_reference_ppm(model, monkeypatch, lot_bytes):
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", lot_bytes)
    texts = [
        "",
        "a",
        "ab",
        random_text(9, 8, "abcé"),
        random_text(9, 8, "xyzab"),
        "never seen 🙂",
    ]
    training_texts = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in ALPHABETS
    }
    expected = [
        [reference_ppm_bits(training_texts[lang], text, 3) for lang in ALPHABETS]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "xx"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_byte_probabilities_sum_to_one_in_any_context(model):
    for context in (b"abc", b"\xff\xff\xff", b"q a", b"???"):
        ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.exp2(-model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_identify_handles_edge_cases_and_scores_full_text(spark, model, many_tasks):
    mostly_xx_text = (
        random_text(1, 20_000, "abcé") + " " + random_text(2, 500_000, "xyza")
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 !?"),
        (3, mostly_xx_text),
        (None, "abc cab"),
        (5, "zyx"),
        (5, "zyx"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    predictions = tuples(model.identify(docs))
    expected = [
        (None, "aa"),
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "xx"),
        (5, "xx"),
        (5, "xx"),
    ]
    assert [row[:2] for row in predictions] == expected
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score, _ in predictions
    )
    assert tuples(model.accepted(docs)) == [
        row for row in tuples(docs) if row[0] not in (0, 1, 2)
    ]


def test_peak_memory_is_bounded_for_long_text(model):
    texts = pa.array(["abc cab " * 5_000_000])
    tracemalloc.start()
    model.code_lengths(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3 * texts.nbytes


def test_rejects_unknown_script_but_accepts_rare_letter_or_quotation(spark, model):
    cyrillic_text = random_text(3, 60, "абвгде")
    docs = make_corpus(
        spark,
        [
            (0, cyrillic_text),
            (1, "Ж"),
            (2, f"{random_text(4, 200, 'abcé')} {cyrillic_text}"),
        ],
    )
    assert model.identify(docs).filter("score >= 0.5").count() == 3
    accepted = model.accepted(docs).select("doc_id")
    assert (
        accepted._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("shortest_code(")
        == 1
    )
    assert tuples(accepted) == [(1,), (2,)]


@pytest.mark.parametrize("label", ["lang", "found", "language"])
def test_filters_and_labels_languages_in_single_pass(spark, model, label):
    rows = [
        (0, random_text(7, 30, "abcé"), "xx"),
        (1, random_text(8, 30, "xyza"), None),
        (2, None, "xx"),
        (3, "", "xx"),
    ]
    docs = literal_table(spark, rows, LABELLED_SCHEMA)
    assert tuples(model.accepted(docs, languages=["aa"])) == rows[:1]
    accepted = model.accepted(docs, languages={"xx"}, label=label)
    assert accepted.columns == list(dict.fromkeys([*docs.columns, label]))
    assert (
        accepted._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("shortest_code(")
        == 1
    )
    assert tuples(accepted.select("doc_id", label)) == [(1, "xx")]


def test_filtering_by_unknown_language_raises(spark, model):
    with pytest.raises(ValueError, match="zz"):
        model.accepted(make_corpus(spark, []), languages=["aa", "zz"])


def test_ties_resolve_alphabetically_and_are_rejected_as_ambiguous(spark):
    docs = literal_table(
        spark, [(n, "same text", lang) for n, lang in enumerate("cab")], LABELLED_SCHEMA
    )
    tied_model = LanguageIdentifier.fit(docs)
    assert {row[1:3] for row in tuples(tied_model.identify(docs))} == {("a", 1 / 3)}
    assert tied_model.accepted(docs).count() == 0


def test_model_without_labels_predicts_und_and_rejects_only_texts_without_letters(
    spark, tmp_path
):
    docs = literal_table(spark, [(0, "word", None), (1, "123", None)], LABELLED_SCHEMA)
    empty_model = LanguageIdentifier.fit(docs)
    assert tuples(empty_model.identify(docs)) == [
        (0, "und", 0, None),
        (1, "und", 0, None),
    ]
    assert tuples(empty_model.accepted(docs)) == [(0, "word", None)]
    assert reports.language_report(spark, write_corpus(tmp_path)).count() == 0


def test_max_languages_limits_model_size_with_noisy_labels(spark, caplog):
    noisy_rows = [(n, random_text(n, 40), f"note {n:03}") for n in range(300)]
    fitted = LanguageIdentifier.fit(
        literal_table(spark, TRAINING_ROWS + noisy_rows, LABELLED_SCHEMA),
        max_languages=3,
    )
    assert (
        list(fitted.trees) == ["aa", "note 000", "xx"] and "3 commonest" in caplog.text
    )


def test_training_sample_respects_size_limit_and_keeps_full_texts_and_rare_classes(
    spark,
):
    common_rows = [(n, random_text(n, 20), "common") for n in range(600)] + [
        (0, random_text(0, 20), "common")
    ] * 300
    docs = literal_table(
        spark,
        [*common_rows, (1, "rare one", "rare"), (2, "x" * 50_000, "huge")],
        LABELLED_SCHEMA,
    )
    sample = tuples(sample_training_rows(docs, 30_000, col("lang")))
    sizes = Counter()
    for _, text, lang in sample:
        sizes[lang] += len(text)
    assert 8_000 < sizes.pop("common") <= 10_000 and sizes == {
        "rare": 8,
        "huge": 50_000,
    }
    assert sample == tuples(
        sample_training_rows(docs.repartition(3), 30_000, col("lang"))
    )


def test_held_out_documents_are_identified(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in table_rows(medium_dir, "documents")
    }
    report = reports.language_report(spark, medium_dir).collect()
    correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in report
        if row.held_out and row.lang_pred != "und"
    ]
    assert (
        len(report) == len(true_labels)
        and len(correct) > 300
        and np.mean(correct) > 0.98
    )


def test_report_matches_reference_ppm_and_does_not_train_on_held_out_labels(
    spark, tmp_path
):
    texts = [random_text(n, 4, "abcé" if n % 2 else "bcéx") for n in range(18)]
    langs = [
        "held out" if zlib.crc32(b"%d" % n) % 3 == 1 else "aa" if n % 2 else "xx"
        for n in range(18)
    ]
    training_texts = {
        lang: [text for text, label in zip(texts, langs) if label == lang]
        for lang in ALPHABETS
    }
    expected = [
        min(
            training_texts,
            key=lambda lang: reference_ppm_bits(training_texts[lang], text, 4),
        )
        for text in texts
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": lang}
        for n, (text, lang) in enumerate(zip(texts, langs))
    ]
    report = reports.language_report(spark, write_corpus(tmp_path, documents=rows))
    assert "held out" in langs and tuples(report.select("doc_id", "lang_pred")) == list(
        enumerate(expected)
    )


def test_save_and_load_preserve_code_lengths(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageIdentifier.load(spark, f"{tmp_path}/model")
    texts = pa.array(["abc xyz", "é", "never seen"])
    assert (
        list(loaded.trees) == ["aa", "xx"]
        and (loaded.code_lengths(texts) == model.code_lengths(texts)).all()
    )
