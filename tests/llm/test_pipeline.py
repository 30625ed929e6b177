from collections import Counter

import corpus_pipeline
from tallyloom.llm.corpus import SCHEMAS
from tallyloom.workspace import literal_table, materialize
from tests.llm.support import random_text, with_clashing_columns, write_corpus
from tests.support import tuples

BENCHMARK_TEXT = random_text(1, 30)
CLEAN_ROWS = [
    (
        n,
        random_text(10 + n, 120, ("abcdefgh", "stuvwxyz")[n % 2]),
        ("aa", "zz")[n % 2],
        f"s{n % 3}",
        0,
    )
    for n in range(12)
]
CLEAN_ROWS += [
    (None, random_text(40, 50), None, None, None),
    (12, random_text(41, 200_000), None, "s0", 0),
]

# The exact rows each stage is expected to remove.
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (20, None, "aa", "s0", None),
        (21, "", "aa", "s0", 0),
        (22, "12 34 ?!", "zz", None, 8),
    ],
    "exact_dedup": [
        (30, CLEAN_ROWS[0][1].replace(" ", "\n"), "aa", "s1", 0),
        CLEAN_ROWS[1],
    ],
    "near_dedup": [
        (40, f"{CLEAN_ROWS[2][1]} added", "aa", "s1", 0),
        (41, f"added {CLEAN_ROWS[2][1]}", "aa", "s2", 0),
    ],
    "decontamination": [
        (50, f"{random_text(50, 100)} {BENCHMARK_TEXT}", "aa", "s0", 0)
    ],
}
ROWS = [*CLEAN_ROWS, *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows)]


def test_each_stage_removes_only_its_expected_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, benchmark=[{"item_id": 0, "text": BENCHMARK_TEXT}]
    )
    docs = with_clashing_columns(literal_table(spark, ROWS, SCHEMAS["documents"]))
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(BAD_ROWS_BY_STAGE)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        removed = Counter(tuples(docs)) - Counter(tuples(filtered_df))
        assert filtered_df.columns == docs.columns and Counter(
            row[:5] for row in removed.elements()
        ) == Counter(BAD_ROWS_BY_STAGE[name])
        docs = filtered_df
    copy_counts = Counter(
        row[:-1] for row in tuples(mixing_stage(spark, docs, data_dir))
    )
    assert set(copy_counts) == set(tuples(docs)) and set(copy_counts.values()) <= {1, 2}


def test_pipeline_mixes_clean_documents(spark, tmp_path):
    documents = [
        dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row)) for row in ROWS
    ]
    mixed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=documents, benchmark=[{"text": BENCHMARK_TEXT}]
        ),
    )
    assert {row[:5] for row in tuples(mixed_df)} == set(CLEAN_ROWS)


def test_empty_corpus_returns_expected_columns_and_no_rows(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "copy_no"],
        0,
    )
