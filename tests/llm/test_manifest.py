import pytest
from pyspark.sql.functions import col

from tallyloom.llm.corpus import SCHEMAS
from tallyloom.llm.manifest import Manifest, compute_root_from_proof
from tallyloom.workspace import literal_table
from tests.llm.support import (
    reference_leaf_hash,
    reference_proofs,
    with_clashing_columns,
)
from tests.support import tuples

# Partitions of 1, 2, 3, 4, 9 and 28 rows cover full, partially filled and single-child nodes at a fanout of 3.
LANGS = [None] * 4 + [""] + ["en"] * 28 + ["é"] * 9 + ["ｚ"] * 3 + ["🙂"] * 2 + ["Z"]
ROWS = [
    *(
        {"doc_id": 50 - 3 * n, "text": f"Text é {n}", "lang": lang, "n_chars": n}
        for n, lang in enumerate(LANGS)
    ),
    {"doc_id": 100, "text": None, "lang": "odd"},
    {"doc_id": 101, "text": "", "lang": "odd", "source": "-"},
    {"doc_id": 102, "text": "long " * 400_000, "lang": "odd"},
    *[{"doc_id": 103, "text": "twice", "lang": "odd"}] * 2,
    *(
        {"doc_id": doc_id, "text": text, "lang": "odd"}
        for doc_id in (104, None)
        for text in ("one", "another")
    ),
]


def documents(spark, rows):
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    return with_clashing_columns(
        literal_table(
            spark, [map(row.get, columns) for row in rows], SCHEMAS["documents"]
        )
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    Manifest.build(documents(spark, ROWS).repartition(5), manifest_dir, fanout=3)
    return Manifest.load(spark, manifest_dir)


def test_proofs_match_reference_merkle_tree_and_verify_against_root(
    manifest, many_tasks
):
    proofs = (
        manifest.proofs()
        .withColumn("folded", compute_root_from_proof(col("leaf"), col("proof")))
        .toArrow()
        .to_pylist()
    )
    assert {row.pop("folded") for row in proofs} == {manifest.summary.root}
    assert sorted(repr(tuple(row.values())) for row in proofs) == sorted(
        map(repr, reference_proofs(ROWS, 3))
    )


def test_audit_flags_only_modified_and_unlisted_rows(spark, manifest):
    # Deliberately corrupted for the test.
    changes = {
        50: {"lang": "en"},
        38: {"n_chars": 0},
        100: {"text": ""},
        102: {"text": "long " * 399_999 + "Long "},
    }
    tampered_rows = [
        row | changes.get(row["doc_id"], {}) for row in ROWS if row["doc_id"] != 47
    ] + [{"doc_id": 999}]
    audit = manifest.audit(documents(spark, tampered_rows)).collect()
    failed = {row.doc_id: row for row in audit if row.verified is not True}
    assert len(audit) == len(tampered_rows) and set(failed) == {*changes, 999}
    assert failed[50].leaf == reference_leaf_hash(ROWS[0]) and failed[
        50
    ].folded_root not in (None, manifest.summary.root)
    assert tuple(failed[999]) == (
        999,
        None,
        None,
        manifest.summary.root,
        None,
        None,
        False,
    )
    assert {
        doc_id
        for doc_id, _ in tuples(manifest.missing_from(documents(spark, tampered_rows)))
    } == {*changes, 47}


def test_root_is_independent_of_row_order_and_partitioning(spark, manifest, many_tasks):
    assert (
        Manifest.build(documents(spark, ROWS[::-1]), fanout=3).summary.root
        == manifest.summary.root
    )


def test_single_row_root_equals_leaf_hash(spark):
    leaf = reference_leaf_hash(ROWS[0])
    assert tuples(Manifest.build(documents(spark, ROWS[:1])).proofs()) == [
        (50, leaf, leaf, leaf, [])
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_manifest = Manifest.build(documents(spark, []))
    assert empty_manifest.summary.root is None and empty_manifest.proofs().count() == 0
    assert [
        row.verified
        for row in empty_manifest.audit(documents(spark, ROWS[:2])).collect()
    ] == [False, False]
