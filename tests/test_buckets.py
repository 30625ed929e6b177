"""Tests that upserts into a bucketed table do not shuffle its existing rows."""

from tallyloom.sources.buckets import PartialUpsertTable
from tallyloom.workspace import literal_table
from tests.support import shuffled_rows, tuples

SCHEMA = "id bigint, a bigint, b string"


def test_only_upserted_rows_are_shuffled(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    table_dir = f"{tmp_path}/it's 100% odd"
    base_df = spark.range(50_000).selectExpr("id", "id AS a", "'x' AS b")
    PartialUpsertTable(spark, table_dir, SCHEMA, "id", buckets=3).upsert(base_df)
    table = PartialUpsertTable(spark, table_dir, SCHEMA, "id")
    table.upsert(literal_table(spark, [(7, -1, None), (-1, 5, "new")], SCHEMA))
    table.upsert(
        literal_table(spark, [(7, None, ""), (-1, 6, None), (8, None, None)], SCHEMA)
    )
    assert tuples(table.read().filter("id IN (-1, 7, 8)")) == [
        (-1, 6, "new"),
        (7, -1, ""),
        (8, 8, "x"),
    ]
    assert table.read().count() == 50_001 and 0 < shuffled_rows(table.read()) < 20
    assert tuples(table.new_keys(spark.range(-3, 2))) == [(-3,), (-2,)]
    assert shuffled_rows(table.new_keys(spark.range(-3, 2))) < 30
    assert not [
        entry.name for entry in spark.catalog.listTables() if not entry.isTemporary
    ]


def test_table_is_rebucketed_when_upserts_outgrow_base_data(spark, tmp_path, configure):
    table = PartialUpsertTable(spark, str(tmp_path), SCHEMA, "id", max_changes=2)
    for batch_no, num_rows in enumerate((10, 5_000, 3_000)):
        table.upsert(
            spark.range(num_rows).selectExpr(
                "id", f"{batch_no}L AS a", "IF(id < 10, NULL, 'x') AS b"
            )
        )
    configure({"spark.sql.adaptive.enabled": False})
    assert (
        len(table.superseded_folders()) == 3
        and shuffled_rows(table.read().groupBy("id").count()) == 0
    )
    assert tuples(table.read().groupBy("a", "b").count()) == [
        (1, "x", 2_000),
        (2, None, 10),
        (2, "x", 2_990),
    ]
