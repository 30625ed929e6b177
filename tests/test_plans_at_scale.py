"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, udf

from tallyloom import workspace
from tallyloom.functions.dates import DayRange, cast_to_date
from tallyloom.operators import timeseries
from tallyloom.operators.joins import lookup_join, join_with_indicator, bloom_semi_join
from tallyloom.operators.ordering import top_k_per_group, with_row_index
from tallyloom.plans import codes, members, reviews, settlement, stocks
from tallyloom.sources.tables import read_table
from tests.support import final_plan, tuples


@pytest.fixture
def lopsided_rows(spark, configure):
    """Return data with a third of its rows on one key, disabling auto-broadcast and lowering AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    return spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS x"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_applies_between_aggregations_on_join_key(lopsided_rows, how):
    joined_df = lookup_join(
        lopsided_rows,
        lopsided_rows.filter("key < 500").groupBy("key").count(),
        "key",
        how,
    )
    assert "skew=true" in final_plan(joined_df.groupBy("key").agg(F.max(F.hash("*"))))


def test_skew_join_applies_to_full_outer_join(spark, lopsided_rows):
    assert "skew=true" in final_plan(
        join_with_indicator(lopsided_rows, spark.range(2000).toDF("key"), ["key"])
    )


@pytest.fixture
def vanishing_executors(spark):
    """Simulate executor loss by unregistering shuffle output up to three times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def unregister_shuffle_output():
        for _ in range(3):
            if not stop_event.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=unregister_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def test_row_index_is_correct_after_shuffle_output_loss(
    spark, many_tasks, vanishing_executors
):
    indexed_df = with_row_index(spark.range(200_000).repartition(5), ["id"])
    assert tuples(
        indexed_df.agg(count("*"), bool_and(col("id") == col("row_position")))
    ) == [(200_000, True)]


def test_top_k_applies_partial_group_limit_before_shuffle(lopsided_rows):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        final_plan(top_k_per_group(lopsided_rows, 3, ["key"], ["x"])),
    )


def test_settlement_pushes_down_filters_and_prunes_columns(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    scans = re.findall(
        r"FileScan.*",
        final_plan(settlement.settlement_measures(spark, small_dir, codes.SEASON)),
    )
    (ledger_scan,) = (scan for scan in scans if "point_ledger" in scan)
    for pushed_filter in (
        "EqualTo(entry_type,2)",
        "StringStartsWith(short_describe",
        "LessThan(create_date",
    ):
        assert pushed_filter in ledger_scan
    assert len(scans) == 4 and not any("content_json" in scan for scan in scans)


def test_date_range_prunes_day_partitions(spark, small_dir, tmp_path):
    days = DayRange.of("2019-02-01", "2019-02-09")
    orders_df = read_table(spark, small_dir, "app_orders").filter(
        days.holds_time("created_date")
    )
    orders_df.withColumn("day", cast_to_date("created_date")).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/app_orders.parquet")
    # Put a deliberately corrupt file in a partition that must be pruned.
    (tmp_path / "app_orders.parquet" / "day=2019-02-10").mkdir()
    (tmp_path / "app_orders.parquet" / "day=2019-02-10" / "part-0.parquet").write_text(
        "not Parquet"
    )
    expected = tuples(settlement.order_detail(spark, small_dir, days.start, days.end))
    assert (
        tuples(settlement.order_detail(spark, str(tmp_path), days.start, days.end))
        == expected
        != []
    )


def test_row_level_transforms_prune_unused_columns(spark, small_dir):
    assert "address" not in final_plan(members.apply_row_functions(spark, small_dir))
    assert "title" not in final_plan(reviews.flat_map_words(spark, small_dir))


def test_risk_summary_reuses_window_partitioning(spark, small_dir):
    assert (
        final_plan(stocks.return_risk_summary(spark, small_dir)).count("Exchange") == 2
    )


def test_trailing_window_is_lazily_evaluated(spark):
    failing_df = spark.range(1).selectExpr(
        "id AS name", "cast(raise_error('read') AS date) AS day", "1.0 AS x"
    )
    assert timeseries.with_returns(failing_df, "name", "day", "x").columns == [
        "name",
        "day",
        "x",
        "daily_return",
    ]


@pytest.mark.parametrize("max_rows", [5, 50])
def test_summary_of_large_input_is_computed_once(spark, monkeypatch, max_rows):
    monkeypatch.setattr(workspace, "MAX_REREAD_BYTES", 100)
    calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: calls.add(1) or value, "bigint")
    summary_df = workspace.materialize_summary(
        spark.range(50).groupBy(counting_udf("id").alias("key")).count(), max_rows
    )
    assert (summary_df.count(), summary_df.isLocal(), calls.value) == (
        50,
        max_rows == 50,
        50,
    )


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives_and_no_key_shuffle(
    spark,
):
    df = spark.range(200_000).selectExpr("sha2(string(id), 256) AS key", "id")
    filtered_df = bloom_semi_join(
        df, df.filter("id % 100 = 0").select("key"), slot_bits=9
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 2_000
        and filtered_df.count() < 4_500
    )
    assert "hashpartitioning(key" not in final_plan(filtered_df)
