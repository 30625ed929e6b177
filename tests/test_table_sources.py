"""Tests that settlement reports match across DataFrame, database and Parquet directory sources."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tallyloom.functions.dates import DayRange
from tallyloom.plans import settlement
from tallyloom.sources.database import Database
from tallyloom.sources.tables import DatabaseTables, read_table
from tallyloom.workspace import literal_table, run_concurrently
from tests.support import run_duckdb_query, tuples

TABLES = ("point_ledger", "coupons", "coupon_uses", "app_orders", "payouts")
PAYOUT_SCHEMA = "SETTLE_DATE string, amount double, merchant_name string, pay_status string, paid int"


@pytest.fixture
def asked(monkeypatch, small_dir):
    """Stub JDBC reads with DuckDB queries on the small dataset, recording each query and its partition column."""
    queries = []

    def fake_read_query(_, spark, query, split_by=None):
        queries.append((query, split_by))
        return spark.createDataFrame(
            run_duckdb_query(small_dir, f"SELECT COLUMNS(*)::VARCHAR FROM ({query})")
        )

    monkeypatch.setattr(Database, "read_query", fake_read_query)
    return queries


@pytest.mark.parametrize(
    "report",
    [
        settlement.settlement_reconciliation,
        settlement.subsidy_overview,
        settlement.merchant_attribution,
    ],
)
def test_report_matches_across_sources(spark, small_dir, asked, report):
    dfs = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in TABLES}
    jobs = (
        partial(report, spark, source, "2019-02-03", "2019-02-20")
        for source in (small_dir, dfs, "jdbc:app")
    )
    parquet_rows, dataframe_rows, database_rows = map(
        tuples, run_concurrently(spark, *jobs)
    )
    assert parquet_rows == dataframe_rows == database_rows and len(parquet_rows) > 10
    assert asked and all(
        "WHERE" in query for query, _ in asked if "coupons" not in query
    )


def test_database_read_returns_full_days_and_partitions_by_id(spark, small_dir, asked):
    days = DayRange.of("2019-02-03", "2019-02-20")
    tables = DatabaseTables(Database(""), {"payouts": "main.payouts"})
    expected_df = read_table(spark, small_dir, "point_ledger").filter(
        days.holds_time("create_date")
    )
    assert tuples(read_table(spark, tables, "point_ledger", days)) == tuples(
        expected_df
    )
    assert set(
        tuples(read_table(spark, tables, "payouts", days).select("settle_date"))
    ) <= {(day,) for day in days}
    assert [split_by for _, split_by in asked] == [
        "entry_id",
        None,
    ] and "FROM main.payouts" in asked[1][0]


def test_dataframe_sources_are_cast_and_may_omit_unused_columns(spark):
    payouts_df = literal_table(
        spark,
        [("2019-02-01", amount, "payee_a", "success", 1) for amount in (0.1, 0.2)],
        PAYOUT_SCHEMA,
    )
    result_df = settlement.payout_summary(spark, {"payouts": payouts_df}, "2019-02-01")
    assert tuples(result_df) == [(date(2019, 2, 1), "payee_a", Decimal("0.30"))]
    orders_df = literal_table(
        spark, [(1, '["a", null]')], "order_id int, sku_nos string"
    )
    assert tuples(read_table(spark, {"app_orders": orders_df}, "app_orders")) == [
        (1, ["a", None])
    ]


def test_error_names_missing_table_or_column(spark):
    payouts_df = literal_table(
        spark, [], "settle_date date, amount double, merchant_name string"
    )
    with pytest.raises(ValueError, match="app_orders"):
        settlement.order_detail(spark, {"payouts": payouts_df})
    with pytest.raises(AnalysisException, match="pay_status"):
        settlement.payout_summary(spark, {"payouts": payouts_df})
