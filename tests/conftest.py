import random
from functools import partial

import pytest

from tallyloom import workspace
from tallyloom.session import build_session
from tallyloom.sources.tables import SCHEMAS
from tallyloom.workspace import run_concurrently
from tests.support import sample_dir, shuffled_bytes, table_rows, write_tables

# Columns that are never null in the app, and tables that may contain duplicate rows.
REQUIRED_COLUMNS = {
    "point_ledger": ["entry_id"],
    "coupons": ["coupon_id"],
    "app_orders": ["order_id"],
    "user_profiles": ["profile_id"],
    "extra_profiles": ["extra_id"],
    "event_archive": ["archive_day", "line_no", "object_key", "raw_line", "topic"],
    "service_captures": [
        "capture_id",
        "captured_at",
        "crawl_id",
        "host_port",
        "kind",
        "service",
    ],
    "reviews": ["item_id", "review_id", "user_id"],
    "shoppers": ["shopper_id"],
    "stock_prices": ["ticker", "trade_date"],
}
TABLES_WITH_DUPLICATES = ("coupon_uses", "payouts", "service_captures", "stock_prices")
HOT_KEYS = ("login_id", "flow_number", "user_discount_id", "item_id", "job_title")

# Synthetic strings that exercise edge cases in serialization, splitting, sorting and counting.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "-",
    'a "quoted", \\ text ',
    "two\r\nlines\n",
    "ｚ",
    "🙂",
    "NULL",
    "É@é@x:y",
)
EDGE_CASE_NUMBERS = (float("nan"), float("inf"), float("-inf"), 0.0)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Results must not depend on the time zone, so test with one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Keep small datasets split across multiple partitions and Arrow batches to simulate large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        }
    )


@pytest.fixture
def shuffles(configure, monkeypatch):
    """Record shuffle bytes per intermediate table. Auto-broadcast is disabled to simulate joins on large data."""
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    shuffle_sizes = []
    original_write = workspace._write_intermediate

    def measure_and_write(frame):
        shuffle_sizes.append(shuffled_bytes(frame))
        return original_write(frame)

    monkeypatch.setattr(workspace, "_write_intermediate", measure_and_write)
    return shuffle_sizes


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    """Write the small dataset with injected nulls, edge cases, duplicates and skew (a third of rows on one key)."""
    rng = random.Random(7)

    def corrupt_value(table, column, value, hot_value):
        if column in HOT_KEYS and rng.random() < 1 / 3:
            return hot_value
        if column in REQUIRED_COLUMNS.get(table, ()) or rng.random() > 0.06:
            return value
        edge_cases = {str: EDGE_CASE_TEXTS, float: EDGE_CASE_NUMBERS}.get(type(value))
        return rng.choice(edge_cases) if edge_cases and rng.random() < 0.5 else None

    tables = {}
    for table in SCHEMAS:
        # Add duplicates after corrupting values so that rows sharing a key stay identical.
        unique_rows = list(
            {repr(row): row for row in table_rows(small_dir, table)}.values()
        )
        rows = [
            {
                column: corrupt_value(table, column, value, unique_rows[0][column])
                for column, value in row.items()
            }
            for row in unique_rows
        ]
        tables[table] = rows + (
            rng.choices(rows, k=len(rows) // 5)
            if table in TABLES_WITH_DUPLICATES
            else []
        )
        rng.shuffle(tables[table])
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def on_all_tables(spark, medium_dir, odd_dir, empty_dir):
    """Run a check concurrently against the medium, edge-case and empty datasets."""
    return lambda check: run_concurrently(
        spark, *(partial(check, folder) for folder in (medium_dir, odd_dir, empty_dir))
    )
