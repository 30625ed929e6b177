from datetime import datetime

import pytest

from tallyloom.plans import promotion
from tallyloom.sources.delivery import DeliveryError
from tests.support import tuples, write_tables

ORDER = {
    "specific_type": 28,
    "created_date": datetime(2019, 2, 3),
    "order_status": "wait_seller_send_goods",
}
ORDERS = [
    {
        **ORDER,
        "order_id": 1,
        "order_no": '00"7é',
        "flow_number": "a",
        "sku_nos": ["promo_speaker", None],
    },
    {**ORDER, "order_id": -2, "flow_number": "b", "sku_nos": []},
    {**ORDER, "order_id": 3, "order_no": "003", "order_status": "refunded"},
]
# Synthetic delivery details.
ADDRESSES = [
    {
        "extra_id": 1,
        "login_id": "a",
        "delivery_name": "First",
        "delivery_address": "1 Example Road",
    },
    {"extra_id": 2, "login_id": "a", "delivery_name": "Later"},
    {"extra_id": 3, "login_id": "b", "delivery_phone": "0"},
    {"extra_id": 4, "login_id": "b", "delivery_name": "Too late"},
]
REQUESTS = [
    (-2, 0, "", '{"orderNo":""}'),
    (1, 1, '00"7é', '{"orderNo":"00\\"7é"}'),
    (1, 2, '00"7é', '{"orderNo":"00\\"7é"}'),
]


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path, app_orders=ORDERS, extra_profiles=ADDRESSES)


def test_redemption_report_uses_custom_labels_and_first_address(spark, data):
    report_df = promotion.redemption_report(
        spark, data, "2019-02-03", product_labels={"promo_speaker": "Box"}
    )
    assert tuples(report_df) == [
        (-2, 0, "", "b", "", "awaiting shipment", "", "", ""),
        (1, 1, '00"7é', "a", "Box", "awaiting shipment", "First", "", "1 Example Road"),
        (1, 2, '00"7é', "a", "", "awaiting shipment", "First", "", "1 Example Road"),
        (3, 0, "003", "", "", "refunded", "", "", ""),
    ]


def test_pending_shipments_reads_saved_report(spark, data, empty_dir, tmp_path):
    promotion.redemption_report(spark, data, output_dir=f"{tmp_path}/report")
    assert (
        tuples(
            promotion.pending_shipments(
                spark, empty_dir, report_dir=f"{tmp_path}/report"
            )
        )
        == REQUESTS
    )


def test_rerun_retries_failed_shipment_requests_idempotently(spark, data, tmp_path):
    def failing_transport(batch):
        raise ConnectionError("no route")

    store_dir = tmp_path / "store"
    with pytest.raises(DeliveryError, match="3 of 3"):
        promotion.pending_shipments(
            spark, data, store_dir=str(store_dir), transport=failing_transport
        )
    assert (
        tuples(promotion.pending_shipments(spark, data, store_dir=str(store_dir)))
        == REQUESTS
    )
    assert (
        tuples(
            promotion.pending_shipments(
                spark, data, store_dir=str(store_dir), transport=failing_transport
            )
        )
        == REQUESTS
    )


def test_full_attendance_counts_rows_and_flags_daily_attendees(spark, tmp_path):
    visits = {
        "eager": (1, 1, 1),
        "regular": (1, 2, 3),
        "absent": (1, 2, 4),
        None: (1, 2, 3),
    }
    ledger = [
        {
            "entry_id": hash((login, n)),
            "login_id": login,
            "specific_type": 1,
            "create_date": datetime(2019, 2, day, n),
        }
        for login, days in visits.items()
        for n, day in enumerate(days)
    ]
    attendance_df = promotion.full_attendance(
        spark, write_tables(tmp_path, point_ledger=ledger), "2019-02-01", "2019-02-03"
    )
    assert tuples(attendance_df) == [("eager", 3, 1, False), ("regular", 3, 3, True)]


def test_side_outputs_are_consistent_with_main_outputs(spark, small_dir, tmp_path):
    audience_df = promotion.campaign_audience(
        spark, small_dir, output_dir=str(tmp_path)
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/audience_size")) == [
        (audience_df.count(),)
    ]
    leaderboard_df = promotion.contest_leaderboard(
        spark, small_dir, output_dir=str(tmp_path)
    )
    schools = tuples(spark.read.parquet(f"{tmp_path}/entrants_per_school"))
    assert (
        sum(entrants for _, _, entrants in schools)
        == leaderboard_df.dropna(subset="school").count()
        > 0
    )
