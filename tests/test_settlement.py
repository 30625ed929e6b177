"""Tests for the settlement jobs against hand-calculated results. All logins and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.functions.dates import DayRange
from tallyloom.plans import settlement
from tallyloom.sources.database import Database
from tests.support import tuples, write_tables

FIRST, SECOND, THIRD, FOURTH = (date(2019, 2, day) for day in range(1, 5))


def spend_entry(timestamp, point_change, login="10000000002"):
    return {
        "entry_id": hash((timestamp, point_change, login)),
        "login_id": login,
        "point_change": point_change,
        "entry_type": 2,
        "long_describe": "智能校园",
        "short_describe": "抵扣: 洗衣",
        "create_date": datetime.fromisoformat(str(timestamp)),
    }


def coupon_use(coupon_id, day, coupon_type, order_amount):
    return {
        "user_discount_id": coupon_id,
        "login_id": "10000000002",
        "discriminator": coupon_type,
        "use_type": 2,
        "order_amount": order_amount and Decimal(order_amount),
        "create_time": datetime(2019, 2, day),
    }


def payout(day, amount, status="success"):
    return {
        "settle_date": day,
        "amount": amount and Decimal(amount),
        "merchant_name": "payee_a",
        "pay_status": status,
    }


def test_settlement_nets_point_changes_and_includes_full_end_date(spark, tmp_path):
    ledger = [
        spend_entry("2019-02-01 00:00:00", -500),
        spend_entry("2019-02-01 23:59:59.5", 200),
        spend_entry("2019-02-02 00:00:00", -9000),
        spend_entry("2019-02-01 12:00:00", -70, login=None),
        spend_entry("2019-02-01 12:00:00", -80, login="10000000000"),
    ]
    data_dir = write_tables(tmp_path, point_ledger=ledger)
    (row,) = settlement.daily_settlement(
        spark, data_dir, "2019-02-01", run_time="2019-03-10 02:30:00"
    ).collect()
    assert (row.settle_date, row.top_up_amount, row.elimination_amount) == (FIRST, 3, 3)
    assert row.created_date == row.modify_date == datetime(2019, 3, 10, 2, 30)


def test_payee_split_rounds_to_cents_and_keeps_only_positive_shares(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        point_ledger=[
            spend_entry(FIRST, -1001),
            spend_entry(SECOND, -1),
            spend_entry(THIRD, 0),
        ],
    )
    expected = [
        (FIRST, "payee_a", Decimal("8.01")),
        (FIRST, "payee_b", Decimal("2.00")),
        (SECOND, "payee_a", Decimal("0.01")),
    ]
    for _ in range(2):
        assert (
            tuples(
                settlement.payee_split(spark, data_dir, store_dir=f"{tmp_path}/store")
            )
            == expected
        )
    shares_df = settlement.payee_split(
        spark, data_dir, FIRST, ratios={"x": 0.25, "y": "0.7", "z": Decimal("0.05")}
    )
    assert [row[2] for row in tuples(shares_df)] == [
        Decimal("2.50"),
        Decimal("7.01"),
        Decimal("0.50"),
    ]


def test_ratios_must_sum_to_one(spark, empty_dir):
    with pytest.raises(ValueError, match="add up to 1"):
        settlement.payee_split(spark, empty_dir, ratios={"x": 0.5})


def test_restart_resumes_interrupted_run_from_stored_state(spark, tmp_path):
    days = DayRange(FIRST, FIRST)
    store_dir = f"{tmp_path}/store"
    old_dir = write_tables(
        tmp_path / "before", point_ledger=[spend_entry(FIRST, -1000)]
    )
    new_dir = write_tables(
        tmp_path / "after",
        point_ledger=[spend_entry(FIRST, -7777), spend_entry(SECOND, -500)],
    )
    store = settlement.SettlementStore(spark, store_dir, run_time="2019-02-02 01:00:00")
    store.add_days(settlement.settlement_measures(spark, old_dir, days))

    for _ in range(2):
        stored = settlement.daily_settlement(
            spark, new_dir, FIRST, SECOND, store_dir=store_dir, run_time="2019-02-03"
        )
        assert tuples(
            stored.select("settle_date", "elimination_amount", "created_date")
        ) == [
            (FIRST, 10, datetime(2019, 2, 2, 1)),
            (SECOND, 5, datetime(2019, 2, 3)),
        ]
        assert [row[2] for row in tuples(store.shares(DayRange(FIRST, SECOND)))] == [
            8,
            2,
            4,
            1,
        ]
    assert tuples(store.progress(DayRange(FIRST, SECOND))) == [
        (FIRST, 10, None, 2, 10),
        (SECOND, 5, 1, 2, 5),
    ]


@pytest.mark.parametrize(
    "jobs",
    [
        "payee_split payee_split",
        "payee_split daily_settlement",
        "daily_settlement payee_split",
    ],
)
def test_shares_sum_to_stored_amount_after_late_entries_and_new_payees(
    spark, tmp_path, jobs
):
    initial_ledger = [spend_entry(FIRST, -1), spend_entry(THIRD, -10_000)]
    full_ledger = [
        *initial_ledger,
        spend_entry(FIRST, -9_999),
        spend_entry(SECOND, -10_000),
        spend_entry(FOURTH, -5),
    ]
    runs = [
        (initial_ledger, settlement.PAYEE_RATIOS),
        (full_ledger, {"payee_a": 0.35, "payee_b": 0.35, "payee_c": 0.3}),
    ]
    for i, (job, (ledger, ratios)) in enumerate(zip(jobs.split(), runs)):
        data_dir = write_tables(tmp_path / str(i), point_ledger=ledger)
        getattr(settlement, job)(
            spark,
            data_dir,
            FIRST,
            (THIRD, FOURTH)[i],
            store_dir=f"{tmp_path}/s",
            ratios=ratios,
        )
    progress = tuples(
        settlement.SettlementStore(spark, f"{tmp_path}/s").progress(
            DayRange(FIRST, FOURTH)
        )
    )
    amounts = [Decimal(amount) for amount in ("0.01", "0", "100", "0.05")]
    assert [(due, count, paid) for _, due, _, count, paid in progress] == list(
        zip(amounts, (1, 0, 2, 3), amounts)
    )


def test_stored_days_are_not_recomputed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", point_ledger=[spend_entry(FIRST, -100)])
    stored = tuples(
        settlement.daily_settlement(spark, data_dir, FIRST, store_dir=f"{tmp_path}/s")
    )
    assert (
        tuples(
            settlement.daily_settlement(
                spark, f"{tmp_path}/nowhere", FIRST, store_dir=f"{tmp_path}/s"
            )
        )
        == stored
    )


def test_jdbc_export_of_settlements_and_shares_is_idempotent(spark, tmp_path):
    settlement.daily_settlement(
        spark,
        write_tables(tmp_path, point_ledger=[spend_entry(FIRST, -500)]),
        store_dir=str(tmp_path),
    )
    store = settlement.SettlementStore(spark, str(tmp_path))
    database = Database("jdbc:derby:memory:due;create=true")
    for days in (DayRange(FIRST, FIRST), DayRange(FIRST, SECOND)):
        store.copy_to(database, days, "settled", "shares")
    assert database.read_table(spark, "settled").count() == 2
    assert tuples(database.read_table(spark, "shares")) == [
        (FIRST, "payee_a", 4),
        (FIRST, "payee_b", 1),
    ]


def test_reconciliation_infers_date_range_from_store(spark, tmp_path):
    ledger = [
        spend_entry(FIRST, -1000),
        spend_entry(THIRD, -1000),
        spend_entry(FOURTH, -1000),
    ]
    payouts = [
        payout(FIRST, "10", "pending"),
        payout(FIRST, None),
        payout(THIRD, "8"),
        payout(FOURTH, "10", "no_need"),
    ]
    data_dir = write_tables(tmp_path, point_ledger=ledger, payouts=payouts)
    store_dir = f"{tmp_path}/store"
    settlement.daily_settlement(spark, data_dir, FIRST, FOURTH, store_dir=store_dir)
    report = settlement.settlement_reconciliation(
        spark, data_dir, store_dir=store_dir, output_dir=f"{tmp_path}/report"
    )
    assert tuples(report.select("settle_date", "paid_amount", "settled")) == [
        (FIRST, 0, False),
        (SECOND, 0, True),
        (THIRD, 8, False),
        (FOURTH, 10, True),
    ]
    assert spark.read.parquet(f"{tmp_path}/report/payouts_by_payee").count() == 3


def test_empty_payout_report_preserves_schema(spark, empty_dir, tmp_path):
    settlement.settlement_reconciliation(
        spark, empty_dir, FIRST, output_dir=str(tmp_path)
    )
    payouts_df = spark.read.parquet(f"{tmp_path}/payouts_by_payee")
    assert (payouts_df.columns, payouts_df.count()) == (
        ["settle_date", "merchant_name", "amount"],
        0,
    )


def test_subsidies_follow_coupon_terms_and_report_is_pivoted_by_date(spark, tmp_path):
    coupons = [
        {"coupon_id": 1, "coupon_scope": "school", "discount_name": Decimal("8.0")},
        {"coupon_id": 2, "coupon_scope": "school", "deductible_amount": Decimal(5)},
    ]
    redemptions = [
        coupon_use(1, 1, "discount", "50.01"),
        coupon_use(2, 2, "deductible", "3"),
        coupon_use(2, 3, "deductible", "9"),
        coupon_use(2, 4, "deductible", None),
        coupon_use(1, 5, "deductible", "9"),
        coupon_use(404, 6, "deductible", "9"),
        coupon_use(2, 7, "DEDUCTIBLE", "9"),
    ]
    data_dir = write_tables(tmp_path, coupons=coupons, coupon_uses=redemptions)
    daily_df = settlement.subsidy_overview(
        spark, data_dir, output_dir=f"{tmp_path}/report"
    )
    subsidies = [Decimal("10.002"), 3, 5, 0, 9]
    assert [row[-1] for row in tuples(daily_df)] == subsidies
    pivoted_df = spark.read.parquet(f"{tmp_path}/report/subsidy_overview")
    assert pivoted_df.columns == [
        "measure",
        *(f"2019-02-0{day}" for day in range(1, 6)),
    ]
    assert ("subsidy_amount", *subsidies) in tuples(pivoted_df)


def test_merchant_is_parsed_only_from_valid_top_level_json_object(spark, tmp_path):
    # Synthetic JSON payloads, most of them intentionally malformed.
    payloads = [
        '{"deviceMerchant":"A \\u00e9"}',
        '{"deviceMerchant":""}',
        '{"deviceMerchant":"cut"',
        '{"deviceMerchant":"x"} trailing',
        '[{"deviceMerchant":"x"}]',
        '{"previous":{"deviceMerchant":"x"}}',
        "{'deviceMerchant':'x'}",
        None,
    ]
    base_order = {
        "flow_number": "1",
        "order_type": 2,
        "specific_type": 4,
        "created_date": datetime(2019, 2, 1),
    }
    orders = [
        {**base_order, "order_id": n, "points": -100, "content_json": text}
        for n, text in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, app_orders=orders)
    totals_df = settlement.merchant_attribution(spark, data_dir).filter(
        "order_day IS NULL"
    )
    assert tuples(totals_df) == [
        ("", None, 1, 1),
        ("A é", None, 1, 1),
        ("other", None, 6, 6),
    ]


def test_day_range_validates_start_and_end():
    assert list(DayRange.of("2019-02-01")) == [FIRST]
    with pytest.raises(ValueError, match="before it starts"):
        DayRange.of(SECOND, FIRST)
    with pytest.raises(ValueError, match="needs a start"):
        DayRange.of(FIRST).unless_given(None, SECOND)
