"""Tests against hand-computed results on small synthetic tables: ties, nulls, constant columns and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import exp, inf, log, nan, pi, sqrt

import pytest

from tallyloom.cli import get_jobs
from tallyloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, tuples, write_tables

MONDAY, TUESDAY, WEDNESDAY = (datetime(2019, 2, day) for day in (4, 5, 6))
HOUR = timedelta(hours=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a table built from column names and rows. IDs default to 0, 1, 2, ..."""

    def run_job(job_name, table_name, columns, rows, other_tables=None, **options):
        id_column = SCHEMAS[table_name].split()[0]
        records = [
            {id_column: index, **dict(zip(columns.split(), row))}
            for index, row in enumerate(rows)
        ]
        return get_jobs()[job_name](
            spark,
            write_tables(
                tmp_path / job_name, **{table_name: records}, **other_tables or {}
            ),
            **options
        )

    return run_job


def test_settlement_overview(run):
    rows = [
        ("1", change, 2, "智能校园", "抵扣", timestamp)
        for change, timestamp in [(-150, MONDAY), (0, TUESDAY), (-25, WEDNESDAY)]
    ]
    columns = (
        "login_id point_change entry_type long_describe short_describe create_date"
    )
    result_df = run("settlement_overview", "point_ledger", columns, rows).select(
        "measure", "d03", "d04", "d05", "total"
    )
    zero_rows = [
        (name, None, 0, 0, 0)
        for name in ("consumption_number", "consumption_amount", "deduction_amount")
    ]
    spend_rows = [
        (name, None, Decimal("1.5"), 0, Decimal("1.75"))
        for name in ("top_up_amount", "elimination_amount")
    ]
    assert_same_rows(result_df, zero_rows + spend_rows)


def test_points_by_type(run):
    rows = [
        (1, 5, MONDAY),
        (1, -7, MONDAY),
        (1, 99, datetime(2018, 10, 11)),
        (2, None, MONDAY),
        (None, 1, MONDAY),
    ]
    totals_df = run(
        "points_by_type", "point_ledger", "specific_type point_change create_date", rows
    )
    assert tuples(totals_df) == [(1, -2), (2, 0)]


def test_daily_reason_counts_and_monthly_trend(run):
    march = datetime(2019, 3, 1)
    rows = [
        ("a: x", MONDAY),
        ("a", MONDAY),
        ("B:c:d", MONDAY),
        ("a:", TUESDAY),
        ("a", march),
        (None, MONDAY),
        ("a", None),
    ]
    table = "point_ledger", "short_describe create_date", rows
    daily_counts = [
        (MONDAY, "B", 1, 1, 1),
        (MONDAY, "a", 2, 3, 3),
        (TUESDAY, "a", 1, 3, 1),
        (march, "a", 1, 1, 1),
    ]
    assert tuples(run("daily_reason_counts", *table)) == [
        (timestamp.date(), *values) for timestamp, *values in daily_counts
    ]
    trends_df = run("monthly_entry_trend", *table, origin="2019-01-15")
    assert_same_rows(trends_df, [("B", 1, None, None, None), ("a", 2, -2, 5, 1)])


def test_weekday_counts_and_distances(run):
    table = (
        "point_ledger",
        "create_date",
        list(zip([MONDAY, MONDAY, TUESDAY, WEDNESDAY + 23 * HOUR, None])),
    )
    crosstab_df = run("weekday_hour_crosstab", *table).select(
        "weekday_no", "weekday_name", "h00", "h23"
    )
    assert tuples(crosstab_df) == [
        (0, "Mon", 2, None),
        (1, "Tue", 1, None),
        (2, "Wed", None, 1),
    ]
    assert_same_rows(
        run("weekday_profile_distances", *table),
        [(0, 1, 0.5), (0, 2, sqrt(2)), (1, 2, sqrt(1.25))],
    )


def test_activity_union_and_key_lookup(run):
    refunds = [
        {
            "order_id": order_id,
            "flow_number": login_id,
            "specific_type": 4,
            "order_status": "refunded",
        }
        for order_id, login_id in enumerate(["u", "u", "10000000000", None])
    ]
    rows = [("u", 4), ("u", 5), ("u ", 4), ("10000000000", 4), (None, 4)]
    table = (
        "point_ledger",
        "login_id specific_type",
        rows,
        {"app_orders": refunds, "coupon_uses": [{"login_id": "u"}]},
    )
    assert tuples(run("ledger_key_lookup", *table)) == [(0, "u", 4, None, None)]
    union_df = (
        run("activity_union", *table)
        .filter("login_id = 'u'")
        .select("origin", "copies")
    )
    assert tuples(union_df) == [("coupon", 1), ("ledger", 2), ("order", 2)]


def test_kernel_density(run):
    bandwidth = (4 / 6) ** 0.2
    endpoint_kernel_sum = sum(
        exp(-((distance / bandwidth) ** 2) / 2) for distance in (2, 4)
    ) / (bandwidth * sqrt(2 * pi))
    density_df = run(
        "kernel_density", "shoppers", "session_length", zip([1, 3, nan, None])
    ).filter("grid_no IN (0, 99)")
    assert_same_rows(
        density_df,
        [
            (0, -1, bandwidth, endpoint_kernel_sum, endpoint_kernel_sum / 2),
            (99, 5, bandwidth, endpoint_kernel_sum, endpoint_kernel_sum / 2),
        ],
    )


def test_box_stats(run):
    rows = [
        *((1, "f", spend) for spend in (-1, 2, 3, 4, 7.5, inf)),
        (1, None, 5),
        (2, "f", 5),
    ]
    stats_df = run("box_stats", "shoppers", "tier sex yearly_spend", rows)
    assert_same_rows(
        stats_df, [(1, "f", 5, 2, 3, 4, -1, 4, 1), (2, "f", 1, 5, 5, 5, 5, 5, 0)]
    )


def test_hexbin_counts_and_pairwise_bins(run):
    rows = [(0, 0, 3, 1), (25, 14, 3, 1), (0.25, 0.25, None, None), (1.1, 0.9, nan, 0)]
    table = "shoppers", "app_time membership_years site_time churned", rows
    assert tuples(run("hexbin_counts", *table)) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
        (50, 28, 1),
    ]
    bins_df = (
        run("pairwise_bins", *table).filter("measure_a = 'app_time'").drop("measure_a")
    )
    membership_bins = [
        ("membership_years", *cell)
        for cell in [(0, 0, 0, 1), (1, 0, 0, 1), (1, 9, 9, 1)]
    ]
    assert tuples(bins_df) == [
        *membership_bins,
        ("site_time", 1, 0, 0, 1),
        ("site_time", 1, 9, 0, 1),
    ]


def test_group_trend(run):
    points = {1: [(0, 0), (1, 2), (2, 1)], 2: [(1, 5), (2, 5)], 3: [(1, 1), (1, 2)]}
    rows = [(tier, "app", *point) for tier in points for point in points[tier]]
    trends_df = run(
        "group_trend",
        "shoppers",
        "tier signup_channel membership_years yearly_spend",
        rows,
    )
    assert_same_rows(
        trends_df.drop("signup_channel"),
        [(1, 3, 0.5, 0.5, 0.25), (2, 2, 0, 5, None), (3, 2, None, None, None)],
    )


def test_spend_by_job_title(run):
    rows = [
        ("Mischief", 1, 1, "app", "01/25"),
        ("Mischief", 3, 1, "app", "01/250"),
        ("", 3, 1, "web", None),
    ]
    table = (
        "shoppers",
        "job_title yearly_spend tier signup_channel card_expiry",
        [*rows, (None, nan, 1, "app", "25")],
    )
    assert_same_rows(
        run("group_mean_interval", *table),
        [("", 1, 3, None, None), ("Mischief", 2, 2, 0.04, 3.96)],
    )
    assert_same_rows(
        run("shopper_fact_sheet", *table), [(4, 7, 7 / 3, 1, 3, 2, 1, 2, 1)]
    )
    extremes_df = run("rows_at_extreme", *table)
    pivot_df = run("pivot_mean_spend", *table)
    assert tuples(extremes_df) == [
        ("max", 1, "Mischief", 3),
        ("max", 2, "", 3),
        ("min", 0, "Mischief", 1),
    ]
    assert tuples(pivot_df) == [
        ("", 1, None, None, None, 3),
        ("Mischief", 1, 2, None, None, None),
    ]


def test_correlation_matrix(run):
    rows = [(0, 0, 7, 1), (1, 2, 7, None), (2, 1, 7, nan), (None, 9, 7, 2)]
    correlations_df = run(
        "correlation_matrix", "shoppers", "age yearly_spend app_time site_time", rows
    )
    result_df = correlations_df.filter("column_a = 'age' AND pair_count > 0").drop(
        "column_a"
    )
    assert_same_rows(
        result_df,
        [
            ("age", 3, 1),
            ("yearly_spend", 3, 0.5),
            ("app_time", 3, None),
            ("site_time", 1, None),
        ],
    )


def test_table_profile(run):
    profile_df = run(
        "table_profile", "user_profiles", "sex", zip(["b", "B", "", "b", "B", None])
    )
    assert tuples(
        profile_df.filter("column_name IN ('sex', 'major', 'profile_id')")
    ) == [
        ("major", "string", 0, 6, 0, None, 0),
        ("profile_id", "bigint", 6, 0, 6, "0", 1),
        ("sex", "string", 5, 1, 3, "B", 2),
    ]


def test_missing_values(run):
    columns = "tier age card_expiry session_length app_time site_time membership_years"
    rows = [
        (1, 20, "", 1, 1, 1, 1),
        (1, 31, "", 1, 1, 1, 1),
        (1, nan, "", 1, 1, 1, 1),
        (2, None, None, 1, 1, 1, 1),
    ]
    retained_counts_df = run("drop_missing", "shoppers", columns, rows).filter(
        "column_name IN ('age', 'tier')"
    )
    assert tuples(retained_counts_df) == [
        *[
            ("complete_columns", "tier", 4, 4),
            ("complete_rows", "age", 2, 2),
            ("complete_rows", "tier", 2, 2),
        ],
        *[("threshold", "age", 3, 2), ("threshold", "tier", 3, 3)],
    ]
    imputed_df = run("median_age_fill", "shoppers", columns, rows).select(
        "shopper_id", "age", "age_imputed"
    )
    assert tuples(imputed_df) == [
        (0, 20, False),
        (1, 31, False),
        (2, 25.5, True),
        (3, None, True),
    ]
    patterns = tuples(run("missing_value_patterns", "shoppers", columns, rows))
    pattern_counts = sorted(
        ("age" in missing, "card_expiry" in missing, count)
        for missing, count in patterns
    )
    assert pattern_counts == [(False, False, 2), (True, False, 1), (True, True, 1)]


def test_clean_and_recode(run):
    rows = [
        (0, 130, None, 1, " 🙂\t ", "01/25"),
        (2, nan, 1, 4, None, "01/2x"),
        (inf, 30, 4, None, "", "01/2025"),
    ]
    assert tuples(
        run(
            "clean_and_recode",
            "shoppers",
            "app_time age site_time tier job_title card_expiry",
            rows,
        )
    ) == [
        (0, None, 100, 2.5, "gold", "🙂\t", 2, 25),
        (1, 2, None, 1, None, "unknown", 7, None),
        (2, None, 30, 4, None, "", 0, None),
    ]


def test_top_email_domains(run):
    emails = ["a@z", "b@z@y", "c@", "d@Z", "e@b", "f@a", "g@c", "none", None]
    expected = [(1, "z", 2), (2, "", 1), (3, "Z", 1), (4, "a", 1), (5, "b", 1)]
    assert (
        tuples(run("top_email_domains", "shoppers", "email", zip(emails))) == expected
    )


def test_confusion_matrix_and_classification_report(run):
    table = (
        "shoppers",
        "true_segment declared_segment",
        [(1, 1), (1, 1), (1, 2), (9, None)],
    )
    assert tuples(run("confusion_matrix", *table)) == [
        (1, 1, 2),
        (1, 2, 1),
        (2, 1, 0),
        (2, 2, 0),
    ]
    averages = [
        ("macro avg", 0.5, 1 / 3, 0.4, 3),
        ("weighted avg", 1, 2 / 3, 0.8, 3),
        ("accuracy", *[2 / 3] * 3, 3),
    ]
    assert_same_rows(
        run("classification_report", *table),
        [("1", 1, 2 / 3, 0.8, 3), ("2", 0, 0, 0, 0), *averages],
    )


def test_naive_bayes_log_odds(run):
    rows = [
        (0, "win unseen", "ham", 5),
        (10, "", "ham", 1),
        (3, "win", "spam", 5),
        (4, "hello", "ham", 1),
    ]
    table = (
        "reviews",
        "review_id review_text spam_label rating",
        [*rows, (6, "hello hello", "ham", 1)],
    )
    # Smoothed likelihoods of "win": 2/3 and 1/4 with L2-normalized rows, 2/3 and 1/5 with raw counts. Prior odds: 1/2.
    assert_same_rows(
        run("spam_filter", *table),
        [(0, "ham", log(4 / 3), "spam"), (10, "ham", log(0.5), "ham")],
    )
    empty_text_rows = [
        (10, weighting, 1, log(0.5), 1) for weighting in ("counts", "tfidf")
    ]
    nonempty_text_rows = [
        (0, "counts", 5, log(5 / 3), 5),
        (0, "tfidf", 5, log(4 / 3), 5),
    ]
    assert_same_rows(
        run("review_star_classifier", *table), nonempty_text_rows + empty_text_rows
    )


def test_text_statistics(run):
    rows = [
        ("x x", "ham"),
        ("X!🙂", "ham"),
        ("", "ham"),
        ("The x.", "ham"),
        ("x", "spam"),
        (None, "spam"),
    ]
    table = "reviews", "review_text spam_label", rows
    assert tuples(run("term_matrix_density", *table)) == [(5, 2, 4, 40)]
    expected_profiles = [
        ("ham", 4, 4, "", 1, 3, sqrt(6), 0, 3, 6),
        ("spam", 1, 1, "x", 1, 1, None, 1, 1, 1),
    ]
    assert_same_rows(run("text_length_profile", *table), expected_profiles)
    expected_bins = [
        ("ham", 0, 0, 3, 1),
        ("ham", 1, 3, 6, 3),
        ("spam", 0, 0.5, 1, 0),
        ("spam", 1, 1, 1.5, 1),
    ]
    assert_same_rows(run("text_length_histogram", *table, bins=2), expected_bins)


def test_review_vote_correlation(run):
    rows = [
        (1, 0, 9, None, "aa"),
        (1, 2, None, None, "aa"),
        (5, 3, 1, 4, "bb"),
        (2.5, 50, 50, 50, "c"),
    ]
    correlations_df = run(
        "review_vote_correlation",
        "reviews",
        "rating cool useful funny review_text",
        rows,
    )
    result_df = correlations_df.filter("measure_a = 'cool'").drop("measure_a")
    assert_same_rows(
        result_df, [("cool", 1), ("useful", -1), ("funny", None), ("text_length", None)]
    )


def test_title_statistics(run):
    rows = [
        (1, 1, "a", 1),
        (1, 2, "a", 3),
        (2, 1, "a", 5),
        (1, 3, "b", 4),
        (2, 3, "b", 2),
        (1, 4, "C", 5),
        (2, 4, "C", 5),
    ]
    table = "reviews", "user_id item_id title rating", [*rows, (3, 1, "a", 0)]
    assert tuples(run("title_rating_stats", *table)) == [
        ("C", 2, 5, 2),
        ("a", 3, 3, 1),
        ("b", 2, 3, 3),
    ]
    assert tuples(run("rating_sparsity", *table)) == [(7, 2, 4, 0.125)]
    similar_titles_df = run("similar_titles", *table, min_ratings=3)
    assert_same_rows(
        similar_titles_df, [("a", "a", 2, 1, 3, 1), ("a", "b", 2, -1, 2, None)]
    )
    bins_df = run("title_rating_histograms", *table, bins=2).select(
        "measure", "bin_end", "row_count"
    )
    assert tuples(bins_df) == [
        ("mean_rating", 4, 2),
        ("mean_rating", 5, 1),
        ("rating_count", 2.5, 2),
        ("rating_count", 3, 1),
    ]


def test_stock_series(run):
    days = [
        date(2018, 12, 28),
        date(2018, 12, 31),
        date(2019, 1, 2),
        date(2019, 1, 3),
        date(2019, 1, 9),
    ]
    quotes = [("A", day, "k", close) for day, close in zip(days, [1, 2, 0, 1, 2])]
    table = (
        "stock_prices",
        "ticker trade_date basket close_price",
        [*quotes, quotes[1], ("B", days[2], "k", 5)],
    )
    returns_df = run("daily_returns", *table).select(
        "ticker", "trade_date", "daily_return"
    )
    assert [row[2] for row in tuples(returns_df)] == [None, 1, -0.5, 1, None]
    expected_summary = [
        ("A", 2, 3, days[3], days[1], sqrt(0.75), sqrt(1.125)),
        ("B", 5, 0, None, None, None, None),
    ]
    assert_same_rows(run("return_risk_summary", *table), expected_summary)
    assert_same_rows(
        run("return_histograms", *table, bins=2),
        [("A", 0, -0.5, 0.25, 1), ("A", 1, 0.25, 1, 2)],
    )
    bands_df = run("bollinger_bands", *table, width=2).select(
        "middle_band", "upper_band", "lower_band"
    )
    assert_same_rows(
        bands_df, [(None, None, None)] * 2 + [(1.5, 1.5 + sqrt(2), 1.5 - sqrt(2))] * 3
    )


def test_basket_spreads_and_return_correlation(run):
    closes = {"A": [1, 2, 2], "B": [4, 4, 6], "C": [None, 3, None]}
    rows = [
        (ticker, date(2019, 1, day), "k", close)
        for ticker in closes
        for day, close in enumerate(closes[ticker], 1)
    ]
    table = (
        "stock_prices",
        "ticker trade_date basket close_price",
        [*rows, ("Z", date(2019, 1, 1), None, 1)],
    )
    spreads_df = run("series_spread", *table).select(
        "ticker", "trade_date", "lead_close", "spread"
    )
    assert [row[2:] for row in tuples(spreads_df)] == [
        (1, 3),
        (2, 2),
        (2, 4),
        (1, None),
        (2, 1),
        (2, None),
    ]
    # The basket's mean returns are 0.5 and 0.25: A correlates positively with them and B negatively.
    assert_same_rows(
        run("return_correlation", *table), [("k", "A", 2, 1), ("k", "B", 2, -1)]
    )
