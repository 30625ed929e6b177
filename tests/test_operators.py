import math
import re
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tallyloom.functions.points import format_plain_number
from tallyloom.operators import (
    distributions,
    joins,
    ordering,
    peers,
    quantiles,
    sampling,
    timeseries,
)
from tallyloom.operators.pages import PagedValues
from tallyloom.operators.parsing import with_json
from tallyloom.plans import ledger, members, models
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, final_plan, table_rows, tuples


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_format_plain_number_round_trips(spark, values):
    df = literal_table(
        spark,
        zip([*values, 5e-324, 1.7976931348623157e308, 1e7, 1e-3, -1.5e-7]),
        "x double",
    )
    for value, text in tuples(df.select("x", format_plain_number("x"))):
        assert re.fullmatch(r"-?\d+\.\d+", text) and float(text) == value


def test_json_must_be_one_complete_value(spark):
    # Synthetic inputs, including deliberately malformed JSON.
    valid = {
        ' {"a":"x"} ': "x",
        '{"a":1}': "1",
        '{"a":"x","a":"y"}': "y",
        '{"A":"x"}': None,
    }
    invalid = [
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}]}',
        '{"a":"x","b":[1,}',
        '{"b":NaN}',
        "[]",
        "null",
        "7",
        "",
        None,
    ]
    invalid += [
        '{"a":"y"}],"k":[1',
        '{"a":"x"}],"closed":true} junk',
        '{"a":"x"},"k":{}',
        '{"a":"x"}}} junk',
        '{}},"z":{"k":1',
    ]
    parsed_df = with_json(
        literal_table(spark, zip([*valid, *invalid]), "text string"),
        "text",
        "struct<a:string>",
        "value",
    )
    assert {
        row.text: row.value.a for row in parsed_df.collect() if row.value is not None
    } == valid


def test_json_type_mismatch_nulls_only_mismatched_value(spark):
    df = literal_table(
        spark, [('[7, {"a": 12, "b": "text"}, {"b": {"c": "x"}}]',)], "text string"
    )
    parsed_df = with_json(
        df, "text", "array<struct<a:string, b:struct<c:string>>>", "value"
    )
    assert parsed_df.first().value == [None, ("12", None), (None, ("x",))]


def test_json_with_duplicate_key_and_type_mismatch_is_not_malformed(spark):
    valid_json = '[1, {"a": 1, "a": 2, "b": {"c": "x"}}]'
    df = literal_table(
        spark,
        zip([valid_json, valid_json[:-1], valid_json + "]", valid_json + ',"k":2']),
        "text string",
    )
    parsed_df = with_json(
        df, "text", "array<struct<a:string, b:struct<c:string>>>", "value"
    ).dropna()
    assert [tuple(row) for row in parsed_df.collect()] == [
        (valid_json, [None, ("2", ("x",))])
    ]


@pytest.mark.parametrize(
    ("how", "match_nulls", "kinds"),
    [
        ("inner", False, {"both": 2}),
        ("left", False, {"both": 2, "left_only": 2}),
        ("right", False, {"both": 2, "right_only": 2}),
        ("full", False, {"both": 2, "left_only": 2, "right_only": 2}),
        ("full", True, {"both": 3, "left_only": 1, "right_only": 1}),
    ],
)
def test_join_with_indicator_respects_join_type(spark, how, match_nulls, kinds):
    left_df = literal_table(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a")], "k int, j string"
    )
    right_df = literal_table(
        spark, [(1, "a", 0), (2, "b", 0), (None, "a", 0)], "k int, j string, v int"
    )
    joined_df = joins.join_with_indicator(
        left_df, right_df, ["k", "j"], how, match_nulls=match_nulls
    )
    assert dict(tuples(joined_df.groupBy("match_kind").count())) == kinds


def test_missing_pairs_are_complete_over_many_pages(spark):
    existing_pairs = [
        (owner, value)
        for owner in range(4)
        for value in range(25)
        if (owner * value) % 3 == 0
    ]
    pages = PagedValues(spark.range(25).toDF("value"), page_size=4)
    dfs = spark.range(6).toDF("owner"), literal_table(
        spark, existing_pairs, "owner long, value long"
    )
    expected = {(owner, value) for owner in range(6) for value in range(25)} - set(
        existing_pairs
    )
    assert pages.page_count == 7
    assert_same_rows(pages.missing_pairs(*dfs), expected)
    expected_by_owner = [
        (owner, sorted(value for key, value in expected if key == owner))
        for owner in (1, 2, 4, 5)
    ]
    assert_same_rows(pages.missing_for(*dfs), expected_by_owner)


def test_local_table_is_broadcast_only_within_size_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("tallyloom.workspace.MAX_BROADCAST_KEYS", 5)
    for size in (5, 6):
        joined_df = joins.lookup_join(
            spark.range(9), literal_table(spark, zip(range(size)), "id long"), "id"
        )
        assert ("Broadcast" in final_plan(joined_df)) == (size == 5)


def test_row_positions_and_running_totals_span_partitions(spark, many_tasks):
    rows = [(None if n % 9 == 0 else "hot", n, n % 5) for n in range(300)]
    df = literal_table(spark, rows, "key string, n int, weight int").repartition(3)
    sliced_df = ordering.rows_between(df.select("n"), [desc("n")], 70, 230)
    assert_same_rows(
        sliced_df, [(299 - position, position) for position in range(70, 230)]
    )
    assert_same_rows(
        ordering.rows_between(df.select("n"), ["n"], 70),
        [(n, n) for n in range(70, 300)],
    )
    expected = []
    for key in (None, "hot"):
        group = [row for row in rows if row[0] == key]
        totals = list(accumulate(row[2] for row in group))
        expected += [(*row, total, totals[-1]) for row, total in zip(group, totals)]
    assert_same_rows(
        ordering.with_running_total(df, ["key"], ["n"], "weight", whole="weight"),
        expected,
    )


def test_describe_is_exact_for_large_values_with_small_variance(spark, many_tasks):
    values = 10**12 + np.random.default_rng(4).integers(0, 90, 501)
    rows = [
        *(("big", int(value)) for value in values),
        ("big", None),
        ("one", 5),
        ("none", None),
    ]
    assert_same_rows(
        quantiles.describe(
            literal_table(spark, rows, "key string, x bigint"), "x", ["key"]
        ),
        [
            (
                "big",
                501,
                values.mean(),
                values.std(ddof=1),
                values.std(),
                *np.percentile(values, [0, 25, 50, 75, 100]),
            ),
            ("one", 1, 5, None, 0, 5, 5, 5, 5, 5),
            ("none", 0, *[None] * 8),
        ],
    )


def test_approximate_quartiles_stay_within_error_bounds(spark, medium_dir):
    entries = pd.DataFrame(table_rows(medium_dir, "point_ledger")).dropna(
        subset=["create_date", "point_change"]
    )
    entries_by_day = dict(list(entries.groupby(entries.create_date.dt.date)))
    sketches = tuples(ledger.approximate_quartiles(spark, medium_dir))
    assert len(sketches) == len(entries_by_day)
    for day, count, minimum, *quartiles, maximum, logins in sketches:
        values = entries_by_day[day].point_change
        assert (count, minimum, maximum) == (len(values), values.min(), values.max())
        assert logins == pytest.approx(entries_by_day[day].login_id.nunique(), rel=0.03)
        for p, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < value).sum() <= (p + 0.005) * count + 1
            assert (values <= value).sum() >= (p - 0.005) * count - 1


def test_segmenting_time_series_preserves_window_results(spark):
    rng = np.random.default_rng(5)
    rows = [
        (name, date(1969, 1, 1) + timedelta(int(day)), float(rng.uniform(1, 9)))
        for name, gaps in (("dense", [1]), ("sparse", [1, 2, 40]))
        for day in rng.choice(gaps, 120).cumsum()
    ]
    series_args = (
        literal_table(spark, rows, "name string, day date, x double"),
        "name",
        "day",
        "x",
    )
    grouped = (
        pd.DataFrame(rows, columns=["name", "day", "x"]).groupby("name", sort=False).x
    )
    rolling_means = [grouped.rolling(3).mean(), grouped.rolling(25).mean()]
    expected = [
        (*row, *(None if math.isnan(x) else x for x in means))
        for row, *means in zip(rows, *rolling_means)
    ]
    assert_same_rows(
        timeseries.with_moving_averages(*series_args, [3, 25], segment_days=10),
        expected,
    )
    for operator in (timeseries.with_returns, timeseries.with_bollinger_bands):
        assert_same_rows(
            operator(*series_args, segment_days=30), tuples(operator(*series_args))
        )


def test_chunked_peer_correlations_match_pandas(spark):
    rng = np.random.default_rng(6)
    wide_pdf = pd.DataFrame(rng.normal(1e6, 1, (12, 23))).mask(
        rng.random((12, 23)) < 0.6
    )
    wide_pdf[0] = 0.1
    rows = [
        ("g", name, date(2019, 1, day + 1), value)
        for (day, name), value in wide_pdf.stack().items()
    ]
    df = literal_table(spark, rows * 2, "basket string, name int, day date, x double")
    overlap = wide_pdf.notna().T.astype(int) @ wide_pdf.notna()
    expected = (wide_pdf - wide_pdf.min()).corr().replace(np.nan, None)
    assert_same_rows(
        peers.peer_correlations(df, "basket", "name", "day", "x", chunk_size=5),
        [
            ("g", a, b, overlap[a][b], expected[a][b])
            for a in wide_pdf
            for b in wide_pdf
            if a < b and overlap[a][b]
        ],
    )


def test_constant_column_fills_middle_bin_and_has_no_density(spark):
    df = literal_table(
        spark, [(0.1, 1.0), (0.1, 2.0), (math.nan, 3.0)], "x double, y double"
    )
    expected = [
        (0, -0.4, -0.4 + 1 / 3, 0),
        (1, -0.4 + 1 / 3, -0.4 + 2 / 3, 2),
        (2, -0.4 + 2 / 3, 0.6, 0),
    ]
    assert_same_rows(distributions.histogram(df, "x", 3), expected)
    assert distributions.density_curve(df, "x").count() == 0
    assert distributions.density_surface(df, "x", "y").count() == 0


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_density_surface_approximates_exact_kde(spark, request, data):
    data = request.getfixturevalue(data)
    points = pd.DataFrame(table_rows(data, "shoppers"))[["age", "site_time"]].to_numpy()
    points = points[np.isfinite(points).all(axis=1)]
    grid = np.linspace(points.min(0), points.max(0), 50)
    bandwidths = points.std(0, ddof=1) * len(points) ** (-1 / 6)
    kernels = np.exp(-0.5 * ((grid[:, None] - points) / bandwidths) ** 2) / (
        bandwidths * math.sqrt(2 * math.pi)
    )
    exact = kernels[..., 0] @ kernels[..., 1].T / len(points)
    surface = np.array(tuples(members.kernel_density_2d(spark, data))).reshape(
        50, 50, 5
    )
    assert np.allclose(surface[:, 0, 2], grid[:, 0]) and np.allclose(
        surface[0, :, 3], grid[:, 1]
    )
    assert np.abs(surface[..., 4] - exact).max() <= 0.005 * exact.max()


def test_density_is_estimated_per_facet(spark):
    rows = [
        (facet, float(n * n % 17) * scale)
        for facet, scale in (("a", 1), (None, 9))
        for n in range(40)
    ]
    df = literal_table(spark, rows, "facet string, x double")
    faceted_df = (
        distributions.density_curve(df, "x", ["facet"])
        .filter("facet IS NULL")
        .drop("facet")
    )
    assert_same_rows(
        faceted_df, tuples(distributions.density_curve(df.filter("facet IS NULL"), "x"))
    )


def test_samples_have_expected_size_and_are_independent_of_partitioning(spark):
    df = spark.range(20_000)
    cases = (
        (sampling.sample_fraction, 0.1, 2000, 200),
        (sampling.sample_size, 1000, 1000, 0),
    )
    for sampler, amount, expected_size, tolerance in cases:
        sample = tuples(sampler(df, "id", amount, 1))
        assert abs(sum(count for _, count in sample) - expected_size) <= tolerance
        assert abs(
            sum(count for key, count in sample if key < 10_000) - expected_size / 2
        ) < 3 * math.sqrt(expected_size)
        assert (
            sample
            == tuples(sampler(df.repartition(7), "id", amount, 1))
            != tuples(sampler(df, "id", amount, 2))
        )


def test_sample_size_can_exceed_row_count(spark, empty_dir):
    counts = [
        count
        for _, count in tuples(sampling.sample_size(spark.range(4), "id", 1000, 1))
    ]
    assert sum(counts) == 1000 and all(200 < count < 300 for count in counts)
    assert (
        sum(
            count
            for _, count in tuples(
                sampling.sample_size(spark.range(900), "id", 25_000, 1)
            )
        )
        == 25_000
    )
    assert ledger.sample_with_replacement(spark, empty_dir).count() == 0


def test_train_test_split_respects_fraction_and_seed(spark, medium_dir):
    def get_test_ids(**options):
        return {
            key
            for key, split in tuples(
                models.train_test_split(spark, medium_dir, **options)
            )
            if split == "test"
        }

    assert abs(len(get_test_ids()) - 600) < 4 * math.sqrt(0.21 * 2000)
    assert get_test_ids(test_share=0.1) < get_test_ids() != get_test_ids(seed=5)
