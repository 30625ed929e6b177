from collections import defaultdict

import numpy as np
import pytest

from tallyloom.operators.bootstrap import bootstrap_intervals
from tallyloom.plans import ledger
from tallyloom.workspace import literal_table
from tests.support import final_plan, table_rows, tuples

STATISTICS = {"mean": np.mean, "std": np.std}


def test_intervals_match_numpy_bootstrap_and_are_independent_of_row_order(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(0, 1.5, 1_500),
        None: 1e12 + rng.integers(0, 5, 300),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    rows += [("equal", 0.1)] * 7 + [
        ("lone", 3.0),
        ("lone", float("nan")),
        ("lone", None),
        ("pair", 1.0),
        ("pair", 5.0),
    ]

    def compute_intervals(input_rows, **options):
        df = literal_table(spark, input_rows, "value string, count double")
        return bootstrap_intervals(
            df, "count", ["value"], **{"chunk_draws": 20_000} | options
        )

    actual = {
        (name, statistic): rest
        for name, statistic, *rest in tuples(compute_intervals(rows))
    }
    for name, values in groups.items():
        resamples = rng.choice(values, (4_000, len(values)))
        for statistic, stat_fn in STATISTICS.items():
            count, estimate, low, high = actual[name, statistic]
            assert (count, estimate) == (len(values), pytest.approx(stat_fn(values)))
            quantile_levels = [
                (stat_fn(resamples, axis=1) < bound).mean() for bound in (low, high)
            ]
            assert quantile_levels == pytest.approx([0.025, 0.975], abs=0.015)
    assert actual["equal", "mean"] == [7, 0.1, 0.1, 0.1] and actual["equal", "std"] == [
        7,
        0,
        0,
        0,
    ]
    assert actual["lone", "mean"] == [1, 3, 3, 3] and actual["pair", "mean"] == [
        2,
        3,
        1,
        5,
    ]
    assert (
        tuples(compute_intervals(rows[::-1]))
        == tuples(compute_intervals(rows))
        != tuples(compute_intervals(rows, seed=5))
    )
    *_, low, high = (
        compute_intervals(rows, level=0.5)
        .filter("value = 'skewed' AND statistic = 'mean'")
        .first()
    )
    assert actual["skewed", "mean"][2] < low < high < actual["skewed", "mean"][3]
    assert "collect_list" not in final_plan(compute_intervals(rows[:5]))


def test_daily_estimates_match_numpy_and_have_valid_bounds(spark, on_all_tables):
    def check(data_dir):
        changes_by_day = defaultdict(list)
        for entry in table_rows(data_dir, "point_ledger"):
            if entry["create_date"] and entry["point_change"] is not None:
                changes_by_day[entry["create_date"].date()].append(
                    entry["point_change"]
                )
        actual = tuples(ledger.bootstrap_intervals(spark, data_dir))
        assert len(actual) == 2 * len(changes_by_day)
        for day, statistic, count, estimate, low, high in actual:
            assert (count, estimate) == (
                len(changes_by_day[day]),
                pytest.approx(STATISTICS[statistic](changes_by_day[day])),
            )
            min_allowed, max_allowed = (
                (min(changes_by_day[day]), max(changes_by_day[day]))
                if statistic == "mean"
                else (0, np.ptp(changes_by_day[day]))
            )
            assert min_allowed <= low <= high <= max_allowed

    on_all_tables(check)
