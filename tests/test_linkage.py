import math
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tallyloom.plans import stocks
from tests.support import assert_same_rows, table_rows, write_tables


def reference_linkage_trees(quotes):
    """Yield each basket's average-linkage merges, recomputing cluster distances from correlation profiles at each step."""
    baskets = defaultdict(lambda: defaultdict(dict))
    for quote in quotes:
        if quote["basket"] is not None and 0 < (quote["close_price"] or 0) < math.inf:
            baskets[quote["basket"]][quote["ticker"]][quote["trade_date"]] = quote[
                "close_price"
            ]

    def correlation(left, right):
        x, y = (
            [closes[day] for day in sorted(left.keys() & right.keys())]
            for closes in (left, right)
        )
        return (
            1
            if left is right
            else np.corrcoef(x, y)[0, 1] if min(len(set(x)), len(set(y))) > 1 else 0
        )

    for basket, closes in baskets.items():
        tickers = sorted(closes)
        profiles = np.array(
            [[correlation(closes[a], closes[b]) for b in tickers] for a in tickers]
        )
        distance_matrix = np.linalg.norm(profiles[:, None] - profiles, axis=2)
        clusters = {ticker: [i] for i, ticker in enumerate(tickers)}
        for merge_no in range(1, len(tickers)):
            distances = {
                (a, b): distance_matrix[np.ix_(clusters[a], clusters[b])].mean()
                for a, b in combinations(clusters, 2)
            }
            a, b = min(distances, key=lambda pair: (round(distances[pair], 9), pair))
            clusters[a] += clusters.pop(b)
            yield basket, merge_no, a, b, distances[a, b], len(clusters[a])


def test_linkage_trees_match_reference(spark, on_all_tables):
    def check(data_dir):
        assert_same_rows(
            stocks.ticker_cluster_tree(spark, data_dir),
            reference_linkage_trees(table_rows(data_dir, "stock_prices")),
        )

    on_all_tables(check)


@pytest.mark.parametrize("task_members", [256, 8])
def test_basket_exceeding_task_limit_matches_reference_including_ties(
    spark, tmp_path, task_members
):
    series = dict(enumerate(np.random.default_rng(3).uniform(1, 9, (20, 12)).tolist()))
    series |= {
        "twin": series[0],
        "triplet": series[0],
        "flat": [2.0] * 12,
        "ｚ": [3.0],
        "🙂": [None] * 12 + [1.0, 2.0],
    }
    quotes = [
        {
            "basket": basket,
            "ticker": f"{basket}{name}",
            "trade_date": date(2019, 1, day),
            "close_price": close,
        }
        for basket, size in (("large", 25), ("small", 3), ("lone", 1))
        for name in list(series)[:size]
        for day, close in enumerate(series[name], 1)
    ]
    data_dir = write_tables(tmp_path, stock_prices=quotes * 2)
    assert_same_rows(
        stocks.ticker_cluster_tree(spark, data_dir, task_members=task_members),
        reference_linkage_trees(quotes),
    )
