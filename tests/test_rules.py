"""Tests that user-defined rules produce the same results as the built-in rules."""

import math
from itertools import count, islice

import numpy as np
import pyarrow as pa

from tallyloom.operators.quantiles import exact_quantile
from tallyloom.operators.rules import (
    GeneratorRule,
    MergeableEstimator,
    OrderStatisticEstimator,
    WholeGroupEstimator,
    estimate_groups,
    expand_rows,
    scalar_rule,
    vectorised_rule,
)
from tallyloom.plans import ledger, members, reviews
from tests.support import assert_same_rows, final_plan


def test_custom_vectorised_and_scalar_rules_match_builtin(spark, odd_dir):
    def impute_age(member):
        has_age = member.age is not None and math.isfinite(member.age)
        return (
            member.age if has_age else {1: 37.0, 2: 29.0}.get(member.tier, 24.0)
        ), not has_age

    rules = {
        "title_rule": vectorised_rule(
            lambda titles: titles.str.lower().str.contains("chief"), "boolean"
        ),
        "row_rule": scalar_rule(impute_age, "filled_age double, age_imputed boolean"),
    }
    expected = members.apply_row_functions(spark, odd_dir).toArrow()
    assert_same_rows(members.apply_row_functions(spark, odd_dir, **rules), expected)


def test_custom_flat_map_rule_matches_builtin(spark, odd_dir):
    rule = scalar_rule(
        lambda review: [
            (review.review_id, *word)
            for word in enumerate(review.review_text.split(), 1)
        ],
        "array<struct<review_id:bigint, word_no:int, word:string>>",
    )
    expected = reviews.flat_map_words(spark, odd_dir).toArrow()
    assert_same_rows(reviews.flat_map_words(spark, odd_dir, rule=rule), expected)


def test_generator_rule_matches_builtin_and_prunes_columns(spark, odd_dir):
    def tokenize(review):
        for word_no, word in enumerate(review.review_text.split(), 1):
            yield review.review_id, word_no, word

    rule = GeneratorRule(
        tokenize,
        "review_id bigint, word_no int, word string",
        ["review_id", "review_text"],
    )
    result_df = reviews.flat_map_words(spark, odd_dir, rule=rule)
    assert_same_rows(result_df, reviews.flat_map_words(spark, odd_dir).toArrow())
    assert "ReadSchema: struct<review_id:bigint,review_text:string>" in final_plan(
        result_df
    )


def test_generator_rule_expands_one_row_to_millions_via_tuples_dicts_and_batches(spark):
    def generate_rows(row):
        yield from ((n, None) for n in range(2_000_000))
        yield {"note": "between"}
        yield from (
            pa.record_batch({"n": np.ones(100_000, int), "note": pa.nulls(100_000)})
            for _ in range(100)
        )

    rule = GeneratorRule(
        lambda row: generate_rows(row) if row.id == 1 else None, "n int, note string"
    )
    totals_df = expand_rows(spark.range(3), rule).selectExpr(
        "count(*)", "sum(n)", "max(note)"
    )
    assert_same_rows(
        totals_df, [(12_000_001, sum(range(2_000_000)) + 10_000_000, "between")]
    )


def test_infinite_generator_is_consumed_lazily_in_bounded_batches():
    row_counter = count()
    rule = GeneratorRule(
        lambda row: (("x" * 10_000,) for _ in row_counter), "text string"
    )
    batches = list(
        islice(
            rule.expand(
                [pa.record_batch({"id": [1]})], pa.struct({"text": pa.string()})
            ),
            5,
        )
    )
    assert (
        next(row_counter) == sum(map(len, batches))
        and max(batch.nbytes for batch in batches) < 4 << 20
    )


def test_custom_estimators_match_builtin_on_skewed_logins(spark, odd_dir, many_tasks):
    stddev_estimator = MergeableEstimator(
        summarise=lambda values: [
            sum(value**power for value in values.tolist()) for power in range(3)
        ],
        merge=lambda left, right: [a + b for a, b in zip(left, right)],
        finish=lambda sums: math.sqrt(sums[0] * sums[2] - sums[1] ** 2) / sums[0],
    )
    expected = ledger.apply_group_estimator(spark, odd_dir).toArrow()
    for estimator in (
        stddev_estimator,
        WholeGroupEstimator(lambda values, counts: np.repeat(values, counts).std()),
    ):
        assert_same_rows(
            ledger.apply_group_estimator(spark, odd_dir, estimator=estimator), expected
        )


def test_estimator_receives_large_group_as_value_counts(spark):
    df = spark.range(12_000_000).selectExpr(
        "'kiosk' AS login", "least(id % 4, 2) AS value"
    )
    mode_estimator = WholeGroupEstimator(
        lambda values, counts: values[counts.argmax()] + len(values) / 10
    )
    assert_same_rows(
        estimate_groups(df, ["login"], "value", mode_estimator),
        [("kiosk", 12_000_000, 2.3)],
    )


def test_estimator_receives_complete_writable_arrays_for_small_and_large_groups(spark):
    def validate_and_sum(values, counts):
        assert (np.diff(values) > 0).all() and type(values) is np.ndarray
        values *= counts
        counts[:] = 0
        return values.sum()

    login_expr = "CASE WHEN id < 10 THEN 'a' WHEN id < 20 THEN 'z' WHEN id >= 30 THEN 'kiosk' END AS login"
    df = spark.range(1_500_000).selectExpr(login_expr, "id AS value")
    result_df = estimate_groups(
        df, ["login"], "value", WholeGroupEstimator(validate_and_sum)
    )
    expected = [
        ("a", 10, 45),
        ("z", 10, 145),
        (None, 10, 245),
        ("kiosk", 1_499_970, sum(range(30, 1_500_000))),
    ]
    assert_same_rows(result_df, expected, tolerance=0)
    assert "collect_list" not in final_plan(result_df)


def test_order_statistics_are_exact_across_partitions(spark, many_tasks):
    df = spark.range(9_000).selectExpr(
        "IF(id < 6, NULL, 'kiosk') AS value", "id * id AS amount"
    )
    squares = np.arange(9_000) ** 2
    p90_estimator = OrderStatisticEstimator(exact_quantile(0.9))
    p90 = estimate_groups(df, ["value"], "amount", p90_estimator)
    assert_same_rows(
        p90,
        [
            (None, 6, np.quantile(squares[:6], 0.9)),
            ("kiosk", 8_994, np.quantile(squares[6:], 0.9)),
        ],
    )
    assert "collect_list" not in final_plan(p90)
    assert_same_rows(
        estimate_groups(df, [], "amount", p90_estimator),
        [(9_000, np.quantile(squares, 0.9))],
    )
