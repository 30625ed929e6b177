"""Mix sources to target weights by upsampling and downsampling documents, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.numeric import explode_range, ratio_or_zero, uniform_hash
from tallyloom.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    text_or_empty,
    unique_column_name,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import with_running_total
from tallyloom.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def token_count() -> Column:
    """Count the whitespace-separated tokens in ``text``, returning 0 for null."""
    return regexp_count(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN)).cast("bigint")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    rank_input = sources.withColumns({"unnamed": col("source").isNull(), "one": lit(1)})
    ranked = with_running_total(rank_input, [], ["unnamed", "source"], "one")
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("running_total") - 1) % len(weights),
    )
    return materialize(ranked.select(*sources.columns, weight.alias("weight")))


def _solve_tokens_per_weight(sources: DataFrame, budget: Column, cap: Column) -> float:
    """Find the scale at which the targets ``min(cap, scale * weight)`` exhaust the budget or are all capped.

    Each iteration redistributes the budget left by capped sources, using a single aggregation over one row per source.
    """
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining_budget = budget - F.sum(when(is_capped, cap).otherwise(0))
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return scale
        scale = next_scale


def compute_source_rates(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_rate: float = 4.0
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` in tokens, ``weight``, ``target`` and sampling ``rate``.

    A budget of ``total_share`` times the total token count is allocated by weight. Each source is capped at
    ``max_rate`` times its size, and the excess is redistributed to the others. ``weights`` is either a mapping by source
    name, where omitted sources get weight 0, or a list assigned round-robin to the sources in name order, nulls last.
    Null is treated as a regular source, and a source without tokens has rate 0. Empty input yields no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_rate) < 0:
        raise ValueError(
            "Give at least one weight; weights, share and rate cannot be negative"
        )
    source_sizes = materialize(
        docs.groupBy("source").agg(F.sum(token_count()).alias("source_size"))
    )
    sources = _with_weights(source_sizes, weights)
    cap = col("source_size") * float(max_rate)
    tokens_per_weight = _solve_tokens_per_weight(
        sources, F.sum("source_size") * float(total_share), cap
    )
    target = least(cap, col("weight") * tokens_per_weight)
    rate = least(ratio_or_zero(target, "source_size"), lit(float(max_rate)))
    return sources.withColumns({"target": target, "rate": rate})


def _with_sampling_plan(
    docs: DataFrame, rates: DataFrame, seed: int, plan_column: str
) -> DataFrame:
    """Add a struct with the source's size, target and rate, and the row's ``copies``: the stochastically rounded rate."""
    join_key = unique_column_name(docs, "source_key")
    plans = rates.select(
        struct("source").alias(join_key),
        struct("source_size", "target", "rate").alias(plan_column),
    )
    rate = col(plan_column)["rate"]
    copies = floor(rate) + (
        uniform_hash(seed, "doc_id", "text") < rate - floor(rate)
    ).cast("bigint")
    with_plan = lookup_join(
        docs.withColumn(join_key, struct("source")), plans, join_key
    ).drop(join_key)
    return with_plan.withColumn(
        plan_column, col(plan_column).withField("copies", copies)
    )


def plan_copies(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, source statistics and the number of ``copies`` ``mix_sources`` emits."""
    with_plan = _with_sampling_plan(
        docs.select("doc_id", "text", "source"), rates, seed, "plan"
    )
    return with_plan.select("doc_id", token_count().alias("size"), "plan.*")


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of the seed, id and text, including nulls, so reruns and duplicate rows get the same result.
    ``copy_no`` numbers the copies from 0 and overwrites any input column of that name. Rows are never grouped by
    source, and empty input yields no rows.
    """
    plan_column = unique_column_name(docs, "plan")
    sampled = _with_sampling_plan(docs, rates, seed, plan_column).filter(
        col(plan_column)["copies"] > 0
    )
    return sampled.withColumn(
        "copy_no", explode_range(col(plan_column)["copies"])
    ).drop(plan_column)
