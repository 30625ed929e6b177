"""URL filtering with association rules mined by FP-growth from the tokens of labelled URLs."""

import json
import math
import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    crc32,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import WORD_PATTERN, sample_training_rows
from tallyloom.workspace import Scratch

ALLOW, BLOCK = "allow", "block"

TokenSet = tuple[str, ...]

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_SITE_PREFIX = "site:"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ManualRule(NamedTuple):
    """A manual allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    """A rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching training URLs labelled as blocked; ``confidence`` is their fraction of all
    matching training URLs.
    """

    tokens: TokenSet
    support: int
    confidence: float


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Extract the host (ASCII lower-cased), path and query. All are empty if the URL is null or has no ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, _UPPER, _UPPER.lower()), path, query


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct non-numeric tokens, prefixed by component, e.g. ``host:casino`` or ``path:en``."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = F.filter(
            regexp_extract_all(lower(part), lit(WORD_PATTERN), 0),
            lambda word: word.rlike(r"\D"),
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(*map(tokenize, ("host:", "path:", "query:"), url_parts(url)))
    )


def match_token_sets(token_sets: Sequence[Sequence[str]], tokens: Column) -> Column:
    """Return the indices of the token sets that are subsets of ``tokens``, in ascending order.

    An inverted index buckets each set by the hash of its least frequent token, so each URL is checked against only a
    few candidates. The index is embedded in the query plan as a literal.
    """
    freqs = Counter(token for members in token_sets for token in members)
    n_buckets = 2 * len(token_sets) + 1
    buckets = [[] for _ in range(n_buckets)]
    for i, members in enumerate(token_sets):
        buckets[zlib.crc32(min(members, key=freqs.get).encode()) % n_buckets].append(
            {"number": i, "members": members}
        )
    index = from_json(
        lit(json.dumps(buckets)),
        "array<array<struct<number:int, members:array<string>>>>",
    )

    def find_subsets(basket: Column) -> Column:
        hits = flatten(
            transform(
                basket, lambda token: get(index, (crc32(token) % n_buckets).cast("int"))
            )
        )
        matches = F.filter(
            hits,
            lambda hit: forall(
                hit["members"], lambda token: array_contains(basket, token)
            ),
        )
        return sort_array(array_distinct(matches["number"]))

    # Bind the tokens to a lambda argument so they are evaluated once, however often they are referenced.
    return transform(array(tokens), find_subsets)[0]


class _RuleMiner:
    """Mines minimal token sets that meet the confidence threshold.

    Expects a materialised DataFrame with ``basket_no``, ``host``, ``tokens`` and ``blocked`` columns.
    """

    def __init__(self, baskets: DataFrame, min_support: float, min_confidence: float):
        self.baskets = baskets
        self.min_confidence = min_confidence
        self.n_blocked = baskets.filter("blocked").count()
        self.min_count = max(2, math.ceil(min_support * self.n_blocked))
        self.counts: dict[TokenSet, tuple[int, int]] = {}

    def rules(self, basket_tokens: int) -> list[MinedRule]:
        if weak_tokens := self._weak_tokens():
            items = array_intersect(split(lit(" ".join(weak_tokens)), " "), "tokens")
            blocked = self.baskets.filter("blocked").select(items.alias("items"))
            self._count(
                self._frequent_sets(
                    blocked.select(F.slice("items", 1, basket_tokens).alias("items"))
                )
            )
            if not blocked.filter(size("items") > basket_tokens).isEmpty():
                self._complete(blocked)
        return self._pruned()[0]

    def confined(self, rules: list[MinedRule], min_hosts: int) -> list[MinedRule]:
        """Return the rules, restricting any seen on fewer than ``min_hosts`` hosts to the hosts where they hold."""
        rule_no = explode(
            match_token_sets([rule.tokens for rule in rules], col("tokens"))
        ).alias("rule_no")
        host_stats = self.baskets.select("host", "blocked", rule_no).groupBy(
            "rule_no", "host"
        )
        host_stats = (
            host_stats.agg(count_if("blocked").alias("support"), F.count("*"))
            .filter("support > 0")
            .collect()
        )
        host_counts = Counter(row["rule_no"] for row in host_stats)
        return [
            rules[rule_idx]
            for rule_idx, count in host_counts.items()
            if count >= min_hosts
        ] + [
            MinedRule(
                (*rules[rule_idx].tokens, _SITE_PREFIX + host),
                support,
                support / coverage,
            )
            for rule_idx, host, support, coverage in host_stats
            if host_counts[rule_idx] < min_hosts
            and support >= max(self.min_count, self.min_confidence * coverage)
        ]

    def _weak_tokens(self) -> list[str]:
        """Count single tokens and return the frequent ones below ``min_confidence``, highest confidence first."""
        tokens = self.baskets.select(
            "basket_no", "blocked", explode("tokens").alias("token")
        )
        aggs = (
            count_if("blocked").alias("support"),
            F.count("*"),
            bit_xor(xxhash64("basket_no")),
        )
        frequent = (
            tokens.groupBy("token").agg(*aggs).filter(col("support") >= self.min_count)
        )
        weak_by_digest = {}
        for token, support, coverage, urls_digest in sorted(frequent.collect()):
            if urls_digest not in weak_by_digest:
                self.counts[(token,)] = support, coverage
                if support < self.min_confidence * coverage:
                    weak_by_digest[urls_digest] = -support / coverage, token
        return [token for _, token in sorted(weak_by_digest.values())]

    def _frequent_sets(self, blocked: DataFrame) -> set[TokenSet]:
        itemsets = (
            FPGrowth(minSupport=(self.min_count - 0.5) / self.n_blocked)
            .fit(blocked)
            .freqItemsets
        )
        return {tuple(sorted(row["items"])) for row in itemsets.collect()}

    def _count(self, itemsets: set[TokenSet]) -> None:
        """Record the blocked and total URL counts of each itemset that has not been counted yet."""
        if new := sorted(itemsets - self.counts.keys()):
            matches = self.baskets.select(
                "blocked", explode(match_token_sets(new, col("tokens"))).alias("set_no")
            )
            set_counts = matches.groupBy("set_no").agg(
                count_if("blocked"), F.count("*")
            )
            self.counts |= {
                new[set_no]: (support, coverage)
                for set_no, support, coverage in set_counts.collect()
            }

    def _complete(self, blocked: DataFrame) -> None:
        """Extend each candidate itemset with co-occurring tokens until no new candidates remain."""
        extended = set()
        while candidates := sorted(self._pruned()[1] - extended):
            extended.update(candidates)
            matches = blocked.select(
                "items",
                explode(match_token_sets(candidates, col("items"))).alias("stem_no"),
            )
            counts = (
                matches.select("stem_no", explode("items").alias("token"))
                .groupBy("stem_no", "token")
                .count()
            )
            frequent = counts.filter(col("count") >= self.min_count).collect()
            self._count(
                {
                    tuple(sorted({*candidates[candidate_idx], token}))
                    for candidate_idx, token, _ in frequent
                }
            )

    def _pruned(self) -> tuple[list[MinedRule], set[TokenSet]]:
        """Split the counted itemsets into rules and candidates that could become rules with another token.

        An itemset is pruned if it contains a smaller rule, or a token whose removal leaves its coverage unchanged.
        """
        rules, candidates = [], set()
        for tokens in sorted(self.counts, key=len):
            support, coverage = self.counts[tokens]
            subsets = filter(None, combinations(tokens, len(tokens) - 1))
            if all(
                subset in candidates and self.counts[subset][1] > coverage
                for subset in subsets
            ):
                if support >= self.min_confidence * coverage:
                    rules.append(MinedRule(tokens, support, support / coverage))
                else:
                    candidates.add(tokens)
        return rules, candidates


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_hosts: int = 1,
    basket_tokens: int = 8,
    training_bytes: int = 16 << 20,
) -> list[MinedRule]:
    """Mine rules from ``url`` and boolean ``blocked`` columns, highest confidence first. Rows with nulls are ignored.

    Each rule covers at least a ``min_support`` fraction of the blocked URLs (minimum two), meets ``min_confidence``
    and contains no smaller rule. In multi-token rules, tokens that occur in exactly the same URLs are represented by
    the alphabetically first one. A rule whose blocked URLs span fewer than ``min_hosts`` hosts is restricted to those
    hosts with a ``site:`` token.

    ``training_bytes`` caps the URL sample. FP-growth enumerates every token subset of a frequent URL, so it receives
    only the ``basket_tokens`` highest-confidence tokens per URL. Its itemsets are then extended with the remaining
    tokens, so this limit does not affect the result.
    """
    rows = labelled_urls.select(
        col("url").alias("text"), col("blocked").cast("boolean")
    ).dropna()
    sample = sample_training_rows(rows, training_bytes, lit(0))
    with Scratch() as scratch:
        basket_no = monotonically_increasing_id().alias("basket_no")
        host = url_parts(col("text"))[0].alias("host")
        tokens = url_tokens(col("text")).alias("tokens")
        baskets = scratch.table(sample.select(basket_no, host, tokens, "blocked"))
        miner = _RuleMiner(baskets, min_support, min_confidence)
        rules = miner.rules(basket_tokens)
        rules = miner.confined(rules, min_hosts) if min_hosts > 1 else rules
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def match_manual_rule(
    manual_rules: Sequence[ManualRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties resolve to the first rule."""
    schema = "struct<name:string,verdict:string>"
    cases = []
    for rule in sorted(manual_rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        cases.append(
            when(
                is_match,
                struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(schema),
            )
        )
    return coalesce(*cases, lit(None).cast(schema))


def classify_urls(
    pages: DataFrame,
    mined_rules: Sequence[MinedRule],
    manual_rules: Sequence[ManualRule] = (),
) -> DataFrame:
    """Return each row's ``page_id`` with the ``host``, ``path`` and ``verdict`` of its ``url``, without a shuffle.

    The longest matching manual rule (``rule``) takes precedence. Otherwise the URL is blocked if a mined rule matches;
    ``mined_rule`` holds the first match. All other URLs are allowed, including nulls and those without ``://``.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    host, path, _ = url_parts(col("url"))
    tokens = array_append(url_tokens(col("url")), concat(lit(_SITE_PREFIX), host))
    first_match = get(
        match_token_sets([rule.tokens for rule in mined_rules], tokens), 0
    )
    mined_rule = get(
        split(lit("\n".join(" ".join(rule.tokens) for rule in mined_rules)), "\n"),
        first_match,
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        mined_rule.alias("mined_rule"),
    )
    rule = match_manual_rule(manual_rules, col("host"), col("path"))
    verdict = coalesce(
        rule["verdict"], when(col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return parsed.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "mined_rule",
    )
