"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
import re
import zlib
from itertools import combinations

import pytest

from tallyloom.llm import reports
from tallyloom.llm.url_rules import (
    ALLOW,
    BLOCK,
    ManualRule,
    MinedRule,
    classify_urls,
    mine_rules,
)
from tallyloom.workspace import literal_table
from tests.llm.support import (
    random_words,
    is_jvm_only,
    with_clashing_columns,
    write_corpus,
)
from tests.support import table_rows, tuples

LABELLED_SCHEMA = "url string, blocked boolean"
PAGE_SCHEMA = "page_id bigint, url string"
HOSTS = ["casino", "free", "news", "shop"]
PATHS = ["prize", "recipes", "sport"]


def examples(seed, count):
    """Yield ``(url, tokens, blocked)``, blocking URLs with ``host:casino`` or both ``host:free`` and ``path:prize``."""
    rng = random.Random(seed)
    for n in range(count):
        hosts, path = rng.sample(HOSTS, 2), rng.choice(PATHS)
        tokens = {*(f"host:{host}" for host in hosts), "host:example", f"path:{path}"}
        blocked = "casino" in hosts or ("free" in hosts and path == "prize")
        yield f"https://{'-'.join(hosts).upper()}.example/{path}/{n}", tokens, blocked


def brute_force_rules(rows, min_support, min_confidence):
    rules = []
    vocabulary = sorted(set().union(*(tokens for _, tokens, _ in rows)))
    min_count = max(2, min_support * sum(label for *_, label in rows))
    for itemset in (
        itemset
        for size in range(len(vocabulary))
        for itemset in combinations(vocabulary, size + 1)
    ):
        labels = [label for _, tokens, label in rows if tokens.issuperset(itemset)]
        meets_thresholds = sum(labels) >= max(min_count, min_confidence * len(labels))
        if meets_thresholds and not any(
            set(rule.tokens) < set(itemset) for rule in rules
        ):
            rules.append(MinedRule(itemset, sum(labels), sum(labels) / len(labels)))
    return sorted(rules)


def test_mines_minimal_itemsets_meeting_support_and_confidence(spark):
    rows = [
        (url, tokens, blocked != (n % 40 == 0))
        for n, (url, tokens, blocked) in enumerate(examples(1, 400))
    ]
    labelled_df = literal_table(
        spark,
        [*((url, label) for url, _, label in rows), (None, True), ("a://b", None)],
        LABELLED_SCHEMA,
    )
    mined_rules = mine_rules(
        with_clashing_columns(labelled_df), min_support=0.05, min_confidence=0.9
    )
    assert sorted(mined_rules) == brute_force_rules(rows, 0.05, 0.9)
    assert {rule.tokens for rule in mined_rules} == {
        ("host:casino",),
        ("host:free", "path:prize"),
    }

    held_out_rows = list(examples(2, 100))
    verdicts = classify_urls(
        literal_table(spark, enumerate(url for url, *_ in held_out_rows), PAGE_SCHEMA),
        mined_rules,
    )
    assert [row[4] == BLOCK for row in tuples(verdicts)] == [
        blocked for *_, blocked in held_out_rows
    ]


@pytest.mark.parametrize("basket_tokens", [2, 11])
def test_mines_all_rules_regardless_of_basket_token_limit(spark, basket_tokens):
    rng, rows = random.Random(3), []
    for _ in range(300):
        words = rng.sample("abcdefghijk", rng.randint(3, 10))
        blocked = {*"abc"} <= {*words} or {*"defg"} <= {*words}
        rows.append(
            ("x:///" + "/".join(words), {f"path:{word}" for word in words}, blocked)
        )
    labelled_df = literal_table(
        spark, [(url, label) for url, _, label in rows], LABELLED_SCHEMA
    )
    mined_rules = mine_rules(labelled_df, min_support=0.1, basket_tokens=basket_tokens)
    assert sorted(mined_rules) == brute_force_rules(rows, 0.1, 0.95)
    assert ("path:d", "path:e", "path:f", "path:g") in {
        rule.tokens for rule in mined_rules
    }


def test_many_shared_tokens_do_not_cause_itemset_explosion(spark):
    words = random_words(0, 5_000)
    path = "/".join(words)
    allowed_rows = [("http://good.example/", False)]
    mined_rules = mine_rules(
        literal_table(
            spark,
            [(f"http://bad.example/{path}", True)] * 3 + allowed_rows,
            LABELLED_SCHEMA,
        )
    )
    assert mined_rules == [
        MinedRule((token,), 3, 1)
        for token in sorted({"host:bad", *(f"path:{word}" for word in words)})
    ]

    allowed_rows = [
        (f"http://good.example/{path}", False),
        ("http://bad.example/", False),
    ]
    mined_rules = mine_rules(
        literal_table(
            spark,
            [(f"http://bad.example/{path}", True)] * 3 + allowed_rows,
            LABELLED_SCHEMA,
        )
    )
    assert mined_rules == [MinedRule(("host:bad", f"path:{min(words)}"), 3, 1)]


def test_longest_manual_rule_overrides_mined_rules_and_edge_case_urls_are_allowed(
    spark,
):
    manual_rules = [
        ManualRule(ALLOW, "com", "/"),
        ManualRule(BLOCK, "a.com", "/en/"),
        ManualRule(ALLOW, "www.a.com", "/en/"),
    ]
    cases = {
        "http://Casino.A.com/en/x?q#f": (
            "casino.a.com",
            "/en/x",
            "a.com/en/",
            BLOCK,
            "host:casino",
        ),
        "http://casino.www.a.com/en/": (
            "casino.www.a.com",
            "/en/",
            "www.a.com/en/",
            ALLOW,
            "host:casino",
        ),
        "http://nota.com/en/": ("nota.com", "/en/", "com/", ALLOW, None),
        "http://a.com/EN/?u=http://b.org/": ("a.com", "/EN/", "com/", ALLOW, None),
        "http://casino.com?x=/": ("casino.com", "", None, BLOCK, "host:casino"),
        "x://É.com:80/"
        + "p" * 500_000: ("É.com:80", "/" + "p" * 500_000, None, ALLOW, None),
        "casino.com/en/": ("", "", None, ALLOW, None),
        "": ("", "", None, ALLOW, None),
        None: ("", "", None, ALLOW, None),
    }
    rows = [(None, ""), (None, ""), *enumerate(cases)]
    pages = with_clashing_columns(literal_table(spark, rows, PAGE_SCHEMA))
    verdicts = classify_urls(pages, [MinedRule(("host:casino",), 2, 1.0)], manual_rules)
    assert tuples(verdicts) == [(page_id, *cases[url]) for page_id, url in rows]


def test_insufficient_blocked_examples_yield_no_rules_and_allow_all_urls(spark):
    for rows in (
        [],
        [("http://a.example/", False)] * 3,
        [("http://a/", True), ("http://b/", True), ("", True)],
    ):
        assert mine_rules(literal_table(spark, rows, LABELLED_SCHEMA)) == []
    assert (
        classify_urls(literal_table(spark, [(0, "http://a.example/")], PAGE_SCHEMA), [])
        .first()
        .verdict
        == ALLOW
    )
    assert classify_urls(literal_table(spark, [], PAGE_SCHEMA), []).count() == 0


def test_first_manual_rule_takes_precedence_on_equal_length(spark):
    manual_rules = [ManualRule(BLOCK, "a.com", "/"), ManualRule(ALLOW, "com", "/en")]
    pages = literal_table(spark, [(0, "http://a.com/en")], PAGE_SCHEMA)
    assert [
        classify_urls(pages, [], rules).first().verdict
        for rules in (manual_rules, manual_rules[::-1])
    ] == [BLOCK, ALLOW]


def test_multi_token_rule_learned_from_page_content_generalizes_to_held_out_hosts(
    spark, tmp_path
):
    pages, expected = [], []
    for n, (url, _, blocked) in enumerate(examples(4, 500)):
        url = url.replace("://", f"://{n}.")
        held_out = zlib.crc32(url.lower().split("/")[2].encode()) % 5 == 0
        html = (
            "<p>Play <b>Poker</b>"
            if blocked != held_out
            else '<p class="poker">A fine day'
        )
        pages.append({"page_id": n, "url": url, "html": html})
        expected.append((n, BLOCK if blocked else ALLOW, held_out))
    spam_site_pages = [
        {"page_id": -1, "url": f"http://farm.test/{n}", "html": "spam"}
        for n in range(50)
    ]
    allowed_pages = [{"page_id": -2}, {"page_id": -2, "url": "http://dairy.farm.test/"}]
    report = reports.url_report(
        spark, write_corpus(tmp_path, pages=[*pages, *spam_site_pages, *allowed_pages])
    )
    assert (
        tuples(report.filter("page_id >= 0").select("page_id", "verdict", "held_out"))
        == expected
    )
    assert tuples(
        report.filter("page_id < 0").select("page_id", "verdict").distinct()
    ) == [(-2, ALLOW), (-1, BLOCK)]
    matched_rules = tuples(report.filter("held_out").select("mined_rule").distinct())
    assert matched_rules == [
        (None,),
        ("host:casino",),
        ("host:free path:prize",),
    ] and is_jvm_only(report)


def test_report_gives_manual_rules_precedence(spark, medium_dir):
    rows_by_page_id = {
        row.page_id: row for row in reports.url_report(spark, medium_dir).collect()
    }
    for page in table_rows(medium_dir, "pages"):
        (host, path), row = re.search(
            "://([^/?#]*)([^?#]*)", page["url"]
        ).groups(), rows_by_page_id.pop(page["page_id"])
        matched_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in reports.LISTED_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected = max(
            matched_rules,
            key=lambda rule: len(rule[0]),
            default=(None, BLOCK if row.mined_rule else ALLOW),
        )
        assert row[1:5] == (host, path, *expected)
    assert not rows_by_page_id
