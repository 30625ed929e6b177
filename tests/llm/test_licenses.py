import random
import re

from tallyloom.llm import reports
from tallyloom.llm.license_signatures import (
    BASE_PHRASES,
    FAMILY,
    NAME,
    SIGNATURES,
    WORDING,
    Signature,
)
from tallyloom.llm.licenses import detect_licenses, summarise_licenses
from tests.llm.license_notices import NOTICES_BY_LICENSE, NEGATED_NOTICES
from tests.llm.support import (
    make_corpus,
    reference_tokenize,
    is_jvm_only,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, table_rows, tuples

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "This work is under the GNU General Public License, version 3.": ["gpl-3.0"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "the GNU Affero General Public License, either version 3 of the License, or any later": [
        "agpl-3.0"
    ],
    "Photo: CC BY-NC-SA 4.0. Text: CC-BY 4.0": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software": [
        "mit"
    ],
    "It is not licensed under the MIT License, but under the BSD 3-Clause terms.": [
        "bsd-3-clause"
    ],
    "Copyright (c) 2019 Nobody. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Ich gehe mit dem Hund. The Apache helicopter needs a license. Send me a cc.": [],
}


def brute_force_detections(text, signatures):
    """Yield detections by matching every signature against the text and resolving overlaps pairwise."""
    normalized = "".join(f" {word}" for word in reference_tokenize(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
            signature,
        )
        for rule_id, signature in enumerate([*signatures, *BASE_PHRASES])
        for match in re.finditer(f"(?a) (?:{signature.regex()})(?= |$)", normalized)
    ]
    for start, end, rule_id, (label, priority, _) in matches:
        overlaps = [
            (a, b, n, other.priority)
            for a, b, n, other in matches
            if a < end and start < b
        ]
        is_contained = any(
            p == priority
            and a <= start
            and end <= b
            and (a, -b, n) < (start, -end, rule_id)
            for a, b, n, p in overlaps
        )
        if label and not is_contained and not any(p > priority for *_, p in overlaps):
            yield label, priority, start, end


def test_has_over_200_unique_signatures_each_with_required_keyword():
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 200
    for signature in SIGNATURES:
        top_level_pattern = signature.pattern
        while "(" in top_level_pattern:
            top_level_pattern = re.sub(r"\([^()]*\)", "_", top_level_pattern)
        assert re.fullmatch(
            r"[^<>|]*<[a-z0-9|]+>(?![?*])[^<>|]*", top_level_pattern
        ), signature


def test_detects_most_specific_license(spark):
    actual = summarise_licenses(make_corpus(spark, enumerate(NOTICES))).select(
        "doc_id", "licenses"
    )
    assert tuples(actual) == list(enumerate(NOTICES.values()))


def test_notices_cover_all_signatures_and_match_only_expected_license(spark):
    notices = [
        (label, text)
        for label, texts in {None: NEGATED_NOTICES, **NOTICES_BY_LICENSE}.items()
        for text in texts.split("|")
    ]
    docs = make_corpus(spark, [(n, text) for n, (_, text) in enumerate(notices)])
    actual = dict(tuples(summarise_licenses(docs).select("doc_id", "licenses")))
    assert [
        (text, actual[n])
        for n, (label, text) in enumerate(notices)
        if (actual[n] or [None]) != [label]
    ] == []
    for signature in SIGNATURES:
        examples = (
            " ".join(reference_tokenize(text))
            for label, text in notices
            if label == signature.label
        )
        assert any(
            re.search(f" {signature.regex()} ", f" {example} ") for example in examples
        ), signature


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark, many_tasks):
    rng = random.Random(6)
    patterns = [
        "<a> b",
        "<b|c> c",
        "a <b>( c)+",
        "<c> a b",
        "(b )?<a>",
        "b <c> a",
        "<a> b",
        "c <c> c a",
    ]
    signatures = [
        Signature(f"l{n}", (FAMILY, NAME, WORDING)[n % 3], pattern)
        for n, pattern in enumerate(patterns)
    ]
    rows = [(n, "-".join(rng.choices("aAbcx", k=20))) for n in range(80)]
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_detections(text, signatures)
    ]
    assert_same_rows(detect_licenses(make_corpus(spark, rows), signatures), expected)


def test_summary_handles_edge_cases_and_always_counts_base_phrases(spark):
    rows = [
        (0, None),
        (1, ""),
        (None, "All\nRIGHTS  reserved"),
        (None, "écc by, cc byé, cc_by"),
        (3, "cc by " * 40_000),
    ]
    rows += [(4, "x GNU Lesser General Public License")] * 2
    assert tuples(
        summarise_licenses(with_clashing_columns(make_corpus(spark, rows)))
    ) == [
        (None, 3, 1, 0, 0, ["reserved"], ["reserved"], 0.6, ["reserved"]),
        (None, 6, 1, 4, 4, ["cc-by"], ["cc-by"], 0.6, ["cc-by"]),
        (0, 0, 0, None, None, [], [], 0, []),
        (1, 0, 0, None, None, [], [], 0, []),
        (3, 80_000, 40_000, 0, 79_998, ["cc-by"], ["cc-by"], 0.6, ["cc-by"]),
        (4, 6, 1, 3, 3, ["gpl"], ["gpl", "lgpl"], 0.6, ["lgpl"]),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert reports.license_report(spark, write_corpus(tmp_path)).count() == 0


def test_report_matches_brute_force_and_is_jvm_only(spark, small_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for row in table_rows(small_dir, "documents"):
        words = reference_tokenize(row["text"])
        ngrams = [
            (i, " ".join(words[i : i + width]))
            for width in (2, 3)
            for i in range(len(words) - width + 1)
        ]
        label_by_pos = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        base, detected = set(label_by_pos.values()), {
            match[0] for match in brute_force_detections(row["text"], SIGNATURES)
        }
        span = min(label_by_pos, default=None), max(label_by_pos, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(label_by_pos),
                *span,
                *(",".join(sorted(s)) for s in (base, base | detected)),
            )
        )
    report = reports.license_report(spark, small_dir)
    assert_same_rows(report.drop("score", "licenses"), expected)
    assert is_jvm_only(report)
