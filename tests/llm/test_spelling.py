import random
from itertools import permutations

import numpy as np
import pytest

from tallyloom.llm.letter_tree import LetterTree
from tallyloom.llm.spelling import find_spelling_variants, extract_word_occurrences
from tallyloom.workspace import literal_table
from tests.llm.support import (
    make_corpus,
    random_words,
    reference_variants,
    with_clashing_columns,
)
from tests.support import tuples


def test_search_returns_exactly_the_words_within_letter_count_distance():
    words, queries = np.random.default_rng(1).integers(0, 9, (2, 400, 6))
    tree = LetterTree(words)
    word_histograms, query_histograms = (
        (rows[:, :, None] == np.arange(9)).sum(axis=1) for rows in (words, queries)
    )
    query_indices, word_indices = np.nonzero(
        np.abs(query_histograms[:, None] - word_histograms).sum(axis=2) <= 2
    )
    assert set(zip(*tree.search(queries, 1, 1))) == set(
        zip(query_indices, tree.leaf_of[word_indices])
    )
    assert len(query_indices) < 400 * 400 / 20


def test_loose_bounding_boxes_map_each_word_to_exactly_one_leaf():
    words, queries = np.random.default_rng(2).integers(0, 12, (2, 500, 7))
    query_indices, _ = LetterTree(words[:100] % 8, leaf_size=10, tight=False).search(
        queries, 0, 0
    )
    assert sorted(query_indices) == list(range(500))


@pytest.mark.parametrize(
    "cell_letters", [300_000, 600], ids=["one cell a length", "many cells and lots"]
)
def test_variant_groups_match_brute_force(spark, many_tasks, cell_letters):
    rng = random.Random(3)
    anagrams = ["".join(letters) for letters in permutations("abcdé🙂")]
    words = [*random_words(4, 3_000, "abcdé🙂"), *anagrams, "a", "b", "ab"]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 2, 2, 4, 8, 16]))
    ]
    words_df = literal_table(
        spark, [(word,) for word in [*occurrences, None, None, "", ""]], "word string"
    )
    variants_df = find_spelling_variants(
        words_df, min_length=1, min_count=2, cell_letters=cell_letters
    )
    assert tuples(variants_df) == reference_variants(occurrences, 1, 2)


def test_handles_variant_chains_ties_and_edge_case_rows(spark):
    long_word = "xy" * 100_000
    counts = {
        "colour": 48,
        "color": 24,
        "colo": 99,
        "colon": 12,
        "solon": 6,
        "salon": 3,
        "ÉCOLE": 3,
        "école": 5,
    }
    counts |= {
        "bbbbb": 3,
        "bbbbc": 6,
        "bbbba": 6,
        "bbbbd": 2,
        long_word: 6,
        long_word[1:]: 3,
    }
    texts = [(n, f"{word}, " * count) for n, (word, count) in enumerate(counts.items())]
    docs = make_corpus(spark, [*texts, (None, None), (90, ""), *[(91, "1thrice2")] * 3])
    assert tuples(
        find_spelling_variants(extract_word_occurrences(with_clashing_columns(docs)))
    ) == [
        ("bbbba", None, "bbbba", 6, 2, None),
        ("bbbbb", "bbbba", "bbbba", 3, 2, 6),
        ("bbbbc", None, "bbbbc", 6, 2, None),
        ("colon", "color", "colour", 12, 2, 24),
        ("color", "colour", "colour", 24, 2, 48),
        ("colour", None, "colour", 48, 1, None),
        ("salon", "solon", "colour", 3, 1, 6),
        ("solon", "colon", "colour", 6, 2, 12),
        ("thrice", None, "thrice", 3, 0, None),
        (long_word, None, long_word, 6, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 6),
        ("École", None, "École", 3, 1, None),
        ("école", None, "école", 5, 1, None),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(make_corpus(spark, []))).count()
        == 0
    )
