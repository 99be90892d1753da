"""Test spelling variants against a brute-force search of all edits. All words are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Collection, Iterable
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from seedline.llm import jobs, spelling
from seedline.llm.spelling import (
    build_gram_dictionary,
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from seedline.llm.variable_grams import Grams, group_by_word_length
from tests.building import make_df
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, stored

COLUMNS = "word form root n n_near form_n"


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall("[a-z\xc0-\xff]+", (text or "").encode().lower().decode())


def find_reference_neighbours(words: Collection[str]) -> dict[str, set[str]]:
    neighbours = {word: set() for word in words}
    letters = {"", *"".join(words)}
    for word in words:
        for pos, letter in product(range(len(word)), letters):
            candidate = word[:pos] + letter + word[pos + 1 :]
            if candidate != word and candidate in neighbours:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def find_reference_variants(occurrences: Iterable[str]) -> list[tuple]:
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) > 4 and count > 2
    }
    neighbours = find_reference_neighbours(counts)
    top_neighbours = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in counts
    ]


def make_vocabulary_df(spark, words: Iterable[str]):
    return make_df(spark, "word string, n bigint", [(word, 1) for word in words])


@pytest.mark.parametrize("rare_count", [0, 30, 10**9])
def test_finds_all_one_edit_pairs_for_any_gram_dictionary(spark, rare_count):
    rng = random.Random(rare_count)
    words = {
        "".join(letters)
        for length in range(9)
        for letters in product("ab", repeat=length)
    }
    for length in [*range(1, 70), 95, 96, 97, 300]:
        word = "".join(rng.choices("aaabbcé😀", k=length))
        for pos in [0, length - 1, length, *rng.choices(range(length), k=8)]:
            edits = ("", 1), ("c", 1), ("é", 0)
            words |= {
                word,
                *(
                    word[:pos] + inserted + word[pos + n_deleted :]
                    for inserted, n_deleted in edits
                ),
            }
    neighbours = find_reference_neighbours(words)
    actual = rows_of(
        find_one_edit_pairs(make_vocabulary_df(spark, words), rare_count),
        "word",
        "other",
    )
    assert sorted(map(sorted, actual)) == sorted(
        [a, b] for a in neighbours for b in neighbours[a] if a < b
    )


def test_very_long_words_are_verified_in_one_pass(spark):
    padding = "z" * 100_000
    counts = {
        f"{padding}{middle}{padding}": n
        for n, middle in enumerate(["", "a", "ab", "ba"])
    }
    pairs_df = find_one_edit_pairs(
        make_df(spark, "word string, n bigint", counts.items())
    )
    assert_rows(pairs_df, "n other_n", [(1, 0), (2, 1), (3, 1)])


def test_frequent_substrings_get_longer_grams_and_larger_bounds(spark):
    common_words = [
        "station" + "".join(suffix) for suffix in product("bcdfg", repeat=3)
    ]
    dictionary = build_gram_dictionary(
        make_vocabulary_df(spark, [*common_words, "zyxwvuqpml"]), rare_count=30
    )
    assert dictionary.counts.min() > 30 and np.all(np.diff(dictionary.hashes) != 0)
    ((_, marked_words),) = group_by_word_length(
        [pa.record_batch({"word": ["stationbcd", "zyxwvuqpml"]})]
    )
    common_bound, rare_bound = Grams(marked_words, dictionary).affected()
    assert common_bound >= rare_bound and common_bound == 6


def test_long_shared_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(0)
    words = {
        "internationalis" + "".join(rng.choices("abcdefghij", k=9)) for _ in range(4000)
    }
    candidates_df = spelling._generate_candidates(
        make_vocabulary_df(spark, words), spelling.RARE_GRAM_COUNT
    )
    assert candidates_df.count() < spelling.RARE_GRAM_COUNT * len(words)


def test_group_variants_breaks_ties_and_resolves_chains(spark):
    counts = {"colour": 3, "colorr": 6, "colous": 6, "colors": 12}
    counts |= {"Élans": 3, "élans": 5, "rares": 2}
    docs_df = documents(
        spark, enumerate(f"{word}, 4ever " * n for word, n in counts.items())
    )
    expected = [
        ("colour", "colorr", "colors", 3, 2, 6),
        ("colorr", "colors", "colors", 6, 2, 12),
        ("colous", "colors", "colors", 6, 2, 12),
        ("colors", None, "colors", 12, 2, None),
        ("Élans", None, "Élans", 3, 1, None),
        ("élans", None, "élans", 5, 1, None),
    ]
    assert_rows(group_variants(extract_word_occurrences(docs_df)), COLUMNS, expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_word, rows = "z" * 70_000, EDGE_CASE_ROWS * 3
    words = (
        word
        for _, text in rows
        for word in reference_tokenize(text)
        if word != long_word
    )
    expected = [
        *find_reference_variants(words),
        (long_word, None, long_word, 3, 0, None),
    ]
    assert_rows(
        group_variants(extract_word_occurrences(documents(spark, rows))),
        COLUMNS,
        expected,
    )
    assert group_variants(extract_word_occurrences(documents(spark, []))).isEmpty()


def test_job_matches_brute_force(spark, data_dir):
    texts = stored(data_dir, "documents", "text")
    words = (word for (text,) in texts for word in reference_tokenize(text))
    assert_rows(
        jobs.spelling_variants(spark, data_dir), COLUMNS, find_reference_variants(words)
    )
