"""Test suffix arrays against a naive sort, and deduplication against brute-force window counts."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seedline.llm import jobs, substring_dedup
from seedline.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from seedline.llm.suffix_array import build_suffix_array
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, stored


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(t[i : i + window]) for _, t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], config: SubstringDedupConfig
) -> None:
    results = remove_duplicate_substrings(documents(spark, rows), config).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in results
    ]
    assert_same_rows(actual, brute_force_dedup(rows, config.window))


@settings(deadline=None, max_examples=500)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\x00a\xff"), max_size=80).map(bytes)
)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_job_matches_brute_force(spark, data_dir):
    rows = stored(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_dedup(rows, 200)
    ]
    columns = "doc_id n_bytes n_removed n_spans kept_sha256"
    assert_rows(jobs.repeated_substrings(spark, data_dir), columns, expected)


def test_handles_window_boundaries_and_edge_case_rows(spark):
    at_threshold, below_threshold = (
        "".join(random.Random(n).choices("abcdefgh", k=n)) for n in (200, 199)
    )
    rows = [
        (1, f"<{at_threshold}>"),
        (2, at_threshold),
        (3, f"<{below_threshold}>"),
        (4, f"({below_threshold})"),
        (5, "q" * 200),
    ]
    rows += [
        (6, "r" * 201),
        (7, "st" * 101),
        (8, at_threshold[:100]),
        (9, at_threshold[100:]),
    ]
    rows += [
        (10, generate_text(3, 40) * 2),
        (11, generate_text(904, 40_000)[60_000:65_000]),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, SubstringDedupConfig())


@pytest.mark.parametrize("window", [9, 40])
def test_oversized_buckets_are_split_without_missing_duplicates(spark, window):
    rng = random.Random(window)
    shared_text = generate_text(0, 30)

    def generate_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    rows = [
        (n, generate_noise() + shared_text[: rng.randint(5, 90)] + generate_noise())
        for n in range(300)
    ]
    rows += [(n, generate_noise() + "-" * rng.randint(5, 90)) for n in range(300, 400)]
    assert_matches_brute_force(
        spark, rows, SubstringDedupConfig(window, bucket_bytes=150)
    )


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    original_search = substring_dedup._search_buckets
    partition_counts = []

    def search_spy(*args):
        result_df = original_search(*args)
        partition_counts.append(result_df.rdd.getNumPartitions())
        return result_df

    monkeypatch.setattr(substring_dedup, "_search_buckets", search_spy)
    for n_texts in (40, 120):
        rows = [(n, generate_text(n // 2, 100)) for n in range(n_texts)]
        assert_matches_brute_force(spark, rows, SubstringDedupConfig(task_bytes=2000))
    n_partitions_small, n_partitions_large = partition_counts
    assert 2 * n_partitions_small < n_partitions_large < 4 * n_partitions_small


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
