"""Test the prefix-filtered join against a brute-force sliding-window search."""

import random
import re

import pytest

from seedline.llm import decontamination, jobs, statements
from seedline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_rows, assert_same_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], overlap: OverlapConfig
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(len(item), overlap.window_words)
        if not set(item) & set(words):
            continue
        n_shingles = max(size - overlap.shingle_words + 1, 1)
        tolerance = min(
            overlap.changed_words, (n_shingles - 1) // overlap.shingle_words
        )
        for item_start in range(len(item) - size + 1):
            for doc_start in range(len(words) - size + 1):
                if (
                    sum(
                        words[doc_start + i] != item[item_start + i]
                        for i in range(size)
                    )
                    <= tolerance
                ):
                    hit_positions.update(range(doc_start, doc_start + size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
    )


def test_job_matches_reference_sql(spark, data_dir, duck):
    expected = duck.sql(statements.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.benchmark_contamination(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(9, 2, changed_words=1)]
)
def test_dense_overlaps_and_edge_cases_match_brute_force(spark, overlap):
    rng = random.Random(2)

    def make_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é-", "7\n"], k=n_words))

    items = [(n, make_text(rng.randint(6, 16))) for n in range(12)]
    items += [
        (3, make_text(12)),
        items[0],
        (None, make_text(7)),
        (20, None),
        (21, "?!"),
        (22, "日本語"),
    ]
    items += [(23, "left right"), (24, generate_text(906, 12))]
    rows = [(n, make_text(rng.randint(0, 150))) for n in range(60)] + EDGE_CASE_ROWS
    rows += [(n, "right x left") for n in range(100, 110)] + [(110, "LEFT: right")]
    result_df = find_contamination(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items), overlap
    )
    actual = [
        (
            doc_id,
            n_words,
            n_hit,
            [pos for span in spans for pos in range(*span)],
            item_ids,
        )
        for doc_id, n_words, n_hit, spans, item_ids in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [(n, *brute_force_contamination(text, items, overlap)) for n, text in rows],
    )


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(5, 10).replace("k", "K")),
            (1, generate_text(5, 9)),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(1, generate_text(5, 30))])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, "doc_id text", [(1, generate_text(5, 9)), (None, None)])


def test_shared_preamble_is_expanded_once_across_documents(spark, monkeypatch):
    preamble = generate_text(1, 12)
    original_items_of = decontamination._items_of
    expanded_dfs = []

    def spy_items_of(*args):
        expanded_dfs.append(original_items_of(*args))
        return expanded_dfs[-1]

    monkeypatch.setattr(decontamination, "_items_of", spy_items_of)
    docs_df = documents(spark, [(n, f"{preamble} text{n}") for n in range(300)])
    items_df = make_df(
        spark, ITEMS_SCHEMA, [(n, f"{preamble} item{n}") for n in range(300)]
    )
    assert_rows(
        find_contamination(docs_df, items_df),
        "n_hit item_ids",
        [(12, [*range(300)])] * 300,
    )
    assert expanded_dfs[0].count() == 1


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert_rows(result_df, "doc_id n_words n_hit spans item_ids", [(1, 2, 0, [], [])])
