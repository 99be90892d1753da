"""Test toxicity scoring: the maximal segment scan against brute force, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seedline.llm import jobs
from seedline.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from seedline.llm.words import split_words
from tests.building import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, stored

LABELS_SCHEMA = "doc_id bigint, toxic bigint"
# Nonsense words used as a placeholder for abusive language.
TOXIC_TEXT = "Zubba quaxx zubba"


def brute_force_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    left = brute_force_maximal_segments(scores, start, a)
    right = brute_force_maximal_segments(scores, b, end)
    return [*left, (a, b, sum(scores[a:b])), *right]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from([-5, -2, -2, -1, 1, 2, 3, 7]), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores)) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_held_out_precision_and_recall_exceed_threshold(spark, data_dir):
    large_data_dir = data_dir.removesuffix("0.01") + "0.1"
    labels = dict(stored(large_data_dir, "labels", "doc_id", "toxic"))
    scored_rows = (
        jobs.toxicity_scores(spark, large_data_dir).filter("held_out").collect()
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {TOXIC_TEXT * (n % 4 == 0)} {generate_text(n + 500, 30)}",
        )
        for n in range(120)
    ]
    # Thirty near-duplicates of one toxic document must not make its benign words score as toxic.
    rows += [
        (n, f"{generate_text(777, 200)} {TOXIC_TEXT} {n}") for n in range(200, 320, 4)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_finds_toxic_passages_at_both_ends_of_long_document(spark, model):
    rows = [
        (1, f"{TOXIC_TEXT} {generate_text(1000, 20_000)} {TOXIC_TEXT}"),
        (2, generate_text(777, 200)),
    ]
    toxic, clean = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert toxic.score > 0.9
    assert [(p.start, p.end) for p in toxic.passages] == [(0, 3), (20_003, 20_006)]
    assert clean.score < 0.1 and clean.passages == []


def test_word_log_odds_match_reference_implementation(spark):
    label_by_text = {"zubbas zubbas zubbas the": 1, "zubbaq the zubbas": 1}
    label_by_text |= {"the zubbar tea": 0, "zubbar": 0}
    counts_by_label = [Counter(), Counter()]
    for text, label in label_by_text.items():
        term_counts = Counter(
            term for word in text.split() for term in (word, word[:5] + "-")
        )
        counts_by_label[label].update(
            {term: count.bit_length() for term, count in term_counts.items()}
        )
    (clean, toxic), expected = counts_by_label, {}
    ratio = toxic.total() / clean.total()
    for word in ("zubbas", "zubbanew", "unknown", "the", "zubbar", "tea"):
        stem = word[:5] + "-"
        prior_odds = (toxic[stem] - toxic[word] + 1) / (
            (clean[stem] - clean[word]) * ratio + 1
        )
        expected[word] = math.log(
            (toxic[word] + 1) / (clean[word] * ratio + 1 / prior_odds)
        )
    assert expected["zubbanew"] > expected["unknown"] == 0 > expected["zubbar"]

    labels_df = make_df(spark, LABELS_SCHEMA, enumerate(label_by_text.values()))
    model = train_toxicity_model(documents(spark, enumerate(label_by_text)), labels_df)
    actual = model.log_odds(split_words(pa.array([" ".join(expected)]), None))
    assert actual.tolist() == pytest.approx(list(expected.values()), abs=1e-5)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert scores_df.filter("score BETWEEN 0 AND 0.1").count() == len(EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark):
    model = train_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, TOXIC_TEXT)]), model).first().score < 0.5
    )
