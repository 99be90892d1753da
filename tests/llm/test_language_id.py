"""Tests for language identification: held-out accuracy, calibration and rejection."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from seedline.llm import jobs
from seedline.llm.language_id import (
    TrainingConfig,
    drop_rejected,
    identify_languages,
    train_language_model,
)
from seedline.llm.words import HASH_MULTIPLIER
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, stored


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return jobs.train_corpus_language_model(
        jobs.read_table(spark, data_dir, "documents")
    )


@pytest.fixture(scope="module")
def held_out(spark, data_dir):
    rows = jobs.document_languages(spark, data_dir).filter("held_out").collect()
    return {row.doc_id: row for row in rows}


def test_held_out_accuracy_and_rejection_rate(data_dir, held_out):
    languages = dict(stored(data_dir, "documents", "doc_id", "lang"))
    assert 0.28 < len(held_out) / len(languages) < 0.39
    assert (
        np.mean([row.lang_pred == languages[n] for n, row in held_out.items()]) > 0.98
    )
    assert np.mean([row.rejected for row in held_out.values()]) < 0.01


def test_label_noise_does_not_cause_false_rejections(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    noisy_label = expr("IF(doc_id % 20 = 0, IF(lang = 'en', 'fr', 'en'), lang)")
    noisy_df = docs.withColumn("lang", noisy_label)
    assert (
        drop_rejected(docs, train_language_model(noisy_df)).count()
        > 0.99 * docs.count()
    )


def test_single_word_scores_are_calibrated(data_dir, model, held_out):
    rng = random.Random(0)
    rows = stored(data_dir, "documents", "doc_id", "text", "lang")
    words = [
        (rng.choice(text.split()), lang) for n, text, lang in rows * 8 if n in held_out
    ]
    predictions = model.predict(pa.array([word for word, _ in words])).to_pylist()
    is_correct = [
        pred["lang_pred"] == lang for pred, (_, lang) in zip(predictions, words)
    ]
    assert (
        abs(np.mean([pred["score"] for pred in predictions]) - np.mean(is_correct))
        < 0.05
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, data_dir, model):
    valid_row = stored(data_dir, "documents", "doc_id", "text")[0]
    docs = documents(
        spark, [valid_row, (-1, "совсем другой язык"), (-2, "12 + 34 €"), (-3, None)]
    )
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns
    assert_rows(accepted_df, "doc_id text", [valid_row])


def test_edge_case_rows(spark, model):
    result_df = identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    assert result_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    expected = [(doc_id, 0.0, True) for doc_id in (900, 901, 902, None)]
    assert_rows(
        result_df.filter("lang_pred = 'und'"), "doc_id score rejected", expected
    )


def test_trains_on_one_example_per_language_and_ignores_nulls(spark):
    rows = [
        (1, "aaa aba", "a"),
        (2, "日本語", "j"),
        (3, "aba", None),
        (4, None, "x"),
        (5, "7", "y"),
    ]
    docs = documents(spark, rows, ", lang string")
    result_df = identify_languages(docs, train_language_model(docs))
    assert_rows(
        result_df,
        "doc_id lang_pred",
        [(1, "a"), (2, "j"), (3, "a"), (4, "und"), (5, "und")],
    )


def test_learns_language_from_heavily_duplicated_texts(spark):
    text_expr = (
        "IF(id < 100000, concat('zzz yzy ', id % 3), concat('aaa aba ', id)) AS text"
    )
    docs = spark.range(102_000).selectExpr(
        text_expr, "IF(id < 100000, 'z', 'a') AS lang"
    )
    predictions = train_language_model(docs, TrainingConfig(updates=2000)).predict(
        pa.array(["yzy", "aba"])
    )
    assert predictions.field("lang_pred").to_pylist() == ["z", "a"]


def test_probabilities_match_reference_ngram_average(model):
    texts = ["Und der, zu!", "the", "😀 日本語 \x00 é", generate_text(1, 30)]
    for text, pred in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        embeddings = []
        for word in re.findall("[a-z\x80-\U0010ffff]+", text.lower()):
            for start, size in product(range(len(word) + 2), range(1, 5)):
                ngram = f" {word} "[start : start + size]
                ngram_hash = 0
                for char in ngram:
                    ngram_hash = (ngram_hash + ord(char)) * int(HASH_MULTIPLIER)
                if len(ngram) == size and ngram != " ":
                    embeddings.append(
                        model.table[max((ngram_hash >> 32) % len(model.table), 1), :-2]
                    )
        logits = np.mean(embeddings, axis=0, dtype=float) @ model.weights
        exp_logits = np.exp(
            (logits - logits.max()) * model.sharpness * len(embeddings) ** model.growth
        )
        assert pred["lang_pred"] == model.languages[logits.argmax()]
        assert pred["score"] == pytest.approx(1 / exp_logits.sum(), abs=1e-4)


def test_empty_input(spark):
    empty_df = documents(spark, [], ", lang string")
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    result_df = identify_languages(documents(spark, [(1, "word")]), model)
    assert_rows(result_df, "lang_pred score rejected", [("und", 0.0, True)])
