"""Language identification from averaged embeddings of hashed character n-grams.

A linear softmax classifier predicts the language from a text's mean embedding. The model is trained
with stochastic gradient descent on a bounded sample of documents, using both full texts and random
spans of varying length, and calibrated the same way on held-out documents. Inference is a single
pass with no shuffle.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number

from seedline.functions.draws import seeded_hash, uniform
from seedline.llm.documents import doc_id, text_or_empty
from seedline.llm.shipping import broadcast_model
from seedline.llm.words import (
    NON_LETTER_SPLIT_TABLE,
    HASH_MULTIPLIER,
    TokenizedTexts,
    chunks,
    split_words,
)
from seedline.operators.joins import lookup
from seedline.sources.scratch import save_step

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
# A sampled span starts at this length and doubles repeatedly with this probability.
_SHORTEST_STRETCH, _DOUBLING_CHANCE = 16, 0.6
_CALIBRATION_PASSAGES = 20
_CALIBRATION_FRACTION = 0.15
# Minimum fraction of held-out passages that must pass the out-of-distribution check.
_IN_DISTRIBUTION_QUANTILE = 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``documents_per_language`` distinct texts are sampled per language, round-robin across
    languages, until ``max_documents`` is reached. A text is rejected if the calibrated probability
    of its most likely language is below ``least_score``.
    """

    documents_per_language: int = 500
    max_documents: int = 20_000
    updates: int = 40_000
    learning_rate: float = 1.0
    dimensions: int = 16
    bucket_bits: int = 17
    least_score: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings, softmax weights and calibration parameters.

    Each row of ``table`` holds a bucket's embedding, a flag that is 1 if the bucket was unseen in
    training, and a constant 1 for counting n-grams. Row 0 is an all-zero padding row. Logits are
    scaled by ``sharpness * n ** growth`` for a text of n n-grams, since longer texts carry more
    evidence.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    weights: np.ndarray
    least_score: float
    sharpness: float = 1.0
    growth: float = 0.0
    most_unseen: float = 0.5

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, fraction of unseen n-grams and n-gram count."""
        words = _words(texts)
        buckets, offsets = _ngram_buckets(words.distinct, len(self.table))
        position_sums = self.table.take(buckets[0], axis=0)
        for bucket_ids in buckets[1:]:
            position_sums += self.table.take(bucket_ids, axis=0)
        word_sums = _segment_sums(position_sums, offsets)
        sums = _segment_sums(word_sums.take(words.codes, axis=0), words.offsets).astype(
            np.float64
        )
        means = sums / np.maximum(sums[:, -1:], 1)
        return means[:, :-2] @ self.weights, means[:, -2], sums[:, -1]

    def chances(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(logits * (self.sharpness * counts**self.growth)[:, None])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each non-null text."""
        logits, unseen_ratio, counts = self.read(texts)
        probs = self.chances(logits, counts)
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, predictions, UNDETERMINED)
        scores = np.where(predictions != UNDETERMINED, probs.max(axis=1), 0.0)
        rejected = (scores < self.least_score) | (unseen_ratio > self.most_unseen)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores, rejected],
            ["lang_pred", "score", "rejected"],
        )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang``. With no examples, the model always predicts ``und``."""
    sample = _sample_texts(labelled_df, config)
    languages = tuple(sorted(set(sample["lang"].to_pylist()))) or (UNDETERMINED,)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    texts = sample["text"].to_numpy()
    held_out = sample["held_out"].to_numpy()
    # If all of a language's examples were held out, use them for training instead.
    held_out = held_out & np.isin(labels, labels[~held_out])
    model = _fit_sgd(texts[~held_out], labels[~held_out], languages, config)
    if not held_out.any():
        return model
    return _calibrate(model, texts[held_out], labels[held_out], config.seed)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, ``score`` and ``rejected``.

    A text is rejected if its score is too low or too many of its n-grams were unseen in training.
    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected. Ties between
    languages are broken alphabetically.
    """
    return docs.select(doc_id(), _predict_language(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that the model rejects, preserving all columns.

    If the model was trained on no languages, it has no basis for rejection and all rows are kept.
    """
    if model.languages == (UNDETERMINED,):
        log.warning("no language has been learned, so no document is rejected")
        return docs
    return docs.filter(~_predict_language(docs, model)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [model_bc.value.predict(batch["text"]) for batch in batches]
        )

    return predict(text_or_empty())


def _sample_texts(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample the lowest-hash distinct texts per language, skipping texts with no letters."""
    key_cols = ["lang", "draw"]
    text_hash = seeded_hash("language", config.seed, "text")
    valid_df = (
        labelled_df.select(col("lang").cast("string"), text_or_empty())
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", text_hash)
    )
    # Pre-filter using counts so each language's window partition gets only a few extra rows.
    keys_df = save_step(valid_df.select(*key_cols).distinct())
    hash_quantile = col("draw") / 2.0**64 + 0.5
    sampled_keys_df = (
        lookup(keys_df, keys_df.groupBy("lang").count(), ["lang"])
        .filter(
            hash_quantile * col("count") <= 1.2 * config.documents_per_language + 50
        )
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("turn") <= config.documents_per_language)
        .orderBy("turn", *key_cols)
        .limit(config.max_documents)
    )
    held_out = uniform("calibration", config.seed, "draw") < _CALIBRATION_FRACTION
    sample_df = (
        valid_df.join(broadcast(sampled_keys_df), key_cols, "semi")
        .distinct()
        .withColumn("held_out", held_out)
    )
    return sample_df.toArrow().sort_by([(name, "ascending") for name in key_cols])


def _sample_passages(
    texts: np.ndarray, n_spans: int, rng: np.random.Generator
) -> tuple[list, Iterator]:
    """Return text indices and passages: all full texts plus ``n_spans`` random spans, shuffled."""

    def sample_span(text: str) -> str:
        length = _SHORTEST_STRETCH << int(rng.geometric(1 - _DOUBLING_CHANCE) - 1)
        start = rng.integers(max(len(text) - length, 0) + 1)
        # Drop partial words at either end, unless nothing would remain (e.g. unspaced scripts).
        words = text[start : start + length].split()
        return " ".join(
            words[int(start > 0) : len(words) - (start + length < len(text))] or words
        )

    indices = rng.permutation(len(texts) + n_spans).tolist()
    passages = (
        texts[i] if i < len(texts) else sample_span(texts[i % len(texts)])
        for i in indices
    )
    return [i % len(texts) for i in indices], passages


def _fit_sgd(
    texts: np.ndarray,
    labels: np.ndarray,
    languages: tuple[str, ...],
    config: TrainingConfig,
) -> LanguageModel:
    """Fit with SGD, one passage per update, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    shape = (1 << config.bucket_bits, config.dimensions)
    embeddings = np.zeros(shape, np.float32)
    unseen = np.ones(shape[0], np.float32)
    weights = rng.normal(0, 1, (config.dimensions, len(languages))).astype(np.float32)
    text_indices, passages = _sample_passages(
        texts, min(config.updates, 100 * len(texts)), rng
    )
    lr_schedule = np.linspace(
        config.learning_rate, 0, len(text_indices), endpoint=False
    ).tolist()
    for text_idx, (buckets, freqs), lr in zip(
        text_indices, _build_ngram_bags(passages, shape[0]), lr_schedule
    ):
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        grad = _softmax(mean @ weights)
        grad[labels[text_idx]] -= 1
        grad *= lr
        embeddings[buckets] = vectors - freqs[:, None] * (weights @ grad)
        weights -= mean[:, None] * grad
        unseen[buckets] = 0
    table = np.column_stack([embeddings, unseen, np.ones_like(unseen)])
    table[0] = 0
    return LanguageModel(languages, table, weights, config.least_score)


def _calibrate(
    model: LanguageModel, texts: np.ndarray, labels: np.ndarray, seed: int
) -> LanguageModel:
    """Grid-search the logit scaling to minimize log loss, and set the unseen n-gram threshold."""
    rng = np.random.default_rng(seed)
    text_indices, passages = _sample_passages(
        texts, _CALIBRATION_PASSAGES * len(texts), rng
    )
    logits, unseen_ratio, counts = model.read(pa.array(passages, pa.string()))

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.chances(logits, counts)[
            np.arange(len(text_indices)), labels[text_indices]
        ]
        return -np.log(label_probs + 1e-6).mean()

    param_grid = product(np.geomspace(1 / 64, 4, 17), (0.0, 0.25, 0.5))
    model = min(
        (replace(model, sharpness=s, growth=g) for s, g in param_grid), key=log_loss
    )
    return replace(
        model,
        most_unseen=max(
            model.most_unseen, np.quantile(unseen_ratio, _IN_DISTRIBUTION_QUANTILE)
        ),
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), NON_LETTER_SPLIT_TABLE)


def _build_ngram_bags(
    passages: Iterator[str], n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each passage's distinct n-gram buckets and their relative frequencies."""
    while batch := list(islice(passages, 500)):
        words = _words(pa.array(batch))
        buckets, offsets = _ngram_buckets(words.distinct.take(words.codes), n_buckets)
        for start, end in pairwise(offsets[words.offsets]):
            passage_buckets = buckets[:, start:end]
            bucket_ids, counts = np.unique(
                passage_buckets[passage_buckets > 0], return_counts=True
            )
            yield bucket_ids, (counts / max(counts.sum(), 1)).astype(np.float32)


def _ngram_buckets(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of space-padded words, returning buckets and word offsets.

    Row n - 1 holds the n-gram buckets by start position, with 0 where an n-gram would cross a word
    boundary. Word i spans the columns from ``offsets[i]`` to ``offsets[i + 1]``.
    """
    joined = " ".join(
        ["", *words.to_numpy(zero_copy_only=False), " " * _MAX_NGRAM_SIZE]
    )
    codepoints = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    is_space = codepoints == ord(" ")
    offsets = np.flatnonzero(is_space)[: len(words) + 1]
    width = offsets[-1]
    buckets = np.empty((_MAX_NGRAM_SIZE, width), np.int32)
    hashes = np.zeros(width, np.int64)
    within_word = np.ones(width, bool)
    for step in range(_MAX_NGRAM_SIZE):
        hashes = (hashes + codepoints[step : step + width]) * HASH_MULTIPLIER
        if step > 1:
            within_word &= ~is_space[step - 1 : step - 1 + width]
        buckets[step] = np.maximum((hashes >> 32) & (n_buckets - 1), 1) * within_word
    buckets[0, is_space[:width]] = 0
    return buckets, offsets


def _segment_sums(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between each pair of consecutive offsets."""
    sums = np.zeros((len(offsets) - 1, rows.shape[1]), rows.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(rows, offsets[:-1][non_empty])
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
