"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each word's toxic-versus-clean log-odds is estimated from labelled documents. Its Dirichlet prior
comes from the other words with the same stem, whose own prior is even odds. Rare words therefore
stay near 0, unseen spellings back off to their stem, and frequent words rely on their own counts.
A linear scan (Ruzzo and Tompa, 1999) finds all maximal segments. The ranked segment scores of a
clean text follow extreme-value distributions that depend on its length (Karlin and Altschul,
1993); their parameters are fitted on held-out labelled documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from seedline.functions.draws import uniform
from seedline.llm.documents import (
    DOC_KEY_TYPE,
    bounded_sample,
    doc_id,
    doc_key,
    text_or_empty,
)
from seedline.llm.shipping import broadcast_model
from seedline.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    chunks,
    list_array,
    shingles,
    hash_strings,
    split_words,
)
from seedline.sources.scratch import save_step

Batches = Iterator[pa.RecordBatch]
Segment = tuple[int, int, float]

# Words and stems are hashed into a table of this size, so a model always takes 8 MiB.
N_BUCKETS = 1 << 20

_STEM_CHARS = 5
_STEM_MARK = "-"
_NEAR_DUPLICATE_SHINGLE_WORDS = 4
_CALIBRATION_FRACTION = 0.25
# Terms are counted in four classes, indexed by 2 * is_holdout + is_toxic.
_COUNT_COLUMNS = ("clean", "toxic", "clean_aside", "toxic_aside")
_PASSAGE_TYPE = "struct<start: bigint, end: bigint, log_odds: double, chance: double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_labels`` labelled documents.

    ``prior`` is the Dirichlet prior's pseudocount, in toxic occurrences of a word. ``word_cost``
    is a per-word penalty applied during the scan, so that neutral words end a segment.
    """

    max_labels: int = 100_000
    prior: float = 1.0
    word_cost: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and stem counts, plus the extreme-value distribution parameters.

    Each row of ``uses`` holds a bucket's toxic count and the toxic count expected from its clean
    count. A clean text of n words has about ``density * n * exp(-decay * s)`` segments scoring at
    least s. Most texts are clean, so evidence only counts above the threshold ``doubt``.
    """

    uses: np.ndarray
    training: TrainingConfig
    decay: float = 1.0
    density: float = 0.1
    doubt: float = 0.0
    base_rate: float = 0.0

    def log_odds(self, words: TokenizedTexts) -> np.ndarray:
        """Return the smoothed toxic-versus-clean log-odds of each word."""
        word_counts, stem_counts = (
            self.uses[buckets].T for buckets in _hash_to_buckets(words)
        )
        prior, (toxic, expected) = self.training.prior, np.maximum(
            stem_counts - word_counts, 0
        )
        stem_odds = (toxic + prior) / (expected + prior)
        return np.log(
            (word_counts[0] + prior) / (word_counts[1] + prior / stem_odds), dtype=float
        )[words.codes]

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's word count and maximal segments, scored by their total log-odds."""
        words = _words(texts)
        word_cost = self.training.word_cost
        scores = self.log_odds(words) - word_cost
        for start, end in pairwise(words.offsets.tolist()):
            segments = find_maximal_segments(scores[start:end])
            yield end - start, [
                (a, b, score + (b - a) * word_cost) for a, b, score in segments
            ]

    def excess(self, log_odds, ranks, n_words):
        """Return how unusual each score is for its rank in a clean text, on the Gumbel scale."""
        log_factorials = np.log(np.arange(1, ranks.max(initial=0) + 1)).cumsum()
        normalized_scores = self.decay * log_odds - np.log(self.density * n_words)
        return ranks * normalized_scores + log_factorials[ranks - 1]

    def chance(self, excess):
        """Convert an :meth:`excess` score to the probability that the text is toxic."""
        expected = np.exp(np.minimum(self.doubt - excess, 100))
        return self.base_rate + (1 - self.base_rate) * np.exp(-expected)

    def judge(self, n_words: int, segments: list[Segment]) -> tuple[float, list[tuple]]:
        """Return a text's toxicity probability and its significant segments with probabilities.

        A segment can be significant on its own or jointly with the other top-scoring segments.
        """
        if not segments:
            return self.base_rate, []
        log_odds = np.array([score for _, _, score in segments])
        ascending_order = np.argsort(log_odds)
        excess = self.excess(
            log_odds[ascending_order], np.arange(len(segments), 0, -1), n_words
        )
        probs = self.chance(np.maximum.accumulate(excess)).tolist()
        passages = (
            (*segments[index], prob) for index, prob in zip(ascending_order, probs)
        )
        return probs[-1], sorted(passage for passage in passages if passage[-1] >= 0.5)


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments as (start, exclusive end, score), in linear time."""
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0, scores).cumsum()
    # Each entry holds a start, an end, the prefix sums at both, and a link to the nearest earlier
    # entry with a lower starting sum. Following the links skips entries that cannot match.
    stack: list[tuple[int, int, float, float, int]] = []
    candidates = zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    )
    for start, start_sum, current_sum in candidates:
        current_end, link = start + 1, len(stack) - 1
        while True:
            while link >= 0 and stack[link][2] >= start_sum:
                link = stack[link][4]
            if link < 0 or stack[link][3] >= current_sum:
                break
            merged_entry = stack[link]
            del stack[link:]
            start, _, start_sum, _, link = merged_entry
        stack.append((start, current_end, start_sum, current_sum, link))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Labels containing nulls are ignored, and a document with conflicting labels counts as toxic.
    If either class has no examples, no word is scored as toxic.
    """
    examples = _sample_examples(docs, labels, config.max_labels)
    bucket_counts = (
        examples.mapInArrow(
            _count_term_frequencies,
            f"bucket int, {', '.join(f'{c} int' for c in _COUNT_COLUMNS)}",
        )
        .groupBy("bucket")
        .agg(*(F.sum(name).cast("float").alias(name) for name in _COUNT_COLUMNS))
        .toArrow()
    )
    clean, toxic, clean_holdout, toxic_holdout = counts = np.zeros(
        (4, N_BUCKETS), np.float32
    )
    counts[:, bucket_counts["bucket"].to_numpy()] = [
        bucket_counts[name].to_numpy() for name in _COUNT_COLUMNS
    ]
    train_split_model = _build_uncalibrated_model(toxic, clean, config)
    model = _build_uncalibrated_model(
        toxic + toxic_holdout, clean + clean_holdout, config
    )
    return _calibrate(
        model, _segment_scores(examples.filter("aside"), train_split_model)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and significant ``passages``.

    A passage covers word offsets ``start`` to ``end`` (exclusive). Texts without toxic words,
    including empty and null texts, get the base rate for such texts, which is always below 0.5.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_partition(batches: Batches) -> Batches:
        int64, float64 = pa.int64(), pa.float64()
        passage_type = pa.struct(
            {"start": int64, "end": int64, "log_odds": float64, "chance": float64}
        )
        for chunk in chunks(batches):
            segmented_texts = model_broadcast.value.segments(chunk["text"])
            scores, passages = zip(
                *(model_broadcast.value.judge(*text) for text in segmented_texts)
            )
            columns = [
                pa.array(scores, float64),
                pa.array(passages, pa.list_(passage_type)),
            ]
            yield pa.record_batch(
                [chunk["doc_id"], *columns], ["doc_id", "score", "passages"]
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        score_partition, f"doc_id long, score double, passages array<{_PASSAGE_TYPE}>"
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample deduplicated texts with their ``toxic`` label and holdout flag (``aside``).

    Texts with the same minimum shingle hash form a near-duplicate cluster (``family``). One text
    is kept per cluster and label; otherwise many copies of a toxic document would make all its
    words look toxic. Both broadcasts are bounded by ``max_labels``.
    """

    def assign_clusters(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            words = _words(chunk["text"])
            hashes = words.hashes()
            min_hashes = [
                (
                    shingles(hashes[start:end], _NEAR_DUPLICATE_SHINGLE_WORDS).min()
                    if end > start
                    else 0
                )
                for start, end in pairwise(words.offsets)
            ]
            yield chunk.drop_columns("text").append_column(
                "family", pa.array(min_hashes, pa.int64())
            )

    doc_labels = (
        labels.select(doc_id(), col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sample = bounded_sample(doc_labels, max_labels, "toxicity", "doc_id")
    representatives = save_step(
        docs.select(doc_id(), text_or_empty())
        .join(broadcast(sample), "doc_id")
        .select(doc_key(), "toxic", "text")
        .mapInArrow(assign_clusters, f"doc {DOC_KEY_TYPE}, toxic boolean, family long")
        .groupBy("family", "toxic")
        .agg(F.min("doc").alias("doc"))
        .select(
            "doc",
            "toxic",
            (uniform("aside", 0, "family") < _CALIBRATION_FRACTION).alias("aside"),
        )
        .limit(max_labels)
    )
    return (
        docs.select(doc_key(), text_or_empty())
        .join(broadcast(representatives), "doc")
        .drop("doc")
    )


def _count_term_frequencies(batches: Batches) -> Batches:
    """Count term frequencies per hash bucket and class.

    Word occurrences are bursty, so per-text counts are log-scaled: each doubling adds one.
    """
    counts = np.zeros((len(_COUNT_COLUMNS), N_BUCKETS), np.int32)
    for chunk in chunks(batches):
        words = _words(chunk["text"])
        is_toxic, is_holdout = (
            chunk[name].to_numpy(zero_copy_only=False) for name in ("toxic", "aside")
        )
        classes = 2 * is_holdout + is_toxic
        text_indices = words.text_numbers()
        for buckets in _hash_to_buckets(words):
            pairs, term_counts = np.unique(
                text_indices << 32 | buckets[words.codes], return_counts=True
            )
            _, bit_lengths = np.frexp(term_counts)
            np.add.at(counts, (classes[pairs >> 32], pairs & 0xFFFFFFFF), bit_lengths)
    nonzero_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [nonzero_buckets, *(row[nonzero_buckets] for row in counts)],
        ["bucket", *_COUNT_COLUMNS],
    )


def _build_uncalibrated_model(
    toxic: np.ndarray, clean: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    expected = clean * (toxic.sum() / clean.sum()) if clean.any() else toxic
    return ToxicityModel(np.column_stack([toxic, expected]), config)


def _segment_scores(examples: DataFrame, model: ToxicityModel) -> pa.Table:
    """Count examples by label, word count and list of segment scores (sorted descending)."""
    model_broadcast = broadcast_model(examples.sparkSession, model)

    def score_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            n_words, segments = zip(*model_broadcast.value.segments(chunk["text"]))
            scores = list_array(
                [
                    np.sort([s for _, _, s in text_segments])[::-1]
                    for text_segments in segments
                ]
            )
            yield pa.record_batch(
                [chunk["toxic"], list(n_words), scores], ["toxic", "n", "scores"]
            )

    scored = examples.mapInArrow(
        score_partition, "toxic boolean, n long, scores array<double>"
    )
    return scored.groupBy(*scored.columns).count().toArrow()


def _calibrate(model: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Grid-search the calibration parameters that maximize the likelihood of the labels.

    Weak regularization towards the default parameters applies where the data is inconclusive.
    """
    is_toxic, n_words, counts = (
        examples[name].to_numpy() for name in ("toxic", "n", "count")
    )
    n_segments = pc.list_value_length(examples["scores"]).to_numpy()
    scores, starts = (
        pc.list_flatten(examples["scores"]).to_numpy(),
        n_segments.cumsum() - n_segments,
    )
    ranks, n_words = np.arange(len(scores)) - starts.repeat(
        n_segments
    ) + 1, n_words.repeat(n_segments)
    has_no_segments = n_segments == 0
    base_rate = min(
        (counts[has_no_segments & is_toxic].sum() + 0.1)
        / (counts[has_no_segments].sum() + 1),
        0.4,
    )
    is_toxic, starts, counts = (
        is_toxic[~has_no_segments],
        starts[~has_no_segments],
        counts[~has_no_segments],
    )

    def compute_loss(candidate: ToxicityModel) -> float:
        max_excess = np.maximum.reduceat(
            candidate.excess(scores, ranks, n_words), starts
        )
        probs = candidate.chance(max_excess).clip(1e-4, 1 - 1e-4)
        penalty = math.log(candidate.decay / model.decay) ** 2
        penalty += (
            math.log(candidate.density / model.density) ** 2 / 8 + candidate.doubt / 4
        )
        return penalty - counts @ np.log(np.where(is_toxic, probs, 1 - probs))

    model = replace(model, base_rate=base_rate)
    param_grid = product(
        np.geomspace(1 / 8, 4, 11), np.geomspace(1e-5, 1e2, 22), range(0, 10, 2)
    )
    candidates = (replace(model, decay=a, density=b, doubt=c) for a, b, c in param_grid)
    return min(candidates, key=compute_loss)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


def _hash_to_buckets(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the hash buckets of the distinct words and of their stems."""
    prefixes = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_CHARS)
    stems = pc.binary_join_element_wise(prefixes, _STEM_MARK, "").dictionary_encode()
    stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return [hash_strings(words.distinct) % N_BUCKETS, stem_hashes % N_BUCKETS]
