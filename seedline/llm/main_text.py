"""Main text extraction from web pages, using a bidirectional LSTM to classify blocks.

The network processes a page's leaf blocks in order, so each prediction can use the whole page as
context. A block's feature vector encodes its tag path, hashed words and layout.

No labelled pages are needed. Weak labels are derived from the markup, headline, prose and links of
a sample of pages, which are then augmented by masking cues, permuting hashed features or injecting
boilerplate. The network thus learns to use markup cues when present and context otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seedline.llm.block_lstm import BiLstm
from seedline.llm.documents import bounded_sample, text_or_empty
from seedline.llm.page_blocks import PATH_BITS, Block, extract_leaf_blocks
from seedline.llm.page_labels import label_main_content, drop_contradicted_cues
from seedline.llm.shipping import broadcast_model
from seedline.llm.words import PUNCTUATION_SPLIT_TABLE, chunks, split_words

Batches = Iterator[pa.RecordBatch]
Example = tuple[np.ndarray, np.ndarray]

_WORD_BUCKETS = 64
# Column indices in a block's feature vector. Column 0 is a constant bias term.
_IN_ARTICLE = 1
_IN_CLUTTER = 2
_SHAPE = slice(3, 7)
_LINKED = _SHAPE.start
_OPENS_BOX = _SHAPE.stop - 2
_IS_HEADLINE = _SHAPE.stop - 1
_PATH_FEATURES = slice(_SHAPE.stop, _SHAPE.stop + PATH_BITS)
_WORD_FEATURES = slice(_PATH_FEATURES.stop, _PATH_FEATURES.stop + _WORD_BUCKETS)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_pages`` pages are used, without truncation.

    Backpropagation is limited to ``unrolled_blocks`` blocks, so longer pages are split into
    multiple examples.
    """

    max_pages: int = 500
    unrolled_blocks: int = 400
    steps: int = 500
    batch_pages: int = 16
    learning_rate: float = 0.02
    seed: int = 0


def train_block_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> BiLstm:
    """Train the block labeller on a sample of a DataFrame with ``page_id`` and ``html``.

    If no sampled page contains text, the returned model labels every block as main content.
    """

    def build_examples(batches: Batches) -> Batches:
        for chunk in chunks(batches, "html"):
            parsed_pages = list(filter(None, _parse_pages(chunk["html"])))
            features = (
                page.astype(np.float16).tobytes()
                for page in _extract_features(parsed_pages)
            )
            labels = (bytes(label_main_content(blocks)) for blocks in parsed_pages)
            columns = [pa.array(column, pa.binary()) for column in (features, labels)]
            yield pa.record_batch(columns, ["vectors", "labels"])

    non_null_df = pages.filter("html IS NOT NULL").select("page_id", "html")
    sample = (
        bounded_sample(non_null_df, config.max_pages, "main text", "page_id")
        .mapInArrow(build_examples, "vectors binary, labels binary")
        .collect()
    )
    examples = [
        (
            np.frombuffer(features, np.float16).reshape(len(labels), -1),
            np.frombuffer(labels, bool),
        )
        for features, labels in sample
    ]
    return _fit(examples, config)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text`` (its main blocks in order, one per line).

    Malformed HTML is tolerated. Null pages and pages with no main content yield an empty string.
    """
    labeller_bc = broadcast_model(pages.sparkSession, labeller)

    def extract(batches: Batches) -> Batches:
        for chunk in chunks(batches, "html"):
            parsed_pages = _parse_pages(chunk["html"])
            texts = [
                "\n".join(
                    block.text for block, logit in zip(blocks, logits) if logit > 0
                )
                for blocks, logits in zip(
                    parsed_pages,
                    labeller_bc.value.logits(_extract_features(parsed_pages)),
                )
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages.select(
        pages["page_id"].cast("long"),
        pages["url"].cast("string"),
        text_or_empty("html"),
    ).mapInArrow(extract, "page_id long, url string, text string")


def _parse_pages(pages: pa.Array) -> list[list[Block]]:
    return [
        drop_contradicted_cues(extract_leaf_blocks(html)) for html in pages.to_pylist()
    ]


def _fit(pages: list[Example], config: TrainingConfig) -> BiLstm:
    rng = np.random.default_rng(config.seed)
    max_seq_len = config.unrolled_blocks
    network = BiLstm(_WORD_FEATURES.stop, rng)
    examples = [
        (features[start : start + max_seq_len], labels[start : start + max_seq_len])
        for features, labels in pages
        for start in range(0, len(labels), max_seq_len)
    ]
    if examples:
        batch_indices = rng.integers(
            len(examples), size=(config.steps, config.batch_pages)
        )
        batches = (
            zip(*(_augment_markup(*examples[i], rng) for i in indices))
            for indices in batch_indices
        )
        network.fit(batches, np.linspace(config.learning_rate, 0, config.steps))
    else:
        # No training data: weight only the bias input, so every block gets a positive logit.
        network.weights = {
            name: np.zeros_like(values) for name, values in network.weights.items()
        }
        network.weights["embed"][0, 0] = network.weights["vote"][0] = 1
    return network


def _extract_features(pages: list[list[Block]]) -> list[np.ndarray]:
    """Return a feature matrix for each page, with one row per block."""
    blocks = [block for page in pages for block in page]
    features = np.ones((len(blocks), _WORD_FEATURES.stop), np.float32)
    if blocks:
        texts, paths, features[:, _IN_ARTICLE], clutter, link_density, tags, *_ = zip(
            *blocks
        )
        features[:, _IN_CLUTTER] = np.sign(clutter)
        packed = b"".join(path.to_bytes(PATH_BITS // 8) for path in paths)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, PATH_BITS)
        features[:, _PATH_FEATURES] = bits / np.maximum(
            bits.sum(axis=1, keepdims=True, dtype=np.float32), 1
        )
        words = split_words(pa.array(texts), PUNCTUATION_SPLIT_TABLE)
        flat_indices = (
            words.text_numbers() * _WORD_BUCKETS + words.hashes() % _WORD_BUCKETS
        )
        counts = np.bincount(
            flat_indices, minlength=len(blocks) * _WORD_BUCKETS
        ).reshape(len(blocks), -1)
        n_words = np.diff(words.offsets)
        features[:, _WORD_FEATURES] = counts / (n_words[:, None] + 1)
        containers = [
            (page_idx, block.box)
            for page_idx, page in enumerate(pages)
            for block in page
        ]
        starts_container = [
            curr != prev for prev, curr in pairwise([None, *containers])
        ]
        sizes = np.tanh(np.log1p(n_words) / 4)
        is_headline = [tag == "h1" for tag in tags]
        features[:, _SHAPE] = np.column_stack(
            [link_density, sizes, starts_container, is_headline]
        )
    return np.split(features, np.cumsum(list(map(len, pages)), dtype=int))[:-1]


def _augment_markup(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Example:
    """Randomly perturb a page's features and labels to simulate another site's markup."""
    (
        main_only,
        mask_article_cue,
        mask_clutter_cue,
        permute_hashes,
        inject_clutter,
        randomize_layout,
    ) = (
        rng.random(6) < 0.3
    )
    features = features.astype(np.float32)
    labels = labels.copy()
    if main_only and labels.any():
        main_indices = np.flatnonzero(labels)[rng.integers(labels.sum()) :]
        features = features[main_indices]
        labels = labels[main_indices]
        features[0, _OPENS_BOX] = 1
    elif features[labels, _IS_HEADLINE][:1].any() and rng.random() < 0.5:
        features, labels = _augment_with_boilerplate(features, labels, rng)
    if mask_article_cue:
        features[:, _IN_ARTICLE] = 0
    if mask_clutter_cue:
        features[:, _IN_CLUTTER] = 0
    elif inject_clutter:
        start = rng.integers(len(labels))
        span = slice(start, start + rng.integers(1, 6))
        features[span, _IN_CLUTTER], labels[span] = 1, False
        features[start, _OPENS_BOX] = features[
            span.stop : span.stop + 1, _OPENS_BOX
        ] = 1
    if mask_article_cue or mask_clutter_cue or permute_hashes:
        for columns in (_PATH_FEATURES, _WORD_FEATURES):
            features[:, columns] = rng.permutation(features[:, columns], axis=1)
    # An explicitly marked article can have blocks of any size, in any number of containers.
    if (has_article_cue := features[:, _IN_ARTICLE].any()) and randomize_layout:
        link_density = np.maximum(features[:, _LINKED], 0.7 * rng.random(len(labels)))
        features[:, _SHAPE] = rng.random(features[:, _SHAPE].shape)
        features[:, _LINKED] = link_density
    elif has_article_cue:
        features[rng.random(len(labels)) < rng.random(), _OPENS_BOX] = 1
    return features, labels


def _augment_with_boilerplate(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Example:
    """Insert copies of main blocks around the article as negatives, mimicking notices and comments."""
    main_indices = np.flatnonzero(labels)
    boilerplate = features[rng.choice(main_indices, rng.integers(1, 8))]
    boilerplate[:, [_IN_ARTICLE, _IS_HEADLINE]] = 0
    boilerplate[:, _PATH_FEATURES] = rng.permuted(
        boilerplate[:, _PATH_FEATURES], axis=1
    )
    positions = np.sort(
        rng.choice(
            [main_indices[0], main_indices[-1] + 1], len(boilerplate), p=[0.3, 0.7]
        )
    )
    boilerplate[:, _OPENS_BOX] = (np.diff(positions, prepend=-1) > 0) | (
        rng.random(len(boilerplate)) < 0.5
    )
    return np.insert(features, positions, boilerplate, axis=0), np.insert(
        labels, positions, False
    )
