"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words; an item shorter than the window size
yields a single window. Each window's shingles are ranked by ascending corpus frequency. A document
that contains the window must contain one of its rarest shingles (the prefix), so only those are
joined to the corpus. Candidates are pruned by length and position, then verified word by word.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters. The benchmark can be
arbitrarily large: corpus scans only use a bitmap filter of it, and the join runs in Spark.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from seedline.llm.documents import DOC_KEY_TYPE, doc_key, text_or_empty, exclude_docs
from seedline.llm.key_filter import KeyFilter
from seedline.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    chunks,
    list_array,
    shingles,
    split_words,
)
from seedline.operators.joins import lookup
from seedline.sources.scratch import save_step

Batches = Iterator[pa.RecordBatch]
_PROBES_TYPE = "array<struct<shingle: bigint, place: bigint, first: bigint, nearby: array<string>>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a window's words in order, with at most ``changed_words`` substitutions.

    For short windows, substitutions are capped so that at least one shingle always stays intact.
    """

    window_words: int = 10
    shingle_words: int = 3
    changed_words: int = 0

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words or self.changed_words < 0:
            raise ValueError(f"not a possible overlap: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids`` for each row.

    ``n_hit`` counts the words covered by any window match. ``spans`` lists the maximal runs of
    those words as zero-based, end-exclusive ranges. ``benchmark`` must have ``item_id`` and
    ``text`` columns. Null texts have no words. Items with the same id are listed once; items with
    a null id still match but are omitted from ``item_ids``.
    """
    windows = save_step(_build_windows(benchmark, overlap))
    doc_probes, occurrences = _find_occurrences(docs, windows, overlap)
    span_positions = transform(
        collect_set(struct("start", "end")),
        lambda span: sequence(span["start"], span["end"] - 1),
    )
    hits = save_step(
        occurrences.groupBy("doc").agg(
            sort_array(array_distinct(flatten(span_positions))).alias("places"),
            sort_array(collect_set("item_list")).alias("item_lists"),
        )
    )
    hits = lookup(hits, _items_of(hits, windows), ["item_lists"])
    positions = coalesce("places", array())
    return lookup(doc_probes.select("doc", "n_words"), hits, ["doc"]).select(
        "doc.doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_hit"),
        _positions_to_spans(positions).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    _, occurrences = _find_occurrences(
        docs, save_step(_build_windows(benchmark, overlap)), overlap
    )
    return exclude_docs(docs, save_step(occurrences.select("doc").distinct()))


def _items_of(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Resolve ``item_ids`` once per distinct ``item_lists`` value rather than per document."""
    item_lists = windows.select("item_list", "item_ids").distinct()
    list_sets = (
        hits.select("item_lists").distinct().withColumn("set_id", _digest("item_lists"))
    )
    set_members = list_sets.select("set_id", explode("item_lists").alias("item_list"))
    items_by_set = (
        set_members.join(item_lists, "item_list")
        .select("set_id", explode("item_ids").alias("item_id"))
        .groupBy("set_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return list_sets.join(items_by_set, "set_id").drop("set_id")


def _digest(array_col: str) -> Column:
    return md5(to_json(array_col))


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: all documents with ``n_words`` and probes, and all window matches."""
    texts = docs.select(doc_key(), text_or_empty())
    shingle_size = least(F.size("words"), lit(overlap.shingle_words))
    sizes = sorted(windows.agg(collect_set(shingle_size)).first()[0]) or [
        overlap.shingle_words
    ]
    prefixes = save_step(_select_prefix_shingles(windows, texts, sizes, overlap))
    probe_fn = partial(
        _generate_probes,
        sizes=sizes,
        may_hold=KeyFilter(prefixes, col("shingle")).for_arrays(),
        reach=overlap.window_words,
    )
    doc_probes = save_step(
        texts.mapInArrow(
            probe_fn, f"doc {DOC_KEY_TYPE}, n_words bigint, probes {_PROBES_TYPE}"
        )
    )
    start = col("place") - col("offset")
    length = F.size("words")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    aligned = F.slice("nearby", (start - col("first") + 1).cast("int"), length)
    n_mismatches = F.size(
        array_remove(zip_with(aligned, "words", lambda a, b: a == b), True)
    )
    occurrences = (
        doc_probes.select("doc", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .filter(when(in_bounds, n_mismatches <= col("tolerance")))
        .select("doc", start.alias("start"), (start + length).alias("end"), "item_list")
    )
    return doc_probes, occurrences


def _build_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Build the distinct benchmark windows with their ``words``, ``shingles`` and ``item_ids``.

    ``item_list`` is a digest of ``item_ids``, which matches carry instead of the full array.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            words = split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            item_hashes = np.split(words.hashes(), words.offsets[1:-1])
            ngrams = [shingles(hashes, overlap.shingle_words) for hashes in item_hashes]
            item_words = pa.ListArray.from_arrays(
                words.offsets, words.distinct.take(words.codes)
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "words": item_words,
                    "shingles": list_array(ngrams),
                }
            )

    def slice_window(start: Column) -> Column:
        n_shingles = overlap.window_words - overlap.shingle_words + 1
        return struct(
            F.slice("words", start, overlap.window_words).alias("words"),
            F.slice("shingles", start, n_shingles).alias("shingles"),
        )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    starts = sequence(
        lit(1), greatest(F.size("words") - overlap.window_words + 1, lit(1))
    )
    return (
        benchmark.select("item_id", text_or_empty())
        .mapInArrow(
            shingle_batches,
            f"item_id {id_type}, words array<string>, shingles array<bigint>",
        )
        .filter(F.size("words") > 0)
        .select("item_id", inline(transform(starts, slice_window)))
        .groupBy("words", "shingles")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_list", _digest("item_ids"))
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, sizes: list[int], overlap: OverlapConfig
) -> DataFrame:
    """Select each window's rarest shingles: one more than the allowed substitutions can alter."""
    window_shingles = windows.select(
        "words",
        "item_list",
        least(
            lit(overlap.changed_words),
            floor((F.size("shingles") - 1) / overlap.shingle_words),
        ).alias("tolerance"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    may_hold = KeyFilter(window_shingles, col("shingle")).for_arrays()

    def count_shingles(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            _, candidates = _filter_shingles(
                split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE), sizes, may_hold
            )
            yield pa.record_batch(
                [*np.unique(candidates, return_counts=True)], ["shingle", "n"]
            )

    frequencies = (
        texts.select("text")
        .mapInArrow(count_shingles, "shingle bigint, n bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("frequency"))
    )
    rarest_first = Window.partitionBy("words").orderBy(
        zeroifnull("frequency"), "offset"
    )
    return (
        lookup(window_shingles, frequencies, ["shingle"])
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= col("tolerance") * overlap.shingle_words + 1)
        .filter("frequency > 0")
        .drop("rank", "frequency")
    )


def _filter_shingles(
    words: TokenizedTexts, sizes: list[int], may_hold: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of shingles that pass the filter, sorted by position."""
    word_hashes = words.hashes()
    positions = []
    candidates = []
    for size in sizes:
        shingle_hashes = shingles(word_hashes, size)
        starts = np.flatnonzero(may_hold(shingle_hashes))
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        positions.append(starts[starts + size <= text_ends])
        candidates.append(shingle_hashes[positions[-1]])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(candidates)[order]


def _generate_probes(
    batches: Batches, sizes: list[int], may_hold: Callable, reach: int
) -> Batches:
    """Yield each document's candidate prefix shingles, with their context words in ``nearby``."""
    for chunk in chunks(batches):
        words = split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE)
        positions, candidates = _filter_shingles(words, sizes, may_hold)
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        text_start = words.offsets[text_idx]
        context_start = np.maximum(positions - reach + 1, text_start)
        context_sizes = (
            np.minimum(positions + reach, words.offsets[text_idx + 1]) - context_start
        )
        offsets = np.concatenate([[0], np.cumsum(context_sizes)])
        word_idx = np.arange(offsets[-1]) + np.repeat(
            context_start - offsets[:-1], context_sizes
        )
        contexts = pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[word_idx])
        )
        probes = pa.StructArray.from_arrays(
            [candidates, positions - text_start, context_start - text_start, contexts],
            ["shingle", "place", "first", "nearby"],
        )
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_words": np.diff(words.offsets).astype(np.int64),
                "probes": pa.ListArray.from_arrays(
                    np.searchsorted(positions, words.offsets), probes
                ),
            }
        )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous [``start``, ``end``) spans."""
    next_positions = transform(positions, lambda pos: pos + 1)
    return arrays_zip(
        array_except(positions, next_positions).alias("start"),
        array_except(next_positions, positions).alias("end"),
    )
