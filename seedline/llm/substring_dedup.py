"""Exact substring deduplication across a corpus, using one small suffix array per bucket.

A suffix array over the whole corpus would not fit in one task, so the windows (all byte strings of
the given length) are partitioned such that equal windows always land in the same bucket:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings. Adjacent windows
   usually share an anchor, so a text has few. An anchor that occurs once cannot be in a duplicate.
2. Each remaining anchor is assigned to the bucket of one text chunk that contains it, which keeps
   the copies of a long passage co-located and unsplit. Frequent anchors get their own buckets.
3. Identical passages are deduplicated and counted. Passages in buckets that are still oversized
   are processed recursively as texts, with longer anchors and finally with whole windows.
4. A suffix array over each bucket finds its duplicate windows by exact byte comparison.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from seedline.llm.documents import (
    DOC_KEY_TYPE,
    left_join_sparse,
    doc_key,
    text_or_empty,
)
from seedline.llm.suffix_array import find_repeated_starts
from seedline.llm.words import HASH_MULTIPLIER, chunks
from seedline.operators.joins import lookup
from seedline.sources.scratch import save_step

Batches = Iterator[pa.RecordBatch]

_SCAN_WINDOWS = 1 << 16
_CHUNK_BYTES = 4096
_FREQUENT_ANCHOR = 64
# Above this many tasks per stage, scheduling overhead outweighs the benefit of smaller tasks.
_MAX_TASKS = 200_000
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Window length and target sizes per suffix array and per task, all in bytes."""

    window: int = 200
    bucket_bytes: int = 1 << 18
    task_bytes: int = 3 << 20

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window has at least one byte")

    @property
    def anchor_sizes(self) -> list[int]:
        """Anchor length per bucketing round. Each round cuts the gap to ``window`` to a quarter."""
        sizes = [max(self.window * 8 // 25, 1)]
        while sizes[-1] < self.window:
            sizes.append(self.window - (self.window - sizes[-1]) // 4)
        return sizes


def remove_duplicate_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if any window covering it also occurs elsewhere, in the same text or another,
    so no copy is retained. Spans are maximal, end-exclusive UTF-8 byte ranges and may split a
    character. Nothing is removed from null texts or texts shorter than a window. Duplicate rows
    count as copies of each other. Very long texts are scanned in slices but must fit in one task.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("bytes"))
    texts_with_copies = texts.withColumn("copies", lit(1).cast("long"))
    spans = _find_repeated_spans(texts_with_copies, repeats, repeats.anchor_sizes)
    joined, unmatched = left_join_sparse(texts, save_step(spans))

    def select_output(
        df: DataFrame, removed_spans: Column, kept_bytes: Column
    ) -> DataFrame:
        n_bytes = length("bytes").cast("long").alias("n_bytes")
        return df.select(
            "doc.doc_id",
            n_bytes,
            removed_spans.alias("spans"),
            kept_bytes.alias("kept"),
        )

    empty_spans = array().cast(_SPANS_TYPE)
    spans_or_empty = coalesce("spans", empty_spans)
    remaining_bytes = arrow_udf(_remove_spans, "binary")("bytes", spans_or_empty)
    return select_output(joined, spans_or_empty, remaining_bytes).union(
        select_output(unmatched, empty_spans, col("bytes"))
    )


def find_anchored_runs(
    data: bytes, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, range of start offsets and count of each run of windows sharing an anchor.

    The count exceeds 1 if another occurrence of the anchor enters the sliding window during the
    run, which is a precondition for a window to repeat within that run.
    """
    lane_bytes = min(anchor_size, 8)
    lanes = (
        np.ndarray(len(data) - lane_bytes + 1, "<i8", data + bytes(8), strides=(1,))
        << 64 - 8 * lane_bytes
    )
    hashes = (
        _widen_rolling_aggregate(
            lanes,
            lane_bytes,
            anchor_size,
            lambda left, right: left * HASH_MULTIPLIER ^ right,
        )
        * HASH_MULTIPLIER
    )
    hashes_per_window = window - anchor_size + 1
    min_hashes = _widen_rolling_aggregate(hashes, 1, hashes_per_window, np.minimum)
    is_run_start = np.ones(len(min_hashes), bool)
    if hashes_per_window > 1:
        is_run_start[1:] = min_hashes[1:] != min_hashes[:-1]
    starts = np.flatnonzero(is_run_start)
    counts = np.add.reduceat(
        is_run_start | (hashes[hashes_per_window - 1 :] == min_hashes),
        starts,
        dtype=np.int64,
    )
    return min_hashes[starts], starts, np.append(starts[1:], len(min_hashes)), counts


def _widen_rolling_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeated_spans(
    texts: DataFrame, repeats: SubstringDedupConfig, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Find the maximal repeated ``spans`` per ``doc``, whose ``bytes`` occur ``copies`` times."""
    window, (anchor_size, *remaining_sizes) = repeats.window, anchor_sizes
    candidates, _ = left_join_sparse(
        texts, save_step(_find_candidate_runs(texts, window, anchor_size))
    )
    passages = save_step(
        candidates.filter("runs IS NOT NULL").mapInArrow(
            partial(_extract_passages, window=window, join_runs=bool(remaining_sizes)),
            f"source {DOC_KEY_TYPE}, copies long, start long, bucket long, bytes binary",
        )
    )
    distinct = save_step(
        passages.groupBy("bucket", "bytes").agg(F.sum("copies").alias("copies"))
    )
    bucket_sizes = save_step(
        distinct.groupBy("bucket").agg(F.sum(length("bytes")).alias("size"))
    )
    within_limit = col("size") <= repeats.bucket_bytes if remaining_sizes else lit(True)
    n_oversized, n_bytes = bucket_sizes.agg(
        count_if(~within_limit), F.sum(when(within_limit, col("size")))
    ).first()
    # From here on, treat each passage as a separate text, keyed by two hashes of its bytes.
    hashes = (xxhash64(lit(seed), "bytes") for seed in (0, 1))
    passage_key = struct(*hashes).cast(DOC_KEY_TYPE).alias("doc")
    distinct = distinct.select("*", passage_key)
    if not n_oversized:
        passage_spans = _search_buckets(distinct, n_bytes or 0, repeats)
    else:
        oversized_buckets = save_step(
            bucket_sizes.filter(~within_limit).select("bucket")
        )
        to_search, to_rebucket = (
            lookup(distinct, oversized_buckets, ["bucket"], how)
            for how in ("anti", "semi")
        )
        passage_spans = _search_buckets(to_search, n_bytes or 0, repeats).union(
            _find_repeated_spans(
                to_rebucket.select(*texts.columns), repeats, remaining_sizes
            )
        )
    source_span = struct(
        *(
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    return (
        lookup(
            passages.select("source", "start", passage_key),
            passage_spans,
            ["doc"],
            "inner",
        )
        .withColumn("span", explode("spans"))
        .groupBy(col("source").alias("doc"))
        .agg(sort_array(collect_set(source_span)).alias("spans"))
        .withColumn("spans", _merge_spans(col("spans")))
    )


def _find_candidate_runs(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Return per ``doc`` the sorted ``runs`` of windows whose anchor repeats, with bucket ids."""

    def scan_runs(batches: Batches) -> Batches:
        for chunk in chunks(batches, "bytes"):
            run_arrays = []
            for row_index, data in enumerate(chunk["bytes"].to_pylist()):
                for offset in range(0, len(data) - window + 1, _SCAN_WINDOWS):
                    data_slice = data[offset : offset + _SCAN_WINDOWS + window - 1]
                    anchors, starts, ends, counts = find_anchored_runs(
                        data_slice, window, anchor_size
                    )
                    row_indices = np.full(len(anchors), row_index)
                    run_arrays.append(
                        (row_indices, anchors, offset + starts, offset + ends, counts)
                    )
            if run_arrays:
                row_indices, *columns, counts = map(np.concatenate, zip(*run_arrays))
                columns.append(counts * chunk["copies"].to_numpy()[row_indices])
                names = ["doc", "anchor", "start", "end", "count"]
                yield pa.record_batch([chunk["doc"].take(row_indices), *columns], names)

    runs = save_step(
        texts.mapInArrow(
            scan_runs,
            f"doc {DOC_KEY_TYPE}, anchor long, start long, end long, count long",
        )
    )
    chunk_hash = xxhash64("doc.text_hash", floor(col("start") / _CHUNK_BYTES))
    is_frequent = col("count") > (_FREQUENT_ANCHOR if anchor_size < window else 0)
    bucket = when(is_frequent, col("anchor")).otherwise(col("stretch"))
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("count").alias("count"), F.min(chunk_hash).alias("stretch"))
        .filter("count > 1")
        .select("anchor", bucket.alias("bucket"))
    )
    return (
        lookup(runs, repeated_anchors, ["anchor"], "inner")
        .groupBy("doc")
        .agg(sort_array(collect_set(struct("start", "end", "bucket"))).alias("runs"))
    )


def _extract_passages(batches: Batches, window: int, join_runs: bool) -> Batches:
    """Yield the bytes covered by each run, optionally merging adjacent runs in the same bucket."""

    def iter_passages(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for row_index, data in enumerate(chunk["bytes"].to_pylist()):
            runs = chunk["runs"][row_index].as_py()
            for run in _merge_adjacent_runs(runs) if join_runs else runs:
                yield row_index, run["start"], run["bucket"], data[
                    run["start"] : run["end"] + window - 1
                ]

    for chunk in chunks(batches, "bytes"):
        # Emit bounded batches: overlapping passages can be many times the size of their text.
        passages = iter_passages(chunk)
        while batch_rows := list(islice(passages, _SCAN_WINDOWS)):
            row_indices, *columns = map(pa.array, zip(*batch_rows))
            yield pa.record_batch(
                [
                    chunk["doc"].take(row_indices),
                    chunk["copies"].take(row_indices),
                    *columns,
                ],
                ["source", "copies", "start", "bucket", "bytes"],
            )


def _merge_adjacent_runs(runs: list[dict]) -> list[dict]:
    merged = runs[:1]
    for run in runs[1:]:
        last = merged[-1]
        is_adjacent = (last["end"], last["bucket"]) == (run["start"], run["bucket"])
        if is_adjacent and run["end"] - last["start"] <= _SCAN_WINDOWS:
            last["end"] = run["end"]
        else:
            merged.append(run)
    return merged


def _search_buckets(
    distinct: DataFrame, n_bytes: int, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return the repeated ``spans`` of each passage that has any, keyed by ``doc``.

    Suffix sorting costs far more per byte than Spark assumes when it coalesces partitions, so the
    number of tasks is set explicitly from the passages' total size, ``n_bytes``.
    """
    window = repeats.window
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, min(math.ceil(n_bytes / repeats.task_bytes), _MAX_TASKS))

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            schema = pa.schema(
                [batch[0].type.value_type["doc"], ("spans", pa.list_(_SPAN))]
            )
            rows = [
                row
                for bucket in batch[0]
                for row in _search_bucket(bucket.as_py(), window)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        distinct.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("doc", "bytes", "copies")))
        .drop("bucket")
        .mapInArrow(search_partition, f"doc {DOC_KEY_TYPE}, spans {_SPANS_TYPE}")
    )


def _search_bucket(passages: list[dict], window: int) -> Iterator[dict]:
    """Yield the repeated spans of the passages in one bucket.

    A passage with multiple copies is indexed once, and all its windows count as repeated.
    """
    text = b"".join(passage["bytes"] for passage in passages)
    sizes = [len(passage["bytes"]) for passage in passages]
    ends = np.cumsum(sizes)
    is_valid_start = np.arange(len(text)) + window <= np.repeat(ends, sizes)
    is_repeated = is_valid_start & np.repeat(
        [passage["copies"] > 1 for passage in passages], sizes
    )
    if (is_valid_start & ~is_repeated).any():
        is_repeated |= find_repeated_starts(text, is_valid_start, window)
    for passage, passage_mask in zip(passages, np.split(is_repeated, ends[:-1])):
        bounds = np.flatnonzero(
            np.diff(passage_mask, prepend=False, append=False)
        ).tolist()
        if bounds:
            spans = [
                (start, end + window - 1)
                for start, end in zip(bounds[::2], bounds[1::2])
            ]
            yield {"doc": passage["doc"], "spans": spans}


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda s, i: (i == 0) | (get(spans, i - 1)["end"] < s["start"])
    )
    last_spans = F.filter(
        spans,
        lambda s, i: (i == size(spans) - 1) | (s["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, removed_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        (remove_from_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
        pa.binary(),
    )
