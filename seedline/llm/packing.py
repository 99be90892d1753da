"""Sequence packing of documents into training windows that each match the target source mixture.

Each source is a token queue, and deficit round-robin fills each window from all queues. The unit
of work is a lane, a range of consecutive windows. The schedule determines which range of each queue
a lane consumes, so tokens are shuffled once, directly to their lane. Lanes are equally sized
regardless of source skew, and only the final window can need padding.

A source whose share is under one token per window cannot appear in every window. All such sources
are pooled into one queue and interleaved by a second round-robin that tracks deficits in a table.
"""

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from math import isqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count_if,
    expr,
    floor,
    lit,
    spark_partition_id,
    transform,
    zeroifnull,
)

from seedline.functions.draws import uniform
from seedline.llm.documents import doc_id, text_or_empty
from seedline.llm.mixture import Mixture
from seedline.llm.shipping import broadcast_model
from seedline.llm.token_ids import WORD_CACHE_SIZE, Encoder
from seedline.llm.words import chunks
from seedline.sources.scratch import save_step

Batches = Iterator[pa.RecordBatch]

MAX_BROADCAST_ROWS = 500_000
_COUNT_CACHE_SIZE = 1 << 20
_WEIGHT_SCALE = 2**40
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset", "queue")
_PIECE_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>"


@dataclass(frozen=True)
class PackingLayout:
    """Window size in tokens, end-of-document and padding token ids, and windows per lane."""

    window: int = 4096
    end_id: int = 2
    pad_id: int = 0
    lane_windows: int = 64

    @property
    def lane_tokens(self) -> int:
        return self.window * self.lane_windows


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    proportions: Mapping[str, float] | None = None,
    layout: PackingLayout = PackingLayout(),
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Return a row per window: 0-based ``sequence_id``, little-endian uint32 ``ids`` and ``pieces``.

    A piece is a span of ``length`` tokens from a document of ``doc_tokens`` tokens, located at
    ``start`` in the document and ``offset`` in the window; ``queue`` is the source it counts toward.
    Each token belongs to exactly one piece. Null or empty text yields only the end-of-document
    token. The last window is padded unless its length is a power of two.

    ``proportions`` maps sources to their share of a window. All other sources, including null, use
    the unnamed queue and split the remaining share. By default, each source's share is its fraction
    of all tokens, so the mixture holds throughout. Input partition order is preserved per source.
    ``remembered_words`` is the word cache size; it trades task memory for speed and does not affect
    the result.
    """
    if proportions and (
        min(proportions.values()) <= 0 or sum(proportions.values()) > 1 + 1e-9
    ):
        raise ValueError("proportions must be positive and add up to at most 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, layout.end_id, remembered_words)
    tokenized_df = save_step(_tokenize(docs, encoder))
    queued_df, sources, sizes = _assign_queues(
        tokenized_df, list(proportions or ()), layout
    )
    packing_kwargs = {
        "mixture": _build_mixture(sizes, proportions),
        "layout": layout,
        "id_type": encoder.id_type,
    }
    queue_names = array(*map(lit, [None, *sources])).cast("array<string>")
    return (
        queued_df.mapInArrow(
            partial(_split_at_lane_boundaries, **packing_kwargs),
            "lane long, queue long, position long, doc_id long, doc_tokens long, start long, "
            "ids binary",
        )
        .groupBy("lane")
        .applyInArrow(
            lambda lane: _fill_lane(lane, **packing_kwargs),
            f"sequence_id long, ids binary, pieces array<{_PIECE_TYPE}>",
        )
        .withColumn(
            "pieces",
            transform(
                "pieces",
                lambda p: p.withField("queue", queue_names[p["queue"].cast("int")]),
            ),
        )
    )


def _assign_queues(
    tokenized_df: DataFrame, requested_sources: list[str], layout: PackingLayout
) -> tuple[DataFrame, list[str], list[int]]:
    """Return the documents with their ``queue`` and ``position``, plus queue sources and sizes.

    Queue 0 is the unnamed, pooled queue. Dedicated queues go to the requested sources or, by
    default, to sources with at least one token per window, whose count is bounded by window size.
    """
    source_window = Window.partitionBy("source")
    blocks_df = save_step(
        tokenized_df.groupBy("source", "block")
        .agg(F.sum("doc_tokens").alias("size"))
        .withColumn(
            "block_start", _exclusive_cumsum("size", source_window.orderBy("block"))
        )
        .withColumn("source_size", F.sum("size").over(source_window))
    )
    is_first = col("block_start") == 0
    agg_exprs = zeroifnull(F.sum("size")), F.count("*"), count_if(is_first)
    total_tokens, n_blocks, n_sources = blocks_df.agg(*agg_exprs).first()
    is_large = col("source").isNotNull() & (
        col("source_size") >= total_tokens / layout.window
    )
    dedicated_df = blocks_df.filter(
        is_first
        & (col("source").isin(requested_sources) if requested_sources else is_large)
    )
    dedicated_sizes = dict(dedicated_df.select("source", "source_size").collect())
    sources = requested_sources or sorted(dedicated_sizes)
    sizes = [
        total_tokens - sum(dedicated_sizes.values()),
        *(dedicated_sizes.get(source, 0) for source in sources),
    ]

    source_names = array(*map(lit, sources)).cast("array<string>")
    blocks_df = blocks_df.withColumn(
        "queue", zeroifnull(array_position(source_names, col("source")))
    )
    blocks_df = blocks_df.withColumnsRenamed(
        {"source": "block_source", "block": "block_no"}
    )
    docs = tokenized_df.join(
        broadcast(blocks_df) if n_blocks <= MAX_BROADCAST_ROWS else blocks_df,
        expr("source <=> block_source AND block = block_no"),
    ).withColumn("position", col("position") + col("block_start"))
    output_cols = ["doc_id", "queue", "position", "doc_tokens", "ids"]
    if n_sources - len(dedicated_sizes) < 2:
        return docs.select(*output_cols), sources, sizes
    pooled_df = _interleave_sources(
        docs.filter("queue = 0"), sizes[0] // layout.lane_tokens + 1
    )
    return (
        docs.filter("queue > 0")
        .select(*output_cols)
        .union(pooled_df.select(*output_cols)),
        sources,
        sizes,
    )


def _interleave_sources(docs: DataFrame, n_rounds: int) -> DataFrame:
    """Convert each document's ``position`` in its source to a position in the pooled queue.

    Each round credits a source with an equal fraction of its tokens. A document is scheduled once
    the credit covers a threshold fraction of it. The threshold is drawn once per source, so tiny
    sources are spread evenly.
    """
    required_credit = col("position") + uniform("turns", 0, "source") * col(
        "doc_tokens"
    )
    scheduled_df = docs.withColumn(
        "due", required_credit / col("source_size") * n_rounds
    )
    scheduled_df = scheduled_df.withColumn("round", floor("due"))
    rounds_df = scheduled_df.groupBy("round").agg(F.sum("doc_tokens").alias("n_tokens"))
    # A two-level prefix sum (by era, then round) keeps window partitions near sqrt(n_rounds) rows.
    rounds_df = save_step(
        rounds_df.withColumn("era", expr(f"round div {isqrt(n_rounds)}"))
    )
    eras_df = rounds_df.groupBy("era").agg(F.sum("n_tokens").alias("n_tokens"))
    eras_df = eras_df.select(
        "era", _exclusive_cumsum("n_tokens", Window.orderBy("era")).alias("era_start")
    )
    offset_in_era = _exclusive_cumsum(
        "n_tokens", Window.partitionBy("era").orderBy("round")
    )
    round_starts_df = rounds_df.join(eras_df, "era").select(
        "round", (col("era_start") + offset_in_era).alias("start")
    )
    round_window = Window.partitionBy("round").orderBy("due", "source", "position")
    offset_in_round = _exclusive_cumsum("doc_tokens", round_window)
    return scheduled_df.join(round_starts_df, "round").withColumn(
        "position", col("start") + offset_in_round
    )


def _exclusive_cumsum(col_name: str, window_spec: WindowSpec) -> Column:
    return F.sum(col_name).over(window_spec) - col(col_name)


def _build_mixture(
    sizes: list[int], proportions: Mapping[str, float] | None
) -> Mixture:
    weights = sizes
    if proportions:
        shares = [1 - sum(proportions.values()), *proportions.values()]
        weights = [round(share * _WEIGHT_SCALE) for share in shares]
    return Mixture(sizes, [max(weight, 1) for weight in weights])


def _tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each document's ``ids`` and per-source ``position`` in its partition (``block``)."""
    # Workers reuse the broadcast across tasks, which also preserves the encoder's word cache.
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def tokenize(batches: Batches) -> Batches:
        encoder = encoder_bc.value
        source_offsets = Counter()
        for chunk in chunks(batches):
            ids = encoder.encode(chunk["text"])
            counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // encoder.id_type.itemsize
            )
            positions = []
            for source, count in zip(chunk["source"].to_pylist(), counts.tolist()):
                positions.append(source_offsets[source])
                source_offsets[source] += count
            passthrough_cols = {name: chunk[name] for name in ("doc_id", "source")}
            yield pa.record_batch(
                passthrough_cols
                | {"position": positions, "doc_tokens": counts, "ids": ids}
            )

    schema = "doc_id long, source string, position long, doc_tokens long, ids binary"
    return (
        docs.select(doc_id(), col("source").cast("string"), text_or_empty())
        .mapInArrow(tokenize, schema)
        .withColumn("block", spark_partition_id())
    )


def _split_at_lane_boundaries(
    batches: Batches, mixture: Mixture, layout: PackingLayout, id_type: np.dtype
) -> Batches:
    """Split documents into segments at the lane boundaries of their queue."""
    lanes = range(mixture.total // layout.lane_tokens + 1)
    memoize = lru_cache(_COUNT_CACHE_SIZE // len(mixture.sizes))
    get_queue_offsets = memoize(lambda lane: mixture.served(lane * layout.lane_tokens))
    itemsize = id_type.itemsize
    for chunk in chunks(batches, "ids"):
        segments = []
        columns = (chunk[name].to_pylist() for name in ("queue", "position", "ids"))
        for row_idx, (queue, position, ids) in enumerate(zip(*columns)):
            start = 0
            while start * itemsize < len(ids):
                lane = (
                    bisect_right(
                        lanes,
                        position + start,
                        key=lambda n: get_queue_offsets(n)[queue],
                    )
                    - 1
                )
                end = get_queue_offsets(lane + 1)[queue] - position
                segments.append(
                    (row_idx, lane, start, ids[start * itemsize : end * itemsize])
                )
                start = end
        row_indices, lane_ids, starts, token_ids = map(pa.array, zip(*segments))
        passthrough_cols = {
            n: chunk[n].take(row_indices)
            for n in ("queue", "position", "doc_id", "doc_tokens")
        }
        yield pa.record_batch(
            {"lane": lane_ids} | passthrough_cols | {"start": starts, "ids": token_ids}
        )


def _fill_lane(
    lane: pa.Table, mixture: Mixture, layout: PackingLayout, id_type: np.dtype
) -> pa.Table:
    """Pack one lane's document segments into windows according to the mixture schedule."""
    queues = [deque() for _ in mixture.sizes]
    for segment in lane.sort_by("position").to_pylist():
        queues[segment["queue"]].append(
            segment | {"ids": np.frombuffer(segment["ids"], id_type)}
        )
    lane_id = lane["lane"][0].as_py()
    lane_start = lane_id * layout.lane_tokens
    windows, pieces = [], []
    for allocations in mixture.rounds(
        lane_start, lane_start + layout.lane_tokens, layout.window
    ):
        size = sum(allocations) if sum(allocations).bit_count() == 1 else layout.window
        window = np.full(size, layout.pad_id, "<u4")
        pieces.append(list(_fill_window(queues, allocations, window)))
        windows.append(window.tobytes())
    piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    return pa.table(
        {
            "sequence_id": lane_id * layout.lane_windows + np.arange(len(windows)),
            "ids": pa.array(windows, pa.binary()),
            "pieces": pa.array(pieces, pa.list_(piece_type)),
        }
    )


def _fill_window(
    queues: list[deque], allocations: list[int], window: np.ndarray
) -> Iterator[tuple]:
    """Move each queue's allocated tokens into the window, yielding metadata for each piece."""
    offset = 0
    for queue_idx, (queue, remaining) in enumerate(zip(queues, allocations)):
        while remaining:
            head = queue[0]
            length = min(remaining, len(head["ids"]))
            window[offset : offset + length] = head["ids"][:length]
            yield head["doc_id"], head["start"], length, head[
                "doc_tokens"
            ], offset, queue_idx
            head["ids"], head["start"] = head["ids"][length:], head["start"] + length
            if not len(head["ids"]):
                queue.popleft()
            offset = offset + length
            remaining = remaining - length
