"""Exact edit-distance join that uses blocking to avoid an all-pairs comparison."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    concat,
    element_at,
    exp,
    floor,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    substr,
    substring,
    trim,
    try_divide,
    xxhash64,
)

from seedline.functions.arrays import literal_rows
from seedline.operators.joins import key_sizes, lookup, tiled_join
from seedline.sources.scratch import save_step
from seedline.sources.tables import columns

# The per-row cost of splitting a block is roughly this many comparisons.
MAX_BLOCK_SIZE = 200
# Each split pass also has a fixed cost equal to comparing all pairs in this many full blocks.
_BLOCKS_PER_PASS = 200


def find_similar_pairs(
    names: DataFrame,
    candidates: DataFrame,
    scope_cols: Sequence[str],
    max_distance: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Find all ``name`` and ``candidate`` pairs in the same scope within ``max_distance`` edits.

    Case and leading or trailing spaces are ignored. The result includes each pair's ``distance``
    and may contain duplicates.
    """
    pairs = generate_candidate_pairs(
        names, candidates, scope_cols, max_distance, max_block_size
    )
    distance = levenshtein("name_text", "candidate_text", max_distance).cast("bigint")
    scored_pairs = pairs.select(
        *scope_cols, "name", "candidate", distance.alias("distance")
    )
    return scored_pairs.filter(col("distance") >= 0)


def generate_candidate_pairs(
    names: DataFrame,
    candidates: DataFrame,
    scope_cols: Sequence[str],
    max_distance: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Generate the pairs that may be within ``max_distance``, with both normalized strings.

    Candidates are split into ``max_distance + 1`` segments, so any matching name contains one
    segment unchanged and near its original position (Pass-Join: Li, Deng, Wang and Feng, 2011).
    Segments serve as blocking keys: only names and candidates in the same block are paired.

    A frequent segment such as ``University`` produces a skewed block. Matching strings stay within
    the distance when that segment is removed, so the block is split by segmenting the remaining
    text in the same way.
    """
    join_keys = [*scope_cols, "block"]
    n_segments = max_distance + 1
    shifts_by_side = _segment_shifts(max_distance), [
        (0, index, 0) for index in range(n_segments)
    ]
    length = F.length("rest") - col("growth")
    even_boundaries = array(
        *(floor(i * length / n_segments) for i in range(n_segments + 1))
    )
    sides = [
        _assign_blocks(
            _normalize_names(df, scope_cols, name_col), shifts, even_boundaries
        )
        for df, name_col, shifts in zip(
            (names, candidates), ("name", "candidate"), shifts_by_side
        )
    ]
    finalized = []
    while (
        splits := _find_split_points(*sides, join_keys, n_segments, max_block_size)
    ) is not None:
        finalized.append([lookup(df, splits, join_keys, "anti") for df in sides])
        sides = [
            save_step(
                _assign_blocks(
                    lookup(df, splits, join_keys, "inner"), shifts, col("borders")
                )
            )
            for df, shifts in zip(sides, shifts_by_side)
        ]
    return tiled_join(
        *(reduce(DataFrame.unionByName, side) for side in zip(sides, *finalized)),
        join_keys,
    )


def _normalize_names(
    df: DataFrame, scope_cols: Sequence[str], name_col: str
) -> DataFrame:
    normalized = lower(trim(name_col))
    initial_cols = {f"{name_col}_text": normalized, "rest": normalized, "block": lit(0)}
    return df.select(*scope_cols, name_col).withColumns(initial_cols)


def _assign_blocks(
    df: DataFrame, shifts: Sequence[tuple[int, int, int]], boundaries: Column
) -> DataFrame:
    """Explode by segment shift, hash each segment into ``block`` and remove it from ``rest``."""
    schema = columns("growth int, segment_no int, shift int")
    segment_no = col("segment_no")
    length = F.length("rest") - col("growth")
    start, end = (
        col("borders")[n] + col("shift") for n in (segment_no, segment_no + 1)
    )
    block = xxhash64(
        "block", length, segment_no, substring("rest", start + 1, end - start)
    )
    remainder = concat(left("rest", start), substr("rest", end + 1))
    return (
        df.select("*", inline(literal_rows(shifts, schema)))
        .withColumn("borders", boundaries)
        .filter((length >= 0) & (length == element_at("borders", -1)))
        .filter((start >= 0) & (end <= F.length("rest")))
        .withColumns({"block": block, "rest": remainder})
        .drop("borders", *schema)
    )


def _find_split_points(
    names: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    n_segments: int,
    max_block_size: int,
) -> DataFrame | None:
    """Return segment boundaries (``borders``) per skewed block, or None if none is worth splitting.

    Each segment gets an equal share of the per-position entropy of the candidates' remaining text,
    so text common to all of them does not cause skew again. A block is split only if that is
    estimated to halve its pair count.
    """
    block_sizes = key_sizes(names, candidates, join_keys)
    skewed_blocks = save_step(
        block_sizes.filter(least("n_left", "n_right") > max_block_size)
    )
    n_pairs = skewed_blocks.selectExpr("sum(double(n_left) * n_right)").first()[0] or 0
    if n_pairs < _BLOCKS_PER_PASS * max_block_size**2:
        return None
    window = Window.partitionBy(*join_keys)
    entropy = col("surprise")
    entropy_midpoint = F.sum(entropy).over(window.orderBy("place")) - entropy / 2
    segment_no = floor(
        n_segments * try_divide(entropy_midpoint, F.sum(entropy).over(window))
    )
    splits = save_step(
        lookup(candidates, skewed_blocks, join_keys, "semi")
        .select(*join_keys, posexplode(split("rest", "")).alias("place", "letter"))
        .groupBy(*join_keys, "place", "letter")
        .count()
        .groupBy(*join_keys, "place")
        .agg(log(F.pow(F.sum("count"), 2) / F.sum(F.pow("count", 2))).alias("surprise"))
        .withColumn("segment_no", least(segment_no, lit(n_segments - 1)))
        .groupBy(*join_keys, "segment_no")
        .agg(
            (F.max("place") + 1).alias("end"),
            exp(-F.sum(entropy)).alias("share_of_pairs"),
        )
        .groupBy(*join_keys)
        .agg(
            array_prepend(sort_array(collect_list("end")), 0).alias("borders"),
            F.sum("share_of_pairs").alias("share_of_pairs"),
        )
        .filter((size("borders") > n_segments) & (col("share_of_pairs") < 0.5))
        .select(*join_keys, "borders")
    )
    return None if splits.isEmpty() else splits


def _segment_shifts(max_distance: int) -> list[tuple[int, int, int]]:
    """List each segment's possible shifts in a name ``growth`` characters longer than a candidate.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    """
    return [
        (length_diff, segment_no, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_no in range(max_distance + 1)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    ]
