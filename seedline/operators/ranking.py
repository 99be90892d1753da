"""Distributed ranking and order statistics for groups too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from seedline.functions.arrays import literal_rows
from seedline.operators.joins import lookup
from seedline.sources.scratch import materialize
from seedline.sources.tables import columns

_HISTOGRAM_BITS = 11


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    out_of: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. Tie order is arbitrary; group columns must be non-null.

    ``out_of`` optionally names an additional column for the group size.

    A window would send a whole group to one task. Range partitioning lets a group span many tasks:
    a row's number is its position in its partition plus the group's rows in earlier partitions.
    The sorted rows are materialized because sampled range bounds differ from run to run.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_range")
    n_preceding = F.sum("_size").over(cumulative_window) - col("_size")
    size_cols = (
        {out_of: F.sum("_size").over(Window.partitionBy(*group_cols))} if out_of else {}
    )
    offsets = (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_first_place"))
        .withColumns({"_shift": n_preceding + 1 - col("_first_place"), **size_cols})
    )
    row_number = (col("_place") + col("_shift")).alias(output_col)
    return lookup(sorted_df, offsets, [*group_cols, "_range"]).select(
        *df.columns, row_number, *size_cols
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add a rank per group by descending value, with gaps after ties. Null values rank as null."""
    numbered_df = with_row_number(
        df.withColumn("_value", value), group_cols, [desc("_value")], "_place_no"
    )
    ranks = numbered_df.groupBy(*group_cols, "_value").agg(
        F.min("_place_no").alias(output_col)
    )
    return lookup(numbered_df, ranks, [*group_cols, "_value"]).select(
        *df.columns, output_col
    )


def find_order_statistics(
    df: DataFrame,
    group_col: str,
    value_col: str,
    group_ranks: Sequence[tuple[int, int]],
    bounds: tuple[int, int] = (-(2**63), 2**63 - 1),
) -> list[int]:
    """Return the k-th smallest integer for each of a few (group, k) pairs, where k is 1-based.

    Avoids sorting the data. Each pass builds a histogram of about 2,000 bins and keeps the bin
    containing the rank. Six passes cover any 64-bit range, or two if ``bounds`` are millions apart.
    """
    key, value = col(group_col), col(value_col)
    queries = [_RankQuery(group_id, rank, *bounds) for group_id, rank in group_ranks]
    while pending := [query for query in queries if query.low < query.high]:
        ranges = literal_rows(
            (
                (index, q.group_id, q.low, q.high, q.bin_bits)
                for index, q in enumerate(pending)
            ),
            columns(
                "_target int, _group bigint, _low bigint, _high bigint, _bin_bits int"
            ),
        )
        bins = (
            df.select(key, value, inline(ranges))
            .filter((key == col("_group")) & value.between(col("_low"), col("_high")))
            .groupBy("_target", call_function("shiftright", value, col("_bin_bits")))
            .agg(struct(F.min(value), F.max(value), F.count("*")).alias("bin"))
            .collect()
        )
        for index, query in enumerate(pending):
            query.narrow(sorted(row["bin"] for row in bins if row["_target"] == index))
    return [query.low for query in queries]


@dataclass
class _RankQuery:
    """Search state for the value at rank ``place`` among a group's values in ``[low, high]``."""

    group_id: int
    place: int
    low: int
    high: int

    @property
    def bin_bits(self) -> int:
        return max((self.high - self.low).bit_length() - _HISTOGRAM_BITS, 0)

    def narrow(self, bins: Sequence[tuple[int, int, int]]) -> None:
        for low, high, count in bins:
            if self.place <= count:
                self.low, self.high = low, high
                return
            self.place -= count
        raise ValueError(f"group {self.group_id} has too few rows")
