"""Co-partition tables so that one shuffle serves all operations within a league and season.

Deduplication, merging updates, lookup joins for both sides and writing by season each shuffle on a
different key, and the rows get wider along the way. However, all of those keys are scoped to a
league and season. Sharded rows carry a ``SHARD`` column; including it in the keys lets Spark group,
join and write them without another shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, pmod, zeroifnull

from seedline.sources.tables import LEAGUE_BUCKET, LEAGUE_GROUP, Table

SHARD = "_shard"
ROWS_PER_SHARD = 500_000
# Skew threshold: Spark can split a skewed partition in its own join shuffles, but not a shard.
MAX_ROWS_TOGETHER = 2_000_000
# Up to this many consecutive seasons map to distinct shards, so each shard writes about one file.
_SEASON_SLOTS = 16
# Each stored league bucket has one directory per season, which should hold about one shard.
ROWS_PER_BUCKET = _SEASON_SLOTS * ROWS_PER_SHARD
MIN_BUCKETS = 16


@dataclass(frozen=True)
class Shards:
    """Partitioning scheme that hashes leagues into ``per_season`` shards. Zero disables it."""

    per_season: int = 0

    @classmethod
    def fitting(cls, *tables: DataFrame) -> "Shards":
        """Choose a shard count from the tables' row counts, or disable sharding on heavy skew.

        If a league group would overload a shard, each step shuffles on its own key instead, which
        reduces or splits the skewed partitions.
        """
        keys_df = reduce(
            DataFrame.union, (df.select("league_id", "season") for df in tables)
        )
        league_counts_df = keys_df.groupBy(expr(LEAGUE_GROUP), "season").count()
        slot_stats = (
            league_counts_df.groupBy(_season_slot())
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        if any(max_count > MAX_ROWS_TOGETHER for _, _, max_count in slot_stats):
            return cls()
        return cls(
            get_partition_count(
                max((total for _, total, _ in slot_stats), default=0), ROWS_PER_SHARD
            )
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the ``SHARD`` column and repartition into one partition per shard, if enabled."""
        if not self.per_season:
            return df
        shard_id = _season_slot() * self.per_season + expr(
            league_partition_expr(self.per_season)
        )
        with_shard_df = df.withColumn(SHARD, shard_id.cast("int"))
        return with_shard_df.repartitionById(_SEASON_SLOTS * self.per_season, SHARD)


UNSHARDED = Shards()


def with_sized_buckets(table: Table, *sources: DataFrame) -> Table:
    """Return the table, with fewer league buckets if the sources would produce many small files."""
    if not any(LEAGUE_BUCKET in sql for sql in table.derived.values()):
        return table
    buckets_df = reduce(
        DataFrame.union, (df.selectExpr(LEAGUE_BUCKET) for df in sources)
    )
    n_rows, n_used_buckets = (
        buckets_df.toDF("bucket").agg(count("*"), count_distinct("bucket")).first()
    )
    n_target_buckets = max(get_partition_count(n_rows, ROWS_PER_BUCKET), MIN_BUCKETS)
    if n_used_buckets <= n_target_buckets:
        return table
    bucket_expr = league_partition_expr(n_target_buckets)
    derived = {
        name: sql.replace(LEAGUE_BUCKET, bucket_expr)
        for name, sql in table.derived.items()
    }
    return replace(table, derived=derived)


def get_partition_count(n_rows: int, rows_per_partition: int) -> int:
    """Return the smallest power-of-two partition count that can hold ``n_rows``."""
    return 1 << (max(n_rows - 1, 0) // rows_per_partition).bit_length()


def league_partition_expr(n_partitions: int) -> str:
    """Return the SQL expression for a league's hash partition.

    With power-of-two counts, each finer partition is contained in a single coarser one.
    """
    return f"pmod(xxhash64({LEAGUE_GROUP}), {n_partitions})"


def is_sharded(*tables: DataFrame) -> bool:
    """Return whether all tables are sharded. Tables used together must use the same ``Shards``."""
    return all(SHARD in df.columns for df in tables)


def get_shard_local_keys(keys: Sequence[str], *tables: DataFrame) -> list[str]:
    """Return the keys, with ``SHARD`` appended to avoid a shuffle if all tables are sharded.

    The keys must include league and season.
    """
    return [*keys, SHARD] if is_sharded(*tables) else list(keys)


def _season_slot() -> Column:
    return pmod(zeroifnull("season"), _SEASON_SLOTS)
