"""Joins that preserve parallelism when the join keys are skewed."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from seedline.domain import ROLE_PREFIXES
from seedline.functions.arrays import is_in_values
from seedline.operators.keyed import key_hash
from seedline.sources.lineage import is_bucketed
from seedline.sources.scratch import save_step
from seedline.sources.shards import is_sharded, get_shard_local_keys

ROWS_PER_TILE = 2_000
# The skew pre-check counts keys in this many hash buckets, which caps the rows each task shuffles.
_KEY_HASH_BUCKETS = 1 << 18
# Spark cannot split a table bucket, so the most frequent teams above this row count use a broadcast
# join instead. Every team left to the bucketed join then has less than 0.1% of all rows.
ROWS_PER_HOT_TEAM = 100_000
MAX_HOT_TEAMS = 2_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has one row per key. Null keys never match.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew handling only applies when both sides are shuffled specifically for this join, not
    when Spark reuses the partitioning of an upstream aggregation. Adding the key hash to the join
    keys prevents that reuse, and lets the join sort by integers instead of strings.
    """
    dtypes = (dict(side.dtypes) for side in (rows, table))
    if len({tuple(side[key] for key in keys) for side in dtypes}) > 1:
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    hash_col = key_hash(table, keys)
    joined = rows.withColumn("_key_hash", hash_col).join(
        table.withColumn("_key_hash", hash_col), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def key_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key on each side, as ``n_left`` and ``n_right``."""
    tagged = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    return tagged.groupBy(*keys).agg(
        count_if("_left").alias("n_left"), count_if(~col("_left")).alias("n_right")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, using two-sided salting.

    Such keys produce a large output from a small input, so Spark does not detect the skew. Each
    side is salted and replicated across the other side's salts, giving one tile per pair of salts.
    Rows with non-skewed keys are not replicated.
    """
    if not _may_have_hot_keys(left, right, keys, rows_per_tile):
        return left.join(right, list(keys))
    count_cols = ("n_left", "n_right")
    is_skewed = (least(*count_cols) > 0) & (greatest(*count_cols) > rows_per_tile)
    skewed_keys = save_step(key_sizes(left, right, keys).filter(is_skewed))
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    salted_keys = [*keys, *(f"_strip_of_{count_col}" for count_col in count_cols)]
    # An explicit partition count stops AQE from coalescing the tiles because their input is small.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        n_salts, n_other_salts = (
            ceil(coalesce(n, lit(1)) / rows_per_tile)
            for n in (count_col, other_count_col)
        )
        return (
            lookup(rows, skewed_keys, keys)
            .withColumn(
                f"_strip_of_{count_col}", pmod(xxhash64(*rows.columns), n_salts)
            )
            .withColumn(
                f"_strip_of_{other_count_col}",
                explode(sequence(lit(0), n_other_salts - 1)),
            )
            .drop(*count_cols)
            .repartition(n_partitions, *salted_keys)
        )

    return (
        salt_and_replicate(left, *count_cols)
        .join(salt_and_replicate(right, *count_cols[::-1]), salted_keys)
        .drop(*salted_keys[len(keys) :])
    )


def rename_for_role(table: DataFrame, role: str, scope: Sequence[str]) -> DataFrame:
    """Rename a team table's columns for one role, ``team`` or ``opponent``.

    ``team`` is renamed to the role and value columns get the role's prefix. The ``scope`` columns,
    which both sides of a game share, keep their names. The table itself is stored only once.
    """
    renames = {"team": role} | {name: name for name in scope}
    return table.toDF(
        *(renames.get(name, ROLE_PREFIXES[role] + name) for name in table.columns)
    )


def join_both_sides(
    pairs: DataFrame,
    table: DataFrame,
    scope: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a table's values for both sides of each game or matchup, as ``team_*`` and ``opp_*``.

    The table must be unique by ``scope`` and ``team``, so the join preserves the row count.
    """
    return join_team_values(pairs, table, scope, ROLE_PREFIXES, origin)


def join_team_values(
    rows: DataFrame,
    table: DataFrame,
    scope: Sequence[str],
    prefixes: Mapping[str, str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Left join a team table on each name column in ``prefixes``, prefixing the added columns.

    Names match exactly unless the table's ``team`` column has a collation, and keep their original
    spelling in the output. A table bucketed by its key is not shuffled. In that case hot keys are
    detected first, from ``rows`` or from ``origin``, an optional source that is cheaper to compute.
    If both inputs are already sharded, neither is shuffled again.
    """
    join_fn = lookup
    if is_sharded(rows, table):
        join_fn, scope = _sharded_left_join, get_shard_local_keys(scope, rows)
    elif is_bucketed(table):
        atomic_cols = (
            column.name
            for column in rows.schema
            if isinstance(column.dataType, AtomicType)
        )
        hot_hashes = _find_hot_key_hashes(
            rows if origin is None else origin, scope, prefixes
        )
        join_fn = partial(
            _bucketed_left_join, hot=hot_hashes, salt=xxhash64(*atomic_cols)
        )
    # Using the same join key name lets all lookups reuse one shuffle or broadcast of the table.
    key_renames = {name: name for name in scope} | {"team": "_name"}
    for column, prefix in prefixes.items():
        keyed_rows = rows.withColumn(
            "_name", col(column).cast(table.schema["team"].dataType)
        )
        prefixed_table = table.toDF(
            *(key_renames.get(name, prefix + name) for name in table.columns)
        )
        rows = join_fn(keyed_rows, prefixed_table, list(key_renames.values()))
    return rows.drop("_name")


def _may_have_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: int
) -> bool:
    """Return whether any key may exceed ``max_rows``, using hash bucket counts as an upper bound."""
    all_keys = left.select(*keys).union(right.select(*keys))
    bucket_counts = all_keys.groupBy(
        pmod(key_hash(all_keys, keys), _KEY_HASH_BUCKETS)
    ).count()
    return not bucket_counts.filter(col("count") > max_rows).isEmpty()


def _sharded_left_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join using a numeric sort key that clusters rows by league for better compression.

    The output is sorted by season. Otherwise a write partitioned by season would re-sort the wide
    joined rows while the join still holds them in memory, causing a full shard to spill.
    """
    league_hash = xxhash64("league_id")
    team_hash = key_hash(table, keys)
    sort_key = shiftleft(league_hash, 32).bitwiseOR(shiftrightunsigned(team_hash, 32))
    rows, table = (side.withColumn("_order", sort_key) for side in (rows, table))
    join_keys = ["season", "_order", *(key for key in keys if key != "season")]
    joined = rows.join(table.hint("merge"), join_keys, "left")
    return joined.select(*keys, *joined.columns[len(join_keys) :])


def _find_hot_key_hashes(
    rows: DataFrame, scope: Sequence[str], columns: Collection[str]
) -> set[int]:
    """Return the hashes of the most frequent keys that would overload their buckets."""
    hashes = explode(array(*(xxhash64(*scope, column) for column in columns)))
    counts = rows.select(hashes.alias("key")).groupBy("key").count()
    hot_keys = counts.filter(col("count") > ROWS_PER_HOT_TEAM).orderBy(desc("count"))
    return {key for key, _ in hot_keys.take(MAX_HOT_TEAMS)}


def _bucketed_left_join(
    rows: DataFrame, table: DataFrame, keys: list[str], hot: set[int], salt: Column
) -> DataFrame:
    """Left join on the keys alone to reuse the table's bucketing, broadcasting any hot keys."""
    if not hot:
        return rows.join(table, keys, "left")
    is_hot = is_in_values(f"xxhash64({', '.join(keys)})", hot)
    hot_renames = {name: f"_hot_{name}" for name in table.columns if name not in keys}
    broadcast_joined = rows.join(
        broadcast(table.filter(is_hot).withColumnsRenamed(hot_renames)), keys, "left"
    )
    # Hot rows already have their values, so replace their key with a salt to spread them out.
    salted_name = when(is_hot, salt.cast("string")).otherwise(col("_name"))
    joined = broadcast_joined.withColumns(
        {"_is_hot": is_hot, "_name": salted_name}
    ).join(table, keys, "left")
    value_exprs = {
        name: expr(f"IF(_is_hot, {hot_name}, {name})")
        for name, hot_name in hot_renames.items()
    }
    return joined.withColumns(value_exprs).drop("_is_hot", *hot_renames.values())
