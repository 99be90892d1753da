"""Key-based deduplication and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from seedline.sources.shards import SHARD, UNSHARDED, Shards, get_shard_local_keys

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, skipping collated strings because equal values can hash differently."""
    dtypes = dict(df.dtypes)
    return xxhash64(*(key for key in keys if "collate" not in dtypes[key]))


def latest(df: DataFrame, keys: Sequence[str], *order_by: Column | str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Only exact duplicates may tie."""
    return _first_per_key(df, keys, map(desc, order_by))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Only exact duplicates may tie."""
    return _first_per_key(df, keys, order_by)


def deduplicate_with_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_key` and add aggregates over all rows of each key."""
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(xxhash64(*keys), *keys)
        .agg(
            min_by(values, order_by).alias("_row"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .select(*keys, "_row.*", *aggregates)
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, adding each row's ``outcome``: kept, updated or inserted.

    Both sides must have unique, non-null keys. An update overwrites the columns that it contains,
    even with nulls, and leaves the target's other columns unchanged. No rows are deleted.
    """
    keys = get_shard_local_keys(keys, target, updates)
    value_cols = [name for name in updates.columns if name not in keys]
    merged = target.withColumn("_stored", lit(True)).join(
        updates.select(*keys, struct(*value_cols).alias("_update")), keys, "full"
    )
    update = col("_update")
    value_exprs = {
        name: (
            when(update.isNull(), col(name)).otherwise(update[name])
            if name in target.columns
            else update[name]
        )
        for name in value_cols
    }
    outcome = (
        when(update.isNull(), KEPT).when(col("_stored"), UPDATED).otherwise(INSERTED)
    )
    return merged.withColumns(value_exprs | {"outcome": outcome}).drop(
        "_stored", "_update"
    )


def merge_latest_values(
    target: DataFrame,
    updates: Sequence[DataFrame],
    keys: Sequence[str],
    shards: Shards = UNSHARDED,
) -> DataFrame:
    """Merge ``updates`` into ``target`` in order (last write wins). Each must be unique by key.

    The value columns are the last update's non-key columns. ``overridden`` flags values that come
    from an update, and ``original`` holds the target's values, or null for a new key. Key matching
    is null-safe. A target that is already partitioned into ``shards`` is not shuffled again.
    """
    values = struct(*(name for name in updates[-1].columns if name not in keys))
    versioned_updates = (
        df.select(*keys, values.alias("update"), lit(version).alias("layer"))
        for version, df in enumerate(updates)
    )
    latest_updates = latest(
        shards.deal(reduce(DataFrame.union, versioned_updates)), keys, "layer"
    )
    hash_col, keys = key_hash(target, keys).alias("_key_hash"), get_shard_local_keys(
        keys, target, latest_updates
    )
    old = target.select(hash_col, *keys, values.alias("original")).alias("old")
    new = latest_updates.select(hash_col, *keys, "update").alias("new")
    join_conditions = [
        expr(f"old.{key} {'=' if key in ('_key_hash', SHARD) else '<=>'} new.{key}")
        for key in ("_key_hash", *keys)
    ]
    return (
        old.join(new, join_conditions, "full")
        .select(
            *(coalesce(f"old.{key}", f"new.{key}").alias(key) for key in keys),
            coalesce("update", "original").alias("values"),
            col("update").isNotNull().alias("overridden"),
            "original",
        )
        .select(*keys, "values.*", "overridden", "original")
    )


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``.

    Spark runs this as a window group limit, so each task shuffles only one row per key, even for
    hot keys. The key hash comes first because sorting by one integer is about twice as fast as
    comparing several columns.
    """
    key_window = Window.partitionBy(
        key_hash(df, keys), *get_shard_local_keys(keys, df)
    ).orderBy(*order_by)
    return (
        df.withColumn("_place", row_number().over(key_window))
        .filter("_place = 1")
        .drop("_place")
    )
