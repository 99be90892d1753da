"""Idempotent streaming sinks that stay correct when Spark replays a batch after a restart."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from seedline.functions.arrays import is_in_values
from seedline.sources.scratch import ScratchRun, cached, save_step
from seedline.sources.tables import Table, columns
from seedline.sources.warehouse import Warehouse, collect_distinct_values

ROWS_PER_FILE = 2_000_000
_METADATA_COLUMNS = columns("batch_no bigint, moment int, period int")


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints under the warehouse root.

    Scratch data is cleaned up after each batch, so the stream can run indefinitely.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with ScratchRun():
            handler(batch, batch_no)

    checkpoint_path = f"{warehouse.root}/stream_progress/{stream_name}"
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def with_atomic_commit(
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[Warehouse, DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Return a handler that commits each batch's writes atomically across all tables."""

    def handler(batch: DataFrame, batch_no: int) -> None:
        with warehouse.transaction(f"batch {batch_no} of {stream_name}") as txn:
            write_batch(txn, batch, batch_no)

    return handler


def append_batch(
    warehouse: Warehouse, table: Table, batch: DataFrame, batch_no: int
) -> None:
    """Append a batch in a single commit tagged with its batch number, so a replay is a no-op.

    Rows are counted first to size the output; otherwise each state partition writes a small file.
    """
    materialized_df = save_step(batch)
    if n_files := math.ceil(materialized_df.count() / ROWS_PER_FILE):
        output_df = materialized_df.repartition(n_files).withColumn(
            "batch_no", lit(batch_no)
        )
        warehouse.append(table, output_df, batch_no)


@dataclass(frozen=True)
class Journal:
    """An append-only, time-partitioned table with one row per ``key``.

    ``moment`` is a SQL expression for an integer time value, such as a day or season, which must
    be the same for all rows with a given key. Each partition covers ``period`` time values and its
    files are sorted by ``moment``, so a batch lists only the relevant partitions and reads only
    the matching row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    moment: str
    period: int = 1

    @property
    def table(self) -> Table:
        derived_cols = {
            "moment": self.moment,
            "period": f"floor(({self.moment}) / {self.period})",
        }
        schema = {**self.columns, **_METADATA_COLUMNS}
        return Table(
            self.name, schema, ("period",), derived=derived_cols, sort_by=("moment",)
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read all rows, excluding the metadata columns."""
        return warehouse.read_or_empty(self.table).drop(*_METADATA_COLUMNS)

    def around(self, warehouse: Warehouse, df: DataFrame, slack: int = 0) -> "Excerpt":
        """Return the journal slice within ``slack`` of the time values in ``df``."""
        journal = replace(
            self, moment=warehouse.fitted(self.table, df).derived["moment"]
        )
        input_times = collect_distinct_values(df, journal.moment) - {None}
        time_values = {
            time + offset for time in input_times for offset in range(-slack, slack + 1)
        }
        return Excerpt(journal, warehouse, time_values)


@dataclass(frozen=True)
class Excerpt:
    """A slice of a journal, limited to the time values that one batch needs."""

    journal: Journal
    warehouse: Warehouse
    moments: set[int]

    def read(self) -> DataFrame:
        """Read the rows in this slice, including the ``batch_no`` that wrote each one."""
        df = self.warehouse.read_folders(self.journal.table, self._folders)
        return df.filter(is_in_values("moment", self.moments))

    def add(self, df: DataFrame, batch_no: int, rebalance: bool = True) -> DataFrame:
        """Append rows with new keys and return all rows written by this batch.

        Replaying a committed batch appends nothing and returns the same rows.
        """
        new_df = df.join(self.read(), list(self.journal.key), "anti")
        output_df = new_df.withColumn("batch_no", lit(batch_no))
        self.warehouse.append(self.journal.table, output_df, batch_no, rebalance)
        return self.read().filter(col("batch_no") == batch_no)

    @property
    def _folders(self) -> set[str]:
        return {f"period={time // self.journal.period}" for time in self.moments}


def rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    batch_no: int,
    changes_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions affected by ``changes_df`` by applying ``transform`` to their rows.

    The commit is tagged with the batch number, so readers see only complete batches and a
    replayed batch is not double-counted.
    """
    table = warehouse.fitted(table, changes_df)
    if partitions := collect_distinct_values(changes_df, table.folder):
        with warehouse.transaction(f"batch {batch_no} of {table.name}") as txn:
            txn.patch(
                table,
                partitions,
                transform(txn.read_folders(table, partitions)),
                batch_no,
            )


def upsert_running_totals(
    warehouse: Warehouse,
    table: Table,
    batch_no: int,
    updates_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Upsert a batch into running totals, keyed by the non-aggregated, non-derived columns."""
    keys = [
        name
        for name in table.columns
        if name not in agg_funcs and name not in table.derived
    ]
    aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    with cached(table.conform(updates_df).groupBy(*keys).agg(*aggs)) as changes_df:
        rewrite_partitions(
            warehouse,
            table,
            batch_no,
            changes_df,
            lambda df: df.select(changes_df.columns)
            .union(changes_df)
            .groupBy(*keys)
            .agg(*aggs),
        )
