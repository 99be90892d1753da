"""Incremental processing of the input partitions that have changed since the last run."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from seedline.functions.arrays import is_in_values
from seedline.sources.manifest import ALL_ROWS, FileManifest
from seedline.sources.tables import Table
from seedline.sources.warehouse import Warehouse, collect_distinct_values

PROGRESS_PREFIX = "parts_taken_by_"


class InputChangeTracker:
    """Detect changed input partitions by persisting a checksum for each value of ``part``.

    Current checksums come from a :class:`FileManifest`, so only new files are read. Unlike a
    high-water mark, this detects inserts with any ID or date, as well as updates and deletes.
    Compacting or moving files does not mark a partition as changed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        scans: Sequence[DataFrame],
        part: Column,
        view: str = ALL_ROWS,
    ):
        name = name.replace("/", "_")
        self.manifest = FileManifest(warehouse, f"files_for_{name}", scans, part, view)
        self._warehouse, self._now = warehouse, self.manifest.checksums()
        self._table = Table.like(PROGRESS_PREFIX + name, self._now)
        checksums_df = self._now.union(warehouse.read_or_empty(self._table))
        unmatched_df = (
            checksums_df.groupBy(*checksums_df.columns).count().filter("count = 1")
        )
        self.changed = collect_distinct_values(unmatched_df, "part")

    def commit(self, pending: Collection = ()) -> None:
        """Mark all input partitions as processed, except those in ``pending``."""
        self._warehouse.replace(
            self._table, self._now.filter(~is_in_values("part", pending))
        )


def refresh(
    warehouse: Warehouse,
    table: Table,
    scans: Sequence[DataFrame],
    build: Callable[..., DataFrame],
    view: str = ALL_ROWS,
) -> DataFrame:
    """Incrementally refresh a table from scans that map onto its partitions, and return it.

    ``build`` receives the table's existing rows followed by each scan, all filtered to the changed
    partitions, and returns the rebuilt partitions. Only files with rows in those partitions are
    read. The table and its input checksums are committed in the same transaction.
    """
    with warehouse.transaction(f"refresh {table.name}") as txn:
        if (resized_table := txn.fitted(table, *scans)) != table:
            # A manifest built for a different bucket layout cannot be reused.
            table, view = resized_table, f"{view} by {resized_table.folder}"
        tracker = InputChangeTracker(txn, table.name, scans, expr(table.folder), view)
        if not txn.holds(table):
            txn.replace(table, build(txn.read_or_empty(table), *scans))
        elif tracker.changed:
            existing_df = txn.read_folders(table, tracker.changed)
            rebuilt_df = build(existing_df, *tracker.manifest.rows_of(tracker.changed))
            txn.patch(table, tracker.changed, rebuilt_df)
        if tracker.changed:
            tracker.commit()
        return txn.read(table)


def rebuild_if_stale(
    warehouse: Warehouse,
    name: str,
    built_from: str,
    build: Callable[[Warehouse], DataFrame],
    **layout,
) -> DataFrame:
    """Read a table, rebuilding it first unless it was last built from the same inputs.

    Any writes made by ``build`` are committed in the same transaction. ``layout`` overrides fields
    of the table definition.
    """
    with warehouse.transaction(f"build {name}") as txn:
        current_version = txn.version(name)
        if current_version and current_version.built_from == built_from:
            return txn.table(name)
        df = build(txn)
        return txn.replace(
            replace(Table.like(name, df), **layout), df, built_from=built_from
        )
