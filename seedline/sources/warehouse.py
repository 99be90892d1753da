"""Versioned Parquet tables on any file system that Spark can write to.

Every write (full overwrite, partition overwrite or append) goes to a new folder under ``versions``
and is then published by a commit. Existing files are never modified, readers are isolated from
writers, and an interrupted run leaves only orphaned folders that no commit references.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seedline.functions.arrays import is_in_values
from seedline.sources import catalog
from seedline.sources.commits import Addition, Commit, CommitLog, Edit, Version
from seedline.sources.folders import FileSystemClient
from seedline.sources.inputs import create_empty_dataframe
from seedline.sources.scratch import new_run_folder
from seedline.sources.shards import is_sharded, with_sized_buckets
from seedline.sources.tables import Table

# Each patch adds a folder that readers must list, including its superseded partitions.
MAX_PATCHES = 8
# Tiered compaction: this many additions in a tier are merged into one in the next tier. Both the
# folder count and the write amplification grow logarithmically with the number of appends.
TIER_SIZE = 32
VERSIONS_DIR = "versions"
# Patch and addition folders are named as partitions of this column so one scan can read them all.
_WRITE_ID_COLUMN = "write_id"
_WRITTEN_MARKER = "_written"


def collect_distinct_values(rows: DataFrame, expression: str) -> set:
    """Collect the distinct values of a SQL expression, such as partition paths or dates."""
    return {value for (value,) in rows.selectExpr(expression).distinct().collect()}


class Warehouse:
    """Storage for a job's tables. The root defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_folder(spark)
        self.folders = FileSystemClient(spark)
        self.log = CommitLog(self.folders, f"{self.root}/_commits")

    def version(self, name: str) -> Version | None:
        """Return the current version of a table, or None if it has never been committed."""
        return self.log.latest().versions.get(name)

    def snapshot(self, commit_no: int | None = None) -> "Snapshot":
        """Return a snapshot as of a commit (the latest by default), isolated from later commits."""
        return Snapshot(
            self, self.log.latest() if commit_no is None else self.log.get(commit_no)
        )

    @contextmanager
    def transaction(self, message: str) -> Iterator["Snapshot"]:
        """Yield a snapshot and commit its writes atomically if the block succeeds."""
        txn = self.snapshot()
        yield txn
        txn.commit(message)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists. An incomplete initial load does not count."""
        return self._layout(table) is not None

    def fitted(self, table: Table, *sources: DataFrame) -> Table:
        """Return the table with its stored bucketing or, if new, buckets sized for the sources.

        Callers that update a table by league bucket must use the returned definition.
        """
        if version := self._layout(table):
            return replace(table, derived=version.table.derived)
        return with_sized_buckets(table, *sources)

    def read(self, table: Table) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it has not been written."""
        version = self._layout(table)
        if not version:
            raise FileNotFoundError(
                f"table {table.name} has not been written under {self.root}"
            )
        return self._rows(version)

    def table(self, name: str) -> DataFrame:
        """Read a committed table by name, using its stored schema."""
        version = self.version(name)
        if not version:
            raise FileNotFoundError(
                f"table {name} has not been committed under {self.root}"
            )
        return self._rows(version)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.holds(table)
            else create_empty_dataframe(self.spark, table)
        )

    def read_folders(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing any others. Missing partitions are skipped."""
        version = self._layout(table)
        requested = set(partitions)
        if not version:
            return create_empty_dataframe(self.spark, table)
        partitions_by_folder = version.holders(requested)
        base_paths = self._existing(
            _build_partition_paths(
                version.folder, partitions_by_folder.pop(version.folder, [])
            )
        )
        update_paths = self._existing(
            path
            for entry in partitions_by_folder.items()
            for path in _build_partition_paths(*entry)
        )
        for addition in version.additions:
            update_paths += _build_partition_paths(
                addition.folder, requested.intersection(addition.partitions)
            )
        scans = [self._scan(table, version.folder, base_paths)] if base_paths else []
        if update_paths:
            scans.append(self._scan_updates(table, update_paths).drop(_WRITE_ID_COLUMN))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_dataframe(self.spark, table)
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        catalog_name: str | None = None,
        built_from: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table and read it back. ``rows`` may be derived from the table itself.

        ``catalog_name`` exposes the table to SQL under that name. Disable ``rebalance`` if the rows
        are already evenly distributed across tasks; each task then writes one file per partition.
        """
        with self.transaction(f"replace {table.name}") as txn:
            version = Version(
                table, _new_version_folder(table), built_from, catalog_name
            )
            location = self._location(version.folder)
            if table.bucket_by:
                _writer(table, rows).saveAsTable(
                    catalog.catalog_id(version), path=location
                )
            else:
                _writer(table, rows, rebalance).save(location)
            txn.stage(table.name, version)
            return txn.read(table)

    def patch(
        self,
        table: Table,
        partitions: Collection[str],
        rows: DataFrame,
        batch_no: int | None = None,
    ) -> None:
        """Overwrite the given partitions. ``rows`` may be derived from the table itself.

        All target partitions change in one commit, including any left empty; data in the others is
        unchanged. Every row must belong to a target partition. A micro-batch that has already been
        committed is skipped.
        """
        with self.transaction(f"update {table.name}") as txn:
            if txn._includes(table, batch_no):
                return
            folder = _new_update_folder(table)
            version = Version(table, folder)
            if current_version := txn._layout(table):
                if partitions_to_compact := current_version.stragglers(
                    partitions, MAX_PATCHES
                ):
                    rows = table.conform(rows).union(
                        txn.read_folders(table, partitions_to_compact)
                    )
                version = current_version.patched(
                    {*partitions, *partitions_to_compact}, folder
                )
            _writer(table, rows).save(self._location(folder))
            txn.stage(table.name, replace(version, batch_no=batch_no))

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table into a single folder, merging in its patches and additions."""
        with self.transaction(f"compact {name}") as txn:
            df, version = txn.table(name), txn.version(name)
            if len(version.folders) > 1:
                df = txn.replace(version.table, df)
                txn.stage(name, replace(txn.version(name), batch_no=version.batch_no))
            return df

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a result or report table using the DataFrame's schema, and read it back."""
        return self.replace(Table.like(name, rows), rows)

    def create_if_absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read a table, first creating it from ``rows`` if it does not exist."""
        return self.read(table) if self.holds(table) else self.replace(table, rows)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch_no: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically append rows to a table, creating it if needed.

        Concurrent appends are safe. A micro-batch that has already been committed is skipped.
        See :meth:`replace` for ``rebalance``.
        """
        with self.transaction(f"append to {table.name}") as txn:
            if txn._includes(table, batch_no):
                return
            addition = self._write_addition(table, rows, rebalance=rebalance)
            apply_addition = partial(Version.extended, addition=addition)
            version = txn.amend(
                table.name, self._edit(table, addition.folder, apply_addition, batch_no)
            )
            while tier_additions := version.full_tier(TIER_SIZE):
                merged_df = self._added_rows(table, tier_additions).hint("rebalance")
                compacted = self._write_addition(
                    table, merged_df, tier_additions[0].tier + 1
                )
                version = txn.amend(
                    table.name,
                    partial(Version.merged, sources=tier_additions, copy=compacted),
                )

    def put_partition(
        self, table: Table, rows: DataFrame, **partition_values: int
    ) -> None:
        """Overwrite a single partition, even if ``rows`` is empty.

        The table is created if needed. The write does not depend on other partitions, so it can be
        applied on top of concurrent commits.
        """
        partition = "/".join(
            f"{name}={partition_values[name]}" for name in table.partition_by
        )
        folder = _new_update_folder(table)
        literals = {name: lit(value) for name, value in partition_values.items()}
        output_df = table.conform(rows.withColumns(literals)).drop(*partition_values)
        output_df.write.parquet(self._location(f"{folder}/{partition}"))
        apply_patch = partial(Version.patched, partitions=[partition], folder=folder)
        with self.transaction(f"replace {partition} of {table.name}") as txn:
            txn.amend(table.name, self._edit(table, folder, apply_patch))

    def _edit(
        self,
        table: Table,
        folder: str,
        update_fn: Callable[[Version], Version],
        batch_no: int | None = None,
    ) -> Edit:
        """Build an edit that adds a folder to the table, or creates the table from it if absent."""
        legacy_version = self._plain_folder(table)

        def apply_edit(version: Version | None) -> Version:
            current_version = version or legacy_version
            new_version = (
                update_fn(current_version)
                if current_version
                else Version(table, folder)
            )
            return replace(new_version, batch_no=batch_no)

        return apply_edit

    def _includes(self, table: Table, batch_no: int | None) -> bool:
        version = None if batch_no is None else self.version(table.name)
        return version is not None and version.batch_no == batch_no

    def _write_addition(
        self, table: Table, rows: DataFrame, tier: int = 0, rebalance: bool = True
    ) -> Addition:
        folder = _new_update_folder(table)
        location = self._location(folder)
        _writer(table, rows, rebalance).save(location)
        return Addition(
            folder, tuple(self.folders.partitions(location, table.partition_by)), tier
        )

    def _layout(self, table: Table) -> Version | None:
        return self.version(table.name) or self._plain_folder(table)

    def _plain_folder(self, table: Table) -> Version | None:
        """Detect a legacy table that predates the commit log by the marker file in its folder."""
        has_marker = self.folders.exists(f"{self.root}/{table.name}/{_WRITTEN_MARKER}")
        return Version(table, table.name) if has_marker else None

    def _rows(self, version: Version) -> DataFrame:
        """Read a table version in at most three scans, regardless of the number of updates."""
        table = version.table
        if table.bucket_by:
            return catalog.register_version(
                self.spark, version, self._location(version.folder)
            )
        df = self._scan(table, version.folder, [version.folder])
        if version.patches:
            partition_expr = f"coalesce({table.stored_folder}, '')"
            active_patch_keys = [
                f"{_parse_write_id(folder)}/{name}"
                for name, folder in version.patches.items()
            ]
            patches_df = self._scan_updates(table, version.holders(version.patches))
            patches_df = patches_df.filter(
                is_in_values(
                    f"concat({_WRITE_ID_COLUMN}, '/', {partition_expr})",
                    active_patch_keys,
                )
            )
            df = df.filter(~is_in_values(partition_expr, version.patches)).union(
                patches_df.drop(_WRITE_ID_COLUMN)
            )
        return (
            df.union(self._added_rows(table, version.additions))
            if version.additions
            else df
        )

    def _added_rows(self, table: Table, additions: Iterable[Addition]) -> DataFrame:
        paths = [
            path
            for addition in additions
            for path in _build_partition_paths(addition.folder, addition.partitions)
        ]
        return self._scan_updates(table, paths).drop(_WRITE_ID_COLUMN)

    def _scan_updates(self, table: Table, paths: Iterable[str]) -> DataFrame:
        table_with_write_id = replace(
            table, columns={**table.columns, _WRITE_ID_COLUMN: "string"}
        )
        return self._scan(table_with_write_id, f"{VERSIONS_DIR}/{table.name}", paths)

    def _scan(self, table: Table, base_path: str, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", self._location(base_path)
        )
        quoted_columns = (f"`{name}`" for name in table.columns)
        return reader.parquet(*map(self._location, paths)).select(*quoted_columns)

    def _existing(self, paths: Iterable[str]) -> list[str]:
        return [path for path in paths if self.folders.exists(f"{self.root}/{path}")]

    def _location(self, folder: str) -> str:
        return self.folders.qualified(f"{self.root}/{folder}")


class Snapshot(Warehouse):
    """The warehouse as of one commit. Its writes are invisible to others until :meth:`commit`."""

    def __init__(self, warehouse: Warehouse, base_commit: Commit):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.folders = warehouse.folders
        self.log = warehouse.log
        self.base = base_commit
        self._staged: dict[str, Version | None] = {}
        self._edits: list[tuple[str, Edit]] = []
        self._used: set[str] = set()
        self._announcements: list[Callable[[], None]] = []

    def version(self, name: str) -> Version | None:
        self._used.add(name)
        return self._staged.get(name, self.base.versions.get(name))

    @contextmanager
    def transaction(self, message: str) -> Iterator["Snapshot"]:
        """Yield this snapshot, so nested transactions commit with the enclosing one."""
        yield self

    def changes_since(
        self, previous_snapshot: "Snapshot", name: str, *columns: str
    ) -> DataFrame:
        """Diff a table against an earlier snapshot, with each row's count delta in ``change``.

        Compares the given columns, or all columns by default. Reads only overwritten partitions
        and, for the other partitions, folders that have been appended or compacted.
        """
        old_version = previous_snapshot.version(name)
        new_version = self.version(name)
        changed_partitions = (
            new_version.differences(old_version)
            if old_version and new_version
            else None
        )

        def read_with_sign(
            snapshot: Snapshot, other_version: Version | None, sign: int
        ) -> DataFrame:
            if changed_partitions is None:
                df = snapshot.table(name)
            else:
                df = snapshot.read_folders(new_version.table, changed_partitions)
                if additions := snapshot.version(name).own_additions(
                    other_version, changed_partitions
                ):
                    df = df.union(self._added_rows(new_version.table, additions))
            return df.select(*columns or "*", lit(sign).alias("change"))

        signed_df = read_with_sign(self, old_version, 1).unionByName(
            read_with_sign(previous_snapshot, new_version, -1)
        )
        net_changes_df = signed_df.groupBy(*signed_df.columns[:-1]).agg(
            F.sum("change").alias("change")
        )
        return net_changes_df.filter("change != 0")

    def stage(self, name: str, version: Version | None) -> None:
        """Stage a fully written table version for commit, or pass None to drop the table."""
        self._used.add(name)
        self._staged[name] = version
        if version and version.view:
            location = self._location(version.folder)
            self.after_commit(
                partial(catalog.point_view_at, self.spark, version, location)
            )

    def amend(self, name: str, edit: Edit) -> Version:
        """Stage an edit. Concurrent writes are allowed unless this snapshot reads the table."""
        self._edits.append((name, edit))
        self._staged[name] = edit(self._staged.get(name, self.base.versions.get(name)))
        return self._staged[name]

    def after_commit(self, callback: Callable[[], None]) -> None:
        """Register a post-commit hook for work that exposes new tables, such as creating a view."""
        self._announcements.append(callback)

    def commit(self, message: str) -> None:
        """Commit the staged changes, failing if another run has replaced a table this one used."""
        if self._staged:
            changes = {
                name: version
                for name, version in self._staged.items()
                if name in self._used
            }
            edits = [
                (name, edit) for name, edit in self._edits if name not in self._used
            ]
            self.base = self.log.add(changes, message, self.base, self._used, edits)
            self._staged, self._edits = {}, []
        while self._announcements:
            self._announcements.pop(0)()


def _new_version_folder(table: Table) -> str:
    return f"{VERSIONS_DIR}/{table.name}/{uuid.uuid4().hex}"


def _new_update_folder(table: Table) -> str:
    if table.bucket_by or _WRITE_ID_COLUMN in table.columns:
        raise ValueError(
            f"with buckets or a column {_WRITE_ID_COLUMN}, {table.name} can only be replaced"
        )
    return f"{VERSIONS_DIR}/{table.name}/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"


def _parse_write_id(folder: str) -> str:
    return folder.rpartition("=")[2]


def _build_partition_paths(folder: str, partitions: Iterable[str]) -> list[str]:
    return [f"{folder}/{partition}" for partition in partitions]


def _writer(table: Table, rows: DataFrame, rebalance: bool = True) -> DataFrameWriter:
    is_prepartitioned = is_sharded(rows) and table.partition_by[:1] == ("season",)
    rows = table.conform(rows)
    if table.bucket_by:
        rows = rows.repartition(table.n_buckets, *table.bucket_by)
    elif table.partition_by and rebalance and not is_prepartitioned:
        # Rebalance to get well-sized files while still splitting large seasons across tasks.
        rows = rows.hint("rebalance", *table.partition_by)
    if table.sort_by and not table.bucket_by:
        rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
    writer = rows.write.format("parquet").partitionBy(*table.partition_by)
    writer.option("compression", "zstd")
    if table.bucket_by:
        writer.bucketBy(table.n_buckets, *table.bucket_by).sortBy(
            *table.sort_by or table.bucket_by
        )
    return writer
