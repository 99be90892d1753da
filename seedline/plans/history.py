"""Commit history, time travel and maintenance jobs. ``data_dir`` is another job's output path."""

from pyspark.sql import DataFrame, SparkSession

from seedline.sources.commits import Commit, Version
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.tables import columns
from seedline.sources.warehouse import VERSIONS_DIR, Warehouse
from seedline.streaming.inbox import DELIVERIES_PREFIX


def show_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "bracket_results",
    commit_no: int = 0,
) -> DataFrame:
    """Read a table as of the given commit, or the latest commit by default."""
    return Warehouse(spark, data_dir).snapshot(commit_no or None).table(table)


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each commit and the tables it changed."""
    commits = _list_commits(Warehouse(spark, data_dir))
    rows = []
    for parent, commit in zip([Commit(), *commits], commits):
        names = sorted({*parent.versions, *commit.versions})
        changed = [
            name
            for name in names
            if parent.versions.get(name) != commit.versions.get(name)
        ]
        rows.append((commit.number, commit.committed_at, commit.note, changed))
    schema_ddl = (
        "commit_no bigint, committed_at timestamp, note string, tables array<string>"
    )
    return create_small_dataframe(spark, rows, columns(schema_ddl))


def table_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "training_games",
    since_commit: int = 1,
) -> DataFrame:
    """Return the rows inserted into or deleted from a table since a commit.

    ``change`` is the net change in the row's occurrence count, so it is negative for deletions.
    Partitions whose files are unchanged are not read.
    """
    warehouse = Warehouse(spark, data_dir)
    return warehouse.snapshot().changes_since(warehouse.snapshot(since_commit), table)


def compact_table(
    spark: SparkSession, data_dir: str, *, table: str = "merged_games"
) -> DataFrame:
    """Compact an incrementally updated table into one directory, superseding the previous ones."""
    return Warehouse(spark, data_dir).compact(table)


def restore_commit(spark: SparkSession, data_dir: str, *, commit_no: int) -> DataFrame:
    """Atomically restore the tables to an earlier commit without copying data.

    The restore is itself a commit, so it can be undone. Merges and resumable imports are rolled
    back along with their ingestion state, so their next run catches up. Streams cannot be rolled
    back, so their tables are left unchanged. Returns the commit history.
    """
    warehouse = Warehouse(spark, data_dir)
    target_versions = _get_restorable_versions(warehouse.log.get(commit_no))
    with warehouse.transaction(f"restore commit {commit_no}") as txn:
        for name, version in target_versions.items():
            if not all(
                txn.folders.exists(f"{txn.root}/{folder}") for folder in version.folders
            ):
                raise FileNotFoundError(
                    f"commit {commit_no}'s version of {name} has been deleted"
                )
        for name in {*target_versions, *_get_restorable_versions(txn.base)}:
            txn.stage(name, target_versions.get(name))
    return commit_history(spark, data_dir)


def version_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table version on disk as current, superseded or uncommitted.

    Jobs never delete versions because concurrent readers may be using them. Use this listing for
    external cleanup. An uncommitted version belongs to a run that has failed or is still running.
    """
    warehouse = Warehouse(spark, data_dir)
    commits = _list_commits(warehouse)
    fs = warehouse.folders
    rows = []
    last_commit_by_folder = {
        folder: commit.number
        for commit in commits
        for version in commit.versions.values()
        for folder in version.folders
    }
    for table in fs.children(f"{warehouse.root}/{VERSIONS_DIR}"):
        for name in fs.children(f"{warehouse.root}/{VERSIONS_DIR}/{table}"):
            folder = f"{VERSIONS_DIR}/{table}/{name}"
            commit_no = last_commit_by_folder.get(folder)
            state = {None: "uncommitted", len(commits): "current"}.get(
                commit_no, "superseded"
            )
            rows.append(
                (
                    table,
                    folder,
                    state,
                    commit_no,
                    *fs.size(f"{warehouse.root}/{folder}"),
                )
            )
    schema = columns(
        "table_name string, folder string, state string, last_commit_no bigint, n_files bigint, "
        "n_bytes bigint"
    )
    return create_small_dataframe(spark, rows, schema)


def _get_restorable_versions(commit: Commit) -> dict[str, Version]:
    return {
        name: version
        for name, version in commit.versions.items()
        if version.batch_no is None and not name.startswith(DELIVERIES_PREFIX)
    }


def _list_commits(warehouse: Warehouse) -> list[Commit]:
    return [warehouse.log.get(i + 1) for i in range(warehouse.log.latest().number)]
