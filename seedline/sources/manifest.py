"""Per-file row counts and checksums for an input, persisted so each file is summarized only once.

A file is identified by its path, size and modification time, so a rewritten file counts as one
removal and one addition. Listing does not open any files, and the driver holds a single ID per
file, which is less than Spark's own file index stores for a scan.
"""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, xxhash64

from seedline.functions.arrays import is_in_values
from seedline.sources.lineage import folders_read
from seedline.sources.scratch import save_step
from seedline.sources.tables import Table
from seedline.sources.warehouse import Warehouse, collect_distinct_values

ALL_ROWS = "all rows"
# Spark uses filters on this expression to prune files before planning any tasks.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_files(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Recursively list the data files under the given paths, returning a ``file_id`` for each."""
    files_df = spark.read.format("binaryFile").load(
        sorted(paths), recursiveFileLookup=True
    )
    return files_df.selectExpr(f"{_FILE_ID} AS file_id")


def fingerprint(spark: SparkSession, paths: Collection[str]) -> str:
    """Return a string that changes when any file under the paths is added, removed or modified."""
    files_df = list_files(spark, paths)
    n_files, checksum = files_df.agg(count("*"), _checksum(col("file_id"))).first()
    return f"{n_files} files with checksum {checksum}"


class FileManifest:
    """Row counts and checksums per file and logical partition (``part``) for a set of scans.

    The constructor incrementally refreshes the manifest table ``name``, reading only new files.
    If the scans are filtered, ``view`` must describe the filter; changing it forces a full rebuild.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        scans: Sequence[DataFrame],
        part: Column,
        view: str = ALL_ROWS,
    ):
        self._scans, self._part = scans, part
        listings = (list_files(warehouse.spark, folders_read(scan)) for scan in scans)
        self._present = _collect_file_keys(_union_with_input_no(listings))
        table = Table.like(name, self._summarize(self._present))
        previous_version = warehouse.version(name)
        if previous_version and previous_version.built_from == view:
            updated_df = self._update(warehouse.read(table))
        else:
            updated_df = self._summarize(self._present)
        if updated_df is not None:
            warehouse.replace(table, updated_df, built_from=view)
        self.entries = warehouse.read(table)

    def checksums(self) -> DataFrame:
        """Return the ``checksum`` of each ``part``, independent of which files hold its rows."""
        return (
            self.entries.groupBy("part")
            .agg(F.sum("checksum").alias("checksum"))
            .dropna()
        )

    def rows_of(self, parts: Collection) -> list[DataFrame]:
        """Filter each scan to the given partitions, reading only the files that contain them."""
        pruned_scans = self._reading(
            _collect_file_keys(self.entries.filter(is_in_values("part", parts)))
        )
        tagged_dfs = (scan.withColumn("_part", self._part) for scan in pruned_scans)
        return [
            df.filter(is_in_values("_part", parts)).drop("_part") for df in tagged_dfs
        ]

    def _update(self, entries_df: DataFrame) -> DataFrame | None:
        """Return the manifest entries for the current files, or None if nothing has changed."""
        known_files = _collect_file_keys(entries_df)
        new_files = self._present - known_files
        removed_files = known_files - self._present
        # Empty files have no manifest entry, so they appear new on every run.
        added_df = (
            save_step(self._summarize(new_files)) if new_files else entries_df.limit(0)
        )
        if not removed_files and added_df.isEmpty():
            return None
        return entries_df.filter(
            ~is_in_values("file_id", {file_id for _, file_id in removed_files})
        ).union(added_df)

    def _summarize(self, file_keys: set[tuple[int, int]]) -> DataFrame:
        def hash_rows(scan: DataFrame) -> DataFrame:
            # xxhash64 skips nulls, so include a null indicator for each column.
            row_hash = xxhash64(*scan.columns, *map(isnull, scan.columns))
            return scan.select(expr(_FILE_ID), self._part, row_hash).toDF(
                "file_id", "part", "row"
            )

        return (
            _union_with_input_no(map(hash_rows, self._reading(file_keys)))
            .groupBy("input_no", "file_id", "part")
            .agg(count("*").alias("n_rows"), _checksum(col("row")).alias("checksum"))
        )

    def _reading(self, file_keys: set[tuple[int, int]]) -> list[DataFrame]:
        """Prune the scans to the given files, using the shorter of an include or exclude list."""
        pruned_scans = []
        for input_no, scan in enumerate(self._scans):
            included_ids, excluded_ids = (
                {
                    file_id
                    for file_input_no, file_id in keys
                    if file_input_no == input_no
                }
                for keys in (file_keys, self._present - file_keys)
            )
            use_include_list = len(included_ids) < len(excluded_ids)
            predicate = (
                is_in_values(_FILE_ID, included_ids)
                if use_include_list
                else ~is_in_values(_FILE_ID, excluded_ids)
            )
            pruned_scans.append(scan.filter(predicate))
        return pruned_scans


def _union_with_input_no(dfs: Iterable[DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("input_no", lit(input_no)) for input_no, df in enumerate(dfs)
    )
    return reduce(DataFrame.union, tagged_dfs)


def _collect_file_keys(df: DataFrame) -> set[tuple[int, int]]:
    return set(map(tuple, collect_distinct_values(df, "struct(input_no, file_id)")))


def _checksum(hash_col: Column) -> Column:
    """Sum hashes into an order-independent checksum, using decimals to avoid overflow."""
    return F.sum(hash_col.cast("decimal(28, 0)"))
