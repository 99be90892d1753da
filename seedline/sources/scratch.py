"""Run-scoped scratch storage for intermediate results that must survive executor loss.

Each result is written to a uniquely named folder under the cluster's shared folder. The innermost
:class:`ScratchRun` owns that folder and deletes it once no result depends on it. No other folders
are ever deleted. Scratch data created outside a run is not cleaned up.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from threading import Lock
from typing import ParamSpec
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from seedline.sources.folders import FileSystemClient
from seedline.sources.lineage import folders_read

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_settings_lock = Lock()
_current_run: ContextVar["ScratchRun | None"] = ContextVar("scratch_run", default=None)
_Arguments = ParamSpec("_Arguments")


class ScratchRun:
    """Context manager that tracks scratch folders and deletes them on exit, even after an error."""

    def __init__(self):
        self._owned: dict[str, FileSystemClient] = {}

    def __enter__(self) -> "ScratchRun":
        self._outer = _current_run.get()
        self._token = _current_run.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _current_run.reset(self._token)
        self.keep_only()

    def adopt(self, fs: FileSystemClient, path: str) -> None:
        """Register a newly created folder for cleanup by this run."""
        self._owned[fs.qualified(path)] = fs

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete owned folders that these DataFrames do not read, e.g. after a loop iteration."""
        for path in self._owned.keys() - set().union(*map(folders_read, dfs)):
            self._owned.pop(path).remove(path)

    def hand_over(self, result_df: DataFrame) -> DataFrame:
        """Preserve the folders a result reads, transferring ownership to the outer run, if any."""
        if self._owned:
            for path in self._owned.keys() & folders_read(result_df):
                fs = self._owned.pop(path)
                if self._outer:
                    self._outer.adopt(fs, path)
        return result_df


def owns_scratch(
    work: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job or operator to clean up the scratch folders its result does not read."""

    @wraps(work)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with ScratchRun() as scratch:
            return scratch.hand_over(work(*args, **kwargs))

    return wrapper


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder for data that must be accessible from every node.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_temp_folder()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared folder."""
    return f"{get_shared_folder(spark)}/seedline-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup with the current run, if any."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    if run := _current_run.get():
        run.adopt(FileSystemClient(spark), folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    if run := _current_run.get():
        (checkpoint_path,) = folders_read(checkpointed_df)
        run.adopt(FileSystemClient(rows.sparkSession), checkpoint_path)
    return checkpointed_df


def save_step(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back with accurate size statistics.

    Use this instead of :func:`materialize` in loops. A checkpoint retains its estimated size, and
    joins multiply estimates, so their digit count grows exponentially until query planning stalls.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block.

    Lineage is preserved, so Spark can recompute partitions after executor loss. Coalescing of small
    partitions is enabled; by default, every pass would run one task per shuffle partition.
    """
    conf = rows.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_COALESCE_CACHED_PARTITIONS)
        conf.set(_COALESCE_CACHED_PARTITIONS, "true")
        try:
            rows.persist()
        finally:
            conf.set(_COALESCE_CACHED_PARTITIONS, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="seedline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
