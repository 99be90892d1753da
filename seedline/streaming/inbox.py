"""Run a streaming query over an inbox directory of incoming Parquet files."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from seedline.functions.numbers import epoch_day
from seedline.sources.incremental import PROGRESS_PREFIX, InputChangeTracker
from seedline.sources.tables import Table
from seedline.sources.warehouse import Warehouse

StreamWriterFactory = Callable[[DataFrame], DataStreamWriter]

MAX_FILES_PER_BATCH = 1_000
BACKFILL_DELIVERIES = 3
# Name prefix of the tables that track which days a backfill has delivered.
DELIVERIES_PREFIX = f"{PROGRESS_PREFIX}inbox_"


def drain(
    spark: SparkSession,
    inbox: str,
    table: Table,
    stream: StreamWriterFactory,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> None:
    """Resume a stream from its checkpoint, process all available files, then stop it."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    query = stream(reader.parquet(inbox)).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    warehouse: Warehouse,
    archive_df: DataFrame,
    arrival_col: str,
    stream: StreamWriterFactory,
    n_deliveries: int = BACKFILL_DELIVERIES,
) -> None:
    """Backfill a stream from an archive, in equal-sized chunks of arrival days.

    Each chunk is written to an inbox and processed in a separate run, as a scheduled job would
    have done. Days that were already delivered and have not changed are skipped, and files that
    contain only such days are not read.
    """
    inbox = Table.like(f"inbox/by_{arrival_col}", archive_df)
    arrival_day = epoch_day(arrival_col)
    inbox_path = f"{warehouse.root}/{inbox.name}"
    drain_inbox = partial(drain, warehouse.spark, inbox_path, inbox, stream)
    if warehouse.folders.exists(inbox_path):
        drain_inbox()
    tracker = InputChangeTracker(warehouse, inbox.name, [archive_df], arrival_day)
    pending_days = sorted(tracker.changed)
    chunk_size = math.ceil(len(pending_days) / n_deliveries)
    while pending_days:
        chunk = pending_days[:chunk_size]
        pending_days = pending_days[chunk_size:]
        inbox.conform(*tracker.manifest.rows_of(chunk)).write.parquet(
            inbox_path, mode="append"
        )
        tracker.commit(pending_days)
        drain_inbox()
