"""Pass large strings to Python workers in bounded batches, regardless of table size."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

# Executors and Python workers both retain the buffers allocated for their largest batch.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def in_small_batches(df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a copy of its session with small Parquet and Arrow batch sizes.

    Derived DataFrames use these sizes whenever they are evaluated. The original session is not
    modified, and any batch size set explicitly on it takes precedence.
    """
    original_session = df.sparkSession
    original_conf = original_session.conf.getAll
    if SMALL_BATCHES.keys() <= original_conf.keys():
        return df
    session = original_session.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in (
        SMALL_BATCHES | original_conf
    ).items() - session.conf.getAll.items():
        # Application-wide configs cannot be set per session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
