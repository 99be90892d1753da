"""Helpers that limit memory and disk usage in jobs that process long documents."""

from pyspark.sql import DataFrame

from seedline.sources.batches import SMALL_BATCHES, in_small_batches
from seedline.sources.scratch import save_step

__all__ = ["SMALL_BATCHES", "in_small_batches", "save_large_step"]


def save_large_step(df: DataFrame) -> DataFrame:
    """Save an intermediate result and trigger cleanup of its shuffle files before the next step.

    Spark only deletes shuffle files after their plan is garbage collected, which can take up to
    30 minutes without an explicit GC.
    """
    saved_df = save_step(df)
    # Spark's listeners still reference the latest plan; run a trivial query to release it.
    saved_df.select().isEmpty()
    df.sparkSession._jvm.java.lang.System.gc()
    return saved_df
