"""Streaming query that updates both rating tables from page captures."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from seedline.domain import PAGE_KEY, SOURCES
from seedline.operators.captures import (
    get_latest_captures,
    in_scope,
    is_successful_fetch,
    recency_key,
)
from seedline.operators.joins import lookup
from seedline.operators.page_records import (
    parse_pages,
    rating_rows,
    filter_rejected_pages,
)
from seedline.parallel import run_concurrently
from seedline.sources.scratch import materialize
from seedline.sources.tables import (
    VALIDATED_CAPTURE_COLUMNS,
    LEAGUE_BUCKET,
    LIVE_RATINGS,
    MAX_BUCKETS,
)
from seedline.sources.warehouse import Warehouse
from seedline.streaming.sinks import (
    Journal,
    for_each_batch,
    with_atomic_commit,
    rewrite_partitions,
)

# Records every capture that was once the latest for its page, with its rejection reason, if any.
# This cannot be derived from the rating tables because rejected captures produce no rows there.
APPLIED_CAPTURES = {
    source: Journal(
        f"applied_{source}_captures",
        VALIDATED_CAPTURE_COLUMNS,
        key=["page_id"],
        moment=f"season * {MAX_BUCKETS} + {LEAGUE_BUCKET}",
        period=MAX_BUCKETS,
    )
    for source in SOURCES
}


def refresh_ratings(
    captures: DataFrame,
    warehouse: Warehouse,
    dictionary: DataFrame,
    seasons: Sequence[int],
) -> DataStreamWriter:
    """Replace a page's rating rows whenever a newer, successfully fetched capture arrives.

    Stale captures and failed fetches are skipped without parsing. Both sources commit atomically.
    """

    def refresh_source(
        txn: Warehouse, batch_df: DataFrame, batch_no: int, source: str
    ) -> None:
        journal = APPLIED_CAPTURES[source].around(
            txn, batch_df.filter(col("source") == source)
        )
        applied_df = journal.read().filter(col("batch_no") < batch_no)
        newer_df = _filter_newer_captures(
            get_latest_captures(batch_df, [source], seasons), applied_df
        )
        pages_df = materialize(parse_pages(newer_df, source))
        replaced_pages_df = journal.add(pages_df, batch_no)
        replace_rows = partial(
            _replace_page_rows,
            replaced_pages_df,
            rating_rows(pages_df, dictionary, source),
        )
        rewrite_partitions(
            txn, LIVE_RATINGS[source], batch_no, replaced_pages_df, replace_rows
        )

    def write_batch(txn: Warehouse, batch_df: DataFrame, batch_no: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            *(partial(refresh_source, txn, batch_df, batch_no, s) for s in SOURCES),
        )

    usable_df = captures.filter(in_scope(SOURCES, seasons) & is_successful_fetch())
    return for_each_batch(
        usable_df,
        warehouse,
        "ratings",
        with_atomic_commit(warehouse, "ratings", write_batch),
    )


def read_quarantined_captures(warehouse: Warehouse, source: str) -> DataFrame:
    """Return the captures the stream rejected for a source, with their rejection reasons."""
    return filter_rejected_pages(APPLIED_CAPTURES[source].read(warehouse))


def _filter_newer_captures(captures: DataFrame, applied_df: DataFrame) -> DataFrame:
    latest_applied_df = applied_df.groupBy(*PAGE_KEY).agg(
        F.max(recency_key()).alias("applied")
    )
    return captures.join(latest_applied_df, list(PAGE_KEY), "left").filter(
        col("applied").isNull() | (recency_key() > col("applied"))
    )


def _replace_page_rows(
    pages: DataFrame, new_rows: DataFrame, current: DataFrame
) -> DataFrame:
    unchanged_df = lookup(
        current, pages, ["league_id", "season", "division_no"], "anti"
    )
    return unchanged_df.select(*new_rows.columns).union(new_rows)
