"""Deduplication and coverage checks for the page archive.

A page is one source's list for a division and season. A capture is one fetch of a page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seedline.domain import LAST_SEASON, PAGE_KEY, SOURCES, seasons_through
from seedline.operators.joins import lookup
from seedline.operators.keyed import latest
from seedline.sources.inputs import is_spread
from seedline.sources.scratch import save_step

SEASONS = seasons_through(LAST_SEASON)


def is_successful_fetch() -> Column:
    """Check for HTTP 200 and non-null HTML, without validating the content. Never null."""
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def recency_key() -> Column:
    """Return a sort key that orders a page's captures from oldest to newest."""
    return struct("fetched_at", "page_id")


def in_scope(
    sources: Sequence[str] = SOURCES, seasons: Sequence[int] = SEASONS
) -> Column:
    """Check whether a capture belongs to the given sources and seasons."""
    return col("source").isin(*sources) & col("season").isin(*seasons)


def get_latest_captures(
    captures: DataFrame,
    sources: Sequence[str] = SOURCES,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return the latest successful capture of each page, ignoring any later failed fetches."""
    return latest(
        captures.filter(in_scope(sources, seasons) & is_successful_fetch()),
        PAGE_KEY,
        recency_key(),
    )


def get_latest_archived_captures(
    archive: DataFrame, sources: Sequence[str], seasons: Sequence[int]
) -> DataFrame:
    """Compute :func:`get_latest_captures` for a scan without sorting or shuffling most of the HTML.

    Only pages fetched more than once need deduplicating. A scan with few splits is still shuffled
    in full, because that distributes parsing across all cores.
    """
    if not is_spread(archive):
        return get_latest_captures(archive, sources, seasons)
    fetched = archive.filter(in_scope(sources, seasons) & (col("http_status") == 200))
    keyed = fetched.withColumn("_page", xxhash64(*PAGE_KEY))
    duplicate_keys = save_step(
        keyed.groupBy("_page").count().filter("count > 1").select("_page")
    )
    unique, duplicates = (
        keyed.join(duplicate_keys, "_page", how).drop("_page")
        for how in ("anti", "semi")
    )
    return unique.filter(is_successful_fetch()).union(
        get_latest_captures(duplicates, sources, seasons)
    )


def build_latest_capture_index(
    captures: DataFrame, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Return the metadata of :func:`get_latest_captures` (no HTML), with capture counts per page."""
    candidate = when(is_successful_fetch(), struct("fetched_at", "page_id", "url"))
    return (
        captures.filter(in_scope(SOURCES, seasons))
        .select(*PAGE_KEY, candidate.alias("capture"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("capture").alias("newest"),
            count("*").alias("n_captures"),
            count("capture").alias("n_usable"),
        )
        .filter(col("n_usable") > 0)
        .select(
            *PAGE_KEY,
            "newest.page_id",
            "newest.url",
            "newest.fetched_at",
            "n_captures",
            "n_usable",
        )
    )


def page_coverage(captures: DataFrame, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """Return every expected page for each known division, with its fetch ``status``.

    ``failed`` and ``missing`` pages need refetching. ``before_start`` pages predate the
    division's first season in the archive and probably never existed.
    """
    attempts = captures.groupBy(*PAGE_KEY).agg(
        count("*").alias("n_captures"),
        bool_or(is_successful_fetch()).alias("any_usable"),
        F.max("fetched_at").alias("last_attempt"),
    )
    expected = (
        captures.groupBy("league_id", "division_no")
        .agg(F.min("season").alias("start"))
        .withColumn("source", explode(lit(list(SOURCES))))
        .withColumn("season", explode(lit(list(seasons)).cast("array<bigint>")))
    )
    status = (
        when(col("any_usable"), "ok")
        .when(col("n_captures").isNotNull(), "failed")
        .when(col("season") < col("start"), "before_start")
        .otherwise("missing")
    )
    return expected.join(attempts, list(PAGE_KEY), "left").select(
        "league_id",
        "division_no",
        "source",
        "season",
        zeroifnull("n_captures").alias("n_captures"),
        status.alias("status"),
        "last_attempt",
    )


def pages_to_fetch(captures: DataFrame, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """Return the failed and missing pages, each with the ``url`` to fetch.

    A source's URLs for a division differ only by year, so the URL is derived from the latest capture
    whose URL contains its year, by replacing the last occurrence. It is null if no capture qualifies.
    """
    join_key = ["league_id", "division_no", "source"]
    year_regex = format_string(r"(?s)\A(.*)%d(.*)\z", "season")
    dated_captures = captures.filter(col("url").contains(col("season").cast("string")))
    url_templates = (
        latest(dated_captures, join_key, recency_key())
        .withColumn("around_year", year_regex)
        .selectExpr(
            *join_key,
            "regexp_extract(url, around_year, 1) AS before",
            "regexp_extract(url, around_year, 2) AS after",
        )
    )
    pending = page_coverage(captures, seasons).filter(
        col("status").isin("failed", "missing")
    )
    url = concat("before", col("season").cast("string"), "after")
    return lookup(pending, url_templates, join_key).select(
        *join_key, "season", "status", url.alias("url")
    )
