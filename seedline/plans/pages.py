"""Jobs that inspect the archive of rating pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seedline.domain import EFFICIENCY, LAST_SEASON, seasons_through
from seedline.operators import captures, page_audits, page_records
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.inputs import repartition_scan
from seedline.sources.scratch import owns_scratch


@owns_scratch
def current_pages(
    spark: SparkSession, data_dir: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """Select the latest successfully fetched capture of each page for import."""
    archive = LeagueData(spark, data_dir).rating_pages
    return captures.build_latest_capture_index(archive, seasons_through(last_season))


@owns_scratch
def season_page_coverage(
    spark: SparkSession, data_dir: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """List the expected pages for each division and flag those that need refetching."""
    archive = LeagueData(spark, data_dir).rating_pages
    return captures.page_coverage(archive, seasons_through(last_season))


@owns_scratch
def page_fetch_list(
    spark: SparkSession, data_dir: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """List the URL of every page that a crawler still needs to fetch."""
    archive = LeagueData(spark, data_dir).rating_pages
    return captures.pages_to_fetch(archive, seasons_through(last_season))


@owns_scratch
def page_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell, link, block and font text from every capture with non-null HTML."""
    archive = LeagueData(spark, data_dir).rating_pages
    return page_records.extract_texts(
        repartition_scan(archive).filter(col("html").isNotNull())
    )


@owns_scratch
def power_marker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw records from all power captures to help detect layout changes."""
    return page_audits.extract_raw_power_records(
        repartition_scan(LeagueData(spark, data_dir).rating_pages)
    )


@owns_scratch
def column_type_inference(
    spark: SparkSession, data_dir: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """Infer the type of each efficiency column per page and season to detect unexpected text."""
    archive = LeagueData(spark, data_dir).rating_pages
    pages = steps.current_pages(archive, EFFICIENCY, seasons_through(last_season))
    return page_audits.infer_column_types(pages)


@owns_scratch
def page_validation(
    spark: SparkSession, data_dir: str, *, last_season: int = LAST_SEASON
) -> DataFrame:
    """Validate every capture and identify an older valid fallback where the latest is invalid."""
    archive = repartition_scan(LeagueData(spark, data_dir).rating_pages)
    return page_audits.validate_captures(archive, seasons_through(last_season))


@owns_scratch
def page_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams that changed between the last two valid captures of an efficiency page."""
    return page_audits.find_efficiency_revisions(
        repartition_scan(LeagueData(spark, data_dir).rating_pages)
    )
