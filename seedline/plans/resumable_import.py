"""Import both rating sources season by season so that an interrupted run can be resumed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from seedline.domain import EFFICIENCY, LAST_SEASON, SOURCES, seasons_through
from seedline.operators.captures import get_latest_captures
from seedline.operators.page_records import (
    parse_pages,
    rating_rows,
    filter_rejected_pages,
)
from seedline.parallel import run_concurrently
from seedline.plans.league_data import LeagueData
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.scratch import (
    ScratchRun,
    materialize,
    owns_scratch,
    save_step,
    new_scratch_folder,
)
from seedline.sources.tables import FINISHED_SEASONS, QUARANTINED_PAGES, RATINGS
from seedline.sources.warehouse import Warehouse


@owns_scratch
def resumable_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Import the seasons not yet completed by an earlier run in this output directory."""
    warehouse = Warehouse(spark, output_dir)
    import_seasons(warehouse, LeagueData(spark, data_dir), last_season)
    return get_import_progress(warehouse)


@owns_scratch
def import_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
    stop_season: int = 2011,
) -> DataFrame:
    """Simulate failure recovery: interrupt an import partway through a season, then resume it.

    Returns each season's final counts and the run that completed it.
    """
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    import_seasons(warehouse, data, last_season, stop_season)
    import_seasons(warehouse, data, last_season)
    return get_import_progress(warehouse)


def import_seasons(
    warehouse: Warehouse,
    data: LeagueData,
    last_season: int,
    stop_season: int | None = None,
) -> None:
    """Import the pending seasons into both rating tables, oldest first, with bounded concurrency.

    A season's ratings from both sources, its quarantined pages and its completion record are
    committed atomically. An interruption therefore loses only the seasons in progress, and readers
    never see a partial season. ``stop_season`` ends the run between that season's two sources.
    """
    spark = warehouse.spark
    finished = dict(
        warehouse.read_or_empty(FINISHED_SEASONS).select("season", "run_no").collect()
    )
    run_no = max(finished.values(), default=0) + 1
    end_season = min(last_season, stop_season or last_season)
    seasons = [
        season for season in seasons_through(end_season) if season not in finished
    ]
    if not seasons:
        return
    # Sort-merge join: a broadcast would collect the dictionary on the driver per season and source.
    captures = _partition_captures_by_season(data, seasons)
    dictionary = save_step(data.dictionary).hint("merge")
    parsed = {source: parse_pages(captures, source) for source in SOURCES}

    def write_partitions(txn: Warehouse, source: str, season: int) -> tuple[int, int]:
        pages = materialize(parsed[source].filter(col("season") == season))
        ratings = rating_rows(pages, dictionary, source)
        txn.put_partition(RATINGS[source], ratings, season=season)
        txn.put_partition(
            QUARANTINED_PAGES[source], filter_rejected_pages(pages), season=season
        )
        return pages.agg(count("*"), count("reason")).first()

    def import_season(season: int) -> None:
        with ScratchRun(), warehouse.transaction(f"import season {season}") as txn:
            entries = [
                (source, season, *write_partitions(txn, source, season), run_no)
                for source in SOURCES
            ]
            progress = create_small_dataframe(spark, entries, FINISHED_SEASONS.columns)
            txn.put_partition(FINISHED_SEASONS, progress, season=season)

    run_concurrently(
        spark,
        *(
            partial(import_season, season)
            for season in seasons
            if season != stop_season
        ),
    )
    if stop_season in seasons:
        write_partitions(warehouse.snapshot(), EFFICIENCY, stop_season)


def get_import_progress(warehouse: Warehouse) -> DataFrame:
    """Return page counts and current row counts per source and completed season with pages."""
    snapshot = warehouse.snapshot()
    efficiency, power = (
        snapshot.read_or_empty(RATINGS[source]).select(
            lit(source).alias("source"), "season", "league_id", "team"
        )
        for source in SOURCES
    )
    rating_counts = (
        efficiency.union(power)
        .groupBy("source", "season")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("league_id", "team").alias("n_teams"),
        )
    )
    return (
        snapshot.read_or_empty(FINISHED_SEASONS)
        .filter(col("n_pages") > 0)
        .join(rating_counts, ["source", "season"], "left")
        .fillna(0, ["n_rows", "n_teams"])
        .select(
            "source", "season", "n_pages", "n_rejected", "n_rows", "n_teams", "run_no"
        )
    )


def _partition_captures_by_season(data: LeagueData, seasons: list[int]) -> DataFrame:
    """Stage the latest captures, partitioned by season and source to enable partition pruning."""
    latest_captures = get_latest_captures(data.rating_pages, SOURCES, seasons)
    staging_dir = new_scratch_folder(data.spark)
    latest_captures.write.partitionBy("season", "source").parquet(staging_dir)
    return data.spark.read.schema(latest_captures.schema).parquet(staging_dir)
