"""Streaming jobs that process all available input and return the table they maintain.

With an ``inbox``, a job ingests the Parquet files added to that directory since its last run on
the same ``output_dir``. Without one, it backfills new rows from the archived input table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seedline.domain import DEFAULT_MODEL, LAST_SEASON, SOURCES, seasons_through
from seedline.operators.profiles import STRENGTH_COLUMNS
from seedline.plans.league_data import LeagueData
from seedline.sources.inputs import read_input
from seedline.sources.scratch import cached, owns_scratch
from seedline.sources.tables import GAME_SIDES, LIVE_RATINGS, RATING_PAGES, Table
from seedline.sources.warehouse import Warehouse
from seedline.streaming import captures, reports
from seedline.streaming.inbox import StreamWriterFactory, backfill, drain

_ARRIVAL_TIME_COLUMNS = {
    GAME_SIDES.name: "received_at",
    RATING_PAGES.name: "fetched_at",
}


@owns_scratch
def stream_ratings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Update both rating tables as captures arrive. Each capture overwrites its page's rows."""
    warehouse = Warehouse(spark, output_dir)
    with cached(LeagueData(spark, data_dir).dictionary) as dictionary:
        writer_factory = partial(
            captures.refresh_ratings,
            warehouse=warehouse,
            dictionary=dictionary,
            seasons=seasons_through(last_season),
        )
        _drain_or_backfill(warehouse, data_dir, inbox, RATING_PAGES, writer_factory)
    efficiency_df, power_df = (
        warehouse.read_or_empty(LIVE_RATINGS[source]).select(
            "page_id",
            "record_no",
            lit(source).alias("source"),
            *"league_id season division_no team wins losses".split(),
            col(STRENGTH_COLUMNS[source]).alias("strength"),
        )
        for source in SOURCES
    )
    return efficiency_df.union(power_df)


@owns_scratch
def stream_game_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate mirrored, repeated and late reports, appending each game once."""
    warehouse = Warehouse(spark, output_dir)
    writer_factory = partial(reports.append_games, warehouse=warehouse)
    _drain_or_backfill(warehouse, data_dir, inbox, GAME_SIDES, writer_factory)
    return warehouse.read_or_empty(reports.STREAMED_GAMES).drop("batch_no")


@owns_scratch
def stream_mirror_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Confirm results by matching winner and loser reports received within a day of each other."""
    warehouse = Warehouse(spark, output_dir)
    writer_factory = partial(reports.confirm_results, warehouse=warehouse)
    _drain_or_backfill(warehouse, data_dir, inbox, GAME_SIDES, writer_factory)
    return reports.CONFIRMED_RESULTS.read(warehouse)


@owns_scratch
def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score reports as they arrive, and track the model's daily coverage and accuracy."""
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    writer_factory = partial(
        reports.monitor_model,
        warehouse=warehouse,
        profiles_of=data.profiles_of,
        model=data.model(model),
    )
    _drain_or_backfill(warehouse, data_dir, inbox, GAME_SIDES, writer_factory)
    return reports.read_daily_model_health(warehouse)


@owns_scratch
def stream_mismatch_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert an alert whenever a report uses a team name missing from a rating source."""
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    writer_factory = partial(
        reports.alert_on_names, warehouse=warehouse, profiles_of=data.profiles_of
    )
    _drain_or_backfill(warehouse, data_dir, inbox, GAME_SIDES, writer_factory)
    return warehouse.read_or_empty(reports.NAME_ALERTS).drop("league_bucket")


@owns_scratch
def stream_bracket_standing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Track the teams remaining in each bracket. Knockout results may arrive out of order."""
    warehouse = Warehouse(spark, output_dir)
    writer_factory = partial(reports.track_standings, warehouse=warehouse)
    _drain_or_backfill(warehouse, data_dir, inbox, GAME_SIDES, writer_factory)
    return reports.read_current_standings(warehouse)


def _drain_or_backfill(
    warehouse: Warehouse,
    data_dir: str,
    inbox: str | None,
    table: Table,
    writer_factory: StreamWriterFactory,
) -> None:
    if inbox:
        drain(warehouse.spark, inbox, table, writer_factory)
    else:
        archive_df = read_input(warehouse.spark, data_dir, table)
        backfill(
            warehouse, archive_df, _ARRIVAL_TIME_COLUMNS[table.name], writer_factory
        )
