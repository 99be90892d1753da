"""Jobs that ingest CSV files uploaded by leagues."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from seedline.domain import ALIAS_KEY, DEFAULT_SEED, GAME_KEY
from seedline.operators import uploads
from seedline.operators.aliases import alias_dictionary
from seedline.operators.games import distinct_games
from seedline.operators.uploads import game_records, name_records
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.csv_text import CHUNK_CHARS
from seedline.sources.inputs import repartition_scan
from seedline.sources.scratch import owns_scratch
from seedline.sources.tables import (
    CSV_UPLOADS,
    GAME_VALUES,
    GAMES,
    MERGED_ALIASES,
    MERGED_GAMES,
)
from seedline.sources.warehouse import Snapshot, Warehouse


@owns_scratch
def csv_upload_scan(
    spark: SparkSession, data_dir: str, *, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Parse uploads of any kind into records, flagging those that do not match their header.

    Files larger than ``chunk_chars`` are split into chunks of that size and parsed in parallel.
    """
    return uploads.scan_uploads(
        repartition_scan(LeagueData(spark, data_dir).csv_uploads), chunk_chars
    )


@owns_scratch
def game_history_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite the games table with one randomly sampled record per uploaded game."""
    with Warehouse(spark, output_dir).transaction("import games") as txn:
        games_df = uploads.sample_one_record_per_game(
            steps.uploaded_games(txn, LeagueData(spark, data_dir)), seed
        )
        return txn.replace(GAMES, games_df).select(*GAME_KEY, "n_rows", *GAME_VALUES)


@owns_scratch
def entrant_files_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the entrants table and report where a bracket's team and opponent files differ."""
    return steps.import_entrants(
        Warehouse(spark, output_dir), LeagueData(spark, data_dir)
    )


@owns_scratch
def matchup_files_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the matchups table from each bracket's latest schedule, adding round numbers."""
    return steps.import_matchups(
        Warehouse(spark, output_dir), LeagueData(spark, data_dir)
    )


@owns_scratch
def name_map_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded name mappings into the manually maintained ones and report the changes."""
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    merged_df = steps.merge(
        warehouse,
        MERGED_ALIASES,
        ALIAS_KEY,
        data.name_aliases,
        alias_dictionary,
        lambda txn: uploads.get_latest_aliases(
            steps.kept_records(txn, data, "name", name_records)
        ),
        data.fingerprint(CSV_UPLOADS),
    )
    previous_name = col("previous.canonical_name")
    outcome = when(previous_name == col("canonical_name"), "unchanged").otherwise(
        col("outcome")
    )
    return merged_df.select(
        *ALIAS_KEY,
        "canonical_name",
        previous_name.alias("previous_name"),
        outcome.alias("outcome")
    )


@owns_scratch
def late_games_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected games from uploaded files without creating duplicates.

    The merged table contains the reported games with all uploads to date applied on top.
    """
    games_df = _merge_uploaded_games(
        Warehouse(spark, output_dir), LeagueData(spark, data_dir)
    )
    return games_df.select(*GAME_KEY, *GAME_VALUES, "upload_id", "outcome")


@owns_scratch
def game_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected games, and return only the rows this run inserted or deleted.

    ``change`` is 1 for an insert and -1 for a delete; a corrected game emits both. This lets a
    downstream copy sync without a full reload. The first run diffs against the reported games.
    """
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.holds(MERGED_GAMES):
        _merge_games(
            warehouse,
            data,
            lambda _: game_records(data.csv_uploads.limit(0)),
            "no files",
        )
    with warehouse.transaction("merge games for the change feed") as txn:
        base_snapshot = Snapshot(warehouse, txn.base)
        _merge_uploaded_games(txn, data)
        return txn.changes_since(
            base_snapshot, MERGED_GAMES.name, *GAME_KEY, *GAME_VALUES
        )


def _merge_uploaded_games(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    load_records = partial(
        steps.kept_records, data=data, subject="game", parse=game_records
    )
    return _merge_games(warehouse, data, load_records, data.fingerprint(CSV_UPLOADS))


def _merge_games(
    warehouse: Warehouse,
    data: LeagueData,
    load_records: Callable[[Warehouse], DataFrame],
    fingerprint: str,
) -> DataFrame:
    def get_updates(txn: Warehouse) -> DataFrame:
        return uploads.get_latest_game_records(load_records(txn))

    return steps.merge(
        warehouse,
        MERGED_GAMES,
        GAME_KEY,
        data.game_sides,
        distinct_games,
        get_updates,
        fingerprint,
    )
