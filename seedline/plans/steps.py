"""Steps that write tables, shared by the standalone jobs and the end-to-end pipelines."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from seedline.domain import (
    ENTRY_FEATURES,
    FEATURES,
    GAME_KEY,
    MATCHUP_KEY,
    ROLE_PREFIXES,
)
from seedline.operators import schedules, uploads
from seedline.operators.captures import (
    get_latest_archived_captures,
    get_latest_captures,
    in_scope,
)
from seedline.operators.features import with_label
from seedline.operators.forecasts import describe_picks, resolve_brackets
from seedline.operators.joins import rename_for_role
from seedline.operators.keyed import INSERTED, KEPT, UPDATED, merge_latest_values
from seedline.operators.mismatches import matched_names, unmatched_games
from seedline.operators.page_records import (
    parse_pages,
    rating_rows,
    filter_rejected_pages,
)
from seedline.operators.scoring import WinModel, coefficients, create_models_table
from seedline.operators.training import TrainingResult, train_win_model
from seedline.parallel import run_concurrently
from seedline.plans.league_data import LeagueData
from seedline.sources.incremental import rebuild_if_stale, refresh
from seedline.sources.inputs import create_small_dataframe, repartition_scan
from seedline.sources.scratch import materialize
from seedline.sources.shards import UNSHARDED, Shards
from seedline.sources.tables import (
    COVERAGE_VERDICT,
    ENTRANTS,
    RATINGS,
    UPLOAD_BUCKET,
    WIN_MODEL,
    Table,
)
from seedline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST_COLUMNS = (
    *MATCHUP_KEY,
    *"round_name team opponent p winner confidence result_text".split(),
)


def current_pages(
    captures: DataFrame, source: str, seasons: Sequence[int]
) -> DataFrame:
    """Parse a source's latest captures for the given seasons."""
    return parse_pages(get_latest_captures(captures, [source], seasons), source)


def checked_pages(
    warehouse: Warehouse, data: LeagueData, source: str, seasons: Sequence[int]
) -> DataFrame:
    """Parse a source's latest pages, quarantine the invalid ones and return all parsed pages."""
    latest_captures = get_latest_archived_captures(data.rating_pages, [source], seasons)
    pages = materialize(parse_pages(latest_captures, source))
    warehouse.save(f"rejected_{source}_pages", filter_rejected_pages(pages))
    return pages


def load_validated_ratings(
    warehouse: Warehouse, data: LeagueData, source: str, seasons: Sequence[int]
) -> DataFrame:
    """Return the rating rows from a source's validated pages."""
    return rating_rows(
        checked_pages(warehouse, data, source, seasons), data.dictionary, source
    )


def quarantine_invalid_records(
    warehouse: Warehouse, subject: str, records: DataFrame
) -> DataFrame:
    """Quarantine the invalid uploaded records and return the valid ones."""
    records = materialize(records)
    warehouse.save(f"rejected_{subject}_records", uploads.rejected(records))
    return uploads.filter_valid_records(records)


def uploaded_games(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    """Return the valid records from all uploaded game files."""
    return quarantine_invalid_records(
        warehouse, "game", uploads.game_records(repartition_scan(data.csv_uploads))
    )


def load_uploaded_aliases(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    """Return the latest target for each alias from the valid records of all name map files."""
    records = quarantine_invalid_records(
        warehouse, "name", uploads.name_records(data.csv_uploads)
    )
    return uploads.get_latest_aliases(records)


def kept_records(
    warehouse: Warehouse,
    data: LeagueData,
    subject: str,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like :func:`quarantine_invalid_records`, but backed by an incremental table of all records.

    Later runs parse only the buckets in which an upload was added, removed or modified, so
    ``parse`` must validate each upload independently.
    """
    files = data.csv_uploads
    table = Table.like(f"parsed_{subject}_records", parse(files.limit(0)))
    table = table.divided("shelf", UPLOAD_BUCKET)
    records = refresh(
        warehouse, table, [files], lambda _, changed: parse(repartition_scan(changed))
    ).drop("shelf")
    warehouse.save(f"rejected_{subject}_records", uploads.rejected(records))
    return uploads.filter_valid_records(records)


def load_ratings_incrementally(
    warehouse: Warehouse, data: LeagueData, source: str, seasons: Sequence[int]
) -> DataFrame:
    """Like :func:`load_validated_ratings`, but backed by an incremental table of parsed pages.

    Later runs parse only the seasons and league buckets whose captures have changed. Names are
    mapped afterwards, so correcting a name map requires no reparsing.
    """
    captures = data.rating_pages.filter(in_scope([source], seasons))
    parse = partial(current_pages, source=source, seasons=seasons)
    table = Table.like(
        f"parsed_{source}_pages", parse(captures.limit(0)), "season"
    ).by_league()
    pages = refresh(
        warehouse,
        table,
        [captures],
        lambda _, changed: parse(changed),
        f"of {list(seasons)}",
    )
    warehouse.save(f"rejected_{source}_pages", filter_rejected_pages(pages))
    return rating_rows(pages.drop("league_bucket"), data.dictionary, source)


def import_ratings(
    warehouse: Warehouse, data: LeagueData, source: str, seasons: Sequence[int]
) -> DataFrame:
    """Overwrite a source's rating table and register a temp view with each role's column names."""
    table = RATINGS[source]
    with warehouse.transaction(f"import {table.name}") as txn:
        ratings = txn.replace(
            table, load_validated_ratings(txn, data, source, seasons), rebalance=False
        )
        for role in ROLE_PREFIXES:
            view = rename_for_role(ratings, role, ["league_id", "season"])
            txn.after_commit(
                partial(view.createOrReplaceTempView, f"{table.name}_as_{role}")
            )
    return ratings


def import_entrants(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    """Overwrite the entrants table from the uploaded team and opponent files."""
    with warehouse.transaction("import entrants") as txn:
        records = quarantine_invalid_records(
            txn, "entrant", uploads.read_entrant_records(data.csv_uploads)
        )
        return txn.replace(ENTRANTS, uploads.entrants(records))


def import_matchups(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    """Overwrite the matchups table from the uploaded schedule files."""
    with warehouse.transaction("import matchups") as txn:
        records = quarantine_invalid_records(
            txn, "matchup", uploads.read_matchup_records(data.csv_uploads)
        )
        return txn.save("matchups", uploads.matchups(records))


def merge(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    stored: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    read_updates: Callable[[Warehouse], DataFrame],
    updates_fingerprint: str,
) -> DataFrame:
    """Upsert updates from this and earlier runs into a table built from the current stored input.

    Only partitions whose input or updates have changed are rebuilt. The returned rows include this
    run's ``outcome``, their ``previous`` values, and any update columns outside the table schema.
    These are not persisted in the table, so a rerun reports the same result as the first run.
    ``updates_fingerprint`` identifies the update files, which are read only when it changes.
    The table, its updates and their quarantined records are committed atomically.
    """

    def build_partitions(
        current: DataFrame, stored: DataFrame, updates: DataFrame
    ) -> DataFrame:
        overrides = [
            current.filter("overridden"),
            updates.select(*keys, *value_columns),
        ]
        shards = Shards.fitting(stored, *overrides) if "season" in keys else UNSHARDED
        return merge_latest_values(
            deduplicate(shards.deal(stored)), overrides, keys, shards
        )

    with warehouse.transaction(f"merge into {table.name}") as txn:
        updates = rebuild_if_stale(
            txn, f"updates_to_{table.name}", updates_fingerprint, read_updates
        )
        value_columns = [
            name
            for name in updates.columns
            if name in table.columns and name not in keys
        ]
        merged = refresh(txn, table, [stored, updates], build_partitions)
    has_no_update = isnull("in_updates")
    original = col("original")
    outcome = (
        when(has_no_update, KEPT).when(original.isNull(), INSERTED).otherwise(UPDATED)
    )
    previous = when(has_no_update, struct(*value_columns)).otherwise(original)
    update_metadata = updates.drop(*value_columns).withColumn("in_updates", lit(True))
    # Only overridden rows can match an update, so join just those to avoid shuffling the rest.
    overridden = merged.filter("overridden").join(update_metadata, list(keys), "left")
    result = overridden.unionByName(
        merged.filter("NOT overridden"), allowMissingColumns=True
    )
    return result.withColumns({"outcome": outcome, "previous": previous})


def audit_coverage(warehouse: Warehouse, training_games: DataFrame) -> DataFrame:
    """Write the games with a missing rating and the check result. A failure is logged, not raised.

    Counts are observed during the write, which avoids a second scan of the games.
    """
    observation = Observation()
    null_counts = (count_if(isnull(name)).alias(name) for name in matched_names())
    observed = unmatched_games(training_games).observe(
        observation, count("*").alias("games"), *null_counts
    )
    with warehouse.transaction("audit coverage") as txn:
        unmatched = txn.save("unmatched_games", observed)
        counts = observation.get
        n_unmatched = counts.pop("games")
        check_result = create_small_dataframe(
            txn.spark, [(n_unmatched, not n_unmatched)], COVERAGE_VERDICT.columns
        )
        txn.replace(COVERAGE_VERDICT, check_result)
    if n_unmatched:
        log.warning(
            "coverage failed: %d games lack a rating; by lookup: %s",
            n_unmatched,
            counts,
        )
    else:
        log.info(
            "coverage passed: every game has both sides' ratings from both sources"
        )
    return unmatched


def train_and_save(
    warehouse: Warehouse,
    training_games: DataFrame,
    target_season: int,
    seed: int,
    features: Sequence[str] = FEATURES,
) -> TrainingResult:
    """Train on the seasons before the target season and save the model and its reports.

    With too few examples nothing is written, so any previously saved model stays in use.
    """
    spark = warehouse.spark
    labelled_games = with_label(training_games, features)
    # Upload-only games have no side_id for split and fold assignment, so hash the game key instead.
    games = labelled_games.withColumn(
        "side_id", coalesce("side_id", xxhash64(*GAME_KEY))
    )
    result = train_win_model(games.filter(col("season") < target_season), seed)
    log.info("%d examples; %d games set aside", result.n_examples, result.n_set_aside)
    if not result.models:
        log.warning(
            "too few examples before season %d to train; nothing saved", target_season
        )
        return result
    with warehouse.transaction(f"train for season {target_season}") as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(WIN_MODEL, create_models_table(spark, result.models)),
            lambda: txn.save(
                "coefficients", rank_coefficients(spark, result, features)
            ),
            lambda: txn.save("holdout_report", result.holdout_report),
        )
    return result


def rank_coefficients(
    spark: SparkSession, result: TrainingResult, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the trained model's ranked coefficients with the training run's metadata."""
    count_columns = ("n_train", "n_examples", "n_set_aside")
    metadata = {"chosen_c": lit(result.chosen_c).cast("double")}
    metadata |= {
        name: lit(getattr(result, name)).cast("bigint") for name in count_columns
    }
    return (
        coefficients(spark, result.models, features)
        .drop("model_name")
        .withColumns(metadata)
    )


def checked_brackets(warehouse: Warehouse, fields: DataFrame) -> DataFrame:
    """Write the status of brackets that cannot be forecast and return all bracket fields."""
    fields = materialize(fields)
    warehouse.save("skipped_brackets", schedules.filter_skipped_brackets(fields))
    return fields


def build_uploaded_bracket_fields(
    matchups: DataFrame, entrants: DataFrame, data: LeagueData
) -> DataFrame:
    """Build the fields of uploaded brackets. Entrants have a seed and an RPI from each file."""
    team_renames = {f"team_{name}": name for name in ENTRY_FEATURES}
    opponent_renames = {
        f"opp_{name}": name + schedules.OPPONENT_SUFFIX for name in ENTRY_FEATURES
    }
    sides = schedules.explode_opening_sides(
        matchups, schedules.get_opening_rounds(matchups)
    )
    if data.ignore_case:
        entrants = uploads.deduplicate_entrants(data.for_matching(entrants))
    entries = entrants.withColumnsRenamed(team_renames | opponent_renames)
    rated = schedules.rated_sides(sides, entries, data.profiles, data.listed_features)
    return schedules.build_bracket_fields(
        rated, entry_values=[*team_renames.values(), *opponent_renames.values()]
    )


def forecast(
    fields: DataFrame, models: Sequence[WinModel], threshold: float
) -> DataFrame:
    """Predict the winner of every matchup in the playable brackets and add a text description."""
    return describe_picks(
        resolve_brackets(fields, models, threshold=threshold), threshold
    )


def write_forecast(warehouse: Warehouse, picks: DataFrame) -> DataFrame:
    """Overwrite the results table, sorted by bracket, round and matchup."""
    return warehouse.save("bracket_results", picks.orderBy(*MATCHUP_KEY))
