"""Streams over game reports: new games, confirmed results, model health, alerts and standings."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    col,
    current_timestamp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from seedline.domain import DEFAULT_SEED, FINAL_ROUND, GAME_KEY, SOURCES, TEAM_KEY
from seedline.functions.draws import seeded_hash
from seedline.functions.knockout import power_of_two
from seedline.functions.numbers import all_not_null, epoch_day, has_multiple_values
from seedline.operators.features import with_label, with_ratings
from seedline.operators.games import (
    has_result,
    in_rated_season,
    keyed_reports,
    filter_knockout_games,
    names_in_game,
)
from seedline.operators.joins import lookup, tiled_join
from seedline.operators.scoring import WinModel, score
from seedline.sources.tables import (
    GAME_KEY_COLUMNS,
    GAME_SIDES,
    GAME_VALUES,
    Table,
    columns,
)
from seedline.sources.warehouse import Warehouse
from seedline.streaming.sinks import (
    Journal,
    upsert_running_totals,
    append_batch,
    for_each_batch,
    with_atomic_commit,
)

# Returns the team profiles for a batch of reports.
ProfileSource = Callable[[DataFrame], DataFrame]

_REPORT_COLUMNS = (
    "side_id",
    "league_id",
    "season",
    "game_date",
    "team",
    "opponent",
    "wins",
    "received_at",
)
_GAME_DAY = "unix_date(game_date)"
_ARRIVAL_DAY = "unix_date(date(received_at))"
_DAYS_PER_PARTITION = 365
_PAIRING_BUCKET_DAYS = 8

_SAMPLED_REPORT_COLUMNS = columns(
    "side_id bigint, team string, opponent string, wins bigint"
)
STREAMED_GAMES = Table(
    "appended_games",
    GAME_KEY_COLUMNS | _SAMPLED_REPORT_COLUMNS | {"batch_no": "bigint"},
)
PAIRING_REPORTS = Journal(
    "pairing_reports",
    {name: GAME_SIDES.columns[name] for name in _REPORT_COLUMNS},
    ["side_id"],
    _ARRIVAL_DAY,
    _DAYS_PER_PARTITION,
)
CONFIRMED_RESULTS = Journal(
    "confirmed_results",
    columns(
        "winner_side_id bigint, loser_side_id bigint, league_id bigint, game_date date, "
        "winner string, loser string, confirmed_at timestamp_ntz"
    ),
    ["winner_side_id", "loser_side_id"],
    _GAME_DAY,
    _DAYS_PER_PARTITION,
)
_DATE_COLUMNS = columns("year int, received_date date")
_HEALTH_METRIC_COLUMNS = columns(
    "n_reports bigint, n_scored bigint, n_correct bigint, squared_error double"
)
SCORED_REPORTS = Journal(
    "scored_reports",
    columns("side_id bigint, received_at timestamp_ntz")
    | _DATE_COLUMNS
    | _HEALTH_METRIC_COLUMNS,
    ["side_id"],
    _ARRIVAL_DAY,
    _DAYS_PER_PARTITION,
)
MODEL_HEALTH = Table(
    "model_health", _DATE_COLUMNS | _HEALTH_METRIC_COLUMNS, partition_by=("year",)
)
ALERTED_REPORTS = Journal(
    "alerted_reports",
    columns(
        "side_id bigint, league_id bigint, season bigint, source string, name string, "
        "received_at timestamp_ntz"
    ),
    ["side_id", "source", "name"],
    _ARRIVAL_DAY,
    _DAYS_PER_PARTITION,
)
NAME_ALERTS = Table(
    "name_alerts",
    columns(
        "league_id bigint, season bigint, source string, name string, n_reports bigint, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz"
    ),
    partition_by=("season",),
).by_league()
# ``won_rounds`` is a bitmask with one bit per round. Adjacent brackets are played at the same
# time, so they share a ``shelf`` partition to limit how many partitions a batch rewrites.
STANDINGS = Table(
    "standings",
    columns(
        "shelf int, bracket_id bigint, team string, won_rounds int, last_round bigint, lost boolean"
    ),
    partition_by=("shelf",),
)
_BRACKETS_PER_PARTITION = 128
_MAX_STANDINGS_PARTITIONS = 65_536


def append_games(
    reports: DataFrame, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataStreamWriter:
    """Append each game once, sampling one report from the first batch that contains the game.

    Deduplication uses Spark's state store, so no lookup in the target table is needed. An
    aggregation replaces ``dropDuplicates`` because it samples without bias, and because partial
    aggregation reduces a hot key to one row per task before the shuffle. There is no watermark,
    so late reports are never dropped.
    """
    sample_key = seeded_hash("side", seed, "side_id")
    # Update mode emits every game in the batch. A game is new if no earlier batch contained it.
    new_games_df = (
        keyed_reports(reports.select(*_REPORT_COLUMNS))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*GAME_KEY)
        .agg(
            min_by(struct(*_SAMPLED_REPORT_COLUMNS), sample_key).alias("drawn"),
            has_multiple_values("batch_time").alias("seen_before"),
        )
        .filter("NOT seen_before")
        .select(*GAME_KEY, "drawn.*")
    )
    handler = partial(append_batch, warehouse, STREAMED_GAMES)
    return for_each_batch(
        new_games_df, warehouse, STREAMED_GAMES.name, handler
    ).outputMode("update")


def confirm_results(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each matching pair of win and loss reports received at most 24 hours apart."""

    def write_batch(txn: Warehouse, batch: DataFrame, batch_no: int) -> None:
        excerpt = PAIRING_REPORTS.around(txn, batch, slack=1)
        prior_df = excerpt.read().filter(col("batch_no") < batch_no)
        # The deduplication shuffle has already distributed the reports evenly.
        new_df = excerpt.add(batch.distinct(), batch_no, rebalance=False)
        pairs_df = join_matching_reports(new_df, prior_df.unionByName(new_df)).union(
            join_matching_reports(prior_df, new_df)
        )
        CONFIRMED_RESULTS.around(txn, new_df).add(pairs_df, batch_no)

    valid_df = reports.select(*_REPORT_COLUMNS).dropna().filter(has_result())
    return _build_atomic_writer(
        valid_df, warehouse, CONFIRMED_RESULTS.name, write_batch
    )


def join_matching_reports(winners_df: DataFrame, losers_df: DataFrame) -> DataFrame:
    """Join wins in ``winners_df`` to matching losses in ``losers_df`` at most 24 hours apart.

    The join key includes a multi-day time bucket, so reports far apart in time are never compared.
    Only wins on the first or last day of a bucket are replicated to the adjacent bucket.
    """

    def time_bucket(offset_days: int) -> Column:
        return floor((epoch_day("received_at") + offset_days) / _PAIRING_BUCKET_DAYS)

    game_day_cols = ["league_id", "season", "game_date"]
    join_keys = [*game_day_cols, "winner", "loser", "period"]
    candidate_buckets = explode(sequence(time_bucket(-1), time_bucket(1)))
    wins_df = winners_df.filter(col("wins") == 1).select(
        *game_day_cols, "team", "opponent", candidate_buckets, "side_id", "received_at"
    )
    losses_df = losers_df.filter(col("wins") == 0).select(
        *game_day_cols, "opponent", "team", time_bucket(0), "side_id", "received_at"
    )
    earlier_ts = least("won_at", "lost_at")
    later_ts = greatest("won_at", "lost_at")
    join_inputs = wins_df.toDF(*join_keys, "winner_side_id", "won_at"), losses_df.toDF(
        *join_keys, "loser_side_id", "lost_at"
    )
    return (
        tiled_join(*join_inputs, join_keys)
        .filter(later_ts <= earlier_ts + expr("INTERVAL 24 HOURS"))
        .withColumn("confirmed_at", later_ts)
    )


def monitor_model(
    reports: DataFrame,
    warehouse: Warehouse,
    profiles_of: ProfileSource,
    model: WinModel,
) -> DataStreamWriter:
    """Score each report once and update the model health totals for its received date."""

    def write_batch(txn: Warehouse, batch: DataFrame, batch_no: int) -> None:
        scored_df = score(
            with_label(with_ratings(batch, profiles_of(batch))), [model]
        ).selectExpr(
            "side_id",
            "received_at",
            "year(received_at) AS year",
            "date(received_at) AS received_date",
            "1 AS n_reports",
            "int(complete) AS n_scored",
            "int(complete AND predicted = label) AS n_correct",
            "IF(complete, (p - label) * (p - label), NULL) AS squared_error",
        )
        deduped_df = scored_df.dropDuplicates(["side_id"])
        updates_df = SCORED_REPORTS.around(txn, batch).add(deduped_df, batch_no)
        upsert_running_totals(
            txn,
            MODEL_HEALTH,
            batch_no,
            updates_df,
            dict.fromkeys(_HEALTH_METRIC_COLUMNS, F.sum),
        )

    input_df = reports.select(
        "side_id", "league_id", "season", "received_at", *GAME_VALUES
    )
    return _build_atomic_writer(input_df, warehouse, MODEL_HEALTH.name, write_batch)


def read_daily_model_health(warehouse: Warehouse) -> DataFrame:
    """Return daily coverage, accuracy and Brier score from the :func:`monitor_model` totals."""
    return (
        warehouse.read_or_empty(MODEL_HEALTH)
        .withColumn("brier", try_divide("squared_error", "n_scored"))
        .drop("year", "squared_error")
    )


def alert_on_names(
    reports: DataFrame, warehouse: Warehouse, profiles_of: ProfileSource
) -> DataStreamWriter:
    """Upsert an alert for each reported team name missing from a rating source in that season."""

    def write_batch(txn: Warehouse, batch: DataFrame, batch_no: int) -> None:
        teams_df = batch.withColumn("team", explode(names_in_game()))
        missing_sources = (
            when(~col(f"has_{source}").eqNullSafe(True), source) for source in SOURCES
        )
        unmatched_df = (
            lookup(teams_df, profiles_of(batch), TEAM_KEY)
            .withColumns(
                {"name": col("team"), "source": explode(array(*missing_sources))}
            )
            .select("side_id", "league_id", "season", "source", "name", "received_at")
            .dropna()
            .distinct()
        )
        new_df = ALERTED_REPORTS.around(txn, batch).add(unmatched_df, batch_no)
        seen_at = col("received_at")
        updates_df = new_df.withColumns(
            {"n_reports": lit(1), "first_seen": seen_at, "last_seen": seen_at}
        )
        agg_funcs = {"n_reports": F.sum, "first_seen": F.min, "last_seen": F.max}
        upsert_running_totals(txn, NAME_ALERTS, batch_no, updates_df, agg_funcs)

    rated_season_df = reports.select(*_REPORT_COLUMNS).filter(in_rated_season())
    return _build_atomic_writer(
        rated_season_df, warehouse, NAME_ALERTS.name, write_batch
    )


def track_standings(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each entrant's wins and losses. Updates are idempotent and order-independent."""
    won = col("won")
    team_won = col("wins") == 1
    team_outcomes = stack(lit(2), "team", team_won, "opponent", ~team_won).alias(
        "name", "won"
    )
    updates_df = (
        filter_knockout_games(reports)
        .filter(
            all_not_null("bracket_id") & has_result() & (col("team") != col("opponent"))
        )
        .select("bracket_id", "round_no", team_outcomes)
        .select(
            expr(
                f"pmod(bracket_id div {_BRACKETS_PER_PARTITION}, {_MAX_STANDINGS_PARTITIONS}) AS shelf"
            ),
            "bracket_id",
            col("name").alias("team"),
            when(won, power_of_two(col("round_no"))).otherwise(0).alias("won_rounds"),
            col("round_no").alias("last_round"),
            (~won).alias("lost"),
        )
    )

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        agg_funcs = {"won_rounds": bit_or, "last_round": F.max, "lost": bool_or}
        upsert_running_totals(warehouse, STANDINGS, batch_no, batch, agg_funcs)

    return for_each_batch(updates_df, warehouse, STANDINGS.name, upsert_batch)


def read_current_standings(warehouse: Warehouse) -> DataFrame:
    """Return each team's bracket status (out, alive or champion) from :func:`track_standings`."""
    won_final = bit_get("won_rounds", lit(FINAL_ROUND)) == 1
    standing = when(col("lost"), "out").when(won_final, "champion").otherwise("alive")
    return warehouse.read_or_empty(STANDINGS).select(
        "bracket_id",
        "team",
        bit_count("won_rounds").cast("bigint").alias("rounds_won"),
        "last_round",
        standing.alias("standing"),
    )


def _build_atomic_writer(
    df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[Warehouse, DataFrame, int], None],
) -> DataStreamWriter:
    return for_each_batch(
        df,
        warehouse,
        stream_name,
        with_atomic_commit(warehouse, stream_name, write_batch),
    )
