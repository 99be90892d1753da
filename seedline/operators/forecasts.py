"""Predict the winners of individual matchups and of full brackets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    inline,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from seedline.domain import FEATURES, FINAL_ROUND
from seedline.functions.arrays import chunk_tokens
from seedline.functions.chances import margin, weight, win_probability
from seedline.functions.knockout import (
    WIN_THRESHOLD,
    result_text,
    round_name,
    slot_number,
    team_is_picked,
    winner_confidence,
)
from seedline.operators.evaluation import PROBABILITY_DECIMALS
from seedline.operators.features import with_features
from seedline.operators.games import filter_knockout_games
from seedline.operators.joins import lookup
from seedline.operators.schedules import (
    OPPONENT_SUFFIX,
    meeting,
    pivot_sides_to_matchups,
    filter_playable_brackets,
)
from seedline.operators.scoring import WinModel, score, with_models


def predict_matchups(
    sides: DataFrame, models: Sequence[WinModel], threshold: float = WIN_THRESHOLD
) -> DataFrame:
    """Score matchups with no missing features, adding ``p``, ``winner`` and ``confidence``."""
    winner = _team_or_opponent(team_is_picked(col("p"), threshold))
    return score(
        with_features(pivot_sides_to_matchups(sides)).filter("scorable"), models
    ).withColumns(
        {"winner": winner, "confidence": winner_confidence(col("p"), threshold)}
    )


def resolve_brackets(
    bracket_fields: DataFrame,
    models: Sequence[WinModel],
    results: DataFrame | None = None,
    threshold: float = WIN_THRESHOLD,
) -> DataFrame:
    """Forecast all rounds of every playable bracket, returning one row per model and matchup.

    A matchup found in ``results`` is flagged as ``played`` and uses its actual winner. If
    ``bracket_fields`` has a ``cities`` column, each matchup gets its ``location_city``.

    A bracket is a single row holding at most 64 entrants and their ratings. Adjacent entrants are
    paired and the winners, in order, form the next lineup, so the rounds need no join or shuffle.
    """
    entrant_cols = bracket_fields.schema["field"].dataType.elementType.names
    opponent_cols = {
        f: f + OPPONENT_SUFFIX if f + OPPONENT_SUFFIX in entrant_cols else f
        for f in FEATURES
    }
    brackets = filter_playable_brackets(bracket_fields)
    cities = (
        col("cities")
        if "cities" in bracket_fields.columns
        else lit(None).cast("map<int,string>")
    )
    if results is not None:
        brackets = brackets.join(
            _collect_results_by_bracket(brackets, results), "bracket_id", "left"
        )

    def predict_probability(team: Column, opponent: Column) -> Column:
        return win_probability(
            margin(lambda name: team[name] - opponent[opponent_cols[name]])
        )

    def get_actual_winner(team: Column, opponent: Column, round_no: Column) -> Column:
        if results is None:
            return lit(None).cast("string")
        return try_element_at(
            "winners", meeting(round_no, team["name"], opponent["name"])
        )

    def play_round(lineups: Column, round_no: Column) -> Column:
        def pick_winner(pair: Column) -> Column:
            team, opponent = pair[0], pair[1]
            is_actual_winner = (
                get_actual_winner(team, opponent, round_no) == team["name"]
            )
            team_advances = coalesce(
                is_actual_winner,
                team_is_picked(predict_probability(team, opponent), threshold),
            )
            return when(team_advances, team).otherwise(opponent)

        pairs = chunk_tokens(element_at(lineups, -1), 2)
        return array_append(lineups, transform(pairs, pick_winner))

    lineups = aggregate(
        sequence("opening_round", lit(FINAL_ROUND)), array("field"), play_round
    )
    round_no = col("opening_round") + col("depth")
    matchup_no = col("index").cast("bigint") + 1
    team = col("pair")[0]
    opponent = col("pair")[1]
    return (
        with_models(brackets, models)
        .select("*", posexplode(lineups).alias("depth", "lineup"))
        .select("*", posexplode(chunk_tokens(col("lineup"), 2)).alias("index", "pair"))
        .select(
            "bracket_id",
            "season",
            "model_name",
            round_no.alias("round_no"),
            matchup_no.alias("matchup_no"),
            try_element_at(cities, slot_number(round_no, matchup_no)).alias(
                "location_city"
            ),
            team["name"].alias("team"),
            opponent["name"].alias("opponent"),
            predict_probability(team, opponent).alias("p"),
            get_actual_winner(team, opponent, round_no).alias("winner"),
        )
        .withColumns(
            {
                "winner": coalesce(
                    "winner", _team_or_opponent(team_is_picked(col("p"), threshold))
                ),
                "played": col("winner").isNotNull(),
            }
        )
    )


def describe_picks(picks: DataFrame, threshold: float = WIN_THRESHOLD) -> DataFrame:
    """Add each forecast matchup's ``round_name``, ``confidence`` and one-line ``result_text``."""
    p = col("p")
    round_label = round_name(col("round_no"))
    confidence = winner_confidence(p, threshold)
    loser = _team_or_opponent(~team_is_picked(p, threshold))
    return picks.withColumns(
        {
            "round_name": round_label,
            "confidence": confidence,
            "result_text": result_text(col("winner"), loser, round_label, confidence),
        }
    )


def explain_picks(picks: DataFrame) -> DataFrame:
    """Return each feature's contribution to each matchup's margin and the side that it favours."""
    feature_contributions = array(
        *(
            struct(
                lit(name).alias("feature"),
                col(name).cast("double").alias("difference"),
                (col(name) * weight(name)).alias("contribution"),
            )
            for name in FEATURES
        )
    )
    contribution = col("contribution")
    return (
        picks.select(
            "bracket_id",
            "matchup_no",
            "team",
            "opponent",
            inline(feature_contributions),
        )
        .withColumn(
            "favours", when(contribution != 0, _team_or_opponent(contribution > 0))
        )
        .drop("team", "opponent")
    )


def get_upset_candidates(picks: DataFrame) -> DataFrame:
    """Return the matchups between different seeds, with the underdog and its win probability."""
    team_seed = col("team_seed")
    opp_seed = col("opp_seed")
    p = col("p")
    team_is_underdog = team_seed > opp_seed
    return picks.filter(team_seed != opp_seed).withColumns(
        {
            "underdog": _team_or_opponent(team_is_underdog),
            "favourite": _team_or_opponent(~team_is_underdog),
            "seed_gap": F.abs("seed"),
            "upset_chance": when(team_is_underdog, p).otherwise(1 - p),
        }
    )


def get_top_upsets(picks: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` likeliest upsets per season. Tasks apply the limit before shuffling."""
    rank_window = Window.partitionBy("season").orderBy(
        F.round("upset_chance", PROBABILITY_DECIMALS).desc(), "bracket_id", "matchup_no"
    )
    return (
        get_upset_candidates(picks)
        .withColumn("pick_no", row_number().over(rank_window))
        .filter(col("pick_no") <= top_n)
        .withColumn("pick_no", col("pick_no").cast("bigint"))
    )


def compute_champion_consensus(forecasts: DataFrame) -> DataFrame:
    """Count model votes for each bracket's predicted champions and flag the most popular one."""
    rank_window = Window.partitionBy("bracket_id").orderBy(desc("n_models"), "champion")
    return (
        forecasts.filter(col("round_no") == FINAL_ROUND)
        .groupBy("bracket_id", col("winner").alias("champion"))
        .agg(
            count("*").alias("n_models"),
            sort_array(collect_list("model_name")).alias("model_names"),
        )
        .withColumn("is_consensus", row_number().over(rank_window) == 1)
    )


def backtest(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Count correctly predicted winners per bracket and round, regardless of opponent."""
    join_keys = ["bracket_id", "round_no", "winner"]
    actual_winners = (
        filter_knockout_games(games)
        .select(*join_keys)
        .distinct()
        .withColumn("won", lit(True))
    )
    was_picked = col("matchup_no").isNotNull()
    cumulative_window = Window.partitionBy("bracket_id").orderBy("round_no")
    return (
        forecasts.join(actual_winners, join_keys, "full")
        .groupBy("bracket_id", "round_no")
        .agg(
            F.max("season").alias("season"),
            count_if(was_picked).alias("n_picks"),
            count("won").alias("n_real"),
            count_if(was_picked & col("won")).alias("n_correct"),
        )
        .filter(col("n_picks") > 0)
        .withColumn("total_correct", F.sum("n_correct").over(cumulative_window))
    )


def _team_or_opponent(is_team: Column) -> Column:
    return when(is_team, col("team")).otherwise(col("opponent"))


def _collect_results_by_bracket(brackets: DataFrame, results: DataFrame) -> DataFrame:
    """Build a matchup-to-winner map per bracket, limited to games between its own entrants."""
    entrant_names = brackets.select("bracket_id", col("field.name").alias("names"))
    return (
        lookup(results, entrant_names, ["bracket_id"], "inner")
        .filter(array_contains("names", col("meeting.name_a")))
        .filter(array_contains("names", col("meeting.name_b")))
        .groupBy("bracket_id")
        .agg(
            map_from_entries(collect_list(struct("meeting", "winner"))).alias("winners")
        )
    )
