"""Compute exact probabilities over all possible bracket outcomes.

Entrants are identified by their 0-based bracket position (``seat``). Two positions meet in the
round given by their highest differing bit, and the lower position plays as ``team``. A validated
field has at most 64 entrants, so the work per bracket is bounded and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    col,
    concat,
    element_at,
    floor,
    inline,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from seedline.domain import FINAL_ROUND
from seedline.functions.arrays import prevent_inlining
from seedline.functions.chances import margin, win_probability
from seedline.functions.knockout import power_of_two
from seedline.operators.schedules import filter_playable_brackets
from seedline.operators.scoring import WinModel, with_models

_BRACKET_PICKS_SCHEMA = (
    "struct<worth: double, picks: array<struct<depth: int, seat: int>>>"
)


def compute_win_matrix(fields: DataFrame, model: WinModel) -> DataFrame:
    """Compute the win probability for every ordered (team, opponent) pair in each bracket."""
    position = col("seat")
    opponent_position = col("rival")
    names = col("names")
    round_idx = length(F.bin(position.bitwiseXOR(opponent_position))) - 1
    return (
        _with_strengths(fields, model)
        .select("*", posexplode(names).alias("seat", "team"))
        .select("*", posexplode(names).alias("rival", "opponent"))
        .filter(position != opponent_position)
        .select(
            "bracket_id",
            "team",
            "opponent",
            _team_win_probability(position, opponent_position).alias("p"),
            (col("opening_round") + round_idx).alias("meeting_round"),
        )
    )


def compute_advancement_probabilities(fields: DataFrame, model: WinModel) -> DataFrame:
    """Compute each entrant's probability ``p_win`` of reaching and winning each round."""
    return (
        _with_strengths(fields, model)
        .select(
            "*", posexplode(_win_probabilities_by_round()).alias("depth", "chances")
        )
        .select("*", posexplode("chances").alias("seat", "p_win"))
        .select(
            "bracket_id",
            col("names")[col("seat")].alias("team"),
            (col("opening_round") + col("depth")).alias("round_no"),
            "p_win",
        )
    )


def optimize_bracket_picks(fields: DataFrame, model: WinModel) -> DataFrame:
    """Find the consistent picks that maximize the expected number correct in each bracket.

    Uses dynamic programming over rounds. Each position keeps the best sub-bracket in which it wins
    every game: its previous sub-bracket, the best among its possible opponents, and the new pick.
    """
    win_probs = col("chances")

    def extend_subbrackets(subbrackets: Column, round_idx: Column) -> Column:
        def add_win(subbracket: Column, position: Column) -> Column:
            start, size = _opponent_position_range(position, round_idx)
            best_opposing = array_max(F.slice(subbrackets, start + 1, size))
            pick = array(struct(round_idx.alias("depth"), position.alias("seat")))
            return struct(
                (
                    subbracket["worth"]
                    + best_opposing["worth"]
                    + win_probs[round_idx][position]
                ).alias("worth"),
                concat(pick, subbracket["picks"], best_opposing["picks"]).alias(
                    "picks"
                ),
            )

        return transform(subbrackets, add_win)

    initial = array_repeat(
        struct(lit(0.0), array()).cast(_BRACKET_PICKS_SCHEMA), F.size("names")
    )
    best_bracket = array_max(aggregate(_round_indices(), initial, extend_subbrackets))
    round_idx = col("depth")
    position = col("seat")
    return (
        _with_strengths(fields, model)
        .select("*", prevent_inlining(_win_probabilities_by_round()).alias("chances"))
        .select("*", prevent_inlining(best_bracket).alias("best"))
        .select("*", inline("best.picks"))
        .select(
            "bracket_id",
            (col("opening_round") + round_idx).alias("round_no"),
            (floor(position / power_of_two(round_idx + 1)) + 1).alias("matchup_no"),
            col("names")[position].alias("winner"),
            win_probs[round_idx][position].alias("p_win"),
            col("best.worth").alias("expected_correct"),
        )
    )


def _with_strengths(fields: DataFrame, model: WinModel) -> DataFrame:
    """Compute one strength per entrant. The model is linear, so margins reduce to differences."""
    strengths = transform("field", lambda entrant: margin(entrant.getField))
    return with_models(filter_playable_brackets(fields), [model]).select(
        "bracket_id",
        "opening_round",
        "intercept",
        transform("field", lambda entrant: entrant["name"]).alias("names"),
        prevent_inlining(strengths).alias("strengths"),
    )


def _team_win_probability(team: Column, opponent: Column) -> Column:
    strengths = col("strengths")
    return win_probability(col("intercept") + (strengths[team] - strengths[opponent]))


def _round_indices() -> Column:
    """Return the bracket's 0-based round indices."""
    return sequence(lit(0), (FINAL_ROUND - col("opening_round")).cast("int"))


def _opponent_position_range(
    position: Column, round_idx: Column
) -> tuple[Column, Column]:
    """Return the start and size of the range of possible opponent positions in a round."""
    size = power_of_two(round_idx)
    return position.bitwiseXOR(size) - position % size, size


def _win_probabilities_by_round() -> Column:
    """Return win probabilities as a nested array indexed by round, then position."""

    def add_round(acc: Column, round_idx: Column) -> Column:
        reach_probs = element_at(acc, -1)

        def round_win_probability(p_reach: Column, position: Column) -> Column:
            def add_opponent(total: Column, opponent: Column) -> Column:
                p_as_team = _team_win_probability(position, opponent)
                p_as_opponent = 1 - _team_win_probability(opponent, position)
                return total + reach_probs[opponent] * when(
                    position < opponent, p_as_team
                ).otherwise(p_as_opponent)

            start, size = _opponent_position_range(position, round_idx)
            p_win_if_reached = aggregate(
                sequence(start, start + size - 1), lit(0.0), add_opponent
            )
            return p_reach * least(p_win_if_reached, lit(1.0))

        return array_append(acc, transform(reach_probs, round_win_probability))

    initial = array(array_repeat(lit(1.0), F.size("names")))
    return F.slice(aggregate(_round_indices(), initial, add_round), 2, FINAL_ROUND)
