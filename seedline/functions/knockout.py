"""Knockout bracket rules: round numbering, winner selection and advancement."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    nullif,
    shiftright,
    when,
)

from seedline.domain import FINAL_ROUND, ROUND_NAMES

# Default win probability that a team must exceed to be the predicted winner.
WIN_THRESHOLD = 0.5


def round_number(name: Column) -> Column:
    """Map a round name to its number (1 to 6), or null if the name is unknown."""
    return nullif(array_position(lit(list(ROUND_NAMES)), name), lit(0))


def round_name(number: Column) -> Column:
    """Map a round number (1 to 6) to its name, or null if it is out of range."""
    return get(lit(list(ROUND_NAMES)), number.cast("int") - 1)


def power_of_two(exponent: Column) -> Column:
    """Return ``2 ** exponent`` as an integer."""
    return F.pow(2, exponent).cast("int")


def matchups_in_round(number: Column) -> Column:
    """Return the number of matchups in a full round."""
    return power_of_two(FINAL_ROUND - number)


def slot_number(round_no: Column, matchup_no: Column) -> Column:
    """Return a possible matchup's position in its bracket, from 1 (the final) to 63."""
    return (matchups_in_round(round_no) + matchup_no - 1).cast("int")


def next_matchup(matchup_no: Column) -> Column:
    """Return the number of the next-round matchup that the winner advances to."""
    return shiftright(matchup_no + 1, 1)


def winner_advances_as_team(matchup_no: Column) -> Column:
    """Return whether this matchup's winner advances as ``team`` rather than ``opponent``."""
    return matchup_no % 2 == 1


def team_is_picked(win_prob: Column, threshold: float = WIN_THRESHOLD) -> Column:
    """Return whether the team is predicted to win. A tie at the threshold picks the opponent."""
    return win_prob > threshold


def winner_confidence(win_prob: Column, threshold: float = WIN_THRESHOLD) -> Column:
    """Return the win probability of the predicted winner."""
    return when(team_is_picked(win_prob, threshold), win_prob).otherwise(1 - win_prob)


def result_text(
    winner: Column, loser: Column, round_label: Column, confidence: Column
) -> Column:
    """Format a prediction as one line: ``Alder defeats Birch in the Elite Eight | 0.82``."""
    rounded = F.round(confidence, 2).cast("string")
    return concat(
        winner,
        lit(" defeats "),
        loser,
        lit(" in the "),
        round_label,
        lit(" | "),
        rounded,
    )
