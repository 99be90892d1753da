"""Opening rounds, validation and actual results for manually entered bracket schedules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    greatest,
    inline_outer,
    least,
    lit,
    map_from_entries,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from seedline.domain import (
    ENTRY_FEATURES,
    FEATURES,
    FINAL_ROUND,
    MATCHUP_KEY,
    RATING_FEATURES,
    ROLE_PREFIXES,
)
from seedline.functions.arrays import chunk_tokens
from seedline.functions.knockout import (
    winner_advances_as_team,
    matchups_in_round,
    next_matchup,
    round_name,
    round_number,
    slot_number,
)
from seedline.functions.numbers import all_not_null, has_multiple_values
from seedline.operators.games import filter_knockout_games
from seedline.operators.joins import join_team_values, lookup
from seedline.operators.keyed import latest
from seedline.sources.tables import VENUE_COLUMNS

OK = "ok"
# A value with this suffix overrides the unsuffixed one when the entrant plays as the opponent.
OPPONENT_SUFFIX = "_as_opponent"
# Columns of a rated side required by picks and missing-rating reports.
SIDE_COLUMNS = ("bracket_id", "season", "matchup_no", "side", "team", *FEATURES)


def filter_valid_slots(slots: DataFrame) -> DataFrame:
    """Keep slots with a matchup number and a known round, mapping its name to ``round_no``."""
    numbered = slots.withColumn("round_no", round_number(col("round_name"))).drop(
        "round_name"
    )
    return numbered.filter(all_not_null(*MATCHUP_KEY))


def get_latest_slots(slots: DataFrame) -> DataFrame:
    """Return the latest valid slot for each matchup."""
    return latest(filter_valid_slots(slots), MATCHUP_KEY, "slot_id")


def get_latest_entrants(entries: DataFrame) -> DataFrame:
    """Return the latest ``seed`` and ``rpi`` for each team in a bracket."""
    return latest(entries, ["bracket_id", "team"], "entry_id").select(
        "bracket_id",
        "team",
        *(col(f"team_{name}").alias(name) for name in ENTRY_FEATURES),
    )


def explode_opening_sides(schedule: DataFrame, brackets: DataFrame) -> DataFrame:
    """Unpivot opening matchups to one row per ``side``, with that side's name as ``team``.

    ``brackets`` has one row per bracket with its ``opening_round``. Names entered for later rounds
    are guesses and are ignored.
    """
    matchups = lookup(schedule, brackets, ["bracket_id"], "inner")
    passthrough_cols = [name for name in matchups.columns if name not in ROLE_PREFIXES]
    return matchups.filter("round_no = opening_round").select(
        *passthrough_cols, _stack_sides()
    )


def get_scheduled_sides(schedule: DataFrame, brackets: DataFrame) -> DataFrame:
    """Return the opening sides for :func:`build_bracket_fields` in one scan of the schedule.

    Each bracket is first aggregated to one row that collects its in-range matchups (at most 63)
    and counts out-of-range opening matchups as ``n_strays``. Only the bracket's first side holds
    the ``cities`` map, which covers all rounds.
    """
    round_no = col("round_no")
    matchup_no = col("matchup_no")
    in_range = matchup_no.between(1, matchups_in_round(round_no))
    slot = struct("round_no", "matchup_no", "team", "opponent")
    city_entry = struct(slot_number(round_no, matchup_no), "location_city")
    invalid_counts = array(
        *(count_if(~in_range & (round_no == n + 1)) for n in range(FINAL_ROUND))
    )
    opening_slots = F.filter("slots", lambda x: x["round_no"] == col("opening_round"))
    return (
        schedule.groupBy("bracket_id")
        .agg(
            F.min(round_no).alias("opening_round"),
            element_at(invalid_counts, F.min(round_no).cast("int")).alias("n_strays"),
            collect_list(when(in_range, slot)).alias("slots"),
            map_from_entries(collect_list(when(in_range, city_entry))).alias("cities"),
        )
        .join(brackets.select("bracket_id", "league_id", "season"), "bracket_id")
        .select("*", inline_outer(opening_slots))
        .select(
            *"bracket_id league_id season opening_round n_strays cities matchup_no".split(),
            _stack_sides(),
        )
        .withColumn(
            "cities", expr("IF(matchup_no = 1 AND side = 'team', cities, NULL)")
        )
    )


def get_opening_rounds(slots: DataFrame) -> DataFrame:
    """Return the earliest round in which each bracket has a slot."""
    return slots.groupBy("bracket_id").agg(F.min("round_no").alias("opening_round"))


def rated_sides(
    sides: DataFrame,
    entrants: DataFrame,
    profiles: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Join entry values and ratings to each side, leaving nulls for unmatched teams.

    Features not in ``features`` are set to 0, so they never count as missing.
    """
    joined = join_team_values(sides, entrants, ["bracket_id"], {"team": ""})
    rated = join_team_values(
        joined, profiles, ["league_id", "season"], {"team": ""}, origin=sides
    )
    excluded = set(FEATURES) - set(features)
    return rated.withColumns(
        {
            name: lit(0)
            for name in rated.columns
            if name.removesuffix(OPPONENT_SUFFIX) in excluded
        }
    )


def pivot_sides_to_matchups(sides: DataFrame) -> DataFrame:
    """Pivot rated sides to matchups, with the same ``team_*`` and ``opp_*`` columns as games."""
    side_struct = struct(col("team").alias("name"), *FEATURES)
    roles = ROLE_PREFIXES.items()
    return (
        sides.groupBy("bracket_id", "matchup_no", "season")
        .agg(
            *(
                F.max(when(col("side") == role, side_struct)).alias(role)
                for role, _ in roles
            )
        )
        .selectExpr(
            "bracket_id",
            "matchup_no",
            "season",
            *(
                f"{role}.{name} AS {prefix}{name}"
                for role, prefix in roles
                for name in FEATURES
            ),
            *(f"{role}.name AS {role}" for role, _ in roles),
        )
    )


def build_bracket_fields(
    sides: DataFrame,
    entry_values: Sequence[str] = ENTRY_FEATURES,
    rating_values: Sequence[str] = RATING_FEATURES,
) -> DataFrame:
    """Build one row per bracket with its ``status`` and ``field`` (entrants in schedule order).

    Each entrant is a struct of its name and the given values, all of which are required. Matchups
    with out-of-range numbers are counted but not collected, so a field never exceeds 64 entrants
    regardless of how many slots were entered.
    """
    in_range = col("matchup_no").between(1, matchups_in_round(col("opening_round")))
    entrant = struct(
        "matchup_no",
        expr("side = 'opponent' AS is_opponent"),
        expr("team AS name"),
        *(
            expr(f"double({name}) AS {name}")
            for name in (*entry_values, *rating_values)
        ),
    )
    n_out_of_range = F.max("n_strays") if "n_strays" in sides.columns else 0
    passthrough_cols = ["cities"] if "cities" in sides.columns else []
    field = col("field")
    is_full = size(field) == 2 * matchups_in_round(col("opening_round"))
    status = (
        when(~is_full | (size(field) != col("n_sides")), "bad_shape")
        .when(col("mixed_seasons"), "mixed_seasons")
        .when(
            size(array_distinct(array_compact("field.name"))) < size(field), "bad_names"
        )
        .when(~col("all_entered"), "no_entry")
        .when(~col("all_rated"), "no_rating")
        .otherwise(OK)
    )
    return (
        sides.groupBy("bracket_id", "opening_round")
        .agg(
            F.min("season").alias("season"),
            has_multiple_values("season").alias("mixed_seasons"),
            (count("matchup_no") + 2 * n_out_of_range).alias("n_sides"),
            *(first(name, ignorenulls=True).alias(name) for name in passthrough_cols),
            bool_and(all_not_null(*entry_values)).alias("all_entered"),
            bool_and(all_not_null(*rating_values)).alias("all_rated"),
            sort_array(collect_list(when(in_range, entrant))).alias("field"),
        )
        .select(
            "bracket_id",
            "season",
            "opening_round",
            expr("n_sides div 2 AS n_matchups"),
            status.alias("status"),
            "field",
            *passthrough_cols,
        )
    )


def validate_brackets(brackets: DataFrame, fields: DataFrame) -> DataFrame:
    """Left join brackets to their fields, marking those without valid slots as ``no_slots``."""
    return (
        brackets.select("bracket_id", "league_id", "season")
        .join(fields.drop("season"), "bracket_id", "left")
        .fillna({"n_matchups": 0, "status": "no_slots"})
    )


def filter_playable_brackets(fields: DataFrame) -> DataFrame:
    """Return the brackets that passed validation and can be fully forecast."""
    return fields.filter(col("status") == OK)


def filter_skipped_brackets(fields: DataFrame) -> DataFrame:
    """Return the brackets that failed validation, with the reason in ``status``."""
    return fields.filter(col("status") != OK).drop("field", "cities")


def find_missing_ratings(sides: DataFrame) -> DataFrame:
    """Return the rated sides that cannot be scored, with the names of their missing features."""
    missing = array(*(expr(f"IF({name} IS NULL, '{name}', NULL)") for name in FEATURES))
    return sides.filter(~all_not_null(*FEATURES)).select(
        "bracket_id",
        "matchup_no",
        "side",
        col("team").alias("name"),
        array_compact(missing).alias("missing"),
    )


def meeting(round_no: Column, team: Column, opponent: Column) -> Column:
    """Build a key that identifies a game within its bracket, regardless of team order."""
    return struct(
        round_no.cast("bigint").alias("round_no"),
        least(team, opponent).alias("name_a"),
        greatest(team, opponent).alias("name_b"),
    )


def get_actual_results(games: DataFrame) -> DataFrame:
    """Return the ``winner`` of each played game, keyed by bracket and ``meeting``."""
    return (
        filter_knockout_games(games)
        .filter(all_not_null("bracket_id", "team", "opponent"))
        .groupBy("bracket_id", _row_meeting_key().alias("meeting"))
        .agg(min_by("winner", "side_id").alias("winner"))
    )


def advance_winners(matchup_results: DataFrame) -> DataFrame:
    """Build the next round's matchups by pairing the winners of adjacent matchups."""
    as_team = winner_advances_as_team(col("matchup_no"))
    return matchup_results.groupBy(
        "bracket_id",
        (col("round_no") + 1).alias("round_no"),
        next_matchup(col("matchup_no")).alias("matchup_no"),
    ).agg(
        F.max(when(as_team, col("winner"))).alias("team"),
        F.max(when(~as_team, col("winner"))).alias("opponent"),
    )


def build_second_round(
    sides: DataFrame, schedule: DataFrame, results: DataFrame
) -> DataFrame:
    """Build the second round of each valid bracket, with venues. Undecided sides are null."""
    playable = filter_playable_brackets(
        build_bracket_fields(sides, entry_values=(), rating_values=())
    )
    first_round = (
        playable.filter(col("opening_round") < FINAL_ROUND)
        .withColumn("pair", explode(chunk_tokens(col("field"), 2)))
        .selectExpr(
            "bracket_id",
            "opening_round AS round_no",
            "pair[0].matchup_no AS matchup_no",
            "pair[0].name AS team",
            "pair[1].name AS opponent",
        )
    )
    matchup_results = first_round.withColumn("meeting", _row_meeting_key()).join(
        results, ["bracket_id", "meeting"], "left"
    )
    return (
        advance_winners(matchup_results)
        .join(schedule.select(*MATCHUP_KEY, *VENUE_COLUMNS), list(MATCHUP_KEY), "left")
        .withColumn("round_name", round_name(col("round_no")))
        .select(
            "bracket_id", "matchup_no", "round_name", "team", "opponent", *VENUE_COLUMNS
        )
    )


def _stack_sides() -> Column:
    return expr("stack(2, 'team', team, 'opponent', opponent)").alias("side", "team")


def _row_meeting_key() -> Column:
    return meeting(col("round_no"), col("team"), col("opponent"))
