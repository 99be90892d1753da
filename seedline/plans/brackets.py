"""Jobs that validate knockout brackets and forecast them with stored models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seedline.domain import DEFAULT_MODEL, FEATURES, MATCHUP_KEY
from seedline.functions.knockout import WIN_THRESHOLD
from seedline.operators import forecasts, odds, schedules
from seedline.operators.ranking import with_row_number
from seedline.parallel import run_concurrently
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.scratch import materialize, owns_scratch
from seedline.sources.warehouse import Warehouse

_PICK_COLUMNS = (*MATCHUP_KEY, "team", "opponent", "p", "winner")


@owns_scratch
def bracket_validation(
    spark: SparkSession, data_dir: str, *, ignore_case: bool = False
) -> DataFrame:
    """Check that each bracket has a full opening round, unique entrants and no missing values."""
    data = LeagueData(spark, data_dir, ignore_case=ignore_case)
    return data.validated_brackets.drop("field", "cities")


@owns_scratch
def entrant_rating_gaps(
    spark: SparkSession, data_dir: str, *, ignore_case: bool = False
) -> DataFrame:
    """List the entrants that cannot be scored, along with their missing values."""
    return schedules.find_missing_ratings(
        LeagueData(spark, data_dir, ignore_case=ignore_case).rated_sides
    )


@owns_scratch
def advance_actual_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bracket's second round, including venues, from actual first-round results."""
    data = LeagueData(spark, data_dir)
    return schedules.build_second_round(
        data.sides, data.schedule, schedules.get_actual_results(data.games)
    )


@owns_scratch
def opening_round_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
    ignore_case: bool = False,
) -> DataFrame:
    """Predict opening matchups, even in invalid brackets, and report any that cannot be scored."""
    data = LeagueData(spark, data_dir, ignore_case=ignore_case).using(features)
    sides = materialize(data.rated_sides.select(*schedules.SIDE_COLUMNS))
    Warehouse(spark, output_dir).save(
        "unscored_matchups", schedules.find_missing_ratings(sides)
    )
    detail_cols = "season team opponent team_seed opp_seed p winner confidence".split()
    picks = forecasts.predict_matchups(sides, [data.model(model)], win_threshold)
    picks = picks.select("bracket_id", "matchup_no", *detail_cols)
    numbered_picks = with_row_number(picks, ["bracket_id"], ["matchup_no"], "line_no")
    return numbered_picks.select("bracket_id", "matchup_no", "line_no", *detail_cols)


@owns_scratch
def pick_explanations(
    spark: SparkSession, data_dir: str, *, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute per-feature contributions for each opening-round pick."""
    data = LeagueData(spark, data_dir)
    return forecasts.explain_picks(
        forecasts.predict_matchups(data.rated_sides, [data.model(model)])
    )


@owns_scratch
def top_upset_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_MODEL,
    per_season: int = 20,
) -> DataFrame:
    """List each season's most likely opening-round upsets across all leagues."""
    data = LeagueData(spark, data_dir)
    picks = forecasts.predict_matchups(data.rated_sides, [data.model(model)])
    return forecasts.get_top_upsets(picks, per_season).select(
        *"season pick_no bracket_id matchup_no underdog favourite seed_gap upset_chance".split()
    )


@owns_scratch
def bracket_resolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
    ignore_case: bool = False,
) -> DataFrame:
    """Forecast every valid bracket through the final, and report skipped brackets."""
    data = LeagueData(spark, data_dir, ignore_case=ignore_case).using(features)
    with Warehouse(spark, output_dir).transaction("forecast brackets") as txn:
        fields = steps.checked_brackets(txn, data.validated_brackets)
        picks = steps.forecast(fields, [data.model(model)], win_threshold)
        return steps.write_forecast(
            txn, picks.select(*steps.FORECAST_COLUMNS, "location_city")
        )


@owns_scratch
def uploaded_bracket_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
    ignore_case: bool = False,
) -> DataFrame:
    """Forecast brackets directly from their uploaded schedule, team and opponent files.

    In every round the team's seed and RPI come from the team file and the opponent's from the
    opponent file, even when the two files conflict.
    """
    data = LeagueData(spark, data_dir, ignore_case=ignore_case).using(features)
    with Warehouse(spark, output_dir).transaction("forecast uploaded brackets") as txn:
        matchups, entrants = run_concurrently(
            spark,
            lambda: steps.import_matchups(txn, data),
            lambda: steps.import_entrants(txn, data),
        )
        fields = steps.build_uploaded_bracket_fields(matchups, entrants, data)
        fields = steps.checked_brackets(txn, fields)
        picks = forecasts.resolve_brackets(
            fields, [data.model(model)], threshold=win_threshold
        )
        return steps.write_forecast(txn, picks.select(*_PICK_COLUMNS))


@owns_scratch
def live_bracket_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_MODEL,
    through_round: int = 4,
) -> DataFrame:
    """Forecast in-progress brackets, using actual results up to and including ``through_round``."""
    data = LeagueData(spark, data_dir)
    results = schedules.get_actual_results(data.games).filter(
        col("meeting.round_no") <= through_round
    )
    picks = forecasts.resolve_brackets(
        materialize(data.fields), [data.model(model)], results
    )
    return picks.select(*_PICK_COLUMNS, "played")


@owns_scratch
def bracket_backtest(
    spark: SparkSession, data_dir: str, *, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Evaluate bracket forecasts against actual results for each round."""
    data = LeagueData(spark, data_dir)
    picks = forecasts.resolve_brackets(data.fields, [data.model(model)])
    return forecasts.backtest(picks, data.games)


@owns_scratch
def champion_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each bracket with every stored model, and measure agreement on the champion."""
    data = LeagueData(spark, data_dir)
    return forecasts.compute_champion_consensus(
        forecasts.resolve_brackets(data.fields, data.models())
    )


@owns_scratch
def all_pairs_win_matrix(
    spark: SparkSession, data_dir: str, *, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute the win probability of every possible matchup in each valid bracket."""
    data = LeagueData(spark, data_dir)
    return odds.compute_win_matrix(data.fields, data.model(model))


@owns_scratch
def advancement_probabilities(
    spark: SparkSession, data_dir: str, *, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute each entrant's exact probability of winning each round and the title."""
    data = LeagueData(spark, data_dir)
    return odds.compute_advancement_probabilities(data.fields, data.model(model))


@owns_scratch
def best_expected_bracket(
    spark: SparkSession, data_dir: str, *, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Fill each bracket to maximize the expected number of correct picks."""
    data = LeagueData(spark, data_dir)
    return odds.optimize_bracket_picks(data.fields, data.model(model))
