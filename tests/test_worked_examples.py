"""Test jobs on small inputs against hand-calculated expected rows."""

import math
from datetime import date, timedelta

import pytest

from seedline.domain import EFFICIENCY_FEATURES, RATING_FEATURES, ROUND_NAMES
from seedline.plans import (
    brackets,
    end_to_end,
    games,
    names,
    pages,
    ratings,
    scores,
    streams,
)
from tests.building import (
    NOON,
    make_efficiency_page,
    make_efficiency_row,
    make_model_row,
    power_page,
    make_power_team_chunks,
    make_report,
    slots,
    write_inputs,
)
from tests.comparing import assert_rows, read_output_table

LATER = NOON + timedelta(days=1)
SEMIFINAL, FINAL = ROUND_NAMES[4:]


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def efficiency(
    team: str, scale: int, conference: str, adj_em: float, wins: int
) -> dict:
    """Build an efficiency rating row whose nth feature (1-based) is n * scale."""
    features = {name: n * scale for n, name in enumerate(EFFICIENCY_FEATURES, 1)}
    return features | dict(
        team=team, conference=conference, adj_em=adj_em, wins=wins, losses=2
    )


def game(
    day: int, team: str, opponent: str, wins: int, seeds: tuple[int, int], **kwargs
) -> dict:
    features = dict(zip(["team_seed", "opp_seed"], seeds), team_rpi=30, opp_rpi=10)
    return make_report(
        team, opponent, wins, game_date=date(2010, 3, day), **features, **kwargs
    )


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    """Write inputs where both sources rate A, B, C and D but name a fifth team E vs. Eh."""
    power_ratings = [
        ("A", 9.0, 9),
        ("B", 3.0, 7),
        ("C", 7.0, 7),
        ("D", 5.0, 6),
        ("Eh", None, 5),
    ]
    aliases = [("Eh", "Draft"), ("Eh", "E"), ("D", "C"), ("Dee", "D"), ("C", "C")]
    return write_inputs(
        tmp_path_factory.mktemp("league"),
        stored_efficiency=[
            efficiency("A", 9, "North", 99.0, 1),
            efficiency("A", 4, "North", 4.0, 9) | {"loaded_at": LATER},
            efficiency("B", 1, "South", 1.0, 8),
            efficiency("C", 3, "South", 3.0, 7),
            efficiency("D", 2, "South", 2.0, 6),
            efficiency("E", 6, "North", 4.0, 5),
        ],
        stored_power=[
            dict(team=t, predictor=p, wins=w, losses=2) for t, p, w in power_ratings
        ],
        name_aliases=[
            dict(source="power", alias_name=a, canonical_name=c) for a, c in aliases
        ],
        game_sides=[
            game(1, "A", "B", 1, (1, 4), bracket_id=1, round_name=SEMIFINAL),
            game(1, "D", "C", 1, (3, 2), bracket_id=1, round_name=SEMIFINAL),
            game(
                2,
                "D",
                "A",
                0,
                (3, 1),
                bracket_id=1,
                round_name=FINAL,
                received_at=LATER,
            ),
            game(3, "E", "b", 1, (5, 4)),
            game(4, "E", "E", 2, (5, 5), received_at=LATER),
            game(
                1,
                "B",
                "A",
                0,
                (4, 1),
                bracket_id=1,
                round_name=SEMIFINAL,
                received_at=LATER,
            ),
            game(1, "A", "B", 1, (1, 4), bracket_id=1, round_name=SEMIFINAL, side_id=1),
            game(
                5, "X", "Y", 1, (4, 1), season=2002, bracket_id=9, round_name=SEMIFINAL
            ),
        ],
        brackets=[{"bracket_id": 1}, {"bracket_id": 2}],
        bracket_slots=[
            *slots(1, "ABCD"),
            slots(1, "BC")[0]
            | {"location_city": "Elmford", "location_state": "ZZ", "dow": "Mon"},
            *slots(2, ["E", "Nobody", "B", "C"]),
        ],
        bracket_entrants=[
            dict(bracket_id=bracket_id, team=team, team_seed=seed, team_rpi=1)
            for bracket_id in (1, 2)
            for seed, team in enumerate(["A", "C", "D", "B", "E", "Nobody"], 1)
        ],
        scoring_models=[
            make_model_row("house", w_seed=-1.0),
            make_model_row("home", intercept=2.5, w_seed=-1.0),
            make_model_row("coin"),
        ],
    )


def test_name_mismatch_audit_reports_mismatches_and_fails_coverage(
    spark, league, tmp_path
):
    assert_rows(
        names.name_mismatch_audit(spark, league, str(tmp_path)),
        "side_id team_efficiency opp_efficiency team_power opp_power",
        [(4, "E", None, None, None), (5, "E", "E", None, None)],
    )
    assert_rows(
        read_output_table(spark, f"{tmp_path}/coverage_verdict"),
        "n_unmatched ok",
        [(2, False)],
    )


def test_stored_names_backfill_writes_corrected_tables(spark, league, tmp_path):
    assert_rows(
        names.stored_names_backfill(spark, league, str(tmp_path)),
        "source rating_id old_team new_team collides",
        [("power", 4, "D", "C", True), ("power", 5, "Eh", "E", False)],
    )
    expected = [("A", 9.0), ("B", 3.0), ("C", 7.0), ("C", 5.0), ("E", None)]
    assert_rows(
        read_output_table(spark, f"{tmp_path}/corrected_power"),
        "team predictor",
        expected,
    )
    assert_rows(
        read_output_table(spark, f"{tmp_path}/corrected_efficiency"),
        "team",
        zip("AABCDE"),
    )


def test_opening_round_picks_predicts_winners_and_writes_unscored_matchups(
    spark, league, tmp_path
):
    assert_rows(
        brackets.opening_round_picks(spark, league, str(tmp_path)),
        "bracket_id matchup_no line_no team_seed opp_seed p winner confidence",
        [
            (1, 1, 1, 1, 4, sigmoid(3), "A", sigmoid(3)),
            (1, 2, 2, 2, 3, sigmoid(1), "C", sigmoid(1)),
            (2, 2, 1, 4, 2, sigmoid(-2), "C", sigmoid(2)),
        ],
    )
    unscored_df = read_output_table(spark, f"{tmp_path}/unscored_matchups")
    assert_rows(
        unscored_df, "bracket_id matchup_no name", [(2, 1, "E"), (2, 1, "Nobody")]
    )


# The "house" model scores the three games with complete features at margins 3, -1 and -2.
# Each error is the probability it assigns to the outcome that did not occur.
PREDICTION_ERRORS = [sigmoid(-3), sigmoid(1), sigmoid(-2)]
LOG_LOSS = -sum(math.log(1 - error) for error in PREDICTION_ERRORS) / 3
BRIER = sum(error**2 for error in PREDICTION_ERRORS) / 3

# Each case is (job, filter condition, columns to compare, expected rows).
CASES = [
    (
        ratings.rating_key_conflicts,
        "true",
        "source team n_rows n_loads n_values current_rating_id n_games",
        [("efficiency", "A", 2, 2, 2, 2, 2)],
    ),
    (
        ratings.source_agreement,
        "true",
        "n_both n_efficiency_only n_power_only n_record_conflicts correlation",
        [(4, 1, 1, 1, 1.0)],
    ),
    (
        ratings.conference_strength,
        "true",
        "conference n_teams mean_adj_o mean_adj_d best_team outside_wins outside_losses",
        [("North", 2, 15.0, 20.0, "A", 2, 0), ("South", 3, 6.0, 8.0, "C", 0, 2)],
    ),
    (
        names.alias_map_audit,
        "true",
        "alias_name canonical_name n_targets n_sharing self_map chained target_in_games",
        [
            ("Eh", "E", 2, 1, False, False, True),
            ("D", "C", 1, 2, False, False, True),
            ("Dee", "D", 1, 1, False, True, True),
            ("C", "C", 1, 2, True, False, True),
        ],
    ),
    (
        names.unmatched_name_worklist,
        "true",
        "priority source name n_games first_season rated_elsewhere",
        [
            (1, "power", "E", 2, 2010, False),
            (2, "efficiency", "b", 1, 2010, False),
            (3, "power", "b", 1, 2010, False),
        ],
    ),
    (
        names.alias_by_record,
        "true",
        "efficiency_name power_name n_seasons last_season unrivalled",
        [("E", "Eh", 1, 2010, True)],
    ),
    (
        games.mirror_row_audit,
        "season = 2010",
        "name_a name_b problem n_reports",
        [
            ("A", "B", "detail_conflict", 2),
            ("C", "D", "one_sided", 1),
            ("A", "D", "one_sided", 1),
            ("E", "b", "one_sided", 1),
            ("E", "E", "self_game", 1),
        ],
    ),
    (
        games.seed_matchup_history,
        "true",
        "round_no better_seed worse_seed n_games n_upsets upset_rate",
        [(5, 1, 4, 2, 1, 0.5), (5, 2, 3, 1, 1, 1.0), (6, 1, 3, 1, 0, 0.0)],
    ),
    (
        scores.model_scorecard,
        "model_name = 'house'",
        "level league_id season n_games accuracy log_loss brier",
        [
            (*grouping, 3, 2 / 3, LOG_LOSS, BRIER)
            for grouping in [
                ("league_season", 1, 2010),
                ("league", 1, None),
                ("season", None, 2010),
                ("all", None, None),
            ]
        ],
    ),
    (
        scores.calibration_table,
        "(model_name = 'house' AND bin_no IN (0, 1, 9)) OR (model_name = 'coin' AND n_games > 0)",
        "bin_no n_games n_wins mean_p win_rate",
        [
            (0, 0, 0, None, None),
            (1, 1, 0, sigmoid(-2), 0.0),
            (9, 1, 1, sigmoid(3), 1.0),
            (5, 3, 2, 0.5, 2 / 3),
        ],
    ),
    (
        scores.side_swap_sensitivity,
        "true",
        "model_name n_games n_team_both n_opponent_both mean_total",
        [
            ("house", 3, 0, 0, 1.0),
            ("coin", 3, 0, 3, 1.0),
            (
                "home",
                3,
                2,
                0,
                sum(sigmoid(2.5 + gap) for gap in (-3, -2, -1, 1, 2, 3)) / 3,
            ),
        ],
    ),
    (
        brackets.entrant_rating_gaps,
        "true",
        "bracket_id matchup_no side name missing",
        [
            (2, 1, "team", "E", ["predictor"]),
            (2, 1, "opponent", "Nobody", list(RATING_FEATURES)),
        ],
    ),
    (
        brackets.advance_actual_winners,
        "true",
        "bracket_id matchup_no round_name team opponent location_city location_state dow",
        [(1, 1, FINAL, "A", "D", "Elmford", "ZZ", "Mon"), (2, 1, FINAL, *[None] * 5)],
    ),
    (
        brackets.pick_explanations,
        "matchup_no = 2 AND feature IN ('seed', 'predictor')",
        "bracket_id feature difference contribution favours",
        [
            (1, "seed", -1.0, 1.0, "C"),
            (1, "predictor", 2.0, 0.0, None),
            (2, "seed", 2.0, -2.0, "C"),
            (2, "predictor", -4.0, 0.0, None),
        ],
    ),
    (
        brackets.top_upset_picks,
        "true",
        "pick_no bracket_id matchup_no underdog favourite seed_gap upset_chance",
        [
            (1, 1, 2, "D", "C", 1, sigmoid(-1)),
            (2, 2, 2, "B", "C", 2, sigmoid(-2)),
            (3, 1, 1, "B", "A", 3, sigmoid(-3)),
        ],
    ),
    (
        brackets.bracket_backtest,
        "true",
        "bracket_id round_no n_picks n_real n_correct total_correct",
        [(1, 5, 2, 2, 1, 1), (1, 6, 1, 1, 1, 2)],
    ),
    (
        brackets.champion_consensus,
        "true",
        "champion n_models model_names is_consensus",
        [("A", 2, ["home", "house"], True), ("D", 1, ["coin"], False)],
    ),
    (
        brackets.all_pairs_win_matrix,
        "team = 'B'",
        "opponent p meeting_round",
        [("A", sigmoid(-3), 5), ("C", sigmoid(-2), 6), ("D", sigmoid(-1), 6)],
    ),
    (
        streams.stream_model_monitor,
        "true",
        "received_date n_reports n_scored n_correct brier",
        [
            (
                NOON.date(),
                4,
                2,
                1,
                (PREDICTION_ERRORS[0] ** 2 + PREDICTION_ERRORS[1] ** 2) / 2,
            ),
            (
                LATER.date(),
                3,
                2,
                2,
                (PREDICTION_ERRORS[0] ** 2 + PREDICTION_ERRORS[2] ** 2) / 2,
            ),
        ],
    ),
    (
        streams.stream_mismatch_alerts,
        "true",
        "source name n_reports first_seen last_seen",
        [
            ("power", "E", 2, NOON, LATER),
            ("efficiency", "b", 1, NOON, NOON),
            ("power", "b", 1, NOON, NOON),
        ],
    ),
    (
        streams.stream_bracket_standing,
        "team != 'C'",
        "team rounds_won last_round standing",
        [
            ("A", 2, 6, "champion"),
            ("B", 0, 5, "out"),
            ("D", 1, 6, "out"),
            ("X", 1, 5, "alive"),
            ("Y", 0, 5, "out"),
        ],
    ),
]


@pytest.mark.parametrize(
    "job, wanted, columns, rows", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_job_returns_expected_rows(spark, league, job, wanted, columns, rows):
    assert_rows(job(spark, league).filter(wanted), columns, rows)


def test_high_win_threshold_can_pick_lower_probability_team(spark, league):
    assert_rows(
        brackets.bracket_resolution(spark, league, win_threshold=0.9),
        "round_no winner confidence",
        [(5, "A", sigmoid(3)), (5, "D", sigmoid(-1)), (6, "D", sigmoid(-2))],
    )


def test_page_revision_diff_and_column_type_inference(spark, tmp_path):
    old_page = make_efficiency_page(
        make_efficiency_row(1, "A"),
        make_efficiency_row(2, "B"),
        make_efficiency_row(3, "C"),
    )
    new_rows = [
        make_efficiency_row(1, "A"),
        make_efficiency_row(2, "C", margin="N/A"),
        make_efficiency_row(3, "D"),
    ]
    current_pages = [
        make_efficiency_page(*new_rows, fetched_at=LATER),
        make_efficiency_page(new_rows[0], division_no=2),
    ]
    input_dir = write_inputs(tmp_path, rating_pages=[old_page, *current_pages])
    assert_rows(
        pages.page_revision_diff(spark, input_dir),
        "name old_page_id new_page_id outcome old_rank new_rank old_adj_em new_adj_em",
        [
            ("B", 1, 2, "removed", 2, None, 25.1, None),
            ("C", 1, 2, "changed", 3, 2, 25.1, None),
            ("D", 1, 2, "added", None, 3, None, 25.1),
        ],
    )
    assert_rows(
        pages.column_type_inference(spark, input_dir).filter(
            "field IN ('eff_rank', 'adj_em')"
        ),
        "page_id field n_values n_not_numeric page_type season_type",
        [
            (2, "eff_rank", 3, 0, "bigint", "bigint"),
            (3, "eff_rank", 1, 0, "bigint", "bigint"),
            (2, "adj_em", 3, 1, "string", "string"),
            (3, "adj_em", 1, 0, "double", "string"),
        ],
    )


def test_name_repair_reports_matches_fixed_and_broken_by_uploaded_aliases(
    spark, tmp_path
):
    ranked_teams = enumerate(["A St.", "A State", "B"], 1)
    input_dir = write_inputs(
        tmp_path / "in",
        rating_pages=[
            make_efficiency_page(
                *(make_efficiency_row(*team) for team in ranked_teams)
            ),
            power_page(
                2010,
                *(
                    chunk
                    for name in "ABC"
                    for chunk in make_power_team_chunks(2010, name)
                ),
            ),
        ],
        csv_uploads=[
            {
                "kind": "efficiency_names",
                "content": "Alias,Canonical\nA St.,A\nA State,A\nB,Bee",
            }
        ],
        game_sides=[make_report("A", "A", 1), make_report("B", "C", 1)],
    )
    assert_rows(
        end_to_end.name_repair_run(spark, input_dir, f"{tmp_path}/out"),
        "source name outcome n_games page_names",
        [
            ("efficiency", "A", "fixed", 1, ["A St.", "A State"]),
            ("efficiency", "B", "broken", 1, ["B"]),
            ("efficiency", "C", "still_missing", 1, []),
        ],
    )
    verdicts_df = read_output_table(spark, f"{tmp_path}/out/repair_verdicts")
    assert_rows(
        verdicts_df,
        "name_maps n_unmatched ok",
        [("stored", 2, False), ("merged", 1, False)],
    )
    ratings_df = read_output_table(spark, f"{tmp_path}/out/efficiency_ratings")
    assert_rows(ratings_df, "team", [("A",), ("A",), ("Bee",)])
