"""Test bracket validation and forecasting, using exhaustive enumeration for small brackets."""

import math
from collections import Counter
from itertools import product

from seedline.domain import EFFICIENCY_FEATURES, ROUND_NAMES
from seedline.plans import brackets, sql
from tests.building import make_model_row, make_report, slots, write_inputs
from tests.comparing import assert_rows, read_output_table

SEEDS = {"Alder": 1, "Birch": 4, "Cedar": 2, "Dogwood": 2}
# The two strongest teams meet in the opening round, so neither is the most likely champion.
PREDICTORS = dict(zip("ABCDEFGH", [5.0, 4.9, 4.0, 1.0, 4.5, 0.0, 0.5, 1.0]))
INTERCEPT = 0.04


def league(folder, seeds, predictors, bracket_slots, n_brackets=1, **extra_tables):
    bracket_ids = range(1, n_brackets + 1)
    return write_inputs(
        folder,
        brackets=[{"bracket_id": bracket_id} for bracket_id in bracket_ids],
        bracket_slots=bracket_slots,
        bracket_entrants=[
            {"bracket_id": bracket_id, "team": name, "team_seed": seed, "team_rpi": 1}
            for bracket_id, (name, seed) in product(bracket_ids, seeds.items())
        ],
        stored_efficiency=[
            {"team": name} | dict.fromkeys(EFFICIENCY_FEATURES, 1)
            for name in predictors
        ],
        stored_power=[
            {"team": name, "predictor": value} for name, value in predictors.items()
        ],
        **extra_tables,
    )


def make_four_team_league(folder, **extra_tables):
    predicted_final = slots(1, ["Birch", "Cedar"])[0] | {"location_city": "Elmford"}
    schedule = [
        *slots(1, ["Draft", "Draft"], round_no=5),
        *slots(1, list(SEEDS)),
        predicted_final,
    ]
    extra_tables["scoring_models"] = [make_model_row("house", w_seed=-0.5)]
    return league(
        folder, SEEDS, dict.fromkeys(SEEDS, 1.0), schedule, n_brackets=2, **extra_tables
    )


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


def test_winners_advance_and_opponent_wins_ties(spark, tmp_path):
    input_dir = make_four_team_league(tmp_path / "in")
    picks_df = brackets.bracket_resolution(spark, input_dir, str(tmp_path / "out"))
    assert [pick.result_text for pick in picks_df.collect()] == [
        "Alder defeats Birch in the National Semifinals | 0.82",
        "Dogwood defeats Cedar in the National Semifinals | 0.5",
        "Alder defeats Dogwood in the National Championship | 0.62",
    ]
    assert_rows(
        picks_df,
        "round_no matchup_no p location_city",
        [
            (5, 1, sigmoid(1.5), None),
            (5, 2, 0.5, None),
            (6, 1, sigmoid(0.5), "Elmford"),
        ],
    )
    skipped_df = read_output_table(spark, tmp_path / "out" / "skipped_brackets")
    assert_rows(skipped_df, "bracket_id status", [(2, "no_slots")])


def test_actual_results_override_predictions(spark, tmp_path):
    played_games = [
        make_report("Birch", "Alder", 1, bracket_id=1, round_name=ROUND_NAMES[4]),
        make_report(
            "Birch", "Dogwood", 1, bracket_id=1, round_name=ROUND_NAMES[5], season=2011
        ),
    ]
    input_dir = make_four_team_league(tmp_path, game_sides=played_games)
    assert_rows(
        brackets.live_bracket_forecast(spark, input_dir, through_round=5),
        "round_no team winner played",
        [
            (5, "Alder", "Birch", True),
            (5, "Cedar", "Dogwood", False),
            (6, "Birch", "Dogwood", False),
        ],
    )


def test_uploaded_entrants_use_team_or_opponent_features_by_role(spark, tmp_path):
    schedule = "matchup_id,Year,Team,Opponent,Round,Location City,Location State,DOW\n"
    schedule += f"1,2010,Alder,Birch,{ROUND_NAMES[4]},,,\n2,2010,Cedar,Dogwood,{ROUND_NAMES[4]},,,"
    files = {
        "matchups": schedule,
        "team_data": "Team,Team_Seed,Team_RPI\nAlder,3,1\nBirch,4,1\nCedar,1,1\nDogwood,2,1",
        "opponent_data": "Opponent,Opp_Seed,Opp_RPI\nAlder,3,1\nBirch,4,1\nCedar,9,1\nDogwood,2,1",
    }
    valid_uploads = [
        {"bracket_id": 7, "kind": kind, "content": text} for kind, text in files.items()
    ]
    files["matchups"] = schedule.replace("2,2010", "2,2011")
    mixed_season_uploads = [
        {"bracket_id": 8, "kind": kind, "content": text} for kind, text in files.items()
    ]
    input_dir = make_four_team_league(
        tmp_path / "in", csv_uploads=valid_uploads + mixed_season_uploads
    )
    output_dir = tmp_path / "out"
    championship_df = brackets.uploaded_bracket_forecast(
        spark, input_dir, str(output_dir)
    ).filter("round_no = 6")
    assert_rows(
        championship_df,
        "bracket_id team opponent p",
        [(7, "Alder", "Cedar", sigmoid(3.0))],
    )
    skipped_df = read_output_table(spark, output_dir / "skipped_brackets")
    assert_rows(skipped_df, "bracket_id status", [(8, "mixed_seasons")])


def test_status_reports_first_validation_failure(spark, tmp_path):
    schedule = [
        *slots(1, ["Alder", "Birch"]),
        *slots(2, ["Alder", None], round_no=5),
        *slots(3, ["Alder", "Birch"] * 100, round_no=6),
        *slots(4, ["Alder", "Alder"]),
        *slots(5, ["Alder", None]),
        *slots(6, ["Alder", "birch"]),
        *slots(7, ["Alder", "Cedar"]),
        slots(8, ["Alder", "Birch"])[0] | {"round_name": "Final"},
    ]
    input_dir = league(
        tmp_path, SEEDS, {"Alder": 1.0, "Birch": 1.0, "Cedar": math.nan}, schedule, 8
    )
    statuses = (
        "ok bad_shape bad_shape bad_names bad_names no_entry no_rating no_slots".split()
    )
    assert_rows(
        brackets.bracket_validation(spark, input_dir),
        "bracket_id n_matchups status",
        zip(range(1, 9), [1, 1, 100, 1, 1, 1, 1, 0], statuses),
    )


def enumerate_outcomes(lineup, round_no):
    """Yield the probability and the winners by round and matchup for every possible outcome."""
    if len(lineup) == 1:
        yield 1.0, []
        return
    matchups = list(zip(lineup[::2], lineup[1::2]))
    team_win_probs = [
        sigmoid(INTERCEPT + PREDICTORS[a] - PREDICTORS[b]) for a, b in matchups
    ]
    for winners in product(*matchups):
        results = zip(winners, matchups, team_win_probs)
        round_prob = math.prod(
            p if winner == team else 1 - p for winner, (team, _), p in results
        )
        picks = [
            (round_no, matchup_no, name) for matchup_no, name in enumerate(winners, 1)
        ]
        for remaining_prob, remaining_picks in enumerate_outcomes(
            winners, round_no + 1
        ):
            yield round_prob * remaining_prob, picks + remaining_picks


def test_probabilities_and_optimal_bracket_match_brute_force(spark, tmp_path):
    models = [make_model_row("house", intercept=INTERCEPT, w_predictor=1.0)]
    seeds = dict.fromkeys(PREDICTORS, 1)
    names = list(PREDICTORS)
    input_dir = league(
        tmp_path, seeds, PREDICTORS, slots(1, names), scoring_models=models
    )
    outcomes = list(enumerate_outcomes(names, round_no=4))
    p_win = Counter()
    for prob, picks in outcomes:
        p_win.update(dict.fromkeys(picks, prob))
    assert_rows(
        brackets.advancement_probabilities(spark, input_dir),
        "round_no team p_win",
        [(round_no, name, prob) for (round_no, _, name), prob in p_win.items()],
    )

    expected_correct, best_picks = max(
        (sum(p_win[pick] for pick in picks), picks) for _, picks in outcomes
    )
    assert best_picks[-1] == (6, 1, "E")
    assert_rows(
        brackets.best_expected_bracket(spark, input_dir),
        "round_no matchup_no winner p_win expected_correct",
        [(*pick, p_win[pick], expected_correct) for pick in best_picks],
    )


def test_optimal_picks_for_full_size_brackets_are_consistent(spark, data_dir, duck):
    probabilities = duck.sql(
        sql.build_statement("advancement_probabilities")
    ).fetchall()
    p_win = {row[:3]: row[3] for row in probabilities}
    greedy_totals = Counter()
    forecast = duck.sql(sql.build_statement("bracket_resolution")).select(
        "bracket_id, winner, round_no"
    )
    for pick in forecast.fetchall():
        greedy_totals[pick[0]] += p_win[pick]

    picks = brackets.best_expected_bracket(spark, data_dir).collect()
    winners = {pick[:3]: pick.winner for pick in picks}
    optimal_totals = Counter()
    assert len(winners) == len(picks) == len(forecast)
    for bracket_id, round_no, matchup_no, winner, _, _ in picks:
        previous_winners = {
            winners.get((bracket_id, round_no - 1, 2 * matchup_no - i)) for i in (0, 1)
        }
        assert previous_winners == {None} or winner in previous_winners
        optimal_totals[bracket_id] += p_win[bracket_id, winner, round_no]
    assert all(
        math.isclose(pick.expected_correct, optimal_totals[pick.bracket_id])
        for pick in picks
    )
    assert all(
        optimal_totals[bracket_id] >= total - 1e-9
        for bracket_id, total in greedy_totals.items()
    )
