"""Tests for game deduplication, rating joins and game features."""

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from seedline.domain import GAME_KEY
from seedline.operators import as_of, features, games, profiles
from seedline.operators.rpi import rating_percentage_index
from seedline.plans import games as game_jobs
from seedline.plans import sql
from seedline.plans.league_data import LeagueData
from seedline.sources.tables import GAME_SIDES, STORED_EFFICIENCY, STORED_POWER
from tests.building import make_df, make_input_df, make_report
from tests.comparing import assert_rows, rows_of


def test_mirrored_and_duplicate_reports_count_as_one_game(spark):
    reports = [
        make_report("Alder", "Birch", 1, side_id=7),
        make_report("Alder", "Birch", 1, side_id=7),
        make_report("Birch", "Alder", 0, side_id=3),
        make_report("Cedar", "alder", None, side_id=4),
        make_report(None, "Birch", 1, side_id=5),
        make_report("Alder", "Birch", 1, side_id=6, game_date=None),
    ]
    assert_rows(
        games.count_reports_per_game(make_input_df(spark, GAME_SIDES, reports)),
        "side_id winner team n_rows n_reports",
        [(3, "Alder", "Birch", 3, 2), (4, "alder", "Cedar", 1, 1)],
    )


def test_side_sampling_is_unbiased(spark, data_dir, duck):
    candidates = defaultdict(set)
    columns = f"{', '.join(GAME_KEY)}, side_id, team, opponent, wins"
    for row in (
        duck.sql(sql.build_statement("keyed_reports")).select(columns).fetchall()
    ):
        candidates[row[:4]].add(row[4:])
    sampled = rows_of(game_jobs.one_side_per_game(spark, data_dir))
    assert sorted(row[:4] for row in sampled) == sorted(candidates)
    assert all(row[4:] in candidates[row[:4]] for row in sampled)

    mirrored = [
        row
        for row in sampled
        if [side[3] for side in candidates[row[:4]]] in ([0, 1], [1, 0])
    ]
    approx_half = pytest.approx(0.5, abs=2.5 / len(mirrored) ** 0.5)
    assert np.mean([row[7] for row in mirrored]) == approx_half
    assert (
        np.mean([row[4:] == min(candidates[row[:4]]) for row in mirrored])
        == approx_half
    )


def test_sampling_depends_on_seed_but_not_on_duplicates_or_row_order(spark, data_dir):
    reports_df = LeagueData(spark, data_dir).game_sides
    shuffled_df = reports_df.union(reports_df.filter("wins = 1")).repartition(7)
    sampled = rows_of(games.sample_one_report_per_game(reports_df, seed=1), "side_id")
    assert (
        rows_of(games.sample_one_report_per_game(shuffled_df, seed=1), "side_id")
        == sampled
    )
    assert (
        rows_of(games.sample_one_report_per_game(reports_df, seed=2), "side_id")
        != sampled
    )


def test_profiles_use_latest_rating_even_with_null_values(spark):
    efficiency = [
        {"team": "A", "adj_o": 100.0, "luck": 0.1},
        {"team": "A", "adj_o": None, "luck": math.nan},
        {"team": None, "adj_o": 1.0},
    ]
    power = [
        {"team": "A", "sched": "78.10(", "sched_rank": "1d)"},
        {"team": "a", "rating": math.inf},
    ]
    assert_rows(
        profiles.build_stored_profiles(
            make_input_df(spark, STORED_EFFICIENCY, efficiency),
            make_input_df(spark, STORED_POWER, power),
        ),
        "team has_efficiency has_power adj_o luck rating sched sched_rank",
        [
            ("A", True, True, None, None, None, 78.1, None),
            ("a", False, True, *[None] * 5),
        ],
    )


def test_point_in_time_features_exclude_loads_on_or_after_game_date(spark):
    before_cutoff = datetime(2010, 3, 19, 23, 59, 59)
    cutoff = datetime(2010, 3, 20)
    power = [
        {"team": "A", "predictor": 1.0, "loaded_at": before_cutoff},
        {"team": "A", "predictor": 80.0, "loaded_at": before_cutoff},
        {"team": "A", "predictor": 2.0, "loaded_at": cutoff},
        {
            "team": "B",
            "predictor": 70.0,
            "loaded_at": datetime(2009, 1, 1),
            "season": 2009,
        },
    ]
    reports = [
        make_report("A", "B", 1),
        make_report("A", None, 1),
        make_report("C", "B", 1),
    ]
    assert_rows(
        as_of.point_in_time_features(
            make_input_df(spark, GAME_SIDES, reports),
            make_input_df(
                spark, STORED_EFFICIENCY, [{"team": "A", "loaded_at": cutoff}]
            ),
            make_input_df(spark, STORED_POWER, power),
        ),
        "side_id team_efficiency_id team_power_id opp_power_id predictor",
        [(1, None, 2, 4, 10.0), (2, None, 2, None, None), (3, None, None, 4, None)],
    )


def test_correlation_with_a_constant_is_null(spark):
    df = make_df(
        spark,
        "a double, b double, c double",
        [(x, -2 * x, 0.1) for x in (1.0, 2.0, 7.0)],
    )
    assert_rows(
        features.compute_correlations(df, "abc"),
        "variable_a variable_b correlation n_examples",
        [("a", "b", -1.0, 3), ("a", "c", None, 3), ("b", "c", None, 3)],
    )


def test_approx_history_counts_are_within_five_percent(spark, data_dir, duck):
    reports = duck.sql(
        "SELECT season, league_id, team, opponent FROM game_sides"
    ).fetchall()
    reports = [row for row in reports if None not in row]

    def count_distinct(rows):
        teams = {(league, name) for _, league, *names in rows for name in names}
        return len(teams), len(
            {(league, frozenset(names)) for _, league, *names in rows}
        )

    estimates = game_jobs.approx_history_counts(spark, data_dir).collect()
    assert sorted(row.season for row in estimates) == sorted(
        {row[0] for row in reports}
    )
    for season, n_rows, *approx_counts in estimates:
        season_rows = [row for row in reports if row[0] == season]
        cumulative_rows = [row for row in reports if row[0] <= season]
        assert n_rows == len(season_rows)
        assert approx_counts == pytest.approx(
            [*count_distinct(season_rows), *count_distinct(cumulative_rows)],
            rel=0.05,
            abs=2,
        )


def test_rpi_matches_hand_computed_values(spark):
    wins = ["AB", "AB", "BA", "AC", "BC", "CD", "XY", "YX"]
    valid_reports = [make_report(winner, loser, 1) for winner, loser in wins[::2]]
    valid_reports += [make_report(loser, winner, 0) for winner, loser in wins[1::2]]
    invalid_reports = [
        make_report("A", "A", 1),
        make_report("A", None, 1),
        make_report("A", "D", 2),
    ]
    round_robin_reports = [
        make_report(winner, loser, 1, season=2011)
        for winner, loser in ("AB", "BC", "CA")
    ]
    reports_df = make_input_df(
        spark, GAME_SIDES, valid_reports + invalid_reports + round_robin_reports
    )
    team_stats = {
        "A": (4, 3 / 4, 7 / 8, (3 * 7 / 8 + 1 / 2) / 4, 1),
        "B": (4, 2 / 4, 7 / 8, (3 * 7 / 8 + 1 / 2) / 4, 2),
        "C": (3, 1 / 3, 1 / 2, (2 * 7 / 8 + 0) / 3, 3),
    }
    expected = [
        (2010, team, n_games, wp, owp, oowp, (wp + 2 * owp + oowp) / 4, rank)
        for team, (n_games, wp, owp, oowp, rank) in team_stats.items()
    ]
    expected.append((2010, "D", 1, 0.0, 0.0, 0.5, None, None))
    expected += [(2010, team, 2, 0.5, None, None, None, None) for team in "XY"]
    expected += [(2011, team, 2, 0.5, 0.5, 0.5, 0.5, 1) for team in "ABC"]
    rpi_df = rating_percentage_index(reports_df, min_games=2)
    assert_rows(rpi_df, "season team n_games wp owp oowp rpi_value rpi_rank", expected)
