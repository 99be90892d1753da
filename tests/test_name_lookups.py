"""Tests for rating lookups by team name: bucketed joins and case-insensitive matching."""

import re

import pytest

from seedline.domain import RATING_FEATURES
from seedline.operators import joins
from seedline.plans import brackets, names, sql, steps
from seedline.plans.league_data import PROFILE_STORE_SETTING, LeagueData
from seedline.sources.catalog import catalog_id
from seedline.sources.warehouse import Warehouse
from tests.building import make_model_row, make_report, slots, write_inputs
from tests.comparing import (
    assert_rows,
    assert_same_table,
    list_parquet_files,
    get_executed_plan,
    read_output_table,
)


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set(PROFILE_STORE_SETTING, str(tmp_path / "store"))
    yield tmp_path / "store"
    spark.conf.unset(PROFILE_STORE_SETTING)


def get_profile_join_branches(plan: str) -> list[str]:
    """Return the plan operators between each stored profile scan and the join it feeds."""
    branches = []
    for scan in re.finditer(r"FileScan parquet \S*team_profiles.*", plan):
        reversed_lines = plan[: scan.end()].splitlines()[::-1]
        depths = [re.match(r"[ :+-]*", line).end() for line in reversed_lines]
        n_operators = next(
            i for i in range(1, len(reversed_lines)) if depths[i] >= depths[i - 1]
        )
        branches.append("\n".join(reversed_lines[:n_operators]))
    return branches


@pytest.mark.parametrize("job, n_lookups", [(brackets.bracket_validation, 1)])
def test_stored_profiles_are_joined_without_an_exchange(
    spark, data_dir, duck, store, as_if_large, job, n_lookups
):
    result_df = job(spark, data_dir)
    plan = get_executed_plan(result_df)
    branches = get_profile_join_branches(plan)
    assert len(branches) == n_lookups and "rating_id" not in plan
    assert all(
        "Bucketed: true" in branch and "Exchange" not in branch for branch in branches
    )
    assert_same_table(
        result_df.toArrow(),
        duck.sql(sql.build_statement(job.__name__)).to_arrow_table(),
    )


def test_profiles_are_rebuilt_only_when_input_changes(spark, tmp_path, store):
    def load_and_get_predictor(*predictors: float) -> float:
        if predictors:
            stored_rows = [{"team": "A", "predictor": value} for value in predictors]
            write_inputs(tmp_path / "in", stored_power=stored_rows)
        return LeagueData(spark, str(tmp_path / "in")).profiles.first().predictor

    assert load_and_get_predictor(1.0) == 1.0
    files_before = list_parquet_files(store)
    # Simulate a new session, where the table is not registered in the catalog.
    spark.sql(
        f"DROP TABLE {catalog_id(Warehouse(spark, str(store)).version('team_profiles'))}"
    )
    assert load_and_get_predictor() == 1.0 and list_parquet_files(store) == files_before
    assert load_and_get_predictor(1.0, 2.0) == 2.0


def test_hot_join_key_does_not_skew_partitions(
    spark, tmp_path, store, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_HOT_TEAM", 500)
    stored_rows = [
        {"team": str(number), "predictor": float(number)} for number in range(100)
    ]
    profiles_df = LeagueData(
        spark, write_inputs(tmp_path / "in", stored_power=stored_rows)
    ).profiles
    games_df = spark.range(6000).selectExpr(
        "id",
        "1L AS league_id",
        "2010L AS season",
        "IF(id % 2 = 0, NULL, string(id % 120)) AS team",
        "string(IF(id % 3 > 0, 7, id % 100)) AS opponent",
    )
    joined_df = joins.join_both_sides(games_df, profiles_df, ["league_id", "season"])
    joined_pdf = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(joined_pdf) == 6000 and joined_pdf.task.value_counts().max() < 2000
    assert (joined_pdf.opp_predictor == joined_pdf.opponent.astype(float)).all()
    team_numbers = joined_pdf.team.astype(float)
    assert joined_pdf.team_predictor.equals(team_numbers.where(team_numbers < 100))


def test_small_profile_lookup_pushes_down_league_filter(spark, tmp_path):
    stored_rows = [
        {"team": "A", "league_id": league} for league in (-(2**63), 1, 500, 2**63 - 1)
    ]
    games = [make_report("A", "B", 1, league_id=league) for league in (-(2**63), 500)]
    data = LeagueData(
        spark, write_inputs(tmp_path, game_sides=games, stored_power=stored_rows)
    )
    profiles_df = data.profiles_of(data.game_sides)
    assert_rows(profiles_df, "league_id", [(-(2**63),), (500,)])
    assert re.search(
        r"PushedFilters: [^]]*ThanOrEqual\(league_id", get_executed_plan(profiles_df)
    )


def test_lookup_ignores_only_case_and_uses_latest_case_variant(spark, tmp_path):
    spellings = enumerate(["Élm", "ÉLM", "Oak", None])
    stored_rows = [
        {"team": name, "adj_em": float(i), "predictor": 1.0} for i, name in spellings
    ]
    teams = ["Élm", "élm", "Elm", "élm ", "E\N{COMBINING ACUTE ACCENT}lm"]
    games = [
        *(make_report(team, "Oak", 1) for team in teams),
        make_report(None, "OAK", 0),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        game_sides=games,
        stored_efficiency=stored_rows,
        stored_power=stored_rows,
    )
    assert_rows(
        names.case_blind_recovery(spark, input_dir, str(tmp_path)),
        "team opponent team_efficiency_id opp_power_id n_recovered all_matched adj_em",
        [("élm", "Oak", 2, 3, 2, True, -1.0), (None, "OAK", None, 3, 2, False, None)],
    )
    verdicts_df = read_output_table(spark, tmp_path / "case_verdicts")
    assert_rows(
        verdicts_df, "ignore_case n_unmatched ok", [(False, 5, False), (True, 4, False)]
    )
    training_df = read_output_table(spark, tmp_path / "training_games")
    assert_rows(
        training_df, "team team_adj_em", zip([*teams, None], [1.0, 1.0, *[None] * 4])
    )
    audit_df = names.name_mismatch_audit(spark, input_dir, ignore_case=True)
    assert_rows(audit_df, "team", zip([*teams[2:], None]))
    assert dict(audit_df.dtypes)["team"] == "string"


def test_bracket_scoring_supports_case_insensitive_names(spark, tmp_path):
    stored_rows = [
        {"team": name} | dict.fromkeys(RATING_FEATURES, 1)
        for name in ("Alder", "Birch")
    ]
    entrant_defaults = {"bracket_id": 1, "team_seed": 1, "team_rpi": 1}
    csv_by_kind = {
        "team_data": "Team,Team_Seed,Team_RPI\nalder,1,1\nbirch,2,2",
        "opponent_data": "Opponent,Opp_Seed,Opp_RPI\nALDER,1,1\nBirch,2,2",
        "matchups": "matchup_id,Year,Team,Opponent,Round,Location_City,Location_State,DOW\n"
        "1,2010,aLDER,BIRCH,National Championship,,,",
    }
    input_dir = write_inputs(
        tmp_path,
        brackets=[{}],
        bracket_slots=slots(1, ["ALDER", "Birch"]),
        bracket_entrants=[
            entrant_defaults | {"team": name} for name in ("alder", "Birch")
        ],
        csv_uploads=[
            {"bracket_id": 2, "kind": kind, "content": csv_by_kind[kind]}
            for kind in csv_by_kind
        ],
        stored_efficiency=stored_rows,
        stored_power=stored_rows,
        scoring_models=[make_model_row("house", w_seed=-1.0)],
    )
    assert_rows(
        brackets.bracket_validation(spark, input_dir), "status", [("no_entry",)]
    )
    picks_df = brackets.bracket_resolution(spark, input_dir, ignore_case=True)
    assert_rows(picks_df, "team opponent p", [("ALDER", "Birch", 0.5)])
    picks_df = brackets.uploaded_bracket_forecast(spark, input_dir, ignore_case=True)
    assert_rows(picks_df, "opponent winner", [("BIRCH", "aLDER")])


@pytest.mark.parametrize("n_games", [0, 3])
def test_coverage_metrics_are_collected_during_write(
    spark, tmp_path, monkeypatch, n_games
):
    games = [make_report(f"T{number}", "B", 1) for number in range(n_games)]
    data = LeagueData(spark, write_inputs(tmp_path / "in", game_sides=games))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "read", lambda warehouse, table: None)
        steps.audit_coverage(Warehouse(spark, str(tmp_path)), data.training_games)
    verdict_df = read_output_table(spark, tmp_path / "coverage_verdict")
    assert_rows(verdict_df, "n_unmatched ok", [(n_games, n_games == 0)])
