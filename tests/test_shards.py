"""Tests for sharding and shuffle counts in table writes. All teams and pages are synthetic."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from seedline.domain import EFFICIENCY, TEAM_KEY
from seedline.operators import captures, forest, joins
from seedline.operators.keyed import merge_latest_values
from seedline.operators.page_records import parse_pages, find_remapped_names
from seedline.plans import end_to_end, names, resumable_import, uploads
from seedline.sources import shards, warehouse
from seedline.sources.inputs import read_input
from seedline.sources.shards import SHARD, UNSHARDED, Shards
from seedline.sources.tables import GAME_SIDES, RATING_PAGES
from seedline.streaming.reports import join_matching_reports
from tests.building import (
    NOON,
    make_efficiency_page,
    make_efficiency_row,
    make_df,
    make_input_df,
    power_page,
    make_power_team_chunks,
    make_report,
    write_inputs,
)
from tests.comparing import assert_rows, get_executed_plan, rows_of, read_output_table

SHARD_PARTITIONING_MARKER = "shufflepartitionidpassthrough"


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(
        tmp_path / "in",
        rating_pages=[
            make_efficiency_page(
                make_efficiency_row(1, "A"), make_efficiency_row(2, "B")
            ),
            power_page(
                2010,
                *make_power_team_chunks(2010, "A"),
                *make_power_team_chunks(2010, "B"),
            ),
        ],
        game_sides=[
            make_report("A", "B", 1),
            make_report("B", "A", 0),
            make_report("a", None, 1),
        ],
        stored_efficiency=[{"team": "A", "adj_em": 1.0}, {"team": "A", "adj_em": 2.0}],
        stored_power=[{"team": "B", "predictor": 3.0}],
    )


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle partitioning types in each table's write plans."""
    shuffles_by_table = defaultdict(set)
    original_writer = warehouse._writer

    def spy_writer(table, *args):
        writer = original_writer(table, *args)
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffles_by_table[table.name] |= set(re.findall(r"\bExchange (\w+)", plan))
        return writer

    monkeypatch.setattr(warehouse, "_writer", spy_writer)
    return shuffles_by_table


def test_atomic_import_runs_do_not_reshuffle_rated_games(spark, inputs, shuffles):
    counts_df = end_to_end.all_or_nothing_import(spark, inputs, last_season=2010)
    assert_rows(
        counts_df, "run_no n_games n_unmatched", [(1, 2, 2), (2, 2, 2), (3, 2, 1)]
    )
    assert shuffles["training_games"] == {SHARD_PARTITIONING_MARKER}


def test_shard_count_scales_with_input_without_dropping_rows(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 100)
    keys = [
        (league, season) for league in range(-400, 400) for season in (None, -3, 2010)
    ]
    df = make_df(spark, "league_id bigint, season bigint", [*keys, (None, 2011)])
    sharding = Shards.fitting(df)
    sharded_df = sharding.deal(df)
    assert sharding.per_season == 8 and sharded_df.count() == len(keys) + 1
    assert sharded_df.filter(f"{SHARD} != spark_partition_id()").isEmpty()
    assert sharded_df.filter("season = 2010").select(SHARD).distinct().count() == 8


def test_oversized_league_falls_back_to_unsharded_join_with_same_output(
    spark, inputs, tmp_path, monkeypatch
):
    end_to_end.full_import_run(spark, inputs, str(tmp_path / "dealt"))
    monkeypatch.setattr(shards, "MAX_ROWS_TOGETHER", 1)
    assert Shards.fitting(read_input(spark, inputs, RATING_PAGES)) == UNSHARDED
    end_to_end.full_import_run(spark, inputs, str(tmp_path / "keyed"))
    for name in ("games", "training_games"):
        sharded_df, unsharded_df = (
            read_output_table(spark, tmp_path / mode / name)
            for mode in ("dealt", "keyed")
        )
        assert rows_of(sharded_df) == rows_of(unsharded_df) != []


def test_single_capture_pages_are_not_shuffled(spark, tmp_path, monkeypatch):
    later_fetch = {"fetched_at": datetime(2011, 1, 1)}
    pages = [
        make_efficiency_page(),
        make_efficiency_page(**later_fetch),
        make_efficiency_page(**later_fetch, html=None),
        make_efficiency_page(league_id=2),
        make_efficiency_page(league_id=2, http_status=500, **later_fetch),
        *[make_efficiency_page(league_id=None, page_id=9)] * 2,
    ]
    archive_df = read_input(
        spark, write_inputs(tmp_path, rating_pages=pages), RATING_PAGES
    )
    monkeypatch.setattr(captures, "is_spread", lambda _: True)
    latest_df = captures.get_latest_archived_captures(archive_df, [EFFICIENCY], [2010])
    assert_rows(latest_df, "page_id", [(2,), (4,), (9,)])
    single_capture_plan = get_executed_plan(latest_df).split("Window")[0]
    assert (
        "LeftAnti" in single_capture_plan
        and "hashpartitioning" not in single_capture_plan
    )


def test_find_remapped_names_returns_only_changed_mappings(spark):
    page = make_efficiency_page(*(make_efficiency_row(1, name) for name in "ABCDE"))
    pages_df = parse_pages(make_input_df(spark, RATING_PAGES, [page]), EFFICIENCY)
    schema = "league_id bigint, source string, alias_name string, canonical_name string"
    old_aliases_df, new_aliases_df = (
        make_df(spark, schema, [(1, EFFICIENCY, *entry) for entry in mapping.items()])
        for mapping in ({"A": "X", "B": "X"}, {"A": "X", "B": "Y", "C": "Z", "D": "D"})
    )
    remapped_df = find_remapped_names(
        pages_df, old_aliases_df, new_aliases_df, EFFICIENCY
    )
    assert_rows(
        remapped_df, "page_name name", [("B", "X"), ("B", "Y"), ("C", "C"), ("C", "Z")]
    )


def test_alias_lookup_is_not_broadcast_per_season(spark, tmp_path, monkeypatch):
    alias = {"source": EFFICIENCY, "alias_name": "A", "canonical_name": "B"}
    page = make_efficiency_page(
        make_efficiency_row(1, "A"), make_efficiency_row(2, "B"), season=2003
    )
    input_dir = write_inputs(tmp_path, rating_pages=[page], name_aliases=[alias])
    plans = []
    original_rating_rows = resumable_import.rating_rows

    def spy_rating_rows(*args):
        plans.append(get_executed_plan(original_rating_rows(*args)))
        return original_rating_rows(*args)

    monkeypatch.setattr(resumable_import, "rating_rows", spy_rating_rows)
    progress_df = resumable_import.import_restart(
        spark, input_dir, last_season=2003, stop_season=2003
    )
    assert_rows(progress_df, "source n_rows n_teams", [(EFFICIENCY, 2, 1)])
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_exact_and_case_insensitive_lookups_share_one_shuffle(
    spark, inputs, shuffles, monkeypatch
):
    plans, original_save_step = [], names.save_step

    def spy_save_step(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save_step(df)

    monkeypatch.setattr(names, "save_step", spy_save_step)
    recovered_df = names.case_blind_recovery(spark, inputs)
    assert_rows(recovered_df, "team team_efficiency_id n_recovered", [("a", 2, 1)])
    assert SHARD_PARTITIONING_MARKER in plans[0] and "hashpartitioning" not in plans[0]
    assert shuffles.get("training_games") == set()


def test_forecast_builds_training_table_in_shards(spark, inputs, shuffles):
    end_to_end.import_and_forecast(spark, inputs)
    assert shuffles["training_games"] == {SHARD_PARTITIONING_MARKER}


def test_forecast_does_not_sort_rated_games_on_write(spark, inputs, monkeypatch):
    written_dfs = {}
    original_writer = warehouse._writer

    def spy_writer(table, df, *args):
        written_dfs[table.name] = table.conform(df)
        return original_writer(table, df, *args)

    monkeypatch.setattr(warehouse, "_writer", spy_writer)
    end_to_end.import_and_forecast(spark, inputs)
    sorted_df = written_dfs["training_games"].sortWithinPartitions("season")
    post_join_plan, join_node, _ = get_executed_plan(sorted_df).partition(
        "SortMergeJoin"
    )
    assert join_node and "Sort" not in post_join_plan
    assert_rows(sorted_df, "side_id opp_predictor", [(1, 92.25), (3, None)])


def test_import_merges_reports_and_uploads_within_shards(spark, tmp_path, shuffles):
    lines = ["Team,Opponent,Date,Year,Wins,Seed,Opponent Seed,RPI,Opponent RPI"]
    lines += [f"B,A,2010-03-20,2010,0,{seed},1,3,4" for seed in (5, 6)]
    upload = {"kind": "games", "content": "\n".join(lines)}
    reports = [
        make_report("A", "B", 1),
        make_report("C", "D", 1),
        make_report("D", "C", 0),
    ]
    input_dir = write_inputs(tmp_path / "in", game_sides=reports, csv_uploads=[upload])
    end_to_end.full_import_run(spark, input_dir, str(tmp_path))
    games_df = read_output_table(spark, tmp_path / "games")
    assert_rows(games_df, "side_id team team_seed", [(1, "B", 6), (2, "C", None)])
    assert shuffles["games"] == {SHARD_PARTITIONING_MARKER}


def test_large_forest_limits_histogram_shuffle_tasks():
    sizes = (1, 130_000, 900_000, 13_000_000, 80_000_000)
    assert [forest.get_task_count(size) for size in sizes] == [1, 7, 45, 48, 160]


def test_reports_join_imported_pages_with_one_shuffle(
    spark, inputs, tmp_path, shuffles
):
    end_to_end.pages_to_champions(spark, inputs, str(tmp_path))
    games_df = read_output_table(spark, tmp_path / "training_games")
    assert_rows(games_df, "side_id opp_predictor", [(1, 92.25), (3, None)])
    assert shuffles["training_games"] == {SHARD_PARTITIONING_MARKER}


def test_reports_match_across_time_buckets_without_per_key_counts(spark, monkeypatch):
    days = range(20)
    arrivals = [{"received_at": NOON + timedelta(days=day)} for day in days]
    sides = [
        make_report(*side, **arrival)
        for side in (("A", "B", 1), ("B", "A", 0))
        for arrival in arrivals
    ]
    reports_df = make_input_df(spark, GAME_SIDES, sides)
    monkeypatch.setattr(
        joins, "key_sizes", lambda *_: pytest.fail("all keys were shuffled")
    )
    expected = [
        (win_day + 1, loss_day + 21)
        for win_day in days
        for loss_day in days
        if abs(win_day - loss_day) <= 1
    ]
    assert_rows(
        join_matching_reports(reports_df, reports_df),
        "winner_side_id loser_side_id",
        expected,
    )


def test_merge_shuffles_reported_games_only_by_shard(
    spark, tmp_path, shuffles, as_if_large
):
    lines = ["Team,Opponent,Date,Year,Wins,Seed,Opponent Seed,RPI,Opponent RPI"]
    lines += ["B,A,2010-03-20,2010,0,5,1,3,4", "E,F,2010-03-20,2010,1,5,1,3,4"]
    upload = {"kind": "games", "content": "\n".join(lines)}
    reports = [
        make_report("A", "B", 1),
        make_report("C", "D", 1),
        make_report("D", "C", 0),
    ]
    input_dir = write_inputs(tmp_path, game_sides=reports, csv_uploads=[upload])
    games_df = uploads.late_games_merge(spark, input_dir)
    expected = [("B", 1, "updated"), ("C", None, "kept"), ("E", 1, "inserted")]
    assert_rows(games_df, "team upload_id outcome", expected)
    assert shuffles["merged_games"] == {SHARD_PARTITIONING_MARKER}
    assert "Exchange" not in get_executed_plan(games_df.filter("NOT overridden"))


@pytest.mark.parametrize("dealing", [UNSHARDED, Shards(2)])
def test_merge_applies_latest_update_with_null_safe_keys(spark, dealing):
    schema = "league_id bigint, season bigint, team string, rating bigint"
    stored_df = make_df(
        spark, schema, [(None, None, "A", 1), (0, 0, "A", 2), (1, 2010, None, None)]
    )
    earlier_df = make_df(spark, schema, [(None, None, "A", 3), (1, 2010, "", 4)])
    later_df = make_df(spark, schema, [(None, None, "A", None), (1, 2010, None, 5)])
    merged_df = merge_latest_values(
        dealing.deal(stored_df), [earlier_df, later_df], TEAM_KEY, dealing
    )
    assert_rows(
        merged_df.selectExpr(
            "*", "original IS NOT NULL AS was_stored", "original.rating AS was"
        ),
        "league_id season team rating overridden was_stored was",
        [
            (None, None, "A", None, True, True, 1),
            (0, 0, "A", 2, False, True, 2),
            (1, 2010, None, 5, True, True, None),
            (1, 2010, "", 4, True, False, None),
        ],
    )
