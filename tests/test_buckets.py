"""Test that bucketing avoids small files with many small leagues. All test data is synthetic."""

from datetime import datetime

import pytest

from seedline.plans import streams, uploads
from seedline.sources.shards import MIN_BUCKETS
from tests.building import (
    make_efficiency_page,
    make_efficiency_row,
    make_report,
    write_inputs,
)
from tests.comparing import assert_rows, list_current_files

LEAGUES = range(1, 800, 8)
REPORTS = [make_report("A", "B", 1, league_id=league) for league in LEAGUES]


def test_change_feed_bounds_file_count_and_rewrites_one_file(spark, tmp_path):
    output_dir = str(tmp_path)
    table_path = tmp_path / "merged_games"
    uploads.game_change_feed(
        spark, write_inputs(tmp_path / "first", game_sides=REPORTS), output_dir
    )
    files_before = list_current_files(spark, table_path)
    updated_input_dir = write_inputs(
        tmp_path / "later", game_sides=[*REPORTS, make_report("C", "D", 1)]
    )
    changes_df = uploads.game_change_feed(spark, updated_input_dir, output_dir)
    assert_rows(changes_df, "league_id winner change", [(1, "C", 1)])
    assert (
        1 < len(files_before) <= MIN_BUCKETS
        and len(files_before - list_current_files(spark, table_path)) == 1
    )


def test_ratings_stream_bounds_file_count(spark, tmp_path):
    pages = [
        make_efficiency_page(make_efficiency_row(1, "A"), league_id=league)
        for league in LEAGUES
    ]
    pages.append(
        make_efficiency_page(
            make_efficiency_row(1, "B"), fetched_at=datetime(2011, 1, 1)
        )
    )
    input_dir = write_inputs(tmp_path / "in", rating_pages=pages)
    ratings_df = streams.stream_ratings_refresh(spark, input_dir, str(tmp_path))
    assert_rows(
        ratings_df,
        "league_id team",
        [(1, "B"), *((league, "A") for league in LEAGUES[1:])],
    )
    assert (
        len(list_current_files(spark, tmp_path / "live_efficiency_ratings"))
        <= MIN_BUCKETS
    )


def test_running_totals_accumulate_across_batches_with_bounded_file_count(
    spark, tmp_path
):
    late_report = make_report(
        "A", "B", 1, league_id=LEAGUES[-1], received_at=datetime(2011, 1, 1)
    )
    input_dir = write_inputs(tmp_path / "in", game_sides=[*REPORTS, late_report])
    alerts_df = streams.stream_mismatch_alerts(spark, input_dir, str(tmp_path))
    expected = [(league, 1 + (league == LEAGUES[-1])) for league in LEAGUES]
    assert_rows(
        alerts_df.filter("name = 'A' AND source = 'power'"),
        "league_id n_reports",
        expected,
    )
    assert len(list_current_files(spark, tmp_path / "name_alerts")) <= MIN_BUCKETS


@pytest.mark.parametrize("n_first", [1, len(REPORTS) // 2])
def test_merge_preserves_initial_bucket_layout(spark, tmp_path, n_first):
    for name, reports in (("first", REPORTS[:n_first]), ("later", REPORTS[1:])):
        input_dir = write_inputs(tmp_path / name, game_sides=reports)
        games_df = uploads.late_games_merge(spark, input_dir, str(tmp_path))
    assert_rows(games_df, "league_id", [(league,) for league in LEAGUES[1:]])
    n_files = len(list_current_files(spark, tmp_path / "merged_games"))
    assert n_files == len(LEAGUES) - 1 if n_first == 1 else n_files <= MIN_BUCKETS
