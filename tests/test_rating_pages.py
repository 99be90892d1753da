"""Tests for selecting, parsing and importing rating pages. Malformed pages are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, raise_error, when

from seedline.domain import EFFICIENCY, POWER
from seedline.operators import captures, page_audits, page_records
from seedline.operators.page_records import parse_pages, extract_typed_ratings
from seedline.plans import ratings
from seedline.plans.history import restore_commit
from seedline.plans.league_data import LeagueData
from seedline.plans.resumable_import import (
    get_import_progress,
    import_seasons,
    resumable_import,
)
from seedline.sources.tables import (
    POWER_VALUES,
    QUARANTINED_PAGES,
    RATING_PAGES,
    RATINGS,
)
from seedline.sources.warehouse import Warehouse
from tests.building import (
    NOON,
    make_efficiency_page,
    make_efficiency_row,
    make_input_df,
    power_page,
    make_power_team_chunks,
    write_inputs,
)
from tests.comparing import (
    assert_rows,
    list_current_files,
    list_parquet_files,
    rows_of,
    read_output_table,
)

LATER = NOON + timedelta(days=1)
ALDER = make_efficiency_row(1, "Alder St.")


def make_rating_pages_df(spark, *pages):
    return make_input_df(spark, RATING_PAGES, pages)


def test_selects_latest_usable_capture(spark):
    pages_df = make_rating_pages_df(
        spark,
        make_efficiency_page(page_id=9),
        make_efficiency_page(page_id=2, fetched_at=LATER),
        make_efficiency_page(page_id=3, fetched_at=LATER),
        make_efficiency_page(page_id=4, fetched_at=LATER, http_status=None),
        make_efficiency_page(page_id=5, fetched_at=LATER, html=None),
        make_efficiency_page(page_id=6, season=2002),
    )
    assert_rows(captures.get_latest_captures(pages_df), "page_id", [(3,)])
    assert_rows(
        captures.build_latest_capture_index(pages_df),
        "page_id n_captures n_usable",
        [(3, 5, 3)],
    )


def test_builds_urls_for_pages_to_fetch(spark):
    pages_df = make_rating_pages_df(
        spark, make_efficiency_page(url="https://ratings.example/2010/list?y=2010&all")
    )
    expected = [
        (EFFICIENCY, 2011, "https://ratings.example/2010/list?y=2011&all"),
        (POWER, 2010, None),
        (POWER, 2011, None),
    ]
    assert_rows(
        captures.pages_to_fetch(pages_df, range(2009, 2012)),
        "source season url",
        expected,
    )


def test_efficiency_pages_are_accepted_or_rejected_in_full(spark):
    row_without_links = make_efficiency_row(2, "Birch", "7", "N/A").replace("a>", "i>")
    pages_df = make_rating_pages_df(
        spark,
        make_efficiency_page(ALDER, row_without_links),
        make_efficiency_page(ALDER, ALDER.replace("<td>66.0</td>", "")),
        make_efficiency_page(ALDER.replace("<a>NW</a>", "")),
        make_efficiency_page(),
        make_efficiency_page(ALDER, "<td><a>Cedar</a><a>SE</a>"),
    )
    parsed_df = parse_pages(pages_df, EFFICIENCY)
    reasons = [None, "cells_left_over", "link_left_over", "no_records", None]
    assert_rows(parsed_df, "page_id reason", enumerate(reasons, 1))
    assert_rows(
        extract_typed_ratings(parsed_df, EFFICIENCY),
        "page_id record_no team conference eff_rank wins losses adj_em luck",
        [
            (1, 1, "Alder St.", "NW", 1, 30, 4, 25.1, -0.012),
            (1, 2, None, None, 2, 7, None, None, -0.012),
            (5, 1, "Alder St.", "NW", 1, 30, 4, 25.1, -0.012),
            (5, 2, "Cedar", "SE", None, None, None, None, None),
        ],
    )


def test_all_power_layouts_parse_to_same_values(spark):
    names = {
        2013: "Alder St.",
        2014: "Alder St.$*",
        2015: "Alder St.$*",
        2016: "Alder St.$*",
    }
    pages = [
        power_page(year, "&nbsp RATING", *make_power_team_chunks(year, "Alder St.$*"))
        for year in names
    ]
    values = (91.5, 30, 4, 78.1, 12, 5, 2, 9, 3, 92.25, 2)
    assert_rows(
        extract_typed_ratings(
            parse_pages(make_rating_pages_df(spark, *pages), POWER), POWER
        ),
        " ".join(["season", "team", *POWER_VALUES]),
        [(year, name, *values) for year, name in names.items()],
    )


def test_rejects_malformed_power_pages(spark):
    chunks = make_power_team_chunks(2016, "Alder")
    pages_df = make_rating_pages_df(
        spark,
        power_page(2016, *chunks, *chunks[:-1]),
        power_page(2016, *chunks, chunks[0]),
        power_page(2015, *chunks),
        power_page(2016, *(chunk.replace("( 12", "(12") for chunk in chunks)),
        power_page(2016, "Closed for maintenance"),
    )
    reasons = ["record_cut_short"] * 2 + ["wrong_field_count"] * 2 + ["no_records"]
    assert_rows(parse_pages(pages_df, POWER), "page_id reason", enumerate(reasons, 1))


def test_invalid_current_capture_gets_fallback(spark):
    pages_df = make_rating_pages_df(
        spark,
        make_efficiency_page(ALDER),
        make_efficiency_page(fetched_at=LATER),
        make_efficiency_page(ALDER, fetched_at=LATER, http_status=503),
    )
    assert_rows(
        page_audits.validate_captures(pages_df),
        "page_id verdict n_rows is_current fallback_page_id",
        [
            (1, "ok", 1, False, None),
            (2, "no_records", 0, True, 1),
            (3, "fetch_failed", 0, False, None),
        ],
    )


@pytest.fixture
def small_archive(tmp_path):
    alias = {"source": EFFICIENCY, "alias_name": "Alder St."}
    return write_inputs(
        tmp_path / "in",
        rating_pages=[
            make_efficiency_page(ALDER, season=2003),
            make_efficiency_page(
                ALDER, make_efficiency_row(2, "alder st."), season=2004
            ),
            make_efficiency_page(season=2005),
            power_page(
                2004,
                *make_power_team_chunks(2004, "Alder St."),
                *make_power_team_chunks(2004, "Birch", "tbd")
            ),
        ],
        name_aliases=[
            alias | {"canonical_name": name} for name in ("Old", "Alder State", None)
        ],
        stored_efficiency=[
            {"team": "Stored", "season": season} for season in (2003, 2004, 2005)
        ],
        stored_power=[
            {"team": team, "season": season, "predictor": 70.0}
            for team, season in [("Birch", 2003), ("Birch", 2004), ("Cedar", 2004)]
        ],
    )


def test_import_maps_names_quarantines_pages_and_registers_role_views(
    spark, small_archive, tmp_path
):
    output_dir = tmp_path / "out"
    imported_df = ratings.efficiency_ratings_import(
        spark, small_archive, str(output_dir)
    )
    expected = [
        (2003, "Alder State", 1),
        (2004, "Alder State", 1),
        (2004, "alder st.", 2),
    ]
    assert_rows(imported_df, "season team eff_rank", expected)
    assert_rows(
        spark.table("efficiency_ratings_as_team"), "season team team_eff_rank", expected
    )
    opponent_df = spark.table("efficiency_ratings_as_opponent")
    assert_rows(opponent_df, "season opponent opp_eff_rank", expected)
    quarantine_df = read_output_table(spark, output_dir / "rejected_efficiency_pages")
    assert_rows(quarantine_df, "page_id reason", [(3, "no_records")])


def test_reload_overwrites_only_target_season(spark, small_archive, tmp_path):
    output_dir = tmp_path / "out"
    first_reload_df = ratings.season_reload(
        spark, small_archive, str(output_dir), season=2004
    )
    second_reload_df = ratings.season_reload(
        spark, small_archive, str(output_dir), season=2005
    )
    assert_rows(
        second_reload_df,
        "origin season team",
        [
            ("stored", 2003, "Stored"),
            ("reloaded", 2004, "Alder State"),
            ("reloaded", 2004, "alder st."),
        ],
    )
    before = set(first_reload_df.inputFiles())
    after = set(second_reload_df.inputFiles())
    assert (
        before
        and before <= after
        and all("/season=2005/" in path for path in after - before)
    )


def test_upsert_preserves_unmatched_teams_and_is_idempotent(
    spark, small_archive, tmp_path
):
    merged_df = ratings.power_ratings_upsert(
        spark, small_archive, str(tmp_path / "out")
    )
    expected = [
        (2003, "Birch", 70.0, 70.0, "kept"),
        (2004, "Alder St.", 92.25, None, "inserted"),
        (2004, "Birch", None, 70.0, "updated"),
        (2004, "Cedar", 70.0, 70.0, "kept"),
    ]
    assert_rows(merged_df, "season team predictor previous_predictor outcome", expected)
    rerun_df = ratings.power_ratings_upsert(spark, small_archive, str(tmp_path / "out"))
    assert_rows(rerun_df, "season team predictor", [row[:3] for row in expected])


def test_interrupted_import_resumes_without_rewriting_committed_seasons(
    spark, small_archive, tmp_path
):
    output_dir = tmp_path / "out"
    warehouse = Warehouse(spark, str(output_dir))
    import_seasons(warehouse, LeagueData(spark, small_archive), 2005, stop_season=2004)
    assert rows_of(warehouse.read(RATINGS[EFFICIENCY]), "season") == [(2003,)]
    (uncommitted_partition,) = output_dir.glob(
        "versions/efficiency_ratings/*/season=2004"
    )
    assert spark.read.parquet(str(uncommitted_partition)).count() == 2
    assert warehouse.read(RATINGS[POWER]).isEmpty()
    committed_files = list_current_files(spark, output_dir / "efficiency_ratings")

    resumable_import(spark, small_archive, str(output_dir), last_season=2005)
    resumed_files = list_current_files(spark, output_dir / "efficiency_ratings")
    assert (
        committed_files
        and {path for path in resumed_files if path.parent.name == "season=2003"}
        == committed_files
    )
    quarantine_df = warehouse.read(QUARANTINED_PAGES[EFFICIENCY])
    assert_rows(quarantine_df, "page_id reason", [(3, "no_records")])
    assert_rows(
        get_import_progress(warehouse),
        "source season n_pages n_rejected n_rows n_teams run_no",
        [
            (EFFICIENCY, 2003, 1, 0, 1, 1, 1),
            (EFFICIENCY, 2004, 1, 0, 2, 2, 2),
            (EFFICIENCY, 2005, 1, 1, 0, 0, 2),
            (POWER, 2004, 1, 0, 2, 2, 2),
        ],
    )

    all_files = list_parquet_files(output_dir)
    resumable_import(spark, small_archive, str(output_dir), last_season=2005)
    assert list_parquet_files(output_dir) == all_files

    committed_seasons = rows_of(get_import_progress(warehouse))
    restore_commit(spark, str(output_dir), commit_no=1)
    assert_rows(get_import_progress(warehouse), "season", [(2003,)])
    progress_df = resumable_import(
        spark, small_archive, str(output_dir), last_season=2005
    )
    assert rows_of(progress_df) == committed_seasons


def test_parse_failure_reprocesses_only_failed_season(
    spark, small_archive, tmp_path, monkeypatch
):
    original_page_texts = page_records.page_texts

    def run_import_with_failure(condition: str):
        def failing_page_texts(html, selectors):
            error_expr = when(expr(condition), raise_error("not to be parsed"))
            return original_page_texts(error_expr.otherwise(html), selectors)

        monkeypatch.setattr(page_records, "page_texts", failing_page_texts)
        return resumable_import(
            spark, small_archive, str(tmp_path / "out"), last_season=2005
        )

    with pytest.raises(Exception, match="not to be parsed"):
        run_import_with_failure("season = 2005")
    resumed_df = run_import_with_failure("season < 2005")
    assert_rows(
        resumed_df, "season run_no", [(2003, 1), (2004, 1), (2004, 1), (2005, 2)]
    )
