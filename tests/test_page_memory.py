"""Tests that Python memory usage stays bounded as page batches grow. All markup is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seedline.plans import ratings
from seedline.plans.pages import (
    page_text_extraction,
    page_validation,
    power_marker_records,
)
from seedline.sources import html_text
from tests.building import (
    make_efficiency_page,
    make_efficiency_row,
    power_page,
    make_power_team_chunks,
    write_inputs,
)
from tests.comparing import assert_rows

LEAGUES = range(1, 81)


@pytest.fixture
def extract(monkeypatch):
    """Return a text extractor that asserts peak memory is under 1.5x that of a quarter batch."""
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)

    def extract_with_peak_memory(pages, selectors):
        batch = pa.array(pages), pa.array([selectors] * len(pages))
        tracemalloc.start()
        try:
            return html_text.page_texts(*batch), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    def extract_and_check_memory(pages, *selectors):
        _, quarter_batch_peak = extract_with_peak_memory(
            pages[: len(pages) // 4], selectors
        )
        texts, full_batch_peak = extract_with_peak_memory(pages, selectors)
        assert full_batch_peak < 1.5 * quarter_batch_peak
        return texts.to_pylist()

    return extract_and_check_memory


@pytest.fixture
def long_pages(tmp_path, monkeypatch):
    """Write 20 MB of pages per source and fail any task that sends Python a batch over 3 MB."""
    original_selections = html_text._selections

    def select_with_size_limit(pages, *args):
        if pages.nbytes > 3_000_000:
            raise ValueError(f"a batch of {pages.nbytes} bytes")
        return original_selections(pages, *args)

    monkeypatch.setattr(html_text, "_selections", select_with_size_limit)
    base_pages = make_efficiency_page(make_efficiency_row(1, "A")), power_page(
        2010, *make_power_team_chunks(2010, "A")
    )
    padded_pages = [
        page | {"html": f"<!--{'x' * 250_000}-->{page['html']}"} for page in base_pages
    ]
    page_rows = [
        page | {"league_id": league} for page in padded_pages for league in LEAGUES
    ]
    return write_inputs(tmp_path, rating_pages=page_rows)


def test_efficiency_pages_keep_their_order_in_bounded_memory(extract):
    names = [f"Team {number}" for number in range(400)]
    pages = [
        make_efficiency_page(*[make_efficiency_row(1, name)] * 20)["html"]
        for name in names
    ]
    texts = extract(pages, html_text.CELL, html_text.LINK)
    assert [links for _, links in texts] == [[name, "NW"] * 20 for name in names]


def test_power_pages_keep_all_chunks_in_bounded_memory(extract):
    chunks_per_page = [
        make_power_team_chunks(2018, f"Team {number}") * 20 for number in range(400)
    ]
    pages = [power_page(2018, *chunks)["html"] for chunks in chunks_per_page]
    assert extract(pages, html_text.FONT) == [[chunks] for chunks in chunks_per_page]


def test_malformed_pages_with_unique_tags_parse_in_bounded_memory(extract):
    rows = [f"<tr id={number}><td class=c{number}>x" for number in range(40_000)]
    pages = ["".join(rows[start : start + 100]) for start in range(0, len(rows), 100)]
    assert extract(pages, html_text.CELL) == [[["x"] * 100]] * len(pages)


def test_all_selectors_return_one_row_per_page_in_bounded_memory(extract):
    chunks = make_power_team_chunks(2010, "A") * 20
    pages = [power_page(2010, *chunks)["html"], None, ""] * 400
    empty_result = [[]] * len(html_text.SELECTORS)
    expected = [[[], [], chunks, chunks], empty_result, empty_result] * 400
    assert extract(pages, *html_text.SELECTORS) == expected


def test_upsert_limits_udf_batch_size(spark, long_pages):
    power_df = ratings.power_ratings_upsert(spark, long_pages)
    assert_rows(
        power_df,
        "league_id team predictor",
        [(league, "A", 92.25) for league in LEAGUES],
    )


def test_validation_limits_udf_batch_size(spark, long_pages):
    expected = [(page_id + 1, "ok", 1) for page_id in range(2 * len(LEAGUES))]
    assert_rows(page_validation(spark, long_pages), "page_id verdict n_rows", expected)


def test_text_extraction_limits_udf_batch_size(spark, long_pages):
    links_df = page_text_extraction(spark, long_pages).filter("selector = 'link'")
    assert_rows(links_df, "tokens", [(["A", "NW"],), ([],)] * len(LEAGUES))


def test_marker_record_extraction_limits_udf_batch_size(spark, long_pages):
    records_df = power_marker_records(spark, long_pages)
    assert_rows(
        records_df, "chunks", [(make_power_team_chunks(2010, "A"),)] * len(LEAGUES)
    )
