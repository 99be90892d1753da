"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit

from seedline.functions import arrays, chances, draws, knockout, numbers, text
from tests.building import make_df


def assert_function_outputs(spark, data_type, function, cases):
    """Assert that the column function returns the expected value for each (input, expected) case."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    results = input_df.select(function(col("value"))).collect()
    assert [row[0] for row in results] == [expected for _, expected in cases]


def test_parse_bigint_accepts_only_plain_64_bit_integers(spark):
    invalid_values = ["3.0", "1d", " 7", "7\n", "", "٣", "9223372036854775808", None]
    cases = [("+12", 12), ("-007", -7), ("9223372036854775807", 2**63 - 1)]
    cases += [(value, None) for value in invalid_values]
    assert_function_outputs(
        spark, "string", lambda value: numbers.parse_as(value, "bigint"), cases
    )


def test_parse_double_accepts_only_plain_decimals(spark):
    invalid_values = ["1d", "1e3", "NaN", "Infinity", ".", "1.2.3", "N/A", "30-4"]
    cases = [("+25.10", 25.1), ("-.012", -0.012), ("5.", 5.0)]
    cases += [(value, None) for value in invalid_values]
    assert_function_outputs(
        spark, "string", lambda value: numbers.parse_as(value, "double"), cases
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_values = [
        "2018-02-30",
        "2018-3-4",
        "2018-03-04 10:00",
        "0000-01-01",
        "3/20",
    ]
    cases = [
        ("2016-02-29", date(2016, 2, 29)),
        *((value, None) for value in invalid_values),
    ]
    assert_function_outputs(
        spark, "string", lambda value: numbers.parse_as(value, "date"), cases
    )


def test_non_finite_values_become_null(spark):
    cases = [
        (-1.5, -1.5),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    assert_function_outputs(
        spark, "double", lambda _: numbers.finite_or_null("value"), cases
    )


def test_name_after_rank_splits_on_first_space(spark):
    cases = [
        ("\t 12  Alder  St.\xa0\n", "Alder  St."),
        ("12", None),
        ("12\xa0Alder", None),
    ]
    assert_function_outputs(spark, "string", text.name_after_rank, cases)


def test_remove_markers_matches_literal_characters(spark):
    assert_function_outputs(
        spark,
        "string",
        lambda value: text.remove_markers(value, "$*"),
        [("a$b*.", "ab.")],
    )


def test_split_fields_splits_on_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        "string",
        text.split_fields,
        [(" a\xa0b\t\nc ", ["a", "b", "c"]), (" ", [])],
    )


def test_chunk_tokens_drops_incomplete_chunk(spark):
    cases = [(list("abcde"), [["a", "b"], ["c", "d"]]), (["a"], []), ([], [])]
    assert_function_outputs(
        spark, "array<string>", lambda tokens: arrays.chunk_tokens(tokens, 2), cases
    )


def test_slice_at_markers_allows_overlapping_and_truncated_records(spark):
    def slice_records(tokens):
        return arrays.slice_at_markers(tokens, 3, lambda token: token == "#")

    cases = [(list("x##ab#"), [["#", "#", "a"], ["#", "a", "b"], ["#"]]), ([], [])]
    assert_function_outputs(spark, "array<string>", slice_records, cases)


def test_round_names_and_numbers(spark):
    name_cases = [("Elite Eight", 4), ("Final", None), (None, None)]
    assert_function_outputs(spark, "string", knockout.round_number, name_cases)
    assert_function_outputs(
        spark, "bigint", knockout.round_name, [(1, "Round of 64"), (0, None), (7, None)]
    )
    assert_function_outputs(
        spark, "bigint", knockout.next_matchup, [(1, 1), (2, 1), (31, 16), (32, 16)]
    )


def test_result_text_does_not_zero_pad_confidence(spark):
    def format_result(confidence):
        return knockout.result_text(lit("A"), lit("B"), lit("Elite Eight"), confidence)

    suffixes = {0.8176: "0.82", 0.801: "0.8", 0.999: "1.0"}
    cases = [
        (confidence, f"A defeats B in the Elite Eight | {suffix}")
        for confidence, suffix in suffixes.items()
    ]
    assert_function_outputs(spark, "double", format_result, cases)


def test_log_loss_stays_finite(spark):
    cases = [(0.0, pytest.approx(math.log(2))), (1000.0, 0.0), (-1000.0, 1000.0)]
    assert_function_outputs(
        spark, "double", lambda margin: chances.log_loss(margin, lit(1)), cases
    )


def test_random_draws_are_uniform_and_uncorrelated_across_salts(spark):
    draw_a = draws.uniform("a", 0, "id")
    draw_b = draws.uniform("b", 0, "id")
    summary_df = spark.range(40_000).agg(
        F.min(draw_a), F.max(draw_a), avg(draw_a), corr(draw_a, draw_b)
    )
    min_value, max_value, mean, correlation = summary_df.first()
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.02
