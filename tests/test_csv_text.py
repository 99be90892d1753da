"""Test parsing CSV text into records. All malformed files are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from seedline.plans import sql
from seedline.plans.uploads import csv_upload_scan
from seedline.sources.csv_text import csv_records
from seedline.sources.files import read_csv
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_table, rows_of

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def records(spark, *contents, **options):
    return csv_records(
        make_df(spark, "file bigint, content string", enumerate(contents)), **options
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a é学,"\r\n\\'), min_size=1, max_size=4), min_size=20),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["", BYTE_ORDER_MARK]),
)
def test_csv_rows_round_trip(spark, rows, line_terminator, bom):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows([["a, b", "c"], *rows])
    expected = [
        (record_no, ["a,_b", "c"], [value or None for value in row], len(row) != 2)
        for record_no, row in enumerate(rows, 1)
    ]
    result_df = records(spark, bom + buffer.getvalue())
    assert_rows(result_df, "record_no header fields malformed", expected)


def test_handles_malformed_quotes_and_blank_lines(spark):
    result_df = records(
        spark, '\n\r\nA,B\n\n5" disk,"a"b\r\n \nlone\rreturn,\nx,"open,\nto the end'
    )
    expected = [
        (1, ['5" disk', "ab"]),
        (2, [" "]),
        (3, ["lone\rreturn", None]),
        (4, ["x", "open,\nto the end"]),
    ]
    assert_rows(result_df, "record_no fields", expected)


def test_file_without_records_returns_placeholder_row(spark):
    result_df = records(spark, None, "", BYTE_ORDER_MARK, "A,B\r\n")
    expected = [
        (0, None, None),
        (1, None, None),
        (2, None, None),
        (3, ["A", "B"], None),
    ]
    assert_rows(result_df, "file header record_no", expected)


def test_large_quoted_field_is_not_truncated(spark):
    result_df = records(spark, 'A\n"' + 'a""\n' * 200_000 + '"')
    assert_rows(result_df, "fields", [(['a"\n' * 200_000],)])


@pytest.fixture(scope="module")
def huge_file() -> str:
    """Return a large CSV with embedded quotes, line breaks and a field spanning several chunks."""
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    rows = [
        ["".join(rng.choices('ab学,"\r\n', k=6)) for _ in range(3)]
        for _ in range(40_000)
    ]
    rows[7][1] = 'a "long" note\r\n' * 30_000
    csv.writer(buffer).writerows([["A", "B", "C c"], *rows])
    return buffer.getvalue()


def assert_balanced_partitions(df) -> None:
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 4 and max(partition_sizes) < sum(partition_sizes) / 2


def test_large_upload_matches_csv_module_with_balanced_partitions(spark, huge_file):
    result_df = records(spark, huge_file, chunk_chars=50_000)
    assert_rows(
        result_df,
        "record_no fields",
        enumerate(_parse_with_csv_module(huge_file)[1:], 1),
    )
    assert_balanced_partitions(result_df)


def test_multi_split_file_matches_csv_module_with_balanced_partitions(
    spark, huge_file, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    (tmp_path / "notes.csv").write_bytes(huge_file.encode("utf-8-sig"))
    result_df = read_csv(session, str(tmp_path), multiline=True)
    assert_rows(result_df, "A B C_c", _parse_with_csv_module(huge_file)[1:])
    assert_balanced_partitions(result_df)


@pytest.mark.parametrize("chunk_chars", [1, 9])
def test_chunked_parsing_matches_whole_file_parsing_on_malformed_input(
    spark, chunk_chars
):
    rng = random.Random(chunk_chars)
    tokens = [*'aa😀,,"""\n\n\n\r', "\r\n", BYTE_ORDER_MARK, "end"]
    contents = ["".join(rng.choices(tokens, k=size % 70)) for size in range(500)]
    contents += [None, "\n" * 30, "a header and nothing else", BYTE_ORDER_MARK * 9]
    expected = rows_of(records(spark, *contents))
    assert rows_of(records(spark, *contents, chunk_chars=chunk_chars)) == expected


def test_all_uploads_can_be_read_in_chunks(spark, data_dir, duck):
    expected = duck.sql(sql.build_statement("csv_upload_scan")).to_arrow_table()
    assert_same_table(
        csv_upload_scan(spark, data_dir, chunk_chars=200).toArrow(), expected
    )


def _parse_with_csv_module(content: str) -> list[list[str]]:
    previous_limit = csv.field_size_limit(len(content))
    try:
        return list(csv.reader(io.StringIO(content, newline="")))
    finally:
        csv.field_size_limit(previous_limit)
