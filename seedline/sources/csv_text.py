"""Parse CSV files stored as text in a table column.

``spark.read.csv`` requires one header for all files and does not expose a record's position in its
file. Uploads have different headers and later records override earlier ones, so they are parsed
with column expressions instead. This also keeps each file's league and bracket on its records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    concat,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from seedline.functions.arrays import prevent_inlining
from seedline.functions.text import normalize_header
from seedline.sources.csv_chunks import (
    split_content_into_chunks,
    read_file_chunks,
    parse_chunks_to_lines,
)
from seedline.sources.scratch import owns_scratch

CHUNK_CHARS = 1 << 20

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def csv_lines(content: Column) -> Column:
    """Split CSV content into non-empty raw records. Quoted fields may contain line breaks."""
    return array_remove(regexp_extract_all(content, lit(_RECORD)), "")


def parse_csv_fields(line: Column) -> Column:
    """Parse a record into unquoted, untrimmed values. Empty values become null."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"))
    values = when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
    return transform(values, lambda value: when(value != "", value))


@owns_scratch
def csv_records(files: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Explode the ``content`` column into one row per record, excluding the header record.

    Adds ``header``, a 1-based ``record_no``, ``line``, ``fields`` and ``malformed``, which is true
    if the field count differs from the header's. A file without records keeps one row with a null
    ``record_no`` so that it can still be reported. Files larger than a chunk are parsed in
    parallel with the same result; smaller files are not shuffled.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    files = files.select(struct(*passthrough_cols).alias("file"), "content")
    is_large = zeroifnull(octet_length("content")) > chunk_chars
    lines = col("lines")
    records_df = (
        files.filter(~is_large)
        .select("file", csv_lines(col("content")).alias("lines"))
        .select(
            "file",
            _parse_header(get(lines, 0)),
            F.slice(lines, 2, array_size(lines)).alias("body"),
        )
        .select("file", "header", posexplode_outer("body").alias("record_no", "line"))
        .withColumn("record_no", col("record_no").cast("bigint") + 1)
    )
    if not files.filter(is_large).isEmpty():
        chunks_df = split_content_into_chunks(files.filter(is_large), chunk_chars)
        records_df = records_df.union(
            parse_chunks_to_lines(chunks_df, csv_lines, _parse_header)
        )
    return (
        records_df.select("file.*", "header", "record_no", "line")
        .withColumn("fields", parse_csv_fields(col("line")))
        .withColumn("malformed", array_size("fields") != array_size("header"))
    )


@owns_scratch
def read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV files that share a header into string columns.

    Spark's built-in reader cannot split such files across tasks. Missing values become null, and
    extra values are dropped.
    """
    records_df = parse_chunks_to_lines(
        read_file_chunks(spark, path), csv_lines, _parse_header
    )
    first_records_df = records_df.filter(zeroifnull("record_no") <= 1)
    headers = first_records_df.select("header").dropna().distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the files at {path} must have one header, the same for all")
    column_names = (name or f"_c{pos}" for pos, name in enumerate(headers[0].header))
    fields = prevent_inlining(parse_csv_fields(col("line"))).alias("fields")
    return (
        records_df.filter("record_no IS NOT NULL")
        .select(fields)
        .select(
            *(get("fields", pos).alias(name) for pos, name in enumerate(column_names))
        )
    )


def _parse_header(line: Column) -> Column:
    return transform(parse_csv_fields(line), normalize_header).alias("header")


def _unquote(field: Column) -> Column:
    """Unquote a field, keeping any text after the closing quote as spreadsheets do."""
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)
