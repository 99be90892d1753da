"""Parallel parsing of CSV files that are too large for a single task.

Files are split at line feeds regardless of quoting, so a chunk starts either at a record boundary
or inside a quoted field. Each chunk is parsed speculatively for both start states, recording
whether it ends inside quotes and how many records start in it. A prefix scan over these summaries
then resolves the actual state. Counting quotes is not enough, because a quote in the middle of a
field is a literal character.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from seedline.sources.scratch import save_step

Parser = Callable[[Column], Column]

LINES_PER_CHUNK = 10_000
_CHUNK_KEY = ["file_no", "chunk_no"]


def split_content_into_chunks(files_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Split each file's ``content`` at the next line feed after every ``chunk_chars`` characters."""
    chunks = regexp_extract_all(
        "content", lit(rf"(?s).{{1,{chunk_chars}}}+[^\n]*+\n?+"), 0
    )
    return (
        files_df.withColumn("file_no", monotonically_increasing_id())
        .select("file", "file_no", posexplode(chunks).alias("chunk_no", "text"))
        .withColumn("may_have_mark", col("chunk_no") == 0)
    )


def read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read files as chunks of lines. No task loads a whole file, so files can be of any size."""
    line_no = monotonically_increasing_id().alias("line_no")
    lines_df = spark.read.text(path, lineSep="\n").select("value", "_metadata", line_no)
    chunk_no = array(
        "_metadata.file_block_start", expr(f"line_no div {LINES_PER_CHUNK}")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    # Spark's reader has already stripped any byte order mark (BOM).
    return (
        lines_df.groupBy(
            col("_metadata.file_path").alias("file"), chunk_no.alias("chunk_no")
        )
        .agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text"))
        .withColumns({"file_no": xxhash64("file"), "may_have_mark": lit(False)})
    )


def parse_chunks_to_lines(
    chunks_df: DataFrame, split_records: Parser, parse_header: Parser
) -> DataFrame:
    """Parse file chunks into one row per record, excluding the header record.

    Each row has ``file``, ``header``, a 1-based ``record_no`` and ``line``. A file without records
    yields one row with nulls. ``split_records`` splits text into records, and ``parse_header`` is
    applied to the first record of each file.
    """
    spark = chunks_df.sparkSession
    chunks_df = save_step(chunks_df)
    # An explicit partition count stops AQE from coalescing partitions of highly compressible text.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = chunks_df.drop("file").repartition(n_partitions, *_CHUNK_KEY)
    states_df = save_step(_scan(repartitioned_df, split_records))

    starts_in_quotes = col("starts_inside")
    pos = col("place")
    is_continuation = starts_in_quotes & (pos == 0)
    is_last = pos == col("n_begun") + starts_in_quotes.cast("int") - 1
    segments_df = save_step(
        repartitioned_df.join(states_df, _CHUNK_KEY)
        .select(
            "*",
            posexplode(
                split_records(_with_parser_state_prefix(starts_in_quotes))
            ).alias("place", "line"),
        )
        .select(
            *_CHUNK_KEY,
            (col("n_before") + pos - starts_in_quotes.cast("int")).alias("record_no"),
            when(is_continuation, substr("line", lit(2)))
            .otherwise(col("line"))
            .alias("line"),
            (is_continuation | (is_last & col("ends_inside"))).alias("is_fragment"),
        )
    )
    sorted_fragments = sort_array(collect_list(struct("chunk_no", "line")))["line"]
    fragments_by_record = segments_df.filter("is_fragment").groupBy(
        "file_no", "record_no"
    )
    lines_df = segments_df.filter("NOT is_fragment").select(
        "file_no", "record_no", "line"
    )
    lines_df = lines_df.union(fragments_by_record.agg(array_join(sorted_fragments, "")))

    headers_df = lines_df.filter("record_no = 0").select(
        "file_no", parse_header(col("line"))
    )
    file_info_df = save_step(
        chunks_df.select("file_no", "file")
        .dropDuplicates(["file_no"])
        .join(
            states_df.groupBy("file_no").agg(F.sum("n_begun").alias("n_lines")),
            "file_no",
        )
        .join(headers_df, "file_no", "left")
    )
    records_df = lines_df.filter("record_no > 0").join(file_info_df, "file_no")
    return records_df.unionByName(
        file_info_df.filter("n_lines < 2"), allowMissingColumns=True
    ).select("file", "header", "record_no", "line")


def _scan(chunks_df: DataFrame, split_records: Parser) -> DataFrame:
    """Compute each chunk's start and end quote state, record count and record offset."""

    def summarize_parse(lines_col: str, n_continued: int) -> Column:
        # The sentinel parses as a separate record unless a quote is still open.
        is_open = element_at(lines_col, -1) != "end"
        n_started = size(lines_col) - n_continued - (~is_open).cast("int")
        return struct(is_open.alias("is_open"), n_started.alias("n_begun")).alias(
            lines_col
        )

    start_states = {"outside": False, "inside": True}
    sentinel = lit("\r\nend")
    parses = {
        name: split_records(concat(_with_parser_state_prefix(lit(in_quotes)), sentinel))
        for name, in_quotes in start_states.items()
    }
    summaries_df = chunks_df.withColumns(parses).select(
        *_CHUNK_KEY,
        *(
            summarize_parse(name, int(in_quotes))
            for name, in_quotes in start_states.items()
        ),
    )
    # A chunk either resets the quote state to a fixed value, preserves it, or flips it. Its end
    # state is therefore the value of the last reset XOR the parity of the flips since then.
    opens_quote = col("outside.is_open")
    stays_open = col("inside.is_open")
    file_window = Window.partitionBy("file_no").orderBy("chunk_no")
    reset_state = when(
        opens_quote == stays_open, opens_quote.cast("int") + col("n_flips")
    )
    parity = (
        zeroifnull(last(reset_state, ignorenulls=True).over(file_window))
        + col("n_flips")
    ) % 2
    return (
        summaries_df.withColumn(
            "n_flips", count_if(opens_quote & ~stays_open).over(file_window)
        )
        .withColumn("ends_inside", parity == 1)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("n_begun", expr("IF(starts_inside, inside, outside).n_begun"))
        .withColumn("n_before", F.sum("n_begun").over(file_window) - col("n_begun"))
        .drop(*start_states, "n_flips")
    )


def _with_parser_state_prefix(starts_in_quotes: Column) -> Column:
    """Prefix a chunk's text so that it can be parsed independently.

    Prepends a quote if it starts inside quotes, otherwise a newline unless it may start with a BOM.
    """
    prefix = when(starts_in_quotes, '"').when(col("may_have_mark"), "").otherwise("\n")
    return concat(prefix, "text")
