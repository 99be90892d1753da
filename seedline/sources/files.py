"""Readers for raw files: CSV tables, game reports, uploads and saved rating pages."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    convert_timezone,
    count,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    when,
)

from seedline.functions.numbers import is_number, parse_as
from seedline.sources.csv_text import read_multiline_csv

# Path layout: uploads/<league>/[<bracket>/]<anything><kind>.csv
_UPLOAD_PATH_PATTERN = (
    r"/uploads/(\d+)/(?:(\d+)/)?"
    r"([^/]*?(games|team_data|opponent_data|matchups|efficiency_names|power_names)\.csv)\z"
)
# Path layout: pages/<league>/<division>/<source>/<season><anything>.html
_PAGE_PATH_PATTERN = r"/pages/(\d+)/(\d+)/([^/]+)/(\d+)[^/]*\.html\z"


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files into string columns, replacing spaces in column names with underscores.

    The files can be of any size but must share a header. Large files are split across tasks, which
    is more expensive for ``multiline`` files, whose fields may contain line breaks.
    """
    if multiline:
        return read_multiline_csv(spark, path)
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    return raw_df.toDF(*(name.replace(" ", "_") for name in raw_df.columns))


def infer_numeric(df: DataFrame) -> DataFrame:
    """Cast each string column to a numeric type, but only if all of its values are numbers."""
    string_cols = {
        name: col(f"`{name}`") for name, dtype in df.dtypes if dtype == "string"
    }

    def infer_type(column: Column) -> Column:
        all_integers = count(parse_as(column, "bigint")) == count(column)
        numeric_type = when(all_integers, "bigint").otherwise("double")
        return when(bool_and(is_number(column)), numeric_type).otherwise("string")

    dtypes = df.agg(count("*"), *map(infer_type, string_cols.values())).first()[1:]
    return df.withColumns(
        {
            name: parse_as(string_cols[name], dtype)
            for name, dtype in zip(string_cols, dtypes)
        }
    )


def read_report_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the CSV files under ``<folder>/reports/<league>``, or return None if there are none."""
    try:
        records_df = read_csv(spark, f"{folder}/reports/*/*.csv")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return records_df.select(
        "*",
        regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+\z", 1).alias(
            "league_id"
        ),
        _to_utc("_metadata.file_modification_time").alias("received_at"),
    )


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under ``<folder>/uploads``, with every upload column except the ID."""
    column_groups = {"league_id": 1, "bracket_id": 2, "file_name": 3, "kind": 4}
    return _read_matching_files(
        spark, folder, "*.csv", _UPLOAD_PATH_PATTERN, column_groups
    ).withColumnsRenamed({"saved_at": "uploaded_at", "text": "content"})


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the HTML files under ``<folder>/pages``, with every capture column except the ID."""
    column_groups = {"league_id": 1, "division_no": 2, "source": 3, "season": 4}
    return (
        _read_matching_files(spark, folder, "*.html", _PAGE_PATH_PATTERN, column_groups)
        .withColumnsRenamed({"saved_at": "fetched_at", "text": "html"})
        .withColumns({"url": col("path"), "http_status": lit(200)})
    )


def _read_matching_files(
    spark: SparkSession,
    folder: str,
    glob: str,
    pattern: str,
    column_groups: dict[str, int],
) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=glob, recursiveFileLookup=True
    )
    return files_df.filter(col("path").rlike(pattern)).select(
        "path",
        *(
            nullif(regexp_extract("path", pattern, group), lit("")).alias(name)
            for name, group in column_groups.items()
        ),
        _to_utc("modificationTime").alias("saved_at"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )


def _to_utc(timestamp_col: str) -> Column:
    return convert_timezone(None, lit("UTC"), timestamp_col)
