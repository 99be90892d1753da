"""Jobs that ingest raw files into tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from seedline.functions.numbers import parse_as
from seedline.operators.ranking import with_row_number
from seedline.operators.uploads import GAME_FILE_LAYOUT
from seedline.sources.files import (
    infer_numeric,
    read_page_files,
    read_csv,
    read_report_files,
    read_upload_files,
)
from seedline.sources.inputs import create_small_dataframe, write_input
from seedline.sources.scratch import new_run_folder, owns_scratch
from seedline.sources.tables import (
    CSV_UPLOADS,
    GAME_SIDES,
    NAME_ALIASES,
    RATING_PAGES,
    columns,
)


@owns_scratch
def file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest saved pages and CSV files into a new directory of input tables, and return row counts.

    ``data_dir`` contains ``pages/<league>/<division>/<source>/<season>.html``,
    ``uploads/<league>/[<bracket>/]<kind>.csv`` and, for game histories too large for an upload,
    ``reports/<league>/*.csv``. Pages and uploads are numbered from oldest to newest. The manually
    maintained alias table starts empty because uploads supply the name maps.
    """
    tables_dir = output_dir or new_run_folder(spark)
    pages = with_row_number(
        read_page_files(spark, data_dir), [], ["fetched_at", "path"], "page_id"
    )
    uploads = with_row_number(
        read_upload_files(spark, data_dir), [], ["uploaded_at", "path"], "upload_id"
    )
    datasets = [
        (RATING_PAGES, pages),
        (CSV_UPLOADS, uploads),
        (GAME_SIDES, _read_game_reports(spark, data_dir)),
        (NAME_ALIASES, create_small_dataframe(spark, [], NAME_ALIASES.columns)),
    ]
    row_counts = []
    for table, df in datasets:
        observation = Observation()
        write_input(
            df.observe(observation, count("*").alias("n_rows")), tables_dir, table
        )
        row_counts.append((table.name, observation.get["n_rows"]))
    return create_small_dataframe(
        spark, row_counts, columns("table_name string, n_rows bigint")
    )


@owns_scratch
def csv_intake(
    spark: SparkSession, data_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an arbitrary shared header into one table, inferring numeric types."""
    return infer_numeric(read_csv(spark, data_dir, multiline))


def _read_game_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read game reports, using a content hash as the ID so that duplicate rows share one ID."""
    raw_df = read_report_files(spark, folder)
    if raw_df is None:
        return create_small_dataframe(spark, [], GAME_SIDES.columns)
    column_specs = zip(
        GAME_FILE_LAYOUT.headers["games"].split(), GAME_FILE_LAYOUT.columns.items()
    )
    reports = raw_df.select(
        "league_id",
        "received_at",
        *(
            parse_as(col(header), dtype).alias(name)
            for header, (name, dtype) in column_specs
        ),
    )
    null_cols = dict.fromkeys(["bracket_id", "round_name"], lit(None))
    return reports.withColumns(null_cols | {"side_id": xxhash64(to_json(struct("*")))})
