"""Order-insensitive row assertions, output inspection and DuckDB views over input tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seedline.sources.warehouse import Warehouse


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def list_parquet_files(folder: Path) -> set[Path]:
    """List the Parquet files under ``folder`` recursively. Spark never reuses a file name."""
    return set(folder.rglob("*.parquet"))


def list_current_files(spark: SparkSession, table_path: str | Path) -> set[Path]:
    """List the data files that hold the current rows of ``<output folder>/<table>``."""
    files_df = (
        read_output_table(spark, table_path).selectExpr("input_file_name()").distinct()
    )
    return {Path(unquote(urlparse(uri).path)) for (uri,) in files_df.collect()}


def read_output_table(spark: SparkSession, table_path: str | Path) -> DataFrame:
    """Read the current snapshot of ``<output folder>/<table>`` through a new ``Warehouse``."""
    return Warehouse(spark, str(Path(table_path).parent)).table(Path(table_path).name)


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """List the intermediate tables and RDD checkpoints in the shared checkpoint directory."""
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    return {
        f"file:{path}"
        for pattern in ("scratch-*", "*/rdd-*")
        for path in root.glob(pattern)
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        arrow_to_tuples(df.select(*(columns or ["*"])).toArrow()), key=_sort_key
    )


def assert_rows(df: DataFrame, columns: str, expected: Iterable[Sequence]) -> None:
    """Assert that the space-separated ``columns`` hold exactly the expected rows, in any order."""
    assert_same_rows(rows_of(df, *columns.split()), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names and rows."""
    assert actual.column_names == expected.column_names
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return type(got) is type(wanted) and got == wanted
