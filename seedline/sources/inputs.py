"""Read and write input tables, and create small DataFrames from driver-side values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from seedline.functions.arrays import literal_rows
from seedline.sources.tables import Table


def input_path(data_dir: str, table: Table) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet`` (a file or a directory)."""
    return f"{data_dir}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(input_path(data_dir, table))


def write_input(df: DataFrame, data_dir: str, table: Table) -> None:
    """Write a new input table, failing if it already exists."""
    table.conform(df).write.mode("error").parquet(input_path(data_dir, table))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights, without using a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_rows(rows, schema)))


def create_empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return create_small_dataframe(spark, [], table.columns).limit(0)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with expensive-to-process rows across all cores.

    HTML and CSV compress so well that a few file splits can hold hours of parsing work. A scan
    that already has at least one partition per core is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if is_spread(df) else df.repartition(parallelism)


def is_spread(df: DataFrame) -> bool:
    """Return whether a scan has at least one partition per core."""
    return df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism
