"""Register directories as catalog tables, since joins only get bucketing metadata from there."""

import re

from pyspark.sql import DataFrame, SparkSession

from seedline.sources.commits import Version


def catalog_id(version: Version) -> str:
    """Return the catalog table name for a table version."""
    return "seedline_" + re.sub(r"\W", "_", version.folder, flags=re.ASCII)


def register_version(spark: SparkSession, version: Version, location: str) -> DataFrame:
    """Register a table version in the catalog if it is not already there, and read it."""
    table = version.table
    table_name = catalog_id(version)
    if not spark.catalog.tableExists(table_name):
        layout = ""
        if table.partition_by:
            layout += f"PARTITIONED BY ({', '.join(table.partition_by)}) "
        if table.bucket_by:
            layout += f"CLUSTERED BY ({', '.join(table.bucket_by)}) INTO {table.n_buckets} BUCKETS "
        escaped_location = re.sub(r"['\\]", r"\\\g<0>", location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet "
            f"{layout}LOCATION '{escaped_location}'"
        )
        if table.partition_by:
            spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name).select(*table.columns)


def point_view_at(spark: SparkSession, version: Version, location: str) -> None:
    """Expose a table version through its SQL ``view``. Readers switch over atomically."""
    columns = ", ".join(
        f"`{name}`" for name in register_version(spark, version, location).columns
    )
    query = f"SELECT {columns} FROM {catalog_id(version)}"
    spark.sql(f"CREATE OR REPLACE VIEW {version.view} AS {query}")
