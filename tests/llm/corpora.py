"""Test corpus builders. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row doc digest suspect first node bytes spans ids queue start score kept _word".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ghiklmnoprstué", k=6)) for _ in range(n_words))


# Nulls, blanks, a very long text, a very long word, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (None, None),
    (None, generate_text(903, 60)),
    (904, generate_text(904, 40_000)),
    (905, "z" * 70_000),
    (906, generate_text(906, 50)),
    (906, generate_text(906, 50)),
    (907, generate_text(907, 50)),
    (907, generate_text(908, 50)),
    (-1, "😀 日本語 \x00 İ"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = make_df(
        spark, f"doc_id bigint, text string{extra_ddl}", rows
    ).repartition(3)
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or ``None`` if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
