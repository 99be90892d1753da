"""Test data builders. All teams, pages, URLs and numbers are synthetic."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seedline.domain import ROUND_NAMES
from seedline.sources import tables
from seedline.sources.tables import Table

NOON = datetime(2010, 3, 20, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_COLUMN_DEFAULTS = {
    "league_id": 1,
    "season": 2010,
    "division_no": 1,
    "game_date": date(2010, 3, 20),
    "http_status": 200,
    "url": "https://ratings.example/",
    "file_name": "upload.csv",
} | dict.fromkeys(["received_at", "fetched_at", "uploaded_at", "loaded_at"], NOON)
_INPUT_TABLES = (
    tables.GAME_SIDES,
    tables.RATING_PAGES,
    tables.CSV_UPLOADS,
    tables.NAME_ALIASES,
    tables.STORED_EFFICIENCY,
    tables.STORED_POWER,
    tables.BRACKETS,
    tables.BRACKET_SLOTS,
    tables.BRACKET_ENTRANTS,
    tables.SCORING_MODELS,
)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    columns = tables.columns(ddl)
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(_rows_to_arrow(columns, records), ddl)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow, filling in sequential IDs and column defaults."""
    id_col = next(iter(table.columns))
    records = [
        _COLUMN_DEFAULTS | {id_col: row_id} | dict(row)
        for row_id, row in enumerate(rows, 1)
    ]
    return _rows_to_arrow(table.columns, records)


def make_input_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of an input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_inputs(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in _INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_report(
    team: str | None, opponent: str | None, wins: int | None, **overrides
) -> dict:
    """Build one team's report of a game."""
    return {"team": team, "opponent": opponent, "wins": wins} | overrides


def slots(bracket_id: int, teams: Sequence, round_no: int | None = None) -> list[dict]:
    """Pair adjacent teams into matchups. By default, infer the round from the number of teams."""
    round_name = ROUND_NAMES[(round_no or 7 - int(math.log2(len(teams)))) - 1]
    base_row = {"bracket_id": bracket_id, "round_name": round_name}
    pairs = enumerate(zip(teams[::2], teams[1::2]), 1)
    return [
        base_row | {"matchup_no": i, "team": a, "opponent": b} for i, (a, b) in pairs
    ]


def make_model_row(name: str, **weights: float) -> dict:
    """Build a scoring model row. Unspecified weights default to 0."""
    return {"model_name": name} | dict.fromkeys(tables.MODEL_WEIGHTS, 0.0) | weights


def make_efficiency_row(
    rank, name: str, record: str = "30-4", margin: str = "+25.10"
) -> str:
    """Build the HTML table row for one team on an efficiency page."""
    cells = [rank, f"<a>{name}</a> <span>2</span>", "<a>NW</a>", record, margin]
    cells += "118.2 <span>5</span> 93.1 66.0 -.012 +8.40 109.9 101.5 +1.75".split()
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def make_efficiency_page(*rows: str, **overrides) -> dict:
    """Build a scraped efficiency page record."""
    html = f"<table><tr><th>Rank</th></tr>{''.join(rows)}</table>"
    return {"source": "efficiency", "html": html} | overrides


def make_power_team_chunks(
    season: int, name: str, predictor: str = "92.25"
) -> list[str]:
    """Build one team's text chunks in the power page layout for the given season."""
    prefix = [f"&nbsp  1  {name} =", "&nbsp 91.50", "&nbsp 30 4 78.10( 12) 5 2 | 9 3"]
    if season <= 2013:
        return [*prefix[:2], f"{prefix[2]} |", f"&nbsp {predictor} 2", "x", "x"]
    if season <= 2015:
        return [*prefix, "x", "x", "x", f"&nbsp {predictor} 2 |", "x"]
    return [*prefix, "x", f"&nbsp {predictor} 2", "x", "x", "x"]


def power_page(season: int, *chunks: str, **overrides) -> dict:
    """Build a scraped power page record."""
    font_tags = "".join(f"<font>{chunk}</font>" for chunk in chunks)
    html = f'<div class="power-page"><pre>Title</pre><pre>{font_tags}</pre></div>'
    return {"source": "power", "season": season, "html": html} | overrides


def _rows_to_arrow(columns: Mapping[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(rows, schema)
