"""Parse uploaded game, entrant, matchup and alias CSV files against declared schemas.

The record readers return every record with a rejection ``reason`` that is null for valid ones, so
a single pass over the files feeds both the import and its quarantine. Functions that build tables
from records expect the output of :func:`filter_valid_records`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    collate,
    count,
    create_map,
    get,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from seedline.domain import (
    ALIAS_KEY,
    EFFICIENCY,
    ENTRY_FEATURES,
    GAME_KEY,
    MATCHUP_KEY,
    POWER,
    ROLE_PREFIXES,
)
from seedline.functions.draws import seeded_hash
from seedline.functions.knockout import round_number
from seedline.functions.numbers import parse_as
from seedline.operators.games import winner_name
from seedline.operators.keyed import deduplicate_with_totals, latest
from seedline.sources.csv_text import CHUNK_CHARS, csv_records
from seedline.sources.shards import get_shard_local_keys
from seedline.sources.tables import GAME_VALUES, VENUE_COLUMNS, columns


@dataclass(frozen=True)
class FileLayout:
    """The target schema of an import and the source CSV headers for each upload kind."""

    columns: Mapping[str, str]
    headers: Mapping[str, str]


# The headers that leagues use in each kind of file, listed in target column order.
GAME_FILE_LAYOUT = FileLayout(
    columns(
        "team string, opponent string, game_date date, season bigint, wins bigint, "
        "team_seed bigint, opp_seed bigint, team_rpi bigint, opp_rpi bigint"
    ),
    {"games": "Team Opponent Date Year Wins Seed Opponent_Seed RPI Opponent_RPI"},
)
ENTRANT_FILE_LAYOUT = FileLayout(
    columns("team string, seed bigint, rpi bigint"),
    {
        "team_data": "Team Team_Seed Team_RPI",
        "opponent_data": "Opponent Opp_Seed Opp_RPI",
    },
)
MATCHUP_FILE_LAYOUT = FileLayout(
    columns(
        "matchup_no bigint, season bigint, team string, opponent string, round_name string"
    )
    | VENUE_COLUMNS,
    {
        "matchups": "matchup_id Year Team Opponent Round Location_City Location_State DOW"
    },
)
ALIAS_FILE_LAYOUT = FileLayout(
    columns("alias_name string, canonical_name string"),
    {"efficiency_names": "Alias Canonical", "power_names": "Alias Canonical"},
)

_FILE_COLUMNS = ("upload_id", "league_id", "bracket_id", "kind", "file_name")


def scan_uploads(uploads: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Read uploads of any kind as untyped records, each with its file's normalized header."""
    return (
        csv_records(uploads.select("upload_id", "kind", "content"), chunk_chars)
        .filter(col("record_no").isNotNull())
        .select("upload_id", "record_no", "kind", "header", "fields", "malformed")
    )


def read_records(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    """Read the layout's upload kinds, resolving columns by header name and casting to its schema.

    Extra columns are ignored, and values of the wrong type become null. A file that is empty or
    is missing a column yields one rejected row with a null ``record_no`` instead of its records.
    """
    expected_headers = create_map(
        *(
            lit(item)
            for kind, names in layout.headers.items()
            for item in (kind, names.split())
        )
    )[col("kind")]
    files = _filter_by_layout(uploads, layout).select(
        *_FILE_COLUMNS, expected_headers.alias("wanted"), "content"
    )
    header = col("header")
    record_no = col("record_no")
    file_reason = when(header.isNull(), "empty_file").when(
        size(array_except("wanted", header)) > 0, "missing_column"
    )
    is_valid_file = col("file_reason").isNull()

    def get_field(index: int) -> Column:
        position = array_position(header, col("wanted")[index]).cast("int")
        return get("fields", position - 1)

    return (
        csv_records(files)
        .withColumn("file_reason", file_reason)
        .filter(
            when(is_valid_file, record_no.isNotNull()).otherwise(
                zeroifnull(record_no) <= 1
            )
        )
        .select(
            *_FILE_COLUMNS,
            when(is_valid_file, record_no).alias("record_no"),
            when(is_valid_file, col("line")).alias("line"),
            *(
                parse_as(get_field(index), data_type).alias(name)
                for index, (name, data_type) in enumerate(layout.columns.items())
            ),
            coalesce("file_reason", when(col("malformed"), "malformed")).alias(
                "reason"
            ),
        )
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("reason").isNull()).drop("reason", "line")


def rejected(records: DataFrame) -> DataFrame:
    """Return the files and records to quarantine, with the reason and each record's raw text."""
    return records.filter(col("reason").isNotNull()).select(
        *_FILE_COLUMNS, "record_no", "line", "reason"
    )


def game_records(uploads: DataFrame) -> DataFrame:
    """Read and validate the records of all game files, adding a ``winner`` column."""
    records = read_records(uploads, GAME_FILE_LAYOUT).withColumn(
        "winner", winner_name()
    )
    return _validate_required_columns(records, ["winner", "game_date", "season"])


def sample_one_record_per_game(records: DataFrame, seed: int) -> DataFrame:
    """Deduplicate to one random record per game to avoid bias toward either side."""
    sort_key = seeded_hash("uploaded side", seed, "upload_id", "record_no")
    games = records.select(*GAME_KEY, *GAME_VALUES, "upload_id", "record_no")
    return deduplicate_with_totals(games, GAME_KEY, sort_key, n_rows=count("*"))


def get_latest_game_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each game, ordered by upload and then record number."""
    games = latest(records, GAME_KEY, "upload_id", "record_no")
    return games.select(
        *get_shard_local_keys(GAME_KEY, games), *GAME_VALUES, "upload_id"
    )


def read_entrant_records(uploads: DataFrame) -> DataFrame:
    """Read and validate each bracket's latest team file and latest opponent file."""
    return _validate_required_columns(
        read_records(
            _get_latest_uploads(uploads, ENTRANT_FILE_LAYOUT), ENTRANT_FILE_LAYOUT
        ),
        ["team"],
    )


def entrants(records: DataFrame) -> DataFrame:
    """Merge both files' seed and RPI into one row per bracket and team, flagging if they agree."""

    def get_latest_values(kind: str) -> Column:
        record_no = when(col("kind") == kind, col("record_no"))
        return max_by(struct("seed", "rpi"), record_no).alias(kind)

    team_data, opponent_data = (col(kind) for kind in ENTRANT_FILE_LAYOUT.headers)
    return (
        records.groupBy("bracket_id", "team")
        .agg(*map(get_latest_values, ENTRANT_FILE_LAYOUT.headers))
        .select(
            "bracket_id",
            "team",
            team_data["seed"].alias("team_seed"),
            team_data["rpi"].alias("team_rpi"),
            opponent_data["seed"].alias("opp_seed"),
            opponent_data["rpi"].alias("opp_rpi"),
            team_data.eqNullSafe(opponent_data).alias("files_agree"),
        )
    )


def deduplicate_entrants(entrants_df: DataFrame) -> DataFrame:
    """Merge a bracket's entrants whose ``team`` names are equal under the column's collation.

    Each file's values come from the first spelling, in code point order, with any non-null value.
    """
    aggregates = []
    for prefix in ROLE_PREFIXES.values():
        feature_cols = [prefix + name for name in ENTRY_FEATURES]
        sort_key = when(
            coalesce(*feature_cols).isNotNull(), collate("team", "UTF8_BINARY")
        )
        aggregates += [min_by(name, sort_key).alias(name) for name in feature_cols]
    return entrants_df.groupBy("bracket_id", "team").agg(*aggregates)


def read_matchup_records(uploads: DataFrame) -> DataFrame:
    """Read and validate each bracket's latest schedule file, adding ``round_no``."""
    records = read_records(
        _get_latest_uploads(uploads, MATCHUP_FILE_LAYOUT), MATCHUP_FILE_LAYOUT
    )
    records = records.withColumn("round_no", round_number(col("round_name")))
    return _validate_required_columns(records, ["matchup_no", "season", "round_no"])


def matchups(records: DataFrame) -> DataFrame:
    """Deduplicate by bracket, round and matchup, keeping the last record in the file."""
    return latest(records, MATCHUP_KEY, "record_no").select(
        *MATCHUP_KEY, "league_id", "season", "team", "opponent", *VENUE_COLUMNS
    )


def name_records(uploads: DataFrame) -> DataFrame:
    """Read and validate all alias files, adding the rating ``source`` each record applies to."""
    source = when(col("kind") == "efficiency_names", EFFICIENCY).otherwise(POWER)
    records = read_records(uploads, ALIAS_FILE_LAYOUT).withColumn("source", source)
    return _validate_required_columns(records, list(ALIAS_FILE_LAYOUT.columns))


def get_latest_aliases(records: DataFrame) -> DataFrame:
    """Return the latest canonical name for each alias, ordered by upload and then record number."""
    aliases = latest(records, ALIAS_KEY, "upload_id", "record_no")
    return aliases.select(*ALIAS_KEY, "canonical_name")


def _filter_by_layout(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    return uploads.filter(col("kind").isin(*layout.headers))


def _get_latest_uploads(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the latest file per bracket and kind, even if invalid, to avoid using stale data."""
    files = _filter_by_layout(uploads, layout).filter(col("bracket_id").isNotNull())
    return latest(files, ["bracket_id", "kind"], "upload_id")


def _validate_required_columns(
    records: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    null_reasons = [
        when(col(name).isNull(), f"no_valid_{name}") for name in required_cols
    ]
    return records.withColumn("reason", coalesce("reason", *null_reasons))
