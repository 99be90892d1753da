"""Schemas for the input tables and for the output tables read by later runs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from seedline.domain import EFFICIENCY, FEATURES, POWER, ROLE_PREFIXES

# Incrementally updated tables bucket adjacent league IDs within each season, so an update rewrites
# only the affected buckets. Changing either constant requires rebuilding those tables.
# If the initial load would leave many buckets nearly empty, the table permanently uses fewer.
LEAGUES_PER_BUCKET = 8
MAX_BUCKETS = 4096
LEAGUE_GROUP = f"league_id div {LEAGUES_PER_BUCKET}"
LEAGUE_BUCKET = f"pmod({LEAGUE_GROUP}, {MAX_BUCKETS})"
# Upload IDs are assigned in arrival order, so a day's new uploads land in only a few buckets.
UPLOADS_PER_BUCKET = 256
UPLOAD_BUCKET = f"pmod(upload_id div {UPLOADS_PER_BUCKET}, {MAX_BUCKETS})"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and storage layout.

    ``optional`` columns may be omitted by writers. ``derived`` columns are computed on write from
    SQL expressions over the other columns. A table with ``bucket_by`` is stored in ``n_buckets``
    files, so joins on those columns do not need to shuffle it.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    n_buckets: int = 0

    @classmethod
    def from_dict(cls, data: Mapping) -> "Table":
        """Build a table definition from parsed JSON, converting lists back to tuples."""
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in data.items()}
        )

    @classmethod
    def like(cls, name: str, df: DataFrame, *partition_by: str) -> "Table":
        """Build a table definition from a DataFrame's schema."""
        return cls(name, dict(df.dtypes), partition_by)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def folder(self) -> str:
        """SQL expression for a row's partition path, such as ``season=2018/league_bucket=3``."""
        segments = (
            f"'{name}=', {self.derived.get(name, name)}" for name in self.partition_by
        )
        return "concat({})".format(", '/', ".join(segments))

    @property
    def stored_folder(self) -> str:
        """Like :attr:`folder`, but over stored columns, so filters on it get partition pruning."""
        return replace(self, derived={}).folder

    def divided(self, column: str, expression: str) -> "Table":
        """Return a copy with an extra integer partition column derived from a SQL expression."""
        return replace(
            self,
            columns={**self.columns, column: "int"},
            partition_by=(*self.partition_by, column),
            derived={**self.derived, column: expression},
        )

    def by_league(self, name: str | None = None) -> "Table":
        """Return a copy subpartitioned by league bucket, optionally under a new name."""
        return replace(self, name=name or self.name).divided(
            "league_bucket", LEAGUE_BUCKET
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema exactly."""
        missing_columns = set(self.optional) - set(df.columns)
        exprs = {
            name: "NULL" if name in missing_columns else f"`{name}`"
            for name in self.columns
        }
        exprs.update(self.derived)
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )


def columns(ddl: str) -> dict[str, str]:
    """Turn ``"season bigint, team string"`` into a mapping from name to type."""
    return dict(column.split() for column in ddl.split(","))


def _define_merged_table(
    name: str, key_columns: Mapping[str, str], value_columns: Mapping[str, str]
) -> Table:
    """Define a table of upserted rows, where ``original`` holds the pre-update values, if any."""
    original_type = f"struct<{', '.join(f'{column}: {data_type}' for column, data_type in value_columns.items())}>"
    schema = {
        **key_columns,
        **value_columns,
        "overridden": "boolean",
        "original": original_type,
    }
    return Table(
        name, schema, ("season",) if "season" in key_columns else ()
    ).by_league()


GAME_KEY_COLUMNS = columns(
    "league_id bigint, season bigint, game_date date, winner string"
)
TEAM_KEY_COLUMNS = columns("league_id bigint, season bigint, team string")
GAME_VALUES = columns(
    "team string, opponent string, wins bigint, "
    "team_seed bigint, opp_seed bigint, team_rpi bigint, opp_rpi bigint"
)
EFFICIENCY_VALUES = columns(
    "conference string, eff_rank bigint, wins bigint, losses bigint, adj_em double, adj_o double, "
    "adj_d double, adj_t double, luck double, sos_em double, sos_o double, sos_d double, "
    "ncsos_em double"
)
POWER_VALUES = columns(
    "rating double, wins bigint, losses bigint, sched double, sched_rank bigint, wins_t1 bigint, "
    "losses_t1 bigint, wins_t2 bigint, losses_t2 bigint, predictor double, predictor_rank bigint"
)
# Both sources report wins and losses and can disagree, so a profile keeps both sets of counts.
POWER_RECORD_RENAMES = {"wins": "power_wins", "losses": "power_losses"}
PROFILE_VALUES = {
    EFFICIENCY: EFFICIENCY_VALUES,
    POWER: {
        POWER_RECORD_RENAMES.get(name, name): data_type
        for name, data_type in POWER_VALUES.items()
    },
}
# Pages format this pair as "78.10( 12)", and earlier loads stored both parts as raw strings.
PARENTHESIZED_COLUMNS = ("sched", "sched_rank")
VENUE_COLUMNS = columns("location_city string, location_state string, dow string")
MODEL_WEIGHTS = {"intercept": "double"} | {f"w_{name}": "double" for name in FEATURES}

# Input tables.

GAME_SIDES = Table(
    "game_sides",
    columns("side_id bigint, league_id bigint, season bigint, game_date date")
    | columns("bracket_id bigint, round_name string")
    | GAME_VALUES
    | columns("received_at timestamp_ntz"),
)
RATING_PAGES = Table(
    "rating_pages",
    columns(
        "page_id bigint, league_id bigint, source string, season bigint, division_no bigint, "
        "url string, fetched_at timestamp_ntz, http_status bigint, html string"
    ),
)
CSV_UPLOADS = Table(
    "csv_uploads",
    columns(
        "upload_id bigint, league_id bigint, bracket_id bigint, kind string, file_name string, "
        "uploaded_at timestamp_ntz, content string"
    ),
)
NAME_ALIASES = Table(
    "name_aliases",
    columns(
        "alias_id bigint, league_id bigint, source string, alias_name string, canonical_name string"
    ),
)
STORED_EFFICIENCY = Table(
    "stored_efficiency",
    columns("rating_id bigint")
    | TEAM_KEY_COLUMNS
    | EFFICIENCY_VALUES
    | columns("loaded_at timestamp_ntz"),
)
STORED_POWER = Table(
    "stored_power",
    columns("rating_id bigint")
    | TEAM_KEY_COLUMNS
    | POWER_VALUES
    | dict.fromkeys(PARENTHESIZED_COLUMNS, "string")
    | columns("loaded_at timestamp_ntz"),
)
BRACKETS = Table(
    "brackets",
    columns("bracket_id bigint, league_id bigint, season bigint, title string"),
)
BRACKET_SLOTS = Table(
    "bracket_slots",
    columns("slot_id bigint, bracket_id bigint, round_name string, matchup_no bigint")
    | columns("team string, opponent string")
    | VENUE_COLUMNS,
)
BRACKET_ENTRANTS = Table(
    "bracket_entrants",
    columns(
        "entry_id bigint, bracket_id bigint, team string, team_seed bigint, team_rpi bigint"
    ),
)
SCORING_MODELS = Table("scoring_models", columns("model_name string") | MODEL_WEIGHTS)

# Output tables shared across jobs or across runs of the same job.

_PAGE_RECORD_COLUMNS = (
    columns("page_id bigint, record_no bigint, division_no bigint") | TEAM_KEY_COLUMNS
)
RATINGS = {
    EFFICIENCY: Table(
        "efficiency_ratings", _PAGE_RECORD_COLUMNS | EFFICIENCY_VALUES, ("season",)
    ),
    POWER: Table("power_ratings", _PAGE_RECORD_COLUMNS | POWER_VALUES, ("season",)),
}
LIVE_RATINGS = {
    source: table.by_league(f"live_{table.name}") for source, table in RATINGS.items()
}
CAPTURE_COLUMNS = {
    c: data_type
    for c, data_type in RATING_PAGES.columns.items()
    if c not in ("http_status", "html")
}
VALIDATED_CAPTURE_COLUMNS = CAPTURE_COLUMNS | columns("reason string")
QUARANTINED_PAGES = {
    source: Table(f"quarantined_{source}_pages", VALIDATED_CAPTURE_COLUMNS, ("season",))
    for source in RATINGS
}
FINISHED_SEASONS = Table(
    "finished_seasons",
    columns(
        "source string, season bigint, n_pages bigint, n_rejected bigint, run_no bigint"
    ),
    partition_by=("season",),
)
EFFICIENCY_HISTORY = Table(
    "efficiency_history",
    columns("origin string, rating_id bigint, page_id bigint, record_no bigint")
    | STORED_EFFICIENCY.columns,
    partition_by=("season",),
    optional=("rating_id", "loaded_at", "page_id", "record_no"),
)
CURRENT_POWER = _define_merged_table("current_power", TEAM_KEY_COLUMNS, POWER_VALUES)
MERGED_GAMES = _define_merged_table("merged_games", GAME_KEY_COLUMNS, GAME_VALUES)
_ALIAS_KEY_COLUMNS = columns("league_id bigint, source string, alias_name string")
MERGED_ALIASES = _define_merged_table(
    "merged_aliases", _ALIAS_KEY_COLUMNS, columns("canonical_name string")
)
_GAME_LINEAGE_COLUMNS = columns("side_id bigint, upload_id bigint, n_rows bigint")
GAMES = Table(
    "games",
    GAME_KEY_COLUMNS | GAME_VALUES | _GAME_LINEAGE_COLUMNS,
    partition_by=("season",),
    optional=tuple(_GAME_LINEAGE_COLUMNS),
)
_PROFILE_FLAG_COLUMNS = columns("has_efficiency boolean, has_power boolean")
_PROFILE_FLAG_COLUMNS |= PROFILE_VALUES[EFFICIENCY] | PROFILE_VALUES[POWER]
TRAINING_GAMES = Table(
    "training_games",
    columns("side_id bigint")
    | GAME_KEY_COLUMNS
    | GAME_VALUES
    | {
        prefix + name: data_type
        for prefix in ROLE_PREFIXES.values()
        for name, data_type in _PROFILE_FLAG_COLUMNS.items()
    },
    partition_by=("season",),
)
LIVE_TRAINING_GAMES = TRAINING_GAMES.by_league("live_training_games")
ALIASES = Table("aliases", _ALIAS_KEY_COLUMNS | columns("canonical_name string"))
ENTRANTS = Table(
    "entrants",
    columns(
        "bracket_id bigint, team string, team_seed bigint, team_rpi bigint, opp_seed bigint, "
        "opp_rpi bigint, files_agree boolean"
    ),
)
COVERAGE_VERDICT = Table("coverage_verdict", columns("n_unmatched bigint, ok boolean"))
WIN_MODEL = Table("win_model", SCORING_MODELS.columns)
