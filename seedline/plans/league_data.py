"""The input tables in a data directory, and the derived views shared across jobs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seedline.domain import (
    EFFICIENCY_FEATURES,
    FEATURES,
    LEARNED_MODEL,
    POWER_FEATURES,
    TEAM_KEY,
)
from seedline.operators import aliases, features, games, profiles, schedules, scoring
from seedline.sources import tables
from seedline.sources.commits import ConcurrentUpdate
from seedline.sources.incremental import rebuild_if_stale
from seedline.sources.inputs import input_path, create_empty_dataframe, read_input
from seedline.sources.manifest import fingerprint
from seedline.sources.shards import SHARD, UNSHARDED, Shards
from seedline.sources.warehouse import Warehouse

# Spark config key for the directory of the bucketed team profile table shared by all jobs.
PROFILE_STORE_SETTING = "spark.seedline.profileStore"


def _input_property(table: tables.Table) -> cached_property:
    return cached_property(lambda data: read_input(data.spark, data.data_dir, table))


class LeagueData:
    """Lazy DataFrames over a directory of input tables. Each table is loaded on first access.

    With ``ignore_case``, ratings and entrants are matched by team name case-insensitively.
    """

    game_sides = _input_property(tables.GAME_SIDES)
    rating_pages = _input_property(tables.RATING_PAGES)
    csv_uploads = _input_property(tables.CSV_UPLOADS)
    name_aliases = _input_property(tables.NAME_ALIASES)
    stored_efficiency = _input_property(tables.STORED_EFFICIENCY)
    stored_power = _input_property(tables.STORED_POWER)
    brackets = _input_property(tables.BRACKETS)
    bracket_slots = _input_property(tables.BRACKET_SLOTS)
    bracket_entrants = _input_property(tables.BRACKET_ENTRANTS)
    scoring_models = _input_property(tables.SCORING_MODELS)
    listed_features: Sequence[str] = FEATURES
    ignore_case: bool = False

    def __init__(self, spark: SparkSession, data_dir: str, **overrides):
        """``overrides`` replace tables or views by name, and apply to all downstream views."""
        if unknown := [name for name in overrides if not hasattr(LeagueData, name)]:
            raise TypeError(f"no such tables or views: {unknown}")
        self.spark = spark
        self.data_dir = data_dir
        self._given = overrides
        vars(self).update(overrides)

    def replacing(self, **overrides) -> "LeagueData":
        """Return a copy with additional table or view overrides."""
        return LeagueData(self.spark, self.data_dir, **(self._given | overrides))

    def using(self, feature_names: Sequence[str]) -> "LeagueData":
        """Return a copy restricted to the given model features.

        Games and entrants may be missing other features. Unused rating sources are not read.
        """
        if not feature_names or set(feature_names) - set(FEATURES):
            raise ValueError(f"list one or more of the features {', '.join(FEATURES)}")
        sources = (
            (tables.STORED_EFFICIENCY, EFFICIENCY_FEATURES),
            (tables.STORED_POWER, POWER_FEATURES),
        )
        unused = [
            table for table, cols in sources if not set(cols) & set(feature_names)
        ]
        empty_tables = {
            table.name: create_empty_dataframe(self.spark, table) for table in unused
        }
        return self.replacing(listed_features=feature_names, **empty_tables)

    def brackets_of(self, season: int) -> "LeagueData":
        """Return a copy with brackets and team profiles filtered to one season."""
        names = ("brackets", "profiles")
        filtered = {
            name: getattr(self, name).filter(col("season") == season) for name in names
        }
        return self.replacing(**filtered)

    def fingerprint(self, *inputs: tables.Table) -> str:
        """Fingerprint the tables' files for change detection. Call this before reading them."""
        return fingerprint(
            self.spark, [input_path(self.data_dir, table) for table in inputs]
        )

    def for_matching(self, teams: DataFrame) -> DataFrame:
        """Make team name comparisons case-insensitive if ``ignore_case`` is set."""
        return profiles.with_case_insensitive_team(teams) if self.ignore_case else teams

    @cached_property
    def dictionary(self) -> DataFrame:
        """Lookup table mapping each alias to a single target name."""
        return aliases.alias_dictionary(self.name_aliases)

    @cached_property
    def games(self) -> DataFrame:
        """Game reports deduplicated to one row per game."""
        return games.distinct_games(self.game_sides)

    @cached_property
    def stored_ratings(self) -> tuple[DataFrame, DataFrame]:
        """Stored efficiency and power ratings, prepared for joining on team name."""
        return self.for_matching(self.stored_efficiency), self.for_matching(
            self.stored_power
        )

    @cached_property
    def profile_store(self) -> str | None:
        """Path of the shared profile store, if configured and compatible with this job."""
        overridden = {
            tables.STORED_EFFICIENCY.name,
            tables.STORED_POWER.name,
        } & self._given.keys()
        if overridden or self.ignore_case:
            return None
        return self.spark.conf.get(PROFILE_STORE_SETTING, None)

    @cached_property
    def profiles(self) -> DataFrame:
        """Latest stored ratings per team and season."""
        if self.profile_store:
            return self.bucketed_profiles(Warehouse(self.spark, self.profile_store))
        return profiles.build_stored_profiles(*self.stored_ratings)

    def bucketed_profiles(self, warehouse: Warehouse) -> DataFrame:
        """Read the profiles from a bucketed table to avoid shuffling them in joins.

        The table has one bucket per shuffle partition. It is rebuilt first if any stored ratings
        file has been added, removed or modified.
        """
        sources = tables.STORED_EFFICIENCY, tables.STORED_POWER

        def build_profiles(_: Warehouse) -> DataFrame:
            ratings = (
                read_input(self.spark, self.data_dir, table) for table in sources
            )
            return profiles.build_stored_profiles(*ratings)

        load_or_rebuild = partial(
            rebuild_if_stale,
            warehouse,
            "team_profiles",
            self.fingerprint(*sources),
            build_profiles,
            bucket_by=TEAM_KEY,
            n_buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            sort_by=("season", "league_id", "team"),
        )
        try:
            return load_or_rebuild()
        except ConcurrentUpdate:
            # Retry once: a concurrent job has built the table, most likely from the same files.
            return load_or_rebuild()

    def profiles_of(self, reports: DataFrame) -> DataFrame:
        """Build profiles for only the teams in a small batch of reports."""
        return profiles.build_profiles_for_games(
            reports, self.stored_efficiency, self.stored_power
        )

    @cached_property
    def shards(self) -> Shards:
        """Sharding for reports and stored ratings, disabled if games or profiles are prebuilt."""
        if self.profile_store or {"games", "profiles"} & self._given.keys():
            return UNSHARDED
        return Shards.fitting(self.game_sides, *self.stored_ratings)

    @cached_property
    def dealt_games(self) -> DataFrame:
        """Games partitioned by shard, if sharding is enabled."""
        if self.shards == UNSHARDED:
            return self.games
        return games.distinct_games(self.shards.deal(self.game_sides))

    @cached_property
    def dealt_profiles(self) -> DataFrame:
        """Profiles co-partitioned with ``dealt_games``, if sharding is enabled."""
        if self.shards == UNSHARDED:
            return self.profiles
        return profiles.build_stored_profiles(*self.stored_ratings, self.shards)

    @cached_property
    def dealt_training_games(self) -> DataFrame:
        """Training games that retain their sharding, so they can be written without a shuffle."""
        return features.training_games(
            self.dealt_games, self.dealt_profiles, self.game_sides
        )

    @cached_property
    def training_games(self) -> DataFrame:
        """Games joined to both sides' ratings."""
        return self.dealt_training_games.drop(SHARD)

    @cached_property
    def labelled_games(self) -> DataFrame:
        """Training games with their features and label, which may have missing values."""
        return features.with_label(self.training_games, self.listed_features)

    @cached_property
    def complete_games(self) -> DataFrame:
        """Labelled games with no missing values, across all seasons."""
        return self.labelled_games.filter("complete")

    def examples(self, target_season: int) -> DataFrame:
        """Return the complete games played before the target season."""
        return self.labelled_games.filter(features.is_example(target_season))

    @cached_property
    def schedule(self) -> DataFrame:
        """Latest bracket slots for all rounds."""
        return schedules.get_latest_slots(self.bracket_slots)

    @cached_property
    def sides(self) -> DataFrame:
        """Both sides of the opening matchups, with their bracket's league and season."""
        first_rounds = schedules.get_opening_rounds(
            schedules.filter_valid_slots(self.bracket_slots)
        )
        brackets = first_rounds.join(self.brackets, "bracket_id")
        return schedules.explode_opening_sides(self.schedule, brackets)

    @cached_property
    def rated_sides(self) -> DataFrame:
        """Opening matchup sides joined to their entrant records and ratings."""
        return self._rated(self.sides)

    @cached_property
    def fields(self) -> DataFrame:
        """Validation status and entrants of each bracket that has slots."""
        sides = schedules.get_scheduled_sides(self.schedule, self.brackets)
        return schedules.build_bracket_fields(self._rated(sides))

    @cached_property
    def validated_brackets(self) -> DataFrame:
        """Validation status and entrants of every bracket."""
        return schedules.validate_brackets(self.brackets, self.fields)

    def models(self) -> list[scoring.WinModel]:
        """Load all stored models."""
        return scoring.load_models(self.scoring_models)

    def model(self, name_or_path: str) -> scoring.WinModel:
        """Load a stored model by name, or a trained model by path (``<output_dir>/win_model``)."""
        if "/" not in name_or_path:
            return scoring.load_model(self.scoring_models, name_or_path)
        output_dir, _, name = name_or_path.rstrip("/").rpartition("/")
        model_df = Warehouse(self.spark, output_dir).read(
            replace(tables.WIN_MODEL, name=name)
        )
        return scoring.load_model(model_df, LEARNED_MODEL)

    def _rated(self, sides: DataFrame) -> DataFrame:
        entrants = schedules.get_latest_entrants(
            self.for_matching(self.bracket_entrants)
        )
        return schedules.rated_sides(
            sides, entrants, self.profiles, self.listed_features
        )
