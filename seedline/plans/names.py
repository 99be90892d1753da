"""Jobs that reconcile team names across the games and the two rating sources."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from seedline.domain import ROLE_PREFIXES, SOURCES
from seedline.operators import aliases, mismatches
from seedline.operators.games import get_distinct_team_names
from seedline.operators.profiles import (
    ROW_ID_COLUMNS,
    STRENGTH_COLUMNS,
    build_profiles_with_row_ids,
)
from seedline.parallel import run_concurrently
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.scratch import owns_scratch, save_step
from seedline.sources.tables import COVERAGE_VERDICT, TRAINING_GAMES
from seedline.sources.warehouse import Warehouse


@owns_scratch
def alias_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manually maintained name maps, keeping the last entry for each alias."""
    return LeagueData(spark, data_dir).dictionary


@owns_scratch
def alias_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag map entries that are overridden, point to another alias or match no team in the games."""
    data = LeagueData(spark, data_dir)
    return aliases.audit_name_maps(
        data.name_aliases, get_distinct_team_names(data.game_sides)
    )


@owns_scratch
def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias chains to their final names so that one lookup is enough, and flag cycles."""
    return aliases.resolve_alias_chains(LeagueData(spark, data_dir).dictionary)


@owns_scratch
def name_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names linked by aliases and flag clusters that merge distinct teams."""
    data = LeagueData(spark, data_dir)
    return aliases.cluster_names(
        data.dictionary, get_distinct_team_names(data.game_sides)
    )


@owns_scratch
def name_mismatch_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """List the training games with a missing rating and write the coverage check result."""
    training_games = LeagueData(spark, data_dir, ignore_case=ignore_case).training_games
    return steps.audit_coverage(Warehouse(spark, output_dir), training_games)


@owns_scratch
def case_blind_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table with case-insensitive matching and list games that gain ratings.

    If several stored rows match a name, the latest is used regardless of case. The table
    ``case_verdicts`` holds the coverage check result with and without ``ignore_case``.
    """
    data = LeagueData(spark, data_dir)
    observation = Observation()
    case_insensitive_profiles = build_profiles_with_row_ids(
        *data.replacing(ignore_case=True).stored_ratings, data.shards
    )
    compared = mismatches.with_relaxed_matches(
        data.dealt_games, data.dealt_profiles, case_insensitive_profiles
    )
    counts = count_if("was_unmatched"), count_if(mismatches.has_missing_rating())
    games = save_step(
        compared.observe(
            observation, counts[0].alias("exact"), counts[1].alias("blind")
        )
    )
    coverage_rows = [
        (match_mode == "blind", n, n == 0) for match_mode, n in observation.get.items()
    ]
    schema = {"ignore_case": "boolean", **COVERAGE_VERDICT.columns}
    with Warehouse(spark, output_dir).transaction(
        "build the training table, ignoring case"
    ) as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(TRAINING_GAMES, games),
            lambda: steps.audit_coverage(txn, games),
            lambda: txn.save(
                "case_verdicts", create_small_dataframe(spark, coverage_rows, schema)
            ),
        )
    return games.filter("n_recovered > 0").select(
        *"side_id league_id season team opponent".split(),
        *(
            prefix + name
            for name in ROW_ID_COLUMNS
            for prefix in ROLE_PREFIXES.values()
        ),
        "n_recovered",
        (~mismatches.has_missing_rating()).alias("all_matched"),
        *(
            expr(f"team_{name} - opp_{name} AS {name}")
            for name in STRENGTH_COLUMNS.values()
        ),
    )


@owns_scratch
def unmatched_name_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's unmatched names by the number of games affected, to prioritise fixes."""
    data = LeagueData(spark, data_dir)
    return mismatches.rank_blocking_names(
        mismatches.compute_name_coverage(data.games, data.profiles)
    )


@owns_scratch
def alias_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 3, n_choices: int = 3
) -> DataFrame:
    """Suggest aliases for each unmatched name by fuzzy matching against rated names."""
    data = LeagueData(spark, data_dir)
    coverage = mismatches.compute_name_coverage(data.games, data.profiles)
    return mismatches.suggest_by_spelling(coverage, max_distance, n_choices)


@owns_scratch
def alias_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match names across the sources by win-loss record, regardless of spelling."""
    return mismatches.suggest_by_record(LeagueData(spark, data_dir).profiles)


@owns_scratch
def stored_names_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the stored ratings with current canonical names and list the renamed rows."""
    data, renamed = LeagueData(spark, data_dir), []
    with Warehouse(spark, output_dir).transaction("backfill names") as txn:
        for source, stored in zip(SOURCES, data.stored_ratings):
            txn.save(
                f"corrected_{source}",
                aliases.canonicalize(stored, data.dictionary, source),
            )
            renamed.append(
                aliases.find_renamed_ratings(stored, data.dictionary, source)
            )
    return reduce(DataFrame.union, renamed)
