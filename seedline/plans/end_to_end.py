"""Jobs that run several pipeline stages from one entry point."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from seedline.domain import (
    DEFAULT_SEED,
    EFFICIENCY,
    FEATURES,
    FINAL_ROUND,
    FIRST_SEASON,
    GAME_KEY,
    LAST_SEASON,
    MATCHUP_KEY,
    POWER,
    POWER_FEATURES,
    SOURCES,
    seasons_through,
)
from seedline.functions.knockout import WIN_THRESHOLD
from seedline.operators import uploads
from seedline.operators.aliases import merge_name_maps
from seedline.operators.experiments import fit_on_all
from seedline.operators.features import training_games
from seedline.operators.games import distinct_games
from seedline.operators.keyed import upsert
from seedline.operators.mismatches import (
    compute_import_coverage,
    compare_unmatched_names,
    summarize_unmatched_names,
)
from seedline.operators.page_records import find_remapped_names, rating_rows
from seedline.operators.profiles import build_imported_profiles
from seedline.operators.scoring import coefficients
from seedline.operators.training import TrainingResult
from seedline.parallel import run_concurrently
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.scratch import owns_scratch, save_step
from seedline.sources.shards import UNSHARDED, Shards
from seedline.sources.tables import (
    ALIASES,
    COVERAGE_VERDICT,
    ENTRANTS,
    GAMES,
    RATINGS,
    TRAINING_GAMES,
)
from seedline.sources.warehouse import Warehouse

# The feature lists and win thresholds that configured_forecast compares.
SETTINGS = {
    "no_power": (
        tuple(name for name in FEATURES if name not in POWER_FEATURES),
        WIN_THRESHOLD,
    ),
    "high_threshold": (FEATURES, 0.6),
}


@owns_scratch
def full_import_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
    efficiency: bool = True,
    power: bool = True,
    aggregate: bool = True,
    ignore_case: bool = False,
) -> DataFrame:
    """Import name maps, both rating sources, games and entrants, and build the training table.

    All tables are committed atomically at the end of the run. Until then, or if the run fails,
    readers see the previous run's tables. A disabled stage leaves its existing tables in
    ``output_dir`` for downstream stages to read. Returns the counts and the coverage verdict for
    each league and season.
    """
    data = LeagueData(spark, data_dir, ignore_case=ignore_case)
    sources = [
        source
        for source, enabled in ((EFFICIENCY, efficiency), (POWER, power))
        if enabled
    ]
    with Warehouse(spark, output_dir).transaction(
        f"import through season {last_season}"
    ) as txn:
        _import_stages(txn, data, sources, last_season, aggregate)
        if aggregate:
            _build_and_audit(txn, data, txn.read(GAMES))
        return _compute_coverage(txn)


@owns_scratch
def all_or_nothing_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Demonstrate import atomicity by simulating a failed run between two successful ones.

    Run 1 imports through the previous season. Run 2 imports through ``last_season``, but aborts
    without cleanup after writing half of the training table. Run 3 retries the full import.
    Returns the coverage counts visible to a new reader after each run.
    """
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def simulate_failed_import() -> None:
        txn = warehouse.snapshot()
        _import_stages(txn, data, SOURCES, last_season, aggregate=True)
        rated = _rated(txn, data, txn.read(GAMES))
        txn.replace(
            TRAINING_GAMES,
            rated.filter(2 * col("season") <= FIRST_SEASON + last_season),
        )

    run_full_import = partial(full_import_run, spark, data_dir, warehouse.root)
    runs = (
        partial(run_full_import, last_season=last_season - 1),
        simulate_failed_import,
        partial(run_full_import, last_season=last_season),
    )
    run_counts = []
    for run_no, run in enumerate(runs, 1):
        run()
        counts = _compute_coverage(Warehouse(spark, warehouse.root).snapshot())
        run_counts.append(
            counts.select(lit(run_no).cast("bigint").alias("run_no"), "*")
        )
    return reduce(DataFrame.union, run_counts)


@owns_scratch
def name_repair_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Import before and after merging the uploaded name maps, and compare the coverage audits.

    Reports whether the uploads resolved or introduced each unmatched name. Pages are parsed once.
    The final tables match those of :func:`full_import_run`, and ``repair_verdicts`` holds both
    coverage verdicts.
    """
    with Warehouse(spark, output_dir).transaction("repair names") as txn:
        return _repair_names(txn, LeagueData(spark, data_dir), last_season)


@owns_scratch
def import_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
    run_import: bool = True,
    ignore_case: bool = False,
) -> DataFrame:
    """Train on the imported tables, and forecast the target season's uploaded brackets.

    Reads the four tables that ``file_intake`` builds from saved pages and CSV files: pages,
    uploads, game reports and name maps. The last two may be empty. If ``run_import`` is false,
    uses the tables that :func:`full_import_run` previously wrote to ``output_dir``.
    """
    data = LeagueData(spark, data_dir, ignore_case=ignore_case).using(features)
    warehouse = Warehouse(spark, output_dir)
    if run_import:
        options = {"last_season": target_season, "ignore_case": ignore_case}
        full_import_run(spark, data_dir, warehouse.root, **options)
    config = _ForecastConfig(target_season, seed, features, win_threshold)
    in_season = col("season") == target_season
    with warehouse.transaction(f"forecast season {target_season}") as txn:
        matchups = steps.import_matchups(txn, data)
        imported = data.replacing(
            profiles=_load_imported_profiles(txn, data).filter(in_season)
        )
        fields = steps.build_uploaded_bracket_fields(
            matchups, txn.read(ENTRANTS), imported
        )
        return _train_and_resolve(
            txn, txn.read(TRAINING_GAMES), fields.filter(in_season), config
        ).picks


@owns_scratch
def train_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
    ignore_case: bool = False,
) -> DataFrame:
    """Train on earlier seasons, report on the model, and forecast the target season's brackets."""
    data = LeagueData(spark, data_dir, ignore_case=ignore_case).using(features)
    target_brackets = data.brackets_of(target_season).validated_brackets
    config = _ForecastConfig(target_season, seed, features, win_threshold)
    with Warehouse(spark, output_dir).transaction(
        f"forecast season {target_season}"
    ) as txn:
        return _train_and_resolve(
            txn, data.training_games, target_brackets, config
        ).picks


@owns_scratch
def custom_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
) -> DataFrame:
    """Fit one model on all examples using the given features, and forecast the target season.

    Games and entrants may have missing values for unused features. The threshold only determines
    which team is picked, so a winner's confidence can be below 0.5.
    """
    data = LeagueData(spark, data_dir).using(features)
    target_brackets = data.brackets_of(target_season).validated_brackets
    with Warehouse(spark, output_dir).transaction(
        f"forecast season {target_season}"
    ) as txn:
        (models, n_examples), fields = run_concurrently(
            spark,
            partial(fit_on_all, data.examples(target_season)),
            partial(steps.checked_brackets, txn, target_brackets),
        )
        txn.save(
            "coefficients", coefficients(spark, models, features).drop("model_name")
        )
        picks = steps.forecast(fields, models, win_threshold).select(
            *MATCHUP_KEY,
            *"team opponent p winner confidence".split(),
            lit(n_examples).cast("bigint").alias("n_examples"),
        )
        return steps.write_forecast(txn, picks)


@owns_scratch
def configured_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
) -> DataFrame:
    """Run the no-power and high-threshold forecasts, each in its own output directory."""
    root = Warehouse(spark, output_dir).root

    def run_forecast(
        setting: str, features: Sequence[str], win_threshold: float
    ) -> DataFrame:
        options = {"features": features, "win_threshold": win_threshold}
        run_dir = f"{root}/{setting}"
        picks = custom_forecast(
            spark, data_dir, run_dir, target_season=target_season, **options
        )
        return picks.select(lit(setting).alias("setting"), "*")

    runs = (
        partial(run_forecast, setting, *options)
        for setting, options in SETTINGS.items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *runs))


@owns_scratch
def pages_to_champions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
    win_threshold: float = WIN_THRESHOLD,
    ignore_case: bool = False,
) -> DataFrame:
    """Train a model from raw pages and game reports, and predict the target season's champions."""
    data = LeagueData(spark, data_dir, ignore_case=ignore_case).using(features)
    config = _ForecastConfig(target_season, seed, features, win_threshold)
    with Warehouse(spark, output_dir).transaction(
        f"forecast season {target_season}"
    ) as txn:
        _import_ratings(txn, data, SOURCES, target_season)
        _build_and_audit(txn, data)
        imported = data.replacing(profiles=_load_imported_profiles(txn, data))
        target_brackets = imported.brackets_of(target_season).validated_brackets
        result = _train_and_resolve(
            txn, txn.read(TRAINING_GAMES), target_brackets, config
        )
    finals = result.picks.filter(col("round_no") == FINAL_ROUND)
    return result.fields.join(finals, "bracket_id", "left").select(
        "bracket_id",
        "status",
        lit(result.training.n_examples).cast("bigint").alias("n_examples"),
        col("winner").alias("champion"),
        coalesce(nullif("team", "winner"), "opponent").alias("runner_up"),
        "confidence",
    )


class _ForecastConfig(NamedTuple):
    target_season: int
    seed: int
    features: Sequence[str]
    win_threshold: float


class _ForecastResult(NamedTuple):
    training: TrainingResult
    fields: DataFrame
    picks: DataFrame


def _train_and_resolve(
    warehouse: Warehouse, games: DataFrame, fields: DataFrame, config: _ForecastConfig
) -> _ForecastResult:
    """Train on the rated games and validate the brackets concurrently, then run the forecast."""
    target_season, seed, features, win_threshold = config
    training, validated = run_concurrently(
        warehouse.spark,
        lambda: steps.train_and_save(warehouse, games, target_season, seed, features),
        lambda: steps.checked_brackets(warehouse, fields),
    )
    picks = steps.forecast(validated, training.models, win_threshold).select(
        *steps.FORECAST_COLUMNS
    )
    if training.models:
        picks = steps.write_forecast(warehouse, picks)
    return _ForecastResult(training, validated, picks)


def _repair_names(
    warehouse: Warehouse, data: LeagueData, last_season: int
) -> DataFrame:
    spark = warehouse.spark
    parse = partial(
        steps.checked_pages, warehouse, data, seasons=seasons_through(last_season)
    )
    *parsed_pages, games, _ = run_concurrently(
        spark,
        *(partial(parse, source) for source in SOURCES),
        partial(_import_games, warehouse, data),
        partial(steps.import_entrants, warehouse, data),
    )
    pages = dict(zip(SOURCES, parsed_pages))

    def run_import(name_maps: str, dictionary: DataFrame) -> tuple[DataFrame, ...]:
        def write_ratings(source: str) -> None:
            ratings = rating_rows(pages[source], dictionary, source)
            warehouse.replace(RATINGS[source], ratings, rebalance=False)

        run_concurrently(spark, *(partial(write_ratings, source) for source in SOURCES))
        unmatched = save_step(
            summarize_unmatched_names(_build_and_audit(warehouse, data, games))
        )
        verdict = warehouse.read(COVERAGE_VERDICT).withColumn(
            "name_maps", lit(name_maps)
        )
        return unmatched, save_step(verdict), dictionary

    results = run_import("stored", data.dictionary), run_import(
        "merged", _import_name_maps(warehouse, data)
    )
    unmatched, verdicts, dictionaries = zip(*results)
    remapped = (
        find_remapped_names(pages[source], *dictionaries, source) for source in SOURCES
    )
    warehouse.save("repair_verdicts", reduce(DataFrame.union, verdicts))
    return compare_unmatched_names(*unmatched, reduce(DataFrame.union, remapped))


def _import_stages(
    warehouse: Warehouse,
    data: LeagueData,
    sources: Sequence[str],
    last_season: int,
    aggregate: bool,
) -> None:
    """Overwrite the sources' ratings, concurrently with games and entrants if ``aggregate``."""

    def run_rating_stages() -> None:
        aliased_data = data.replacing(dictionary=_import_name_maps(warehouse, data))
        _import_ratings(warehouse, aliased_data, sources, last_season)

    stages = [run_rating_stages] if sources else []
    if aggregate:
        stages.append(partial(_import_games, warehouse, data))
        stages.append(partial(steps.import_entrants, warehouse, data))
    run_concurrently(warehouse.spark, *stages)


def _import_ratings(
    warehouse: Warehouse, data: LeagueData, sources: Sequence[str], last_season: int
) -> None:
    seasons = seasons_through(last_season)
    step = partial(steps.import_ratings, warehouse, data)
    run_concurrently(
        warehouse.spark, *(partial(step, source, seasons) for source in sources)
    )


def _read_ratings(warehouse: Warehouse) -> list[DataFrame]:
    return [warehouse.read(RATINGS[source]) for source in SOURCES]


def _compute_coverage(warehouse: Warehouse) -> DataFrame:
    return compute_import_coverage(
        *_read_ratings(warehouse), warehouse.read(TRAINING_GAMES)
    )


def _load_imported_profiles(
    warehouse: Warehouse, data: LeagueData, shards: Shards = UNSHARDED
) -> DataFrame:
    return build_imported_profiles(
        *map(data.for_matching, _read_ratings(warehouse)), shards
    )


def _rated(
    warehouse: Warehouse, data: LeagueData, games: DataFrame | None
) -> DataFrame:
    """Join games to both sides' imported ratings with a single shuffle.

    Uses the deduplicated game reports if ``games`` is None.
    """
    df = data.game_sides if games is None else games
    shards = Shards.fitting(df, *_read_ratings(warehouse))
    sharded_games = (
        distinct_games(shards.deal(df)) if games is None else shards.deal(df)
    )
    return training_games(
        sharded_games, _load_imported_profiles(warehouse, data, shards)
    )


def _build_and_audit(
    warehouse: Warehouse, data: LeagueData, games: DataFrame | None = None
) -> DataFrame:
    """Overwrite the training table, and return the games with missing ratings."""
    rated = _rated(warehouse, data, games)
    return steps.audit_coverage(warehouse, warehouse.replace(TRAINING_GAMES, rated))


def _import_name_maps(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    merged = merge_name_maps(
        data.dictionary, steps.load_uploaded_aliases(warehouse, data)
    )
    return warehouse.replace(ALIASES, merged)


def _import_games(warehouse: Warehouse, data: LeagueData) -> DataFrame:
    uploaded_games = steps.uploaded_games(warehouse, data)
    shards = Shards.fitting(data.game_sides, uploaded_games)
    reported_games = distinct_games(shards.deal(data.game_sides))
    updates = uploads.get_latest_game_records(shards.deal(uploaded_games))
    return warehouse.replace(GAMES, upsert(reported_games, updates, GAME_KEY))
