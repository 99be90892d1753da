"""Model evaluation metrics for scored games: rows with ``model_name``, ``label`` and scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from seedline.functions.chances import margin, win_probability
from seedline.functions.numbers import safe_divide

N_BINS = 10
# Clip probabilities so that one fully confident wrong prediction cannot make mean log loss infinite.
MIN_PROBABILITY = 1e-15
# Probabilities are compared at this many decimals, so floating-point noise does not break ties.
PROBABILITY_DECIMALS = 9
_PROBABILITY_BUCKETS = 10_000
_REPORT_ROW_TYPE = "struct<report_row string, precision double, recall double, f1 double, support long>"


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return count_if(col("predicted") == col("label")) / count("*")


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with micro, macro and weighted averages."""
    counts = scored.groupBy("model_name").agg(
        *(expr(f"count_if(label = {y}) AS support_{y}") for y in (0, 1)),
        *(expr(f"count_if(predicted = {y}) AS picks_{y}") for y in (0, 1)),
        *(
            expr(f"count_if(label = {y} AND predicted = {y}) AS hits_{y}")
            for y in (0, 1)
        ),
        accuracy().alias("accuracy"),
    )

    def compute_class_metrics(y: int) -> list[Column]:
        tp, n_predicted, support = (
            col(f"{name}_{y}") for name in ("hits", "picks", "support")
        )
        return [
            safe_divide(tp, n_predicted),
            safe_divide(tp, support),
            safe_divide(2 * tp, n_predicted + support),
        ]

    negative_metrics = compute_class_metrics(0)
    positive_metrics = compute_class_metrics(1)
    n_losses = col("support_0")
    n_wins = col("support_1")
    n_games = n_losses + n_wins
    weighted = [
        (a * n_losses + b * n_wins) / n_games
        for a, b in zip(negative_metrics, positive_metrics)
    ]
    report = {
        "0": (negative_metrics, n_losses),
        "1": (positive_metrics, n_wins),
        "micro": ([col("accuracy")] * 3, n_games),
        "macro": (
            [(a + b) / 2 for a, b in zip(negative_metrics, positive_metrics)],
            n_games,
        ),
        "weighted": (weighted, n_games),
    }
    rows = (
        struct(lit(name), *values, support).cast(_REPORT_ROW_TYPE)
        for name, (values, support) in report.items()
    )
    return counts.select("model_name", inline(array(*rows)))


def build_scorecard(scored: DataFrame) -> DataFrame:
    """Compute accuracy, log loss and Brier score per league and season, with subtotals.

    Subtotals are rolled up from pre-aggregated sums, so games are not duplicated per grouping set.
    """
    p, label = col("p"), col("label")
    outcome_probability = when(label == 1, p).otherwise(1 - p)
    metrics = {
        "accuracy": (col("predicted") == label).cast("bigint"),
        "log_loss": -ln(greatest(outcome_probability, lit(MIN_PROBABILITY))),
        "brier": (p - label) * (p - label),
    }
    group_cols = ["model_name", "league_id", "season"]
    partial_sums = scored.groupBy(*group_cols).agg(
        count("*").alias("n"),
        *(F.sum(value).alias(name) for name, value in metrics.items()),
    )
    grouping_sets = {
        "league_season": group_cols,
        "league": ["model_name", "league_id"],
        "season": ["model_name", "season"],
        "all": ["model_name"],
    }
    return (
        partial_sums.groupingSets(list(grouping_sets.values()), *group_cols)
        .agg(
            get(lit(list(grouping_sets)), grouping_id().cast("int")).alias("level"),
            F.sum("n").alias("n_games"),
            *((F.sum(name) / F.sum("n")).alias(name) for name in metrics),
        )
        .select("model_name", "level", "league_id", "season", "n_games", *metrics)
    )


def calibration(scored: DataFrame, model_names: DataFrame) -> DataFrame:
    """Compare predicted and observed win rates in ten bins of ``p``, for each given model."""
    key = ["model_name", "bin_no"]
    bin_stats = (
        scored.withColumn("bin_no", least(floor(N_BINS * col("p")), lit(N_BINS - 1)))
        .groupBy(*key)
        .agg(
            count("*").alias("n_games"),
            F.sum("label").alias("n_wins"),
            avg("p").alias("mean_p"),
            avg("label").alias("win_rate"),
        )
    )
    bin_numbers = lit(list(range(N_BINS))).cast("array<bigint>")
    bins = model_names.select("model_name", explode(bin_numbers).alias("bin_no"))
    return bins.join(bin_stats, key, "left").fillna(0, ["n_games", "n_wins"])


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC: the probability that a win is ranked above a loss.

    A running count over all of a model's games would run in a single task. Instead, tied
    probabilities are aggregated and pairs are counted within narrow buckets, then across buckets.
    No window partition exceeds 100,000 rows, regardless of the number of games or ties.
    """
    wins = col("n_wins")
    losses = col("n_losses")
    scaled_probability = col("chance")

    def count_pairs(df: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
        preceding_losses = (
            F.sum(losses).over(Window.partitionBy(*group_cols).orderBy(order_col))
            - losses
        )
        concordant_pairs = col("pairs") + wins.cast("double") * preceding_losses
        totals = (F.sum(name).alias(name) for name in ("n_wins", "n_losses", "pairs"))
        return (
            df.withColumn("pairs", concordant_pairs).groupBy(*group_cols).agg(*totals)
        )

    scale = 10**PROBABILITY_DECIMALS
    tie_counts = (
        scored.groupBy("model_name", floor(col("p") * scale + 0.5).alias("chance"))
        .agg(F.sum("label").alias("n_wins"), F.sum(1 - col("label")).alias("n_losses"))
        .withColumns(
            {
                "pairs": wins.cast("double") * losses / 2,
                "band": floor(scaled_probability / (scale // _PROBABILITY_BUCKETS)),
            }
        )
    )
    model_totals = count_pairs(
        count_pairs(tie_counts, ["model_name", "band"], "chance"),
        ["model_name"],
        "band",
    )
    auc = try_divide("pairs", wins.cast("double") * losses)
    return model_totals.select("model_name", "n_wins", "n_losses", auc.alias("auc"))


def side_swap_sensitivity(scored: DataFrame) -> DataFrame:
    """Count games per model and season whose predicted winner changes when the sides are swapped."""
    swapped_margin = col("swapped_margin")
    predicts_win = col("margin") > 0
    predicts_win_swapped = swapped_margin > 0
    return (
        scored.withColumn("swapped_margin", margin(lambda name: -col(name)))
        .groupBy("model_name", "season")
        .agg(
            count("*").alias("n_games"),
            count_if(predicts_win & predicts_win_swapped).alias("n_team_both"),
            count_if(~predicts_win & ~predicts_win_swapped).alias("n_opponent_both"),
            avg(col("p") + win_probability(swapped_margin)).alias("mean_total"),
        )
    )
