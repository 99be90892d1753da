"""Column expressions for scoring the logistic win model.

Each row is scored using its own ``intercept`` and ``w_<feature>`` columns. These can be constant
or come from a join, so the same expressions work for stored, trained and per-league models.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from seedline.domain import FEATURES


def weight(feature: str) -> Column:
    """Return the model's weight column for a feature."""
    return col(f"w_{feature}")


def margin(feature_diff: Callable[[str], Column] = col) -> Column:
    """Compute the log-odds that the team wins from the team-minus-opponent feature differences.

    Terms are always summed in feature order, so ties are reproducible wherever this is evaluated.
    """
    return sum(
        (weight(name) * feature_diff(name) for name in FEATURES), col("intercept")
    )


def win_probability(log_odds: Column) -> Column:
    """Convert log-odds to the probability that the team wins."""
    return 1 / (1 + exp(-log_odds))


def predicted_label(log_odds: Column) -> Column:
    """Return 1 if the log-odds are positive, otherwise 0."""
    return (log_odds > 0).cast("bigint")


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the label's negative log-likelihood, numerically stable for large margins."""
    error_log_odds = (1 - 2 * label) * log_odds
    return greatest(error_log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
