"""Convert model probabilities into direction signals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, size, when

from closecall.columns import PROBABILITY

DECISION_THRESHOLD = 0.5
# Round published probabilities so floating-point error cannot flip a signal at the threshold.
PUBLISHED_DECIMALS = 9


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def predicted_class(probability: Column) -> Column:
    """Return 1 above the decision threshold and 0 at or below it."""
    return (probability > DECISION_THRESHOLD).cast("int")


def direction(probability: Column) -> Column:
    """Return the published signal: ``UP`` at or above the threshold, ``DOWN`` below; null stays null."""
    return when(probability >= DECISION_THRESHOLD, "UP").when(
        probability < DECISION_THRESHOLD, "DOWN"
    )


def mean_probability(predictions: Column) -> Column:
    """Return the rounded mean of a non-empty ``(model, proba_up)`` array, summed in array order."""
    total = aggregate(predictions[PROBABILITY], lit(0.0), lambda acc, x: acc + x)
    return F.round(total / size(predictions), PUBLISHED_DECIMALS)
