"""No-skill baselines that a trained model must outperform."""

from pyspark.sql import Column
from pyspark.sql.functions import lit

from closecall.functions.draws import uniform_random

SEED = 0


def most_frequent(up_rate: float) -> Column:
    """Predict the majority class of the training set, or 0 on a tie."""
    return lit(int(up_rate > 0.5))


def predict_stratified(up_rate: float, seed: int = SEED) -> Column:
    """Predict 1 with probability equal to the training up rate, and 0 otherwise."""
    return (uniform_random(seed) < up_rate).cast("int")


def dummy_scores(up_rate: float) -> dict[str, Column]:
    """Return both baselines as named score columns, to be evaluated like any other model."""
    return {
        "most_frequent": most_frequent(up_rate).cast("double"),
        "stratified": predict_stratified(up_rate).cast("double"),
    }
