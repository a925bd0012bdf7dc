"""Synthetic training data with enough rows to exercise model fitting on large datasets."""

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, pmod, xxhash64

from closecall.models.fitting import UpProbability
from closecall.storage.scratch import materialize
from tests.brute_force import sort_by_symbol_and_date
from tests.builders import day

FEATURES = ("ret_lag1", "ret_lag2", "mom_10")


def make_large_df(spark: SparkSession) -> DataFrame:
    """Build a dataset with 12 distinct values per feature, so every sample gives the same bin edges."""

    def make_random_column(salt: str, cardinality: int):
        return pmod(xxhash64("id", lit(salt)), lit(cardinality)).cast("double")

    x1, x2, x3 = feature_cols = [make_random_column(name, 12) for name in FEATURES]
    df = spark.range(0, 140_000, 1, 2).select(
        (col("id") % 100).cast("string").alias("symbol"),
        date_add(lit(day(0)), (col("id") / 100).cast("int")).alias("date"),
        *(column.alias(name) for name, column in zip(FEATURES, feature_cols)),
        (40 + 9 * x1 + x2 * x3 > make_random_column("label", 320))
        .cast("int")
        .alias("y_up"),
    )
    return materialize(df)


def fit_with_mllib(estimator: Estimator, df: DataFrame) -> Transformer:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = estimator.copy().setLabelCol("y_up").fit(assembler.transform(df))
    return PipelineModel([assembler, model, UpProbability()])


def predict_probabilities(model: Transformer, df: DataFrame) -> list[float]:
    return sort_by_symbol_and_date(
        model.transform(df.where("symbol = '0'"))
    ).proba_up.tolist()
