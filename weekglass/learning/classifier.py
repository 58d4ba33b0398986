"""Shared binary classifier and time-based train/test split for the prediction models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.operators.profiling import max_event_date

HORIZON_DAYS = 28
NUM_HASHED_FEATURES = 1 << 12
REGULARISATION = 0.002
MAX_ITERATIONS = 25

# Partial sums are merged in nondeterministic order, so the last digits of the weights vary between runs.
PROBABILITY_DECIMALS = 6


def cutoff_day(events: DataFrame) -> Column:
    """Return the last day of the training period, leaving a four-week holdout for evaluation."""
    return F.date_sub(max_event_date(events), HORIZON_DAYS)


def train_classifier(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label.

    Features are hashed, so there is no vocabulary to collect, and null or unseen values need no special handling.
    One example with all-null features is added per class as a prior, which keeps the fit defined for any input.
    """
    prior = training_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    labelled = training_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    # Without standardisation, the penalty shrinks the weights of rare, noisy feature values the most.
    regression = LogisticRegression(
        regParam=REGULARISATION, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(
        labelled.unionByName(prior, allowMissingColumns=True)
    )


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    probability = F.round(
        vector_to_array(F.col("probability"))[1], PROBABILITY_DECIMALS
    )
    return model.transform(df).select(*df.columns, probability.alias(output_col))
