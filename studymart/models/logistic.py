"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from studymart.sources.scratch import observe_metrics, create_scratch_folder, stage


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model for a boolean label and return a probability expression for any DataFrame with the features.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    train_df = df.select(
        *(column.cast("double") for column in (*features, label))
    ).toDF(*feature_names, "label")
    train_df, observation = observe_metrics(
        train_df, examples=count("*"), positives=count_if(col("label") == 1)
    )
    with create_scratch_folder(df.sparkSession, "training") as scratch_folder:
        train_df = stage(train_df, folder=scratch_folder)
        num_examples = observation.get["examples"]
        num_positives = observation.get["positives"]
        if num_positives in (0, num_examples):
            return lit((num_positives + 1) / (num_examples + 2))
        vectorized_df = train_df.select(
            array_to_vector(array(*feature_names)).alias("features"), "label"
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(vectorized_df)
    log_odds = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-log_odds))
