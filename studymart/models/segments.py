"""Student segmentation by study behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop

from studymart.operators.filters import select_non_null
from studymart.sources.scratch import observe_metrics, stage

FEATURES = {
    "log_attempts": "ln(count(*))",
    "avg_score": "avg(score)",
    "avg_log_seconds": "avg(ln(time_spent_seconds))",
    "retake_share": "count_if(attempt_number > 1) / count(*)",
}
# A smaller standard deviation is floating-point noise on a constant feature.
MIN_STDDEV = 1e-9


def segment_students(
    attempts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster students with k-means on standardized activity, score, time spent and retake rate."""
    timed_attempts = attempts.filter("time_spent_seconds > 0")
    complete_attempts = select_non_null(
        timed_attempts, "student_id", "score", "attempt_number", "time_spent_seconds"
    )
    student_features, observation = observe_metrics(
        complete_attempts.groupBy("student_id").agg(
            *(expr(expression).alias(name) for name, expression in FEATURES.items())
        ),
        students=count("*"),
        **{f"mean_{name}": avg(name) for name in FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in FEATURES},
    )
    student_features = stage(student_features)
    stats = observation.get
    non_constant_features = [
        name
        for name in FEATURES
        if stats["students"] and stats[f"spread_{name}"] > MIN_STDDEV
    ]
    if not non_constant_features:
        return student_features.withColumn("segment", lit(0))
    standardized = [
        (col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in non_constant_features
    ]
    vectorized_df = student_features.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(vectorized_df)
    return model.transform(vectorized_df).drop("features")
