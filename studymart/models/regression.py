"""Linear regression of score on log time spent and attempt number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop

from studymart.operators.filters import select_non_null
from studymart.plans.links import with_course
from studymart.sources.spec import Tables

# Predictors whose squared correlation is this close to 1 are collinear up to floating-point error.
COLLINEARITY_TOLERANCE = 1e-11


def fit_score_model(sources: Tables) -> DataFrame:
    """Fit a least-squares regression of score on log time spent and attempt number for each category.

    The central moments are computed in one aggregation, and the two normal equations are solved in
    closed form. All estimates are null where the coefficients are not unique.
    """
    complete_attempts = select_non_null(
        sources["quiz_attempt"],
        "quiz_id",
        "score",
        "attempt_number",
        "time_spent_seconds",
    )
    train_df = with_course(
        complete_attempts.filter("time_spent_seconds > 0"), sources, "category_id"
    ).selectExpr(
        "category_id",
        "ln(time_spent_seconds) AS t",
        "attempt_number AS n",
        "score AS y",
    )
    moments = train_df.groupBy("category_id").agg(
        count("*").alias("attempts"),
        *(avg(name).alias(f"mean_{name}") for name in "tny"),
        *((F.min(name) < F.max(name)).alias(f"{name}_varies") for name in "tny"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("tt", "tn", "nn", "ty", "ny", "yy")
        ),
    )
    has_unique_solution = f"t_varies AND n_varies AND tt * nn - tn * tn > {COLLINEARITY_TOLERANCE} * tt * nn"
    return (
        moments.selectExpr(
            "*", f"if({has_unique_solution}, tt * nn - tn * tn, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(ty * nn - ny * tn) / determinant AS per_log_second",
            "(ny * tt - ty * tn) / determinant AS per_attempt",
        )
        .selectExpr(
            "category_id",
            "attempts",
            "mean_y - per_log_second * mean_t - per_attempt * mean_n AS intercept",
            "per_log_second",
            "per_attempt",
            "if(y_varies, (per_log_second * ty + per_attempt * ny) / yy, NULL) AS r_squared",
        )
    )
