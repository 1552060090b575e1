"""Column expressions for flags, buckets and exactly rounded ratios."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

# Minimum raw score to pass a quiz, regardless of its maximum score.
PASS_MARK = 60
# Fallback for quizzes that are unknown or have no valid maximum score.
DEFAULT_MAX_SCORE = 100


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_passing(score: Column | str = "score") -> Column:
    """Return whether the score is at least ``PASS_MARK``."""
    return _to_column(score) >= PASS_MARK


def max_score_or_default(max_score: Column | str = "max_score") -> Column:
    """Return the quiz's maximum score, or ``DEFAULT_MAX_SCORE`` if it is null or not positive."""
    return when(_to_column(max_score) > 0, _to_column(max_score)).otherwise(
        DEFAULT_MAX_SCORE
    )


def normalize_score(
    score: Column | str = "score", max_score: Column | str = "max_score"
) -> Column:
    """Divide the score by the maximum score and clamp to [0, 1], so that quizzes can be compared."""
    return greatest(
        least(_to_column(score) / max_score_or_default(max_score), lit(1.0)), lit(0.0)
    )


def threshold_flag(value: Column | str, threshold: int = PASS_MARK) -> Column:
    """Return 1 if the value is at or above the threshold, and 0 if it is below or null."""
    return when(_to_column(value) >= threshold, 1).otherwise(0)


def bucketize(
    value: Column | str, bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bound above the value. Other values and nulls get the last label."""
    if len(labels) != len(bounds) + 1:
        raise ValueError(
            f"{len(bounds)} bounds need {len(bounds) + 1} labels, not {len(labels)}"
        )
    buckets = [
        when(_to_column(value) < bound, label) for bound, label in zip(bounds, labels)
    ]
    return coalesce(*buckets, lit(labels[-1]))


def precise_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two integers to 19 decimal places. Return null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("decimal(19,0)"),
        _to_column(denominator).cast("decimal(19,0)"),
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two integers and round half away from zero to one decimal place.

    Decimal division represents ties such as 60.25 exactly, which floating-point division does not guarantee.
    """
    return F.round(precise_ratio(numerator, denominator), 1).cast("double")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if ``total`` is 0."""
    return rounded_ratio(_to_column(part).cast("bigint") * 100, total)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]
