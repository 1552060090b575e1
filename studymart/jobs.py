"""Registry of standalone jobs. Each takes a SparkSession and a source table directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studymart.analytics import jobs as analytics
from studymart.models import jobs as models
from studymart.plans import jobs as loads
from studymart.quality import jobs as quality
from studymart.recipes import aggregates, joins, rows, tables, values
from studymart.reports import jobs as reports
from studymart.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loads,
        reports,
        quality,
        analytics,
        models,
        streams,
        tables,
        rows,
        joins,
        aggregates,
        values,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
