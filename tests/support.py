"""Helpers for building small tables and comparing results."""

import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from studymart.sources.platform import SOURCE_TABLES
from studymart.sources.scratch import get_scratch_root

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
}


def make_arrow_table(ddl: str, rows: list[tuple]) -> pa.Table:
    fields = [field.replace("`", "").split() for field in ddl.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_sources(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, spec in SOURCE_TABLES.items():
        pq.write_table(
            make_arrow_table(spec.ddl, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def bag(rows: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(rows))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan. It is captured from stdout, so call this from the test's own thread."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    assert "Physical Plan" in output.getvalue()
    return output.getvalue()


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class ScanLog:
    """Parquet scan and shuffle metrics for all queries executed since this instance was created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last_before = max(
            (query.executionId() for query in self._queries()), default=-1
        )

    def _queries(self) -> list:
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return self._list(self._statuses().executionsList())

    def _statuses(self):
        return self._spark._jsparkSession.sharedState().statusStore()

    def _list(self, scala_seq) -> list:
        return list(
            self._spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)
        )

    def rows_read(self, path_substring: str) -> list[int]:
        """Return the output row count of each Parquet scan matching `path_substring`, omitting scans that never ran."""
        row_counts = []
        for query_id in (
            query.executionId()
            for query in self._queries()
            if query.executionId() > self._last_before
        ):
            for node in self._list(self._statuses().planGraph(query_id).allNodes()):
                if (
                    node.name().startswith("Scan parquet")
                    and path_substring in node.desc()
                ):
                    (metric,) = (
                        metric
                        for metric in self._list(node.metrics())
                        if "output rows" in metric.name()
                    )
                    metric_values = (
                        self._statuses().executionMetrics(query_id).mkString(";")
                    )
                    row_counts += re.findall(
                        rf"(?:^|;){metric.accumulatorId()} -> ([\d,]+)", metric_values
                    )
        return [int(count.replace(",", "")) for count in row_counts]

    def rows_shuffled(self) -> list[int]:
        """Return the number of records written by each shuffle."""
        row_counts = []
        for query in (
            query
            for query in self._queries()
            if query.executionId() > self._last_before
        ):
            metric_values = (
                self._statuses().executionMetrics(query.executionId()).mkString(";")
            )
            for accumulator_id in set(
                re.findall(
                    r"shuffle records written,(\d+)", query.metrics().mkString(";")
                )
            ):
                row_counts += re.findall(
                    rf"(?:^|;){accumulator_id} -> ([\d,]+)", metric_values
                )
        return [int(count.replace(",", "")) for count in row_counts]


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """Return the folder names under the session's shared scratch root."""
    return {
        path.name
        for path in Path(get_scratch_root(spark).removeprefix("file:")).iterdir()
    }
