"""Read landing folders as streams and replay stored tables through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from studymart.session import get_large_table_codec
from studymart.sources.scratch import create_scratch_folder
from studymart.sources.spec import TableSpec


def read_landing_stream(
    spark: SparkSession,
    spec: TableSpec,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that appear in a folder, oldest first, with the table's declared schema."""
    read_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return spark.readStream.schema(spec.ddl).options(**read_options).parquet(folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class Feed:
    """A stored table and its arrival time column."""

    spec: TableSpec
    rows: DataFrame
    arrival_column: str

    def arrived(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Return the rows that arrived in ``[start_date, end_date)``. None means unbounded."""
        df = self.rows
        arrival_time = col(self.arrival_column)
        arrival_type = self.spec.column(self.arrival_column).type
        if start_date:
            df = df.filter(arrival_time >= lit(start_date).cast(arrival_type))
        if end_date:
            df = df.filter(
                arrival_time.isNull()
                | (arrival_time < lit(end_date).cast(arrival_type))
            )
        return df


def replay(
    job: Callable[..., DataStreamWriter], feeds: Sequence[Feed], stops: Sequence[date]
) -> None:
    """Replay stored tables through a streaming job, stopping and restarting it at each date in ``stops``.

    ``job`` receives one stream per feed and is rebuilt on each restart, so it resumes from
    persisted state only. Rows with a null arrival time are included in the first run.
    """
    spark = feeds[0].rows.sparkSession
    with create_scratch_folder(spark, "landing") as landing:
        for start_date, end_date in pairwise([None, *stops, None]):
            streams = []
            for feed in feeds:
                folder = f"{landing.path}/{feed.spec.name}"
                feed.arrived(start_date, end_date).write.parquet(
                    folder, mode="append", compression=get_large_table_codec(spark)
                )
                streams.append(read_landing_stream(spark, feed.spec, folder))
            run_available_now(job(*streams))
