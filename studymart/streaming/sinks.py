"""Exactly-once streaming sinks for a table store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from studymart.session import STREAM_SETTINGS, set_defaults
from studymart.sources.scratch import ScratchScope
from studymart.sources.store import BATCH_NO, Draft, Snapshot, TableStore

COMPACTION_THRESHOLD_BATCHES = 32
APPENDS_PER_MERGE = 16


def write_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    mode: str = "append",
    growing: Sequence[str] = (),
) -> DataStreamWriter:
    """Commit each micro-batch as one store version containing all tables that ``process_batch`` writes.

    The batch ID is committed with the tables, so a batch that Spark retries after a crash is a
    no-op. The stream's checkpoint is kept in the store, because the two are only valid together.
    ``growing`` lists the tables that every batch appends to, which need small-file compaction.

    A stream in update mode keeps state that never expires. Unless the session already configures a
    state store, this sets it to RocksDB, which holds that state on the executors' disks.
    """
    if mode == "update":
        set_defaults(stream.sparkSession, STREAM_SETTINGS)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_changes(draft: Draft) -> None:
            with ScratchScope():
                process_batch(draft, batch_df)
            for table in growing:
                _compact_appends(draft, table)

        if not store.apply_once(f"stream.{name}", batch_id, apply_changes):
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{store.root.path}/_streams/{name}")
        .foreachBatch(commit_batch)
    )


def _compact_appends(draft: Draft, table: str) -> None:
    """Apply tiered compaction to appends, so folder count and write amplification both grow logarithmically."""
    append_count = draft.batch_no
    while append_count and append_count % APPENDS_PER_MERGE == 0:
        draft.merge_latest(table, APPENDS_PER_MERGE)
        append_count //= APPENDS_PER_MERGE


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that a stream upserts into by key.

    Each batch writes only the changed rows, and reads return the latest row per key. The table
    is compacted periodically so that superseded rows do not accumulate.
    """

    name: str
    keys: Sequence[str]
    compact_above: int = COMPACTION_THRESHOLD_BATCHES

    def upsert(
        self, draft: Draft, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert rows, which must have unique keys. Rows matching ``delete_where`` delete their key instead."""
        draft.append(
            self.name,
            rows.withColumn(
                "_deleted", lit(False) if delete_where is None else delete_where
            ),
        )
        if len(draft.folders(self.name)) > self.compact_above:
            draft.replace(
                self.name, self.read(draft).withColumn("_deleted", lit(False))
            )

    def read(self, tables: Snapshot) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        changes = tables.with_batch_no(self.name)
        value_columns = [
            name for name in changes.columns if name not in (*self.keys, BATCH_NO)
        ]
        latest_df = changes.groupBy(*self.keys).agg(
            *(max_by(name, BATCH_NO).alias(name) for name in value_columns)
        )
        return latest_df.filter("_deleted IS NOT TRUE").drop("_deleted")
