"""A versioned Parquet store with atomic multi-table commits.

Plain Parquet cannot be updated in place, and overwriting a folder exposes partial data to readers. Each
write therefore goes to a new folder, and a small manifest, written last, lists the current folders::

    <location>/<table>/batch_no=<n>/write=<unique>/[partition=<value>/]part-*.parquet
    <location>/_manifests/<version>.json

Orphan files from an interrupted job are not in any manifest and are never read. Only one job may write at a time.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import deepcopy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from studymart.session import get_large_table_codec
from studymart.sources.files import Folder, OwnFolder
from studymart.sources.spec import TableSpec

BATCH_NO = "batch_no"
_PARTITION = "partition"


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"


class Snapshot(Mapping[str, DataFrame]):
    """The store's tables at a given version. Version 0 is the empty store."""

    def __init__(self, store: "TableStore", version: int, manifest: dict):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.manifest = manifest

    @property
    def marks(self) -> dict[str, int | str]:
        """Bookmarks committed with the tables, such as the last assigned surrogate key."""
        return self.manifest["marks"]

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's Parquet folders, for tools that read them directly."""
        return [
            f"{self.store.root.path}/{folder}"
            for folder in self.manifest["tables"][name]["folders"]
        ]

    def with_batch_no(self, name: str) -> DataFrame:
        """Read the table with a ``batch_no`` column identifying the batch that wrote each row."""
        schema = self._schema(name).add(BATCH_NO, "integer")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.store.root.path}/{name}"
        )
        return reader.parquet(*self.folders(name)).drop("write", _PARTITION)

    def partitions(self, name: str, values: Iterable[str]) -> DataFrame:
        """Read the given partitions of a table written by ``replace_partitions``, without listing the others."""
        suffixes = tuple(f"/{_PARTITION}={value}" for value in values)
        return self._read(
            name, [folder for folder in self.folders(name) if folder.endswith(suffixes)]
        )

    def or_empty(self, spec: TableSpec) -> DataFrame:
        """Return the stored table, or an empty DataFrame with its schema if it does not exist yet."""
        return self[spec.name] if spec.name in self else spec.empty(self.spark)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.manifest["tables"][name]["schema"])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(*folders)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def __contains__(self, name: object) -> bool:
        return name in self.manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self.manifest["tables"])

    def __len__(self) -> int:
        return len(self.manifest["tables"])


class Draft(Snapshot):
    """A transaction that builds the next version. Its uncommitted writes are visible only to itself.

    When used as a context manager, it commits on success and rolls back if the block raises.
    """

    def __init__(self, base: Snapshot, batch_no: int = 0):
        super().__init__(base.store, base.version + 1, deepcopy(base.manifest))
        self.base = base
        self.batch_no = batch_no
        self._written: list[OwnFolder] = []

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "folders": [self._write(name, df)],
        }

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without rewriting existing data, creating the table if it does not exist."""
        if name not in self:
            self.replace(name, df)
            return
        existing_schema = self._schema(name).simpleString()
        incoming_schema = df.schema.simpleString()
        if existing_schema != incoming_schema:
            raise ValueError(
                f"cannot append {incoming_schema} to {name}, which is {existing_schema}"
            )
        self.manifest["tables"][name]["folders"].append(self._write(name, df))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged."""
        folder = self._write(
            name,
            df.withColumn(_PARTITION, partition_expr).hint("rebalance", _PARTITION),
            _PARTITION,
        )
        existing_folders = (
            self.manifest["tables"][name]["folders"] if name in self else []
        )
        partition_folders = {path.rpartition("/")[2]: path for path in existing_folders}
        partition_folders |= {
            subfolder: f"{folder}/{subfolder}"
            for subfolder in self.store.root.subfolders(folder)
        }
        self.manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "folders": list(partition_folders.values()),
        }

    def merge_latest(self, name: str, num_appends: int) -> None:
        """Compact the table's latest appends into one write, excluding its first write, which may be a full load."""
        folders_to_compact = self.folders(name)[1:][-num_appends:]
        if len(folders_to_compact) > 1:
            self.manifest["tables"][name]["folders"][-len(folders_to_compact) :] = [
                self._write(name, self._read(name, folders_to_compact))
            ]

    def forget(self, *names: str) -> None:
        """Drop tables or bookmarks from this version. Files are retained because earlier versions reference them."""
        for name in names:
            self.manifest["tables"].pop(name, None)
            self.marks.pop(name, None)

    def last_written(self, name: str) -> DataFrame:
        """Return only the rows written by the table's latest ``append`` or ``replace``."""
        return self._read(name, self.folders(name)[-1:])

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        root = self.store.root.path
        folder = OwnFolder(
            self.spark, f"{root}/{name}/{BATCH_NO}={self.batch_no}", "write="
        )
        self._written.append(folder)
        df.write.parquet(
            folder.path,
            partitionBy=partition_by,
            compression=get_large_table_codec(self.spark),
        )
        return folder.path.removeprefix(f"{root}/")

    def publish(self) -> None:
        """Commit all writes atomically; raise FileExistsError if another job committed this version first."""
        try:
            self.store.root.create_text(
                _manifest_name(self.version), json.dumps(self.manifest)
            )
        except FileExistsError:
            self.discard()
            raise
        self._written.clear()

    def discard(self) -> None:
        """Delete the uncommitted files written by this draft."""
        while self._written:
            self._written.pop().remove()

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()
        else:
            self.discard()


class TableStore:
    """A set of versioned tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def read(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest committed version."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {"tables": {}, "marks": {}})
        return Snapshot(
            self, version, json.loads(self.root.read_text(_manifest_name(version)))
        )

    def draft(self) -> Draft:
        """Start a transaction for the next version."""
        return Draft(self.read())

    def apply_once(
        self, feed: str, batch_no: int, apply_batch: Callable[[Draft], object]
    ) -> bool:
        """Commit a feed's batch idempotently. Return False if this batch or a later one was already committed."""
        base = self.read()
        bookmark_key = f"last_batch.{feed}"
        if bookmark_key in base.marks and batch_no <= base.marks[bookmark_key]:
            return False
        with Draft(base, batch_no) as draft:
            apply_batch(draft)
            draft.marks[bookmark_key] = batch_no
        return True

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.root.exists(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
