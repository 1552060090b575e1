"""Utilities for inspecting a DataFrame's input files and handling small files through the Hadoop FileSystem API."""

import re
import uuid
from contextlib import closing
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_plan_leaves(df: DataFrame) -> list:
    """Return the distinct leaf nodes of a DataFrame's logical plan as JVM objects."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return list(
        {
            leaf.semanticHash(): leaf
            for leaf in map(leaves.apply, range(leaves.size()))
        }.values()
    )


def _get_file_relation(leaf):
    is_file_relation = (
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return leaf.relation() if is_file_relation else None


def get_input_root_paths(df: DataFrame) -> list[str]:
    """Return the root paths that a DataFrame reads, without listing their contents."""
    file_indexes = [
        relation.location()
        for relation in map(_get_file_relation, get_plan_leaves(df))
        if relation is not None
    ]
    return [
        root
        for file_index in file_indexes
        for root in file_index.rootPaths().mkString("\n").splitlines()
    ]


def list_input_files(df: DataFrame) -> DataFrame | None:
    """Return each input file's path, size and modification time, or None unless ``df`` is a plain scan of files."""
    if _get_file_relation(df._jdf.queryExecution().analyzed()) is None or not (
        uris := df.inputFiles()
    ):
        return None
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    files_df = df.sparkSession.read.format("binaryFile").load(escaped_paths)
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def read_footer_totals(df: DataFrame, max_files: int) -> tuple[int, int] | None:
    """Read the input row count and uncompressed byte size from Parquet footers, without running a Spark job.

    Return None if any input is not Parquet or there are more than ``max_files`` files.
    """
    relations = [_get_file_relation(leaf) for leaf in get_plan_leaves(df)]
    if any(
        relation is None or relation.toString() != "parquet" for relation in relations
    ):
        return None
    file_lists = [relation.inputFiles() for relation in relations]
    if sum(map(len, file_lists)) > max_files:
        return None
    spark = df.sparkSession
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet = spark._jvm.org.apache.parquet
    options = parquet.HadoopReadOptions.builder(conf).build()
    open_reader = parquet.hadoop.ParquetFileReader.open
    input_file = parquet.hadoop.util.HadoopInputFile.fromPath
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    row_count = 0
    total_bytes = 0
    for file_uri in chain.from_iterable(file_lists):
        with closing(
            open_reader(input_file(hadoop_path(java_uri(file_uri)), conf), options)
        ) as reader:
            row_count, row_groups = (
                row_count + reader.getRecordCount(),
                reader.getRowGroups(),
            )
            total_bytes += sum(
                row_groups.get(i).getTotalByteSize() for i in range(row_groups.size())
            )
    return row_count, total_bytes


class Folder:
    """A folder on HDFS, an object store or a shared mount. File names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def subfolders(self, name: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(name))
            if entry.isDirectory()
        ]

    def change_suffix(self, old: str, new: str) -> None:
        """Replace the file suffix ``old`` with ``new``, for extensions that Spark's writers do not produce."""
        for entry in self._fs.listStatus(self._hadoop_path(self.path)):
            name = entry.getPath().getName()
            if name.endswith(old) and not self._fs.rename(
                entry.getPath(), self._resolve(name.removesuffix(old) + new)
            ):
                raise OSError(f"cannot rename {self.path}/{name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise FileExistsError if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class OwnFolder(Folder):
    """A uniquely named folder that contains only files written by this run.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.remove()
