"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss.

Each scratch folder is owned by the innermost active ``ScratchScope``, which deletes it on exit.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from studymart.sources.files import OwnFolder, get_input_root_paths
from studymart.sources.store import TableStore

_open_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


class ScratchScope:
    """Context manager that tracks the scratch folders created within it and deletes them on exit."""

    def __enter__(self) -> "ScratchScope":
        self.folders: list[OwnFolder] = []
        self._outer = _open_scope.get()
        self._token = _open_scope.set(self)
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude the folders that ``df`` reads from cleanup and transfer them to the enclosing scope, if any."""
        root_paths = get_input_root_paths(df) if self.folders else []
        retained_folders = [
            folder
            for folder in self.folders
            if any(folder.name in root for root in root_paths)
        ]
        self.folders = [
            folder for folder in self.folders if folder not in retained_folders
        ]
        if self._outer is not None:
            self._outer.folders.extend(retained_folders)
        return df

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        _open_scope.reset(self._token)
        for folder in self.folders:
            folder.remove()


def tidy[**P](function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete its scratch folders, except those read by the returned DataFrame."""

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ScratchScope() as scope:
            return scope.keep(function(*args, **kwargs))

    return wrapper


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to one that ends with it."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="studymart-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new folder under the scratch root and register it with the active scope, if any."""
    folder = OwnFolder(spark, get_scratch_root(spark), f"{prefix}-")
    if (scope := _open_scope.get()) is not None:
        scope.folders.append(folder)
    return folder


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store under the scratch root."""
    return TableStore(spark, create_scratch_folder(spark, "store").path)


def stage(
    rows: DataFrame,
    partition_by: str | None = None,
    folder: OwnFolder | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    The result is computed once, has a known size and supports column pruning. Files are partitioned
    by ``partition_by``, if given. Pass ``folder`` to write them there, so they are deleted with it.
    """
    spark = rows.sparkSession
    path = (
        OwnFolder(spark, folder.path, "stage-")
        if folder
        else create_scratch_folder(spark, "stage")
    ).path
    rows.write.parquet(path, partitionBy=partition_by, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the DataFrame's next write or checkpoint."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
