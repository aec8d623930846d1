"""Stage intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.location import Location, OwnedFolder, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared folder and read them back (using ``spark``, if given).

    This truncates the lineage like a checkpoint. Unlike a checkpoint it gives Spark accurate size statistics,
    so a join to a large table broadcasts a small batch and shuffles a large one.
    """
    return _write_and_reload(rows, _create_scratch_folder(spark or rows.sparkSession))


def stage_sequentially(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each step to the staged result of the previous one, and return the final result.

    Once a step's result is written, its intermediate data and the previous result are deleted, so the shared
    folder holds at most two results regardless of the number of steps. The input ``rows`` are never deleted.
    """
    previous_folder = None
    for step in steps:
        folder = _create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            rows = _write_and_reload(step(rows), folder)
        if previous_folder is not None:
            previous_folder.discard()
        previous_folder = folder
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged inside the block when the block exits, instead of at application exit."""
    staged_folders: list[OwnedFolder] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.discard()


def _create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(get_shared_folder(spark), "scratch")
    folder.discard_at_exit()
    if (staged_folders := _staged_in_scope.get()) is not None:
        staged_folders.append(folder)
    return folder


def _write_and_reload(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return read_parquet(folder.spark, [path], rows.schema)
