"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quartercast.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, making it Spark's checkpoint directory if none is set.

    In local mode, it defaults to a temporary folder. On a cluster the setting is required,
    because that default would scatter files across the executors' local disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = str(
            TemporaryFolder(spark, f"file://{tempfile.gettempdir()}", "quartercast")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared scratch space and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(spark, ensure_checkpoint_root(spark), prefix)
    _scoped_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. For long-running applications."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch space and read it back to truncate its lineage.

    Parquet is used instead of ``checkpoint()`` because it supports column pruning and gives the
    optimizer size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
