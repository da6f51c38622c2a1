"""Shared storage utilities: scratch tables that survive executor loss, and output path checks."""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE_DIR: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def materialize(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``schema`` if given.

    This truncates the lineage, freezes the values of non-deterministic columns, and gives downstream
    joins actual size statistics instead of estimates.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a directory that must not exist yet, and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory.

    Its contents are deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    folder = _SCRATCH_SCOPE_DIR.get() or _create_scratch_root(
        spark, ensure_checkpoint_dir(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    Yields a variant of ``materialize`` that writes to the outer scope, for results that must outlive the block.
    """
    outer_context = contextvars.copy_context()
    folder = new_scratch_path(spark, "scope")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    token = _SCRATCH_SCOPE_DIR.set(folder)
    try:
        yield lambda df: outer_context.copy().run(materialize, df)
    finally:
        _SCRATCH_SCOPE_DIR.reset(token)
        file_system.delete(hadoop_path, True)


@contextlib.contextmanager
def job_output(
    spark: SparkSession, path: str
) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
    """Scope a job that writes to the new directory ``path``, cleaning up its scratch tables on exit.

    Yields a function that saves a DataFrame to a named subdirectory and returns the written table.
    """
    require_path_absent(spark, path)
    with scratch_scope(spark):
        yield lambda name, df: save_table(df, f"{path}/{name}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, and make sure it is set for MLlib too.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="platewise-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any Hadoop-compatible file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if a job's output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten.")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


@functools.cache
def _create_scratch_root(spark: SparkSession, folder: str) -> str:
    """Create a per-application subdirectory, so that cleanup never deletes anything else in ``folder``."""
    root = f"{folder.rstrip('/')}/platewise-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return root


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
