"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from visatide.sources.files import Folder
from visatide.sources.sinks import read_stored

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_ROWS_PER_FILE = 1 << 17

_intermediate_folders: ContextVar[list[Folder]] = ContextVar("own_steps")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``.

    Only a local session may omit the checkpoint directory, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="visatide-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path in the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def settle(
    rows: DataFrame, folder_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` in the shared folder, for expensive results that are read several times.

    This writes Parquet instead of a checkpoint. Parquet supports column pruning and has accurate size statistics,
    whereas a checkpoint inherits a size estimate that each join in a loop multiplies until query planning stalls.
    """
    path = output_folder(rows.sparkSession, None, "step")
    _intermediate_folders.get([]).append(Folder(rows.sparkSession, path))
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=folder_by, compression=compression)
    return read_stored(rows.sparkSession, path, rows.schema)


def settle_compactly(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``settle``, coalescing the output to avoid small files.

    Use this for findings and per-iteration results, which are often tiny but would still produce one file per task.
    Adaptive query execution sizes the files; if its coalescing is disabled, the rows are cached and counted first.
    """
    if all(
        rows.sparkSession.conf.get(setting) == "true"
        for setting in _COALESCING_SETTINGS
    ):
        return settle(rows.hint("rebalance"))
    cached = rows.persist()
    try:
        return settle(cached.coalesce(cached.count() // _ROWS_PER_FILE + 1))
    finally:
        cached.unpersist()


@contextmanager
def clearing_steps() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, even on failure. The block must write its results first."""
    folders: list[Folder] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_and_clean_up(
    compute: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize the result of ``compute(*args)``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with clearing_steps():
        return outer_context.run(settle_compactly, compute(*args))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
