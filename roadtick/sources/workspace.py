"""Scratch storage shared by all executors, for intermediate tables and trial runs."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from roadtick.session import WRITE_SETTINGS, settings
from roadtick.sources.folders import Folder

_run_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session in a single JVM may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder. The subfolder is deleted on exit."""
    return (
        f"{_scoped_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the ``with`` block on exit, so they don't accumulate in streaming jobs."""
    with Folder(spark, _get_run_folder(spark)).staging() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss, pins floating-point results that could vary
    between evaluations, and gives the optimizer an actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with settings(spark, WRITE_SETTINGS):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _table_folders[table] = Folder(spark, path)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _table_folders.pop(table, None)) is not None:
            folder.discard()


def _get_run_folder(spark: SparkSession) -> str:
    root = get_shared_folder(spark)
    folders = _run_folders.setdefault(spark.sparkContext, {})
    if root not in folders:
        folders[root] = Folder(spark, root).temporary_child("roadtick")
    return folders[root]
