"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``. A temporary directory is used as a
fallback only when that setting is absent and the session is local.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import LoadError
from starmart.runtime.files import remove_folder
from starmart.runtime.parquet import delta_encoding_options
from starmart.runtime.session import eager_shuffle_cleanup, is_local, clone_session

_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
_SETUP_LOCK = threading.Lock()
_CURRENT_SCOPE: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, initializing it if needed."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not is_local(spark):
                raise LoadError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starmart-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate its lineage and let downstream steps reuse the result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def spilled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the enclosing ``scratch_scope`` exits.

    Use this instead of ``checkpointed`` in loops: a checkpoint inherits its plan's size estimate, which compounds
    with every iteration, whereas a table's size comes from its files. Parquet also allows column pruning.
    """
    return _spill(rows, _CURRENT_SCOPE.get())


def spill_compact(rows: DataFrame) -> DataFrame:
    """Like ``spilled``, for large numeric tables. Delta-encoded rows are small, so they are read in small splits."""
    return _spill(rows, _CURRENT_SCOPE.get(), compact=True)


class ScratchScope:
    """Tracks the tables written by ``spilled`` within one ``scratch_scope`` block."""

    def __init__(self, outer: ScratchScope | None):
        self.outer = outer
        self.tables: dict[str, DataFrame] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` so it outlives this scope. A table already spilled in this scope is not rewritten."""
        for path, spilled_df in list(self.tables.items()):
            if spilled_df is rows:
                del self.tables[path]
                if self.outer:
                    self.outer.tables[path] = spilled_df
                return spilled_df
        return _spill(rows, self.outer)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scope that deletes the tables spilled within it on exit. Nothing else is deleted."""
    scope = ScratchScope(_CURRENT_SCOPE.get())
    token = _CURRENT_SCOPE.set(scope)
    try:
        yield scope
    finally:
        _CURRENT_SCOPE.reset(token)
        for path in scope.tables:
            remove_folder(spark, path)


def _spill(
    rows: DataFrame, scope: ScratchScope | None, compact: bool = False
) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with eager_shuffle_cleanup(spark):
        rows.write.options(**(delta_encoding_options(rows) if compact else {})).parquet(
            path
        )
    read_session = clone_session(spark, _SMALL_SPLIT_SETTINGS) if compact else spark
    spilled_df = read_session.read.schema(rows.schema).parquet(path)
    if scope:
        scope.tables[path] = spilled_df
    return spilled_df
