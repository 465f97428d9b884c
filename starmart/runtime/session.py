"""SparkSession creation, default job settings and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    # AQE plans joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so long-running loads do not fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load reuses the same few hundred codegen stages for every batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 48

_shared_setting_lock = threading.Lock()
_shared_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_shared_setting_exit_stacks: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and override ``settings`` without affecting threads that use the original."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # A reused session also lists startup-only options, such as memory, that were set too late to take effect.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query finishes instead of waiting for garbage collection."""
    return _shared_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow joins to skip the shuffle when both sides are co-partitioned on a subset of the join keys."""
    return _shared_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep one file open per output partition, avoiding a sort that could spill to disk."""
    return _shared_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )


@contextmanager
def _shared_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a reference-counted override of a session setting.

    Threads share a session's settings, so the first to enter sets the value and the last to exit restores it.
    """
    setting_key = (spark, name)
    with _shared_setting_lock:
        if not _shared_setting_ref_counts[setting_key]:
            _shared_setting_exit_stacks[setting_key] = ExitStack()
            _shared_setting_exit_stacks[setting_key].enter_context(
                configured(spark, {name: value})
            )
        _shared_setting_ref_counts[setting_key] += 1
    try:
        yield
    finally:
        with _shared_setting_lock:
            _shared_setting_ref_counts[setting_key] -= 1
            if not _shared_setting_ref_counts[setting_key]:
                del _shared_setting_ref_counts[setting_key]
                _shared_setting_exit_stacks.pop(setting_key).close()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
