"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss, and gives the planner an accurate
size, which Spark uses to decide whether to broadcast it.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tastegraph.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Logical plan nodes that cost no more than a table scan.
_SCAN_NODES = frozenset(
    "DataSourceV2ScanRelation Filter Generate InMemoryRelation LocalRelation LogicalRDD LogicalRelation Project Range "
    "Union".split()
)

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)
_setup_lock = threading.Lock()
# Temporary config overrides: (session id, config key) -> (original value, reference count).
_active_overrides: dict[tuple[int, str], tuple[str | None, int]] = {}


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting the SparkContext's checkpoint directory if it is unset.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_folder and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_folder or _local_temp_folder().name)
        return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint folder and register it with the active scratch scope, if any."""
    folder = f"{ensure_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return write_and_read(df, scratch_folder(df.sparkSession, name))


def materialize_and_clean_up(
    spark: SparkSession, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables and shuffle files."""
    folder = scratch_folder(spark, name)
    with scratch_scope(spark), setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return write_and_read(build_df(), folder)


def ensure_materialized(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` unless its plan only scans tables and is already cheap to re-read."""

    def is_scan_only(plan) -> bool:
        children = plan.children()
        return plan.nodeName() in _SCAN_NODES and all(
            is_scan_only(children.apply(i)) for i in range(children.size())
        )

    return (
        df
        if is_scan_only(df._jdf.queryExecution().optimizedPlan())
        else materialize(df, name)
    )


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_table(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new Parquet folder and delete its shuffle files without waiting for garbage collection."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Results are lazy and may read scratch tables, so write or collect them before leaving the block.
    """
    scoped_folders: list[str] = []
    token = _folders_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in scoped_folders:
            HadoopPath(spark, folder).remove()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring it when the last overlapping block in any thread exits."""
    override_key = (id(spark), key)
    with _setup_lock:
        original_value, ref_count = _active_overrides.get(
            override_key, (spark.conf.get(key, None), 0)
        )
        _active_overrides[override_key] = (original_value, ref_count + 1)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _setup_lock:
            _, ref_count = _active_overrides.pop(override_key)
            if ref_count > 1:
                _active_overrides[override_key] = (original_value, ref_count - 1)
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tastegraph-", ignore_cleanup_errors=True)
