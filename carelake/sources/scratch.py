"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from carelake.session import apply_defaults, is_local
from carelake.sources.filesystem import FileSystem, OwnedFolder
from carelake.sources.tables import write_parquet

# Scratch files are read only once or twice, so dictionary encoding and statistics cost more than they save.
SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

_run_dirs: dict[tuple[str, str], OwnedFolder] = {}
_run_dirs_lock = Lock()
_scoped_dirs: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under `spark.checkpoint.dir`. It lasts until its scratch_scope(), or the application, ends."""
    scratch_dir = _get_or_create_run_dir(apply_defaults(spark)).subfolder(label)
    if (scope := _scoped_dirs.get()) is not None:
        scope.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch paths created in a block or decorated function on exit. Its result must not depend on them."""
    scratch_dirs: list[OwnedFolder] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and lets Spark plan downstream joins from the actual size instead of an estimate.
    """
    return write_parquet(
        df, new_scratch_path(df.sparkSession, "rows"), **SCRATCH_WRITE_OPTIONS
    )


def _get_or_create_run_dir(spark: SparkSession) -> OwnedFolder:
    with _run_dirs_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        run_key = spark.sparkContext.applicationId, checkpoint_dir
        if run_key not in _run_dirs:
            _run_dirs[run_key] = OwnedFolder(
                FileSystem(spark, checkpoint_dir), checkpoint_dir, "carelake"
            )
            _run_dirs[run_key].remove_at_exit()
        return _run_dirs[run_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-"))
    return sc.getCheckpointDir()
