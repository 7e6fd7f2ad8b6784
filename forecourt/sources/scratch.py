"""Intermediate results, persisted to the cluster's shared folder to survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import ConfigurationError
from forecourt.sources.files import ScratchFolder, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SINGLE_MACHINE_MASTER = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured folder for data shared by all executors.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not _SINGLE_MACHINE_MASTER.fullmatch(sc.master):
                raise ConfigurationError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
                )
            folder = Path(tempfile.mkdtemp(prefix="forecourt-")).as_uri()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, kind: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/forecourt-{kind}/{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse. This is the cheapest way to persist a large result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back.

    Unlike a checkpoint, the result has size statistics. Use this when the result is likely to be
    much smaller than its input, so the optimizer can broadcast it in a later join.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/forecourt-scratch")
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(folder.remove)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(literal_path(folder.path))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate tables and shuffle files.

    While the step runs, the session deletes shuffle files as each query finishes. Otherwise they
    would remain until the next garbage collection.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            return outer_context.run(materialize, step())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit. It must not be used afterwards.

    Checkpoint cleanup is left to Spark and is enabled by ``create_session``.
    """
    with ExitStack() as cleanup_stack:
        token = _cleanup.set(cleanup_stack)
        cleanup_stack.callback(_cleanup.reset, token)
        yield
