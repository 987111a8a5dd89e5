"""Checkpointing, staging and caching of intermediate results, tolerant of executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.folders import HadoopFolder

_checkpoint_dir_lock = threading.Lock()
_staged_folders: ContextVar[list[HadoopFolder]] = ContextVar("staged_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = context.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if not checkpoint_dir:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="patronage-")
        if (
            not current_dir
            or posixpath.normpath(urlparse(checkpoint_dir).path or "/")
            not in current_dir
        ):
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers benefit from column pruning.

    The data is written to a new folder, which is deleted when the enclosing ``brief_staging``
    block exits, or on application exit if there is no such block.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path, mode="errorifexists", compression="zstd")
    folder = HadoopFolder(spark, path)
    folder.remove_at_exit()
    _staged_folders.get([]).append(folder)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def brief_staging() -> Iterator[None]:
    """On exit, delete tables this thread staged in the block, so streams do not accumulate them."""
    folders: list[HadoopFolder] = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            folder.remove_early()


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the block and unpersist it on exit. Lineage is preserved."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
