"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from railclock.sources.folder import Folder

_JOB_SCRATCH: ContextVar["Scratch | None"] = ContextVar("job_scratch", default=None)


@cache
def _create_local_temp_dir() -> str:
    """Create a temporary directory for local-mode sessions, deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="railclock-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, without creating it."""
    return f"{get_checkpoint_dir(spark)}/railclock-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back. See ``temporary_results`` for its lifetime.

    This truncates lineage like a checkpoint, but downstream plans keep column pruning and accurate size
    statistics, so Spark broadcasts the result only when it really is small.
    """
    scratch = _JOB_SCRATCH.get()
    return (
        scratch.store(df)
        if scratch
        else _write_and_read_back(df, new_scratch_path(df.sparkSession, purpose))
    )


class Scratch:
    """A per-job scratch directory for intermediate results, which are deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = Folder(spark, new_scratch_path(spark, purpose))
        self._names: dict[DataFrame, str] = {}
        self._keeps_a_result = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._keeps_a_result:
            self.release(*self._names)
        else:
            self.folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result can be read only inside the block."""
        name = uuid.uuid4().hex
        materialized_df = _write_and_read_back(df, f"{self.folder.path}/{name}")
        self._names[materialized_df] = name
        return materialized_df

    def keep(self, materialized_df: DataFrame) -> DataFrame:
        """Exclude a result of ``store`` from cleanup so that the job can return it."""
        del self._names[materialized_df]
        self._keeps_a_result = True
        return materialized_df

    def release(self, *materialized_dfs: DataFrame) -> None:
        """Delete results of ``store`` before the block exits."""
        for df in materialized_dfs:
            self.folder.remove(self._names.pop(df))

    def advance(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then delete the previous one."""
        materialized_df = self.store(next_df)
        self.release(previous_df)
        return materialized_df


@contextmanager
def temporary_results(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """On exit, delete everything that ``materialize`` wrote inside the ``with`` block.

    Results materialized outside such a block are retained, because a lazy DataFrame may read them at any time.
    """
    with Scratch(spark, purpose) as scratch:
        token = _JOB_SCRATCH.set(scratch)
        try:
            yield scratch
        finally:
            _JOB_SCRATCH.reset(token)
