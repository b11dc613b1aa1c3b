"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so losing an executor
loses no work. Every folder has a fresh name, and only such folders are ever removed.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barflow.paths import resolve_hadoop_path


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
    return sc.getCheckpointDir()


class ScratchDirectory:
    """A new, empty subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession):
        self.path = f"{get_shared_dir(spark).rstrip('/')}/barflow-{uuid4().hex}"
        self._files, self._folder = resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._folder)

    def remove(self) -> None:
        self._files.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._folder)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path that is deleted when the application exits."""
    scratch_dir = ScratchDirectory(spark)
    scratch_dir.remove_at_exit()
    return f"{scratch_dir.path}/{name}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database and return its name. Its files are deleted on application exit."""
    name = f"barflow_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{path}}",
        path=new_scratch_path(spark, "tables"),
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage and get accurate size stats."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on context exit, for long-running applications."""
    scratch_dir = ScratchDirectory(df.sparkSession)
    try:
        df.write.parquet(f"{scratch_dir.path}/rows")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows")
    finally:
        scratch_dir.remove()
