"""Path utilities for any file system Spark is configured for: local disk, HDFS or an object store."""

import random
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from barflow.session import setting

# Hadoop commits all completed task output in a job's working directory, which all applications
# share by default. A random attempt ID gives this application its own directory, so its appends
# don't pick up uncommitted files left behind by a killed application.
_ATTEMPT_ID_CONF = (
    "mapreduce.job.application.attempt.id",
    str(random.SystemRandom().randrange(1, 2**31)),
)
APPEND_OPTIONS = dict([_ATTEMPT_ID_CONF])

_guard = threading.Lock()
_active_appends: Counter[str] = Counter()
_conf_restore_stacks: dict[str, ExitStack] = {}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog resolves relative paths against the database location."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def appending(spark: SparkSession) -> Iterator[None]:
    """Apply ``APPEND_OPTIONS`` to table inserts, which only read options from the session config.

    Appends may run concurrently in multiple threads. The last to exit restores the original value.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _guard:
        if not _active_appends[session_id]:
            _conf_restore_stacks[session_id] = ExitStack()
            _conf_restore_stacks[session_id].enter_context(
                setting(spark, *_ATTEMPT_ID_CONF)
            )
        _active_appends[session_id] += 1
    try:
        yield
    finally:
        with _guard:
            _active_appends[session_id] -= 1
            if not _active_appends[session_id]:
                del _active_appends[session_id]
                _conf_restore_stacks.pop(session_id).close()
