"""A file-based lease that allows one writer per table across processes and machines.

A writer creates a lock file in the table's lease directory, then checks for other writers' files
and backs off if any is unexpired. Two competing writers may both fail to acquire the lease, but
can never both succeed, provided the file system has list-after-write consistency.

The holder renews its lock file from a background thread. If a writer crashes, its file expires
and is ignored from then on.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from barflow.paths import resolve_hadoop_path
from barflow.sources.tables import quote_table_name

log = logging.getLogger(__name__)

LEASE_SECONDS = 120.0

_RENEWALS_PER_LEASE = 6


class TableBusyError(RuntimeError):
    """Raised when another writer holds the table's lease or this writer's lease has expired."""


class Lease:
    """An exclusive write lease on a table. All code sharing an instance counts as one writer."""

    def __init__(self, spark: SparkSession, table: str, seconds: float = LEASE_SECONDS):
        self.spark = spark
        self.table = table
        self.seconds = seconds
        self._guard = threading.Lock()
        self._depth = 0

    @contextmanager
    def held(self, wait: float = 0) -> Iterator[None]:
        """Hold the lease until context exit, waiting up to ``wait`` seconds for it. Reentrant."""
        with self._guard:
            if not self._depth:
                self._acquire(time.monotonic() + wait)
            self._depth += 1
        try:
            yield
        finally:
            with self._guard:
                self._depth -= 1
                if not self._depth:
                    self._release()

    def confirm(self) -> None:
        """Raise ``TableBusyError`` if the held lease has expired, as another writer may now own it."""
        if self._depth and self._has_lapsed():
            raise TableBusyError(
                f"The lease on table {self.table} ran out; start the job again"
            )

    def _acquire(self, deadline: float) -> None:
        database, _, table_name = self.table.rpartition(".")
        database_info_df = self.spark.sql(
            f"DESCRIBE DATABASE {quote_table_name(database or self.spark.catalog.currentDatabase())}"
        )
        lease_dir = f"{dict(database_info_df.collect())['Location']}/_leases/{table_name.lower()}"
        writer_id = f"{self.spark.sparkContext.applicationId}-{uuid4().hex[:8]}"
        self._files, self._claim = resolve_hadoop_path(
            self.spark, f"{lease_dir}/{writer_id}"
        )
        while other_writer_id := self._announce():
            self._files.delete(self._claim, False)
            if time.monotonic() >= deadline:
                raise TableBusyError(
                    f"Table {self.table} is being written by {other_writer_id}"
                )
            log.warning(
                "Table %s is being written by %s; waiting", self.table, other_writer_id
            )
            time.sleep(random.uniform(0, self.seconds / _RENEWALS_PER_LEASE))
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_fresh, daemon=True)
        self._renewer.start()

    def _announce(self) -> str | None:
        """Write the lock file and return the ID of a competing writer, if any.

        Lock file ages are measured with the file system's clock.
        """
        self._renew()
        now = self._files.getFileStatus(self._claim).getModificationTime()
        for file_status in self._files.listStatus(self._claim.getParent()):
            writer_id = file_status.getPath().getName()
            is_active = now - file_status.getModificationTime() < 1000 * self.seconds
            if is_active and writer_id != self._claim.getName():
                return writer_id
        return None

    def _renew(self) -> None:
        started_at = time.time()
        self._files.create(self._claim, True).close()
        self._renewed = started_at

    def _has_lapsed(self) -> bool:
        return time.time() - self._renewed >= self.seconds

    def _keep_fresh(self) -> None:
        renewal_interval = self.seconds / _RENEWALS_PER_LEASE
        while not self._released.wait(renewal_interval) and not self._has_lapsed():
            try:
                self._renew()
            except Py4JError as exc:
                log.warning("The lease on %s could not be renewed: %s", self.table, exc)

    def _release(self) -> None:
        self._released.set()
        self._renewer.join()
        self._files.delete(self._claim, False)
