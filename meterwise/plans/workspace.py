"""Where jobs write their tables.

Jobs write to the shared folder the cluster names in
``spark.checkpoint.dir`` (reachable from every executor), each run in a
folder of its own, so no run ever overwrites or deletes another's output.
Lineage is cut the same way: through ``checkpoint()`` into that folder or
through a written table, never through executor-local storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Files that one task may hold open: enough for every cleaning outcome of every month.
OPEN_FILES = 100


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name it in ``spark.checkpoint.dir``. A local session, whose tasks
    all share one disk, may leave it out; its SQL warehouse is used then.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/meterwise/{job}-{uuid.uuid4().hex}"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Tables partitioned by month are written with a file open for each month.

    Otherwise Spark sorts all rows of a task by month first, and holds them in memory for it.
    A task that meets more than ``OPEN_FILES`` partitions sorts the rest of its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
