"""A job's folder of written tables: stage snapshots, published results and quarantines.

Jobs write their intermediate stages as Parquet tables so a later stage
reads a short, materialised input instead of recomputing a long lineage,
and so a stopped job restarts from the last finished stage.  A table counts
as finished only when Spark's commit marker ``_SUCCESS`` is present, which
Spark writes after every task's output has been committed.

The workspace lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PACKAGE_FOLDER = "waterledger"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, the context's checkpoint folder is used if one was
    set; a local session without either gets a private folder.  A cluster
    session must name one, since a folder on the driver's disk is not
    visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    # The setting is fixed once the session starts, so a local session
    # without it gets a private checkpoint folder on its context instead.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waterledger-"))
    return sc.getCheckpointDir().rstrip("/")


class Workspace:
    """Tables written by one run of a job, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, run_id: str | None = None) -> "Workspace":
        """Workspace of ``job``.  Passing the ``run_id`` of an earlier run
        resumes it: finished snapshots are read instead of rebuilt.  Without
        one, each call starts a fresh run."""
        run = run_id or uuid.uuid4().hex[:16]
        return cls(spark, f"{shared_dir(spark)}/{PACKAGE_FOLDER}/{job}/{run}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def has(self, name: str) -> bool:
        """Whether table ``name`` was written completely."""
        return self._fs_exists(f"{self.path(name)}/_SUCCESS")

    def is_folder(self, path: str) -> bool:
        """Whether ``path`` is a folder rather than one file."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hadoop_path).isDirectory())

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as table ``name``, replacing an earlier write of this
        run, and return the table read back with the columns in ``df``'s
        order (a partition column would otherwise move to the end)."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        # The frame's own schema: an empty table in partition folders has no file to take one from.
        return self.read(name, df.schema).select(*(columns or df.columns))

    def snapshot(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Table ``name`` of this run: read it if a finished copy exists,
        otherwise build, write and read it."""
        if self.has(name):
            return self.read(name)
        return self.write(build(), name, partition_by)
