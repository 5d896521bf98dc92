"""Intermediate tables in the cluster's shared folder.

Iterative jobs and join-backs write a table and read it back: that cuts
lineage, survives lost executors and gives the planner real sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    ``spark.checkpoint.dir`` if set, else the checkpoint folder set on the
    SparkContext, else a folder under the session's warehouse folder. The
    warehouse is only used where it can be shared: with a master that is
    not local and a warehouse on a local disk, executors would write
    their parts where others cannot read them, so that raises.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir") + "/_haveli_work"
        require_shared(spark.sparkContext.master, base, default_scheme(spark))
    return base.rstrip("/")


def default_scheme(spark: SparkSession) -> str:
    """Scheme of paths that name none, such as ``hdfs`` or ``file``."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration()).getScheme()


def require_shared(master: str, folder: str, scheme: str) -> None:
    """Raise if ``folder`` lies on one machine's disk while executors run on others."""
    scheme = folder.split(":", 1)[0] if ":" in folder.split("/", 1)[0] else scheme
    if scheme == "file" and not master.startswith("local"):
        raise ValueError(
            f"intermediate tables need a folder that all executors share, but {folder} is on a local disk; "
            "set spark.checkpoint.dir to a shared folder"
        )


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Tables that one run writes, reads back and may drop again."""

    def __init__(self, spark: SparkSession, purpose: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_run_dir(spark, purpose)
        self._written: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder of this run and read it back."""
        n = self._written[name] = self._written.get(name, 0) + 1
        path = f"{self.folder}/{name}-{n}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str, keep_last: int = 0) -> None:
        """Delete the folders that this run wrote under ``name``, but for the last ``keep_last``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for n in range(1, self._written.get(name, 0) + 1 - keep_last):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}-{n}")
            path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    return Scratch(df.sparkSession, purpose).write("rows", df)
