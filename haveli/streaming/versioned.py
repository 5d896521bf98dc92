"""Tables replaced per micro-batch, as one Parquet folder per batch id.

Structured Streaming re-runs an unfinished micro-batch after a restart
with the same batch id and the same input. Writing each batch's full
result to ``<root>/batch=<id>`` (overwrite) and reading the newest
complete version before it therefore makes a ``foreachBatch`` merge
idempotent: a replayed batch rewrites the same folder from the same base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Written into a version folder after all its files, so that a version
# counts as complete whatever the cluster's output committer leaves behind.
COMMIT_MARKER = "_VERSION_COMPLETE"


def _fs_and_path(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, path


def _version_ids(fs, path) -> list[int]:
    """Batch ids with a folder under ``path``, complete or not, newest first."""
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch=")), reverse=True)


def _is_complete(jvm, fs, root: str, version: int) -> bool:
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/batch={version}/{COMMIT_MARKER}"))


def complete_versions(spark: SparkSession, root: str, above: int = -1) -> list[int]:
    """Batch ids over ``above`` whose write finished (their commit marker exists)."""
    jvm, fs, path = _fs_and_path(spark, root)
    return sorted(v for v in _version_ids(fs, path) if v > above and _is_complete(jvm, fs, root, v))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest complete batch id, optionally only those below ``before``.

    Batches are numbered without gaps, so the one just ``before`` is tried
    first; otherwise the folder is listed and searched from its newest version.
    """
    jvm, fs, path = _fs_and_path(spark, root)
    if before and _is_complete(jvm, fs, root, before - 1):
        return before - 1
    older = (v for v in _version_ids(fs, path) if before is None or v < before)
    return next((v for v in older if _is_complete(jvm, fs, root, v)), None)


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/batch={version}")


def read_latest(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest complete version, or None when nothing was written yet."""
    v = latest_version(spark, root, before)
    return None if v is None else read_version(spark, root, v, schema)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the version for ``batch_id``, then mark it complete."""
    folder = f"{root}/batch={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    jvm, fs, _ = _fs_and_path(df.sparkSession, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, COMMIT_MARKER), True).close()


class VersionWriter:
    """Writes versions of one table and deletes superseded ones that it wrote itself.

    The newest ``keep`` stay: a replayed batch needs the one before it, and
    readers may still be at an older one. Versions of earlier runs are left
    alone.
    """

    def __init__(self, root: str, keep: int | None = 3):
        self.root = root
        self.keep = keep
        self._written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_version(df, self.root, batch_id)
        self._written = sorted({*self._written, batch_id})
        if self.keep and len(self._written) > self.keep:
            self.drop_up_to(df.sparkSession, self._written[-self.keep - 1])

    def drop_up_to(self, spark: SparkSession, version: int) -> None:
        """Delete the versions up to ``version`` that this writer wrote."""
        jvm, fs, _ = _fs_and_path(spark, self.root)
        for old in [v for v in self._written if v <= version]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch={old}"), True)
            self._written.remove(old)
