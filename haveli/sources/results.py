"""Named result tables for the dashboard.

A result table is written whole and replaces its previous version, so a
rerun, or a rerun after a failed run, leaves exactly one copy of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haveli.sources.jdbc import read_jdbc, write_jdbc


class ParquetResultStore:
    """Result tables as Parquet folders ``<root>/<name>`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        """Create or wholly replace table ``name`` with the rows of ``df``."""
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class JdbcResultStore:
    """Result tables in a relational database; connection details from the caller."""

    def __init__(self, spark: SparkSession, url: str, properties: dict):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)

    def write(self, name: str, df: DataFrame) -> None:
        write_jdbc(df, self.url, name, self.properties, mode="overwrite")

    def read(self, name: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, name, self.properties)


def write_result(store, name: str, df: DataFrame) -> None:
    """Replace the named result table with ``df``; the first write creates it."""
    store.write(name, df)


def read_result(store, name: str) -> DataFrame:
    """Read a stored result table back unchanged."""
    return store.read(name)


def default_store(spark: SparkSession) -> ParquetResultStore:
    """Result tables under the session's warehouse folder."""
    return ParquetResultStore(spark, spark.conf.get("spark.sql.warehouse.dir") + "/haveli_results")
