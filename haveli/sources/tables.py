"""Loading the source tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haveli.schemas import SOURCE_TABLES


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read one table at ``path`` with an explicit schema.

    Columns are matched by name for self-describing formats (Parquet,
    ORC); filters and projections applied later reach the scan.
    """
    reader = spark.read.schema(schema).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


@dataclass
class SourceTables:
    """Lazily read source tables stored under one root folder.

    ``layout`` places each table: ``"{root}/{name}.{fmt}"`` (the default,
    one file or folder per table with the format as suffix) or, for
    example, ``"{root}/{name}"`` for plain table folders. ``options`` go to
    the reader, for example ``{"header": True, "sep": "\t"}`` for TSV
    exports read with ``fmt="csv"``. Nothing is read
    until a table is first used, and each DataFrame is built once, so a
    job that joins the same dimension twice scans it through one logical
    plan node.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    layout: str = "{root}/{name}.{fmt}"
    options: dict | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = self.layout.format(root=self.root.rstrip("/"), name=name, fmt=self.fmt)
            self._cache[name] = read_table(self.spark, path, SOURCE_TABLES[name], self.fmt, self.options)
        return self._cache[name]

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def localities(self) -> DataFrame:
        return self.table("localities")

    @property
    def builders(self) -> DataFrame:
        return self.table("builders")

    @property
    def suburbs(self) -> DataFrame:
        return self.table("suburbs")

    @property
    def listing_changes(self) -> DataFrame:
        return self.table("listing_changes")

    @property
    def listing_lines(self) -> DataFrame:
        return self.table("listing_lines")
