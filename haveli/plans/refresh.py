"""The full dashboard refresh: load the four sources, run every stored analysis, replace the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from haveli.operators import analyses
from haveli.operators.cleaning import clean_suburb_names
from haveli.plans.reports import RESULT_TABLES
from haveli.schemas import SOURCE_TABLES
from haveli.sources.jdbc import read_jdbc
from haveli.sources.results import default_store
from haveli.sources.tables import SourceTables

REFRESH_SUMMARY = StructType(
    [StructField("result_table", StringType(), False), StructField("row_count", LongType(), False)]
)


class JdbcSourceTables:
    """Source tables read from a database and cast to the explicit schemas.

    ``tables`` maps a source name (``listings``, ``localities``, ...) to
    its table name in the database; ``properties`` carries the caller's
    connection details. ``partition_columns`` may name a numeric column per
    table for parallel range reads. Set ``push_down_predicate=False`` for
    databases that store text as large objects, where a pushed-down text
    comparison fails; Spark then filters after reading.
    """

    def __init__(self, spark, url: str, properties: dict, tables: dict, partition_columns: dict | None = None,
                 num_partitions: int = 8, push_down_predicate: bool = True):
        self.spark, self.url, self.properties = spark, url, dict(properties)
        self.tables, self.partition_columns = dict(tables), dict(partition_columns or {})
        self.num_partitions = num_partitions
        self.push_down_predicate = push_down_predicate

    def table(self, name: str) -> DataFrame:
        raw = read_jdbc(
            self.spark, self.url, self.tables[name], self.properties,
            partition_column=self.partition_columns.get(name), num_partitions=self.num_partitions,
            push_down_predicate=self.push_down_predicate,
        )
        lowered = {c.lower(): c for c in raw.columns}
        return raw.select(*[F.col(lowered[f.name]).cast(f.dataType).alias(f.name) for f in SOURCE_TABLES[name].fields])

    listings = property(lambda self: self.table("listings"))
    localities = property(lambda self: self.table("localities"))
    builders = property(lambda self: self.table("builders"))
    suburbs = property(lambda self: self.table("suburbs"))


def dashboard_results(sources) -> dict[str, DataFrame]:
    """The seven dashboard result tables by name, as lazy DataFrames."""
    listings, localities = sources.listings, sources.localities
    suburbs = clean_suburb_names(sources.suburbs)
    return {
        RESULT_TABLES["population_share_by_city"]: analyses.population_share_by_city(listings, localities),
        RESULT_TABLES["price_trend"]: analyses.price_trend(listings),
        RESULT_TABLES["builder_profiles"]: analyses.builder_profiles(listings, sources.builders),
        RESULT_TABLES["average_price_by_locality"]: analyses.average_price_by_locality(listings, localities),
        RESULT_TABLES["investment_by_city"]: analyses.investment_by_city(listings, localities),
        RESULT_TABLES["average_price_by_bhk"]: analyses.average_price_by_bhk(listings, suburbs),
        RESULT_TABLES["demand_bands"]: analyses.demand_bands(listings),
    }


def refresh_dashboard(spark: SparkSession, sources, store, only: list[str] | None = None) -> DataFrame:
    """Replace the dashboard result tables and report the rows written to each.

    ``only`` names a subset of result tables to refresh; by default all
    seven. Each table is written whole (overwrite), so running again, or
    again after a failed or stopped run, leaves exactly the same tables.
    Connection details for JDBC sources or stores come from the caller.
    """
    results = dashboard_results(sources)
    if only is not None:
        unknown = sorted(set(only) - set(results))
        if unknown:
            raise ValueError(f"unknown result tables: {unknown}")
        results = {name: df for name, df in results.items() if name in only}
    for name, df in results.items():
        store.write(name, df)
    counts = [(name, store.read(name).count()) for name in results]
    return spark.createDataFrame(counts, REFRESH_SUMMARY)


def full_market_refresh(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Refresh the dashboard from Parquet source tables under ``source_dir``."""
    store = store if store is not None else default_store(spark)
    return refresh_dashboard(spark, SourceTables(spark, source_dir), store)


def _refresh_summary_sql() -> str:
    a = analyses
    parts = [
        ("population_spread", a.POPULATION_SHARE_BY_CITY_SQL),
        ("price_trend_over_month", a.PRICE_TREND_SQL),
        ("builders_analysis", a.BUILDER_PROFILES_SQL),
        ("property_price_per_locality", a.AVERAGE_PRICE_BY_LOCALITY_SQL),
        ("investment_per_city", a.INVESTMENT_BY_CITY_SQL),
        ("bhk_price_per_locality", a.AVERAGE_PRICE_BY_BHK_SQL),
        ("geospatial_visualization", a.DEMAND_BANDS_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result_table, count(*) AS row_count FROM ({sql})" for name, sql in parts
    )


FULL_MARKET_REFRESH_SQL = _refresh_summary_sql()
