"""Listings exported to a folder partitioned by city, for readers that prune by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from haveli.schemas import LISTING_COLUMNS, LISTINGS
from haveli.sources.results import default_store
from haveli.sources.tables import SourceTables

EXPORT_SCHEMA = StructType(LISTINGS.fields + [StructField("city_name", StringType(), True)])


def export_listings_by_city(
    listings: DataFrame, localities: DataFrame, folder: str, max_records_per_file: int = 2_000_000
) -> None:
    """Write joined listings to ``folder/city_name=<city>/``, replacing any earlier export.

    Static overwrite removes every earlier city folder, so a city that
    disappeared leaves nothing behind. Rows are gathered by city
    before writing, so there are few small files, and a large city is still
    split over several writers.
    """
    joined = listings.join(localities.select("locality_id", "city_name"), "locality_id").select(
        *LISTING_COLUMNS, "city_name"
    )
    (
        joined.hint("rebalance", "city_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("city_name")
        .parquet(folder)
    )


def read_export(spark: SparkSession, folder: str, city_name: str | None = None) -> DataFrame:
    """Read the export back with its explicit schema; a city filter prunes to that folder."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(folder)
    return df if city_name is None else df.where(F.col("city_name") == city_name)


def export_listings_by_city_job(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the source listings by city (by default under the result store) and read them back."""
    t = SourceTables(spark, source_dir)
    folder = folder or default_store(spark).path("listings_by_city")
    export_listings_by_city(t.listings, t.localities, folder)
    return read_export(spark, folder)


EXPORT_LISTINGS_BY_CITY_SQL = """
SELECT l.*, c.city_name FROM listings l JOIN localities c ON l.locality_id = c.locality_id
"""
